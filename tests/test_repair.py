"""Repaired fields, restored notes, archived exports and campaign history, against plain Python rules."""

from __future__ import annotations

import datetime as dt
import tarfile

import pytest

from hirelens.functions.cleaning import CLEAN_COLUMNS
from hirelens.operators import status
from hirelens.plans import  report
from hirelens.sources.tables import read_notes_table, read_prior_exports, read_snapshot

FIELDS = CLEAN_COLUMNS[1:]


@pytest.fixture(scope="module")
def tables(spark, small_tables):
    return read_snapshot(spark, small_tables), read_notes_table(spark, small_tables), read_prior_exports(spark, small_tables)


def missing(value) -> bool:
    return value is None or isinstance(value, str) and not value.strip()


def test_failing_user_query_keeps_the_earlier_report(spark, tables, tmp_path):
    out = str(tmp_path / "report")
    report.report_with_user_queries(tables[0], out, "2024-01-01 10:00", {"mine": "SELECT 1 AS n"})
    with pytest.raises(Exception):
        report.report_with_user_queries(tables[0].limit(0), out, "2024-01-02 10:00", {"mine": "SELECT raise_error('no') AS n"})
    assert spark.read.parquet(f"{out}/mine").first().n == 1
    assert spark.read.parquet(f"{out}/rejection_duration").count() > 0
    assert report.report_with_user_queries(tables[0], out, "2024-01-02 10:00", {}).count() == len(report.REPORT_DATASETS)
