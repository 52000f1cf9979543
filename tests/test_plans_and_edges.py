"""Plan shape, degenerate inputs, cross-query invariants, models and the report run."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from hirelens.functions.cleaning import CLEAN_SCHEMA
from hirelens.operators import  status
from hirelens.plans import report


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rounding_ties(spark):
    rows = [("o", None, None, None, None, None, None, "open", None)] + [
        (f"w{i}", None, None, None, None, None, None, "waiting", None) for i in range(15)]
    apps = spark.createDataFrame(rows, CLEAN_SCHEMA)
    got = {r.status: r.percentage for r in status.status_overview(apps).collect()}
    assert got["open"] == 6.3 and got["waiting"] == 93.8
    d0 = dt.date(2024, 1, 1)
    subs = [(f"s{i}", None, None, None, d0 + dt.timedelta(days=28 if i == 0 else 0), None, None, "waiting", None)
            for i in range(25)]
    kpi = status.kpi_table(spark.createDataFrame(subs, CLEAN_SCHEMA)).collect()
    assert kpi[4].value == "6.2"
