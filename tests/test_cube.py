"""Slices of the stored summary against the applications themselves."""

from __future__ import annotations

from itertools import product
from statistics import median

from hirelens.functions.cleaning import normalize_applications
from hirelens.operators.cube import add_to_summary, campaign_cube
from hirelens.sources.tables import read_snapshot


def test_slices_match_plain_counts(spark, small_tables, tmp_path):
    raw = read_snapshot(spark, small_tables)
    path = str(tmp_path / "summary")
    early = normalize_applications(raw).where("application_date < DATE '2024-09-15'")
    late = normalize_applications(raw).where("application_date >= DATE '2024-09-15' OR application_date IS NULL")
    for apps in (early, late):
        add_to_summary(apps, path)
    expected = {}
    for r in normalize_applications(raw).where("application_date IS NOT NULL").collect():
        for by in product([True, False], repeat=3):
            values = [v if kept else None for v, kept in zip((r.application_date.year, r.company, r.status), by)]
            rows = expected.setdefault(tuple(x for pair in zip(by, values) for x in pair), [0, set(), []])
            rows[0] += 1
            rows[1].add(r.filename)
            if r.status == "rejected" and r.end_date:
                rows[2].append((r.end_date - r.application_date).days)
    found = {tuple(r)[:6]: tuple(r)[6:] for r in campaign_cube(spark, path).collect()}
    assert found.keys() == expected.keys()
    for key, (applications, names, days) in expected.items():
        assert found[key][0] == applications
        assert abs(found[key][1] - len(names)) <= 0.05 * len(names)
        assert found[key][2] == (median(days) if days else None)


def test_empty_summary(spark, small_tables, tmp_path):
    add_to_summary(normalize_applications(read_snapshot(spark, small_tables)).limit(0), str(tmp_path / "summary"))
    assert campaign_cube(spark, str(tmp_path / "summary")).count() == 0
