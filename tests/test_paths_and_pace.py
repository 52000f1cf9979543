"""Offer paths, changes of pace and renamed notes on small inputs, against trying everything."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations, groupby
from math import log

from hirelens.functions.cleaning import RAW_COLUMNS, normalize_applications
from hirelens.operators.pace import pace_changes, segments
from hirelens.operators.paths import offer_paths
from hirelens.operators.renames import note_renames, under_new_names

SNAPSHOT = ", ".join(f"{c} string" for c in RAW_COLUMNS)
HISTORY = f"exported_at string, {SNAPSHOT}"


def cheapest(weeks, events):
    """The best split among all, by the same rule for ties."""
    series = dict(zip(weeks, events))
    x = [series.get(w, 0) for w in range(weeks[0], weeks[-1] + 1)]
    n = len(x)
    noise = sum((b - a) ** 2 for a, b in zip(x, x[1:])) / (2 * (n - 1)) if n > 1 else 0.0
    each, ranked = Fraction(3 * noise * log(n)), []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            parts = list(zip((0, *cuts), (*cuts, n)))
            cost = sum(sum(v * v for v in x[a:b]) - Fraction(sum(x[a:b]) ** 2, b - a) + each for a, b in parts)
            ranked.append((cost, [-(b - a) for a, b in parts[::-1]], [(weeks[0] + a, b - a, sum(x[a:b])) for a, b in parts]))
    return min(ranked)[2]


def test_segments_are_the_cheapest_split():
    rng = random.Random(3)
    for _ in range(150):
        weeks = sorted(rng.sample(range(5, 15), rng.randint(1, 9)))
        events = [rng.choice([1, 1, 2, 9, 20]) for _ in weeks]
        assert segments(weeks, events) == cheapest(weeks, events), (weeks, events)
    assert segments([3, 4, 5, 6], [7] * 4) == [(3, 4, 28)]


def test_planted_change_of_pace_is_found():
    weeks = list(range(100))
    events = [10 + w % 2 if w < 60 else 30 + w % 2 for w in weeks]
    assert [(start, n) for start, n, _ in segments(weeks, events)] == [(0, 60), (60, 40)]


def test_no_events_no_segments(spark):
    assert pace_changes(normalize_applications(spark.createDataFrame([], SNAPSHOT))).count() == 0


def history(spark, rows):
    """Rows of (day of June 2025, name, {column: value})."""
    return spark.createDataFrame(
        [(f"2025-06-{day:02d} 18:00:00", name, *[fields.get(c) for c in RAW_COLUMNS[1:]]) for day, name, fields in rows],
        HISTORY).selectExpr("CAST(exported_at AS TIMESTAMP) AS exported_at", *RAW_COLUMNS)


def test_offer_paths_match_plain_counting(spark):
    rng = random.Random(7)
    stages = ["open", "waiting", "interviewing", "rejected", "ghosted", "offer", "withdrawn", "unknown"]
    notes = {f"n{i}": [rng.choice(stages) for _ in range(rng.randint(1, 7))] for i in range(60)}
    rows = [(day + 1, name, {"status": s}) for name, path in notes.items() for day, s in enumerate(path)]
    rng.shuffle(rows)
    found = offer_paths(history(spark, rows + rows[:9]), spark.createDataFrame([], SNAPSHOT), least_share=0.05).collect()
    counts = {}
    for path in notes.values():
        path = [s for s in path if s != "unknown"]
        offer = "offer" in path
        path = [s for s, _ in groupby(path[: path.index("offer")] if offer else path)]
        for pattern in {c for k in range(1, len(path) + 1) for c in combinations(path, k)}:
            n, offers = counts.get(pattern, (0, 0))
            counts[pattern] = (n + 1, offers + offer)
    assert {tuple(r) for r in found} == {
        (" > ".join(p), len(p), n, offers, offers / n) for p, (n, offers) in counts.items() if n >= 0.05 * len(notes)}
    assert offer_paths(history(spark, []), spark.createDataFrame([], SNAPSHOT)).count() == 0


def test_renamed_notes_are_paired_once(spark):
    def fields(i, **more):
        return {"role": f"Role {i % 3}", "company": "Big Company", "application_date": f"2025-05-{i + 1:02d}", "status": "waiting"} | more

    before = [(1, f"old {i}", fields(i)) for i in range(20)] + [(2, " old 3 ", fields(3, salary="50000"))] * 2
    before += [(1, "kept", fields(21)), (1, "deleted", {"role": "Gone", "company": "Elsewhere", "application_date": "2024-01-01"})]
    before += [(1, "link", {"source_url": "https://example.org/1", "role": "A"}), (1, "empty", {})]
    after = [(f"new {i}", fields(i, status="rejected", end_date="2025-06-20")) for i in range(20)]
    after += [("kept", fields(21)), ("arrived", {"role": "Fresh", "company": "Else", "application_date": "2025-06-02"})]
    after += [("linked", {"source_url": "https://example.org/1", "role": "A"}), ("blank", {})]
    snapshot = spark.createDataFrame([(name, *[f.get(c) for c in RAW_COLUMNS[1:]]) for name, f in after + after[:4]], SNAPSHOT)
    renames = note_renames(history(spark, before), snapshot)
    pairs = {(f"old {i}", f"new {i}") for i in range(20)} | {("link", "linked")}
    assert sorted(map(tuple, renames.collect())) == sorted(pairs)
    renamed = under_new_names(history(spark, before), renames)
    assert renamed.count() == len(before)
    assert {r.filename for r in renamed.collect()} == {new for _, new in pairs} | {"kept", "deleted", "empty"}
