"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from hirelens.llm.hard_negatives import hard_negatives, tiles

SCHEMA = "vec_id long, embedding array<float>, label int, score long, payload string"


def is_anchor(vec_id):
    return vec_id % 3 == 0


def by_hand(rows, positives=5, negatives=3, window=(50, 95)):
    """All products, one by one, in Python's integers."""
    usable = {}
    for vec_id, vector, label, *_ in rows:
        if None in (vec_id, vector, label) or not all(x is not None and np.isfinite(x) for x in vector):
            continue
        row = (label, [int(np.floor(256 * float(np.float32(x)))) for x in vector])
        usable[vec_id] = min(row, usable.get(vec_id, row))
    out = set()
    for anchor, (label, vector) in usable.items():
        if anchor % 3:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, other)), i, l) for i, (l, other) in usable.items() if i != anchor)
        for positive, i, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and window[0] * -positive <= 100 * -r[0] <= window[1] * -positive]
            out |= {(anchor, i, k + 1, j, -positive, -score) for k, (score, j, _) in enumerate(fits[:negatives])}
    return out


@pytest.fixture(scope="module")
def rows():
    """Vectors around a few centres, with ties, odd components, a common vector and one far larger than the rest."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    made = [(i, (centres[i % 6] + rng.normal(size=8) * 0.8).tolist(), int(rng.integers(0, 4)), 0, "") for i in range(400)]
    made += [(1000 + i, made[7][1], i % 2, 0, "") for i in range(150)]
    made += [(2000, None, 1, 0, ""), (2001, made[0][1], None, 0, ""), (2002, [1.0, None], 1, 0, ""), (None, made[1][1], 1, 0, ""),
             (2004, [float("nan")] * 8, 1, 0, ""), (2005, [float("inf")] * 8, 1, 0, ""), (2007, [], 1, 0, ""),
             (2010, [0.5, 0.25], 2, 0, ""), (2013, [0.0] * 8, 9, 0, "")]
    return made + made[:3] + [(6, made[9][1], 0, 0, "")]


@pytest.mark.parametrize("shard_rows, leaf_rows, block_anchors", [(10_000, 256, 2048), (90, 4, 7)])
def test_hard_negatives(spark, rows, shard_rows, leaf_rows, block_anchors):
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), is_anchor, shard_rows=shard_rows, leaf_rows=leaf_rows,
                           block_anchors=block_anchors).collect()
    assert {tuple(r) for r in found} == by_hand(rows)
    assert len(found) == len(by_hand(rows))


def test_products_beyond_floating_point_are_exact(spark, rows):
    large = [(i, [x * 2.0 ** 21 for x in vector], label, 0, "") for i, vector, label, *_ in rows[:60]]
    found = hard_negatives(spark.createDataFrame(large, SCHEMA), is_anchor, leaf_rows=8)
    assert {tuple(r) for r in found.collect()} == by_hand(large)


def test_blocks_of_anchors_are_never_broadcast(spark, rows):
    """Every shard needs every block, together far more than the driver can hold."""
    plan = hard_negatives(spark.createDataFrame(rows, SCHEMA), is_anchor, shard_rows=90)._jdf.queryExecution().toString()
    assert "MapInArrow" in plan and "Join" not in plan


def test_no_vectors_no_negatives(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), is_anchor).count() == 0


def test_tiles_hold_every_row_once():
    points = np.random.default_rng(1).integers(-50, 50, (1000, 5))
    points[:300] = points[0]
    parts = tiles(points, 16)
    assert sorted(np.concatenate(parts).tolist()) == list(range(1000))
    assert max(map(len, parts)) <= 16
