"""Hard negatives for training on embeddings, found with packed R-trees.

For an anchor and one of its positives (near rows of the same label), a hard
negative is a row of another label whose inner product with the anchor comes
close to the positive's, but not too close.

Rows are dealt to shards by label and place. Each shard sorts its rows tile by
tile (Sort-Tile-Recursive), so that few neighbouring rows share a small bounding
box. A box limits the inner product coordinate by coordinate. Anchors come in
blocks; of the boxes left, the one that promises most is opened first, and boxes
outside an anchor's window or behind its last place are skipped.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.common import written

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# A negative's score in percent of its positive's.
WINDOW = (50, 95)
SHARD_ROWS = 1 << 14
BLOCK_ANCHORS = 1 << 11
LEAF_ROWS, FANOUT = 256, 8
# Coordinates by which shards are dealt, after the label.
DEALT_BY = 3

_PAYLOAD = "shard long, payload binary"
_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
_NO_LIMIT = (1 << 63) - 1


def scaled_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and vector (whole numbers, rounded down) of the rows that can take part.

    Rows without an id, label or vector, or with a null or non-finite component,
    are left out. Of rows that share an id, that with the least label and vector stays.
    """
    parts = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(parts, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable)
    row = F.struct(F.col("label").cast("long").alias("label"),
                   F.transform(parts, lambda x: F.floor(x * scale)).alias("vector"))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*")


def _packed(table: pa.Table) -> bytes:
    """The table as compressed bytes; scaled components are small numbers, so little of their 64 bits is left."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def tiles(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """Rows of ``points`` in tiles of up to ``leaf_rows``: sorted into slabs by one coordinate, these by the next.

    The first coordinate is the label, of which a slab holds few; then the most spread ones come.
    """
    spread = 1 + np.argsort(-points[:, 1:].std(axis=0), kind="stable")
    stack, found = [(np.arange(len(points)), 0)], []
    while stack:
        rows, depth = stack.pop()
        leaves = -(-len(rows) // leaf_rows)
        if leaves <= 1 or depth > len(spread):
            found += np.array_split(rows, max(leaves, 1))
            continue
        column = points[rows, spread[depth - 1] if depth else 0]
        left = min(len(spread), int(leaves).bit_length()) - depth + 1
        slabs = min(leaves, len(np.unique(column))) if not depth else int(np.ceil(leaves ** (1 / max(1, left))))
        size = -(-leaves // slabs) * leaf_rows
        rows = rows[np.argsort(column, kind="stable")]
        # The stack returns the last slab first.
        stack += [(rows[at: at + size], depth + 1) for at in range(0, len(rows), size)][::-1]
    return found


class Tree:
    """The rows of a shard in packed order, with boxes around tiles, around groups of tiles, and so on."""

    def __init__(self, rows: pa.Table, leaf_rows: int = LEAF_ROWS):
        self.ids, self.labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
        self.vectors = _matrix(rows.column("vector"))
        parts = tiles(np.column_stack([self.labels, self.vectors]), leaf_rows)
        order = np.concatenate(parts)
        self.ids, self.labels, self.vectors = self.ids[order], self.labels[order], self.vectors[order]
        # Of equal scores the smaller id is worth more.
        self.by_id = np.sort(self.ids)[::-1]
        self.worth = len(order) - 1 - np.searchsorted(self.by_id[::-1], self.ids)
        self.bounds = np.concatenate([[0], np.cumsum([len(part) for part in parts])])
        starts = self.bounds[:-1]
        level = [op.reduceat(values, starts) for op, values in (
            (np.minimum, self.vectors), (np.maximum, self.vectors), (np.minimum, self.labels),
            (np.maximum, self.labels), (np.maximum, self.worth))]
        self.levels = [level]
        while len(level[0]) > 1:
            groups = np.arange(0, len(level[0]), FANOUT)
            level = [op.reduceat(values, groups) for op, values in zip(
                (np.minimum, np.maximum, np.minimum, np.maximum, np.maximum), level)]
            self.levels.append(level)

    def best(self, anchors: np.ndarray, of: np.ndarray, ids: np.ndarray, labels: np.ndarray, low: np.ndarray,
             high: np.ndarray, count: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(question, vec_id, score) of each question's ``count`` best rows.

        Question i asks for rows other than ``ids[i]``, of the same label or of
        others, whose product with ``anchors[of[i]]`` lies from ``low[i]`` to ``high[i]``.
        """
        width = max(anchors.shape[1], self.vectors.shape[1])
        anchors, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (anchors, self.vectors))
        rows = len(vectors)
        # A score and the worth of its row form one number. Where 64 bits might not hold it, Python's integers do.
        largest = width * int(np.abs(anchors).max(initial=0)) * int(np.abs(vectors).max(initial=0))
        exact, kind = (np.float64, np.int64) if largest * rows < 1 << 52 else (object, object)
        anchors, vectors = anchors.astype(exact), vectors.astype(exact)
        rising, falling = np.maximum(anchors, 0), np.minimum(anchors, 0)
        limit = min(largest, _NO_LIMIT)
        low, high = np.maximum(low, -limit).astype(kind), np.minimum(high, limit).astype(kind)
        nothing = -(largest + 2) * rows
        found = np.full((len(of), count), nothing, kind)

        def promising(level: int, node: int, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The questions for which a box may hold a row, and the most it can give them."""
            least, most, first_label, last_label, worth = (part[node] for part in self.levels[level])
            least, most = (np.pad(side, (0, width - len(side))).astype(exact) for side in (least, most))
            used, place = np.unique(of[asked], return_inverse=True)
            upper = (rising[used] @ most + falling[used] @ least).astype(kind)[place]
            lower = (rising[used] @ least + falling[used] @ most).astype(kind)[place]
            mine = labels[asked]
            fits = ((first_label <= mine) & (mine <= last_label)) if same_label else (
                (first_label != mine) | (last_label != mine))
            gives = np.minimum(upper, high[asked]) * rows + worth
            fits &= ((upper >= low[asked]) & (lower <= high[asked]) & (gives > found[asked, -1])).astype(bool)
            return asked[fits], gives[fits]

        top = len(self.levels) - 1
        queue = [(0, top, 0, np.arange(len(of)))]
        while queue:
            _, level, node, asked = heapq.heappop(queue)
            asked, _ = promising(level, node, asked)
            if not len(asked):
                continue
            if level:
                for child in range(node * FANOUT, min((node + 1) * FANOUT, len(self.levels[level - 1][0]))):
                    open_for, gives = promising(level - 1, child, asked)
                    if len(open_for):
                        heapq.heappush(queue, (-int(gives.max()), level - 1, child, open_for))
                continue
            tile = slice(self.bounds[node], self.bounds[node + 1])
            used, place = np.unique(of[asked], return_inverse=True)
            score = (anchors[used] @ vectors[tile].T).astype(kind)[place]
            fits = ((self.labels[tile] == labels[asked, None]) == same_label) & (self.ids[tile] != ids[asked, None])
            fits &= ((score >= low[asked, None]) & (score <= high[asked, None])).astype(bool)
            value = np.where(fits, score * rows + self.worth[tile], nothing)
            value = np.partition(np.concatenate([found[asked], value], axis=1), -count, axis=1)[:, -count:]
            found[asked] = np.sort(value, axis=1)[:, ::-1]
        question, place = np.nonzero((found > nothing).astype(bool))
        value = found[question, place]
        return question, self.by_id[(value % rows).astype(np.int64)], (value // rows).astype(np.int64)


def _pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [batch for batch in batches if batch.num_rows]
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([_packed(pa.Table.from_batches(rows))], pa.binary())],
            ["shard", "payload"])


def _pack_anchors(batches: Iterator[pa.RecordBatch], shards: int, size: int) -> Iterator[pa.RecordBatch]:
    rows = [batch for batch in batches if batch.num_rows]
    table = pa.Table.from_batches(rows) if rows else []
    for at in range(0, len(table), size):
        yield pa.RecordBatch.from_arrays([pa.array([shards], pa.int64()), pa.array([_packed(table[at: at + size])], pa.binary())],
                                         ["shard", "payload"])


def _search_batches(batches: Iterator[pa.RecordBatch], count: int, leaf_rows: int) -> Iterator[pa.RecordBatch]:
    """Rows of the same label for anchors alone, of other labels for anchors with positives.

    A shard's rows come first, then the blocks of anchors that search them.
    """
    known, tree = None, None
    for batch in batches:
        for shard, is_block, payload in zip(batch.column("shard").to_pylist(), batch.column("is_block").to_pylist(),
                                            batch.column("payload")):
            if is_block and shard != known:
                # No row was dealt to this shard.
                continue
            anchors = pa.ipc.open_stream(payload.as_buffer()).read_all()
            if not is_block:
                known, tree = shard, Tree(anchors, leaf_rows)
                continue
            ids, labels = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
            of, asked = np.arange(len(anchors)), None
            low, high = np.full(len(anchors), -_NO_LIMIT), np.full(len(anchors), _NO_LIMIT)
            if "positives" in anchors.column_names:
                lists = anchors.column("positives").combine_chunks()
                of = np.repeat(of, np.diff(lists.offsets.to_numpy()))
                asked = pa.Table.from_struct_array(lists.flatten())
                low, high = asked.column("low").to_numpy(), asked.column("high").to_numpy()
            question, found, score = tree.best(_matrix(anchors.column("vector")), of, ids[of], labels[of], low, high,
                                               count, same_label=asked is None)
            positive = [asked.column(c).take(pa.array(question)).combine_chunks() if asked else pa.nulls(len(question), pa.int64())
                        for c in ("positive_id", "positive_score")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[of][question]), *positive, pa.array(found), pa.array(score)],
                ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])


def _searched(shards: DataFrame, last: int, anchors: DataFrame, count: int, block_anchors: int, leaf_rows: int) -> DataFrame:
    """The best rows of every shard for every anchor.

    Each shard meets the blocks of anchors in its own task. A join would do the
    same, but Spark may broadcast one side of it, and all blocks for all shards
    are far more than the driver can hold.
    """
    blocks = anchors.mapInArrow(partial(_pack_anchors, shards=last, size=block_anchors), _PAYLOAD)
    blocks = blocks.select(F.explode(F.sequence(F.lit(0).cast("long"), "shard")).alias("shard"), F.lit(True).alias("is_block"), "payload")
    met = shards.select("shard", F.lit(False).alias("is_block"), "payload").union(blocks)
    return met.repartition(2 * (last + 1), "shard").sortWithinPartitions("shard", "is_block").mapInArrow(
        partial(_search_batches, count=count, leaf_rows=leaf_rows), _FOUND)


def _first(found: DataFrame, by: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Callable[[Column], Column], positives: int = POSITIVES,
                   negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW, scale: int = SCALE,
                   shard_rows: int = SHARD_ROWS, block_anchors: int = BLOCK_ANCHORS, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """The hard negatives of each anchor and positive, best first.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` tells from a
    vec_id whether it is an anchor. Scores are inner products of the embeddings
    times ``scale``, rounded down; equal ones are ranked by vec_id. An anchor's
    positives are its ``positives`` best other rows of the same label. A
    negative's score lies within ``window``, in percent of the positive's.
    Every row is searched for every anchor; ``scaled_vectors`` tells which take part.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    rows = written(scaled_vectors(vectors, scale), "vectors")
    places = [F.get("vector", F.lit(i)) for i in range(DEALT_BY)]
    # The id tells equal vectors apart, so that a common one fills several shards.
    dealt = rows.repartitionByRange(max(1, -(-rows.count() // shard_rows)), "label", *places, "vec_id")
    shards = written(dealt.mapInArrow(_pack_shards, _PAYLOAD), "vector_shards")
    last = shards.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0]
    anchors = rows.where(is_anchor(F.col("vec_id")))
    anchors = written(anchors.repartition(max(1, -(-anchors.count() // block_anchors))), "anchors")

    near = _searched(shards, last, anchors, positives, block_anchors, leaf_rows)
    least, most = (F.col("score").cast("decimal(20, 0)") * F.lit(percent) / F.lit(100) for percent in window)
    asked = F.struct(F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                     F.ceil(least).cast("long").alias("low"), F.floor(most).cast("long").alias("high"))
    windows = _first(near, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(asked).alias("positives"))
    anchors = anchors.join(windows, "vec_id")
    anchors = written(anchors.repartition(max(1, -(-anchors.count() // block_anchors))), "anchors")

    found = _searched(shards, last, anchors, negatives, block_anchors, leaf_rows)
    return _first(found, ["anchor_id", "positive_id", "positive_score"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
