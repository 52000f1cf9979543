"""Near-duplicates by SimHash, found with vantage-point trees.

Every text gets a 64-bit fingerprint. A vantage-point tree splits the distinct
fingerprints by their distance from chosen points. A fingerprint has one home
shard; if it lies so near a boundary that a partner may live beyond it, it
visits that shard too, which the triangle inequality decides. Each shard
splits its fingerprints further in the same way and compares exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.common import documents, only_rows, text_key, written
from hirelens.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Distinct fingerprints that one task compares.
SHARD_SIZE = 1 << 15
# Fingerprints drawn for each shard to place the vantage points of the upper tree.
SAMPLE_PER_SHARD = 64
LEAF_SIZE = 256
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased text's word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1].tolist()
    ends = ends[width - 1:].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), _SHINGLES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in zip(
            starts[at: at + _SHINGLES_AT_ONCE], ends[at: at + _SHINGLES_AT_ONCE])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.int32)
    majority = np.packbits(2 * counts > len(starts), bitorder="little")
    return int(majority.view("<u8")[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(prints.view(np.int64))],
            ["doc_id", "text_key", "print"])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_key and fingerprint (as a signed 64-bit ``print``) of every row."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(F.col("text")).alias("text_key"),
                        F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(partial(_fingerprint_batches, shingle_words=shingle_words),
                            "doc_id long, text_key long, print long")


def _split(points: np.ndarray, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """A vantage point and the distance that halves ``points`` best; None if nothing separates them."""
    for vantage in rng.choice(points, 4):
        distance = np.bitwise_count(points ^ vantage)
        counts = np.bincount(distance, minlength=65)
        inside = np.cumsum(counts)
        radius = int(np.argmin(np.abs(2 * inside[:-1] - len(points))))
        if 0 < inside[radius] < len(points):
            return vantage, radius
    return None


def upper_tree(sample: np.ndarray, shards: int, seed: int = 0) -> list[tuple]:
    """Nodes (vantage, radius, inner, outer) of a tree with about ``shards`` leaves.

    A child >= 0 is a node's index; a negative one is leaf ``-1 - child``.
    """
    rng, nodes, leaves = np.random.default_rng(seed), [], 0

    def grow(points: np.ndarray, wanted: int) -> int:
        nonlocal leaves
        cut = _split(points, rng) if wanted > 1 and len(points) > 1 else None
        if cut is None:
            leaves += 1
            return -leaves
        at = len(nodes)
        nodes.append(None)
        near = np.bitwise_count(points ^ cut[0]) <= cut[1]
        nodes[at] = (*cut, grow(points[near], (wanted + 1) // 2), grow(points[~near], wanted // 2))
        return at

    grow(sample, shards)
    return nodes


def route(points: np.ndarray, nodes: list[tuple], max_bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, points at home there, visiting points) for every shard that the points reach."""
    stack = [(0 if nodes else -1, points, points[:0])]
    while stack:
        at, home, visitors = stack.pop()
        if not len(home) and not len(visitors):
            continue
        if at < 0:
            yield -1 - at, home, visitors
            continue
        vantage, radius, inner, outer = nodes[at]
        near, away = np.bitwise_count(home ^ vantage), np.bitwise_count(visitors ^ vantage)
        # Of two close points on either side of a boundary the inner one visits the outer.
        stack.append((inner, home[near <= radius], visitors[away <= radius + max_bits]))
        stack.append((outer, home[near > radius], np.concatenate(
            [home[(near <= radius) & (near > radius - max_bits)], visitors[away > radius - max_bits]])))


def _route_batches(batches: Iterator[pa.RecordBatch], nodes: list[tuple], max_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = batch.column("print").to_numpy().view(np.uint64)
        for shard, home, visitors in route(points, nodes, max_bits):
            both = np.concatenate([home, visitors])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(both), shard)), pa.array(both.view(np.int64)),
                 pa.array(np.arange(len(both)) < len(home))], ["shard", "print", "home"])


def close_pairs(home: np.ndarray, visitors: np.ndarray, max_bits: int,
                rng: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs within ``max_bits``, among ``home`` and between ``visitors`` and ``home``."""
    stack = [(home, visitors)]
    while stack:
        home, visitors = stack.pop()
        if not len(home):
            continue
        cut = _split(home, rng) if len(home) > LEAF_SIZE else None
        if cut:
            vantage, radius = cut
            near, away = np.bitwise_count(home ^ vantage), np.bitwise_count(visitors ^ vantage)
            stack.append((home[near <= radius], visitors[away <= radius + max_bits]))
            stack.append((home[near > radius], np.concatenate(
                [home[(near <= radius) & (near > radius - max_bits)], visitors[away > radius - max_bits]])))
            continue
        others = np.concatenate([home, visitors])
        for at in range(0, len(home), LEAF_SIZE):
            block = home[at: at + LEAF_SIZE]
            i, j = np.nonzero(np.bitwise_count(block[:, None] ^ others[None, at:]) <= max_bits)
            proper = j > i
            yield block[i[proper]], others[at:][j[proper]]


def spanning_links(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int]]:
    """The pairs that join two groups not joined before: fewer than there are points."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    links = []
    for left, right in pairs:
        for a, b in zip(left.view(np.int64).tolist(), right.view(np.int64).tolist()):
            x, y = top(a), top(b)
            if x != y:
                parent[max(x, y)] = min(x, y)
                links.append((a, b))
    return links


def _link_shard(shard: pa.Table, max_bits: int) -> pa.Table:
    points = shard.column("print").to_numpy().view(np.uint64)
    home = shard.column("home").to_numpy(zero_copy_only=False)
    links = spanning_links(close_pairs(points[home], points[~home], max_bits, np.random.default_rng(0)))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def fingerprint_links(points: DataFrame, max_bits: int = MAX_BITS, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links (a, b) that connect just the distinct fingerprints within ``max_bits`` of each other.

    Only vantage points come from a sample, of ``SAMPLE_PER_SHARD`` fingerprints
    for each shard; every fingerprint is routed and compared.
    """
    total = points.count()
    shards = max(1, -(-total // shard_size))
    drawn = points.orderBy(F.xxhash64("print")).limit(shards * SAMPLE_PER_SHARD) if shards > 1 else points.limit(0)
    sample = np.array([r[0] for r in drawn.collect()], np.int64).view(np.uint64)
    nodes = upper_tree(sample, shards) if len(sample) else []
    routed = points.mapInArrow(partial(_route_batches, nodes=nodes, max_bits=max_bits),
                               "shard long, print long, home boolean")
    return routed.groupBy("shard").applyInArrow(lambda shard: _link_shard(shard, max_bits), "a long, b long")


def near_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                shard_size: int = SHARD_SIZE) -> DataFrame:
    """doc_id, text_key, print and component_id of every row.

    Texts belong together when a chain of links of at most ``max_bits`` bits
    joins their fingerprints; component_id is the smallest doc_id among them
    (null only if all are). Null and empty texts share fingerprint zero.
    """
    prints = written(fingerprints(docs, shingle_words), "simhash")
    points = written(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "prints")
    roots = connected_components(fingerprint_links(points.select("print"), max_bits, shard_size))
    points = written(points.join(roots, points["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")), "roots")
    lowest = points.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(points.join(lowest, "root").select("print", "component_id", "root"), "print")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of the ``documents`` table."""
    return near_groups(documents(spark, tables_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest doc_id."""
    groups = near_groups(docs, shingle_words, max_bits)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    return only_rows(docs, groups.groupBy("root").agg(F.min(rank).alias("first")).select("first.*"))
