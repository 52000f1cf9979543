"""Mixing sources to target weights with exact quotas.

The documents of a source are dealt at random into blocks of similar size. A
source's target decides how many blocks the mix draws, some of them more than
once. A splitting tree then divides the drawn blocks among output shards: each
node halves its shards and draws from the multivariate hypergeometric
distribution how many blocks of each source go left. Every shard follows its
own path from the root, with random numbers seeded by the node, so shards agree
on the split without exchanging anything. The shards take disjoint stretches of
each source's permuted blocks and order their documents at random.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.common import WORD, documents, text_key, written

# Sources in code point order weigh 1, 2, 3, 1, 2, 3, ...
WEIGHTS = 3
MAX_REPEATS = 3
BLOCK_WORDS = 100_000
SHARD_WORDS = 10_000_000
SEED = 17


def source_targets(sizes: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Weight, size and target of each source, from rows of (source, size).

    Targets share the size of all sources by weight. No target exceeds
    ``MAX_REPEATS`` times its source's size; what is cut off goes to the others
    by weight. Sources that reach their ceiling are the first ones by ceiling
    per unit of weight, so one running sum over them gives the common level.
    The windows hold one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ceiling = Window.orderBy(F.col("ceiling") / F.col("weight"), "s")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size", (MAX_REPEATS * F.col("source_size")).alias("ceiling"),
        F.row_number().over(by_name).alias("s"))
    sources = sources.withColumn("weight", (F.col("s") - 1) % WEIGHTS + 1)
    earlier = by_ceiling.rowsBetween(Window.unboundedPreceding, -1)
    rest, everything = by_ceiling.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("ceiling").over(earlier), F.lit(0))) \
        / F.sum("weight").over(rest)
    sources = sources.withColumn("level", level)
    target = F.least(F.col("ceiling").cast("double"), F.col("weight") * F.max("level").over(everything))
    sources = sources.withColumn("target", target)
    passes = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    return sources.select(
        "s", "source", "source_size", "target", passes.cast("long").alias("passes"),
        F.round(F.col("target") - passes * F.col("source_size")).cast("long").alias("rest"),
        F.greatest(F.ceil(F.col("source_size") / block_words), F.lit(1)).cast("long").alias("n_blocks"))


def shard_quotas(shard: int, shards: int, quotas: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many blocks of each source ``shard`` gets, and how many the shards before it get."""
    low, high, here, before = 0, shards, quotas.astype(np.int64), np.zeros(len(quotas), np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left = rng.multivariate_hypergeometric(here, int(here.sum()) * (middle - low) // (high - low), method="marginals")
        if shard < middle:
            high, here = middle, left
        else:
            low, here, before = middle, here - left, before + left
    return here, before


def permuted(ranks: np.ndarray, n: int) -> np.ndarray:
    """Places 0 ... n - 1 in a scattered order, each once: rank times a step that shares no factor with ``n``."""
    step = max(1, int(n * 0.6180339887))
    while gcd(step, n) > 1:
        step += 1
    return ranks * step % n


def _draws(batches: Iterator[pa.RecordBatch], shards: int, names: list[int], quotas: list[int],
           seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.column("id").to_pylist():
            here, before = shard_quotas(shard, shards, np.array(quotas), seed)
            for i in np.flatnonzero(here):
                slots = permuted(np.arange(before[i], before[i] + here[i]), quotas[i])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(slots), names[i], np.int32)), pa.array(slots),
                     pa.array(np.full(len(slots), shard))], ["s", "slot", "shard"])


def mixed(docs: DataFrame, carried: list[str], block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS,
          seed: int = SEED) -> DataFrame:
    """Every document with the ``draws`` that the mix makes of it.

    Columns: the carried ones in the struct ``row``, size, source_size, target,
    ``draws`` (an array of shard and words, empty if the mix leaves the document
    out) and ``place``, its random order within a shard. A draw takes the whole
    document but for the one on which its source's target is reached. Null
    texts have size 0, null sources form the last source, repeated rows are
    drawn separately. Only one row per source reaches the driver.
    """
    spark = docs.sparkSession
    sized = written(docs.select(
        F.struct(*carried).alias("row"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", text_key(F.col("text")), F.lit(seed)).alias("place")), "sized")
    sources = written(source_targets(sized, block_words), "targets")
    targets = sources.select("s", F.col("source").alias("named"), "source_size", "target", "n_blocks")
    dealt = sized.join(targets, F.col("source").eqNullSafe(F.col("named"))).withColumn(
        "block", F.pmod(F.xxhash64("place"), "n_blocks"))
    in_source = Window.partitionBy("s").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = written(dealt.groupBy("s", "block").agg(F.sum("size").alias("words")).withColumn(
        "before", F.coalesce(F.sum("words").over(in_source), F.lit(0))), "blocks")
    # The last pass over a source draws blocks until the rest of its target is reached.
    counts = sources.join(blocks, "s").groupBy("s", "n_blocks", "passes").agg(
        F.max(F.when(F.col("before") < F.col("rest"), F.col("block") + 1).otherwise(0)).alias("more"))
    quotas = [(r.s, r.passes * r.n_blocks + r.more) for r in counts.orderBy("s").collect()]
    total = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    shards = max(1, -(-total // shard_words))
    names, drawn = [s for s, _ in quotas], [q for _, q in quotas]
    draws = spark.range(shards).mapInArrow(
        lambda batches: _draws(batches, shards, names, drawn, seed), "s int, slot long, shard long")
    draws = draws.join(sources.select("s", "n_blocks", "passes", "rest"), "s").withColumns({
        "block": F.col("slot") % F.col("n_blocks"), "full": F.floor(F.col("slot") / F.col("n_blocks")) < F.col("passes")})
    limit = F.when(F.col("full"), F.col("words")).otherwise(F.least("words", F.col("rest") - F.col("before")))
    draws = draws.join(blocks, ["s", "block"]).groupBy("s", "block").agg(
        F.sort_array(F.collect_list(F.struct("shard", limit.alias("words")))).alias("draws"))
    in_block = Window.partitionBy("s", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("before", F.coalesce(F.sum("size").over(in_block), F.lit(0)))
    words = lambda draw: F.least("size", F.greatest(draw["words"] - F.col("before"), F.lit(0)))
    taken = F.transform(F.coalesce("draws", F.array().cast("array<struct<shard:bigint,words:bigint>>")),
                        lambda draw: F.struct(draw["shard"].alias("shard"), words(draw).alias("words")))
    return placed.join(draws, ["s", "block"], "left").select(
        "row", "size", "source_size", "target", "place", taken.alias("draws"))


def mixing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each row of the ``documents`` table the mix takes."""
    return mixed(documents(spark, tables_dir), ["doc_id"]).select(
        "row.doc_id", "size", "source_size", "target",
        F.aggregate("draws", F.lit(0).cast("long"), lambda total, draw: total + draw["words"]).alias("taken"))


def mixed_documents(docs: DataFrame, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS,
                    seed: int = SEED) -> DataFrame:
    """The mix itself, with the columns of ``docs`` and one row per drawn copy.

    Documents stay whole: that on which a target is reached is taken if at least
    half of it is due. Documents without words carry no weight and stay out.
    """
    copies = mixed(docs, docs.columns, block_words, shard_words, seed).select(
        "row", "size", "place", F.explode("draws").alias("draw")).where((F.col("size") > 0) & (2 * F.col("draw.words") >= F.col("size")))
    return copies.select("row", "draw.shard", F.xxhash64("place", "draw.shard").alias("place")).repartition(
        "shard").sortWithinPartitions("shard", "place").select("row.*")
