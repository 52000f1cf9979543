"""Exact deduplication with polynomial fingerprints that combine.

A text, with each run of white space as one space, is read as the digits of a
number in some base, modulo a prime. The fingerprint of a whole text is the
sum of its chunks' fingerprints, each shifted by the length of what follows,
so chunks of one huge document can be hashed in any order by any task. Texts
with equal fingerprints are compared chunk by chunk before one is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.common import SPACES, documents, only_rows, text_key, written

# Products of two residues and sums of a chunk's terms fit in 64 bits.
PRIME = (1 << 31) - 1
BASES = (1_000_003, 1_640_531_527, 915_488_749)
CHUNK_BYTES = 1 << 20


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def _powers(base: int, n: int, prime: int) -> np.ndarray:
    """base ** (n - 1), ..., base, 1 modulo prime, by repeated doubling."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        shift = np.uint64(pow(base, len(out), prime))
        out = np.concatenate([out, out * shift % np.uint64(prime)])
    return out[:n][::-1].copy()


def chunk_terms(batches: Iterator[pa.RecordBatch], bases: tuple, prime: int,
                chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """Each chunk's fingerprint, shifted by the number of bytes ``after`` it in its text."""
    powers = [_powers(base, chunk_bytes, prime) for base in bases]
    for batch in batches:
        chunks, after = batch.column("chunk"), batch.column("after").to_pylist()
        terms = np.zeros((len(bases), len(chunks)), np.int64)
        for i, chunk in enumerate(chunks):
            digits = np.frombuffer(chunk.as_buffer(), np.uint8).astype(np.uint64) + np.uint64(1)
            for b, base in enumerate(bases):
                value = int(np.dot(digits, powers[b][chunk_bytes - len(digits):])) % prime
                terms[b, i] = value * pow(base, after[i], prime) % prime if after[i] else value
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("row", "doc_id", "text_key", "n_bytes", "sha")),
             *(pa.array(t) for t in terms)],
            ["row", "doc_id", "text_key", "n_bytes", "sha", *(f"f{b}" for b in range(len(bases)))])


def chunked(text: Column, chunk_bytes: int) -> Column:
    """The bytes of ``text`` as an array of chunks; an empty text has one empty chunk."""
    raw = text.cast("binary")
    count = F.greatest(F.ceil(F.octet_length(text) / chunk_bytes), F.lit(1)).cast("int")
    return F.transform(F.sequence(F.lit(0), count - 1),
                       lambda i: F.substring(raw, i * chunk_bytes + 1, F.lit(chunk_bytes)))


def fingerprints(docs: DataFrame, bases=BASES, prime: int = PRIME, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per document: doc_id, text_key, n_bytes, sha and its ``fingerprint``."""
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        text_key(F.col("text")).alias("text_key"), normalised(F.col("text")).alias("text"))
    chunks = texts.select(
        "row", "doc_id", "text_key", F.octet_length("text").cast("long").alias("n_bytes"),
        F.sha2(F.col("text").cast("binary"), 256).alias("sha"),
        F.posexplode(chunked(F.col("text"), chunk_bytes)).alias("i", "chunk"))
    chunks = chunks.withColumn("after", F.greatest(F.col("n_bytes") - (F.col("i") + 1) * chunk_bytes, F.lit(0)))
    names = [f"f{b}" for b in range(len(bases))]
    terms = chunks.mapInArrow(
        partial(chunk_terms, bases=tuple(bases), prime=prime, chunk_bytes=chunk_bytes),
        "row long, doc_id long, text_key long, n_bytes long, sha string, " + ", ".join(f"{n} long" for n in names))
    return terms.groupBy("row", "doc_id", "text_key", "n_bytes", "sha").agg(
        F.array(*(F.sum(n) % prime for n in names)).alias("fingerprint"))


def false_matches(docs: DataFrame, prints: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(n_bytes, fingerprint) of documents that share both and yet differ.

    All texts of a group are equal when, for each chunk number, the smallest
    and the largest chunk are the same bytes. Both are combined before the
    shuffle, so a group of any size sends one row per chunk and task.
    """
    shared = prints.groupBy("n_bytes", "fingerprint").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    members = prints.join(shared, ["n_bytes", "fingerprint"]).select(
        F.coalesce("doc_id", F.lit(-1)).alias("doc"), "text_key", "n_bytes", "fingerprint").distinct()
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc"),
                        text_key(F.col("text")).alias("text_key"), F.col("text"))
    compared = texts.join(members, ["doc", "text_key"]).select(
        "n_bytes", "fingerprint", F.posexplode(chunked(normalised(F.col("text")), chunk_bytes)).alias("i", "chunk"))
    return compared.groupBy("n_bytes", "fingerprint", "i").agg(
        F.min("chunk").alias("low"), F.max("chunk").alias("high")
    ).where("low != high").select("n_bytes", "fingerprint").distinct()


def exact_groups(docs: DataFrame, bases=BASES, prime: int = PRIME, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Each document's group of equal texts and whether it is the one to keep.

    Columns: doc_id, keep_id, group_size, kept, text_sha256, text_key. The row
    with the smallest doc_id stays (null ids count as largest); of rows that
    repeat that id, one. Null texts equal empty ones.
    """
    prints = written(fingerprints(docs, bases, prime, chunk_bytes), "fingerprints")
    unlike = written(false_matches(docs, prints, chunk_bytes), "false_matches").withColumn("unlike", F.lit(True))
    # Groups in which different texts met are told apart by their digests.
    prints = prints.join(unlike, ["n_bytes", "fingerprint"], "left").withColumn(
        "apart", F.when(F.col("unlike"), F.col("sha")).otherwise(""))
    group = ["n_bytes", "fingerprint", "apart"]
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    keepers = prints.groupBy(*group).agg(F.min(rank).alias("keep"), F.count("*").alias("group_size"))
    return prints.join(keepers, group).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"),
        F.col("sha").alias("text_sha256"), "text_key")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every row of the ``documents`` table."""
    return exact_groups(documents(spark, tables_dir)).drop("text_key")


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with the columns it came with."""
    return only_rows(docs, exact_groups(docs).where("kept"))
