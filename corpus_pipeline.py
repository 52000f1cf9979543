"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those
that stay, with the same columns; the last returns the pieces of documents that
fill the sequences. Between stages the documents are written as Parquet, so a
lost executor never sends a run back beyond the stage it is in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.llm import common, exact_dedup, mixing, packing, quality_rules, simhash_dedup


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are far from usual."""
    return quality_rules.good_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in two bits at most."""
    return simhash_dedup.without_near_copies(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents so that each source gets its share of words."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and fill training sequences with them."""
    return packing.packed(docs, packing.tokenizer_path(packing.TOKENIZER_FILE))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn over the ``documents`` table."""
    docs = common.documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = common.written(stage(spark, docs, tables_dir), name)
    return docs
