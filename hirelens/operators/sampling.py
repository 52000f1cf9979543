"""Reproducible random samples of the cleaned applications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def status_stratified_sample(apps: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``, whatever its content.

    Every status stratum (NULL included) keeps the same expected fraction. A
    row's draw is a hash of the seed, its content and its number among equal
    rows, so the same rows, fraction and seed give the same sample however the
    input is split. Equal rows are counted first, which combines before the
    shuffle, and only the kept copies are written out again.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    columns = apps.columns
    counted = apps.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    # Hashes spread over 2 ** 30 values; a null leaves a hash as it is, so each value goes with a flag.
    marked = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    draw = lambda copy: F.pmod(F.xxhash64(F.lit(seed), copy, *marked), F.lit(1 << 30)) < fraction * (1 << 30)
    kept = F.filter(F.sequence(F.lit(1).cast("long"), F.col("_copies")), draw)
    return counted.select(*columns, F.explode(kept).alias("_copy")).select(*columns)
