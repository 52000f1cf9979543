"""Approximate aggregates for dashboards over very large histories.

Sketches merge across partitions (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles), so the
memory per group is fixed whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.dates import month_start
from hirelens.functions.predicates import is_submitted
from hirelens.operators.durations import rejection_duration

QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_distinct_companies_by_month(apps: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact submissions and estimated distinct companies per application month."""
    sub = apps.where(is_submitted() & F.col("company").isNotNull())
    return sub.groupBy(month_start("application_date").alias("month")).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.approx_count_distinct("company", rsd).alias("distinct_companies"))


def approx_rejection_duration_quantiles(apps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of days to rejection (rank error about 1/accuracy)."""
    rd = rejection_duration(apps)
    q = rd.agg(F.percentile_approx("days_to_rejection", QUANTILES, accuracy).alias("_q"),
               F.count(F.lit(1)).alias("rows"))
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in QUANTILES]).alias("q"), F.col("_q").alias("days"))
    return (q.where(F.col("rows") > 0).select(F.inline(pairs), "rows")
            .select(F.col("q").cast("double"), F.col("days").cast("long"), "rows"))


def approx_top_companies(apps: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Companies taking at least ``min_share`` of all submissions.

    Counts are exact: a partially aggregated count per company is as cheap as
    a sketch here, because the threshold keeps at most 1/min_share rows.
    """
    sub = apps.where(is_submitted())
    total = sub.agg(F.count(F.lit(1)).alias("n"))
    counts = (sub.where(F.col("company").isNotNull()).groupBy("company")
              .agg(F.count(F.lit(1)).alias("submissions")))
    n = total.scalar()
    return (counts.where(F.col("submissions") >= F.lit(min_share) * n)
            .select("company", "submissions", (F.col("submissions") / n).alias("share")))
