"""A stored summary that answers the campaign's figures for any year, company and status.

Each load appends one row per month, company and status: the number of
applications, a sketch of the note names and the count of each time to
rejection. All three can be merged, so later applications are added without
reading earlier ones, and a slice never reads the applications again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.dates import days_between, month_start
from hirelens.functions.predicates import is_measurable_rejection

CELL = ["month", "company", "status"]
# 2 ** 14 registers: the estimate is off by about 0.8%.
SKETCH_SIZE = 14


def summary_cells(apps: DataFrame) -> DataFrame:
    """month, company, status, applications, names (a HyperLogLog sketch) and durations (days and their count).

    Applications without a date are left out; repeated rows count again.
    """
    days = F.when(is_measurable_rejection(), days_between("end_date", "application_date"))
    rows = apps.where("application_date IS NOT NULL").select(
        month_start("application_date").alias("month"), "company", "status", "filename", days.alias("days"))
    # Counting per duration first keeps a cell's list as short as its distinct durations.
    counted = rows.groupBy(*CELL, "days").agg(F.count("*").alias("n"), F.hll_sketch_agg("filename", SKETCH_SIZE).alias("names"))
    return counted.groupBy(*CELL).agg(
        F.sum("n").alias("applications"), F.hll_union_agg("names").alias("names"),
        F.collect_list(F.when(F.col("days").isNotNull(), F.struct("days", "n"))).alias("durations"))


def add_to_summary(apps: DataFrame, path: str) -> None:
    """Append the cells of further applications to the summary at ``path``."""
    summary_cells(apps).write.mode("append").parquet(path)


def campaign_cube(spark: SparkSession, path: str) -> DataFrame:
    """Applications, notes and median days to rejection of every slice by year, company and status.

    A slice takes one value or all values of each; ``by_year``, ``by_company``
    and ``by_status`` tell which, since NULL is also a value of company and
    status. ``notes`` is an estimate, the other figures are exact.
    """
    cells = spark.read.parquet(path)
    none, no_sketch = F.lit(None).cast("long"), F.lit(None).cast("binary")
    whole = F.array(F.struct("applications", "names", none.alias("days"), F.lit(0).cast("long").alias("n")))
    parts = F.transform("durations", lambda d: F.struct(
        F.lit(0).cast("long").alias("applications"), no_sketch.alias("names"), d["days"].alias("days"), d["n"].alias("n")))
    rows = cells.select(F.year("month").alias("year"), "company", "status", F.inline(F.concat(whole, parts)))
    by = {f"by_{c}": (F.grouping(c) == 0).alias(f"by_{c}") for c in ("year", "company", "status")}
    return rows.cube("year", "company", "status").agg(
        *by.values(), F.sum("applications").alias("applications"),
        F.hll_sketch_estimate(F.hll_union_agg("names")).alias("notes"),
        F.expr("percentile(days, 0.5, n)").alias("median_days")).where("applications > 0").select(
        "by_year", "year", "by_company", "company", "by_status", "status", "applications", "notes", "median_days")
