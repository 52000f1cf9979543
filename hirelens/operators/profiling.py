"""Profiles of the cleaned relation, returned as DataFrames.

Each profile is one aggregation pass; no rows are brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.cleaning import CLEAN_COLUMNS, NORMALIZE_APPLICATIONS_SQL
from hirelens.functions.predicates import count_where


def profile_overview(apps: DataFrame, date_col: str = "application_date") -> DataFrame:
    """Row count, comma-joined column list, earliest and latest ``date_col``."""
    return apps.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(",".join(apps.columns)).alias("column_names"),
        F.min(date_col).alias("earliest"),
        F.max(date_col).alias("latest"))


def profile_null_counts(apps: DataFrame) -> DataFrame:
    """NULLs per column after cleaning (one aggregate, then one row per column)."""
    counts = apps.agg(*[count_where(F.col(c).isNull()).cast("long").alias(c) for c in apps.columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"), F.lit(i).alias("_pos"))
                     for i, c in enumerate(apps.columns)])
    return counts.select(F.inline(rows)).orderBy("_pos").drop("_pos")


def profile_status_counts(apps: DataFrame, col: str = "status") -> DataFrame:
    """Frequency of every non-NULL value of ``col``, largest first, ties by value."""
    return (apps.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc(col)))


def profile_sample(apps: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` rows by filename, then the other columns, NULLs first.

    ``orderBy().limit()`` runs as a top-n per partition followed by a merge of
    n rows each, so the sample costs one scan.
    """
    order = [F.col(c).asc_nulls_first() for c in apps.columns]
    return apps.orderBy(*order).limit(n)


_APPS = f"apps AS ({NORMALIZE_APPLICATIONS_SQL})"

# Reference SQL (DuckDB) of profile_overview.
PROFILE_OVERVIEW_SQL = f"""WITH {_APPS}
SELECT count(*)::BIGINT AS row_count, '{",".join(CLEAN_COLUMNS)}' AS column_names,
  min(application_date) AS earliest, max(application_date) AS latest FROM apps"""

# Reference SQL (DuckDB) of profile_null_counts.
PROFILE_NULL_COUNTS_SQL = f"WITH {_APPS} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count FROM apps"
    for c in CLEAN_COLUMNS)

# Reference SQL (DuckDB) of profile_status_counts.
PROFILE_STATUS_COUNTS_SQL = f"""WITH {_APPS}
SELECT status, count(*)::BIGINT AS count FROM apps WHERE status IS NOT NULL GROUP BY status ORDER BY count DESC, status"""

# Reference SQL (DuckDB) of profile_sample with n = 3.
PROFILE_SAMPLE_SQL = f"""WITH {_APPS}
SELECT * FROM apps ORDER BY {", ".join(c + " NULLS FIRST" for c in CLEAN_COLUMNS)} LIMIT 3"""
