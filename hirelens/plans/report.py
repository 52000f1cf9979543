"""The report run: every dataset behind the funnel report, written as tables.

The cleaned applications are persisted once and every dataset is computed
from them, so the raw snapshot is scanned a single time per run. Each dataset
is written with ``mode('overwrite')`` under the output folder, replacing the
previous run; row counts come back from the written Parquet footers. Datasets that an earlier run wrote under other
names stay where they are; the manifest says which belong to this run.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.cleaning import NORMALIZE_APPLICATIONS_SQL, normalize_applications
from hirelens.operators import activity, durations, profiling, status
from hirelens.session import remove_folder, work_dir

MANIFEST_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
    T.StructField("generated_at", T.StringType(), False),
])

# The nine report datasets, by name.
REPORT_DATASETS = {
    "status_overview": status.status_overview,
    "rejection_duration": durations.rejection_duration,
    "cumulative_timeline": activity.cumulative_timeline,
    "monthly_activity": activity.monthly_activity,
    "kpi_table": status.kpi_table,
    "rejection_duration_stats": durations.rejection_duration_stats,
    "rejection_histogram": lambda apps: durations.rejection_histogram(apps, bin_days=1),
    "weekday_activity": activity.weekday_activity,
    "timeline_end_labels": activity.timeline_end_labels,
}

PROFILES = {
    "profile_overview": profiling.profile_overview,
    "profile_null_counts": profiling.profile_null_counts,
    "profile_status_counts": profiling.profile_status_counts,
    "profile_sample": profiling.profile_sample,
}


def _stamp(generated_at: datetime | str) -> str:
    if isinstance(generated_at, str):
        return generated_at[:16]
    return generated_at.strftime("%Y-%m-%d %H:%M")


def _write_all(spark: SparkSession, apps: DataFrame, out_dir: str, datasets: dict,
               parallel_jobs: int = 4) -> dict[str, int]:
    """Write each dataset under ``out_dir`` and return the row count written for it.

    Results go to a folder of this run first and replace the earlier output
    once all are there, so a query that fails changes nothing. The datasets are
    independent small aggregates of the persisted rows, so their jobs are
    submitted from a few threads at once and share the executors.
    """
    staged = work_dir(spark, "report_run", fresh=True)

    def compute(name: str) -> int:
        path = f"{staged}/{name}"
        datasets[name](apps).write.parquet(path)
        return spark.read.parquet(path).count()

    def publish(name: str) -> None:
        spark.read.parquet(f"{staged}/{name}").write.mode("overwrite").parquet(os.path.join(out_dir, name))

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        counts = dict(zip(datasets, pool.map(compute, datasets)))
        list(pool.map(publish, datasets))
    remove_folder(staged)
    return counts


def _datasets(extra: dict[str, Callable[[DataFrame], DataFrame] | str] | None) -> dict:
    """The report's datasets and the caller's own, each a function of the applications or a SQL file."""
    own = {name: query if callable(query) else partial(sql_file_query, sql_path=query)
           for name, query in (extra or {}).items()}
    if taken := own.keys() & REPORT_DATASETS.keys() | own.keys() & {"profile"}:
        raise ValueError(f"names already in the report: {', '.join(sorted(taken))}")
    return REPORT_DATASETS | own


def report_sink(apps: DataFrame, out_dir: str, generated_at: datetime | str,
                extra: dict[str, Callable[[DataFrame], DataFrame] | str] | None = None) -> DataFrame:
    """Write the report datasets under ``out_dir``; return the manifest.

    ``extra`` adds datasets by name: a function of the cleaned applications, or
    the path of a SQL file that reads the view ``applications``.
    """
    spark, datasets = apps.sparkSession, _datasets(extra)
    cached = apps.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = _write_all(spark, cached, out_dir, datasets)
    finally:
        cached.unpersist()
    stamp = _stamp(generated_at)
    rows = [(name, int(counts[name]), stamp) for name in datasets]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def funnel_report(raw: DataFrame, out_dir: str, generated_at: datetime | str,
                  extra: dict[str, Callable[[DataFrame], DataFrame] | str] | None = None) -> DataFrame:
    """Clean and profile the raw snapshot, write the report datasets, return the manifest.

    Profiles are written beside the datasets under ``out_dir/profile``;
    ``extra`` adds datasets as in ``report_sink``.
    """
    spark, datasets = raw.sparkSession, _datasets(extra)
    apps = normalize_applications(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        profiles = {f"profile/{name}": profile for name, profile in PROFILES.items()}
        counts = _write_all(spark, apps, out_dir, profiles | datasets)
    finally:
        apps.unpersist()
    stamp = _stamp(generated_at)
    rows = [(name, int(counts[name]), stamp) for name in datasets]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


# Saved queries that a report with user queries runs unless told otherwise.
SAVED_QUERIES = ("summary_stats", "submissions_by_weekday", "rejections_by_weekday")


def report_with_user_queries(raw: DataFrame, out_dir: str, generated_at: datetime | str,
                             queries: dict[str, str] | None = None) -> DataFrame:
    """The whole report with one more dataset for each of the user's ``queries``.

    ``queries`` maps names to SQL over the view ``applications``; the default is
    the bundled ``SAVED_QUERIES``. The manifest tells which datasets are the user's.
    """
    if queries is None:
        queries = {name: Path(bundled_sql(name)).read_text(encoding="utf-8") for name in SAVED_QUERIES}
    manifest = funnel_report(raw, out_dir, generated_at,
                             {name: partial(sql_file_query, sql_text=text) for name, text in queries.items()})
    return manifest.select("dataset", (~F.col("dataset").isin(*REPORT_DATASETS)).alias("user_added"),
                           "row_count", "generated_at")


def sql_file_query(apps: DataFrame, sql_path: str | None = None, sql_text: str | None = None) -> DataFrame:
    """Run saved Spark SQL against ``apps`` exposed as the view ``applications``."""
    if sql_text is None:
        if sql_path is None:
            raise ValueError("give sql_path or sql_text")
        with open(sql_path, encoding="utf-8") as fh:
            sql_text = fh.read()
    apps.createOrReplaceTempView("applications")
    return apps.sparkSession.sql(sql_text)


def bundled_sql(name: str) -> str:
    """Path of a SQL file shipped with the library (``hirelens/plans/sql``)."""
    return os.path.join(os.path.dirname(__file__), "sql", f"{name}.sql")


# Reference SQL (DuckDB) of the bundled status_counts.sql over the cleaned snapshot.
STATUS_COUNTS_SQL = (
    "WITH applications AS (" + NORMALIZE_APPLICATIONS_SQL + ") SELECT status, count(*)::BIGINT AS applications, min(application_date) AS first_application, "
    "max(application_date) AS latest_application FROM applications GROUP BY status"
)
