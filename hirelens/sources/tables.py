"""Loading the stored tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` (filters and projections push down)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest raw snapshot, nine STRING columns."""
    return read_table(spark, tables_dir, "job_applications")


def read_prior_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier raw snapshots with their export time."""
    return read_table(spark, tables_dir, "prior_exports")


def read_notes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notes as rows of (note_path, content, modified_at)."""
    return read_table(spark, tables_dir, "application_notes")
