"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.session import shuffles_dropped, work_dir
from hirelens.sources.tables import read_table

# Words are maximal runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, tables_dir, "documents")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is referred to."""
    return F.element_at(F.transform(F.array(value), use), 1)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in a fresh shared folder, read back.

    Later steps read finished files, so a lost executor costs no more than its
    own running tasks, and nothing before this point is computed twice.
    """
    spark = df.sparkSession
    path = work_dir(spark, f"llm/{name}", fresh=True)
    with shuffles_dropped(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``written`` made, once nothing will read them again."""
    for table in tables:
        for folder in {file.rpartition("/")[0] for file in table.inputFiles()}:
            store, path = fs.FileSystem.from_uri(folder)
            store.delete_dir(path)


def text_key(text: Column) -> Column:
    """Tells apart rows that share a doc_id but not the text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def only_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose (doc_id, text_key) is in ``chosen``, one for each such pair.

    Rows that repeat both the id and the text are the same document; one stays.
    """
    ident = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    keyed = docs.withColumns({"__ident": ident, "__text": text_key(F.col("text"))})
    keys = chosen.select(ident.alias("__ident"), F.col("text_key").alias("__text")).distinct()
    keyed = keyed.join(keys, ["__ident", "__text"], "left_semi").dropDuplicates(["__ident", "__text"])
    return keyed.select(*docs.columns)
