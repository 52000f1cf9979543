"""Notes renamed between exports, matched by what they say.

A renamed note looks like one deleted and one new application. Both carry much
the same role, company, dates and link, though some fields may have been filled
in, cleared or mistyped in between. Two names are compared when they alone, of
all vanished and all new ones, share some combination of fields; so a common
company or role never leads to a comparison of everybody with everybody.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.cleaning import CLEAN_COLUMNS, normalize_applications, trim_spaces

# Combinations of fields that may single out an application.
SINGLED_OUT_BY = [
    ("source_url",), ("company", "application_date"), ("role", "application_date"), ("role", "company", "application_date"),
    ("role", "company", "interview_date"), ("role", "company", "end_date"), ("role", "company", "salary"),
    ("company", "application_date", "end_date"), ("role", "application_date", "end_date"),
    ("role", "company", "application_date", "status"), ("role", "company", "application_date", "salary"),
    ("role", "company", "application_date", "interview_date"), ("role", "company", "application_date", "end_date"),
]
# Points for a field on which both agree, and for one on which they differ.
AGREE = {"source_url": 4, "salary": 3, "application_date": 2, "interview_date": 1, "end_date": 1, "role": 1, "company": 1}
DIFFER = {"source_url": -2, "application_date": -4, "role": -2, "company": -2}
LEAST_POINTS = 3


def _known_on_one_side(prior_exports: DataFrame, snapshot: DataFrame) -> DataFrame:
    """filename, is_new and the distinct ``versions`` of each name that only one of the two inputs has."""
    fields = F.struct(*[c for c in CLEAN_COLUMNS if c != "filename"])
    rows = normalize_applications(prior_exports).select("filename", fields.alias("version"), F.lit(False).alias("is_new"))
    rows = rows.unionByName(normalize_applications(snapshot).select("filename", fields.alias("version"), F.lit(True).alias("is_new")))
    names = rows.groupBy("filename").agg(F.min("is_new").alias("is_new"), F.max("is_new").alias("in_snapshot"),
                                         F.collect_set("version").alias("versions"))
    # Joins by name ask for this too; asked here, it lets Spark shuffle the names once for all their uses.
    return names.where("filename IS NOT NULL AND is_new = in_snapshot").drop("in_snapshot")


def _points(old: Column, new: Column) -> Column:
    """How well two notes' versions agree; a field that one of them lacks counts for nothing."""
    def of(field: str) -> Column:
        before, after = (F.filter(F.transform(side, lambda v: v[field]), lambda x: x.isNotNull()) for side in (old, new))
        return (F.when((F.size(before) == 0) | (F.size(after) == 0), 0)
                .when(F.arrays_overlap(before, after), AGREE[field]).otherwise(DIFFER.get(field, 0)))
    return reduce(add, map(of, AGREE))


def note_renames(prior_exports: DataFrame, snapshot: DataFrame) -> DataFrame:
    """(old_filename, new_filename) of notes that the snapshot has under another name.

    Each name is in one pair at most. Of several partners the one with the most
    agreement wins, then the first by name. Repeated rows change nothing.
    """
    names = _known_on_one_side(prior_exports, snapshot)
    rows = names.select("filename", "is_new", F.explode("versions").alias("v")).select("filename", "is_new", "v.*")
    keys = [F.when(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in fields]), F.xxhash64(F.lit(i), *fields))
            for i, fields in enumerate(SINGLED_OUT_BY)]
    keyed = rows.select("filename", "is_new", F.explode(F.array(*keys)).alias("key")).where("key IS NOT NULL")
    # The least and the greatest name of each side tell whether it has just one.
    sides = {f"{least}_{side}": pick(F.when(F.col("is_new") == is_new, F.col("filename")))
             for side, is_new in (("old", False), ("new", True)) for least, pick in (("first", F.min), ("last", F.max))}
    alone = keyed.groupBy("key").agg(*[value.alias(name) for name, value in sides.items()]).where(
        "first_old = last_old AND first_new = last_new")
    pairs = alone.select(F.col("first_old").alias("old_filename"), F.col("first_new").alias("new_filename")).distinct()

    old = names.where("NOT is_new").select(F.col("filename").alias("old_filename"), F.col("versions").alias("old"))
    new = names.where("is_new").select(F.col("filename").alias("new_filename"), F.col("versions").alias("new"))
    scored = pairs.join(old, "old_filename").join(new, "new_filename").select(
        "old_filename", "new_filename", _points(F.col("old"), F.col("new")).alias("points")).where(F.col("points") >= LEAST_POINTS)
    best = {name: F.row_number().over(Window.partitionBy(name).orderBy(F.desc("points"), other)) for name, other in (
        ("old_filename", "new_filename"), ("new_filename", "old_filename"))}
    return scored.select("old_filename", "new_filename", best["old_filename"].alias("a"), best["new_filename"].alias("b")).where(
        "a = 1 AND b = 1").select("old_filename", "new_filename")


def under_new_names(prior_exports: DataFrame, renames: DataFrame) -> DataFrame:
    """The export history with each renamed note under its new name; other names stay as they were written."""
    names = renames.select(F.col("old_filename").alias("_old"), F.col("new_filename").alias("_new"))
    joined = prior_exports.join(names, trim_spaces("filename") == F.col("_old"), "left")
    return joined.withColumn("filename", F.coalesce("_new", "filename")).select(*prior_exports.columns)
