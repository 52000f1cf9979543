"""Ways through the application stages, and how often they lead to an offer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.predicates import STAGES
from hirelens.operators.history import DEFAULT_SNAPSHOT_TIME, all_versions, chosen_versions
from hirelens.session import ensure_checkpoint_dir

GOAL = "offer"
LEAST_SHARE = 0.001
SEPARATOR = " > "


def stage_paths(versions: DataFrame) -> DataFrame:
    """Each distinct path up to the first offer, with its ``notes`` and how many of them got one (``offers``).

    A path is a note's stages in time order with equal neighbours merged; a note
    without known stages has an empty one.
    """
    seen = F.collect_list(F.when(F.col("status").isin(STAGES), F.struct("exported_at", "status")))
    notes = versions.groupBy("filename").agg(F.sort_array(seen).alias("seen")).select(
        F.transform("seen", lambda version: version["status"]).alias("stages"))
    goal = F.array_position("stages", GOAL).cast("int")
    cut = notes.select(F.when(goal > 0, F.slice("stages", 1, goal - 1)).otherwise(F.col("stages")).alias("stages"),
                       (goal > 0).cast("long").alias("offer"))
    merged = F.filter("stages", lambda stage, i: (i == 0) | (stage != F.get("stages", i - 1)))
    return cut.groupBy(merged.alias("path")).agg(F.count("*").alias("notes"), F.sum("offer").alias("offers"))


def offer_paths(prior_exports: DataFrame, snapshot: DataFrame, snapshot_time: str = DEFAULT_SNAPSHOT_TIME,
                least_share: float = LEAST_SHARE) -> DataFrame:
    """Stage sequences that at least ``least_share`` of all notes went through, with their share of offers.

    Other stages may lie between those of a sequence. Sequences grow by one stage
    a round, each from the place where it first ends in a path, and only frequent
    ones grow on, since a longer one is never more common. All work is on distinct
    paths, of which there are few.

    Columns: pattern, stages, notes, offers, offer_rate.
    """
    ensure_checkpoint_dir(prior_exports.sparkSession)
    paths = stage_paths(chosen_versions(all_versions(prior_exports, snapshot, snapshot_time))).checkpoint()
    least = least_share * (paths.agg(F.sum("notes")).first()[0] or 0)
    ends = paths.withColumns({"pattern": F.lit(None).cast("string"), "at": F.lit(0)})
    found: list[DataFrame] = []
    while not found or not found[-1].isEmpty():
        rest = F.slice("path", F.col("at") + 1, F.size("path"))
        grown = ends.select("path", "notes", "offers", "pattern", "at", rest.alias("rest"),
                            F.explode(F.array_distinct(rest)).alias("stage")).select(
            "path", "notes", "offers", F.concat_ws(SEPARATOR, "pattern", "stage").alias("pattern"),
            (F.col("at") + F.array_position("rest", F.col("stage"))).cast("int").alias("at")).checkpoint()
        found.append(grown.groupBy("pattern").agg(F.sum("notes").alias("notes"), F.sum("offers").alias("offers")).where(
            F.col("notes") >= least).withColumn("stages", F.lit(len(found) + 1).cast("long")).checkpoint())
        ends = grown.join(found[-1].select("pattern"), "pattern", "left_semi")
    return reduce(DataFrame.unionByName, found).select(
        "pattern", "stages", "notes", "offers", (F.col("offers") / F.col("notes")).alias("offer_rate"))
