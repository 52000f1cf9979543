"""What users write below a note's front matter: dated timeline entries and details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.cleaning import cleaned_columns, parse_iso_date
from hirelens.functions.predicates import count_where, is_interview, is_submitted
from hirelens.sources.notes import computed_once, kept_notes, note_fields, note_name, sections

# A list item that starts with a date; the rest of the line is its text.
ENTRY_PATTERN = r"(?dmU)^- +[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[^\S\n][^\n]*)?$"


def _without(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, "")


def note_timeline_entries(notes: DataFrame) -> DataFrame:
    """The dated list items of each note's Timeline sections, numbered in their order.

    An entry whose date names no real day keeps its text and has no date.
    """
    entries = F.flatten(F.transform(
        sections(F.col("content"), "Timeline"),
        lambda section: F.regexp_extract_all(section, F.lit(ENTRY_PATTERN), F.lit(0))))
    lines = kept_notes(notes).select("note_path", F.posexplode(entries).alias("at", "line"))
    item = _without(F.col("line"), r"^- +")
    text = _without(F.substring(item, 11, 1 << 30), r"(?U)^\s*[—–-]?\s*|\s+\z")
    return lines.select(
        "note_path", (F.col("at") + 1).cast("long").alias("entry_no"),
        parse_iso_date(F.substring(item, 1, 10)).alias("entry_date"), F.nullif(text, F.lit("")).alias("entry_text"))


def interview_keywords(notes: DataFrame) -> DataFrame:
    """Words in the Details sections of submitted notes, and how often those notes led to an interview.

    ``lift`` compares a word's interview rate with that of all submitted notes.
    """
    text = F.lower(F.array_join(sections(F.col("content"), "Details"), "\n"))
    words = F.array_remove(F.array_distinct(F.split(text, r"[^\p{L}\p{Nd}]+")), "")
    read = note_fields(computed_once(kept_notes(notes), words.alias("words")).drop("content"))
    submitted = read.withColumn("filename", note_name(F.col("note_path"))).select("words", *cleaned_columns()).where(
        is_submitted()).select("words", is_interview().alias("interviewed"))
    overall = submitted.agg(F.avg(F.col("interviewed").cast("int"))).scalar()
    counts = submitted.select(F.explode("words").alias("word"), "interviewed").groupBy("word").agg(
        F.count("*").alias("notes"), count_where(F.col("interviewed")).alias("interviewed"))
    return counts.withColumn("interview_rate", F.col("interviewed") / F.col("notes")).withColumn(
        "lift", F.try_divide("interview_rate", overall))
