"""Job postings that repeat one already applied for, under another link or title.

Texts are compared by their sequences of three words. MinHash signatures, cut
into bands, find the pairs worth comparing; a band matches by chance only where
texts are alike anyway, so a common phrase never brings everybody together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.cleaning import clean_status
from hirelens.sources.notes import computed_once, kept_notes, key_value, sections

SEQUENCE_WORDS = 3
LEAST_SIMILARITY = 0.8
# Texts with a similarity of 0.8 share one of 16 bands of 4 in 99.98% of cases.
BANDS = 16
BAND_ROWS = 4


def words(text: Column) -> Column:
    """The lower-cased runs of letters and digits, in their order."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{Nd}]+"), "")


def details(notes: DataFrame) -> DataFrame:
    """note_path, status and ``text`` (what the Details sections say) of each note with a status key."""
    return kept_notes(notes).select(
        "note_path", clean_status(key_value(F.col("fm"), "status")).alias("status"),
        F.array_join(sections(F.col("content"), "Details"), "\n").alias("text"))


def _sequences(found: str) -> Column:
    """The distinct word sequences of a column of words."""
    starts = F.sequence(F.lit(1), F.size(found) - SEQUENCE_WORDS + 1)
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(found, i, SEQUENCE_WORDS), " ")))


def _digest(text: Column) -> Column:
    """The first 16 bytes of a text's SHA-256."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def comparable(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``words`` of ``text`` in its place and their digest ``text_id``; shorter texts are left out."""
    found = computed_once(rows, words(F.col("text")).alias("words")).drop("text").where(F.size("words") >= SEQUENCE_WORDS)
    return found.withColumn("text_id", _digest(F.array_join("words", " ")))


def _texts(rows: DataFrame) -> DataFrame:
    """(key, text) of each distinct text: a number, since each band repeats it, and the words in one string.

    Among ten million texts, two share a number in fewer than one of 100,000 cases; one of them is then left out.
    """
    return rows.select(F.xxhash64("text_id").alias("key"), F.array_join("words", " ").alias("text")).dropDuplicates(["key"])


def _bands(texts: DataFrame) -> DataFrame:
    """(key, band) of each text."""
    split = computed_once(texts, F.split("text", " ").alias("words"))
    hashes = F.transform(_sequences("words"), lambda s: F.xxhash64(s))
    hashed = computed_once(split.select("key", "words"), hashes.alias("hashes"))
    least = F.transform(F.sequence(F.lit(1), F.lit(BANDS * BAND_ROWS)),
                        lambda seed: F.array_min(F.transform("hashes", lambda h: F.xxhash64(h, seed))))
    signed = computed_once(hashed.select("key", "hashes"), least.alias("least"))
    return signed.select("key", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.xxhash64(band, F.slice("least", band * BAND_ROWS + 1, BAND_ROWS)))).alias("band"))


def similar_texts(postings: DataFrame, notes: DataFrame, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """(posting_text, note_text, similarity) of distinct texts, by their ``text_id``.

    ``similarity`` is the number of word sequences in both texts over that in
    either. Both inputs come from ``comparable``.
    """
    new, old = _texts(postings), _texts(notes)
    pairs = (_bands(new).withColumnRenamed("key", "new_key").join(_bands(old).withColumnRenamed("key", "old_key"), "band")
             .select("new_key", "old_key").distinct())
    found = (pairs.join(new.toDF("new_key", "new_text"), "new_key").join(old.toDF("old_key", "old_text"), "old_key")
             .select("new_text", "old_text"))
    split = computed_once(found, F.split("new_text", " ").alias("new_words"), F.split("old_text", " ").alias("old_words"))
    both = computed_once(split, _sequences("new_words").alias("new"), _sequences("old_words").alias("old"))
    shared = computed_once(both, F.size(F.array_intersect("new", "old")).alias("shared"))
    similarity = F.col("shared") / (F.size("new") + F.size("old") - F.col("shared"))
    return shared.where(similarity >= least_similarity).select(
        _digest(F.col("new_text")).alias("posting_text"), _digest(F.col("old_text")).alias("note_text"),
        similarity.alias("similarity"))


def reposted_jobs(postings: DataFrame, notes: DataFrame, similar: DataFrame) -> DataFrame:
    """posting, note_path, similarity and the note's status for each posting that repeats a note's job.

    ``similar`` is the written result of ``similar_texts``. Each posting is
    listed with every note that it repeats, also where many hold the same text.
    """
    return (similar.join(postings.select(F.col("text_id").alias("posting_text"), "posting"), "posting_text")
            .join(notes.select(F.col("text_id").alias("note_text"), "note_path", "status"), "note_text")
            .select("posting", "note_path", "similarity", "status"))
