"""Quality rules whose limits follow the data.

Each text is measured once with SQL functions. Mergeable quantile sketches of
the measures, one per language and source, give each group its own limits;
small groups use their language's merged sketch. A document is rejected for
too few words, for mostly repeated text, or for a measure far outside the
range that is usual in its group. Limits are fences around the middle half of
the group, not fixed shares, so a group without outliers loses nothing. Where
most texts share one value, such as no symbols, the spread of the group's upper
part sets the width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.common import WORD, bind, documents, written

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Fences lie this many times the interquartile range beyond the quartiles.
FENCE = 6.0
# Groups with fewer documents are judged by their language.
MIN_GROUP = 100
# Kept items of a sketch; ranks are off by about 1 / 1000.
SKETCH_SIZE = 2000
# In a bell-shaped measure this quantile lies three quarters of the interquartile
# range above the median. Outliers move it only if they are more than a seventh.
UPPER = 0.85
# Least width of each measure, against noise where nearly all texts are alike.
MEASURES = {"word_length": 0.1, "symbol_share": 0.005, "dup_line_share": 0.03, "repeat_share": 0.01}
# One line that a short text repeats, with its words, is no reason to reject it.
FREE_LINES, FREE_WORDS = 1, 20


def _neighbours_equal(sorted_items: Column, same, pick) -> Column:
    """``pick`` of each item of a sorted array that equals the item before or after it."""
    pairs = F.zip_with(
        sorted_items, F.slice(sorted_items, 2, F.greatest(F.size(sorted_items) - 1, F.lit(0))),
        lambda a, b: F.when(same(a, b), F.array(pick(a), pick(b))).otherwise(F.array()))
    return F.array_distinct(F.flatten(pairs))


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more in ``words``.

    Window hashes with their positions in the low 31 bits are sorted, which
    brings equal windows together; only those are then compared as text.
    """
    last = F.greatest(F.size(words) - 2, F.lit(0))
    position = F.lit((1 << 31) - 1).cast("long")
    hashed = F.sort_array(F.transform(
        F.slice(words, 1, last),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))
        .bitwiseAND(F.lit(-1 << 31)).bitwiseOR(i.cast("long"))))
    alike = bind(hashed, lambda h: _neighbours_equal(
        h, lambda a, b: F.shiftright(a, 31) == F.shiftright(b, 31),
        lambda a: a.bitwiseAND(position).cast("int")))
    windows = F.sort_array(F.transform(alike, lambda i: F.struct(
        F.concat_ws(" ", F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("window"), i.alias("at"))))
    starts = bind(windows, lambda w: _neighbours_equal(
        w, lambda a, b: a["window"] == b["window"], lambda a: a["at"]))
    return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))


def measures(text: Column) -> Column:
    """A struct of counts over the whole ``text``; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    of_words = bind(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_words(words).cast("long").alias("n_repeat_words")))
    of_lines = bind(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), lambda lines: F.struct(
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines")))
    return F.struct(
        of_words.alias("words"), of_lines.alias("lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))


def _measured(docs: DataFrame, carried: list[str]) -> DataFrame:
    """One row per document: the carried columns as ``row``, group, counts and derived measures."""
    df = docs.select(
        F.struct(*carried).alias("row"), F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"), measures(F.col("text")).alias("m"))
    df = df.select(
        "row", "lang", "source", F.col("m.words.n_words"), F.col("m.words.word_chars"), F.col("m.n_symbols"),
        F.col("m.lines.n_dup_lines"), F.col("m.words.n_repeat_words"), F.col("m.lines.n_lines"))
    share = lambda part, whole, free=0: F.coalesce(
        F.try_divide(F.greatest(F.col(part) - free, F.lit(0)), F.col(whole)), F.lit(0.0))
    return written(df.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        "word_length": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines", FREE_LINES),
        "repeat_share": share("n_repeat_words", "n_words", FREE_WORDS)}), "quality")


def group_limits(measured: DataFrame) -> DataFrame:
    """Lowest and highest usual value of each measure for each (lang, source)."""
    sketches = measured.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *(F.kll_sketch_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES))
    # Both levels are read from one small table, so their sketches agree.
    sketches = written(sketches, "sketches")
    languages = sketches.groupBy("lang").agg(
        *(F.kll_merge_agg_double(m, SKETCH_SIZE).alias(f"all_{m}") for m in MEASURES))
    both = sketches.alias("s").join(languages.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
    limits = []
    for name, least in MEASURES.items():
        sketch = F.when(F.col("n") >= MIN_GROUP, F.col(name)).otherwise(F.col(f"all_{name}"))
        low, middle, high, upper = (
            F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75, UPPER))
        reach = FENCE * F.greatest(high - low, upper - middle, F.lit(least))
        limits += [(low - reach).alias(f"low_{name}"), (high + reach).alias(f"high_{name}")]
    return both.select(F.col("s.lang").alias("g_lang"), F.col("s.source").alias("g_source"), *limits)


def judge(docs: DataFrame, carried: list[str]) -> DataFrame:
    """``carried`` columns (in the struct ``row``), counts, ``base_failed`` and ``kept``.

    Every row gets a verdict: null texts count as empty and fail, null
    languages and sources form groups of their own, and repeated rows are each
    judged. An empty table gives an empty result.
    """
    measured = _measured(docs, carried)
    limits = group_limits(measured)
    joined = measured.join(
        limits, F.col("lang").eqNullSafe(F.col("g_lang")) & F.col("source").eqNullSafe(F.col("g_source")), "left")
    usual = F.lit(True)
    for name in MEASURES:
        usual &= F.col(name).between(F.col(f"low_{name}"), F.col(f"high_{name}"))
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True)))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document of the ``documents`` table."""
    return judge(documents(spark, tables_dir), ["doc_id"]).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    return judge(docs, docs.columns).where("kept").select("row.*")
