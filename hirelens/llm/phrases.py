"""Frequent phrases and collocations, counted with an FM-index per shard.

Each task turns the texts that it reads into a few shards: one long row of word
numbers with a mark between phrases' pieces, sorted by what follows each place
and, for a second index, by what precedes it. In these orders a phrase is an
interval, and so is the phrase with one more word before or after it.

Phrases grow by one word a round. Every shard extends the phrases it has to the
left and to the right; where a left and a right extension meet, the longer
phrase has both its shorter ones among the frequent phrases. Counts are summed
across shards, and only what is frequent in total grows further.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.common import documents, written

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
UNKNOWN_LANG = "und"
# Words and marks that one index covers, and bytes of text that are split at once.
SHARD_TOKENS = 1 << 22
SLICE_BYTES = 1 << 22
# An index is kept in rows of so many places or words.
ROW_PLACES = 1 << 17
# A place among all shards is a number: the task, its shard and the place there.
SHARDS_BITS, PLACES_BITS = 12, 30
# Parts in which each language's phrases are ranked before they meet.
RANKING_PARTS = 64

# A-Z become lower case, characters that end a piece a full stop, tabs spaces.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_LETTERS = bytes.maketrans(bytes(range(65, 91)) + _ENDS + b"\t", bytes(range(97, 123)) + b"." * len(_ENDS) + b" ")
_INDEX = ("shard long, part long, words array<struct<lang string, word binary, start long, n long>>, "
          "before binary, after binary")
_BATCHED = "spark.sql.parquet.enableVectorizedReader"
_GROWN = "shard long, start long, mirrored long, n long, prefix long, suffix long"


def tokens(text: bytes) -> Iterator[list[bytes]]:
    """Words, with a full stop for each end of a piece; long texts in slices that end with a piece."""
    text, at = text.translate(_LETTERS), 0
    while at < len(text):
        end = len(text)
        if end - at > SLICE_BYTES:
            cut = text.rfind(b".", at, at + SLICE_BYTES)
            cut = cut if cut >= 0 else text.find(b".", at + SLICE_BYTES)
            end = cut + 1 or end
        yield text[at:end].replace(b".", b" . ").split()
        at = end


def sorted_places(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``symbols``, read in a circle, ordered by the ``depth`` symbols that start there."""
    # As many symbols as fit make up the first key; sorted keys then double their reach.
    base, key, known = int(symbols.max()) + 1, symbols.astype(np.int64), 1
    while known < depth and base ** (known + 1) < 1 << 62:
        key = key * base + np.roll(symbols, -known)
        known += 1
    while True:
        order = np.argsort(key)
        if known >= depth:
            return order
        ordered = key[order]
        rank = np.empty(len(key), np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        step = min(known, depth - known)
        key = rank * (int(rank.max()) + 1) + np.roll(rank, -step)
        known += step


def transform(symbols: np.ndarray, depth: int) -> np.ndarray:
    """The Burrows-Wheeler transform: the symbol before each place, in the places' order."""
    return symbols[sorted_places(symbols, depth) - 1]


def _stored(symbols: np.ndarray) -> bytes:
    """The first bytes of all symbols, then the second ones and so on, compressed."""
    return pa.compress(np.ascontiguousarray(symbols.view(np.uint8).reshape(-1, 4).T), "zstd", asbytes=True)


def _restored(stored: pa.Scalar) -> np.ndarray:
    planes = pa.CompressedInputStream(pa.BufferReader(stored.as_buffer()), "zstd").read()
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view(np.int32).ravel()


def _index_rows(shard: int, texts: dict[str, list[pa.Array]], depth: int) -> Iterator[pa.RecordBatch]:
    words, parts, known = [], [np.zeros(1, np.int32)], 1
    for lang, arrays in texts.items():
        coded = pa.concat_arrays(arrays).dictionary_encode()
        found = coded.dictionary.to_pylist()
        # Symbol 0 ends pieces; words follow, language by language.
        numbers = np.arange(known, known + len(found), dtype=np.int32)
        if b"." in found:
            stop = found.index(b".")
            numbers[stop:] -= 1
            numbers[stop] = 0
            del found[stop]
        parts.append(numbers[coded.indices.to_numpy()])
        words += [(lang, word) for word in found]
        known += len(found)
    symbols = np.concatenate(parts)
    counts = np.bincount(symbols, minlength=known)
    # Small numbers for common words take less room.
    common = np.concatenate([[0], 1 + np.argsort(-counts[1:], kind="stable")])
    numbers = np.empty(known, np.int32)
    numbers[common] = np.arange(known)
    symbols, counts, words = numbers[symbols], counts[common], [words[i - 1] for i in common[1:].tolist()]
    starts = np.cumsum(counts) - counts
    before, after = transform(symbols, depth), transform(symbols[::-1], depth)
    kind = pa.list_(pa.struct([("lang", pa.string()), ("word", pa.binary()), ("start", pa.int64()), ("n", pa.int64())]))
    for part, at in enumerate(range(0, len(symbols), ROW_PLACES)):
        rows = range(at, min(at + ROW_PLACES, len(words)))
        listed = [{"lang": words[i][0], "word": words[i][1], "start": int(starts[i + 1]), "n": int(counts[i + 1])}
                  for i in rows]
        places = (pa.array([_stored(order[at: at + ROW_PLACES])], pa.binary()) for order in (before, after))
        yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([part]), pa.array([listed], kind), *places],
                                         ["shard", "part", "words", "before", "after"])


def _index_batches(batches: Iterator[pa.RecordBatch], depth: int, shard_tokens: int) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << SHARDS_BITS
    texts, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            for found in tokens(text.as_py()):
                # Texts do not continue one another.
                texts[lang].append(pa.array([*found, b"."], pa.binary()))
                size += len(found) + 1
                if size >= shard_tokens:
                    yield from _index_rows(shard, texts, depth)
                    shard, texts, size = shard + 1, defaultdict(list), 0
    if size:
        yield from _index_rows(shard, texts, depth)


def extended(before: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every interval with one more symbol in front: (start, size, interval it comes from, symbol), by start.

    The places before an interval's places keep their order, so those with the
    same symbol lie side by side where that symbol's own interval begins.
    """
    order = np.argsort(before, kind="stable")
    moved = np.empty(len(before), np.int64)
    moved[order] = np.arange(len(before))
    offsets = np.cumsum(sizes) - sizes
    inside = np.repeat(starts - offsets, sizes) + np.arange(int(sizes.sum()))
    source = np.full(len(before), -1, np.int64)
    source[moved[inside]] = np.repeat(np.arange(len(starts)), sizes)
    symbols = before[order]
    bounds = np.flatnonzero((source[1:] != source[:-1]) | (symbols[1:] != symbols[:-1])) + 1
    start = np.concatenate([[0], bounds])
    size = np.diff(np.concatenate([start, [len(before)]]))
    known = source[start] >= 0
    start, size = start[known], size[known]
    return start, size, source[start], symbols[start]


def grow(before: np.ndarray, after: np.ndarray, starts: np.ndarray, mirrored: np.ndarray,
         sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Phrases one word longer whose first and last words leave two of the given phrases.

    A phrase is ``sizes`` places from ``starts`` on in the forward order and from
    ``mirrored`` on in that of the reversed text. Returns both starts, the size,
    and the numbers of the phrases without the last and without the first word.
    """
    left, _, suffix, symbol = extended(before, starts, sizes)
    left, suffix = left[symbol > 0], suffix[symbol > 0]
    mirror, size, prefix, symbol = extended(after, mirrored, sizes)
    # A right extension begins in its phrase's interval behind those by smaller symbols.
    by_phrase = np.argsort(prefix, kind="stable")
    passed = np.cumsum(size[by_phrase]) - size[by_phrase]
    phrases, first = np.unique(prefix[by_phrase], return_index=True)
    right = np.empty(len(size), np.int64)
    right[by_phrase] = starts[prefix[by_phrase]] + passed - np.repeat(
        passed[first], np.diff(np.concatenate([first, [len(size)]])))
    words = np.flatnonzero(symbol > 0)
    start, i, j = np.intersect1d(left, right[words], assume_unique=True, return_indices=True)
    j = words[j]
    return start, mirror[j], size[j], prefix[j], suffix[i]


def _grow_shard(index: pa.Table, phrases: pa.Table) -> pa.Table:
    names = [field.split()[0] for field in _GROWN.split(", ")]
    if not index.num_rows or not phrases.num_rows:
        return pa.table({name: pa.array([], pa.int64()) for name in names})
    index = index.sort_by("part")
    before, after = (np.concatenate([_restored(part) for part in index.column(c)]) for c in ("before", "after"))
    ids, starts, mirrored, sizes = (phrases.column(c).to_numpy() for c in ("id", "start", "mirrored", "n"))
    start, mirror, size, prefix, suffix = grow(before, after, starts, mirrored, sizes)
    shard = np.full(len(start), index.column("shard")[0].as_py())
    return pa.table(dict(zip(names, (shard, start, mirror, size, ids[prefix], ids[suffix]))))


@contextmanager
def _rows_read_singly(spark: SparkSession):
    """Spark reads stored rows one by one inside the block; batches of thousands of long values would fill its memory."""
    before = spark.conf.get(_BATCHED)
    spark.conf.set(_BATCHED, "false")
    try:
        yield
    finally:
        spark.conf.set(_BATCHED, before)


def frequent_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                     shard_tokens: int = SHARD_TOKENS) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words that occur ``min_count`` times in a language, and words per language.

    The first table has lang, phrase, words (their number), a (occurrences,
    overlaps included), heads and tails (occurrences of the phrase's first 1, 2,
    ... words, and of what follows these), and contained: whether a longer
    frequent phrase holds it and occurs as often. The second has lang and n.
    Null texts have no words, a null lang is ``und``, and repeated rows count again.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANG)).alias("lang"),
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    index = written(texts.mapInArrow(
        partial(_index_batches, depth=max_words, shard_tokens=shard_tokens), _INDEX), "phrase_index")
    words = index.select("shard", F.inline("words"))
    # A word or phrase has one row per shard, which its total joins here, so that
    # rare ones are never stored. Its first place of all names it.
    place = F.shiftleft("shard", PLACES_BITS) + F.col("start")

    def frequent(rows: DataFrame, *by: str) -> DataFrame:
        everywhere = Window.partitionBy(*by)
        return rows.withColumns({"a": F.sum("n").over(everywhere), "id": F.min(place).over(everywhere)}).where(
            F.col("a") >= min_count)

    with _rows_read_singly(docs.sparkSession):
        per_lang = written(words.groupBy("lang").agg(F.sum("n").alias("n")), "words")
        found = written(frequent(words, "lang", "word").withColumn("mirrored", F.col("start")), "frequent_words")
    none, word = F.array().cast("array<bigint>"), F.col("word").cast("string")
    level = found.select("id", "lang", word.alias("phrase"), word.alias("last"), "a", none.alias("heads"),
                         none.alias("tails")).distinct()
    levels = []
    for length in range(2, max_words + 1):
        # Spark tells the two sides of a cogroup apart by their columns.
        known = found.select(F.col("shard").alias("in_shard"), "id", "start", "mirrored", "n")
        grown = index.drop("words").groupBy("shard").cogroup(known.groupBy("in_shard")).applyInArrow(_grow_shard, _GROWN)
        with _rows_read_singly(docs.sparkSession):
            found = written(frequent(grown, "prefix", "suffix"), "grown")
        totals = found.select("id", "prefix", "suffix", "a").distinct()
        head = level.select(F.col("id").alias("prefix"), "lang", F.col("phrase").alias("front"),
                            F.col("a").alias("head"), "heads")
        tail = level.select(F.col("id").alias("suffix"), "last", F.col("a").alias("tail"), "tails")
        longer = written(totals.join(head, "prefix").join(tail, "suffix").select(
            "id", "lang", F.concat_ws(" ", "front", "last").alias("phrase"), "last", "a",
            F.concat("heads", F.array("head")).alias("heads"), F.concat(F.array("tail"), "tails").alias("tails"),
            F.when(F.col("a") == F.col("head"), F.col("prefix")).alias("same_front"),
            F.when(F.col("a") == F.col("tail"), F.col("suffix")).alias("same_back")), "phrases")
        levels.append(_marked(level, longer, length - 1))
        level = longer
    levels.append(_marked(level, None, max_words))
    phrases = levels[0]
    for more in levels[1:]:
        phrases = phrases.unionByName(more)
    return phrases, per_lang


def _marked(level: DataFrame, longer: DataFrame | None, length: int) -> DataFrame:
    """The phrases of one length, with ``contained`` read off those one word longer."""
    columns = ["lang", "phrase", F.lit(length).alias("words"), "a", "heads", "tails"]
    if longer is None:
        return level.select(*columns, F.lit(False).alias("contained"))
    inside = longer.select(F.explode(F.array("same_front", "same_back")).alias("id")).where(
        "id IS NOT NULL").distinct().withColumn("inside", F.lit(True))
    return level.join(inside, "id", "left").select(*columns, F.col("inside").isNotNull().alias("contained"))


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP,
                 shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Each language's ``top`` phrases whose words keep company more often than chance would have it.

    A phrase is cut in two where that makes it least surprising; ``score`` is
    1000 times its occurrences ``a`` times all words ``n``, over the occurrences
    ``l`` and ``r`` of its parts, rounded down. Phrases that a longer one holds
    each time are left out. Equal scores are ranked by ``a``, then by phrase.
    Products are exact for up to 10 ** 15 words.
    """
    phrases, per_lang = frequent_phrases(docs, max_words, min_count, shard_tokens)
    cuts = F.expr("""array_min(transform(heads, (l, i) -> struct(
        CAST(a AS DECIMAL(15, 0)) * CAST(1000 * n AS DECIMAL(21, 0))
          div (CAST(l AS DECIMAL(15, 0)) * CAST(tails[i] AS DECIMAL(15, 0))) AS score, i AS i, l AS l, tails[i] AS r)))""")
    scored = phrases.where("words > 1 AND NOT contained").join(per_lang, "lang").select(
        "lang", "phrase", "a", "n", cuts.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS)))
    first = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(
        F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language in the ``documents`` table."""
    return collocations(documents(spark, tables_dir))
