"""Long passages that repeat across documents, found with suffix arrays.

A passage of ``WINDOW`` bytes or more that two documents share gives both the
same *anchor*: the smallest hash among the short strings in a window. Documents
exchange anchors first. Around each anchor that different texts share, the
bytes of all windows that it stands for are cut out and brought together. There
a suffix array with common-prefix lengths is scanned with a stack, which yields
the tree of intervals with a common prefix. An interval whose suffixes are
preceded by different bytes is a maximal repeat, with all its occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.common import discard, documents, text_key, written

WINDOW = 50
ANCHOR_BYTES = 20
# Anchors in more texts than this are replaced by one key per window, so that no group of different parts is large.
COMMON_ANCHOR = 50_000
# Parts whose suffixes are sorted together; parts with one key stay together.
PARTS_AT_ONCE = 20_000
_BLOCK = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_END = b"\xff"  # stands in no UTF-8 text
# Larger than any document's id.
_NO_ID = (1 << 63) - 1


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK + WINDOW, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_MULTIPLIER), _powers(pow(_MULTIPLIER, -1, 1 << 64))


def window_anchors(block: np.ndarray) -> np.ndarray:
    """The anchor of the window that starts at each byte of ``block``."""
    n = len(block)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((block.astype(np.uint64) + np.uint64(1)) * _POWERS[:n], out=sums[1:])
    hashes = (sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * _INVERSES[: n - ANCHOR_BYTES + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    wide, width = 1, WINDOW - ANCHOR_BYTES + 1
    while wide < width:
        step = min(wide, width - wide)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        wide += step
    return hashes


def anchor_runs(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(first window, end, anchor) of runs of windows with one anchor, for one stretch of ``text`` after another."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - WINDOW + 1, _BLOCK):
        anchors = window_anchors(data[at: at + _BLOCK + WINDOW - 1])
        edges = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        starts = np.concatenate([[0], edges])
        yield starts + at, np.concatenate([edges, [len(anchors)]]) + at, anchors[starts]


def _anchor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, found = [], []
        for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text")):
            for _, _, anchors in anchor_runs(text.as_buffer() or b""):
                anchors = np.unique(anchors)
                found.append(anchors)
                keys.append(np.full(len(anchors), key, np.int64))
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(keys))], ["anchor", "text_key"])


def _shared_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by anchor and text, one for each pair whose anchor has another text too."""
    anchor, key, pending = np.zeros(0, np.int64), np.zeros(0, np.int64), False

    def shared(anchor: np.ndarray, key: np.ndarray, before: tuple) -> np.ndarray:
        """A row counts if the anchor goes on in the next row or came in the one before."""
        same_before = np.concatenate([[before[0] is not None and before[0] == anchor[0]], anchor[1:] == anchor[:-1]])
        same_after = np.concatenate([anchor[1:] == anchor[:-1], [False]])
        return same_before | same_after

    last: tuple = (None, None)
    for batch in batches:
        anchor = np.concatenate([anchor, batch.column("anchor").to_numpy()])
        key = np.concatenate([key, batch.column("text_key").to_numpy()])
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (key[1:] != key[:-1])])
        anchor, key = anchor[new], key[new]
        if len(anchor) < 2:
            continue
        # The last row waits for what follows it.
        keep = shared(anchor, key, last)[:-1]
        yield pa.RecordBatch.from_arrays([pa.array(anchor[:-1][keep]), pa.array(key[:-1][keep])], ["anchor", "text_key"])
        last = (anchor[-2], key[-2])
        anchor, key = anchor[-1:], key[-1:]
    if len(anchor) and last[0] == anchor[0]:
        yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(key)], ["anchor", "text_key"])


def shared_anchors(texts: DataFrame) -> DataFrame:
    """(anchor, text_key) for anchors that stand in two different texts or more."""
    anchors = texts.select("text_key", "text").mapInArrow(_anchor_batches, "anchor long, text_key long")
    return written(anchors.repartition("anchor").sortWithinPartitions("anchor", "text_key").mapInArrow(
        _shared_batches, "anchor long, text_key long"), "anchors")


def _part_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the bytes of all windows of a text's shared anchors."""
    longest = WINDOW - ANCHOR_BYTES + 1
    for batch in batches:
        columns = [batch.column(c) for c in ("doc_id", "text_key", "text", "anchors", "common")]
        for doc_id, text_key, text, anchors, common in zip(*columns):
            doc_id, text_key, text = doc_id.as_py(), text_key.as_py(), text.as_py()
            wanted = np.unique(anchors.values.to_numpy().view(np.uint64))
            common = common.values.to_numpy().view(np.uint64)
            for starts, ends, found in anchor_runs(text):
                chosen = np.isin(found, wanted)
                keys, parts, places = [], [], []
                for start, end, anchor, split in zip(
                        starts[chosen].tolist(), ends[chosen].tolist(), found[chosen].view(np.int64).tolist(),
                        np.isin(found[chosen], common).tolist()):
                    step = 1 if split else longest
                    for at in range(start, end, step):
                        part = text[at: min(at + step, end) + WINDOW - 1]
                        keys.append(xxhash.xxh64_intdigest(part) - (1 << 63) if split else anchor)
                        parts.append(part)
                        places.append(at)
                if parts:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, pa.int64()), pa.array(parts, pa.binary()), pa.array(np.full(len(parts), doc_id)),
                         pa.array(np.full(len(parts), text_key)), pa.array(places, pa.int64())],
                        ["key", "part", "doc_id", "text_key", "start"])


def _gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in larger batches; a batch costs some time of its own."""
    waiting, n = [], 0
    for batch in batches:
        waiting.append(batch)
        n += len(batch)
        if n >= rows:
            yield pa.concat_batches(waiting)
            waiting, n = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def suffix_array(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of at least ``WINDOW`` bytes in order: part, place in it, common prefix with the one before, byte to the left.

    The byte before a part is unknown and counts as -1.
    """
    sizes = np.array([len(p) for p in parts])
    width = int(sizes.max())
    data = np.frombuffer(_END.join(parts) + _END * (width + 1), np.uint8)
    counts = sizes - WINDOW + 1
    part = np.repeat(np.arange(len(parts)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.cumsum(sizes + 1) - sizes - 1)[part] + place
    rows = np.lib.stride_tricks.sliding_window_view(data, width)[at]
    order = np.argsort(rows.view(f"S{width}").ravel(), kind="stable")
    rows, part, place, at = rows[order], part[order], place[order], at[order]
    differ = rows[1:] != rows[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    left_over = sizes[part] - place
    common = np.minimum(common, np.minimum(left_over[1:], left_over[:-1]))
    left = np.where(place > 0, data[at - 1].astype(np.int64), -1)
    return part, place, np.concatenate([[0], common]), left


def maximal_repeats(common: np.ndarray, left: np.ndarray) -> list[tuple[int, int, int]]:
    """(length, first, end) of each interval of suffixes that is a maximal repeat of ``WINDOW`` bytes or more.

    Intervals open and close on a stack as the common prefix grows and shrinks.
    Each keeps the byte to the left of its suffixes, or None once they differ;
    unknown bytes differ from all. Only such intervals can't be extended.
    """
    repeats, stack = [], []
    lengths, lefts = common.tolist(), [None if c < 0 else c for c in left.tolist()]
    for i in np.flatnonzero(common >= WINDOW).tolist():
        # Nothing reaches from the last repeat to this one unless it is adjacent.
        if stack and stack[-1][3] != i - 1:
            _close(stack, 0, repeats)
        first, byte = i - 1, lefts[i - 1]
        closed = _close(stack, lengths[i], repeats)
        if closed:
            first, byte = closed
        if stack and stack[-1][0] == lengths[i]:
            top = stack[-1]
            if closed and top[2] != byte:
                top[2] = None
        else:
            stack.append(top := [lengths[i], first, byte, i])
        if top[2] != lefts[i]:
            top[2] = None
        top[3] = i
    _close(stack, 0, repeats)
    return repeats


def _close(stack: list, length: int, repeats: list) -> tuple | None:
    """Close the intervals longer than ``length``; the first suffix and left byte of the last one closed."""
    closed = None
    while stack and stack[-1][0] > length:
        size, first, byte, last = stack.pop()
        if closed and closed[1] != byte:
            byte = None
        if byte is None:
            repeats.append((size, first, last + 1))
        closed = first, byte
        if stack:
            stack[-1][3] = last
            if stack[-1][0] > length and stack[-1][2] != byte:
                stack[-1][2] = None
    return closed


def earlier_copies(parts: list[bytes], first_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """(part, start, end, id): these bytes of the part also stand in the document ``id``, the smallest that has them."""
    part, place, common, left = suffix_array(parts)
    counts = np.array([len(p) for p in parts]) - WINDOW + 1
    base = np.cumsum(counts) - counts
    smallest = np.repeat(first_ids, counts)
    window = base[part] + place
    repeats = np.array(maximal_repeats(common, left), np.int64).reshape(-1, 3)
    if len(repeats):
        size, first, end = repeats.T
        members = end - first
        occurrence = np.arange(members.sum()) - np.repeat(np.cumsum(members) - members - first, members)
        owner = np.repeat(np.minimum.reduceat(
            first_ids[part][occurrence], np.cumsum(members) - members), members)
        # A repeat of some length covers so many windows of each occurrence.
        windows = np.repeat(size - WINDOW + 1, members)
        covered = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        np.minimum.at(smallest, np.repeat(window[occurrence], windows) + covered, np.repeat(owner, windows))
    owner_part = np.repeat(np.arange(len(parts)), counts)
    new = np.concatenate([[True], (smallest[1:] != smallest[:-1]) | (owner_part[1:] != owner_part[:-1])])
    starts = np.flatnonzero(new)
    ends = np.concatenate([starts[1:], [len(smallest)]])
    of = owner_part[starts]
    return of, starts - base[of], ends - base[of] + WINDOW - 1, smallest[starts]


def _copy_batches(batches: Iterator[pa.RecordBatch], parts_at_once: int) -> Iterator[pa.RecordBatch]:
    """Runs ``earlier_copies`` on parts sorted by key, cutting only between keys."""
    waiting = None
    for batch in _gathered(batches, parts_at_once):
        waiting = batch if waiting is None else pa.concat_batches([waiting, batch])
        keys = waiting.column("key").to_numpy()
        edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if len(edges) and len(waiting) >= parts_at_once:
            yield from _copies_of(waiting.slice(0, int(edges[-1])))
            waiting = waiting.slice(int(edges[-1]))
    if waiting is not None and len(waiting):
        yield from _copies_of(waiting)


def _copies_of(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    of, start, end, owner = earlier_copies(rows.column("part").to_pylist(), rows.column("first").to_numpy())
    # A part of one document needs only what an earlier one has too.
    useful = (owner < rows.column("first").to_numpy()[of]) | (rows.column("last").to_numpy()[of] > owner)
    of, start, end, owner = of[useful], start[useful], end[useful], owner[useful]
    yield pa.RecordBatch.from_arrays(
        [rows.column("key").take(pa.array(of)), rows.column("digest").take(pa.array(of)), pa.array(start), pa.array(end),
         pa.array(owner)], ["key", "digest", "from", "to", "owner"])


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps; those that touch become one."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(span) for span in out]


def _remove_batches(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, copied, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "copied", "spans"))):
            text = text.as_py()
            spans = [(0, len(text))] if copied.as_py() else merged([(s["from"], s["to"]) for s in spans.as_py() or ()])
            ends = [0, *(end for _, end in spans)]
            kept = b"".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in spans), len(text)]))
            rows.append((doc_id.as_py(), len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(),
                         kept if with_text else None))
        types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _ident(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("long"), F.lit(_NO_ID))


def without_repeats(docs: DataFrame, with_text: bool = True, common_anchor: int = COMMON_ANCHOR,
                    parts_at_once: int = PARTS_AT_ONCE) -> DataFrame:
    """Remove every byte in a string of ``WINDOW`` bytes that also starts in a document with a smaller id.

    One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and,
    if wanted, the ``kept`` bytes (a cut can split a character). Null texts are
    empty; a null id counts as larger than any, and documents that share an id
    take nothing from each other.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _ident(F.col("doc_id")).alias("ident"),
                        text_key(F.col("text")).alias("text_key"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    shared = shared_anchors(texts)
    common = shared.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > common_anchor).select(
        "anchor", F.col("anchor").alias("split"))
    per_text = shared.join(common, "anchor", "left").groupBy("text_key").agg(
        F.collect_list("anchor").alias("anchors"), F.collect_list("split").alias("common"))
    # Of equal texts the first stands for all; the others are copies from end to end.
    digest = F.sha2("text", 256)
    firsts = written(texts.select("ident", "text_key", digest.alias("digest")).groupBy("text_key", "digest").agg(
        F.min("ident").alias("first"), F.max("ident").alias("last")), "texts")
    chosen = firsts.join(per_text, "text_key").select(F.col("first").alias("ident"), "text_key", "anchors", "common")
    cut = texts.join(chosen, ["ident", "text_key"]).select(
        F.col("ident").alias("doc_id"), "text_key", "text", "anchors", "common")
    parts = written(cut.mapInArrow(
        lambda batches: _gathered(_part_batches(batches), 50_000),
        "key long, part binary, doc_id long, text_key long, start long"), "parts")
    discard(shared)
    digest_of_part = F.xxhash64("part").alias("digest")
    distinct = written(parts.groupBy("key", "part").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), "distinct")
    copies = written(distinct.select("*", digest_of_part).repartition("key").sortWithinPartitions("key").mapInArrow(
        partial(_copy_batches, parts_at_once=parts_at_once), "key long, digest long, `from` long, `to` long, owner long"), "copies")
    discard(distinct)
    spans = parts.select("key", digest_of_part, "doc_id", "text_key", "start").join(
        copies, ["key", "digest"]).where("doc_id > owner").select(
        F.col("doc_id").alias("ident"), "text_key", F.struct((F.col("start") + F.col("from")).alias("from"),
                                                             (F.col("start") + F.col("to")).alias("to")).alias("span"))
    # Different texts can share an id or have none.
    spans = written(spans.groupBy("ident", "text_key").agg(F.collect_set("span").alias("spans")), "spans")
    discard(parts, copies)
    repeated = firsts.where("last > first").select("text_key", "digest", "first")
    marked = texts.withColumn("digest", digest).join(repeated, ["text_key", "digest"], "left").join(
        spans, ["ident", "text_key"], "left")
    copied = F.coalesce((F.col("ident") > F.col("first")) & (F.octet_length("text") >= WINDOW), F.lit(False))
    return marked.select("doc_id", "text", copied.alias("copied"), "spans").mapInArrow(
        partial(_remove_batches, with_text=with_text),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every row of the ``documents`` table without repeated passages."""
    return without_repeats(documents(spark, tables_dir), with_text=False).drop("kept")
