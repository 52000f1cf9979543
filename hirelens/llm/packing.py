"""Packing tokenized documents into training sequences, in their order.

Documents follow one another in one stream of tokens. Dynamic programming
chooses where the stream is cut: a window of at most ``length`` tokens costs
its padding, a cut between sentences a little, a cut elsewhere more. Because
padding grows linearly as a window shrinks, the best start of a window is the
least value in a sliding range, which a monotone queue yields in constant time.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.common import documents
from hirelens.llm.word_tokens import byte_slices, word_tokens

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Cost of a cut, in tokens of padding.
SENTENCE_CUT, WORD_CUT = 8, 64
SENTENCE_ENDS = (".", "!", "?")
# Tokens that one run of the dynamic programming covers.
RUN_TOKENS = 1 << 20
# Bytes of text that are tokenized together.
TEXT_BYTES = 8 << 20

_PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "ids array<int>")


def padding(size: int, length: int) -> int:
    """Tokens of padding behind ``size`` tokens: none at a power of two, else up to ``length``."""
    return 0 if size & (size - 1) == 0 else length - size


def window_cuts(places: list[int], costs: list[int], length: int) -> list[int]:
    """The cheapest cuts, from ``places`` (ascending, first 0, gaps up to ``length``); the last place is always one.

    ``costs`` holds what a cut at each place costs beside the padding.
    """
    best, came_from = [0] * len(places), [0] * len(places)
    index = {0: 0}
    # Shorter windows would save no padding worth another sequence.
    powers = [size for size in (length // 8, length // 4, length // 2) if size and size & (size - 1) == 0]
    # Ascending in place and in best + place, so that the head is the cheapest start.
    queue = deque([0])
    for i in range(1, len(places)):
        at = places[i]
        while places[queue[0]] < at - length:
            queue.popleft()
        start = queue[0]
        least = best[start] + length - (at - places[start])
        for size in powers:
            j = index.get(at - size)
            if j is not None and best[j] < least:
                least, start = best[j], j
        best[i], came_from[i] = least + costs[i], start
        index[at] = i
        value = best[i] + at
        while queue and best[queue[-1]] + places[queue[-1]] >= value:
            queue.pop()
        queue.append(i)
    cuts, i = [], len(places) - 1
    while i:
        cuts.append(places[i])
        i = came_from[i]
    return cuts[::-1]


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, sentence_ids: np.ndarray, length: int) -> tuple[list, list]:
    """Where ``ids`` may be cut and what it costs: after documents, after sentences, and every ``length`` / 2 between."""
    cost = np.full(len(ids) + 1, -1, np.int64)
    cost[np.flatnonzero(np.isin(ids, sentence_ids)) + 1] = SENTENCE_CUT
    cost[doc_ends] = 0
    cost[0] = cost[-1] = 0
    known = np.flatnonzero(cost >= 0)
    half = max(1, length // 2)
    for a in np.flatnonzero(np.diff(known) > half):
        cost[np.arange(known[a] + half, known[a + 1], half)] = WORD_CUT
    places = np.flatnonzero(cost >= 0)
    return places.tolist(), cost[places].tolist()


class Packer:
    """Packs a stream of documents; holds one run of tokens and the last, unfinished sequence."""

    def __init__(self, length: int, sentence_ids: np.ndarray, first_sequence: int, with_ids: bool):
        self.length, self.sentence_ids, self.sequence, self.with_ids = length, sentence_ids, first_sequence, with_ids
        # Parts of documents: doc_id, ids as bytes, start in the document, the document's tokens.
        self.waiting: list[tuple] = []
        self.tokens = 0

    def add(self, doc_id, ids: bytes) -> Iterator[tuple]:
        """Queue a document, in parts if it is longer than a run; yields finished pieces."""
        total = len(ids) // 4
        for start in range(0, total, RUN_TOKENS):
            part = ids[4 * start: 4 * (start + RUN_TOKENS)]
            self.waiting.append((doc_id, part, start, total))
            self.tokens += len(part) // 4
            if self.tokens >= RUN_TOKENS:
                yield from self.flush(last=False)

    def flush(self, last: bool = True) -> Iterator[tuple]:
        """Pieces of all complete sequences; the last one waits for more unless ``last``."""
        if not self.waiting:
            return
        ids = np.frombuffer(b"".join(w[1] for w in self.waiting), "<u4")
        ends = np.cumsum([len(w[1]) // 4 for w in self.waiting])
        places, costs = cut_places(ids, ends, self.sentence_ids, self.length)
        cuts = window_cuts(places, costs, self.length)
        if not last:
            cuts = cuts[:-1]
        waiting, self.waiting, at, end_of_window, k = self.waiting, [], 0, 0, -1
        window = 0
        for doc_id, part, start, total in waiting:
            done, size = 0, len(part) // 4
            while done < size:
                if at == end_of_window:
                    if k + 1 == len(cuts):
                        break
                    k += 1
                    window, end_of_window = at, cuts[k]
                    self.sequence += 1
                length = min(size - done, end_of_window - at)
                piece = part[4 * done: 4 * (done + length)]
                yield (doc_id, start + done, length, zlib.crc32(piece), total, self.sequence - 1, at - window,
                       np.frombuffer(piece, "<i4") if self.with_ids else None)
                done, at = done + length, at + length
            if done < size:
                self.waiting.append((doc_id, part[4 * done:], start + done, total))
        self.tokens = sum(len(w[1]) // 4 for w in self.waiting)


def _record_batch(pieces: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*pieces))
    names = [field.split()[0] for field in _PIECE.split(", ")]
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, pa.int64()) for c in columns[:7]), pa.array(columns[7], pa.list_(pa.int32()))], names)


def _pack_batches(batches: Iterator[pa.RecordBatch], tokenizer: str, length: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    tokens = word_tokens(tokenizer)
    ends, _ = tokens.encode(pa.array(SENTENCE_ENDS))
    closing = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    # Each task numbers its own sequences.
    packer = Packer(length, ends, TaskContext.get().partitionId() << 36, with_ids)
    pieces: list[tuple] = []
    for batch in (part for batch in batches for part in byte_slices(batch, "text", TEXT_BYTES)):
        ids, text_ends = tokens.encode(batch.column("text"))
        start = 0
        for doc_id, end in zip(batch.column("doc_id").to_pylist(), text_ends.tolist()):
            pieces.extend(packer.add(doc_id, ids[start:end].tobytes() + closing))
            start = end
            if len(pieces) >= 5000:
                yield _record_batch(pieces)
                pieces = []
    pieces.extend(packer.flush())
    if pieces:
        yield _record_batch(pieces)


def packed(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """The pieces of documents that fill the sequences, in their order in each.

    Every task packs the documents that it reads, in their order, so nothing is
    shuffled and only the last sequence of each task may be short. Null and
    empty texts are one closing token; repeated rows are packed separately.
    ``ids`` holds the tokens of a piece, or null without ``with_ids``.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(partial(_pack_batches, tokenizer=tokenizer, length=length, with_ids=with_ids), _PIECE)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each token of the ``documents`` table lies among the training sequences."""
    return packed(documents(spark, tables_dir), tokenizer_path(TOKENIZER_FILE), with_ids=False).drop("ids")
