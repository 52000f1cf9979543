"""Token ids of whole texts, encoding each distinct word once per worker process.

For tokenizers that drop white space no token crosses it, so a text's ids are
those of its words in turn. Most words of a corpus recur; a bounded table keeps
their ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# Words whose ids a process keeps; the table starts anew when it is full.
KEPT_WORDS = 800_000
_MARKS = ".,;:!?"


class WordTokens:
    """Token ids by one tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.ids: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        for word, encoding in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.ids[word] = np.array(encoding.ids, "<u4").tobytes()

    def _learn_plain(self, stems: list[str]) -> None:
        """Lower-case ASCII letters need no preparation and go straight to the model, in half the time."""
        tokenize = self.tokenizer.model.tokenize
        for stem in stems:
            self.ids[stem] = np.array([token.id for token in tokenize(stem)], "<u4").tobytes()

    def word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each of the distinct ``words``, as little-endian unsigned 32-bit integers."""
        missing = [word for word in words if word not in self.ids]
        if len(self.ids) + len(missing) > KEPT_WORDS:
            self.ids, missing = {}, words
        # Letters and the punctuation after them are separate to the tokenizer; case is not told apart.
        parts, plain, others = {}, set(), set()
        for word in missing:
            stem = word.rstrip(_MARKS)
            if stem.isascii() and stem.isalpha():
                parts[word] = stem, marks = stem.lower(), word[len(stem):]
                plain.add(stem)
                others.add(marks)
            else:
                others.add(word)
        self._learn_plain([stem for stem in plain if stem not in self.ids])
        self._learn([word for word in others if word not in self.ids])
        self.ids.update({word: self.ids[stem] + self.ids[marks] for word, (stem, marks) in parts.items()})
        return list(map(self.ids.__getitem__, words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, without special tokens added, and where each text's ids end."""
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = pc.list_flatten(split).dictionary_encode()
        if isinstance(words, pa.ChunkedArray):
            words = words.combine_chunks()
        codes = words.indices.to_numpy()
        known = self.word_ids(words.dictionary.to_pylist())
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        pool = np.frombuffer(b"".join(known), "<u4")
        counts = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        # Each word's ids are copied from where they lie in the pool.
        shift = (np.cumsum(sizes) - sizes)[codes] - ends[:-1]
        ids = pool[np.arange(ends[-1]) + np.repeat(shift, counts)]
        return ids, ends[np.cumsum(pc.list_value_length(split).to_numpy())]


def byte_slices(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose ``column`` holds about ``most`` bytes each, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    edges = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most)) + 1
    for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(batch)]):
        yield batch.slice(start, end - start)


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """One ``WordTokens`` for each file and process."""
    return WordTokens(path)
