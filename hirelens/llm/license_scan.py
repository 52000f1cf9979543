"""Licences in texts, by phrases and by long matches with licence notices.

The words of all notices form one suffix automaton. A text streams through it
word by word; the automaton's state is always the longest run of words ending
here that also stands in a notice. Runs of some length are then chained, in the
order of the notice, into the part of it that the text covers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.common import documents

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Standard notices of common licences, by label. Disclaimers often stand alone, so they are notices of their own; the
# first word of their name is the label.
NOTICES = {
    "apache": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
    "bsd": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the documentation and/or
        other materials provided with the distribution.""",
    "bsd disclaimer": """
        Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY
        THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
        LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN
        NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
        EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
        SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
        LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
        WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "cc-by": """
        This work is licensed under the Creative Commons Attribution 4.0 International License. To view a copy of
        this license, visit http://creativecommons.org/licenses/by/4.0/ or send a letter to Creative Commons,
        PO Box 1866, Mountain View, CA 94042, USA.""",
    "gpl": """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
        WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
        GNU General Public License for more details.""",
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "mit disclaimer": """
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
        TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
        THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
}
# Shorter runs of words are ordinary language.
MIN_RUN = 5
# Share of a notice that a text must cover to get its label.
MIN_COVERED = 0.3
# Words that may lie between two runs of one chain.
MAX_GAP = 30

_NO_WORD = bytes(32 if c < 128 and not re.match("[0-9a-z]", chr(c)) else c for c in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-cased runs of letters, digits and characters beyond ASCII, in UTF-8."""
    return text.encode().lower().translate(_NO_WORD).split()


class NoticeAutomaton:
    """Suffix automaton over the words of several notices, with every place where each state's words end."""

    def __init__(self, notices: dict[str, str]):
        self.next, self.link, self.length, self.ends = [{}], [-1], [0], [[]]
        self.sizes = {}
        for label, notice in notices.items():
            words, last = words_of(notice), 0
            self.sizes[label] = len(words)
            for at, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].append((label, at + 1))
        # A state's words also end wherever those of the states that link to it end.
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            if self.link[state] > 0:
                self.ends[self.link[state]].extend(self.ends[state])

    def _state(self, steps: dict, link: int, length: int) -> int:
        self.next.append(steps)
        self.link.append(link)
        self.length.append(length)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for exactly ``state``'s words and ``word``, cloned from a longer one if need be."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def runs(self, words: list[bytes], least: int) -> list[tuple[int, int, int]]:
        """(end in the text, words, state) of each run of at least ``least`` words that can't be continued."""
        found, state, size, steps, root = [], 0, 0, self.next, self.next[0]
        for at, word in enumerate(words):
            if not state:
                state = root.get(word, 0)
                size = 1 if state else 0
                continue
            after = steps[state].get(word)
            if after is None:
                if size >= least:
                    found.append((at, size, state))
                while state and word not in steps[state]:
                    state = self.link[state]
                size = self.length[state]
                after = steps[state].get(word, 0)
            state = after
            size = size + 1 if after else 0
        if size >= least:
            found.append((len(words), size, state))
        return found


def notice_spans(automaton: NoticeAutomaton, words: list[bytes]) -> list[tuple[str, int, int, float]]:
    """(notice, first word, end, share) of the chain of runs that covers most of each notice, gaps left out of the share."""
    chains: dict[str, list[tuple[int, int, int, int]]] = {}
    for end, size, state in automaton.runs(words, MIN_RUN):
        for label, place in set(automaton.ends[state]):
            earlier = chains.setdefault(label, [])
            best, start = size, end - size
            # Only runs that end within the gap before this one can precede it.
            for text_end, notice_end, total, first in reversed(earlier):
                if text_end < end - size - MAX_GAP:
                    break
                overlap = max(0, text_end - (end - size), notice_end - (place - size))
                if notice_end < place and text_end < end and overlap < size and total + size - overlap > best:
                    best, start = total + size - overlap, first
            earlier.append((end, place, best, start))
    spans = []
    for label, chain in chains.items():
        end, _, best, start = max(chain, key=lambda c: c[2])
        spans.append((label, start, end, min(1.0, best / automaton.sizes[label])))
    return spans


def covered(automaton: NoticeAutomaton, words: list[bytes]) -> dict[str, float]:
    """The largest share of each notice that a chain of runs covers."""
    return {label: share for label, _, _, share in notice_spans(automaton, words)}


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """(first word, label) of each place where a phrase's words stand one after another."""
    joined, places = b" " + b" ".join(words) + b" ", []
    for phrase, label in PHRASES.items():
        wanted = b" " + phrase.encode() + b" "
        at = joined.find(wanted)
        word, counted = 0, 0
        while at >= 0:
            word, counted = word + joined.count(b" ", counted, at), at
            places.append((word, label))
            at = joined.find(wanted, at + 1)
    return places


@lru_cache(maxsize=1)
def notice_automaton() -> NoticeAutomaton:
    """The automaton of ``NOTICES``, built once per process."""
    return NoticeAutomaton(NOTICES)


_RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("places", pa.list_(pa.int64())), ("phrase_labels", pa.list_(pa.string())),
    ("notice_labels", pa.list_(pa.string())), ("score", pa.float64()),
    ("notices", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())])))])


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = notice_automaton()
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            words = words_of(text.as_py() or "")
            places = phrase_places(words)
            notices = [dict(zip(("label", "start", "end", "share"), (name.split()[0], *span)))
                       for name, *span in notice_spans(automaton, words)]
            rows.append((doc_id, len(words), [at for at, _ in places], [label for _, label in places],
                         [n["label"] for n in notices if n["share"] >= MIN_COVERED],
                         max((n["share"] for n in notices), default=0.0), notices))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RESULT)], schema=_RESULT) \
            if rows else pa.RecordBatch.from_pylist([], _RESULT)


def licenses(docs: DataFrame) -> DataFrame:
    """Words, phrase places, labels and the best-covered notice's share for every row; null texts have no words.

    ``notices`` tells where each notice stands, in words, and how much of it.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _scan_batches, "doc_id long, n_words long, places array<long>, phrase_labels array<string>, "
                       "notice_labels array<string>, score double, "
                       "notices array<struct<label:string,start:long,end:long,share:double>>")


def license_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every row of the ``documents`` table."""
    named = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return licenses(documents(spark, tables_dir)).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
        named(F.col("phrase_labels")).alias("base_labels"),
        named(F.concat("phrase_labels", "notice_labels")).alias("labels"), "score")
