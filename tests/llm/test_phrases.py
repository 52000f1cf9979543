"""Phrases and collocations against counting every phrase."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hirelens.llm import phrases


def by_hand(texts, max_words, min_count, top):
    """(lang, rank, phrase, a, l, r, n, score), from counts of all phrases."""
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in texts:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i: i + k]) for k in range(1, max_words + 1) for i in range(len(found) - k + 1))
    out = set()
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= count[p[i:j]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * words[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out |= {(lang, i + 1, p.decode(), -a, l, r, words[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top])}
    return out


@pytest.mark.parametrize("shard_tokens, top", [(1 << 21, 2000), (3000, 7)])
def test_collocations(docs, texts, shard_tokens, top):
    found = phrases.collocations(docs, min_count=3, top=top, shard_tokens=shard_tokens).collect()
    assert {tuple(r) for r in found} == by_hand(texts, 5, 3, top)
    assert len({(r.lang, r["rank"]) for r in found}) == len(found)


def test_frequent_phrases_of_other_lengths(docs, texts):
    found, per_lang = phrases.frequent_phrases(docs, max_words=2, min_count=5)
    count = Counter()
    for _, text, lang, *_ in texts:
        for piece in re.split(r"[.,;:!?\n\r\x0b\x0c]", (text or "").translate({i: i + 32 for i in range(65, 91)})):
            words = re.findall(r"[^ \t]+", piece)
            count.update((lang or "und", w) for w in words)
            count.update((lang or "und", f"{a} {b}") for a, b in zip(words, words[1:]))
    assert {(r.lang, r.phrase): r.a for r in found.collect()} == {k: n for k, n in count.items() if n >= 5}
    assert sum(r.n for r in per_lang.collect()) == sum(n for (_, p), n in count.items() if " " not in p)


def test_no_documents_no_phrases(no_docs):
    assert phrases.collocations(no_docs).count() == 0


def test_long_texts_are_split_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 16)
    text = b"One two three four five six seven, eight!nine\tten  eleven? Twelve"
    slices = list(phrases.tokens(text))
    assert len(slices) > 2 and all(part[-1] == b"." for part in slices[:-1])
    assert b" ".join(word for part in slices for word in part) == (
        b"one two three four five six seven . eight . nine ten eleven . twelve")


def test_phrases_grow_at_both_ends():
    # 1 2 1 2 3 | 1 2 3, where 0 ends a piece.
    symbols = np.array([0, 1, 2, 1, 2, 3, 0, 1, 2, 3, 0], np.int32)
    before, after = phrases.transform(symbols, 3), phrases.transform(symbols[::-1], 3)
    counts = np.bincount(symbols)
    starts = np.cumsum(counts) - counts
    pairs = phrases.grow(before, after, starts[1:], starts[1:], counts[1:])
    assert {(p + 1, s + 1): n for n, p, s in zip(*pairs[2:])} == {(1, 2): 3, (2, 1): 1, (2, 3): 2}
    triples = phrases.grow(before, after, *pairs[:3])
    names = [(p + 1, s + 1) for p, s in zip(*pairs[3:])]
    assert {(*names[p], names[s][1]): n for n, p, s in zip(*triples[2:])} == {(1, 2, 1): 1, (2, 1, 2): 1, (1, 2, 3): 2}
