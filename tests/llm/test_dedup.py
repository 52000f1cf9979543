"""Exact, near and passage deduplication against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from hirelens.llm import exact_dedup, repeated_text, simhash_dedup

from .conftest import prose


def norm(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("weak", [False, True])
def test_exact_groups(docs, texts, weak):
    """Also with fingerprints so weak that different texts share them."""
    options = {"bases": (3,), "prime": 5, "chunk_bytes": 64} if weak else {}
    rows = exact_dedup.exact_groups(docs, **options).collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in texts:
        groups[norm(text)].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        named = [i for i in ids if i is not None]
        for doc_id in ids:
            expected[doc_id, min(named, default=None), len(ids), hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == expected
    assert sum(r.kept for r in rows) == len(groups)


def test_fingerprints_combine_over_chunks(docs):
    whole, chunked = (
        {(r.doc_id, r.text_key): r.fingerprint for r in exact_dedup.fingerprints(docs, chunk_bytes=size).collect()}
        for size in (1 << 20, 1000))
    assert whole == chunked


def test_one_of_each_text_stays(docs, texts, no_docs):
    kept = exact_dedup.without_exact_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(norm(r.text) for r in kept.collect()) == Counter({norm(t[1]) for t in texts})
    assert exact_dedup.without_exact_copies(no_docs).count() == 0


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


@pytest.mark.parametrize("shard_size", [5, 1 << 15])
def test_near_groups(docs, texts, shard_size):
    prints = {i: slow_fingerprint(t[1]) for i, t in enumerate(texts)}
    group = {i: {i} for i in prints}
    for i in prints:
        for j in prints:
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] is not group[j]:
                group[i] |= group[j]
                for k in group[j]:
                    group[k] = group[i]
    lowest = lambda ids: min((texts[i][0] for i in ids if texts[i][0] is not None), default=None)
    expected = Counter((texts[i][0], prints[i], lowest(group[i])) for i in prints)
    rows = simhash_dedup.near_groups(docs, shard_size=shard_size).collect()
    assert Counter((r.doc_id, r.print % (1 << 64), r.component_id) for r in rows) == expected
    kept = simhash_dedup.without_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len({id(g) for g in group.values()})


def test_trees_find_every_close_pair():
    """On made-up fingerprints around a few centres, where many distances tie."""
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 20, dtype=np.uint64)
    points = np.unique(rng.choice(centres, 3000) ^ np.bitwise_or.reduce(
        np.uint64(1) << rng.integers(0, 64, (3, 3000)).astype(np.uint64), axis=0))
    pair = lambda a, b: (min(a, b), max(a, b))
    expected = {pair(a, b) for a in points.tolist() for b in points[np.bitwise_count(points ^ np.uint64(a)) <= 2].tolist() if a != b}
    nodes, found = simhash_dedup.upper_tree(points[:400], 16), set()
    homes = 0
    for _, home, visitors in simhash_dedup.route(points, nodes, 2):
        homes += len(home)
        for left, right in simhash_dedup.close_pairs(home, visitors, 2, rng):
            found |= {pair(a, b) for a, b in zip(left.tolist(), right.tolist())}
    assert homes == len(points) and found == expected


def slow_removal(texts):
    """n_bytes, n_removed, n_spans and digest of each document, by looking up every window."""
    first, out = {}, Counter()
    key = lambda i: (1 << 62) if i is None else i
    raw = [(doc_id, (text or "").encode()) for doc_id, text, *_ in texts]
    for doc_id, text in raw:
        for p in range(len(text) - 49):
            first[text[p: p + 50]] = min(key(doc_id), first.get(text[p: p + 50], 1 << 62))
    for doc_id, text in raw:
        gone = bytearray(len(text))
        for p in range(len(text) - 49):
            if first[text[p: p + 50]] < key(doc_id):
                gone[p: p + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        out[doc_id, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()] += 1
    return out


@pytest.mark.parametrize("options", [{}, {"common_anchor": 2, "parts_at_once": 10}])
def test_repeated_passages_go(docs, texts, no_docs, options):
    rows = repeated_text.without_repeats(docs, **options).collect()
    expected = slow_removal(texts)
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows) == expected
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in rows)
    assert sum(n > 0 for _, _, n, _, _ in expected) > 10
    assert repeated_text.without_repeats(no_docs).count() == 0


def test_texts_that_share_an_id_lose_only_their_own_passages(spark):
    passage = prose(900, 30)
    texts = [(1, prose(1, 40) + passage)]
    for doc_id in (None, 7):
        texts += [(doc_id, prose(2 + (doc_id or 0), 80)), (doc_id, prose(3 + (doc_id or 0), 20) + passage + prose(4, 9))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = repeated_text.without_repeats(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows) == slow_removal(texts)


def test_maximal_repeats_with_all_occurrences():
    """Every string of 50 bytes or more that no common byte extends, and how often it occurs."""
    rng = random.Random(5)
    base = bytes(rng.choices(b"abc", k=140))
    parts = set()
    while len(parts) < 25:
        start = rng.randrange(60)
        part = bytearray(base[start: start + rng.randint(50, 80)])
        if rng.random() < 0.5:
            part[rng.randrange(len(part))] = ord("x")
        parts.add(bytes(part))
    parts.add(b"ab" * 40)
    parts = sorted(parts)
    places = defaultdict(list)
    for part in parts:
        for i in range(len(part)):
            for j in range(i + 50, len(part) + 1):
                places[part[i:j]].append((part[i - 1] if i else None, part[j] if j < len(part) else None))
    open_end = lambda around: None in around or len(set(around)) > 1
    expected = Counter((len(s), len(at)) for s, at in places.items()
                       if len(at) > 1 and open_end([a for a, _ in at]) and open_end([b for _, b in at]))
    _, _, common, left = repeated_text.suffix_array(parts)
    assert Counter((size, end - first) for size, first, end in repeated_text.maximal_repeats(common, left)) == expected
