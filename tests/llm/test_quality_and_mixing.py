"""Quality rules, source mixing and the pipeline."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

import corpus_pipeline
from hirelens.llm import mixing, quality_rules

from .conftest import SCHEMA, prose


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_measures(docs, texts, no_docs):
    expected = Counter()
    for doc_id, text, *_ in texts:
        words = words_of(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i: i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        failed = len(words) < 50 or 2 * len(repeated) > len(words)
        expected[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                 len(lines) - len(set(lines)), len(repeated), failed] += 1
    rows = quality_rules.judge(docs, ["doc_id"]).collect()
    assert Counter((r.row.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                   for r in rows) == expected
    assert not any(r.kept for r in rows if r.base_failed)
    good = quality_rules.good_documents(docs)
    assert good.columns == docs.columns and good.count() == sum(r.kept for r in rows)
    assert quality_rules.good_documents(no_docs).count() == 0


def test_limits_follow_each_group(spark):
    """What is far from usual in one source is normal in another."""
    symbols = lambda seed: prose(seed, 80).replace(" ", " ##$ ")
    rows = [(i, prose(i, 80), "en", "plain") for i in range(120)] + [(200 + i, symbols(i), "en", "marked") for i in range(120)]
    rows += [(400, symbols(999), "en", "plain")]
    docs = spark.createDataFrame([(*r, 0, *[""] * 7) for r in rows], SCHEMA)
    assert [r.row.doc_id for r in quality_rules.judge(docs, ["doc_id"]).where("not kept").collect()] == [400]


def test_limits_hold_where_most_texts_have_no_symbols(spark):
    """A tenth of symbols is too much in a source without any, but not where every fifth text has them."""
    def marked(seed):
        text = prose(seed, 80)
        return text + " #" * (len("".join(text.split())) // 9)

    rows = [(i, prose(i, 80), "en", "plain") for i in range(120)] + [(200, marked(200), "en", "plain")]
    rows += [(300 + i, prose(i, 80) if i % 5 else marked(i), "en", "mixed") for i in range(120)]
    line = "one line stands in this short text twice\n"
    rows += [(500, prose(500, 60) + "\n" + line + line, "en", "plain")]
    docs = spark.createDataFrame([(*r, 0, *[""] * 7) for r in rows], SCHEMA)
    assert [r.row.doc_id for r in quality_rules.judge(docs, ["doc_id"]).where("not kept").collect()] == [200]


def test_targets_and_taken_words(docs, texts, no_docs):
    sizes = defaultdict(int)
    for _, text, _, source in texts:
        sizes[source] += len(words_of(text))
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    targets, open_names = {}, set(names)
    while True:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(weights[n] for n in open_names)
        above = {n for n in open_names if level * weights[n] > 3 * sizes[n]}
        if not above:
            break
        targets |= {n: 3 * sizes[n] for n in above}
        open_names -= above
    targets |= {n: level * weights[n] for n in open_names}
    for options in ({}, {"block_words": 50, "shard_words": 3000}):
        plan = mixing.mixed(docs, ["doc_id", "source"], **options)
        rows = plan.collect()
        taken = defaultdict(int)
        for r in rows:
            words = sum(d.words for d in r.draws)
            taken[r.row.source] += words
            assert words <= 3 * r.size and abs(r.target - targets[r.row.source]) < 1e-6
        assert len(rows) == len(texts) and all(abs(taken[n] - targets[n]) <= 1 for n in names)
        assert Counter(map(str, rows)) == Counter(map(str, mixing.mixed(docs.repartition(5), ["doc_id", "source"], **options).collect()))
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(no_docs).count() == 0


def test_shards_split_the_quotas_exactly():
    quotas = np.array([7, 0, 31, 2])
    shares = [mixing.shard_quotas(shard, 5, quotas, 1) for shard in range(5)]
    assert sum(here for here, _ in shares).tolist() == quotas.tolist()
    for i, (_, before) in enumerate(shares):
        assert before.tolist() == sum((here for here, _ in shares[:i]), np.zeros(4, int)).tolist()
    assert max(here.sum() for here, _ in shares) - min(here.sum() for here, _ in shares) <= 1
    assert all(sorted(mixing.permuted(np.arange(n), n)) == list(range(n)) for n in range(1, 60))


def test_pipeline_stages(spark, docs, tmp_path):
    """Every stage works on what the one before wrote, and the last packs it all."""
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces.count() > 0 and {"doc_id", "ids", "sequence_id"} <= set(pieces.columns)
