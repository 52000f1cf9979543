"""Token counts, secrets, licences, archives and packing against the plain way."""

from __future__ import annotations

import base64
import io
import json
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hirelens.llm import license_scan, packing, secret_scan, token_counts, warc


def test_token_counts(docs, texts, no_docs):
    path = packing.tokenizer_path(token_counts.TOKENIZER_FILE)
    model = SentencePieceProcessor(model_file=path)
    expected = Counter((i, len((t or "").encode()), len(model.encode(t or ""))) for i, t, *_ in texts)
    rows = token_counts.token_counts(docs, path, batch_bytes=500).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in rows) == expected
    assert token_counts.token_counts(no_docs, path).count() == 0


@pytest.mark.parametrize("text", [" a", "a ", "  ", "a  b   c", "▁a ▁ b", "a \n b\n", "<s>x</s> <unk>", "é é"])
def test_texts_split_only_where_no_token_crosses(text):
    path = packing.tokenizer_path(token_counts.TOKENIZER_FILE)
    assert token_counts.PieceCounter(path).count([text]) == [len(SentencePieceProcessor(model_file=path).encode(text))]


def der(tag, content):
    """A value with its length; long lengths take two bytes more."""
    size = bytes([len(content)]) if len(content) < 128 else b"\x82" + len(content).to_bytes(2, "big")
    return bytes([tag]) + size + content


def test_secrets_confirmed_by_structure():
    """The keys and tokens are made up for this test."""
    key = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([i + 1]) * 20) for i in range(8)))
    encoded = base64.b64encode(key).decode()
    header = base64.urlsafe_b64encode(json.dumps({"alg": "none"}).encode()).decode().rstrip("=")
    assert secret_scan.secret_spans(f"k {encoded} .") == [("key", 2, 2 + len(encoded))]
    assert ("key", 0, 2 * len(key)) in secret_scan.secret_spans(key.hex())
    assert secret_scan.secret_spans(f"{header}.abc.def") == [("token", 0, len(header) + 8)]
    broken = base64.b64encode(key[:-1]).decode()
    assert secret_scan.secret_spans(broken) == [] == secret_scan.secret_spans("eyJhbGci.abc.def")
    found = secret_scan.secret_spans('é Password = "hunter22" AKIA' + "Z" * 16 + " api_key: abc " + "0f" * 12)
    assert found == [("assign", 2, 22), ("access", 24, 44), ("hex", 58, 82)]


def test_keys_in_any_line_layout():
    """The keys are made up for this test."""
    rsa = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([i + 1]) * 21) for i in range(8)))
    field = lambda content: len(content).to_bytes(4, "big") + content
    openssh = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + b"\0\0\0\1" + field(b"p" * 51) + field(b"s" * 137)
    for key in (rsa, openssh):
        padded = base64.b64encode(key).decode()
        digits = padded.rstrip("=")
        assert digits != padded
        for ending in (digits, padded):
            lines = [ending[i: i + 64] for i in range(0, len(ending), 64)]
            for line_break in ("\n", "\r\n", "\n    ", "\n\t", r"\n", r"\r\n", r"\\n", '\\n"\n  "', "\\n' +\n  '"):
                encoded = line_break.join(lines)
                text = f"-----BEGIN KEY-----{line_break}{encoded}{line_break}Then{line_break}more words"
                start = text.index(encoded)
                assert secret_scan.secret_spans(text) == [("key", start, start + len(encoded))], (line_break, ending)
                assert len(secret_scan.secret_spans(f"{encoded}{line_break}{encoded}")) == 2


def test_secret_scan_covers_every_row(docs, texts, no_docs):
    assert Counter(r.doc_id for r in secret_scan.secrets(docs).collect()) == Counter(t[0] for t in texts)
    assert secret_scan.secrets(no_docs).count() == 0


def test_licences(docs, texts, no_docs):
    automaton = license_scan.notice_automaton()
    for label, notice in license_scan.NOTICES.items():
        shares = license_scan.covered(automaton, license_scan.words_of("before it " + notice.upper() + " after it"))
        assert max(shares, key=shares.get) == label and shares[label] == 1.0
        words = license_scan.words_of(notice)
        words[len(words) // 2] = b"changed"
        assert 0.7 < license_scan.covered(automaton, words)[label] < 1.0
    words = license_scan.words_of("CC-BY cc by CC all rights reserved")
    assert sorted(license_scan.phrase_places(words)) == [(0, "cc-by"), (2, "cc-by"), (5, "reserved")]
    rows = license_scan.licenses(docs).collect()
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    assert Counter((r.doc_id, r.n_words) for r in rows) == Counter(
        (i, len(re.findall(pattern, re.sub("[A-Z]", "a", t or "")))) for i, t, *_ in texts)
    assert license_scan.licenses(no_docs).count() == 0


def test_notices_have_places_and_disclaimers_count(spark):
    for label in ("mit", "bsd"):
        notice = license_scan.NOTICES[f"{label} disclaimer"]
        docs = spark.createDataFrame([(1, f"three words before {notice} two after")], "doc_id long, text string")
        row = license_scan.licenses(docs).first()
        best = max(row.notices, key=lambda n: n.share)
        assert row.notice_labels == [label]
        assert tuple(best) == (label, 3, 3 + len(license_scan.words_of(notice)), 1.0)


def test_matching_statistics():
    """Each run found is the longest one that ends there, by trying all."""
    notices = {"a": "x y z x y w", "b": "y z y z x"}
    automaton = license_scan.NoticeAutomaton(notices)
    words = "q x y z x y z y z x w y w x y".encode().split()
    inside = lambda run: any(f" {b' '.join(run).decode()} " in f" {n} " for n in notices.values())
    longest = [max(n for n in range(end + 1) if not n or inside(words[end - n: end])) for end in range(len(words) + 1)]
    expected = [(end, n) for end, n in enumerate(longest) if n >= 2 and (end == len(words) or longest[end + 1] <= n)]
    assert [(end, n) for end, n, _ in automaton.runs(words, 2)] == expected


def test_archives_round_trip(spark, tmp_path):
    long, longer = "é" * 600, "<p>" + "x" * 5000
    pages = [(1, "http://a/ b", long), (2, None, long), (3, "u", longer), (9, "u", long), (5, "u", "short"), (6, "u", "short"),
             (7, "u", None), (8, "u", ""), (None, "u", longer), (9, "u", long)]
    df = spark.createDataFrame([(*p, "kept as is") for p in pages], "page_id long, url string, html string, digest string")
    paths = warc.write_archives(df, str(tmp_path / "warc"), archive_bytes=300)
    rows = warc.read_archives(paths, str(tmp_path / "warc")).collect()
    assert paths.count() > 1
    expected = Counter()
    for page_id, _, html in pages:
        refers = 9 if html == long and page_id != 9 else None
        expected[page_id, len((html or "").encode()), refers, None if refers else (html or "").encode()] += 1
    assert Counter((r.page_id, r.payload_bytes, r.refers_to, r.payload and bytes(r.payload) if r.refers_to else bytes(r.payload))
                   for r in rows) == expected
    empty = warc.write_archives(df.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(empty, str(tmp_path / "none")).count() == 0


def test_damaged_archives_are_errors():
    record = warc.page_record(1, "u", b"payload" * 50, None)
    assert [r["payload"] for r in warc.read_records(io.BytesIO(record * 2))] == [b"payload" * 50] * 2
    plain = zlib.decompress(record, 31)
    for damaged in (plain.replace(b"payloadpay", b"payloadPay", 1), plain + b"more", plain[:-20]):
        packer = zlib.compressobj(wbits=31)
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(packer.compress(damaged) + packer.flush())))
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(record[:-30])))


def test_packing(docs, texts, no_docs):
    path = packing.tokenizer_path(packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    ids = lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
    rows = packing.packed(docs, path).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        whole[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id in {t[0] for t in texts}:
        pieces = sorted(whole[doc_id], key=lambda r: (r.sequence_id, r.offset))
        expected = sorted(ids(t[1]) for t in texts if t[0] == doc_id)
        parts = []
        for r in pieces:
            parts = parts + [[]] if r.start == 0 else parts
            assert len(parts[-1]) == r.start
            parts[-1].extend(r.ids)
        assert sorted(parts) == expected
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.SEQUENCE_TOKENS
    assert packing.packed(no_docs, path).count() == 0


def test_special_strings_and_odd_characters_tokenize_as_in_the_library():
    import pyarrow as pa

    path = packing.tokenizer_path(packing.TOKENIZER_FILE)
    odd = ["<|endoftext|> x<|startoftext|>y", "J̌ don't I'M", "a\x1cb \x85 　c", "ΣΑΣ İ ﬁ", "...!? 3.14 x2", "", None, "\n\n"]
    flat, ends = packing.word_tokens(path).encode(pa.array(odd))
    tokenizer = Tokenizer.from_file(path)
    got = [a.tolist() for a in np.split(flat, ends[:-1])]
    assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in odd]


def test_window_cuts_are_the_cheapest():
    """Against trying every set of cuts."""
    rng = np.random.default_rng(1)
    for _ in range(30):
        places = [0, *np.cumsum(rng.integers(1, 12, 9)).tolist()]
        costs = [0, *rng.integers(0, 9, 8).tolist(), 0]
        price = lambda cuts: sum(
            min(16 - (b - a), 0 if b - a in (2, 4, 8) else 99) for a, b in zip([0, *cuts], cuts)) + sum(
            costs[places.index(c)] for c in cuts)
        options = [[*(p for i, p in enumerate(places[1:-1]) if mask >> i & 1), places[-1]] for mask in range(1 << 8)]
        allowed = [cuts for cuts in options if all(b - a <= 16 for a, b in zip([0, *cuts], cuts))]
        assert price(packing.window_cuts(places, costs, 16)) == min(map(price, allowed))


def test_tokenizer_folder_can_be_given():
    assert packing.tokenizer_path("x", "folder") == os.path.join("folder", "x")
