"""Secrets in texts: patterns, and encoded keys confirmed by their structure.

Assigned passwords, access key ids and long hexadecimal strings are found by
their form. Beyond these, runs of base64 or hexadecimal digits are decoded and
reported only if what they hold parses: a private key whose nested lengths add
up, or a signed token whose header names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.common import documents

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "token", "key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)(?![A-Za-z0-9_-])")
# In base64 a DER sequence starts with M and a letter up to P, and OpenSSH's format with its name. The start may follow a
# written line break, whose letter is a digit too.
_KEY_START = re.compile(
    r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))(?:M[A-P][A-Za-z0-9+/]{2}|b3Bl)[A-Za-z0-9+/]{36}")
# Lines of a key end as in files, indented or not, or as in strings: with a written \n, and perhaps a new string.
_KEY_LINE = re.compile(
    r"""(?:[\x20\t]*\r?\n[\x20\t]*|(?:\\+r)?\\+n(?:["']\s*\+?\s*["'])?[\x20\t]*)?([A-Za-z0-9+/]+)""")
_PADDING = re.compile("={0,2}")
# Hexadecimal digits of either case.
_HEX_BLOCK = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}(?![0-9A-Fa-f])")
_MIN_ASSIGNED, _MIN_ACCESS = 6, 20
# Texts without such a run of digits need no pattern search.
_DIGITS = {"hex": "".join("h" if chr(c) in "0123456789abcdef" else " " for c in range(256)),
           "base64": "".join("b" if re.match("[A-Za-z0-9+/]", chr(c)) else " " for c in range(256))}
_RUNS = {kind: (table.encode("latin-1"), table.strip()[:1].encode() * n) for (kind, table), n in zip(_DIGITS.items(), (24, 40))}

_OPENSSH = b"openssh-key-v1\x00"
_SEQUENCE, _INTEGER, _OCTETS = 0x30, 0x02, 0x04


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) items that fill ``data`` exactly, or None if the lengths don't add up."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            wide = size & 0x7F
            if not 1 <= wide <= 4 or at + wide > len(data):
                return None
            size = int.from_bytes(data[at: at + wide], "big")
            at += wide
        if at + size > len(data):
            return None
        items.append((tag, data[at: at + size]))
        at += size
    return items


def is_private_key(data: bytes) -> bool:
    """True for RSA, elliptic-curve and PKCS #8 private keys, and for OpenSSH's own format."""
    if data.startswith(_OPENSSH):
        # Four length-prefixed fields follow: cipher, key derivation, its options; then the key count.
        at = len(_OPENSSH)
        for _ in range(3):
            at += 4 + int.from_bytes(data[at: at + 4], "big")
        return at + 4 <= len(data) and 1 <= int.from_bytes(data[at: at + 4], "big") <= 16
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    items = der_items(outer[0][1])
    if not items or items[0][0] != _INTEGER or len(items[0][1]) != 1:
        return False
    tags = [tag for tag, _ in items]
    rsa = len(items) >= 9 and tags[:9] == [_INTEGER] * 9
    curve = len(items) >= 2 and items[0][1] == b"\x01" and tags[1] == _OCTETS and len(items[1][1]) >= 16
    wrapped = len(items) >= 3 and tags[1:3] == [_SEQUENCE, _OCTETS] and der_items(items[1][1]) is not None
    return rsa or curve or wrapped


def key_size(data: bytes) -> int:
    """Bytes that the private key at the start of ``data`` takes; more than ``data`` has if it goes on, 0 if it is none."""
    if data.startswith(_OPENSSH):
        at = len(_OPENSSH)
        for _ in range(3):
            at += 4 + int.from_bytes(data[at: at + 4], "big")
        # The public keys and one block of private ones.
        count, at = int.from_bytes(data[at: at + 4], "big"), at + 4
        for _ in range(min(count, 16) + 1):
            at += 4 + int.from_bytes(data[at: at + 4], "big")
        return at
    wide = data[1] & 0x7F if data[1] & 0x80 else 0
    size = int.from_bytes(data[2: 2 + wide], "big") if wide else data[1]
    # All begin with a version number of one byte.
    return 2 + wide + size if data[2 + wide: 4 + wide] == bytes([_INTEGER, 1]) else 0


def encoded_key_end(text: str, start: int) -> int | None:
    """Where the private key ends whose base64 digits begin at ``start``, or None if they hold none.

    The key's own lengths say how many lines belong to it, whatever follows them.
    """
    digits, at, size, data = "", start, 1, b""
    while len(data) < size:
        lines, wanted = [], -(-4 * size // 3) - len(digits)
        while wanted > 0 and (line := _KEY_LINE.match(text, at)):
            lines.append(line[1])
            wanted -= len(line[1])
            at = line.end()
        digits += "".join(lines)
        data = _from_base64(digits[: len(digits) - (len(digits) % 4 == 1)])
        size = key_size(data)
        if wanted > 0:
            break
    if not is_private_key(data[:size]):
        return None
    return _PADDING.match(text, at - max(0, len(digits) - -(-4 * size // 3))).end()


def encoded_keys(text: str) -> list[tuple[int, int]]:
    """(start, end) of each private key in base64."""
    spans, after = [], 0
    for m in _KEY_START.finditer(text):
        if m.start() >= after and (end := encoded_key_end(text, m.start())):
            spans.append((m.start(), end))
            after = end
    return spans


def _from_base64(text: str) -> bytes:
    digits = re.sub(r"[\r\n=]", "", text)
    try:
        return base64.b64decode(digits + "=" * (-len(digits) % 4), altchars=b"-_" if "-" in digits or "_" in digits else None)
    except binascii.Error:
        return b""


def is_signed_token(header: str) -> bool:
    """True if the first part of a dotted token decodes to a JSON object that names an algorithm."""
    try:
        fields = json.loads(_from_base64(header))
    except ValueError:
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in characters, by start and then kind."""
    spans = []
    if any(word in text for word in _ASSIGN_WORDS) or any(word in text.lower() for word in _ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= _MIN_ASSIGNED]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= _MIN_ACCESS]
    raw = text.encode()
    has = {kind: run in raw.translate(table) for kind, (table, run) in _RUNS.items()}
    if has["hex"]:
        spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "eyJ" in text:
        spans += [("token", *m.span()) for m in _TOKEN.finditer(text) if is_signed_token(m[1])]
    if has["base64"]:
        found = encoded_keys(text)
        found += [m.span() for m in _HEX_BLOCK.finditer(text) if is_private_key(bytes.fromhex(m[0]))]
        spans += [("key", *span) for span in found]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        found = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(text.as_py() or "")]
                 for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "spans"])


def secrets(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` (kind, start, end) of every row; texts without secrets, empty and null ones have none."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _scan_batches, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def secret_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of secrets in every row of the ``documents`` table."""
    plain = KINDS[:3]
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = listed(F.filter("spans", lambda s: s["kind"].isin(*plain)))
    return secrets(documents(spark, tables_dir)).select(
        "doc_id", *(count(kind) for kind in plain), F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
