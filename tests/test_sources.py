"""CSV snapshots and Markdown notes: round trips and the extraction rules."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from hirelens.functions.cleaning import RAW_SCHEMA, normalize_applications
from hirelens.sources.notes import notes_scan, read_notes_folder
from tests.fixtures import NOTE_ACME

# Values made up for the tests: quotes, commas, line breaks, backslashes,
# tabs, no-break spaces and padding that must all survive a round trip.
NASTY = [
    ("n1", 'Lead "Data", Eng', "Line\nbreak Co", " 65k ", "2024-01-01", None, "", "Rejected\t", "back\\slash"),
    ("n2", " padded ", "Émile  SA", "65000.5", "03/15/2025", "2025-03-15T09:30:00", "tbd", None, ""),
    ("n2", " padded ", "Émile  SA", "65000.5", "03/15/2025", "2025-03-15T09:30:00", "tbd", None, ""),
    ("n3", "x" * 5000 + "\r\nmore", "O'Brien & Sons", None, " 2024-02-29 ", "2024-02-30", "2025-13-01", " open ", None),
]


def test_cleaning_rules(spark):
    raw = spark.createDataFrame(NASTY, RAW_SCHEMA)
    got = {r.filename: r for r in normalize_applications(raw).collect()}
    assert got["n1"].salary is None and got["n1"].status == "rejected\t"
    assert got["n2"].company == "Émile  SA" and got["n2"].role == "padded"
    assert got["n2"].application_date is None and got["n2"].interview_date is None
    assert str(got["n3"].application_date) == "2024-02-29" and got["n3"].interview_date is None
    assert got["n3"].end_date is None and got["n3"].status == "open"
    assert got["n1"].source_url == "back\\slash"


def _notes(spark, items):
    import datetime as dt

    ts = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(p, c, ts) for p, c in items], "note_path string, content string, modified_at timestamp")


def test_notes_scan_rules(spark):
    empty_keys = "---\nrole:\ncompany:\nsalary:\napplication-date:\ninterview-date:\nend-date:\nstatus:\nsource-url:\n---\n"
    quoted = ("---\r\nrole: 'It''s  '\r\ncompany: \"Say \\\"hi\\\"\"\r\napplication-date: 2025-03-01T10:15\r\n"
              "status: waiting \t\r\ntags: [a, b]\r\n---\r\nbody\r\n")
    notes = _notes(spark, [
        ("Apps/Acme analyst.md", NOTE_ACME),
        ("sub/C++ dev.md", NOTE_ACME.replace("\n", "\r\n")),
        ("Apps/_under.md", empty_keys),
        ("Apps/quoted.md", quoted),
        ("Apps/no status.md", NOTE_ACME.replace("status: rejected\n", "")),
        ("Apps/no fm.md", "status: rejected\n"),
        ("Apps/backup.md.bak", NOTE_ACME),
        ("Apps/upper.MD", NOTE_ACME),
    ])
    got = {r.filename: r for r in notes_scan(notes).collect()}
    assert set(got) == {"Acme analyst", "C++ dev", "_under", "quoted"}
    acme = tuple(got["Acme analyst"])
    assert acme == ("Acme analyst", "Analyst", "Acme: Labs", None, "2024-01-01", None, "2024-01-05", "rejected",
                    "https://example.org/1")
    assert tuple(got["C++ dev"])[1:] == acme[1:]
    assert tuple(got["_under"])[1:] == (None,) * 8
    q = got["quoted"]
    assert (q.role, q.company, q.application_date, q.status) == ("It's  ", 'Say "hi"', "2025-03-01", "waiting")


def test_read_notes_folder(spark, tmp_path):
    (tmp_path / "vault" / "sub").mkdir(parents=True)
    (tmp_path / "vault" / "sub" / "C++ dev.md").write_text(NOTE_ACME, encoding="utf-8")
    (tmp_path / "vault" / "x y.md").write_text(NOTE_ACME, encoding="utf-8")
    folder = str(tmp_path / "vault")
    got = sorted(r.note_path for r in read_notes_folder(spark, folder).collect())
    assert got == ["sub/C++ dev.md", "x y.md"]
    assert sorted(r.filename for r in notes_scan(read_notes_folder(spark, folder)).collect()) == ["C++ dev", "x y"]


def test_read_notes_folder_keeps_underscore_and_dot_names(spark, tmp_path):
    for name in ("a.md", "_under.md", ".dot.md"):
        (tmp_path / name).write_text("---\nstatus: open\n---\n")
    found = notes_scan(read_notes_folder(spark, str(tmp_path)))
    assert sorted(r.filename for r in found.collect()) == [".dot", "_under", "a"]
