"""Timeline entries and detail words, against plain readings of the notes line by line."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from hirelens.functions.cleaning import cleaned_columns
from hirelens.operators.notes_body import interview_keywords, note_timeline_entries
from hirelens.sources.notes import notes_scan
from hirelens.sources.tables import read_notes_table

HEAD = "---\nstatus: {}\napplication-date: 2024-01-01\ninterview-date: {}\n---\n"
# A note made up for the test, with nested, repeated and ended sections.
TIMELINE = HEAD.format("waiting", "") + """- 2024-01-01 before any heading
##  TIMELINE \t
- 2024-01-02 — applied
-  2024-02-30 no such day
- 2024-01-03
- 2024-01-03
* 2024-01-04 not a dash
- 2024-01-05x no space
### Calls
- 2024-01-06\t- - twice\x20\x20
####### not a heading
- 2024-01-07 –
## Details
- 2024-01-08 elsewhere
# Timeline
- 2024-01-09 again
#Timeline
- 2024-01-10 that was no heading"""


def section_lines(content: str, title: str) -> list[str]:
    lines = [line.removesuffix("\r") for line in content.split("\n")]
    lines = lines[lines.index("---", 1) + 1:]
    level, found = 0, []
    for line in lines:
        heading = re.fullmatch(r"(#{1,6})\s+(\S.*)", line)
        if heading and (not level or len(heading[1]) <= level):
            level = len(heading[1]) if heading[2].strip().lower() == title else 0
        elif level:
            found.append(line)
    return found


def expected_entries(content: str) -> list[tuple]:
    entries = []
    for line in section_lines(content, "timeline"):
        if found := re.fullmatch(r"- +(\d{4}-\d\d-\d\d)(\s.*)?", line):
            try:
                date = dt.date.fromisoformat(found[1])
            except ValueError:
                date = None
            text = re.sub("^[—–-]", "", (found[2] or "").strip()).strip()
            entries.append((len(entries) + 1, date, text or None))
    return entries


@pytest.fixture(scope="module")
def notes(spark, small_tables):
    own = [("a/made up.md", TIMELINE), ("a/windows.md", TIMELINE.replace("\n", "\r\n")), ("a/none.md", "# Timeline\n- 2024-01-01"),
           ("a/empty.md", HEAD.format("", "")), ("a/other.txt", TIMELINE)]
    made_up = spark.createDataFrame(own, "note_path string, content string").selectExpr("*", "timestamp'2024-01-01' AS modified_at")
    return read_notes_table(spark, small_tables).unionByName(made_up)


def test_timeline_entries_match_a_reading_by_lines(notes):
    kept = {r.note_path for r in notes_scan(notes, keep_path=True).collect()}
    expected = {(r.note_path, *entry) for r in notes.collect() if r.note_path in kept for entry in expected_entries(r.content)}
    got = [tuple(r) for r in note_timeline_entries(notes).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    texts = [e[3] for e in sorted(got) if e[0] == "a/made up.md"]
    assert texts == ["applied", "no such day", None, None, "- twice", None, "again", "that was no heading"]


def test_keywords_match_a_count_by_note(notes):
    contents = {r.note_path: r.content for r in notes.collect()}
    seen, interviewed, submitted = Counter(), Counter(), []
    for note in notes_scan(notes, keep_path=True).select("note_path", *cleaned_columns()).collect():
        if note.status in (None, "open") or note.application_date is None:
            continue
        submitted.append(note.interview_date is not None)
        words = set(re.split(r"[\W_]+", "\n".join(section_lines(contents[note.note_path], "details")).lower())) - {""}
        seen.update(words)
        interviewed.update(words if submitted[-1] else ())
    share = sum(submitted) / len(submitted)
    got = {r.word: r for r in interview_keywords(notes).collect()}
    assert {w: (r.notes, r.interviewed) for w, r in got.items()} == {w: (n, interviewed[w]) for w, n in seen.items()}
    assert all(r.lift == pytest.approx(interviewed[w] / seen[w] / share) for w, r in got.items())


def test_keywords_without_any_interview_have_no_lift(spark):
    note = HEAD.format("waiting", "") + "# Details\n## Resume\nSpark, SPARK und Äpfel2"
    notes = spark.createDataFrame([("a.md", note)], "note_path string, content string").selectExpr(
        "*", "timestamp'2024-01-01' AS modified_at")
    assert sorted(map(tuple, interview_keywords(notes).collect())) == [
        (word, 1, 0, 0.0, None) for word in ("resume", "spark", "und", "äpfel2")]
