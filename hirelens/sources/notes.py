"""Markdown notes with YAML front matter, turned into raw application rows.

The notes arrive as rows of (note_path, content, modified_at): a table synced
from the vault, or a folder of files read with ``read_notes_folder``. Field
extraction is a handful of regular expressions over the front-matter block,
all built-in Spark functions, so one pass over the notes does the work in
parallel with no YAML library per row.

Rules: a note is a path ending in ``.md``; front matter is the text between a
first line exactly ``---`` and the next such line (CRLF ends lines too); a key
counts only at the start of a front-matter line followed by a colon; its value
is the rest of the line with spaces and tabs around it removed and one pair of
enclosing quotes stripped; empty values are NULL; in the date keys a date-time
keeps its date part.
"""

from __future__ import annotations

import io
import os
import re
import tarfile
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.cleaning import RAW_COLUMNS

# Front-matter key for each raw column except filename, in export order.
NOTE_KEYS = {
    "role": "role",
    "company": "company",
    "salary": "salary",
    "application_date": "application-date",
    "interview_date": "interview-date",
    "end_date": "end-date",
    "status": "status",
    "source_url": "source-url",
}

DATE_COLUMNS = ("application_date", "interview_date", "end_date")

# The keys the export knows; anything else in front matter is an extra key.
KNOWN_KEYS = ["role", "company", "salary", "application-date", "interview-date",
              "end-date", "status", "tags", "source-url"]

# First line exactly '---', then the block up to the next line exactly '---'.
# (?d) makes '\n' the only line terminator, so a CR stays visible to the
# patterns and CRLF files are handled explicitly.
FRONT_MATTER_PATTERN = r"(?sd)\A---\r?\n(.*?\n)?---\r?(?:\n|\z)"


def front_matter(content: Column) -> Column:
    """The front-matter block (lines between the fences), or NULL if none."""
    return F.get(F.regexp_extract_all(content, F.lit(FRONT_MATTER_PATTERN), 1), F.lit(0))


def _key_pattern(key: str) -> str:
    return r"(?dm)^" + key.replace("-", r"\-") + r":(.*)$"


def has_key(fm: Column, key: str) -> Column:
    """The front matter has a line starting with ``key:``."""
    return fm.rlike(r"(?dm)^" + key.replace("-", r"\-") + r":")


def key_line(fm: Column, key: str) -> Column:
    """Rest of the line of ``key`` without a CR line end, spaces and tabs around it; empty when absent."""
    return F.btrim(F.regexp_replace(F.regexp_extract(fm, _key_pattern(key), 1), r"\r\z", ""), F.lit(" \t"))


def unquoted(value: Column) -> Column:
    """The value without one pair of enclosing quotes; NULL when nothing is left."""
    inner = value.substr(F.lit(2), F.length(value) - 2)
    return F.nullif(
        F.when(value.rlike(r'(?s)^".*"\z'), F.replace(inner, F.lit('\\"'), F.lit('"')))
        .when(value.rlike(r"(?s)^'.*'\z"), F.replace(inner, F.lit("''"), F.lit("'")))
        .otherwise(value), F.lit(""))


def key_value(fm: Column, key: str) -> Column:
    """Cleaned value of ``key`` in a front-matter block; NULL when absent or empty."""
    return unquoted(key_line(fm, key))


def date_part(value: Column) -> Column:
    """A date-time keeps its first ten characters; other text is unchanged."""
    return F.when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]"), F.substring(value, 1, 10)).otherwise(value)


def note_name(path: Column) -> Column:
    """File name without folders and the ``.md`` extension."""
    return F.regexp_extract(path, r"([^/]*)\.md\z", 1)


def is_markdown(path: Column) -> Column:
    """Path ends in ``.md`` (case-sensitive)."""
    return path.endswith(".md")


def computed_once(df: DataFrame, *columns: Column) -> DataFrame:
    """``df`` with the named columns added, each computed once per row.

    A plain projection is merged into later filters and projections, which then
    repeat its expressions for every reference; a generator's output is not.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def with_front_matter(notes: DataFrame) -> DataFrame:
    """Add ``fm`` (front-matter block or NULL) to a notes DataFrame."""
    return computed_once(notes, front_matter(F.col("content")).alias("fm"))


def kept_notes(notes: DataFrame) -> DataFrame:
    """Markdown files whose front matter has a status key, with ``fm`` added."""
    fm_notes = with_front_matter(notes.where(is_markdown(F.col("note_path"))))
    return fm_notes.where(F.col("fm").isNotNull() & has_key(F.col("fm"), "status"))


def note_fields(fm_notes: DataFrame) -> DataFrame:
    """Replace ``fm`` by the eight raw fields that it holds."""
    lines = computed_once(fm_notes, *[key_line(F.col("fm"), key).alias(f"_{name}") for name, key in NOTE_KEYS.items()])
    values = {name: unquoted(F.col(f"_{name}")) for name in NOTE_KEYS}
    fields = computed_once(lines.drop("fm"), *[
        (date_part(value) if name in DATE_COLUMNS else value).alias(name) for name, value in values.items()])
    return fields.drop(*[f"_{name}" for name in NOTE_KEYS])


def sections(content: Column, title: str) -> Column:
    """Texts below each heading with this ``title`` in a note's body, up to the next heading of its level or above.

    A heading is a line of one to six ``#``, white space and a title, whose
    case doesn't matter. Deeper headings and their texts belong to the section.
    """
    body = F.regexp_replace(content, FRONT_MATTER_PATTERN, "")
    pattern = (r"(?dmsiU)^(#{1,6})[^\S\n]+" + re.escape(title)
               + r"[^\S\n]*(?:\n|\z)(.*?)(?=^(?!\1#)#{1,6}[^\S\n]+\S|\z)")
    return F.regexp_extract_all(body, F.lit(pattern), F.lit(2))


def notes_scan(notes: DataFrame, keep_path: bool = False) -> DataFrame:
    """Raw application rows from notes: note name plus eight front-matter fields.

    One row per ``.md`` file whose front matter has a status key (an empty
    status keeps the row). With ``keep_path`` the ``note_path`` and
    ``modified_at`` columns are carried along.
    """
    fields = note_fields(kept_notes(notes).drop("content"))
    extra = ["note_path", "modified_at"] if keep_path else []
    return fields.select(*extra, note_name(F.col("note_path")).alias("filename"), *NOTE_KEYS)


def absolute_folder(folder: str) -> str:
    """``folder`` as an absolute path or URI."""
    return (folder if ":/" in folder else os.path.abspath(folder)).rstrip("/")


def _read_files(batches: Iterator[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    store, base = fs.FileSystem.from_uri(root)
    for batch in batches:
        for path in batch.column("note_path").to_pylist():
            with store.open_input_stream(f"{base}/{path}", compression=None) as stream:
                text = stream.read().decode("utf-8-sig", "replace")
            info = store.get_file_info(f"{base}/{path}")
            yield pa.RecordBatch.from_arrays(
                [pa.array([path]), pa.array([text]), pa.array([info.mtime], pa.timestamp("us", "UTC"))],
                ["note_path", "content", "modified_at"])


def read_notes_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a vault folder into (note_path, content, modified_at), one row per file.

    ``note_path`` is the path relative to ``folder``. Every file counts, also
    those whose names start with ``_`` or ``.``, which Spark's own readers
    skip. The driver lists names only; executors read the files.
    """
    root = absolute_folder(folder)
    store, base = fs.FileSystem.from_uri(root)
    found = store.get_file_info(fs.FileSelector(base, recursive=True))
    paths = [(f.path[len(base):].lstrip("/"),) for f in found if f.type == fs.FileType.File]
    slices = max(1, min(len(paths), 10 * spark.sparkContext.defaultParallelism))
    return spark.createDataFrame(paths, "note_path string").repartition(slices, "note_path").mapInArrow(
        partial(_read_files, root=root), "note_path string, content string, modified_at timestamp")


def _write_files(batches: Iterator[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    store, base = fs.FileSystem.from_uri(root)
    made = set()
    for batch in batches:
        for path, content in zip(batch.column("note_path").to_pylist(), batch.column("content").to_pylist()):
            target = f"{base}/{path}"
            parent = target.rpartition("/")[0]
            if parent not in made:
                store.create_dir(parent, recursive=True)
                made.add(parent)
            with store.open_output_stream(target, compression=None) as stream:
                stream.write((content or "").encode())
        yield batch.select(["note_path"])


def write_notes_folder(notes: DataFrame, folder: str) -> None:
    """Write each row's ``content`` as a UTF-8 file at its ``note_path`` under ``folder``.

    Executors write the files; a task that runs again writes the same ones.
    """
    notes.select("note_path", "content").mapInArrow(
        partial(_write_files, root=absolute_folder(folder)), "note_path string").write.format("noop").mode("overwrite").save()


def _write_archive(batches: Iterator[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    batch = next((b for b in batches if b.num_rows), None)
    if batch is None:
        return
    store, base = fs.FileSystem.from_uri(root)
    store.create_dir(base, recursive=True)
    target = f"{base}/notes-{TaskContext.get().partitionId():05d}.tar.gz"
    with store.open_output_stream(target, compression=None) as stream, tarfile.open(fileobj=stream, mode="w|gz") as archive:
        for part in chain([batch], batches):
            for path, content in zip(part.column("note_path").to_pylist(), part.column("content").to_pylist()):
                text = (content or "").encode()
                entry = tarfile.TarInfo(path or ".md")
                entry.size = len(text)
                archive.addfile(entry, io.BytesIO(text))
            yield part.select(["note_path"])


def write_notes_archives(notes: DataFrame, folder: str) -> None:
    """Write each row's ``content`` as a UTF-8 file at its ``note_path`` in one of the .tar.gz archives in ``folder``.

    Unpacked in a vault, they give the files that ``write_notes_folder`` writes.
    Notes are short, and a file of its own takes a whole block of the disk for each.
    """
    notes.select("note_path", "content").mapInArrow(
        partial(_write_archive, root=absolute_folder(folder)), "note_path string").write.format("noop").mode("overwrite").save()


__all__ = ["notes_scan", "note_fields", "sections", "write_notes_folder", "write_notes_archives", "kept_notes", "read_notes_folder", "front_matter", "key_value",
           "note_name", "is_markdown", "has_key", "with_front_matter", "KNOWN_KEYS", "RAW_COLUMNS"]
