"""Small invented documents with every oddity that the text operators must bear."""

from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "row string, size string, kept string, spans string, fingerprint string, text_key string, place string")


def prose(seed: int, words: int) -> str:
    """Invented words in lines."""
    rng = random.Random(seed)
    made = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(words)]
    return "".join(word + rng.choice([" ", " ", " ", ", ", ".\n"]) for word in made)


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """(doc_id, text, lang, source): copies, near copies, shared passages, nulls, empty and long texts."""
    passage = prose(900, 30)
    rows = [(i, prose(i, 40 + 7 * i), "en" if i % 3 else "de", f"s{i % 4}") for i in range(24)]
    rows += [(30 + i, rows[5][1].replace(" ", "  ") if i % 2 else rows[5][1], "en", "s0") for i in range(8)]
    rows += [(40 + i, prose(100 + i, 60) + passage + prose(200 + i, 30), "en", "s1") for i in range(6)]
    rows += [(50, prose(50, 400), "en", "s2"), (51, prose(50, 400).replace(".", "!", 1), "en", "s2")]
    rows += [(60, None, "en", "s0"), (61, "", None, None), (62, " \n\t", "en", None), (63, "a", "fr", "s3")]
    rows += [(64, "É ß ñ 中文 \U0001f600 " * 20, "fr", "s3"), (65, "ab" * 300, "en", "s3"), (66, "x\x00y \x1c ▁ z  q ", "en", "s3")]
    # Longer than the stretches in which texts are processed, with passages across their edges.
    rows += [(70, prose(70, 200_000) + passage, "en", "s1"), (None, prose(71, 50), "en", "s1"), (None, None, None, None)]
    rows += [rows[7], rows[7]]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with further columns whose names the operators use themselves."""
    rows = [(*row, len(row[1] or ""), *["kept as is"] * 7) for row in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
