"""Token counts of whole texts, by a SentencePiece model.

Arrow batches of texts go to the tokenizer and only lengths come back. Texts
are grouped so that each call gets a similar number of bytes, and every text is
split where no token can cross: before a space that follows another character.
Recurring parts are counted once for each group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.common import documents
from hirelens.llm.packing import tokenizer_path

TOKENIZER_FILE = "piece_bpe_32k.model"
LIMIT = 4096
BATCH_BYTES = 8 << 20
# Parts whose counts a process keeps; the table starts anew when it is full.
KEPT_PARTS = 1_000_000
# The model writes a space as this character and treats both alike.
_SPACE = "▁"
_BOUNDARY = re.compile("(?<=[^ ]) ")


class PieceCounter:
    """Token counts by one SentencePiece model, of which no piece continues across a space."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        if any(re.search(f"[^{_SPACE}]{_SPACE}", piece) for piece in pieces):
            raise ValueError(f"{path} has pieces that span a space, so texts can't be split at spaces")
        self.counts: dict[str, int] = {}

    @staticmethod
    def parts(text: str) -> list[str]:
        """The text without the spaces at which it is split; each part stands for a space and itself."""
        text = text.replace(_SPACE, " ")
        if not text:
            return []
        return _BOUNDARY.split(text) if "  " in text or text[0] == " " else text.split(" ")

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, without begin and end tokens."""
        split = [self.parts(text) for text in texts]
        wanted = set().union(*split)
        missing = sorted(wanted.difference(self.counts))
        if len(self.counts) + len(missing) > KEPT_PARTS:
            self.counts, missing = {}, sorted(wanted)
        for part, ids in zip(missing, self.model.encode(missing, num_threads=1)):
            self.counts[part] = len(ids)
        # What follows a final space is that space alone.
        self.counts[""] = 1
        return [sum(map(self.counts.__getitem__, parts)) for parts in split]


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    """One ``PieceCounter`` for each file and process."""
    return PieceCounter(path)


def _count_batches(batches: Iterator[pa.RecordBatch], path: str, batch_bytes: int) -> Iterator[pa.RecordBatch]:
    counter = piece_counter(path)
    for batch in batches:
        tokens, group, size = [], [], 0
        for text, n_bytes in zip(batch.column("text"), batch.column("n_bytes").to_pylist()):
            group.append(text.as_py())
            size += n_bytes
            if size >= batch_bytes:
                tokens += counter.count(group)
                group, size = [], 0
        tokens += counter.count(group)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])


def token_counts(docs: DataFrame, tokenizer: str, limit: int = LIMIT, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every row; null texts count as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                        F.octet_length(text).cast("long").alias("n_bytes"))
    return texts.mapInArrow(partial(_count_batches, path=tokenizer, batch_bytes=batch_bytes),
                            "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every row of the ``documents`` table."""
    return token_counts(documents(spark, tables_dir), tokenizer_path(TOKENIZER_FILE))
