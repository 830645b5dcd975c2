"""Packing documents into training sequences by power-of-two decomposition."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tokens import token_ids

_ROWS = 4096


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_length: int = 2048, end_id: int = 1,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Cut the token ids of every document into pieces whose lengths are powers of two, up to `max_length`.

    Each piece is a training sequence of its own: none crosses documents, and none needs padding. Returns one row
    per piece: (id_col, start, length, doc_tokens, sequence_id, offset, tokens). `tokens` holds the piece's ids as
    little-endian unsigned 32-bit numbers, and `start` counts the document's ids before it. Every document ends
    with `end_id`, so an empty or null text gives one piece of one id. A batch takes rows of one `length`:
    each partition holds them together, and `write_buckets` stores them in folders. Repeated rows are packed again. Other columns are not read.

    `max_length` must be a power of two. `tokenizer_dir` holds the vocabulary file on every executor; it defaults
    to the environment variable TOKENIZER_DIR.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    kind = docs.schema[id_col].dataType.simpleString()
    pieces = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        lambda b: _pieces(b, max_length, end_id, folder), f"id {kind}, start long, length long, doc_tokens long, tokens binary"
    )
    return pieces.select(
        F.col("id").alias(id_col), "start", "length", "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "tokens",
    ).sortWithinPartitions("length")


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed pieces with one folder for each length, so that a reader fills batches from one folder."""
    pieces.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)


def piece_lengths(tokens: int, max_length: int) -> list[int]:
    """The lengths of a document's pieces: as many of the greatest as fit, then the binary digits of the rest."""
    rest = tokens % max_length
    return [max_length] * (tokens // max_length) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def _pieces(batches: Iterator[pa.RecordBatch], max_length: int, end_id: int, folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, starts, lengths, totals, tokens = [], [], [], [], []

        def packed(source=batch["id"]):
            columns = [source.take(pa.array(rows, pa.int32())), *(pa.array(x, pa.int64()) for x in (starts, lengths, totals)), pa.array(tokens, pa.binary())]
            for x in (rows, starts, lengths, totals, tokens):
                x.clear()
            return pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "doc_tokens", "tokens"])

        for row, text in enumerate(batch["text"]):
            ids = np.append(token_ids(text.as_py(), folder), np.uint32(end_id)).astype("<u4")
            start = 0
            for length in piece_lengths(len(ids), max_length):
                rows.append(row)
                starts.append(start)
                lengths.append(length)
                totals.append(len(ids))
                tokens.append(ids[start : start + length].tobytes())
                start += length
            if len(rows) >= _ROWS:
                yield packed()
        yield packed()
