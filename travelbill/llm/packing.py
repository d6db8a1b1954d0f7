"""Packing of tokenized documents into training sequences: concatenate and cut.

All documents are laid end to end and cut every ``length`` tokens. A first pass
tokenizes each partition once and stores its ids with their offsets inside the
partition; the partitions' totals, summed up in order, turn these into offsets
in the whole stream. A second pass cuts the stored ids at the sequence borders.
No step needs more than one document, and only the last sequence has padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelbill.llm.common import part_starts, stored
from travelbill.llm.tokens import slices, worker_tokenizer

SEQUENCE_TOKENS = 4096
END_ID = 2
# Workers keep their word table for later tasks; packing leaves room for other stages.
TABLE_WORDS = 1_000_000
PACKING_SLICE = 12 << 20

TOKEN_ROWS = "doc_id long, part int, at long, n long, width int, ids binary"


def token_rows(
    documents: DataFrame, tokenizer: str, drops_spaces: bool, end: int = END_ID, table_words: int = TABLE_WORDS,
    slice_bytes: int = PACKING_SLICE,
) -> DataFrame:
    """One row per document: its partition, the tokens before it there, and its ids.

    ``ids`` are little-endian unsigned integers of ``width`` bytes, closed by the
    end id. A null text counts as empty. ``documents`` has doc_id and text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = worker_tokenizer(tokenizer, drops_spaces, table_words)
        part, at, width = TaskContext.get().partitionId(), 0, words.dtype.itemsize
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1)
            for start, stop in slices(texts, slice_bytes):
                ids, ends = words.encode(texts[start:stop], end)
                starts = np.concatenate([[0], ends[:-1]])
                offsets = pa.py_buffer(np.concatenate([[0], ends * width]).astype(np.int32))
                n = stop - start
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids[start:stop],
                        pa.array(np.full(n, part, np.int32)),
                        pa.array(at + starts),
                        pa.array(ends - starts),
                        pa.array(np.full(n, width, np.int32)),
                        pa.Array.from_buffers(pa.binary(), n, [None, offsets, pa.py_buffer(ids)]),
                    ],
                    names=["doc_id", "part", "at", "n", "width", "ids"],
                )
                at += int(ends[-1])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, TOKEN_ROWS)


def with_global_starts(tokens: DataFrame) -> DataFrame:
    """Add ``first``, the number of tokens before each row in the whole stream."""
    sizes = tokens.groupBy("part").agg(F.max(F.col("at") + F.col("n")).alias("size"))
    # One row per partition, so its size has a bound.
    return tokens.join(F.broadcast(part_starts(sizes)), "part").withColumn("first", F.col("base") + F.col("at"))


def pack(
    documents: DataFrame,
    tokenizer: str,
    length: int = SEQUENCE_TOKENS,
    drops_spaces: bool = True,
    end: int = END_ID,
    with_ids: bool = True,
) -> DataFrame:
    """Pack whole documents into sequences of ``length`` tokens.

    Returns one row per piece of a document: doc_id; start, the document's ids
    before the piece; length; ids_crc32, the unsigned CRC-32 of the ids as
    little-endian 32-bit integers; doc_tokens, all ids of the document; the
    sequence_id and the piece's offset there; and the ids themselves unless
    ``with_ids`` is off. A null or empty text is its end id alone; repeated rows
    are packed as often as they occur; other columns are ignored; an empty table
    gives no rows.
    """
    fields = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, first, n, width, raw in zip(*(batch.column(i).to_pylist() for i in range(4)), batch.column(4)):
                ids = np.frombuffer(raw.as_buffer(), f"<u{width}").astype("<u4")
                start = 0
                while start < n:
                    sequence, offset = divmod(first + start, length)
                    size = min(length - offset, n - start)
                    piece = ids[start : start + size]
                    row = doc_id, start, size, zlib.crc32(piece), n, sequence, offset
                    rows.append((*row, piece.astype(np.int32)) if with_ids else row)
                    start += size
            columns = list(zip(*rows)) or [[]] * (7 + with_ids)
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
            kinds = [pa.int64()] * 7 + [pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=names[: len(columns)]
            )

    tokens = stored(token_rows(documents, tokenizer, drops_spaces, end), "packing")
    rows = with_global_starts(tokens).select("doc_id", "first", "n", "width", "ids")
    return rows.mapInArrow(cut, fields + ", ids array<int>" * with_ids)
