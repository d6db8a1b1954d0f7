"""Compressed token files: canonical length-limited Huffman codes in blocks.

A token file is a folder with two Parquet tables. ``codebook`` has the code
length of each id, which is all that canonical codes need. ``blocks`` has runs
of whole documents in ascending doc_id order: the coded ids, each document's
end, and the bit offset of every ``STEP``-th id. Blocks decode on their own, and
inside a block all runs between two offsets decode side by side, one table
look-up for each id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travelbill.llm.common import part_starts, stored
from travelbill.llm.packing import END_ID, token_rows
from travelbill.llm.tokens import SLICE_BYTES, TABLE_WORDS

LONGEST_CODE = 18
STEP = 256
# Ids after which a block is closed; a longer document is a block of its own.
BLOCK_TOKENS = 1 << 19

BLOCKS = "part int, at long, n long, doc_ids array<long>, ends array<long>, bits binary, checkpoints array<long>"


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits for the counted ids
    (0 for ids that never occur), by package-merge."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids need codes of more than {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    levels, packages = [], np.empty(0)
    for _ in range(longest):
        both = np.concatenate([leaves, packages])
        rank = np.argsort(both, kind="stable")
        levels.append(rank < len(leaves))
        merged = both[rank]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):  # the cheapest items of each level, from the last
        own = int(is_leaf[:take].sum())
        lengths[order[:own]] += 1
        take = 2 * (take - own)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        sizes = lengths[order].astype(np.int64)
        room = np.int64(1) << (int(sizes.max()) - sizes)
        codes[order] = (np.cumsum(room) - room) >> (int(sizes.max()) - sizes)
    return codes


def encode_ids(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The coded bits, most significant first, and the bit offset of every STEP-th id."""
    sizes = lengths[ids].astype(np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    total = int(ends[-1]) if len(ends) else 0
    word, shift = starts >> 5, (64 - sizes - (starts & 31)).astype(np.uint64)
    spread = codes[ids] << shift
    words = np.zeros((total >> 5) + 2, np.uint64)
    if len(ids):
        # A code begins in every word, as none is longer, and codes never share a
        # bit, so adding them up is the same as joining them.
        firsts = np.flatnonzero(np.diff(word, prepend=-1))
        words[: len(firsts)] = np.add.reduceat(spread >> np.uint64(32), firsts)
        words[1 : len(firsts) + 1] += np.add.reduceat(spread & np.uint64(0xFFFFFFFF), firsts)
    return words.astype(">u4").tobytes(), starts[::STEP]


def decode_table(lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For every possible next ``longest`` bits, the id they begin with and its code length."""
    longest = int(lengths.max()) if len(lengths) and lengths.max() else 1
    order = np.lexsort((codes, lengths))
    order = order[lengths[order] > 0]
    room = 1 << (longest - lengths[order].astype(np.int64))
    ids = np.zeros(1 << longest, np.uint32)
    sizes = np.ones(1 << longest, np.uint8)
    ids[: room.sum()] = np.repeat(order, room)
    sizes[: room.sum()] = np.repeat(lengths[order], room)
    return ids, sizes, longest


def decode_ids(bits: bytes, n: int, checkpoints: np.ndarray, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """All ``n`` ids of a block."""
    ids, sizes, longest = table
    words = np.frombuffer(bits, ">u4").astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    at = np.array(checkpoints, np.int64)
    out = np.empty((STEP, len(at)), np.uint32)
    last = len(pairs) - 1
    for step in range(STEP):
        ahead = pairs[np.minimum(at >> 5, last)] << (at & 31).astype(np.uint64)
        ahead >>= np.uint64(64 - longest)
        out[step] = ids[ahead]
        at += sizes[ahead]
    return out.T.reshape(-1)[:n]


def all_rows(column: pa.Array) -> pa.ListArray:
    """The whole column as one list."""
    return pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str, drops_spaces: bool = False, end: int = END_ID
) -> None:
    """Encode whole documents and write them to ``path`` in ascending doc_id order.

    A null or empty text is its end id alone. Null doc_ids come first; rows that
    share a doc_id are ordered by a hash of their text. Other columns are
    ignored, and an empty table gives files without blocks.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The hash spreads a doc_id with many rows over several ranges.
    keys = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = documents.select("doc_id", "text").repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    tokens = stored(token_rows(ordered, tokenizer, drops_spaces, end, TABLE_WORDS, SLICE_BYTES), "tokens", "snappy")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                ids = np.frombuffer(pc.binary_join(all_rows(batch.column(1)), b"")[0].as_buffer(), f"<u{batch.column(0)[0]}")
                found = np.bincount(ids, minlength=len(totals))
                found[: len(totals)] += totals
                totals = found
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["id", "n"])

    # One row per id of the vocabulary at most.
    counted = tokens.select("width", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n")).collect()
    counts = np.zeros(max((row[0] for row in counted), default=-1) + 1, np.int64)
    for number, n in counted:
        counts[number] = n
    lengths = code_lengths(counts)
    book = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(book, "id long, length int").coalesce(1).write.parquet(f"{path}/codebook")
    shared = spark.sparkContext.broadcast((lengths, canonical_codes(lengths)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run: list[tuple[int, int, int | None, np.ndarray]] = []

        def block() -> pa.RecordBatch:
            ids = np.concatenate([row[3] for row in run])
            bits, checkpoints = encode_ids(ids, *shared.value)
            ends = np.cumsum([len(row[3]) for row in run])
            values = run[0][0], run[0][1], len(ids), [row[2] for row in run], ends, bits, checkpoints
            kinds = pa.int32(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 2, pa.binary(), pa.list_(pa.int64())
            names = ["part", "at", "n", "doc_ids", "ends", "bits", "checkpoints"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=names)

        size = 0
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(4)]
            for part, at, doc_id, width, raw in zip(*columns, batch.column(4)):
                if run and (size >= BLOCK_TOKENS or part != run[0][0] or at != run[0][1] + size):
                    yield block()
                    run, size = [], 0
                run.append((part, at, doc_id, np.frombuffer(raw.as_buffer(), f"<u{width}").copy()))
                size += len(run[-1][3])
        if run:
            yield block()

    tokens.select("part", "at", "doc_id", "width", "ids").mapInArrow(encode, BLOCKS).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode a token file into one row per document.

    Columns: doc_id; start, the ids of all documents before it; n_tokens;
    ids_crc32, the unsigned CRC-32 of the ids as little-endian 32-bit integers;
    and the ids unless ``with_ids`` is off.
    """
    book = spark.read.parquet(f"{path}/codebook").collect()  # one row per id of the vocabulary
    lengths = np.zeros(max((row.id for row in book), default=-1) + 1, np.uint8)
    for row in book:
        lengths[row.id] = row.length
    shared = spark.sparkContext.broadcast(lengths)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for batch in batches:
            table = table or decode_table(shared.value, canonical_codes(shared.value))
            for i in range(batch.num_rows):
                first, n, doc_ids, ends, bits, checkpoints = (batch.column(k)[i] for k in range(6))
                points = checkpoints.values.to_numpy(zero_copy_only=False)
                ids = decode_ids(bits.as_buffer(), n.as_py(), points, table).astype("<u4")
                stops = ends.values.to_numpy(zero_copy_only=False)
                starts = np.concatenate([[0], stops[:-1]])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, stops)]
                columns = [doc_ids.values, pa.array(first.as_py() + starts), pa.array(stops - starts), pa.array(sums, pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    offsets = np.concatenate([[0], stops]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(offsets, ids.astype(np.int32)))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(F.max(F.col("at") + F.col("n")).alias("size"))
    rows = blocks.join(F.broadcast(part_starts(sizes)), "part").select(
        (F.col("base") + F.col("at")).alias("first"), "n", "doc_ids", "ends", "bits", "checkpoints"
    )
    return rows.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)
