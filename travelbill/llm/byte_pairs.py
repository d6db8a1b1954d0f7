"""Byte-pair encoding of texts by a tree of joins, and decoding back to bytes.

Encodings form a monoid: the encoding of a byte string follows from those of
its two halves. A string is halved down to single bytes, and neighbours are
joined on the way up by encoding the few tokens around the seam anew. The window
grows until it fits its surroundings, which is certain as soon as the tokens on
either side of each of its edges encode to themselves as a pair: a row of tokens
in which every neighbouring pair does so is the encoding of its bytes. (The first
merge across an edge would also happen if the two tokens there stood alone.)
So a string of any length costs little more than its seams, and equal halves of
different words are encoded once.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from travelbill.llm.common import worker_tables
from travelbill.llm.tokens import OTHER_SPACE, WordTokenizer, slices

# The pieces of a text that are encoded separately, as the public rank files ask for.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A piece always ends between a letter and a blank, so long texts may be cut there.
CUT = regex.compile(r"\p{L}(?= \p{L})")
CUT_CHARS = 1 << 20

# Words and parts of words that a worker remembers, at some 150 bytes each.
KNOWN_WORDS = 500_000
KNOWN_HALVES = 200_000
KNOWN_SEAMS = 200_000
HALF_BYTES = 8

LEAF_IDS = 4096
SLICE_BYTES = 10 << 20
UNRANKED = 1 << 32


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a file with a base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """Encodes and decodes by ranks: the pair with the lowest rank merges first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.halves: dict[bytes, list[int]] = {}
        self.seams: dict[int, list[int] | None] = {}

    def merged(self, window: bytes) -> list[int]:
        """The encoding of a short byte string, merge by merge."""
        rank = self.ranks.get
        parts = [window[k : k + 1] for k in range(len(window))]
        while len(parts) > 1:
            found = [rank(a + b, UNRANKED) for a, b in zip(parts, parts[1:])]
            lowest = min(found)
            if lowest == UNRANKED:
                break
            done = 0
            for _ in range(found.count(lowest)):
                try:
                    k = found.index(lowest, done)
                except ValueError:  # it overlapped the one before
                    break
                parts[k] += parts[k + 1]
                parts[k + 1] = b""
                done = k + 2
            parts = [part for part in parts if part]
        return [self.ranks[part] for part in parts]

    def seam(self, left: int, right: int) -> list[int] | None:
        """The encoding of two tokens in a row, or None if they stay as they are."""
        pair = left << 32 | right
        if pair in self.seams:
            return self.seams[pair]
        if len(self.seams) >= KNOWN_SEAMS:
            self.seams.clear()
        found = self.merged(self.tokens[left] + self.tokens[right])
        self.seams[pair] = found = None if found == [left, right] else found
        return found

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two encoded strings in a row."""
        window = self.seam(left[-1], right[0])
        if window is None:
            return left + right
        before = after = 1  # tokens of either side in the window
        while True:
            calm_before = before >= len(left) or self.seam(left[-before - 1], window[0]) is None
            calm_after = after >= len(right) or self.seam(window[-1], right[after]) is None
            if calm_before and calm_after:
                return left[:-before] + window + right[after:]
            before = before if calm_before else min(2 * before, len(left))
            after = after if calm_after else min(2 * after, len(right))
            window = self.merged(b"".join([self.tokens[i] for i in left[-before:] + right[:after]]))

    def tree(self, piece: bytes) -> list[int]:
        """The encoding of a piece from those of its halves. The first half is the
        largest power of two, so that equal runs are cut alike."""
        size = len(piece)
        if size == 1:
            return [self.ranks[piece]]
        half = 1 << ((size - 1).bit_length() - 1)
        if size > HALF_BYTES:
            return self.join(self.tree(piece[:half]), self.tree(piece[half:]))
        found = self.halves.get(piece)
        if found is None:
            if len(self.halves) >= KNOWN_HALVES:
                self.halves.clear()
            found = self.halves[piece] = self.join(self.tree(piece[:half]), self.tree(piece[half:]))
        return found

    def encode_piece(self, piece: bytes) -> list[int]:
        """A piece that is a token as a whole is that token."""
        whole = self.ranks.get(piece)
        return self.tree(piece) if whole is None else [whole]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens, concatenated up a tree of halves."""
        if len(ids) <= LEAF_IDS:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


class ByteWords(WordTokenizer):
    """Encodes slices of texts by ranks: each distinct word of a slice only once."""

    added = re.compile("(?!)")
    whole = OTHER_SPACE
    drops_spaces = False
    table_words = KNOWN_WORDS

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self.dtype = np.dtype("H" if max(pairs.tokens) < 1 << 16 else "I")
        self.known: dict[str, bytes] = {}

    def _encoded(self, word: str) -> bytes:
        """Ids of a word, or of a whole text that isn't safely cut into words."""
        encode = self.pairs.encode_piece
        if word.removeprefix(" ").isalpha():
            return array(self.dtype.char, encode(word.encode())).tobytes()
        ids = array(self.dtype.char)
        start = 0
        while start < len(word):
            cut = CUT.search(word, start + CUT_CHARS) if len(word) - start > CUT_CHARS else None
            stop = cut.end() if cut else len(word)
            for piece in PIECES.findall(word[start:stop]):
                ids.extend(encode(piece.encode()))
            start = stop
        return ids.tobytes()

    def packed(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as one binary value of little-endian 32-bit numbers."""
        ids, stops = self.encode(texts, 0)
        ids = np.delete(ids, stops - 1).astype("<u4")  # without the ids that close the texts
        offsets = np.concatenate([[0], stops - np.arange(1, len(stops) + 1)]) * 4
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])

    def unpacked(self, ids: pa.Array) -> pa.Array:
        """The bytes that each row of packed ids stands for."""
        self.known.clear()  # leaves the memory to the texts
        decode = self.pairs.decode
        return pa.array([decode(np.frombuffer(row or b"", "<u4")) for row in ids.to_pylist()], pa.large_binary())


_loaded: dict[str, ByteWords] = {}
worker_tables.append(_loaded)


def _words(path: str) -> ByteWords:
    """The encoder of this Python worker, loaded once."""
    if path not in _loaded:
        _loaded[path] = ByteWords(BytePairs(read_ranks(path)))
    return _loaded[path]


def _with_column(rows: DataFrame, source: str, out: str, work: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``rows`` with the binary column ``out``, made from slices of ``source``."""
    others = [name for name in rows.columns if name != out]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            for start, stop in slices(column, SLICE_BYTES):
                part = batch.slice(start, stop - start)
                made = work(column.slice(start, stop - start)).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], made], names=[*others, out])

    schema = rows.select(*[f"`{name}`" for name in others]).schema.add(out, "binary")
    return rows.select(*[f"`{name}`" for name in others], rows[source].alias("_from")).mapInArrow(add, schema)


def encode_texts(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``documents`` with ``ids``: the token ids of each whole text, packed as
    little-endian unsigned 32-bit numbers.

    ``ranks_path`` names a rank file that every executor can read. Null texts count
    as empty and have no ids. Other columns stay as they are, repeated rows too; a
    given column ``ids`` is replaced.
    """
    return _with_column(documents, "text", "ids", lambda texts: _words(ranks_path).packed(texts))


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that the packed ``ids`` stand for.

    Null ids count as empty. An id that the ranks lack fails the job.
    """
    return _with_column(encoded, "ids", "decoded", lambda ids: _words(ranks_path).unpacked(ids))
