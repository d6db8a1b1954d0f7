"""Benchmark decontamination: test passages found by a Wu-Manber search on words.

Every ``window`` words in a row of a test item are a pattern. A table of word
pairs tells how far the search may jump ahead from each position; only where a
pair ends some pattern are the patterns with that ending looked at, chosen by
their first pair and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelbill.llm.common import cut_lineage, free_worker_memory, keeping_columns

WINDOW_WORDS = 10
# Text bytes of test items searched for at a time: the size of a broadcast.
BLOCK_BYTES = 16 << 20

# A-Z become a-z; all other ASCII but digits and a-z parts words.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def words_of(text: bytes | str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and all non-ASCII characters."""
    if isinstance(text, str):
        text = text.encode()
    return (text or b"").translate(_FOLD).split()


class WordSearch:
    """Wu-Manber tables for patterns of ``size`` words each."""

    def __init__(self, size: int):
        self.size, self.block = size, min(2, size)
        self.furthest = size - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.endings: dict[tuple[bytes, ...], dict[tuple[bytes, ...], dict[tuple[bytes, ...], set]]] = {}

    def add(self, pattern: tuple[bytes, ...], item) -> None:
        for end in range(self.block, self.size + 1):
            pair = pattern[end - self.block : end]
            self.shifts[pair] = min(self.shifts.get(pair, self.furthest), self.size - end)
        same_ending = self.endings.setdefault(pattern[-self.block :], {})
        same_ending.setdefault(pattern[: self.block], {}).setdefault(pattern, set()).add(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """Start of each occurrence with the items that hold the pattern."""
        shift, furthest, size, block = self.shifts.get, self.furthest, self.size, self.block
        pairs = list(zip(words, words[1:])) if block == 2 else [(w,) for w in words]
        at, last = size - block, len(pairs)
        while at < last:
            step = shift(pairs[at], furthest)
            if step:
                at += step
                continue
            start = at - size + block
            if patterns := self.endings[pairs[at]].get(pairs[start]):
                if items := patterns.get(tuple(words[start : start + size])):
                    yield start, items
            at += 1


def build_searches(items: list[tuple], window: int) -> list[WordSearch]:
    """One search for each pattern length; items shorter than a window are one pattern."""
    searches: dict[int, WordSearch] = {}
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        if size:
            search = searches.setdefault(size, WordSearch(size))
            for start in range(len(words) - size + 1):
                search.add(tuple(words[start : start + size]), item)
    return list(searches.values())


def find_overlaps(
    documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add to each document what it shares with the test items.

    ``documents`` has a text, ``items`` an item_id and a text. New columns:
    n_words; hit_words, the places of all words inside an occurrence of a window;
    hit_items, the item_ids with an occurring window, in order as strings. They
    replace columns of the same names. A null or wordless text has no hits; items
    without id or words are never found; repeated items count once. Test sets
    larger than ``block_bytes`` are searched for in several passes.
    """
    spark = documents.sparkSession
    wanted = items.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    found = documents.withColumns(
        {
            "n_words": F.lit(0).cast("long"),
            "hit_words": F.array().cast("array<int>"),
            "hit_items": F.array().cast("array<string>"),
        }
    )
    for block in range(blocks):
        chosen = wanted.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        searches = spark.sparkContext.broadcast(build_searches([tuple(row) for row in chosen.collect()], window))
        found = found.mapInArrow(_searcher(searches), found.schema)
        if block < blocks - 1:
            found = cut_lineage(found)  # one block's tables in memory at a time
    return found


def _searcher(searches):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker_memory()
        for batch in batches:
            columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
            n_words, hit_words, hit_items = [], [], []
            texts = columns["text"].cast(pa.binary())
            for text, hits, ids in zip(texts, columns["hit_words"], columns["hit_items"]):
                words = words_of(text.as_py())
                places, items = set(hits.as_py()), set(ids.as_py())
                for tables in searches.value:
                    for start, own in tables.find(words):
                        places.update(range(start, start + tables.size))
                        items |= own
                n_words.append(len(words))
                hit_words.append(sorted(places))
                hit_items.append(sorted(items))
            columns["n_words"] = pa.array(n_words, pa.int64())
            columns["hit_words"] = pa.array(hit_words, pa.list_(pa.int32()))
            columns["hit_items"] = pa.array(hit_items, pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return search


def drop_contaminated(documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that share no window with a test item, unchanged."""
    made = {"n_words", "hit_words", "hit_items"}
    return keeping_columns(documents, made, lambda d: find_overlaps(d, items, window).filter(F.size("hit_words") == 0))
