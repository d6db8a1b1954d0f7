"""Repeated passages across a corpus, found with suffix arrays over shared regions.

A passage is any string of ``length`` bytes that starts at two or more places.
Building one suffix array over a corpus is out of reach, so suffixes first meet in
groups. Every passage has an anchor, its substring with the smallest hash, and
equal passages have equal anchors. Neighbouring passages with one anchor form a
run; runs whose anchor occurs once are unique and most of the corpus ends here.
Runs that occur several times as a whole are repeated as a whole. Only where an
anchor has different surroundings are suffixes sorted: in suffix order, cut off at
``length`` bytes and then by position, a suffix's previous and next smaller or
larger positions with the same passage are its neighbours, which tells whether it
has an earlier or a later copy. Anchors with very many surroundings would fill one
task; their runs are cut into shorter ones, which meet by all the bytes that their
passages share, and go through the same steps again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelbill.llm.common import stored
from travelbill.llm.near_duplicates import row_key
from travelbill.llm.rolling import mix, substring_hashes
from travelbill.llm.tokens import slices

LENGTH = 400
# Most different surroundings of an anchor that are sorted together.
GROUP_RUNS = 256
# Starts in the shorter runs of anchors with more than that. A run of one start
# shares all its bytes, so that nothing is left over.
SHORTER_RUNS = (32, 8, 2, 1)
BUCKET_BYTES = 1 << 20
SLICE = 4 << 20

# lead: bytes from the first start to the anchor.
RUNS = "doc_id long, row long, start int, stop int, lead int, anchor long, content long"
SPANS = "row long, start int, stop int"


def passage_runs(raw: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of passages with one anchor in texts that lie in a row between ``bounds``.

    Returns first start, end of the starts, bytes up to the anchor, the anchor's
    hash, and a hash of the run's bytes and the anchor's place in them.
    """
    size = max(1, length // 3)
    room = length - size + 1
    if len(raw) < length:
        return (np.empty(0, np.int64),) * 5
    at = np.arange(len(raw) - size + 1)
    grams = substring_hashes(raw, at, at + size)
    bits = np.uint64(int(len(raw)).bit_length())
    keys = least = (grams >> bits << bits) | at.astype(np.uint64)
    span = 1
    while span * 2 <= room:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    n = len(raw) - length + 1
    least = np.minimum(least[:n], least[room - span : room - span + n])
    anchors = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = np.zeros(len(raw) + 1, np.int32)
    long_enough = np.diff(bounds) >= length
    inside[bounds[:-1][long_enough]] += 1
    inside[bounds[1:][long_enough] - length + 1] -= 1
    anchors[np.cumsum(inside)[:n] == 0] = -1
    # A new text starts a new run even if the anchor were the same.
    changes = np.diff(anchors, prepend=-2) != 0
    starts = np.flatnonzero(changes)
    stops = np.append(starts[1:], n)
    real = anchors[starts] >= 0
    starts, stops = starts[real], stops[real]
    leads = anchors[starts] - starts
    content = mix(substring_hashes(raw, starts, stops + length - 1) ^ mix(leads.astype(np.uint64) + np.uint64(1)))
    return starts, stops, leads, grams[anchors[starts]], content


def copies(raw: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether each start has an earlier and a later start with the same ``length`` bytes."""
    padded = np.concatenate([raw, np.zeros(length + 8, np.uint8)]).astype(np.uint64)
    width = min(8, length)
    words = np.zeros(len(raw), np.uint64)
    for i in range(width):
        words = words << np.uint64(8) | padded[i : i + len(raw)]
    rank = np.unique(words, return_inverse=True)[1].astype(np.uint64)
    while width * 2 <= length:  # ranks by 8, 16, 32 ... bytes
        further = np.append(rank[width:], np.zeros(min(width, len(rank)), np.uint64))[: len(rank)]
        rank = np.unique(rank << np.uint64(32) | further, return_inverse=True)[1].astype(np.uint64)
        width *= 2
    keys = rank[starts] << np.uint64(32) | rank[starts + length - width]
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    earlier, later = np.zeros((2, len(starts)), bool)
    earlier[order[1:]] = same
    later[order[:-1]] = same
    return earlier, later


def _runs(documents: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(2), SLICE):
                texts = [text.as_py() or b"" for text in batch.column(2)[start:stop]]
                bounds = np.cumsum([0, *map(len, texts)])
                starts, stops, leads, anchors, content = passage_runs(np.frombuffer(b"".join(texts), np.uint8), bounds, length)
                owner = np.searchsorted(bounds, starts, "right") - 1
                columns = [
                    batch.column(0)[start:stop].take(pa.array(owner)), batch.column(1)[start:stop].take(pa.array(owner)),
                    pa.array((starts - bounds[owner]).astype(np.int32)), pa.array((stops - bounds[owner]).astype(np.int32)),
                    pa.array(leads.astype(np.int32)), pa.array(anchors.view(np.int64)), pa.array(content.view(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row", "start", "stop", "lead", "anchor", "content"])

    return documents.mapInArrow(find, RUNS)


def _run_texts(documents: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Add the bytes of each run, cut out of its document."""
    fields = [name for name in runs.columns if name != "row"]
    wanted = runs.groupBy("row").agg(F.collect_list(F.struct(*fields)).alias("runs"))
    schema = runs.select("row", *fields).withColumn("text", F.lit(b"")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, own in zip(*(batch.column(i) for i in range(3))):
                text, runs = text.as_py(), own.values
                texts = [text[a.as_py() : b.as_py() + length - 1] for a, b in zip(runs.field("start"), runs.field("stop"))]
                columns = [pa.array([row.as_py()] * len(runs), pa.int64()), *runs.flatten(), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["row", *fields, "text"])

    once = documents.select("row", "text").join(wanted, "row").dropDuplicates(["row"])
    return once.select("row", "text", "runs").mapInArrow(cut, schema)


def _shorter(runs: DataFrame, width: int, length: int) -> DataFrame:
    """Cut runs into ones of at most ``width`` starts, at the same places before the
    anchor in all of them; what the passages of a piece share is its new anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "row", "start", "stop", "lead", "anchor", "content", "text"]
        for batch in batches:
            pieces = []
            for doc_id, row, first, stop, lead, text in zip(*(column.to_pylist() for column in batch.columns)):
                start = first
                while start < stop:
                    ahead = lead - (start - first)
                    block = ahead // width
                    end = min(stop, start + ahead - block * width + 1)
                    own = text[start - first : end - first + length - 1]
                    shared = ahead - block * width
                    anchor = xxhash.xxh3_64_intdigest(own[shared : shared + length - width + 1], block)
                    content = xxhash.xxh3_64_intdigest(own, ahead)
                    pieces.append((doc_id, row, start, end, ahead, anchor - (1 << 63), content - (1 << 63), own))
                    start = end
            kinds = pa.int64(), pa.int64(), *[pa.int32()] * 3, pa.int64(), pa.int64(), pa.binary()
            columns = list(zip(*pieces)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return runs.select("doc_id", "row", "start", "stop", "lead", "text").mapInArrow(cut, RUNS + ", text binary")


def _stretches(row: np.ndarray, at: np.ndarray) -> pa.Table:
    """Spans of following places in a row."""
    breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(row) != 0)) + 1
    first, last = np.append(0, breaks)[: len(at)], np.append(breaks, len(at))[: len(at)] - 1
    return pa.table({"row": row[first], "start": at[first].astype(np.int32), "stop": (at[last] + 1).astype(np.int32)})


def _sorted_out(texts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeated starts of runs that share an anchor, by suffix arrays over buckets of anchors."""

    def sort(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("row", "ascending"), ("start", "ascending")])
        texts = [text.as_py() for text in rows["text"]]
        sizes = np.array([len(text) for text in texts])
        starts = sizes - length + 1
        own = np.repeat(np.arange(len(texts)), starts)
        offset = np.arange(len(own)) - np.repeat(np.cumsum(starts) - starts, starts)
        earlier, later = copies(np.frombuffer(b"".join(texts), np.uint8), (np.cumsum(sizes) - sizes)[own] + offset, length)
        hit = earlier if keep_first else earlier | later
        return _stretches(rows["row"].to_numpy()[own[hit]], rows["start"].to_numpy()[own[hit]] + offset[hit])

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket = F.pmod(F.xxhash64("anchor"), F.lit(max(1, -(-size // BUCKET_BYTES))))
    return texts.select("doc_id", "row", "start", "text", bucket.alias("bucket")).groupBy("bucket").applyInArrow(sort, SPANS)


def repeated_spans(documents: DataFrame, length: int, keep_first: bool, group_runs: int = GROUP_RUNS) -> DataFrame:
    """Where repeated passages start: (row, start, stop) spans of starts, for
    ``documents`` with doc_id, row and binary text."""
    runs, spans = _runs(documents, length), []
    for width in (*SHORTER_RUNS, None):
        counts = stored(runs.groupBy("anchor", "content").agg(F.count("*").alias("n")), "repeat-counts")
        around = counts.groupBy("anchor").agg(F.count("*").alias("around"), F.sum("n").alias("all")).filter("all > 1").drop("all")
        pieces = stored(runs.join(counts.join(around, "anchor"), ["anchor", "content"]), "repeat-runs")
        place = F.struct("doc_id", "row", "start")
        whole = pieces.filter("n > 1")
        if keep_first:
            firsts = whole.groupBy("anchor", "content").agg(F.min(place).alias("first"))
            whole = whole.join(firsts, ["anchor", "content"]).filter(place != F.col("first"))
        spans.append(whole.select("row", "start", "stop"))

        columns = [name for name in pieces.columns if name not in ("anchor", "content", "n", "around")]
        one_each = F.min(F.struct(*columns)).alias("first")
        mixed = pieces.filter("around > 1").groupBy("anchor", "content", "around").agg(one_each).select("anchor", "around", "first.*")
        texts = stored(mixed if "text" in columns else _run_texts(documents, mixed, length), "repeat-texts")
        spans.append(_sorted_out(texts.filter(F.col("around") <= group_runs), length, keep_first))
        many = texts.filter(F.col("around") > group_runs)
        if width is None or not many.limit(1).count():
            break
        runs = stored(_shorter(many, min(width, length), length), "repeat-shorter-runs")
    return reduce(DataFrame.union, spans)


def remove_repeats(
    documents: DataFrame, length: int = LENGTH, keep_first: bool = True, group_runs: int = GROUP_RUNS
) -> DataFrame:
    """Remove every byte that a repeated passage of ``length`` bytes covers.

    ``documents`` has doc_id and text, which counts as UTF-8 bytes; passages never
    cross documents. With ``keep_first`` the first copy stays, by doc_id and place;
    without it all copies go. Passages are judged on the given texts, not on what
    is left of them.

    Returns doc_id, n_bytes, ``removed``, the maximal removed stretches as (start,
    stop), and ``kept``, the remaining bytes, which may cut through a character. A
    null text is empty. Rows alike in doc_id and text each lose the same bytes.
    """
    given = documents.select(
        F.col("doc_id").cast("long"), row_key(), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    )
    spans = repeated_spans(given, length, keep_first, group_runs)
    spans = spans.groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        for batch in batches:
            removed, kept = [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text, merged = text.as_py(), []
                for start, stop in sorted((s["start"], s["stop"] + length - 1) for s in spans.as_py() or ()):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], stop)
                    else:
                        merged.append([start, stop])
                edges = [0, *(edge for span in merged for edge in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "stop": b} for a, b in merged])
            sizes = pa.array([len(text.as_py()) for text in batch.column(1)], pa.int64())
            columns = [batch.column(0), sizes, pa.array(removed, kind), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "removed", "kept"])

    joined = given.join(spans, "row", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start:int,stop:int>>, kept binary")
