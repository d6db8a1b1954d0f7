"""Near-duplicate classes by consistent weighted sampling of TF-IDF shingles.

Each text is a weighted set of five-word shingles. Improved consistent weighted
sampling draws shingles so that two texts agree on a draw as often as their
weighted Jaccard similarity says; texts that agree on a whole band of draws meet
in a bucket. Copies are folded into one text first. In a bucket every text is
compared with a hub, the text that meets the most others, and not with all:
what is linked to the hub is one class already. Buckets in which many texts are
left get further hubs until a round links nothing new. Hubs alone miss links
between texts that are not like any hub. So all texts of buckets that still hold
several classes then meet by their rarest shingles, which finds every such link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travelbill.llm.common import cut_lineage, free_worker_memory, keeping_columns, stored
from travelbill.llm.overlap import words_of
from travelbill.llm.rolling import mix, substring_hashes
from travelbill.llm.tokens import slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Texts of similarity 0.8 share at least one of the bands with probability 0.9998.
BANDS, BAND_DRAWS = 16, 4
# Document frequencies are kept by shingle hash, so their table has a fixed size.
FREQUENCY_BITS = 18
# How much more the rarest shingle weighs than one in every text. A large group of
# near copies makes what they share frequent, which must not drown it.
RARE_BONUS = 0.1
# Shingles of more texts than this are ordered by how many have them.
COMMON_TEXTS = 20
# Sums of weights may differ by this share with the order they are added in.
ROUNDING = 1e-4
# Buckets with no more texts left than this get no further hub.
FEW_TEXTS = 50
FAN_IN = 64
SLICE = 4 << 20

_LOW = np.uint64(0xFFFFFFFF)
_DRAWS = np.random.default_rng(20).integers(1, 1 << 63, (BANDS * BAND_DRAWS, 2), np.uint64) | np.uint64(1)
_RANDOM = np.random.default_rng(21)
_RATE = _RANDOM.gamma(2, 1, 1 << 16).astype(np.float32)
_LOG_COST = np.log(_RANDOM.gamma(2, 1, 1 << 16)).astype(np.float32)
_OFFSET = _RANDOM.random(1 << 16).astype(np.float32)

Shingles = tuple[bytes, np.ndarray, np.ndarray]


def shingles_of(texts: pa.Array) -> Iterator[Shingles | None]:
    """For each text a digest of its words, its distinct shingle hashes and their
    counts; None for texts without words. Fewer than five words are one shingle."""
    joined = [b" ".join(words_of(text.as_py())) for text in texts.cast(pa.binary())]
    # Texts without words are skipped over below and take no room here.
    raw = np.frombuffer(b" ".join(filter(None, joined)) + b" ", np.uint8)
    ends = np.flatnonzero(raw == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = np.minimum(np.arange(len(ends)) + SHINGLE_WORDS - 1, len(ends) - 1)
    hashes = substring_hashes(raw, starts, ends[last]) & _LOW
    at = 0
    for words in joined:
        n = words.count(b" ") + 1
        if not words:
            yield None
        elif n < SHINGLE_WORDS:
            yield xxhash.xxh3_128_digest(words), np.array([xxhash.xxh32_intdigest(words)], np.uint64), np.ones(1, np.int64)
        else:
            yield xxhash.xxh3_128_digest(words), *np.unique(hashes[at : at + n - SHINGLE_WORDS + 1], return_counts=True)
        at += n


def _frequencies(documents: DataFrame) -> np.ndarray:
    """How many texts hold a shingle of each hash value, counted over all documents."""
    n, parts = 1 << FREQUENCY_BITS, 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker_memory()
        totals = np.zeros(n, np.int64)
        for batch in batches:
            for start, stop in slices(batch.column(0), SLICE):
                held = [np.unique(s[1] & np.uint64(n - 1)) for s in shingles_of(batch.column(0)[start:stop]) if s]
                if held:
                    totals += np.bincount(np.concatenate(held).astype(np.int64), minlength=n)
        task = np.full(parts, TaskContext.get().partitionId(), np.int32)
        pieces = pa.array([piece.tobytes() for piece in totals.reshape(parts, -1)], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts, dtype=np.int32)), pa.array(task), pieces], names=["piece", "task", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(row.as_buffer(), np.int64) for row in rows["counts"])
        return pa.table({"piece": rows["piece"][:1], "task": pa.array([0], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "piece int, task int, counts binary"
    counts = documents.select("text").mapInArrow(count, schema)
    for group in (F.col("task") % FAN_IN, F.lit(0)):
        counts = counts.withColumn("task", group.cast("int")).groupBy("piece", "task").applyInArrow(add, schema)
    rows = sorted(counts.select("piece", "counts").collect())  # 2 MB at any size
    return np.concatenate([np.frombuffer(row.counts, np.int64) for row in rows]) if rows else np.zeros(n, np.int64)


def rarity(frequencies: np.ndarray, documents: int) -> np.ndarray:
    """The inverse-document-frequency factor of each hash value, from 1 to 1 + RARE_BONUS."""
    idf = np.log(max(documents, 2) / np.maximum(frequencies, 1)) / np.log(max(documents, 2))
    return (1 + RARE_BONUS * np.clip(idf, 0, 1)).astype(np.float32)


def weights(hashes: np.ndarray, counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return (1 + np.log(counts)).astype(np.float32) * factors[(hashes & np.uint64(len(factors) - 1)).astype(np.int64)]


def bands_of(hashes: np.ndarray, log_weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Band values of several texts whose shingles lie in a row, from ``starts`` on."""
    names, drawn = mix(hashes) & _LOW, []
    for add, factor in _DRAWS:
        bits = (hashes ^ add) * factor
        bits ^= bits >> np.uint64(29)
        rate = _RATE[bits >> np.uint64(48)]
        offset = _OFFSET[(bits >> np.uint64(32)) & np.uint64(0xFFFF)]
        steps = np.floor(log_weights / rate + offset)
        cost = _LOG_COST[(bits >> np.uint64(16)) & np.uint64(0xFFFF)] - rate * (steps - offset + 1)
        order = cost.view(np.int32)
        order = order ^ ((order >> 31) & 0x7FFFFFFF)  # sorts as the floats do
        keys = ((order.astype(np.int64) + (1 << 31)).astype(np.uint64) << np.uint64(32)) | names
        drawn.append(np.minimum.reduceat(keys, starts) & _LOW)
    bands = np.zeros((len(starts), BANDS), np.uint64)
    for i, draw in enumerate(drawn):
        bands[:, i // BAND_DRAWS] = mix(bands[:, i // BAND_DRAWS] * np.uint64(31) + draw + np.uint64(i // BAND_DRAWS + 1))
    return bands.view(np.int64)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two sets of distinct sorted hashes with weights."""
    at = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1)
    same = b[0][at] == a[0]
    shared = float(np.minimum(a[1][same], b[1][at[same]]).sum())
    return shared / (float(a[1].sum()) + float(b[1].sum()) - shared)



def row_key() -> Column:
    """A document's identity. Equal rows are the same document."""
    return F.xxhash64("doc_id", "text").alias("row")


SIGNED = "doc_id long, row long, node binary, bands array<long>"


def _signed(documents: DataFrame, factors) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker_memory()
        for batch in batches:
            for start, stop in slices(batch.column(2), SLICE):
                found = list(shingles_of(batch.column(2)[start:stop]))
                own = [s for s in found if s]
                bands = iter(())
                if own:
                    hashes, counts = (np.concatenate([s[k] for s in own]) for k in (1, 2))
                    starts = np.cumsum([0, *(len(s[1]) for s in own[:-1])])
                    bands = iter(bands_of(hashes, np.log(weights(hashes, counts, factors.value)), starts))
                nodes = pa.array([s and s[0] for s in found], pa.binary())
                lists = pa.array([next(bands) if s else None for s in found], pa.list_(pa.int64()))
                columns = [batch.column(0)[start:stop], batch.column(1)[start:stop], nodes, lists]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row", "node", "bands"])

    return documents.select(F.col("doc_id").cast("long"), row_key(), "text").mapInArrow(sign, SIGNED)


def _weighted_sets(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """Shingle hashes and counts of the given nodes, from one document of each."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker_memory()
        for batch in batches:
            for start, stop in slices(batch.column(1), SLICE):
                found = list(shingles_of(batch.column(1)[start:stop]))
                hashes = pa.array([s[1].astype(np.uint32).tobytes() for s in found], pa.binary())
                counts = pa.array([np.minimum(s[2], 65535).astype(np.uint16).tobytes() for s in found], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:stop], hashes, counts], names=["node", "hashes", "counts"])

    texts = documents.select(row_key(), "text").join(nodes.select("node", "row"), "row").dropDuplicates(["row"])
    return texts.select("node", "text").mapInArrow(shingle, "node binary, hashes binary, counts binary")


def _verified(pairs: DataFrame, sets: DataFrame, factors, similarity: float) -> DataFrame:
    """The (node, hub) pairs whose weighted Jaccard similarity is high enough."""
    for side in ("node", "hub"):
        own = sets.select(F.col("node").alias(side), F.col("hashes").alias(f"{side}_hashes"), F.col("counts").alias(f"{side}_counts"))
        pairs = pairs.join(own, side)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for row in zip(*(batch.column(i) for i in range(2, 6))):
                (a, n), (b, m) = (
                    (np.frombuffer(row[i].as_buffer(), np.uint32).astype(np.uint64), np.frombuffer(row[i + 1].as_buffer(), np.uint16)) for i in (0, 2)
                )
                alike.append(weighted_jaccard((a, weights(a, n, factors.value)), (b, weights(b, m, factors.value))) >= similarity)
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["node", "hub"]).filter(pa.array(alike, pa.bool_()))

    columns = ["node", "hub", "node_hashes", "node_counts", "hub_hashes", "hub_counts"]
    return pairs.select(*columns).mapInArrow(compare, "node binary, hub binary")


def _exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of each (node, hashes)."""
    for batch in batches:
        for start, stop in slices(batch.column(1), SLICE):
            hashes = batch.column(1)[start:stop]
            sizes = pc.binary_length(hashes).to_numpy() // 4
            found = np.frombuffer(b"".join(hashes.to_pylist()), np.int32)
            nodes = batch.column(0)[start:stop].take(pa.array(np.repeat(np.arange(stop - start), sizes)))
            yield pa.RecordBatch.from_arrays([nodes, pa.array(found)], names=["node", "shingle"])


def rare_first(hashes: np.ndarray, own: np.ndarray, common: np.ndarray, texts: np.ndarray, similarity: float) -> tuple[np.ndarray, ...]:
    """The shingles of which a text shares at least one with every text so similar.

    All texts order their shingles alike: those not in ``common`` first, then by the
    number of texts that have them. Returns the shingles' places and the weight from
    each one on. What comes later weighs too little to be all that two texts share.
    """
    held = np.zeros(len(hashes), np.int64)
    held[np.searchsorted(hashes, common)] = texts
    order = np.lexsort((hashes, held))
    rest = np.cumsum(own[order][::-1], dtype=np.float64)[::-1]
    n = np.count_nonzero(rest * (1 + ROUNDING) >= similarity * rest[0])
    return order[:n], rest[:n]


def _candidates(members: DataFrame, sets: DataFrame, factors, similarity: float) -> DataFrame:
    """All (node, hub) pairs of different classes that can be similar enough.

    ``members`` has node and class. Two texts meet at the first shingle they share.
    They are a pair if the weight of what follows in both suffices, so texts that
    share no more than a common passage are none. Classes meet before their texts
    do, as texts of one class need no comparison.
    """
    sets = cut_lineage(sets.join(members, "node"))
    shingles = sets.select("node", "hashes").mapInArrow(_exploded, "node binary, shingle int")
    common = cut_lineage(shingles.groupBy("shingle").agg(F.count("*").alias("texts")).filter(F.col("texts") > COMMON_TEXTS))
    held = shingles.join(common, "shingle").groupBy("node").agg(F.collect_list("shingle").alias("common"), F.collect_list("texts").alias("texts"))
    share = similarity / (1 + similarity)  # of the weight of both texts that they must have in common

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, spares, totals, firsts = [], [], [], [], []
            for i, (hashes, counts, common, texts) in enumerate(zip(*batch.columns[2:])):
                hashes = np.frombuffer(hashes.as_buffer(), np.uint32)
                own = weights(hashes.astype(np.uint64), np.frombuffer(counts.as_buffer(), np.uint16), factors.value)
                known = [np.array(v.values if v.is_valid else [], np.int64) for v in (common, texts)]
                at, rest = rare_first(hashes, own, known[0].astype(np.int32).view(np.uint32), known[1], similarity)
                rows.append(np.full(len(at), i))
                places.append(hashes[at].view(np.int32))
                spares.append(rest * (1 + ROUNDING) - share * rest[0])
                totals.append(np.full(len(at), share * rest[0]))
                firsts.append(spares[-1] >= totals[-1])
            if rows:
                taken = pa.array(np.concatenate(rows))
                made = [pa.array(np.concatenate(c)) for c in (places, spares, totals, firsts)]
                names = ["node", "class", "shingle", "spare", "need", "smaller"]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(taken), batch.column(1).take(taken), *made], names=names)

    schema = "node binary, class binary, shingle int, spare double, need double, smaller boolean"
    columns = ["node", "class", "hashes", "counts", "common", "texts"]
    texts = cut_lineage(sets.join(held, "node", "left").select(*columns).mapInArrow(order, schema))
    groups = texts.groupBy("shingle", "class").agg(F.max("spare").alias("spare"), F.min("need").alias("need"), F.max("smaller").alias("smaller"))

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumnsRenamed({c: f"{name}_{c}" for c in ("node", "class", "spare", "need")}).drop("smaller")

    # The lighter text of a pair has the shared shingle among its very first.
    enough = (F.col("a_spare") >= F.col("b_need")) & (F.col("b_spare") >= F.col("a_need"))
    met = side(groups.filter("smaller"), "a").join(side(groups, "b"), "shingle").filter(enough & (F.col("a_class") != F.col("b_class")))
    met = met.select("shingle", "a_class", "b_class")
    pairs = met.join(side(texts.filter("smaller"), "a"), ["shingle", "a_class"]).join(side(texts, "b"), ["shingle", "b_class"]).filter(enough)
    return pairs.select(F.least("a_node", "b_node").alias("node"), F.greatest("a_node", "b_node").alias("hub")).distinct()


def _lowest(pairs: DataFrame, key: str) -> DataFrame:
    return pairs.groupBy(F.col("node").alias(key)).agg(F.min("next").alias("lowest"))


def connected(links: DataFrame) -> DataFrame:
    """Classes of linked nodes as (node, class), the class being its smallest node.

    Every link points from the larger node to the smaller. A round hangs all that a
    node points to on the smallest of them, and then each node on what its own
    target points to, so long chains shrink by halves. It ends when every node
    points to one that points nowhere.
    """
    pairs = links.select(F.greatest("node", "hub").alias("node"), F.least("node", "hub").alias("next")).filter("node > next")
    while True:
        met = pairs.join(_lowest(pairs, "node"), "node")
        hung = met.select(F.explode(F.array("node", "next")).alias("node"), F.col("lowest").alias("next")).filter("node > next").distinct()
        pairs = hung.join(_lowest(hung, "next"), "next", "left").select("node", F.coalesce("lowest", "next").alias("next"))
        pairs = cut_lineage(pairs)
        ends = pairs.select(F.explode(F.array(F.struct("node", "next"), F.struct(F.col("next").alias("node"), "next"))).alias("end"))
        targets = ends.groupBy("end.node").agg(F.min("end.next").alias("low"), F.max("end.next").alias("high"))
        if not targets.filter("low < high").limit(1).count():
            return targets.select("node", F.col("low").alias("class"))


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, row and class_id, the smallest doc_id of its class.

    ``documents`` has doc_id and text; ``row`` is a hash of both. Texts with the
    same words are always one class; others are linked at a weighted Jaccard
    similarity of ``similarity`` or more. Texts without words, null ones among
    them, are alone, with their own doc_id as class_id. Repeated rows each have a
    row. An empty table has none.
    """
    spark = documents.sparkSession
    factors = spark.sparkContext.broadcast(rarity(_frequencies(documents), documents.count()))
    signed = stored(_signed(documents, factors), "near-duplicates")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row", "bands")).alias("first")
    nodes = cut_lineage(signed.filter("node is not null").groupBy("node").agg(first).select("node", "first.doc_id", "first.row", "first.bands"))

    met = nodes.select("node", F.explode("bands").alias("bucket"))
    sizes = met.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    met = cut_lineage(met.join(sizes, "bucket"))
    degrees = met.groupBy("node").agg(F.sum("size").alias("degree"))
    open_buckets = cut_lineage(met.select("bucket", "node").join(degrees, "node").withColumn("class", F.col("node")))
    sets = stored(_weighted_sets(documents, nodes.join(degrees, "node", "left_semi")), "near-duplicate-sets")
    classes = None
    while True:
        hubs = open_buckets.groupBy("bucket").agg(F.max(F.struct("degree", "node", "class")).alias("hub"))
        pairs = open_buckets.join(hubs, "bucket").filter(F.col("class") != F.col("hub.class"))
        new = cut_lineage(_verified(pairs.select("node", F.col("hub.node").alias("hub")).distinct(), sets, factors, similarity))
        if not new.limit(1).count():
            break
        classes = connected(new if classes is None else new.union(classes))
        # Hubs are done; what remains in a bucket outside their class goes on.
        left = open_buckets.drop("class").join(hubs.select("bucket", F.col("hub.node").alias("done")), "bucket")
        left = left.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
        done = classes.select(F.col("node").alias("done"), F.col("class").alias("done_class"))
        left = left.join(done, "done", "left").filter(F.col("class") != F.coalesce("done_class", "done"))
        left = cut_lineage(left.select("bucket", "node", "degree", "class"))
        large = left.groupBy("bucket").count().filter(F.col("count") > FEW_TEXTS)
        open_buckets = cut_lineage(left.join(large, "bucket", "left_semi"))
        if not open_buckets.limit(1).count():
            break
    # Texts that left a bucket can still be like others in it, so all of them count here.
    members = met.select("bucket", "node")
    members = members.join(classes, "node", "left") if classes is not None else members.withColumn("class", F.lit(None).cast("binary"))
    members = members.withColumn("class", F.coalesce("class", "node"))
    mixed = members.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
    members = cut_lineage(members.join(mixed, "bucket", "left_semi").select("node", "class").distinct())
    new = cut_lineage(_verified(_candidates(members, sets, factors, similarity), sets, factors, similarity))
    if new.limit(1).count():
        classes = connected(new if classes is None else new.union(classes))
    named = nodes.select("node", "doc_id")
    if classes is not None:
        named = named.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
        smallest = named.groupBy("class").agg(F.min("doc_id").alias("class_id"))
        named = named.join(smallest, "class").select("node", "class_id")
    else:
        named = named.select("node", F.col("doc_id").alias("class_id"))
    rows = signed.filter("node is not null").join(named, "node").select("doc_id", "row", "class_id")
    return rows.union(signed.filter("node is null").select("doc_id", "row", F.col("doc_id").alias("class_id")))


def keep_one_of_each(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without near duplicates: of each class the one with the smallest
    doc_id stays, unchanged. Texts without words all stay, repeated rows once, and
    so do rows without doc_id in a class that has none."""
    classes = near_duplicate_classes(documents, similarity)
    kept = classes.filter(F.col("doc_id").eqNullSafe(F.col("class_id"))).select("row").distinct()
    return keeping_columns(
        documents, {"row"}, lambda d: d.withColumn("row", row_key()).join(kept, "row").dropDuplicates(["row"])
    )
