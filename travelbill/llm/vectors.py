"""Exact nearest vectors by tiled matrix products.

Queries are dealt into blocks and candidates into shards. Each pair of a block
and a shard is one tile: a matrix product, from which only each query's best
``k`` leave the task. The short lists are merged in a tree, so no task ever sees
all of a query's lists when there are many shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from travelbill.llm.common import cut_lineage

SHARD_ROWS = 1024
BLOCK_ROWS = 4096
FAN_IN = 64
SCALE = 256


def tile_best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """Each query's ``k`` best candidates of a tile as (query_id, vec_id, score) arrays.

    ``ids`` ascend, so that equal scores keep the smaller ids. Sums below 2**53
    are exact as doubles; larger ones are computed with whole numbers and held
    within the range of a long.
    """
    bound = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if bound < 2**53:
        scores = queries @ vectors.T
    else:
        whole = np.vectorize(int, otypes=[object])
        exact = whole(queries).dot(whole(vectors).T)
        scores = np.clip(exact, -(2**63), 2**63 - 1)
    own = ids[None, :] == query_ids[:, None]
    if scores.dtype == object:
        order = np.array([sorted(np.flatnonzero(~o), key=lambda j, s=s: (-s[j], j))[:k] for s, o in zip(scores, own)], object)
        rows = np.repeat(np.arange(len(order)), [len(o) for o in order])
        cols = np.array([j for o in order for j in o], int)
        return query_ids[rows], ids[cols], np.array([int(scores[r, c]) for r, c in zip(rows, cols)], np.int64)
    scores[own] = -np.inf
    if len(ids) > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        rows, cols = np.nonzero((scores >= least[:, None]) & ~own)
    else:
        rows, cols = np.nonzero(~own)
    order = np.lexsort((cols, -scores[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    rows, cols = rows[rank < k], cols[rank < k]
    return query_ids[rows], ids[cols], scores[rows, cols].astype(np.int64)


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and whole-number vectors of a table's last two columns, by id."""
    ids = table.column(table.num_columns - 2).to_numpy()
    flat = table.column(table.num_columns - 1).combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = np.floor(SCALE * flat).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    return ids[order], vectors[order]


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query vector.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries by vec_id.
    Components count as floor(256 * x). Candidates are all vectors of the query's
    length but the query's own. Returns query_id, rank from 1, vec_id and score;
    equal scores rank the smaller vec_id first.

    Rows without vec_id or embedding, or with a null or non-finite component, take
    no part. A vec_id that occurs on several rows counts once, with the smallest
    of its embeddings. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    valid = vectors.filter(F.col("vec_id").isNotNull() & finite & (F.size("embedding") > 0))
    rows = cut_lineage(
        valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("vector"))
        .withColumn("width", F.size("vector"))
        .withColumn("is_query", is_query)
    )
    total, queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = max(1, -(-total // shard_rows)), max(1, -(-queries // block_rows))
    shard, block = (F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in (shards, blocks))
    keys = ["width", "block", "shard"]
    asked = rows.filter("is_query").withColumn("block", block).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    there = rows.withColumn("shard", shard).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64)] * 3
        shard = 0
        if len(left) and len(right):
            shard = right.column(2)[0].as_py()
            found = tile_best(*_matrix(left), *_matrix(right), k)
        columns = [*found, np.full(len(found[0]), shard, np.int32)]
        return pa.table([pa.array(c) for c in columns], names=["query_id", "vec_id", "score", "shard"])

    # Fresh columns on one side, as both come from the same rows.
    fresh = [F.col(name).alias(f"query_{name}") for name in [*keys, "vec_id", "vector"]]
    lists = (
        asked.select(*fresh).groupBy(*[f"query_{name}" for name in keys])
        .cogroup(there.select(*keys, "vec_id", "vector").groupBy(*keys))
        .applyInArrow(tile, "query_id long, vec_id long, score long, shard int")
    )
    best = [F.col("score").desc(), F.col("vec_id")]
    while shards > fan_in:
        shards = -(-shards // fan_in)
        lists = lists.withColumn("shard", F.floor(F.col("shard") / fan_in).cast("int"))
        place = F.row_number().over(Window.partitionBy("query_id", "shard").orderBy(*best))
        lists = lists.withColumn("rank", place).filter(F.col("rank") <= k).drop("rank")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(*best))
    return lists.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
