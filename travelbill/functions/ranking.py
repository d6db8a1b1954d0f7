"""Skew-proof ranks within groups.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sends a whole group
to one task; one corporate client or one numbering series can hold a large
share of all rows. :func:`rank_within` instead splits each group into buckets
of a monotone bucket key (a function of the sort key that never decreases as
the sort key grows), counts rows per bucket, turns the small count table into
per-bucket offsets with a running sum, and adds a ``row_number`` inside each
(group, bucket). The result equals ``row_number`` over the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from travelbill.session import state_dir

# Width of a bucket of numeric ids: 65,536 consecutive ids.
ID_BUCKET_WIDTH = 1 << 16


def id_bucket(c: Column | str, width: int = ID_BUCKET_WIDTH) -> Column:
    """Monotone bucket of a numeric id."""
    column = F.col(c) if isinstance(c, str) else c
    return F.floor(column / F.lit(width)).cast("long")


def prefix_bucket(c: Column | str, length: int = 2) -> Column:
    """Monotone bucket of a text: its first characters (string order is kept)."""
    column = F.col(c) if isinstance(c, str) else c
    return F.substring(column, 1, length)


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    buckets: Sequence[Column],
    order: Sequence[Column | str],
    out: str,
) -> DataFrame:
    """Add ``out`` = 1-based position of each row within ``group`` by ``order``.

    ``buckets`` must be monotone in ``order``: rows that sort earlier never get
    a larger bucket tuple. Ties in ``order`` are broken arbitrarily, as with
    ``row_number``, so callers order by a unique key.
    """
    bucket_names = [f"_{out}_b{i}" for i in range(len(buckets))]
    keyed = df.select("*", *[b.alias(n) for b, n in zip(buckets, bucket_names)])
    counts = keyed.groupBy(*group, *bucket_names).agg(F.count(F.lit(1)).alias(f"_{out}_n"))
    running = Window.partitionBy(*group).orderBy(*bucket_names).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *group,
        *bucket_names,
        F.coalesce(F.sum(f"_{out}_n").over(running), F.lit(0)).alias(f"_{out}_off"),
    )
    inner = Window.partitionBy(*group, *bucket_names).orderBy(*order)
    ranked = keyed.withColumn(f"_{out}_r", F.row_number().over(inner))
    keys = [*group, *bucket_names]
    renamed = offsets.select(*[F.col(k).alias(f"_{out}_k{i}") for i, k in enumerate(keys)], f"_{out}_off")
    condition = [ranked[k].eqNullSafe(renamed[f"_{out}_k{i}"]) for i, k in enumerate(keys)]
    joined = ranked.join(renamed, on=condition, how="inner").drop(
        *[f"_{out}_k{i}" for i in range(len(keys))]
    )
    return joined.withColumn(out, (F.col(f"_{out}_off") + F.col(f"_{out}_r")).cast("long")).drop(
        *bucket_names, f"_{out}_off", f"_{out}_r"
    )


def rank_within_ranges(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """:func:`rank_within` with buckets cut by range partitioning on (group, order).

    For sort keys whose values share long prefixes (client codes, numbered
    series), no fixed bucket rule spreads them. Range partitioning samples the
    keys and cuts them into ranges of similar size; the range a row lands in
    is a monotone bucket of its position, however the keys are distributed.
    The bucketed rows are checkpointed (one extra write of the input) because
    a recomputed range assignment could differ between the two passes.
    """
    spark = df.sparkSession
    state_dir(spark, "ranges")
    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(count, *[F.col(c) for c in group], *[F.col(c) for c in order])
    # The range a row lands in must be the same in both passes below, so the
    # assignment is written once to the checkpoint folder and read back.
    bucketed = ranged.withColumn(f"_{out}_range", F.spark_partition_id()).checkpoint(eager=True)
    return rank_within(bucketed, group, [F.col(f"_{out}_range")], order, out).drop(f"_{out}_range")
