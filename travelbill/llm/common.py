"""Helpers shared by the corpus jobs: stored intermediates and running totals."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from travelbill.session import new_run_dir, state_dir


# Look-up tables that Python workers keep for later tasks of the same kind.
worker_tables: list[dict] = []


def free_worker_memory() -> None:
    """Drop what earlier jobs left behind in a reused Python worker."""
    for kept in worker_tables:
        kept.clear()
    pa.default_memory_pool().release_unused()


def stored(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` to the shared state folder and read it back.

    Later steps then survive lost executors without computing it again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``checkpoint()`` into the shared folder, for small intermediate tables."""
    state_dir(df.sparkSession, "checkpoints")
    return df.checkpoint()


def keeping_columns(documents: DataFrame, made: set[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(documents)`` with exactly the given columns, unchanged, though ``work``
    makes columns of the names ``made`` for itself."""
    aside = {name: f"__given_{name}" for name in documents.columns if name in made}
    done = work(documents.withColumnsRenamed(aside)).drop(*made).withColumnsRenamed({new: name for name, new in aside.items()})
    return done.select(*[f"`{name}`" for name in documents.columns])


def share_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Store a file in the shared folder and have Spark hand it to every executor.

    Returns the name to ask ``SparkFiles`` for.
    """
    name = f"{name}-{uuid.uuid4().hex}"
    target = f"{new_run_dir(spark, 'files')}/{name}"
    path = spark._jvm.org.apache.hadoop.fs.Path(target)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    spark.sparkContext.addFile(target)
    return name


def part_starts(sizes: DataFrame) -> DataFrame:
    """Running totals over ``(part, size)`` rows, one per partition: ``(part, base)``.

    The single task behind the window sees one row for each partition.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
