"""The billing queue as a stream: intake and continuously maintained totals.

Queue files land in a folder; a file stream source picks up new files, and a
checkpoint records which files and which aggregation state were processed, so
a restarted job continues where it stopped. Results go to an
:class:`~travelbill.streaming.upsert.UpsertTable` keyed by booking or invoice.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from travelbill.operators.feed import billable_tickets
from travelbill.session import state_dir
from travelbill.sources.schema import MONEY, schema
from travelbill.sources.tables import Tables
from travelbill.streaming.upsert import UpsertTable

QUEUE_TABLE = "booking_queue"
# Keeps per-key aggregation state on local disk of each executor, spilling
# beyond memory; the default in-memory store would hold all keys on the heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def queue_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Queue rows of ``<base_dir>/booking_queue.parquet`` as a stream with the declared schema.

    The table may be one file or a folder of part files; new files are picked
    up as they land.
    """
    reader = spark.readStream.schema(schema(QUEUE_TABLE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{base_dir.rstrip('/')}/{QUEUE_TABLE}.parquet"
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{QUEUE_TABLE}.parquet").parquet(base_dir)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamRun:
    """Where a streaming job keeps its checkpoint and its result table."""

    checkpoint: str
    table: str

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, base_dir: str) -> "StreamRun":
        """Stable locations for ``job`` over ``base_dir`` under the shared state root."""
        digest = hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
        root = state_dir(spark, f"{job}/{digest}")
        return cls(checkpoint=f"{root}/checkpoint", table=f"{root}/table")


def use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_to_table(
    aggregated: DataFrame, run: StreamRun, keys: list[str], trigger_once: bool = True
) -> UpsertTable:
    """Run a streaming aggregation into an upsert table (all available input, then stop)."""
    table = UpsertTable(run.table, keys)
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", run.checkpoint)
        .foreachBatch(table.write_batch)
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="5 seconds")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return table


INTAKE_DDL = "booking_id BIGINT, first_queued_at TIMESTAMP_NTZ, file_name STRING, branch STRING, entries BIGINT"


def queue_intake(queue: DataFrame, bookings: DataFrame) -> DataFrame:
    """One pending entry per queued booking that exists: the first arrival wins.

    Works on a stream or a table. Ties on the arrival time go to the smallest
    file name (nulls last), then the smallest branch; ``entries`` counts every
    queue row, repeats included.
    """
    known = queue.join(bookings.select("booking_id"), "booking_id", "left_semi")
    first = F.min(
        F.struct(
            F.col("queued_at"),
            F.col("file_name").isNull().alias("no_file"),
            F.col("file_name"),
            F.col("branch"),
        )
    )
    return known.groupBy("booking_id").agg(first.alias("first"), F.count(F.lit(1)).alias("entries")).select(
        "booking_id",
        F.col("first.queued_at").alias("first_queued_at"),
        F.col("first.file_name").alias("file_name"),
        F.col("first.branch").alias("branch"),
        F.col("entries").cast("long").alias("entries"),
    )


def queue_intake_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Queue intake maintained by a restartable stream; returns the current table."""
    use_rocksdb(spark)
    t = Tables(spark, base_dir)
    run = StreamRun.for_job(spark, "queue_intake", base_dir)
    intake = queue_intake(queue_stream(spark, base_dir, max_files_per_trigger), t.bookings)
    table = run_to_table(intake, run, ["booking_id"])
    return table.read(spark, StructType.fromDDL(INTAKE_DDL))


TOTALS_DDL = "invoice_key STRING, source_total DECIMAL(19,4), tickets BIGINT, bookings BIGINT, client_code STRING"


def booking_amounts(tables: Tables) -> DataFrame:
    """Billable ticket amounts per booking, ignoring the queue (static side of the stream)."""
    tickets = billable_tickets(
        tables.bookings, None, tables.air_tickets, tables.flight_segments, tables.client_accounts
    )
    return tickets.groupBy("booking_id", "invoice_key", "client_key").agg(
        F.sum("source_amount").alias("amount"), F.count(F.lit(1)).alias("tickets")
    )


def pending_totals(queued_ids: DataFrame, amounts: DataFrame) -> DataFrame:
    """Pending invoice totals from distinct queued booking ids and per-booking amounts."""
    joined = queued_ids.join(amounts, "booking_id", "inner")
    return joined.groupBy("invoice_key").agg(
        F.sum("amount").cast(MONEY).alias("source_total"),
        F.sum("tickets").cast("long").alias("tickets"),
        F.count(F.lit(1)).cast("long").alias("bookings"),
        F.min(F.struct("booking_id", "client_key")).alias("first"),
    ).select("invoice_key", "source_total", "tickets", "bookings", F.col("first.client_key").alias("client_code"))


def pending_totals_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pending invoice totals kept current as queue rows arrive; returns the table.

    A booking queued several times counts once: queue rows are deduplicated
    on the booking id in the stream's state before they are joined to the
    static ticket amounts. The amounts reflect the booking tables when the job
    starts.
    """
    use_rocksdb(spark)
    t = Tables(spark, base_dir)
    run = StreamRun.for_job(spark, "pending_totals", base_dir)
    queued = (
        queue_stream(spark, base_dir, max_files_per_trigger)
        .select("booking_id")
        .dropDuplicates(["booking_id"])
    )
    # The static side is joined again in every micro-batch; computing it once
    # (written to the checkpoint folder) keeps each batch to a scan of the
    # per-booking amounts instead of the ticket, segment and client joins.
    amounts = booking_amounts(t).checkpoint(eager=True)
    totals = pending_totals(queued, amounts)
    table = run_to_table(totals, run, ["invoice_key"])
    return table.read(spark, StructType.fromDDL(TOTALS_DDL))
