"""Continuous billing of the queue, carrying state across micro-batches.

Each micro-batch bills the bookings that arrived in it. Two things carry over
from earlier batches: the items already billed (they are never billed again)
and the last number issued per office (numbering continues without gaps).
Both are read only from batches with a smaller id, and each batch writes its
outputs into folders named after its id, so a batch that runs again after a
failure reproduces exactly the same invoices and numbers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from travelbill.operators import billing
from travelbill.plans.feed import as_of_column
from travelbill.session import new_run_dir
from travelbill.sources.settings import Settings
from travelbill.sources.tables import Tables
from travelbill.streaming.queue import StreamRun, queue_stream

OUTPUTS = ("headers", "items", "lines", "payments", "log")


class BillingLedger:
    """Outputs of billed micro-batches under ``root``: ``<output>/batch=<id>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, output: str, before: int | None = None) -> DataFrame | None:
        path = f"{self.root}/{output}"
        try:
            df = self.spark.read.option("basePath", path).parquet(f"{path}/batch=*")
        except Exception as error:
            if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
                return None
            raise
        return df if before is None else df.filter(F.col("batch") < before)

    def billed_items(self, before: int) -> DataFrame | None:
        """Items of accepted invoices of batches before ``before``."""
        items = self._read("items", before)
        headers = self._read("headers", before)
        if items is None or headers is None:
            return None
        accepted = headers.filter(F.col("status") == "accepted").select("batch", "invoice_key")
        return items.join(accepted, ["batch", "invoice_key"], "left_semi").select("kind", "item_id")

    def advanced_offices(self, offices: DataFrame, before: int) -> DataFrame:
        """Offices with ``last_number`` moved past every number issued before batch ``before``."""
        headers = self._read("headers", before)
        if headers is None:
            return offices
        issued = headers.filter(F.col("number").isNotNull()).groupBy("office_id").agg(
            F.max("number").alias("issued_max")
        )
        return offices.join(issued, "office_id", "left").withColumn(
            "last_number", F.greatest(F.col("last_number"), F.coalesce("issued_max", F.col("last_number")))
        ).drop("issued_max").select(*offices.columns)

    def write(self, result: billing.BillingResult, batch_id: int) -> None:
        for output in OUTPUTS:
            getattr(result, output).write.mode("overwrite").parquet(f"{self.root}/{output}/batch={batch_id}")

    def read(self, output: str, empty_schema: StructType | None = None) -> DataFrame:
        df = self._read(output)
        if df is None:
            return self.spark.createDataFrame([], empty_schema or StructType([]))
        return df


def bill_increment(
    t: Tables,
    ledger: BillingLedger,
    queue_batch: DataFrame,
    batch_id: int,
    settings: Settings,
    as_of: Column,
) -> None:
    """Bill one batch of queue rows against the ledger of earlier batches and record it."""
    result = billing.bill(
        t,
        settings,
        as_of,
        queue=queue_batch,
        billed_items=ledger.billed_items(batch_id),
        offices=ledger.advanced_offices(t.offices, batch_id),
    )
    ledger.write(result, batch_id)


def bill_stream(
    spark: SparkSession,
    base_dir: str,
    max_files_per_trigger: int | None = None,
    as_of: dt.datetime | str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Bill queue rows as they arrive; returns every invoice header billed so far.

    A restart continues from the checkpoint: batches already recorded are not
    billed again, and a batch interrupted half-way is billed again from the
    same inputs, giving the same invoices and numbers.
    """
    t = Tables(spark, base_dir)
    run = StreamRun.for_job(spark, "bill_stream", base_dir)
    ledger = BillingLedger(spark, run.table)
    rules = settings or Settings()
    when = as_of_column(as_of)

    def process(batch: DataFrame, batch_id: int) -> None:
        bill_increment(t, ledger, batch, batch_id, rules, when)

    query = (
        queue_stream(spark, base_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", run.checkpoint)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return ledger.read("headers")


def carry_state(
    spark: SparkSession, base_dir: str, batches: int = 3, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Bill the queue in ``batches`` arrival-time slices, carrying the ledger between them.

    The slices come from approximate quantiles of the arrival time (a few
    numbers collected to the driver). The result holds every invoice header
    with its slice in ``batch``: no item appears in two accepted invoices, and
    each office's numbers continue from slice to slice without gaps.
    """
    t = Tables(spark, base_dir)
    ledger = BillingLedger(spark, new_run_dir(spark, "carry_state"))
    queue = t.booking_queue.withColumn("_arrival", F.unix_micros(F.col("queued_at").cast("timestamp")))
    cuts = queue.approxQuantile("_arrival", [i / batches for i in range(1, batches)], 0.0001) if batches > 1 else []
    bounds = [None, *cuts, None]
    when = as_of_column(as_of)
    for batch_id in range(batches):
        low, high = bounds[batch_id], bounds[batch_id + 1]
        part = queue
        if low is not None:
            part = part.filter(F.col("_arrival") > F.lit(low))
        if high is not None:
            part = part.filter(F.col("_arrival") <= F.lit(high))
        bill_increment(t, ledger, part.drop("_arrival"), batch_id, Settings(), when)
    return ledger.read("headers")
