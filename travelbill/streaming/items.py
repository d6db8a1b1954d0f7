"""Items of the queue billed once each as bookings arrive, with their lines and payments.

Which bookings were billed is kept in the stream's own state: a store that writes
the changes of each micro-batch and a snapshot now and then. So a micro-batch costs
what its new bookings cost, however many came before, and a replayed one gives the
same rows again, which replace its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from travelbill.operators import charges, payments
from travelbill.operators.feed import AIR, SERVICE, billable_services, billable_tickets
from travelbill.sources.schema import MONEY
from travelbill.sources.tables import Tables
from travelbill.streaming.queue import StreamRun, queue_stream, use_rocksdb

ITEM = ["kind", "item_id"]
TABLES_DDL = {
    "items": "kind string, item_id long, booking_id long, invoice_key string, currency string",
    "lines": "kind string, item_id long, line_ref long, code string, amount decimal(19,4)",
    "payments": "kind string, item_id long, payment_ref long, method_id int, amount decimal(19,4)",
}


def booking_items(t: Tables, bookings: DataFrame) -> dict[str, DataFrame]:
    """Billable items of ``bookings`` (booking_id), with their charge and payment lines."""
    tickets = billable_tickets(t.bookings, bookings, t.air_tickets, t.flight_segments, t.client_accounts)
    services = billable_services(t.bookings, bookings, t.booking_services)
    ticket = [F.lit(AIR).alias("kind"), F.col("ticket_id").alias("item_id")]
    service = [F.lit(SERVICE).alias("kind"), F.col("service_id").alias("item_id")]
    item = ["booking_id", "invoice_key", F.upper(F.trim("currency")).alias("currency")]
    line = ["line_ref", "code", "amount"]
    # A service has one payment slot, and is paid by the rules of tickets.
    as_tickets = services.select(
        F.col("service_id").alias("ticket_id"), "fare",
        F.col("pay_amount").alias("pay1_amount"), F.col("pay_card_code").alias("pay1_card_code"), F.lit(1).alias("pay1_instalments"),
        F.lit(0).cast(MONEY).alias("pay2_amount"), F.lit(None).cast("string").alias("pay2_card_code"),
    )
    service_payments = t.source_payments.withColumn("ticket_id", F.col("service_id"))
    pays = {AIR: payments.item_payments(tickets, t.source_payments), SERVICE: payments.item_payments(as_tickets, service_payments)}
    paid = [rows.select(F.lit(kind).alias("kind"), F.col("ticket_id").alias("item_id"), "payment_ref", "method_id", "amount") for kind, rows in pays.items()]
    return {
        "items": tickets.select(*ticket, *item).unionByName(services.select(*service, *item)),
        "lines": charges.item_charges(tickets, t.source_charges).select(*ticket, *line).unionByName(
            charges.service_charge_lines(services, t.source_charges, t.charge_schedule, t.client_accounts).select(*service, *line)
        ),
        "payments": paid[0].unionByName(paid[1]),
    }


def stored(spark: SparkSession, run: StreamRun, name: str) -> DataFrame:
    """What the stream has stored of one of its tables so far."""
    schema = StructType.fromDDL(TABLES_DDL[name])
    try:
        return spark.read.schema(schema).parquet(f"{run.table}/{name}/batch=*")
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error) and "does not exist" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def billed_items_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bill each item once as its booking arrives; returns every item with what it charges and was paid."""
    use_rocksdb(spark)
    t = Tables(spark, base_dir)
    run = StreamRun.for_job(spark, "billed_items", base_dir)

    def bill(arrived: DataFrame, batch_id: int) -> None:
        for name, rows in booking_items(t, arrived.checkpoint()).items():
            columns = StructType.fromDDL(TABLES_DDL[name])
            typed = rows.select(*[F.col(c.name).cast(c.dataType).alias(c.name) for c in columns])
            typed.write.mode("overwrite").parquet(f"{run.table}/{name}/batch={batch_id}")

    query = (
        queue_stream(spark, base_dir, max_files_per_trigger).select("booking_id").dropDuplicates(["booking_id"])
        .writeStream.option("checkpointLocation", run.checkpoint).foreachBatch(bill).trigger(availableNow=True).start()
    )
    query.awaitTermination()

    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)
    charged = stored(spark, run, "lines").groupBy(*ITEM).agg(total("amount").alias("charged"))
    by_method = {payments.CASH: "paid_cash", payments.CARD: "paid_card"}
    sums = [total(F.when(F.col("method_id") == method, F.col("amount"))).alias(name) for method, name in by_method.items()]
    paid = stored(spark, run, "payments").groupBy(*ITEM).agg(*sums)
    amounts = [F.coalesce(name, F.lit(0)).cast(MONEY).alias(name) for name in ("charged", "paid_cash", "paid_card")]
    items = stored(spark, run, "items")
    return items.join(charged, ITEM, "left").join(paid, ITEM, "left").select(*ITEM, "invoice_key", "currency", *amounts)
