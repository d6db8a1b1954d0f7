"""The numbers that issued invoices use: gaps, repeats and replaced invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from travelbill.session import state_dir
from travelbill.sources.schema import MONEY

# Consecutive numbers looked at in one group, so that a long series is spread over many tasks.
BLOCK = 1 << 16

SERIES = ["source", "series"]


def numbers_in_use(issued: DataFrame) -> DataFrame:
    """Each number of each series with how many ``invoices`` use it."""
    keys = [F.upper(F.trim(name)).alias(name) for name in SERIES]
    return issued.filter(F.col("number").isNotNull()).groupBy(*keys, "number").agg(F.count(F.lit(1)).alias("invoices"))


def missing_runs(used: DataFrame) -> DataFrame:
    """Runs of numbers that no invoice uses, between the lowest and the highest of a series.

    A run lies between two used numbers in a row. They are paired within blocks of
    numbers, and the last of each block with the first of the next block in use.
    """
    blocks = used.withColumn("block", F.floor(F.col("number") / BLOCK))
    inside = Window.partitionBy(*SERIES, "block").orderBy("number")
    pairs = blocks.select(*SERIES, "number", F.lead("number").over(inside).alias("following"))
    edges = blocks.groupBy(*SERIES, "block").agg(F.min("number").alias("low"), F.max("number").alias("high"))
    across = Window.partitionBy(*SERIES).orderBy("block")
    borders = edges.select(*SERIES, F.col("high").alias("number"), F.lead("low").over(across).alias("following"))
    return (
        pairs.unionByName(borders).filter(F.col("following") > F.col("number") + 1)
        .select(*SERIES, (F.col("number") + 1).alias("first_number"), (F.col("following") - 1).alias("last_number"))
    )


def _joined_runs(runs: DataFrame, *within: str) -> DataFrame:
    """Runs that follow each other without a gap, made one."""
    order = Window.partitionBy(*SERIES, *within).orderBy("first_number")
    starts = F.when(F.lag("last_number").over(order) == F.col("first_number") - 1, 0).otherwise(1)
    numbered = runs.withColumn("starts", starts).withColumn("run", F.sum("starts").over(order))
    return numbered.groupBy(*SERIES, *within, "run").agg(
        F.min("first_number").alias("first_number"), F.max("last_number").alias("last_number"), F.sum("invoices").alias("invoices")
    ).drop("run", *within)


def repeated_runs(used: DataFrame) -> DataFrame:
    """Runs of numbers in a row that several invoices use, with their ``invoices``.

    Runs are built within blocks; only those that touch the edge of a block can go
    on in the next one and are joined again.
    """
    repeated = used.filter(F.col("invoices") > 1).select(
        *SERIES, F.floor(F.col("number") / BLOCK).alias("block"),
        F.col("number").alias("first_number"), F.col("number").alias("last_number"), "invoices",
    )
    runs = _joined_runs(repeated, "block")
    touches = (F.pmod("first_number", F.lit(BLOCK)) == 0) | (F.pmod("last_number", F.lit(BLOCK)) == BLOCK - 1)
    return runs.filter(~touches).unionByName(_joined_runs(runs.filter(touches)))


def number_audit(issued: DataFrame) -> DataFrame:
    """Every run of numbers that were never used (``missing``) or used more than once
    (``repeated``) in the issued series."""
    used = numbers_in_use(issued)
    found = missing_runs(used).withColumn("invoices", F.lit(0).cast("long")).withColumn("state", F.lit("missing")).unionByName(
        repeated_runs(used).withColumn("state", F.lit("repeated"))
    )
    numbers = (F.col("last_number") - F.col("first_number") + 1).alias("numbers")
    return found.select(*SERIES, "state", "first_number", "last_number", numbers, "invoices")


def final_replacements(issued: DataFrame) -> DataFrame:
    """The invoice that finally stands for each replaced one, after how many steps.

    Every round doubles how far each invoice looks ahead, so a chain of a million
    replacements takes twenty rounds. A round that settles no further invoice leaves
    only those that lead into a circle; their result is null.
    """
    spark = issued.sparkSession
    state_dir(spark, "replacements")
    ahead = issued.filter(F.col("replaced_by").isNotNull()).select(
        "invoice_id", F.col("replaced_by").alias("final_id"), F.lit(1).cast("long").alias("steps")
    )
    open_before = -1
    while True:
        further = ahead.select(F.col("invoice_id").alias("final_id"), F.col("final_id").alias("next_id"), F.col("steps").alias("more"))
        ahead = ahead.join(further, "final_id", "left").select(
            "invoice_id",
            F.coalesce("next_id", "final_id").alias("final_id"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("next_id").isNotNull().alias("open"),
        ).checkpoint()
        still_open = ahead.filter("open").count()
        if still_open in (0, open_before):
            break
        open_before = still_open
        ahead = ahead.drop("open")
    totals = issued.select(F.col("invoice_id").alias("final_id"), F.col("total").cast(MONEY).alias("final_total"))
    settled = [F.when(~F.col("open"), F.col(name)).alias(name) for name in ("final_id", "steps")]
    return ahead.select("invoice_id", *settled).join(totals, "final_id", "left").select("invoice_id", "final_id", "steps", "final_total")
