"""Joins of stored tables: which side Spark may broadcast without having measured it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.test_plans import plan_text
from travelbill.sources.tables import Tables

BY_FILES, MEASURED = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"


@pytest.fixture()
def thresholds(spark):
    """The session with Spark's own broadcast thresholds, put back afterwards."""
    before = {key: spark.conf.get(key, None) for key in (BY_FILES, MEASURED)}
    spark.conf.unset(MEASURED)
    spark.conf.set(BY_FILES, "10m")
    yield spark
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_only_small_files_are_broadcast_unmeasured(thresholds, tmp_path):
    text = F.concat(*[F.sha2(F.concat_ws(":", "id", F.lit(i)), 512) for i in range(12)])
    many = thresholds.range(20_000).select(F.col("id").alias("booking_id"), text.alias("raw_text"))
    many.write.parquet(f"{tmp_path}/bookings.parquet")
    thresholds.range(20_000).select(F.col("id").alias("ticket_id"), F.col("id").alias("booking_id"), text.alias("route")).write.parquet(
        f"{tmp_path}/air_tickets.parquet"
    )
    thresholds.range(30).select(F.col("id").alias("office_id")).write.parquet(f"{tmp_path}/offices.parquet")
    t = Tables(thresholds, str(tmp_path))
    tickets = t.air_tickets.select("ticket_id", "booking_id")
    assert "SortMergeJoin" in plan_text(tickets.join(t.bookings.select("booking_id"), "booking_id"))
    offices = t.offices.select(F.col("office_id").alias("ticket_id"))
    assert "BroadcastHashJoin" in plan_text(tickets.join(offices, "ticket_id"))
    assert thresholds.conf.get(MEASURED) == str(1 << 20)


def test_shuffled_rows_are_broadcast_only_when_few(thresholds, tmp_path):
    Tables(thresholds, str(tmp_path))

    def joined(share):
        text = F.concat(*[F.sha2(F.concat_ws(":", "id", F.lit(i)), 512) for i in range(2)])
        right = thresholds.range(20_000).filter(F.col("id") % share == 0).withColumn("text", text).groupBy("id").agg(F.max("text").alias("text"))
        left = thresholds.range(100_000).groupBy("id").agg(F.max("id").alias("other"))
        found = left.join(right, "id", "left")
        assert len(found.collect()) == 100_000
        return found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]

    assert "BroadcastHashJoin" in joined(20)
    assert "BroadcastHashJoin" not in joined(1)  # 5 MB


def test_a_session_without_broadcasts_stays_without(thresholds, tmp_path):
    thresholds.conf.set(BY_FILES, "-1")
    Tables(thresholds, str(tmp_path))
    assert thresholds.conf.get(BY_FILES) == "-1" and thresholds.conf.get(MEASURED, None) is None
