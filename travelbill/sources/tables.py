"""Typed scans of the booking and master tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from travelbill.session import broadcast_by_measured_size
from travelbill.sources.schema import TABLES, schema


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema.

    Tables are stored as ``<base_dir>/<name>.parquet`` (a file or a folder of
    part files). Only the columns a query uses are read, and filters on them
    reach the Parquet reader.
    """
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(schema(name)).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazily opened tables of one data folder, by attribute name."""

    def __init__(self, spark: SparkSession, base_dir: str):
        broadcast_by_measured_size(spark)
        self.spark = spark
        self.base_dir = base_dir

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def bookings(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "bookings")

    @cached_property
    def booking_queue(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "booking_queue")

    @cached_property
    def air_tickets(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "air_tickets")

    @cached_property
    def flight_segments(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "flight_segments")

    @cached_property
    def booking_services(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "booking_services")

    @cached_property
    def source_charges(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "source_charges")

    @cached_property
    def source_payments(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "source_payments")

    @cached_property
    def booking_fees(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "booking_fees")

    @cached_property
    def client_accounts(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "client_accounts")

    @cached_property
    def offices(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "offices")

    @cached_property
    def fee_rules(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "fee_rules")

    @cached_property
    def charge_schedule(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "charge_schedule")

    @cached_property
    def suppliers(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "suppliers")

    @cached_property
    def fx_rates(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "fx_rates")

    @cached_property
    def settings(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "settings")

    @cached_property
    def issued_invoices(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "issued_invoices")
