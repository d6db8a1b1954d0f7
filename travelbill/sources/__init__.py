"""Typed reads of the billing tables, settings, and the stores jobs write."""

from travelbill.sources.schema import GROWING, MONEY, PCT, TABLES, ddl, schema
from travelbill.sources.tables import Tables, read_table

__all__ = ["GROWING", "MONEY", "PCT", "TABLES", "Tables", "ddl", "read_table", "schema"]
