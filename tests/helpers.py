"""Comparison of Spark results with plain SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

from travelbill.sources.schema import TABLES


def duck_query(sql: str, base_dir: str):
    """Run ``sql`` in DuckDB with every billing table registered as a view."""
    con = duckdb.connect()
    for name in TABLES:
        path = Path(base_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return value.quantize(decimal.Decimal("0.0001"))
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        return decimal.Decimal(repr(value)).quantize(decimal.Decimal("0.0001"))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=_key)


def assert_same_as_sql(df, sql: str, base_dir: str):
    """Spark ``df`` holds exactly the rows ``sql`` returns (as a multiset)."""
    expected_rows, names = duck_query(sql, base_dir)
    assert list(df.columns) == names, f"columns {df.columns} != {names}"
    expected = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_key)
    actual = rows_of(df, names)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"row {a} != {e}"


def next_free_numbers(tables, office_id: int, count: int) -> list[int]:
    """The numbers that follow an office's last one and that no issued invoice of its series uses."""
    office = next(r for r in tables.offices.collect() if r.office_id == office_id)
    used = {
        r.number
        for r in tables.issued_invoices.collect()
        if (r.source.strip().upper(), r.series.strip().upper()) == (office.source.strip().upper(), office.series.strip().upper())
    }
    free, number = [], office.last_number
    while len(free) < count:
        number += 1
        if number not in used:
            free.append(number)
    return free
