"""Normalisation of codes and texts as agents type them.

Codes arrive in any case, padded with blanks, and ``''``, ``'0'`` and null all
mean "unset". Every comparison of codes goes through :func:`norm_code`.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

UNSET_CODES = ("", "0")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_code(c: Column | str) -> Column:
    """Trimmed, upper-cased code; null when blank or ``'0'``."""
    value = F.upper(F.trim(col(c)))
    return F.when(value.isin(*UNSET_CODES), F.lit(None).cast("string")).otherwise(value)


def norm_text(c: Column | str) -> Column:
    """Trimmed text; null when blank. Case is kept."""
    value = F.trim(col(c))
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def is_set(c: Column | str) -> Column:
    """True when a code is set (not null, blank or ``'0'``)."""
    return norm_code(c).isNotNull()


def is_blank(c: Column | str) -> Column:
    """True when a text is null or only blanks."""
    return norm_text(c).isNull()


def first_present(*cols: Column | str) -> Column:
    """First of ``cols`` that is non-blank after trimming (kept as typed)."""
    return F.coalesce(
        *[F.when(F.trim(col(c)) != "", col(c)) for c in cols]
    )


def is_true(c: Column | str) -> Column:
    """Null-safe truth test: null counts as false."""
    return F.coalesce(col(c), F.lit(False))


def not_true(c: Column | str) -> Column:
    """Null-safe negation: true unless the flag is true."""
    return ~is_true(c)


def normalize_kind(c: Column | str) -> Column:
    """Service kind as stored, trimmed and upper-cased (``HOTEL``, ``AUTO``, ``SRV``)."""
    return F.upper(F.trim(col(c)))


def safe_number(c: Column | str, to: str = "long") -> Column:
    """Numeric value of a code or setting typed as text; null when it is not a number."""
    return F.trim(col(c)).try_cast(to)


def split_list(c: Column | str, separator: str = ",") -> Column:
    """Array of ``struct(pos, value)`` of a delimited text, 1-based, values trimmed, blanks dropped.

    ``inline`` turns it into rows of (position, value), as id lists and
    comma-separated references are read.
    """
    parts = F.split(F.coalesce(col(c), F.lit("")), re.escape(separator))
    numbered = F.transform(parts, lambda value, i: F.struct((i + 1).alias("pos"), F.trim(value).alias("value")))
    return F.filter(numbered, lambda item: item["value"] != "")
