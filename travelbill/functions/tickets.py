"""Ticket numbers, card numbers, dates and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from travelbill.functions.codes import col, norm_code

# A printed ticket number is 10 digits; 13 or more means the 3-digit airline
# prefix is in front.
PREFIXED_NUMBER_LENGTH = 13
AIRLINE_PREFIX_LENGTH = 3


def normalize_ticket_number(c: Column | str) -> Column:
    """Trimmed number without the airline prefix (dropped when 13+ characters)."""
    number = F.trim(col(c))
    return F.when(
        F.length(number) >= PREFIXED_NUMBER_LENGTH,
        F.substring(number, AIRLINE_PREFIX_LENGTH + 1, 1 << 20),
    ).otherwise(number)


def mask_card(number: Column | str, card_type: Column | str, shown_type: str | None = None) -> Column:
    """Last 4 characters of a trimmed card number longer than 5 characters.

    Cards of ``shown_type`` keep the full number; null becomes ``''``.
    """
    trimmed = F.trim(col(number))
    masked_type = F.lit(True) if not shown_type else ~F.coalesce(
        norm_code(card_type) == shown_type.strip().upper(), F.lit(False)
    )
    value = F.when((F.length(trimmed) > 5) & masked_type, F.right(trimmed, F.lit(4))).otherwise(
        col(number)
    )
    return F.coalesce(value, F.lit(""))


def format_day(c: Column | str, style: str = "yyyy/MM/dd") -> Column:
    """Date text in one of the reservation styles (``yyyy/MM/dd``, ``yyyy-MM-dd HH:mm:ss``)."""
    return F.date_format(col(c), style)
