"""Column expressions shared by the billing operators."""

from travelbill.functions.codes import (
    first_present,
    is_blank,
    is_set,
    is_true,
    norm_code,
    norm_text,
    normalize_kind,
    not_true,
    safe_number,
    split_list,
)
from travelbill.functions.money import (
    cash_part,
    money,
    money_round,
    msum,
    percent_of,
    share,
    zero_if_null,
)
from travelbill.functions.ranking import id_bucket, prefix_bucket, rank_within, rank_within_ranges
from travelbill.functions.routes import route_legs, route_points, route_touches, trip_type
from travelbill.functions.tickets import format_day, mask_card, normalize_ticket_number

__all__ = [
    "cash_part",
    "first_present",
    "format_day",
    "id_bucket",
    "is_blank",
    "is_set",
    "is_true",
    "mask_card",
    "money",
    "money_round",
    "msum",
    "norm_code",
    "norm_text",
    "normalize_kind",
    "normalize_ticket_number",
    "not_true",
    "percent_of",
    "prefix_bucket",
    "rank_within",
    "rank_within_ranges",
    "route_legs",
    "route_points",
    "route_touches",
    "safe_number",
    "share",
    "split_list",
    "trip_type",
    "zero_if_null",
]
