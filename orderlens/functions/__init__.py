"""Column expressions for cleaning raw order, delivery and loyalty text."""

from orderlens.functions.cleaning import (
    canonical_customer,
    extras_charge,
    first_number,
    id_list,
    is_delivered,
    is_missing,
    is_present,
    iso_weekday,
    line_price,
    list_readable,
    parse_pickup_time,
    pickup_readable,
    seconds_between,
    strip_space,
    week_start,
)

__all__ = [
    "canonical_customer",
    "extras_charge",
    "first_number",
    "id_list",
    "is_delivered",
    "is_missing",
    "is_present",
    "iso_weekday",
    "line_price",
    "list_readable",
    "parse_pickup_time",
    "pickup_readable",
    "seconds_between",
    "strip_space",
    "week_start",
]
