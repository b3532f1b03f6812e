"""Column expressions that turn raw text into typed values.

All of these are built-in Spark expressions (regular expressions, ``split``,
higher-order ``transform``/``forall``, ``try_cast``), so they run inside whole-stage
code generation and never call Python per row. Malformed values become NULL rather
than failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The three spellings of an absent value in raw text columns: SQL NULL, the empty
# string and the word 'null' (exact, case-sensitive).
MISSING_TEXT = ("", "null")

# A readable list token: a non-empty run of ASCII digits.
ID_TOKEN_PATTERN = r"^[0-9]+$"

# The first unsigned decimal number in a measure such as '7.4km' or '24 minutes'.
NUMBER_PATTERN = r"[0-9]+(\.[0-9]+)?"

# Pickup times: 'YYYY-MM-DD HH:MM:SS', or ISO with 'T' and optional fractional seconds.
PICKUP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"

# Surrounding white space, for trimming tokens and ids: ASCII white space and the Unicode
# separators (a no-break space before an id is still just space).
EDGE_SPACE_PATTERN = r"^[\s\p{Z}]+|[\s\p{Z}]+$"

MEASURE_TYPE = "decimal(18,6)"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks, no-break spaces)."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def canonical_customer(c: ColumnOrName) -> Column:
    """Loyalty customer ids compare trimmed and upper-cased."""
    return F.upper(strip_space(c))


def is_missing(c: ColumnOrName) -> Column:
    """True for NULL, '' and 'null'; never NULL itself."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TEXT)


def is_present(c: ColumnOrName) -> Column:
    """Negation of ``is_missing``: any other text, unreadable text included."""
    return ~is_missing(c)


def is_delivered(cancellation: ColumnOrName = "cancellation") -> Column:
    """An order is delivered exactly when its cancellation text is missing."""
    return is_missing(cancellation)


def list_tokens(c: ColumnOrName) -> Column:
    """Split a comma separated list and trim every token."""
    return F.transform(F.split(_col(c), ","), lambda t: strip_space(t))


def list_readable(c: ColumnOrName) -> Column:
    """True when the list is missing or every trimmed token is a run of digits."""
    return is_missing(c) | F.forall(list_tokens(c), lambda t: t.rlike(ID_TOKEN_PATTERN))


def id_list(c: ColumnOrName) -> Column:
    """Parse a raw id list into ``array<bigint>``.

    Missing text gives an empty array; otherwise the ids in order with repeats kept, or
    NULL when some token is not a run of digits (the value is unreadable). An id too long for
    a bigint is a NULL element: it is readable, but no topping can have it.
    """
    tokens = list_tokens(c)
    parsed = F.transform(tokens, lambda t: t.try_cast("bigint"))
    return (
        F.when(is_missing(c), F.array().cast("array<bigint>"))
        .when(F.forall(tokens, lambda t: t.rlike(ID_TOKEN_PATTERN)), parsed)
        .otherwise(F.lit(None).cast("array<bigint>"))
    )


def first_number_text(c: ColumnOrName) -> Column:
    """The first unsigned decimal number in the text, as text; NULL if there is none."""
    return F.regexp_substr(_col(c), F.lit(NUMBER_PATTERN))


def first_number(c: ColumnOrName) -> Column:
    """The first unsigned decimal number in a measure, as ``decimal(18,6)``.

    Units, case and spacing are ignored; missing text or text without digits is NULL.
    """
    return F.when(is_present(c), first_number_text(c).try_cast(MEASURE_TYPE))


def pickup_readable(c: ColumnOrName) -> Column:
    """True when the text has one of the two accepted timestamp layouts."""
    return strip_space(c).rlike(PICKUP_PATTERN)


def parse_pickup_time(c: ColumnOrName) -> Column:
    """Parse a pickup time to ``timestamp_ntz``; fractional seconds are dropped.

    Missing text, other layouts and impossible dates (month 13) give NULL.
    """
    text = strip_space(c)
    whole_seconds = F.regexp_replace(F.substring(text, 1, 19), "T", " ")
    return F.when(
        is_present(c) & text.rlike(PICKUP_PATTERN), whole_seconds.try_cast("timestamp_ntz")
    )


def iso_weekday(ts: ColumnOrName) -> Column:
    """ISO day of the week, 1 for Monday to 7 for Sunday."""
    return (F.weekday(_col(ts)) + 1).cast("int")


def week_start(ts: ColumnOrName) -> Column:
    """The Monday on or before the date of a timestamp.

    Plain date arithmetic on the wall-clock date, so the session time zone never
    matters (``date_trunc`` would pass through a zoned timestamp).
    """
    ts = _col(ts)
    return F.date_sub(F.to_date(ts), F.weekday(ts))


def hour_start(ts: ColumnOrName) -> Column:
    """The whole clock hour a ``timestamp_ntz`` falls in, as ``timestamp_ntz``."""
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def line_price(pizza_id: ColumnOrName, prices: Mapping[int, int]) -> Column:
    """Price of one order line from a small price list; unknown or NULL products earn 0."""
    pid = _col(pizza_id)
    expr = None
    for product, price in prices.items():
        expr = (F if expr is None else expr).when(pid == F.lit(product), F.lit(price))
    if expr is None:
        return F.lit(0).cast("bigint")
    return expr.otherwise(F.lit(0)).cast("bigint")


def extras_charge(extras: ColumnOrName) -> Column:
    """Number of extra toppings on a line: tokens of a readable list, else 0."""
    ids = id_list(extras)
    return F.coalesce(F.size(ids), F.lit(0)).cast("bigint")
