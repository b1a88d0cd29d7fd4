"""Column functions for order headers and lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only order timestamp layout accepted: year-month-day hour:minute:second,
# four-digit year, one- or two-digit other fields, one space between date and time.
ORDER_TS_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"


def parse_order_ts(c: Column) -> Column:
    """Parse order time text strictly into a zone-free timestamp.

    Anything but the accepted layout, and any impossible date or time
    (2024-02-30, hour 24, second 60, year 0), gives NULL.  The pattern only
    checks the layout; the cast reads the fields far faster than expressions
    that cut the text would.
    """
    text = c.cast("string")
    return F.when(text.rlike(ORDER_TS_PATTERN) & ~text.startswith("0000"), text.try_cast("timestamp_ntz"))


def drop_timezone(c: Column) -> Column:
    """Keep the wall-clock time and drop any zone; no conversion to UTC."""
    return c.cast("timestamp_ntz")


def to_utc(c: Column, source_tz: str = "America/New_York") -> Column:
    """Read a wall-clock time in ``source_tz`` and express it in UTC.

    In a backward shift the earlier instant wins; a time inside a forward
    gap moves forward by the gap (java.time rules).
    """
    return F.convert_timezone(F.lit(source_tz), F.lit("UTC"), c.cast("timestamp_ntz"))


def normalize_status(c: Column) -> Column:
    """Upper-case status text as the loader stages it; no trimming."""
    return F.upper(c)


def standard_status(c: Column) -> Column:
    """Status for reports: upper-cased and trimmed, NULL stays NULL."""
    return F.upper(F.trim(c))


def line_amount(quantity: Column, price: Column) -> Column:
    """Exact decimal line value ``quantity * price`` (NULL if either is NULL)."""
    return (quantity.cast("decimal(20,0)") * price.cast("decimal(18,2)")).cast("decimal(38,2)")


def line_amount_or_zero(quantity: Column, price: Column) -> Column:
    """Line value where a missing factor contributes 0 to a total."""
    return F.coalesce(line_amount(quantity, price), F.lit(0).cast("decimal(38,2)"))


def totals_agree(total: Column, calculated: Column) -> Column:
    """True when a recorded total equals the line sum exactly; NULL gives false."""
    return F.coalesce(total.cast("decimal(38,2)") == calculated, F.lit(False))
