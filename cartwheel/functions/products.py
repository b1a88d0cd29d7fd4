"""Column functions for catalogue records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.functions.numbers import number_value


def price_value(price_text: Column) -> Column:
    """The numeric value of a JSON price rendered as text.

    JSON numbers and numeric strings give their value; booleans, words,
    'NaN' and NULL give NULL.
    """
    return number_value(price_text)


def valid_price(price_text: Column) -> Column:
    """True when the price is numeric, not NaN and at least 0."""
    return F.coalesce(price_value(price_text) >= 0, F.lit(False))


def bool_to_int(c: Column) -> Column:
    """Stock flag as 1 for true, 0 for false, NULL for NULL."""
    return c.cast("int")


def normalize_category(c: Column) -> Column:
    """Lower-cased category as the documented fact shows it; not trimmed."""
    return F.lower(c)


def category_key(c: Column) -> Column:
    """Category used to group reports: trimmed and lower-cased."""
    return F.lower(F.trim(c))
