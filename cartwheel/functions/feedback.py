"""Column functions for customer-feedback records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by clean_text: Unicode letters, digits, underscore,
# whitespace (Unicode separators and control whitespace), comma, full stop.
# This is the Java form of the Python class [^\w\s,.] with Unicode semantics.
CLEAN_TEXT_PATTERN = r"[^\p{L}\p{N}_\p{Z}\x09-\x0D\x1C-\x1F\x85,.]"

# Text stored when a record carries no feedback text.
NO_FEEDBACK_TEXT = "No feedback provided"

# Accepted feedback date layouts, tried in this order; fields are one or two
# digits and the year four: year-month-day, year/month/day, month/day/year,
# year-month-day hour:minute:second.
DATE_YMD_DASH = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"
DATE_YMD_SLASH = r"^(\d{4})/(\d{1,2})/(\d{1,2})\z"
DATE_MDY_SLASH = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
DATE_YMD_TIME = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"

RATING_MIN = 1.0
RATING_MAX = 5.0


def clean_text(c: Column) -> Column:
    """Delete every character but letters, digits, '_', whitespace, ',' and '.'.

    Nothing is trimmed or case-changed, so cleaning twice equals cleaning once.
    """
    return F.regexp_replace(c, CLEAN_TEXT_PATTERN, "")


def default_text(c: Column) -> Column:
    """Cleaned text, or the fixed placeholder when the text is missing."""
    return F.coalesce(clean_text(c), F.lit(NO_FEEDBACK_TEXT))


def parse_feedback_date(c: Column) -> Column:
    """Read a feedback date in one of the accepted layouts; NULL otherwise.

    Leading or trailing spaces, impossible dates and words such as
    'unknown' give NULL.  Each layout is one ``rlike``; the fields come from
    a single ``split``.
    """
    parts = F.split(c, r"[-/ :]")
    f = [parts.getItem(i).cast("int") for i in range(6)]
    zero = F.lit(0)

    def day(y: Column, m: Column, d: Column) -> Column:
        return F.to_date(F.try_make_timestamp_ntz(y, m, d, zero, zero, zero))

    return (F.when(c.rlike(DATE_YMD_DASH) & (f[0] >= 1), day(f[0], f[1], f[2]))
            .when(c.rlike(DATE_YMD_SLASH) & (f[0] >= 1), day(f[0], f[1], f[2]))
            .when(c.rlike(DATE_MDY_SLASH) & (f[2] >= 1), day(f[2], f[0], f[1]))
            .when(c.rlike(DATE_YMD_TIME) & (f[0] >= 1) & (f[5] < 60),
                  F.to_date(F.try_make_timestamp_ntz(*f))))


def normalize_date(c: Column) -> Column:
    """Feedback date rewritten as ``YYYY-MM-DD`` text, NULL when unreadable."""
    return F.date_format(parse_feedback_date(c), "yyyy-MM-dd")


def rating_is_valid(r: Column) -> Column:
    """True for ratings from 1 to 5 inclusive (4.5 is valid)."""
    return r.between(F.lit(RATING_MIN), F.lit(RATING_MAX))


def null_invalid_rating(r: Column) -> Column:
    """Keep ratings from 1 to 5, set every other value to NULL."""
    return F.when(rating_is_valid(r), r)


def script_of(text: Column) -> Column:
    """Writing script of a text: 'cjk', 'latin', 'other' (other letters) or 'none'."""
    return (
        F.when(text.rlike(r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]"), F.lit("cjk"))
        .when(text.rlike(r"\p{IsLatin}"), F.lit("latin"))
        .when(text.rlike(r"\p{L}"), F.lit("other"))
        .otherwise(F.lit("none"))
    )
