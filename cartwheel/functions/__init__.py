"""Column -> Column functions: parsing, cleaning and standardising values."""

from cartwheel.functions.feedback import (
    clean_text,
    default_text,
    normalize_date,
    null_invalid_rating,
    parse_feedback_date,
    rating_is_valid,
    script_of,
)
from cartwheel.functions.orders import (
    drop_timezone,
    line_amount,
    line_amount_or_zero,
    normalize_status,
    parse_order_ts,
    standard_status,
    to_utc,
    totals_agree,
)
from cartwheel.functions.products import (
    bool_to_int,
    category_key,
    normalize_category,
    price_value,
    valid_price,
)

__all__ = [
    "bool_to_int", "category_key", "clean_text", "default_text", "drop_timezone",
    "line_amount", "line_amount_or_zero", "normalize_category", "normalize_date",
    "normalize_status", "null_invalid_rating", "parse_feedback_date", "parse_order_ts",
    "price_value", "rating_is_valid", "script_of", "standard_status", "to_utc",
    "totals_agree", "valid_price",
]
