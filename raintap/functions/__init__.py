"""Column-level functions: parsing, cleaning and classification of raw text."""

from raintap.functions.cleaning import (
    CATEGORY_RULES,
    MASKED_COUNT,
    RAIN_SPLITS,
    canonical_category,
    decimal_comma,
    is_blank,
    is_readable_count,
    normalized_label,
    parse_day,
    rain_bucket,
    rainfall_mm,
    service_day,
    validation_count,
    weather_day,
    widen_two_digit_year,
)
from raintap.functions.columns import as_column

__all__ = [
    "CATEGORY_RULES",
    "MASKED_COUNT",
    "RAIN_SPLITS",
    "as_column",
    "canonical_category",
    "decimal_comma",
    "is_blank",
    "is_readable_count",
    "normalized_label",
    "parse_day",
    "rain_bucket",
    "rainfall_mm",
    "service_day",
    "validation_count",
    "weather_day",
    "widen_two_digit_year",
]
