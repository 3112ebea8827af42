"""Scalar column functions used across the package."""

from .columns import (
    PAYMENT_DESCRIPTIONS,
    TIME_FORMAT,
    as_timestamp,
    decimal_text,
    diff_hours,
    diff_seconds,
    double_to_money,
    file_month,
    file_service,
    growth_ratio,
    integer_text,
    like_with_prefix,
    minute_boundaries,
    money_as_double,
    month_file_name,
    nan_to_null,
    number_text,
    parse_timestamp,
    payment_description,
    register_sql_functions,
    round_to_long,
    strip_compression_suffix,
    to_json_record,
    trip_key,
    year_quarter,
)
from .python import map_values

__all__ = [
    "PAYMENT_DESCRIPTIONS",
    "TIME_FORMAT",
    "as_timestamp",
    "decimal_text",
    "diff_hours",
    "diff_seconds",
    "double_to_money",
    "file_month",
    "file_service",
    "growth_ratio",
    "integer_text",
    "like_with_prefix",
    "map_values",
    "minute_boundaries",
    "money_as_double",
    "month_file_name",
    "nan_to_null",
    "number_text",
    "parse_timestamp",
    "payment_description",
    "register_sql_functions",
    "round_to_long",
    "strip_compression_suffix",
    "to_json_record",
    "trip_key",
    "year_quarter",
]
