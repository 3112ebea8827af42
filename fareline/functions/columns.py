"""Column -> Column helpers.

All of them are compositions of built-in Spark SQL expressions, so they stay
inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import MONEY

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Integer numerals, optionally signed, after trimming.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Plain decimal numerals, optionally signed, with an optional exponent.
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Payment codes and their descriptions; anything else is described as EMPTY.
PAYMENT_DESCRIPTIONS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_FALLBACK = "EMPTY"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str, fmt: str = TIME_FORMAT) -> Column:
    """Text in ``fmt`` to a timestamp; malformed text gives NULL."""
    return F.try_to_timestamp(col_of(c), F.lit(fmt))


def as_timestamp(c: Column | str) -> Column:
    """A zone-less timestamp read as UTC wall clock, typed ``timestamp``."""
    return col_of(c).cast("timestamp")


def integer_text(c: Column | str) -> Column:
    """Integer numeral text to long; '1.0', 'NaN' and other text give NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("long"))


def number_text(c: Column | str) -> Column:
    """Numeric text to double; NULL, 'NaN' and non-numeric text give NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(_NUMBER_TEXT), t.try_cast("double"))


def decimal_text(c: Column | str) -> Column:
    """Numeric text to its exact ``decimal(38,9)`` value, else NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(_NUMBER_TEXT), t.try_cast(MONEY))


def double_to_money(c: Column | str) -> Column:
    """A stored double rounded to 9 places as ``decimal(38,9)``; NaN gives NULL."""
    x = col_of(c)
    return F.when(~F.isnan(x), x.try_cast(MONEY))


def money_as_double(c: Column | str) -> Column:
    """``double_to_money`` as a double. Most amounts are whole cents, which stay as they are;
    making a decimal takes much longer than the test for that."""
    x = col_of(c)
    cents = F.rint(x * 100) / 100
    return F.when((F.abs(x) < 1_000_000) & (x == cents), cents + F.lit(0.0)).otherwise(double_to_money(x).cast("double"))


def round_to_long(c: Column | str) -> Column:
    """A double rounded half away from zero to long; NaN and NULL give NULL."""
    x = col_of(c)
    return F.when(~F.isnan(x), F.round(x, 0).try_cast("long"))


def nan_to_null(c: Column | str) -> Column:
    x = col_of(c)
    return F.when(~F.isnan(x), x)


def payment_description(code: Column | str) -> Column:
    """Payment code to its description; unknown codes and NULL give EMPTY."""
    c = col_of(code)
    expr = None
    for key, text in PAYMENT_DESCRIPTIONS.items():
        expr = (F.when(c == key, text) if expr is None else expr.when(c == key, text))
    return expr.otherwise(PAYMENT_FALLBACK)


def register_sql_functions(spark) -> None:
    """Register the shared expressions as temporary SQL functions, so SQL
    models reuse one definition: ``payment_type_description(code)``."""
    cases = " ".join(f"WHEN {k} THEN '{v}'" for k, v in PAYMENT_DESCRIPTIONS.items())
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION payment_type_description(code BIGINT) "
              f"RETURNS STRING RETURN CASE code {cases} ELSE '{PAYMENT_FALLBACK}' END")


def trip_key(vendor: Column | str, pickup: Column | str) -> Column:
    """Hex MD5 of '<vendor>-<pickup as yyyy-MM-dd HH:mm:ss>'."""
    return F.md5(F.concat(col_of(vendor).cast("string"), F.lit("-"),
                          F.date_format(col_of(pickup), TIME_FORMAT)))


def year_quarter(ts: Column | str) -> Column:
    """Label such as '2020-Q1'; NULL when the time is NULL."""
    t = col_of(ts)
    return F.concat(F.year(t).cast("string"), F.lit("-Q"), F.quarter(t).cast("string"))


def diff_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when ``end`` is earlier."""
    return F.timestamp_diff("SECOND", col_of(start), col_of(end))


def diff_hours(start: Column | str, end: Column | str) -> Column:
    """Fractional hours between two times, from epoch seconds."""
    return (F.unix_timestamp(col_of(end)) - F.unix_timestamp(col_of(start))) / F.lit(3600.0)


def minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (00:00:59 to 00:01:01 is 1)."""
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", col_of(start)),
                            F.date_trunc("minute", col_of(end)))


def growth_ratio(current: Column | str, prior: Column | str) -> Column:
    """(current - prior) / prior as double; NULL when prior is 0 or NULL."""
    cur = col_of(current).cast("double")
    prev = col_of(prior).cast("double")
    return F.when(prev != 0, (cur - prev) / prev)


def file_month(filename: Column | str) -> Column:
    """The 'yyyy-MM' embedded in a monthly file name such as
    'yellow_tripdata_2019-10.parquet'."""
    return F.regexp_extract(col_of(filename), r"(\d{4}-\d{2})", 1)


def file_service(filename: Column | str) -> Column:
    """The text before '_tripdata' in a monthly file name."""
    return F.regexp_extract(col_of(filename), r"^(.*)_tripdata", 1)


def strip_compression_suffix(filename: Column | str) -> Column:
    """Drop a trailing compression suffix such as '.gz' from a file name."""
    return F.regexp_replace(col_of(filename), r"\.(gz|bz2|zst|xz|snappy)$", "")


def like_with_prefix(c: Column | str, pattern: str) -> Column:
    """``c LIKE pattern``, plus a prefix test on the literal text before the
    pattern's first wildcard.

    A pattern whose wildcards include ``_`` cannot become a prefix filter by
    itself; the added prefix test is implied by the pattern and reaches the
    Parquet scan, which then skips row groups outside the prefix.
    """
    cut = min([i for i in (pattern.find("%"), pattern.find("_"), pattern.find("\\")) if i >= 0],
              default=len(pattern))
    prefix = pattern[:cut]
    cond = col_of(c).like(pattern)
    return (col_of(c).startswith(prefix) & cond) if prefix else cond


def month_file_name(service: str, month: Column | str, extension: str) -> Column:
    """'<service>_tripdata_<yyyy-MM>.<extension>' for a month column."""
    return F.format_string(f"{service}_tripdata_%s.{extension}", col_of(month))


def to_json_record(cols: list[Column], time_format: str = TIME_FORMAT) -> Column:
    """Row to a JSON object that keeps NULL fields as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false",
                                       "timestampFormat": time_format})
