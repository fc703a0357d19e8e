"""Parse raw feed strings into typed columns using only built-in Spark expressions.

Missing values are always null; the output never contains NaN or infinity.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    find_in_set,
    least,
    left,
    length,
    lit,
    nanvl,
    regexp_substr,
    replace,
    substring,
    translate,
    trim,
    try_make_timestamp_ntz,
    when,
)

from meterlab.schemas import (
    FEED_FIELD_TO_COLUMN,
    MEASURE_COLUMNS,
    OPTIONAL_COLUMNS,
    TEXT_COLUMNS,
)

MONTHS = "january february march april may june july august september october november december".split()
_MONTH_NAME = "|".join(f"{month}|{month[:3]}" for month in MONTHS)

DAY_FIRST_DATE = (
    rf"[0-9]{{1,2}}([-/. ])(?:[0-9]{{1,2}}|{_MONTH_NAME})\1(?:[0-9]{{4}}|[0-9]{{2}})"
)
YEAR_FIRST_DATE = r"[0-9]{4}([-/. ])[0-9]{1,2}\2[0-9]{1,2}"
CLOCK_24_HOURS = r"(?:[01]?[0-9]|2[0-3])(?::[0-5][0-9]){1,2}"
CLOCK_12_HOURS = r"(?:0?[1-9]|1[0-2])(?::[0-5][0-9]){1,2} ?[ap]m"
UNSIGNED_NUMBER = r"[0-9]+(?:\.[0-9]+)?"


def conform(df: DataFrame) -> DataFrame:
    """Map feed fields to the raw string columns, fill missing optional columns with null, and add ``home_id``."""
    renamed = df.withColumnsRenamed(FEED_FIELD_TO_COLUMN)
    present = set(renamed.columns)
    missing = [
        column
        for column in TEXT_COLUMNS
        if column not in present and column not in OPTIONAL_COLUMNS
    ]
    if missing:
        raise ValueError(f"The records lack required columns: {', '.join(missing)}.")
    text_columns = {
        name: (col(name) if name in present else lit(None)).cast("string")
        for name in TEXT_COLUMNS
    }
    return renamed.withColumns(text_columns | {"home_id": text_columns["home_raw"]})


def usable_readings(readings: DataFrame) -> DataFrame:
    """Drop typed readings with a null ``home_id`` or ``ts``, and replace NaN and infinite measures with null."""
    valid_readings = readings.where(col("home_id").isNotNull() & col("ts").isNotNull())
    return valid_readings.withColumns(
        {measure: _finite_or_null(col(measure)) for measure in MEASURE_COLUMNS}
    )


def first_number(column: str, signed: bool = False) -> Column:
    """Extract the first decimal number from a string: ``12.5 kWh`` gives 12.5 and ``1,234.5`` gives 1.

    A leading minus sign is ignored unless ``signed`` is set, so by default ``-5.2`` gives 5.2. Nearly all values
    are plain numbers and take a fast path, a guarded cast that is much cheaper than a regular expression.
    """
    text = col(column)
    is_plain_number = (
        text.between("0", ":")
        & _is_decimal_notation(text)
        & ~text.contains("e")
        & ~text.contains("E")
    )
    extracted = regexp_substr(
        text, lit(f"-?{UNSIGNED_NUMBER}" if signed else UNSIGNED_NUMBER)
    )
    return _finite_or_null(
        coalesce(
            when(is_plain_number, text.try_cast("double")), extracted.cast("double")
        )
    )


def strict_number(column: str) -> Column:
    """Parse the entire space-trimmed string as a decimal with optional sign and exponent, or return null.

    A plain cast would also accept surrounding tabs and line breaks, ``25f``, ``0x1p3`` and ``NaN``.
    """
    trimmed = trim(column)
    return _finite_or_null(
        when(
            (trimmed >= "+") & _is_decimal_notation(trimmed),
            col(column).try_cast("double"),
        )
    )


def parse_measures(
    df: DataFrame, parser: Callable[[str], Column] = strict_number
) -> DataFrame:
    """Add ``reading``, ``temperature`` and ``humidity`` by applying ``parser`` to their raw columns."""
    return df.withColumns(
        {measure: parser(f"{measure}_raw") for measure in MEASURE_COLUMNS}
    )


def _is_decimal_notation(text: Column) -> Column:
    return (
        lit("0123456789.").contains(substring(text, -1, 1))
        & ~text.contains("x")
        & ~text.contains("X")
    )


def _finite_or_null(number: Column) -> Column:
    # x - x is 0 for a finite x and NaN otherwise. With a comparison, Spark would evaluate ``number`` twice.
    return nanvl(number - (number - number), lit(None))


def parse_timestamps(
    df: DataFrame,
    fallback_ts: datetime | None = None,
    date_only: bool = True,
    iso_dates: bool = False,
) -> DataFrame:
    """Parse ``date_raw`` and ``time_raw`` into ``ts``, and record how it was derived in ``ts_source``.

    Dates are parsed day first, even after a leading year. Day and month are swapped if the month exceeds 12:
    ``2024-03-04`` is 3 April and ``01/13/2024`` is 13 January. An empty time is treated as midnight.

    Args:
        df: Records with ``date_raw`` and ``time_raw`` columns.
        fallback_ts: Timestamp for unparseable records (source ``fallback``). Defaults to the current time.
        date_only: Whether a valid date with an invalid time falls back to midnight (source ``date``).
        iso_dates: Whether to parse year-first dates as year-month-day, without swapping.
    """
    year = col("_year")
    raw_hms = col("_hhmmss")
    parsed = col("_parsed")
    hms = coalesce(raw_hms, lit(0))
    timestamp = try_make_timestamp_ntz(
        year,
        col("_month"),
        col("_day"),
        (hms / 10_000).cast("int"),
        (hms / 100).cast("int") % 100,
        hms % 100,
    )
    is_valid = year > 0 if date_only else (year > 0) & raw_hms.isNotNull()
    with_fields = _with_time_field(_with_date_fields(df, iso_dates)).withColumn(
        "_parsed", when(is_valid, timestamp)
    )
    fallback = lit((fallback_ts or datetime.now()).isoformat(" ")).cast("timestamp_ntz")
    source = (
        when(parsed.isNull(), "fallback")
        .when(raw_hms.isNull(), "date")
        .otherwise("full")
    )
    with_timestamp = with_fields.withColumns(
        {"ts": coalesce(parsed, fallback), "ts_source": source}
    )
    return with_timestamp.drop(*set(with_fields.columns) - set(df.columns))


def _with_date_fields(df: DataFrame, iso_dates: bool) -> DataFrame:
    """Add ``_year``, ``_month`` and ``_day``, validating with one regex and splitting with cheap string functions."""
    date = col("_date")
    first = col("_first")
    second = col("_second")
    third = col("_third")
    is_valid = col("date_raw").rlike(
        rf"^ *+(?i:{DAY_FIRST_DATE}|{YEAR_FIRST_DATE}) *\z"
    )
    # The first field has one, two or four digits, and every separator sorts before digits and letters.
    separator = least(date.substr(2, 1), date.substr(3, 1), date.substr(5, 1))

    def get_parts(text: Column, count: int) -> Column:
        return call_function("substring_index", text, separator, lit(count))

    month_abbr = translate(
        second.substr(1, 3), string.ascii_uppercase, string.ascii_lowercase
    )
    month_number = find_in_set(month_abbr, lit(",".join(month[:3] for month in MONTHS)))
    is_year_first = length(first) == 4
    century = when(length(third) == 2, 2000).otherwise(0)
    middle, outer = col("_middle"), col("_outer")
    is_month_in_middle = when(is_year_first, lit(iso_dates) | (outer > 12)).otherwise(
        middle <= 12
    )
    return (
        df.withColumn("_date", when(is_valid, trim("date_raw")))
        .withColumns(
            {
                "_first": get_parts(date, 1),
                "_second": get_parts(get_parts(date, 2), -1),
                "_third": get_parts(date, -1),
            }
        )
        .withColumns(
            {
                "_year": when(is_year_first, first.cast("int")).otherwise(
                    third.cast("int") + century
                ),
                "_middle": when(second < "A", second.cast("int")).otherwise(
                    month_number
                ),
                "_outer": when(is_year_first, third).otherwise(first).cast("int"),
            }
        )
        .withColumns(
            {
                "_month": when(is_month_in_middle, middle).otherwise(outer),
                "_day": when(is_month_in_middle, outer).otherwise(middle),
            }
        )
    )


def _with_time_field(df: DataFrame) -> DataFrame:
    """Add ``_hhmmss``, the 24-hour time encoded as an integer: 2:30 PM is 143000."""
    time = col("_time")
    clock = col("_clock")
    hhmmss = col("_hhmmss")
    is_valid = col("time_raw").rlike(
        rf"^ *+(?i:{CLOCK_24_HOURS}|{CLOCK_12_HOURS}|) *\z"
    )
    digits = replace(clock, lit(":")).cast("int") * when(
        length(clock) < 7, 100
    ).otherwise(1)
    pm_offset = when(substring(time, -2, 1).isin("P", "p"), 120_000).otherwise(0)
    return (
        df.withColumn("_time", when(is_valid, trim("time_raw")))
        .withColumn(
            "_clock",
            when(substring(time, -1, 1) > "9", left(time, length(time) - 2)).otherwise(
                time
            ),
        )
        .withColumn("_hhmmss", when(clock == "", 0).otherwise(digits))
        .withColumn(
            "_hhmmss",
            when(clock == time, hhmmss).otherwise(hhmmss % 120_000 + pm_offset),
        )
    )
