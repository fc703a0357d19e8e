"""Data preparation for downstream jobs: parsing, cleaning pipelines and training samples.

The four pipelines for raw text differ intentionally, and the order of their steps affects the result.
They do not deduplicate resent records, and ``ts_source`` indicates how each row's timestamp was derived.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from meterlab import operators as op
from meterlab.operators import Series
from meterlab.operators.features import DIFF_PERIODS, HISTORY, LINEAR_FEATURES
from meterlab.runtime import (
    ensure_checkpoint_dir,
    make_scratch_path,
    spread,
    get_task_count,
)
from meterlab.schemas import (
    HOME_REQUESTS_SCHEMA,
    MEASURE_COLUMNS,
    METER_READINGS_SCHEMA,
    RAW_READINGS_SCHEMA,
    ROW_KEYS,
    TEXT_COLUMNS,
    UNKNOWN,
    WEATHER_COLUMNS,
)
from meterlab.sources.store import publish

# Fallback timestamp for records with an unparseable date. It is fixed to keep the queries deterministic.
RUN_TIME = datetime(2024, 2, 1)

# The LSTM job's defaults for a missing register (kWh), temperature (Celsius) and humidity (percent).
SEQUENCE_DEFAULTS = {"reading": 0.0, "temperature": 25.0, "humidity": 50.0}

# Minimum number of samples, and hence cleaned rows, that a home needs for each model type.
MIN_SAMPLES = {"linear": 50, "forest": 50, "lstm": 100}
MIN_ROWS = {model: HISTORY + samples for model, samples in MIN_SAMPLES.items()}

CAUSAL_FEATURES = (
    *LINEAR_FEATURES,
    *(f"past_diff_{period}" for period in DIFF_PERIODS),
)


def parse_raw_records(raw: DataFrame) -> DataFrame:
    """Parse raw records with support for ISO dates and signed numbers, without filling values or dropping rows.

    ``reason`` is null for a valid record, and ``no_home`` or ``bad_date`` otherwise.
    """
    timestamped = op.parse_timestamps(op.conform(spread(raw)), iso_dates=True)
    parsed = op.parse_measures(
        timestamped, functools.partial(op.first_number, signed=True)
    )
    reason = when(col("home_id").isNull(), "no_home").when(
        col("ts_source") == "fallback", "bad_date"
    )
    return parsed.withColumn("reason", reason)


def conform_records(raw: DataFrame, output: str) -> DataFrame:
    """Overwrite the ``readings`` table with the typed records and return it.

    Records without a home ID or a valid date overwrite ``quarantine``, with their raw text and a rejection reason.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    parsed = parse_raw_records(raw).checkpoint()
    is_valid = col("reason").isNull()
    publish(
        parsed.where(~is_valid).select("row_id", *TEXT_COLUMNS, "reason"),
        f"{output}/quarantine",
    )
    return publish(
        parsed.where(is_valid).select(
            *ROW_KEYS, "ts_source", *MEASURE_COLUMNS, "status"
        ),
        f"{output}/readings",
    )


def clean_for_daily(
    raw: DataFrame, run_time: datetime | None = None, fill_scope: str = "table"
) -> Series:
    """Parse numbers leniently, forward-fill registers, and clip them to IQR fences computed across all homes.

    ``fill_scope="home"`` prevents a home's leading nulls from being filled with the previous home's register.
    """
    records = Series.of(op.conform(raw).fillna({"home_id": UNKNOWN}))
    filled = _fill_missing(
        _parse_records(records, run_time, op.first_number),
        ["reading"],
        fill_scope,
        backward=False,
    )
    return op.clip_outliers(filled.checkpoint(), "reading")


def clean_for_linear(
    raw: DataFrame, run_time: datetime | None = None, fill_scope: str = "table"
) -> Series:
    """Parse numbers strictly, forward- and backward-fill nulls, and clip register deltas to global IQR fences."""
    records = Series.of(op.conform(raw).fillna({"home_id": UNKNOWN}))
    filled = _fill_missing(
        _parse_records(records, run_time, op.strict_number), MEASURE_COLUMNS, fill_scope
    )
    return op.clip_outliers(op.meter_delta(filled).checkpoint(), "energy")


def clean_for_forest(
    raw: DataFrame,
    homes: DataFrame | None = None,
    run_time: datetime | None = None,
    fill_scope: str = "table",
    zero_runs: str = "leading",
) -> Series:
    """Drop the requested homes' faulty rows, clip energy, interpolate zero runs (leading by default), and smooth."""
    selected = Series.of(op.conform(raw).where(col("home_id").isNotNull()), among=homes)
    parsed = _parse_records(selected, run_time, op.strict_number, keep=["status"])
    filled = op.fill_within_home(
        _fill_missing(parsed, WEATHER_COLUMNS, fill_scope), ["reading"]
    )
    deltas = op.meter_delta(op.drop_faulty(filled).drop("status")).drop("reading")
    clipped = op.clip_outliers(deltas.checkpoint(), "energy")
    return op.smooth(
        op.interpolate(op.mask_zero_runs(clipped, scope=zero_runs), "energy")
    )


def clean_for_lstm(raw: DataFrame, run_time: datetime | None = None) -> Series:
    """Fill nulls with constants, clip register deltas to global IQR fences, then drop negative consumption."""
    records = Series.of(op.conform(raw).fillna({"home_id": UNKNOWN}))
    parsed = _parse_records(records, run_time, op.strict_number, date_only=False).drop(
        "home_raw"
    )
    deltas = op.meter_delta(op.fill_constants(parsed, SEQUENCE_DEFAULTS)).drop(
        "reading"
    )
    return op.filter_consumption(
        op.clip_outliers(deltas.checkpoint(), "energy"), "energy", allow_zero=True
    )


def clean_by_home(readings: DataFrame, homes: DataFrame | None = None) -> Series:
    """Clean typed readings with per-home imputation and IQR fences, so that no home affects another."""
    usable = Series.of(
        op.usable_readings(readings).select(*ROW_KEYS, *MEASURE_COLUMNS, "status"),
        among=homes,
    )
    filled = op.fill_constants(
        op.fill_within_home(usable, MEASURE_COLUMNS),
        dict.fromkeys(WEATHER_COLUMNS, 0.0),
    )
    deltas = op.meter_delta(
        op.drop_faulty(filled).drop("status"), name="raw_energy"
    ).drop("reading")
    return op.clip_outliers(
        deltas.withColumn("energy", col("raw_energy")), "energy", by=["home_id"]
    )


def _parse_records(
    records: Series,
    run_time: datetime | None,
    parser: Callable[[str], Column],
    date_only: bool = True,
    keep: Sequence[str] = (),
) -> Series:
    if records.is_small:
        # Repartition because a small table has too few file splits to parse on all cores.
        records = records.transform(
            lambda df: df.repartition(get_task_count(df.sparkSession), "home_id")
        )
    fallback_ts = run_time or datetime.now()
    timestamped = records.transform(
        lambda df: op.parse_timestamps(df, fallback_ts, date_only), costly=True
    )
    parsed = timestamped.transform(lambda df: op.parse_measures(df, parser))
    return parsed.select(*ROW_KEYS, "home_raw", "ts_source", *MEASURE_COLUMNS, *keep)


def _fill_missing(
    series: Series, columns: Sequence[str], scope: str, backward: bool = True
) -> Series:
    if scope == "table":
        filled = op.fill_across_homes(
            series.checkpoint(), columns, backward, by="home_raw"
        )
    elif scope == "home":
        filled = op.fill_within_home(series, columns, backward)
    else:
        raise ValueError(f"fill_scope must be 'table' or 'home', not {scope!r}.")
    return op.fill_constants(filled.drop("home_raw"), dict.fromkeys(columns, 0.0))


def build_training_samples(
    cleaned: Series, periods: Sequence[int] = (), causal: bool = False
) -> Series:
    """Return rows that have a full lag history, with a sample number, features, chronological ``split`` and ``fold``.

    Homes with too few samples to train on are kept and assigned to the ``small`` split.
    """
    with_counts = cleaned.drop("ts_source").totals(n_samples=count("*"))
    complete = op.drop_incomplete(
        op.linear_features(with_counts, periods, causal, "sample_no"),
        [f"lag_{HISTORY}"],
    )
    numbered = complete.withColumns(
        {
            "sample_no": col("sample_no") - HISTORY - 1,
            "n_samples": col("n_samples") - HISTORY,
        }
    )
    split = when(col("n_samples") < MIN_SAMPLES["linear"], "small").otherwise(
        col("split")
    )
    return op.assign_folds(op.chrono_split(numbered).withColumn("split", split))


def build_home_samples(readings: DataFrame, homes: DataFrame | None = None) -> Series:
    """Clean typed readings and apply `build_training_samples` with `CAUSAL_FEATURES`, which do not leak the target."""
    return build_training_samples(
        clean_by_home(readings, homes), DIFF_PERIODS, causal=True
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's day-first timestamp and report which fallback, if any, was used."""
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(
        f"{data_dir}/raw_readings.parquet"
    )
    return op.parse_timestamps(spread(raw), RUN_TIME).select(
        "row_id", "ts", "ts_source"
    )


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's register and weather values both leniently (first number found) and strictly."""
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(
        f"{data_dir}/raw_readings.parquet"
    )
    return spread(raw).select(
        "row_id",
        *(
            op.first_number(f"{measure}_raw").alias(f"{measure}_first")
            for measure in MEASURE_COLUMNS
        ),
        *(
            op.strict_number(f"{measure}_raw").alias(f"{measure}_strict")
            for measure in MEASURE_COLUMNS
        ),
    )


def conform_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw records to a typed table, supporting ISO dates and signed numbers, and quarantine invalid ones."""
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(
        f"{data_dir}/raw_readings.parquet"
    )
    return conform_records(raw, make_scratch_path(spark, "conform"))


def daily_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned register readings for the daily job."""
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(
        f"{data_dir}/raw_readings.parquet"
    )
    return clean_for_daily(raw, RUN_TIME).rows.select(*ROW_KEYS, *MEASURE_COLUMNS)


def linear_clean_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned interval consumption for the linear job."""
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(
        f"{data_dir}/raw_readings.parquet"
    )
    return clean_for_linear(raw, RUN_TIME).rows.select(
        *ROW_KEYS, *MEASURE_COLUMNS, "energy"
    )


def forest_clean_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned and smoothed interval consumption for the homes on the forest job's request list."""
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(
        f"{data_dir}/raw_readings.parquet"
    )
    requests = spark.read.schema(HOME_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/home_requests.parquet"
    )
    cleaned = clean_for_forest(
        raw, requests.where(col("list_name") == "forest"), RUN_TIME
    )
    return cleaned.rows.select(*ROW_KEYS, *WEATHER_COLUMNS, "energy")


def lstm_clean_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, non-negative interval consumption for the LSTM job."""
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(
        f"{data_dir}/raw_readings.parquet"
    )
    return clean_for_lstm(raw, RUN_TIME).rows.select(
        *ROW_KEYS, *WEATHER_COLUMNS, "energy"
    )


def home_clean_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interval consumption cleaned with per-home imputation and IQR fences."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    return clean_by_home(readings).rows.select(
        *ROW_KEYS, *WEATHER_COLUMNS, "raw_energy", "energy"
    )


def home_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for scoring and retraining from typed readings, without target leakage."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    return build_home_samples(readings).rows.select(
        *ROW_KEYS, "energy", *CAUSAL_FEATURES, "split", "fold"
    )
