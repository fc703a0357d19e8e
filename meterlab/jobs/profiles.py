"""Daily and hourly consumption profiles with weather data."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    struct,
    timestamp_add,
    when,
)

from meterlab import operators as op
from meterlab.jobs.preparation import (
    RUN_TIME,
    clean_by_home,
    clean_for_daily,
    parse_raw_records,
)
from meterlab.operators.features import SECONDS_TYPE
from meterlab.runtime import (
    run_concurrently,
    ensure_checkpoint_dir,
    get_max_group_rows,
    make_scratch_path,
    get_task_count,
)
from meterlab.schemas import (
    HOME_REQUESTS_SCHEMA,
    MEASURE_COLUMNS,
    METER_READINGS_SCHEMA,
    RAW_READINGS_SCHEMA,
    ROW_KEYS,
    WEATHER_COLUMNS,
)
from meterlab.sources.store import publish

HOUR = 3600


def get_valid_days(readings: DataFrame) -> DataFrame:
    """Return each home's daily consumption for January to October, keeping only days with positive consumption."""
    days = op.filter_months(op.daily_consumption(readings))
    return op.filter_consumption(days, "daily_consumption", allow_zero=False)


def find_missing_homes(
    requested: DataFrame, records: DataFrame, result: DataFrame, reason: str
) -> DataFrame:
    """Return ``requested`` homes missing from ``result``, with ``reason`` or ``no_readings`` if not in ``records``."""
    missing = op.missing_homes(requested, result).join(
        op.home_counts(records), "home_id", "left"
    )
    return missing.select(
        "home_id",
        when(col("n_rows").isNull(), "no_readings").otherwise(reason).alias("reason"),
        coalesce("n_rows", lit(0)).alias("n_records"),
    )


def run_daily(
    raw: DataFrame,
    output: str,
    homes: DataFrame | None = None,
    run_time: datetime | None = None,
    fill_scope: str = "table",
) -> DataFrame:
    """Overwrite and return the ``profile`` table: the valid days of ``homes``, in 10-day bins for long histories.

    All homes are cleaned before filtering, because imputation and IQR fences span the whole fleet. Also writes
    ``missing_homes`` (requested homes without readings or valid days) and ``run_report``.
    """
    cleaned = clean_for_daily(raw, run_time, fill_scope).rows

    def write_profile() -> DataFrame:
        profile = publish(
            op.downsample_dense(op.filter_homes(get_valid_days(cleaned), homes)),
            f"{output}/profile",
        )
        missing = find_missing_homes(
            cleaned if homes is None else homes, cleaned, profile, "no_valid_days"
        )
        publish(missing, f"{output}/missing_homes")
        return profile

    report = cleaned.agg(
        count("*").alias("rows_fetched"),
        count_if(col("ts_source") == "fallback").alias("failed_timestamps"),
    )
    return run_concurrently(
        raw.sparkSession, write_profile, lambda: publish(report, f"{output}/run_report")
    )[0]


def run_hourly(readings: DataFrame, output: str) -> DataFrame:
    """Overwrite and return the ``hourly`` table: one row per clock hour from each home's first reading to its last.

    Each interval's cleaned energy is prorated across the hours it overlaps, so a home's hours sum to its total.
    Weather values come from the last reading before the end of the hour.
    """
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    with_seconds = clean_by_home(readings).withColumn(
        "second", (col("ts") - epoch).cast(SECONDS_TYPE)
    )
    intervals = with_seconds.look_back(
        1,
        lambda window: {
            "previous": lag(struct("second", *WEATHER_COLUMNS)).over(window)
        },
    ).rows

    start = coalesce("previous.second", "second")
    end = col("second")
    hour = col("hour")
    overlap = least(end, ((hour + 1) * HOUR).cast(SECONDS_TYPE)) - greatest(
        start, (hour * HOUR).cast(SECONDS_TYPE)
    )
    overlap_fraction = when(start == end, 1.0).otherwise(
        overlap.cast("double") / (end - start).cast("double")
    )
    first_hour, last_hour = (
        floor(seconds / HOUR).cast("long") for seconds in (start, end)
    )
    is_last_hour = hour == col("last")
    gap_hours = col("last") - col("first") - 1
    follows_gap = is_last_hour & (gap_hours > 0)
    # Only an interval's first and last hours can be shared with other intervals, so only those are aggregated.
    # The aggregation is sort-based, so size the partitions by row count rather than by compressed bytes.
    spark = readings.sparkSession
    num_partitions = max(
        get_task_count(spark),
        math.ceil(2 * readings.count() / get_max_group_rows(spark)),
    )
    boundary_hours = (
        intervals.withColumns({"first": first_hour, "last": last_hour})
        .withColumn("hour", explode(array_distinct(array("first", "last"))))
        .repartition(num_partitions, "home_id", "hour")
        .groupBy("home_id", "hour")
        .agg(
            count_if(is_last_hour).alias("n_readings"),
            F.sum(overlap_fraction * col("energy")).alias("energy"),
            F.max(when(is_last_hour, struct("ts", "row_id", *WEATHER_COLUMNS))).alias(
                "latest"
            ),
            F.max(when(follows_gap, gap_hours)).alias("n_idle"),
            F.max(
                when(follows_gap, HOUR / (end - start).cast("double") * col("energy"))
            ).alias("idle_energy"),
            *(
                F.max(when(follows_gap, col("previous")[name])).alias(f"idle_{name}")
                for name in WEATHER_COLUMNS
            ),
        )
    )

    # Hours without a reading fall within a single interval, so explode them from that interval's last hour.
    is_gap_hour = col("back") > 0
    hourly = boundary_hours.withColumn(
        "back", explode(sequence(coalesce("n_idle", lit(0)), lit(0)))
    ).select(
        "home_id",
        timestamp_add("HOUR", hour - col("back"), epoch).alias("hour_start"),
        when(is_gap_hour, 0).otherwise(col("n_readings")).alias("n_readings"),
        when(is_gap_hour, col("idle_energy")).otherwise(col("energy")).alias("energy"),
        *(
            when(is_gap_hour, col(f"idle_{name}"))
            .otherwise(col("latest")[name])
            .alias(name)
            for name in WEATHER_COLUMNS
        ),
    )
    return publish(hourly, f"{output}/hourly")


def daily_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job: compute daily consumption and mean weather for the homes on its request list."""
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(
        f"{data_dir}/raw_readings.parquet"
    )
    requests = spark.read.schema(HOME_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/home_requests.parquet"
    )
    return run_daily(
        raw,
        make_scratch_path(spark, "daily"),
        requests.where(col("list_name") == "daily"),
        RUN_TIME,
    )


def daily_profile_per_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily profiles with per-home imputation and IQR fences, so homes with high registers are not dropped."""
    ensure_checkpoint_dir(spark)
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(
        f"{data_dir}/raw_readings.parquet"
    )
    parsed = (
        parse_raw_records(raw)
        .select(*ROW_KEYS, *MEASURE_COLUMNS, "reason")
        .checkpoint()
    )
    filled = op.fill_within_home(
        op.Series.of(parsed.where(col("reason").isNull()).drop("reason")), ["reading"]
    )
    return op.downsample_dense(
        get_valid_days(op.clip_outliers(filled, "reading", by=["home_id"]).rows)
    )


def daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumption and mean weather per home and day from uncleaned readings."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    return op.daily_consumption(op.usable_readings(readings))


def downsample_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily profiles from uncleaned typed readings: valid days, downsampled to 10-day bins for long histories."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    return op.downsample_dense(get_valid_days(op.usable_readings(readings)))


def hourly_consumption_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job: resample consumption to clock hours so that homes can be compared and aggregated."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    return run_hourly(readings, make_scratch_path(spark, "hourly"))
