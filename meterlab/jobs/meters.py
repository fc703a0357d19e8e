"""Per-meter time series analysis of typed readings: consumption, gaps, stuck registers, faults and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    nullif,
    when,
)

from meterlab import operators as op
from meterlab.jobs.preparation import clean_by_home
from meterlab.operators.cleaning import MIN_ZERO_RUN
from meterlab.operators.features import SECONDS_TYPE
from meterlab.operators.quantiles import with_quantiles
from meterlab.operators.series import Running, Series, first_known
from meterlab.schemas import (
    MEASURE_COLUMNS,
    METER_READINGS_SCHEMA,
    ROW_KEYS,
    WEATHER_COLUMNS,
)

# Clipping adjustments below this threshold (kWh) are treated as rounding error.
JUMP_TOLERANCE = 1e-6


def compute_interval_energy(readings: DataFrame, *columns: str) -> Series:
    """Return usable readings with the elapsed time (``gap_seconds``) and raw consumption since the previous one."""

    def delta_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "gap_seconds": (col("ts") - lag("ts").over(window))
            .cast(SECONDS_TYPE)
            .cast("double"),
            "energy": coalesce(col("reading") - lag("reading").over(window), lit(0.0)),
        }

    return Series.of(
        op.usable_readings(readings).select(*ROW_KEYS, "reading", *columns)
    ).look_back(1, delta_columns)


def find_consecutive_runs(
    series: Series, condition: Column, **first_values: str
) -> DataFrame:
    """Return one row per maximal run of a home's consecutive rows that satisfy ``condition`` (gaps and islands).

    The result has ``first_row_id``, ``start_ts``, ``end_ts``, ``n_rows``, ``is_leading``, the timestamp of the row
    after the run (``next_ts``, null while the run is open), and the ``first_values`` columns from its first row.
    """
    in_run = condition.eqNullSafe(True)
    ts = col("ts")
    first_columns = {"first_row_id": "row_id", **first_values}
    return (
        # A run and the row that ends it share a group key: the number of preceding non-matching rows.
        series.running(stretch=Running("sum", when(~in_run, 1), exclusive=True))
        .rows.groupBy("home_id", "stretch")
        .agg(
            *(
                first_known(when(in_run, col(column)), series.order).alias(name)
                for name, column in first_columns.items()
            ),
            F.min(ts).alias("start_ts"),
            F.max(when(in_run, ts)).alias("end_ts"),
            count_if(in_run).alias("n_rows"),
            F.max(when(~in_run, ts)).alias("next_ts"),
        )
        .where(col("n_rows") > 0)
        .withColumn("is_leading", col("stretch").isNull())
    )


def meter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each home's readings in time order and add the elapsed time and consumption since the previous one."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    return op.order_series(compute_interval_energy(readings)).rows.select(
        *ROW_KEYS, "seq", "reading", "gap_seconds", "energy"
    )


def fill_within_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing register and weather values from the same home's neighbouring readings."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    n_missing = sum(col(measure).isNull().cast("int") for measure in MEASURE_COLUMNS)
    filled = op.fill_within_home(
        op.usable_readings(readings).withColumn("missing_before", n_missing),
        MEASURE_COLUMNS,
    )
    return filled.select(
        *ROW_KEYS,
        *MEASURE_COLUMNS,
        "status",
        (col("missing_before") - n_missing).alias("n_filled"),
    )


def fill_across_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing weather across all homes in key order, so a home without a sensor gets an adjacent home's values."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    return op.fill_across_homes(
        op.usable_readings(readings).select(*ROW_KEYS, *WEATHER_COLUMNS),
        WEATHER_COLUMNS,
    )


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate missing register and weather values within each home."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    return op.interpolate(
        op.usable_readings(readings).select(*ROW_KEYS, *MEASURE_COLUMNS),
        MEASURE_COLUMNS,
    )


def zero_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long runs of zero consumption, which indicate a stuck meter or a vacant home."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    runs = find_consecutive_runs(
        compute_interval_energy(readings), col("energy") == 0
    ).where(col("n_rows") >= MIN_ZERO_RUN)
    is_open = col("next_ts").isNull().alias("is_open")
    return runs.select(
        "first_row_id", "home_id", "start_ts", "end_ts", "n_rows", "is_leading", is_open
    )


def mask_zero_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interval consumption with long leading zero runs (before a home was in use) set to null."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    return op.mask_zero_runs(
        compute_interval_energy(readings).select(*ROW_KEYS, "energy")
    ).rows


def repair_zero_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every long run of zero consumption with interpolated values, then smooth the result."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    deltas = compute_interval_energy(readings).select(
        *ROW_KEYS, "energy", col("energy").alias("repaired")
    )
    masked = op.mask_zero_runs(deltas, scope="all", column="repaired").withColumn(
        "masked", col("repaired").isNull()
    )
    repaired = op.interpolate(masked, "repaired").withColumn(
        "smoothed", col("repaired")
    )
    return op.smooth(repaired, "smoothed").rows.select(
        *ROW_KEYS, "energy", "masked", "repaired", "smoothed"
    )


def fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive faulty readings into episodes with start, end and recovery timestamps."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    # Only faulty rows need their status; nulling the rest keeps long messages out of the shuffle.
    faults = op.usable_readings(readings).select(
        *ROW_KEYS, when(op.is_faulty(), col("status")).alias("fault")
    )
    episodes = find_consecutive_runs(
        Series.of(faults), col("fault").isNotNull(), first_status="fault"
    )
    recovered_ts = col("next_ts").alias("recovered_ts")
    return episodes.select(
        "first_row_id",
        "home_id",
        "first_status",
        "start_ts",
        "end_ts",
        "n_rows",
        recovered_ts,
    )


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and IQR fences of interval consumption per home, for use as alert thresholds."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    return op.iqr_fences(compute_interval_energy(readings), "energy", by=["home_id"])


def register_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report register rollbacks and jumps for meter maintenance, since outlier clipping would otherwise hide them."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    raw_energy = col("raw_energy")
    anomaly_kind = when(raw_energy < 0, "rollback").when(
        raw_energy - col("energy") > JUMP_TOLERANCE, "jump"
    )
    classified = clean_by_home(readings).rows.select(
        *ROW_KEYS, anomaly_kind.alias("kind"), "raw_energy", "energy"
    )
    return classified.where(col("kind").isNotNull())


def home_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each home's reporting period and regularity, which matter because lags are row-based."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    gaps = compute_interval_energy(readings).select(
        *ROW_KEYS, nullif("gap_seconds", lit(0.0)).alias("pause")
    )
    by_arrival = with_quantiles(gaps, "pause", {"median_pause": 0.5}).reorder("row_id")
    return (
        by_arrival.running(latest_so_far=Running("max", col("ts")))
        .rows.groupBy("home_id")
        .agg(
            count("*").alias("n_readings"),
            (count("pause") + 1).alias("n_times"),
            count_distinct(col("ts").cast("date")).alias("n_days"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max("median_pause").alias("median_gap_seconds"),
            F.max("pause").alias("max_gap_seconds"),
            count_if(col("ts") < col("latest_so_far")).alias("n_late"),
        )
    )
