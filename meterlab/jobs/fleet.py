"""Fleet-wide summaries of typed readings: outlier fences and consumption by region, time and weather.

Rows are aggregated per home before regions are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    sqrt,
    trunc,
    try_multiply,
    var_pop,
    when,
    xxhash64,
)

from meterlab import operators as op
from meterlab.jobs.meters import compute_interval_energy
from meterlab.jobs.preparation import clean_by_home
from meterlab.operators.quantiles import (
    QUARTILES,
    approx_quantiles,
    clamp_to_fences,
    select_quantiles,
    with_fences,
    with_quantiles,
)
from meterlab.operators.summaries import ZERO_TOLERANCE
from meterlab.runtime import broadcast_if_small
from meterlab.schemas import (
    HOME_REGIONS_SCHEMA,
    MEASURE_COLUMNS,
    METER_READINGS_SCHEMA,
    ROW_KEYS,
    WEATHER_COLUMNS,
)

IQR_MEASURES = [*MEASURE_COLUMNS, "energy"]
# Values within this tolerance of a fence are not counted as outliers.
FENCE_TOLERANCE = 1e-9
# HyperLogLog sketches use 2**14 buckets, for a standard error below one percent.
SKETCH_BITS = 14
TEMPERATURE_BAND_DEGREES = 5
# Hourly shares are not meaningful when the total over all hours is below this many kWh.
NEGLIGIBLE_KWH = 1e-9


def pooled_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact fleet-wide quartiles, IQR fences and outlier counts for each measure."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    measures = (
        compute_interval_energy(readings, *WEATHER_COLUMNS)
        .rows.select(IQR_MEASURES)
        .checkpoint()
    )
    values = measures.unpivot([], IQR_MEASURES, "measure", "value").where(
        F.abs("value") < float("inf")
    )
    # Safe to broadcast: there is only one row for each of the four measures.
    fences = broadcast(
        with_fences(select_quantiles(values, "value", QUARTILES, ["measure"]))
    )
    return (
        values.join(fences, "measure")
        .groupBy(fences.columns)
        .agg(
            count("*").alias("n_values"),
            count_if(col("value") < col("lower_fence") - FENCE_TOLERANCE).alias(
                "n_below"
            ),
            count_if(col("value") > col("upper_fence") + FENCE_TOLERANCE).alias(
                "n_above"
            ),
        )
        .select(
            "measure",
            "n_values",
            *QUARTILES,
            "lower_fence",
            "upper_fence",
            "n_below",
            "n_above",
        )
    )


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide quartiles and IQR fences in a single pass."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    values = compute_interval_energy(readings, *WEATHER_COLUMNS).rows.unpivot(
        [], IQR_MEASURES, "measure", "value"
    )
    return with_fences(
        approx_quantiles(
            values.where(F.abs("value") < float("inf")), "value", QUARTILES, ["measure"]
        )
    )


def approx_clip_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip interval consumption to the approximate IQR fences of its region."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    regions = spark.read.schema(HOME_REGIONS_SCHEMA).parquet(
        f"{data_dir}/home_regions.parquet"
    )
    with_region = op.attach_region(compute_interval_energy(readings), regions).rows
    deltas = with_region.select(
        "row_id", "home_id", "region", col("energy").alias("raw_energy")
    ).checkpoint()
    quartiles = broadcast_if_small(
        approx_quantiles(deltas, "raw_energy", QUARTILES, ["region"])
    )
    deltas_with_fences = with_fences(deltas.join(quartiles, "region"))
    return deltas_with_fences.select(
        *deltas.columns, *QUARTILES, clamp_to_fences("raw_energy").alias("energy")
    )


def clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip temperatures to exact IQR fences per region and month of year to limit the effect of sensor error codes."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    regions = spark.read.schema(HOME_REGIONS_SCHEMA).parquet(
        f"{data_dir}/home_regions.parquet"
    )
    temperatures = op.Series.of(
        op.usable_readings(readings).select(*ROW_KEYS, "temperature")
    )
    with_region_month = op.attach_region(temperatures, regions).rows.select(
        *ROW_KEYS,
        "region",
        col("temperature").alias("reported"),
        "temperature",
        month("ts").alias("month"),
    )
    return op.clip_outliers(
        with_region_month.checkpoint(), "temperature", by=["region", "month"]
    ).drop("month")


def approx_reporting_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting homes and faulty homes per day, per month and overall."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    # Hash first so that an empty key is counted; the sketch ignores empty strings.
    home_hash = xxhash64("home_id")
    day = col("day").cast("string")
    return (
        op.usable_readings(readings)
        .groupBy(col("ts").cast("date").alias("day"))
        .agg(
            count("*").alias("n"),
            hll_sketch_agg(home_hash, SKETCH_BITS).alias("homes"),
            hll_sketch_agg(when(op.is_faulty(), home_hash), SKETCH_BITS).alias(
                "faulty"
            ),
        )
        # Build the sketches once per day, then merge them for the monthly and overall rollups.
        .withColumn("period", explode(array(day, day.substr(1, 7), lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("n").alias("n_readings"),
            hll_sketch_estimate(hll_union_agg("homes")).alias("n_homes"),
            hll_sketch_estimate(hll_union_agg("faulty")).alias("n_faulty_homes"),
        )
    )


def approx_consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 daily consumption by region and temperature band."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    regions = spark.read.schema(HOME_REGIONS_SCHEMA).parquet(
        f"{data_dir}/home_regions.parquet"
    )
    daily = op.daily_consumption(op.usable_readings(readings))
    valid_days = daily.where(
        (col("daily_consumption") > 0) & col("temperature").isNotNull()
    )
    band = floor(F.round("temperature", 6) / TEMPERATURE_BAND_DEGREES)
    banded = op.attach_region(valid_days, regions).withColumn(
        "band_start", try_multiply(band, lit(TEMPERATURE_BAND_DEGREES))
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = approx_quantiles(
        banded, "daily_consumption", quantiles, ["region", "band_start"], accuracy=1000
    )
    return estimates.withColumnRenamed("n_values", "n_days")


def weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the least-squares fit and correlation of each home's daily consumption against temperature."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    kwh_variance, temperature_variance = (
        when(var_pop(col_name) >= ZERO_TOLERANCE, var_pop(col_name))
        for col_name in ("kwh", "temperature")
    )
    covariance = covar_pop("kwh", "temperature")
    slope = covariance / temperature_variance
    return (
        clean_by_home(readings)
        .rows.groupBy("home_id", col("ts").cast("date").alias("day"))
        .agg(F.sum("energy").alias("kwh"), avg("temperature").alias("temperature"))
        .groupBy("home_id")
        .agg(
            count("*").alias("n_days"),
            avg("kwh").alias("mean_kwh"),
            avg("temperature").alias("mean_temperature"),
            slope.alias("slope"),
            (avg("kwh") - slope * avg("temperature")).alias("intercept"),
            (covariance / sqrt(kwh_variance * temperature_variance)).alias(
                "correlation"
            ),
        )
    )


def region_monthly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total consumption, median daily consumption and mean temperature by region and month."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    regions = spark.read.schema(HOME_REGIONS_SCHEMA).parquet(
        f"{data_dir}/home_regions.parquet"
    )
    daily = (
        clean_by_home(readings)
        .rows.groupBy("home_id", col("ts").cast("date").alias("day"))
        .agg(F.sum("energy").alias("kwh"), avg("temperature").alias("temperature"))
        .withColumn("month_start", trunc("day", "month"))
    )
    by_region_month = op.Series.of(
        op.attach_region(daily, regions).checkpoint(),
        ["region", "month_start"],
        ["home_id", "day"],
    )
    return (
        with_quantiles(by_region_month, "kwh", {"median_kwh": 0.5})
        .rows.groupBy("region", "month_start")
        .agg(
            count_distinct("home_id").alias("n_homes"),
            count("*").alias("n_home_days"),
            F.sum("kwh").alias("total_kwh"),
            F.max("median_kwh").alias("median_daily_kwh"),
            avg("temperature").alias("mean_temperature"),
        )
    )


def hourly_load_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's hourly load profile for weekdays and weekends."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    regions = spark.read.schema(HOME_REGIONS_SCHEMA).parquet(
        f"{data_dir}/home_regions.parquet"
    )
    hourly_by_home = (
        op.calendar_features(clean_by_home(readings).rows)
        .groupBy("home_id", "is_weekday", "hour")
        .agg(count("*").alias("n"), F.sum("energy").alias("kwh"))
    )
    all_hours_kwh = F.sum("total_kwh").over(Window.partitionBy("region", "is_weekday"))
    return (
        op.attach_region(hourly_by_home, regions)
        .groupBy("region", "is_weekday", "hour")
        .agg(
            F.sum("n").alias("n_readings"),
            count("*").alias("n_homes"),
            F.sum("kwh").alias("total_kwh"),
        )
        .withColumn(
            "share",
            when(all_hours_kwh >= NEGLIGIBLE_KWH, col("total_kwh") / all_hours_kwh),
        )
    )
