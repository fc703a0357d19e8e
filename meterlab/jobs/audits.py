"""Data quality audits that report invalid records and the homes each job will exclude."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from meterlab import operators as op
from meterlab.jobs.preparation import (
    MIN_ROWS,
    RUN_TIME,
    clean_for_daily,
    clean_for_forest,
    clean_for_linear,
    clean_for_lstm,
)
from meterlab.jobs.profiles import find_missing_homes, get_valid_days
from meterlab.operators.features import HISTORY
from meterlab.runtime import run_concurrently
from meterlab.schemas import (
    HOME_REQUESTS_SCHEMA,
    MEASURE_COLUMNS,
    METER_READINGS_SCHEMA,
    RAW_READINGS_SCHEMA,
    TEXT_COLUMNS,
    UNKNOWN,
)


def home_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable readings per home in the typed readings table."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    return op.home_counts(op.usable_readings(readings))


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and homes that would remain after each filter without imputation."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    is_usable = col("home_id").isNotNull() & col("ts").isNotNull()
    is_complete = is_fault_free = is_usable & ~op.is_faulty()
    for measure in MEASURE_COLUMNS:
        is_complete &= F.abs(measure) < float("inf")
    stage_counts = {
        "fetched": count("*"),
        "usable": count_if(is_usable),
        "sound": count_if(is_fault_free),
        "complete": count_if(is_complete),
        "trainable": when(
            count_if(is_complete) >= MIN_ROWS["linear"], count_if(is_complete)
        ),
    }
    return op.quality_counts(readings, stage_counts)


def home_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total records, invalid timestamps, invalid measures, faults and duplicates per home."""
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(
        f"{data_dir}/raw_readings.parquet"
    )
    # Aggregate identical records before parsing, which also prevents task skew from heavily duplicated records.
    deduped = raw.groupBy(*TEXT_COLUMNS).agg(count("*").alias("copies"))
    parsed = op.parse_measures(
        op.parse_timestamps(op.conform(deduped).fillna({"home_id": UNKNOWN}))
    )
    quality_checks = {
        "n_date_only": col("ts_source") == "date",
        "n_fallback": col("ts_source") == "fallback",
        **{f"n_bad_{measure}": col(measure).isNull() for measure in MEASURE_COLUMNS},
        "n_faulty": op.is_faulty(),
    }
    return parsed.groupBy("home_id").agg(
        F.sum("copies").alias("n_records"),
        *(
            F.sum(when(has_issue, col("copies")).otherwise(0)).alias(name)
            for name, has_issue in quality_checks.items()
        ),
        F.sum(col("copies") - 1).alias("n_repeats"),
    )


def missing_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested homes missing from the daily or forest job's output, with the reason for each."""
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(
        f"{data_dir}/raw_readings.parquet"
    )
    requests = spark.read.schema(HOME_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/home_requests.parquet"
    )

    def find_missing_for_list(
        list_name: str, records: DataFrame, result: DataFrame, reason: str
    ) -> DataFrame:
        requested = requests.where(col("list_name") == list_name)
        return find_missing_homes(requested, records, result, reason).select(
            lit(list_name).alias("list_name"), "*"
        )

    cleaned = clean_for_daily(raw, RUN_TIME).rows
    records = op.conform(raw)
    trainable_homes = op.home_counts(op.drop_faulty(records)).where(
        col("n_rows") >= MIN_ROWS["forest"]
    )
    daily_missing = find_missing_for_list(
        "daily", cleaned, get_valid_days(cleaned), "no_valid_days"
    )
    return daily_missing.unionByName(
        find_missing_for_list("forest", records, trainable_homes, "too_few_rows")
    )


def training_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of training samples per home and model, and whether it meets the minimum."""
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(
        f"{data_dir}/raw_readings.parquet"
    )
    requests = spark.read.schema(HOME_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/home_requests.parquet"
    )

    def compute_eligibility(model: str, row_counts: DataFrame) -> DataFrame:
        return row_counts.select(
            "home_id",
            lit(model).alias("model"),
            "n_rows",
            greatest(col("n_rows") - HISTORY, lit(0)).alias("n_samples"),
            (col("n_rows") >= MIN_ROWS[model]).alias("eligible"),
            greatest(MIN_ROWS[model] - col("n_rows"), lit(0)).alias("rows_short"),
        )

    # Only LSTM cleaning drops rows based on their values, so the other cleaning pipelines do not need to run.
    records = op.conform(raw)
    forest_homes = requests.where(col("list_name") == "forest")
    return (
        compute_eligibility(
            "linear", op.home_counts(records.fillna({"home_id": UNKNOWN}))
        )
        .unionByName(
            compute_eligibility(
                "forest",
                op.filter_homes(op.home_counts(op.drop_faulty(records)), forest_homes),
            )
        )
        .unionByName(
            compute_eligibility(
                "lstm", op.home_counts(clean_for_lstm(raw, RUN_TIME).rows)
            )
        )
    )


def run_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched, selected and cleaned rows, timestamp parse failures and processed homes for each job."""
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(
        f"{data_dir}/raw_readings.parquet"
    )
    requests = spark.read.schema(HOME_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/home_requests.parquet"
    )
    daily, lstm = run_concurrently(
        spark,
        lambda: clean_for_daily(raw, RUN_TIME),
        lambda: clean_for_lstm(raw, RUN_TIME),
    )
    has_fallback_ts = col("ts_source") == "fallback"

    # The forest job never fills null keys with a placeholder, and its row counts do not depend on measure values.
    forest_counts = (
        op.parse_timestamps(op.conform(raw), RUN_TIME)
        .groupBy("home_id")
        .agg(
            count("*").alias("forest_rows"),
            count_if(has_fallback_ts).alias("forest_undated"),
            count_if(~op.is_faulty()).alias("forest_cleaned"),
        )
        .join(
            requests.where(col("list_name") == "forest").distinct(),
            "home_id",
            "left_semi",
        )
    )
    counts_by_home = (
        daily.rows.groupBy("home_id")
        .agg(
            count("*").alias("fetched"),
            count_if(has_fallback_ts).alias("undated"),
            count_if(col("ts_source") != "full").alias("untimed"),
        )
        .join(forest_counts, "home_id", "left")
        .join(requests.where(col("list_name") == "daily").distinct(), "home_id", "left")
        .join(op.home_counts(get_valid_days(daily.rows), "days"), "home_id", "left")
        .join(op.home_counts(lstm.rows, "lstm_cleaned"), "home_id", "left")
        .withColumn("daily_rows", when(col("list_name").isNotNull(), col("fetched")))
    )

    def build_job_metrics(
        job: str, selected_col: str, failed_col: str, cleaned_col: str
    ) -> Column:
        is_done = (
            col(selected_col) * col("days") > 0
            if job == "daily"
            else col(cleaned_col) >= MIN_ROWS[job]
        )
        return struct(
            lit(job).alias("job"),
            coalesce(F.sum("fetched"), lit(0)).alias("rows_fetched"),
            coalesce(F.sum(selected_col), lit(0)).alias("rows_selected"),
            coalesce(F.sum(failed_col), lit(0)).alias("failed_timestamps"),
            coalesce(F.sum(cleaned_col), lit(0)).alias("rows_cleaned"),
            count_if(col(cleaned_col) > 0).alias("homes_cleaned"),
            count_if(is_done).alias("homes_done"),
        )

    job_metrics = array(
        build_job_metrics("daily", "daily_rows", "undated", "fetched"),
        build_job_metrics("linear", "fetched", "undated", "fetched"),
        build_job_metrics("forest", "forest_rows", "forest_undated", "forest_cleaned"),
        build_job_metrics("lstm", "fetched", "untimed", "lstm_cleaned"),
    )
    return counts_by_home.agg(job_metrics.alias("jobs")).select(inline("jobs"))


def cleaning_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each home's total consumption under the four jobs' cleaning rules and report the range."""
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(
        f"{data_dir}/raw_readings.parquet"
    )
    requests = spark.read.schema(HOME_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/home_requests.parquet"
    )
    daily, linear, forest, lstm = run_concurrently(
        spark,
        lambda: op.daily_consumption(clean_for_daily(raw, RUN_TIME).rows),
        lambda: clean_for_linear(raw, RUN_TIME).rows,
        lambda: clean_for_forest(
            raw, requests.where(col("list_name") == "forest"), RUN_TIME
        ).rows,
        lambda: clean_for_lstm(raw, RUN_TIME).rows,
    )
    total_cols = ("daily_kwh", "linear_kwh", "forest_kwh", "lstm_kwh")
    return (
        daily.groupBy("home_id")
        .agg(
            F.sum("n_readings").alias("n_records"),
            F.sum("daily_consumption").alias("daily_kwh"),
        )
        .join(
            linear.groupBy("home_id").agg(F.sum("energy").alias("linear_kwh")),
            "home_id",
            "left",
        )
        .join(
            forest.groupBy("home_id").agg(F.sum("energy").alias("forest_kwh")),
            "home_id",
            "left",
        )
        .join(
            lstm.groupBy("home_id").agg(F.sum("energy").alias("lstm_kwh")),
            "home_id",
            "left",
        )
        .withColumn("spread_kwh", greatest(*total_cols) - least(*total_cols))
    )
