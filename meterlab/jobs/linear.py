"""Linear regression jobs: fit, validate and store one least-squares model per home, and monitor deployed models."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    map_from_arrays,
    sequence,
    sqrt,
    trunc,
    when,
)

from meterlab import operators as op
from meterlab.jobs.preparation import (
    MIN_ROWS,
    RUN_TIME,
    clean_by_home,
    clean_for_linear,
    build_home_samples,
    build_training_samples,
)
from meterlab.models.linear import (
    fit_linear,
    forecast_holdout,
    forecast_linear,
    predict_linear,
    solve_least_squares,
    summarize_least_squares,
)
from meterlab.operators import Series
from meterlab.operators.features import N_FOLDS, LINEAR_FEATURES
from meterlab.operators.quantiles import QUARTILES, with_fences, with_quantiles
from meterlab.operators.summaries import METRICS
from meterlab.runtime import broadcast_if_small, run_concurrently, make_scratch_path
from meterlab.schemas import (
    DEPLOYED_LINEAR_SCHEMA,
    HOME_REGIONS_SCHEMA,
    METER_READINGS_SCHEMA,
    RAW_READINGS_SCHEMA,
    ROW_KEYS,
)
from meterlab.sources.store import Store, publish

log = logging.getLogger("meterlab")

# Schema of the linear model store. The last two columns are null for externally trained models.
STORED_LINEAR_SCHEMA = f"{DEPLOYED_LINEAR_SCHEMA}, n_train BIGINT, overflowed BOOLEAN"
# Initial training window and step size of the backtest, as percentages of a home's rows.
BACKTEST_START, BACKTEST_STEP = 50, 10
# A residual must lie this many kWh beyond its IQR fence to be flagged as an outlier.
OUTLIER_TOLERANCE = 1e-6


def fit_and_predict_holdout(samples: Series) -> tuple[DataFrame, Series]:
    """Fit each home's model on its training rows; return the models and test rows with ``actual`` and ``predicted``.

    ``samples`` is read twice, so checkpoint it first.
    """
    models = fit_linear(samples.rows.where(col("split") == "train")).checkpoint()
    scored = predict_linear(samples.where(col("split") == "test"), models)
    return models, scored.select(
        *ROW_KEYS, "n_train", col("energy").alias("actual"), "predicted"
    )


def run_linear(
    raw: DataFrame,
    output: str,
    run_time: datetime | None = None,
    fill_scope: str = "table",
) -> DataFrame:
    """Fit one linear model per home and return the hold-out metrics.

    Overwrites the ``predictions``, ``metrics``, ``overflowed_homes`` and ``run_report`` tables. If a home's values
    cause numeric overflow during fitting, it is marked as overflowed and its model predicts its mean.
    """
    samples = build_training_samples(clean_for_linear(raw, run_time, fill_scope))
    inputs = samples.where(col("split") != "small").select(
        *ROW_KEYS, "n_train", "split", "energy", *LINEAR_FEATURES
    )
    models, scored = fit_and_predict_holdout(inputs.checkpoint())
    # Two tables are derived from the predictions; without a checkpoint, each would reread and rescore the samples.
    predictions = scored.checkpoint()
    report = models.agg(
        count("*").alias("homes_trained"),
        count_if("overflowed").alias("homes_overflowed"),
    )
    return run_concurrently(
        raw.sparkSession,
        lambda: publish(
            op.regression_metrics(predictions.rows, ["home_id", "n_train"]),
            f"{output}/metrics",
        ),
        lambda: publish(
            op.prediction_report(predictions).rows, f"{output}/predictions"
        ),
        lambda: publish(
            models.where(col("overflowed")).select("home_id"),
            f"{output}/overflowed_homes",
        ),
        lambda: publish(report, f"{output}/run_report"),
    )[0]


def retrain_linear(readings: DataFrame, path: str) -> DataFrame:
    """Refit models for homes with enough typed readings and upsert them into the store at ``path``.

    Returns the whole store with an ``action`` per home: ``replaced``, ``inserted`` or ``kept``. ``n_train`` counts
    the training rows of this run, so it is null for a ``kept`` model.
    """
    store = Store(readings.sparkSession, path, STORED_LINEAR_SCHEMA, key=["home_id"])
    existing_homes = store.read().select("home_id", lit(True).alias("had_model"))
    models = fit_linear(
        build_home_samples(readings).rows.where(col("split") == "train")
    ).checkpoint()
    store.upsert(models)
    if n_overflowed := models.where(col("overflowed")).count():
        log.warning(
            "%d homes in %s are marked as overflowed, and their models predict their mean.",
            n_overflowed,
            path,
        )
    action = (
        when(col("n_train").isNull(), "kept")
        .when(col("had_model"), "replaced")
        .otherwise("inserted")
    )
    return (
        store.read()
        .drop("n_train")
        .join(
            models.select("home_id", "n_train").join(existing_homes, "home_id", "left"),
            "home_id",
            "left",
        )
        .select(
            "home_id",
            action.alias("action"),
            "n_train",
            "features",
            "coefficients",
            "intercept",
        )
    )


def run_horizon(readings: DataFrame, output: str, steps: int = 24) -> DataFrame:
    """Fit each home's model, forecast ``steps`` readings from each of its test rows, and return the errors by step.

    Overwrites three tables. ``horizon_errors`` is the returned result. In ``useful_horizons``, ``useful_steps`` counts
    the consecutive steps, starting at the first, where a home's model has a lower RMSE than the lag-24 baseline,
    out of the ``tested_steps`` that its hold-out set allows. ``skipped_homes`` lists homes with too few rows.
    """
    cleaned = clean_by_home(readings).checkpoint()
    samples = (
        build_training_samples(cleaned).where(col("split") != "small").checkpoint()
    )
    models = fit_linear(samples.rows.where(col("split") == "train"))
    metrics = op.regression_metrics(
        forecast_holdout(samples, models, steps),
        ["home_id", "step"],
        cum_mae=avg(F.abs("cum_error")),
        lag_24_rmse=sqrt(avg((col("actual") - col("lag_24")) ** 2)),
    )
    skipped = op.home_counts(cleaned.rows).where(col("n_rows") < MIN_ROWS["linear"])
    errors, _ = run_concurrently(
        readings.sparkSession,
        lambda: publish(
            metrics.drop("r2").withColumnRenamed("n_test", "n_forecasts"),
            f"{output}/horizon_errors",
        ),
        lambda: publish(skipped, f"{output}/skipped_homes"),
    )
    first_no_skill_step = F.min(when(col("rmse") >= col("lag_24_rmse"), col("step")))
    horizons = errors.groupBy("home_id").agg(
        coalesce(first_no_skill_step - 1, F.max("step")).alias("useful_steps"),
        F.max("step").alias("tested_steps"),
    )
    publish(horizons, f"{output}/useful_horizons")
    return errors


def linear_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the linear job: fit one least-squares model per home and return the hold-out metrics."""
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(
        f"{data_dir}/raw_readings.parquet"
    )
    return run_linear(raw, make_scratch_path(spark, "linear"), RUN_TIME)


def linear_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the linear job's feature table: 15 features per reading, with a chronological split per home."""
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(
        f"{data_dir}/raw_readings.parquet"
    )
    samples = build_training_samples(clean_for_linear(raw, RUN_TIME)).rows.where(
        col("split") != "small"
    )
    return samples.select(*ROW_KEYS, "energy", *LINEAR_FEATURES, "split")


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home's least-squares coefficients and intercept, one row per term."""
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(
        f"{data_dir}/raw_readings.parquet"
    )
    models = fit_linear(
        build_training_samples(clean_for_linear(raw, RUN_TIME)).rows.where(
            col("split") == "train"
        )
    )
    terms = array_append("features", "intercept")
    values = array_append("coefficients", col("intercept"))
    return models.select(
        "home_id",
        explode(map_from_arrays(terms, values)).alias("term", "coefficient"),
        "n_train",
    )


def linear_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report actual versus predicted energy for each home's test rows, with residuals and running totals."""
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(
        f"{data_dir}/raw_readings.parquet"
    )
    _, predictions = fit_and_predict_holdout(
        build_training_samples(clean_for_linear(raw, RUN_TIME)).checkpoint()
    )
    return op.prediction_report(predictions).rows


def model_store_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deployed linear models into a store, then upsert retrained models for homes with enough data."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    deployed = spark.read.schema(DEPLOYED_LINEAR_SCHEMA).parquet(
        f"{data_dir}/deployed_linear.parquet"
    )
    path = make_scratch_path(spark, "linear-models")
    Store(spark, path, STORED_LINEAR_SCHEMA, key=["home_id"]).replace(deployed)
    return retrain_linear(readings, path)


def linear_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate each home's linear model on the same three folds used to tune the forests."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    train = build_home_samples(readings).where(col("split") == "train").checkpoint()
    other_folds = array_remove(sequence(lit(1), lit(N_FOLDS)), col("fold"))
    metrics = _refit_and_score(
        train, "fold", other_folds, n_fit=F.max("n_train") - count("*")
    )
    return metrics.select(
        "home_id", "fold", "n_fit", col("n_test").alias("n_held"), *METRICS
    )


def linear_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each home's model on an expanding window, evaluating each fit on the next block of rows."""
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(
        f"{data_dir}/raw_readings.parquet"
    )
    samples = build_training_samples(clean_for_linear(raw, RUN_TIME)).where(
        col("split") != "small"
    )
    # Size of the largest training window that ends before this row, in multiples of BACKTEST_STEP.
    n_steps = floor(
        (100 * (col("sample_no") + 1) - 1) / (col("n_samples") * BACKTEST_STEP)
    ).cast("int")
    train_percent = greatest(
        n_steps * BACKTEST_STEP, lit(BACKTEST_START - BACKTEST_STEP)
    )
    with_folds = samples.withColumn("train_percent", train_percent).checkpoint()
    later_folds = F.filter(
        lit(list(range(BACKTEST_START, 100, BACKTEST_STEP))),
        lambda pct: pct > col("train_percent"),
    )
    metrics = _refit_and_score(
        with_folds,
        "train_percent",
        later_folds,
        n_fit=F.min("sample_no"),
        first_ts=F.min("ts"),
    )
    return metrics.select(
        "home_id",
        "train_percent",
        "n_fit",
        col("n_test").alias("n_held"),
        "first_ts",
        *METRICS,
    )


def _refit_and_score(
    samples: Series, fold_col: str, target_folds: Column, /, **extra_aggs: Column
) -> DataFrame:
    """Evaluate each fold of a home with a model trained on the folds whose ``target_folds`` array includes it.

    Each fold's rows are aggregated once, regardless of how many fits use them.
    """
    keys = ["home_id", fold_col]
    summaries = summarize_least_squares(samples.rows, by=keys).withColumn(
        fold_col, explode(target_folds)
    )
    scored = predict_linear(
        samples, solve_least_squares(summaries, by=keys), on=keys
    ).rows
    return op.regression_metrics(
        scored.withColumnRenamed("energy", "actual"), keys, **extra_aggs
    )


def region_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one pooled model per region and evaluate it per home, including homes with too few rows for their own model."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    regions = spark.read.schema(HOME_REGIONS_SCHEMA).parquet(
        f"{data_dir}/home_regions.parquet"
    )
    with_region = op.attach_region(
        build_home_samples(readings), regions
    ).rows.checkpoint()
    models = broadcast_if_small(
        fit_linear(with_region.where(col("split") == "train"), by=["region"])
    )
    holdout = with_region.where(col("split") != "train").withColumn(
        "is_small", col("split") == "small"
    )
    scored = predict_linear(
        holdout.withColumnRenamed("energy", "actual"), models, on=["region"]
    )
    return (
        op.regression_metrics(scored, ["home_id", "region", "is_small"])
        .join(models.select("region", col("n_train").alias("n_fit")), "region")
        .select(
            "home_id",
            "region",
            "is_small",
            "n_fit",
            col("n_test").alias("n_scored"),
            *METRICS,
        )
    )


def score_with_deployed_models(readings: DataFrame, models: DataFrame) -> Series:
    """Return ``split``, ``actual``, ``predicted`` and ``residual`` for every sample whose home has a linear model."""
    scored = predict_linear(build_home_samples(readings), models)
    return op.residuals(
        scored.select(*ROW_KEYS, "split", col("energy").alias("actual"), "predicted")
    )


def score_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading with its home's deployed linear model."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    models = spark.read.schema(DEPLOYED_LINEAR_SCHEMA).parquet(
        f"{data_dir}/deployed_linear.parquet"
    )
    return score_with_deployed_models(readings, models).rows.drop("split")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed linear model's metrics per chronological split to detect model drift."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    models = spark.read.schema(DEPLOYED_LINEAR_SCHEMA).parquet(
        f"{data_dir}/deployed_linear.parquet"
    )
    metrics = op.regression_metrics(
        score_with_deployed_models(readings, models).rows, ["home_id", "split"]
    )
    return metrics.withColumnRenamed("n_test", "n_rows")


def cumulative_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of each home's actual consumption and its deployed linear model's predictions."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    models = spark.read.schema(DEPLOYED_LINEAR_SCHEMA).parquet(
        f"{data_dir}/deployed_linear.parquet"
    )
    return op.prediction_report(score_with_deployed_models(readings, models)).rows


def residual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose residual under the deployed model falls outside the home's IQR fences."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    models = spark.read.schema(DEPLOYED_LINEAR_SCHEMA).parquet(
        f"{data_dir}/deployed_linear.parquet"
    )
    scored = score_with_deployed_models(readings, models).drop("split")
    scored_with_fences = with_fences(with_quantiles(scored, "residual", QUARTILES)).rows
    is_high = col("residual") > col("upper_fence") + OUTLIER_TOLERANCE
    is_low = col("residual") < col("lower_fence") - OUTLIER_TOLERANCE
    return scored_with_fences.where(is_high | is_low).select(
        *scored.columns,
        when(is_high, "high").otherwise("low").alias("direction"),
        when(is_high, col("upper_fence")).otherwise(col("lower_fence")).alias("fence"),
    )


def model_error_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias, MAE and RMSE of the deployed linear models by region and month to monitor drift."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    models = spark.read.schema(DEPLOYED_LINEAR_SCHEMA).parquet(
        f"{data_dir}/deployed_linear.parquet"
    )
    regions = spark.read.schema(HOME_REGIONS_SCHEMA).parquet(
        f"{data_dir}/home_regions.parquet"
    )
    residual = col("residual")
    monthly_errors_by_home = (
        score_with_deployed_models(readings, models)
        .rows.groupBy(
            "home_id", trunc(col("ts").cast("date"), "month").alias("month_start")
        )
        .agg(
            count("*").alias("n"),
            F.sum(residual).alias("signed"),
            F.sum(F.abs(residual)).alias("absolute"),
            F.sum(residual * residual).alias("squared"),
        )
    )
    return (
        op.attach_region(monthly_errors_by_home, regions)
        .groupBy("region", "month_start")
        .agg(
            F.sum("n").alias("n_rows"),
            count("*").alias("n_homes"),
            (F.sum("signed") / F.sum("n")).alias("bias"),
            (F.sum("absolute") / F.sum("n")).alias("mae"),
            sqrt(F.sum("squared") / F.sum("n")).alias("rmse"),
        )
    )


def recursive_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each home's next 24 readings recursively, feeding its deployed model's predictions back as history."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    models = spark.read.schema(DEPLOYED_LINEAR_SCHEMA).parquet(
        f"{data_dir}/deployed_linear.parquet"
    )
    return forecast_linear(clean_by_home(readings).rows, models)


def forecast_horizon_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the horizon job: compare each home's hold-out errors 1 to 24 readings ahead with a naive baseline."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    return run_horizon(readings, make_scratch_path(spark, "horizon"))
