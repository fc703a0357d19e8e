"""Aggregations of readings and predictions: daily rollups, row counts, regression metrics and chart data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    var_pop,
    when,
)

from meterlab.operators.series import Rows, Running, Series, order_series, per_home
from meterlab.schemas import ROW_KEYS

DAILY_MEASURES = ("daily_consumption", "temperature", "humidity")
METRICS = ("mae", "rmse", "r2")
# A variance or mean squared error below this is floating-point error and is treated as zero.
ZERO_TOLERANCE = 1e-12
# Round to this many decimals before ranking, so that floating-point error does not break ties.
RANKING_DECIMALS = 9


def daily_consumption(readings: DataFrame) -> DataFrame:
    """Compute consumption (max minus min meter reading) and mean temperature and humidity per home and day.

    Consumption between the last reading of one day and the first of the next is not counted.
    """
    return readings.groupBy("home_id", col("ts").cast("date").alias("day")).agg(
        count("*").alias("n_readings"),
        (F.max("reading") - F.min("reading")).alias("daily_consumption"),
        avg("temperature").alias("temperature"),
        avg("humidity").alias("humidity"),
    )


def downsample_dense(
    daily: DataFrame, threshold: int = 400, days: int = 10
) -> DataFrame:
    """Downsample homes with more than ``threshold`` daily rows by averaging over bins of ``days`` days.

    Bins start at the home's first day and are labelled by their start date; empty bins have null
    measures. ``span_days`` is 1 for all other homes. A home has at most one row per day, so
    plain windows are safe here without skew handling.
    """
    window = Window.partitionBy("home_id")
    span = col("span_days")
    offset = col("offset")
    is_dense = count("*").over(window) > threshold
    bins = (
        daily.withColumns(
            {
                "span_days": when(is_dense, days).otherwise(1),
                "first_day": F.min("day").over(window),
            }
        )
        .withColumn("day", date_sub("day", datediff("day", "first_day") % span))
        .groupBy("home_id", "day", "span_days")
        .agg(*(avg(measure).alias(measure) for measure in DAILY_MEASURES))
    )
    gap_days = datediff(lead("day").over(window.orderBy("day")), "day") - 1
    return (
        bins.withColumn("reach", coalesce(when(span > 1, gap_days), lit(0)))
        .withColumn("offset", explode(sequence(lit(0), "reach", span)))
        .select(
            "home_id",
            date_add("day", offset).alias("day"),
            "span_days",
            *(
                when(offset == 0, col(measure)).alias(measure)
                for measure in DAILY_MEASURES
            ),
        )
    )


def home_counts(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """Count the rows for each home."""
    return df.groupBy("home_id").agg(count("*").alias(name))


def quality_counts(df: DataFrame, stages: dict[str, Column]) -> DataFrame:
    """Compute ``n_rows`` and ``n_homes`` for each stage in a single pass. Empty stages have zero counts.

    ``stages`` maps each stage name to an aggregate that counts how many of a home's rows reach that stage.
    """
    counts_by_home = df.groupBy("home_id").agg(
        *(row_count.alias(stage) for stage, row_count in stages.items())
    )
    totals = [
        struct(
            lit(stage).alias("stage"),
            coalesce(F.sum(stage), lit(0)).alias("n_rows"),
            count(when(col(stage) > 0, col("home_id"))).alias("n_homes"),
        )
        for stage in stages
    ]
    return counts_by_home.agg(array(*totals).alias("totals")).select(inline("totals"))


def r_squared(mse: Column, variance: Column) -> Column:
    """Compute R-squared as 1 - MSE / variance. A constant target scores 1 if predicted exactly, otherwise 0."""
    return when(
        variance < ZERO_TOLERANCE, (mse < ZERO_TOLERANCE).cast("double")
    ).otherwise(1 - mse / variance)


def regression_metrics(
    predictions: DataFrame, by: Sequence[str] = ("home_id",), **extra: Column
) -> DataFrame:
    """Aggregate ``actual`` and ``predicted`` into ``n_test``, ``mae``, ``rmse``, ``r2`` and ``extra`` per group."""
    error = col("actual") - col("predicted")
    mse = avg(error * error)
    return predictions.groupBy(*by).agg(
        count("*").alias("n_test"),
        # Cap MAE at RMSE: when all absolute errors are equal, rounding could otherwise make MAE larger.
        least(avg(F.abs(error)), sqrt(mse)).alias("mae"),
        sqrt(mse).alias("rmse"),
        r_squared(mse, var_pop("actual")).alias("r2"),
        *(aggregate.alias(name) for name, aggregate in extra.items()),
    )


@per_home
def actual_vs_predicted(predictions: Series) -> Series:
    """Add ``sample_no``, a 0-based chronological index of each home's predictions."""
    return order_series(predictions, "sample_no").withColumn(
        "sample_no", col("sample_no") - 1
    )


def residuals(predictions: Rows) -> Rows:
    """Add ``residual``, actual minus predicted."""
    return predictions.withColumn("residual", col("actual") - col("predicted"))


@per_home
def cumulative_comparison(predictions: Series) -> Series:
    """Add each home's running totals, ``cum_actual`` and ``cum_predicted``."""
    return predictions.running(
        **{f"cum_{name}": Running("sum", col(name)) for name in ("actual", "predicted")}
    )


@per_home
def prediction_report(predictions: Series) -> Series:
    """Return predictions with their sample index, residuals and running totals."""
    report = residuals(
        cumulative_comparison(
            actual_vs_predicted(predictions.select(*ROW_KEYS, "actual", "predicted"))
        )
    )
    return report.select(
        *ROW_KEYS,
        "sample_no",
        "actual",
        "predicted",
        "residual",
        "cum_actual",
        "cum_predicted",
    )
