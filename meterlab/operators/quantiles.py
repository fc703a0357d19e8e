"""Exact quantiles and IQR outlier fences for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    inline,
    isnan,
    lit,
    log1p,
    nanvl,
    percentile,
    percentile_approx,
    signum,
    struct,
    when,
)

from meterlab.operators.series import Rows, Series
from meterlab.runtime import broadcast_if_small, get_max_group_rows

QUARTILES = {"q1": 0.25, "q3": 0.75}
IQR_MULTIPLIER = 3.0
SKETCH_ACCURACY = 10_000
BINS_PER_PASS = 4096


def select_quantiles(
    df: DataFrame, column: str, quantiles: dict[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles for large groups, omitting groups with no values.

    Spark's ``percentile`` collects a group's distinct values in one task. This instead refines a histogram
    around each target rank, so only counts are shuffled. Two scans are usually enough, and each
    additional scan reduces the candidates by a factor of up to `BINS_PER_PASS`.
    """
    value = col("_value")
    low = col("_low")
    high = col("_high")
    fraction = col("_fraction")
    # The initial histogram is log-scaled, so fewer than 100,000 bins cover the full range of doubles.
    initial_bin = floor(signum(value) * log1p(F.abs(value)) * 64)
    values = df.select(*by, col(column).cast("double").alias("_value")).where(
        value.isNotNull() & ~isnan(value)
    )
    values = values.withColumn("_first_cell", initial_bin)
    join_keys = [*by, "_first_cell"]
    rank_keys = [*join_keys, "_name", "_side", "_fraction", "_rank"]

    # A quantile lies between two ranks. Refine the bin containing each rank until it has one distinct value.
    ranks = [
        struct(
            lit(name).alias("_name"),
            lit(side).alias("_side"),
            (probability * (col("_total") - 1) % 1).alias("_fraction"),
            round_fn(probability * (col("_total") - 1)).alias("_rank"),
        )
        for name, probability in quantiles.items()
        for side, round_fn in enumerate([floor, ceil])
    ]
    bins = _build_histogram(values, by, col("_first_cell"))
    bins = bins.select("*", col("_cell").alias("_first_cell"), inline(array(*ranks)))
    while True:
        rank = col("_rank") - col("_below")
        matching_bins = bins.where((rank >= 0) & (rank < col("_count"))).withColumn(
            "_rank", rank
        )
        intervals = broadcast_if_small(
            matching_bins.select(*rank_keys, "_count", "_low", "_high")
        )
        if intervals.where(low < high).isEmpty():
            break
        join_condition = [
            col(name).eqNullSafe(col(f"_of_{name}")) for name in join_keys
        ]
        renamed = intervals.withColumnsRenamed(
            {name: f"_of_{name}" for name in join_keys}
        )
        is_small_bin = (col("_count") <= get_max_group_rows(df.sparkSession)) | (
            low == high
        )
        bin_id = when(is_small_bin, value).otherwise(
            floor((value - low) / (high - low) * BINS_PER_PASS)
        )
        bins = _build_histogram(
            values.join(renamed, join_condition).where(value.between(low, high)),
            rank_keys,
            bin_id,
        )

    bounds = intervals.groupBy(*by, "_name", "_fraction").agg(
        F.min(low).alias("_low"), F.max(high).alias("_high")
    )
    interpolated = when(low == high, low).otherwise(
        (1 - fraction) * low + fraction * high
    )
    result = bounds.groupBy(*by).agg(
        *(F.max(when(col("_name") == q, interpolated)).alias(q) for q in quantiles)
    )
    return result.dropna(subset=list(quantiles))


def _build_histogram(
    values: DataFrame, group_keys: Sequence[str], bin_id: Column
) -> DataFrame:
    bins = values.groupBy(*group_keys, bin_id.alias("_cell")).agg(
        count("*").alias("_count"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    group_window = Window.partitionBy(*group_keys)
    count_below = F.sum("_count").over(group_window.orderBy("_cell")) - col("_count")
    return bins.withColumns(
        {"_below": count_below, "_total": F.sum("_count").over(group_window)}
    )


def exact_quantiles(
    data: Rows, column: str, quantiles: dict[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact quantiles for any number of groups of any size, returning one row per group that has values."""

    def aggregate_small_groups(df: DataFrame) -> DataFrame:
        packed = df.groupBy(*by).agg(_percentile(column, quantiles).alias("_quantiles"))
        return _unpack_quantiles(packed.where(col("_quantiles").isNotNull()), quantiles)

    is_series = isinstance(data, Series)
    rows = data.rows if is_series else data
    if is_series and data.is_small:
        return aggregate_small_groups(rows)
    if not by:
        return select_quantiles(rows, column, quantiles)
    groups = (
        data if is_series and data.keys == tuple(by) else Series.of(rows, by, [column])
    )
    if groups.long is None:
        return aggregate_small_groups(groups.short)
    large_groups = groups.long.select(*by, column).checkpoint()
    return aggregate_small_groups(groups.short).unionByName(
        select_quantiles(large_groups, column, quantiles, by)
    )


def approx_quantiles(
    df: DataFrame,
    column: str,
    quantiles: dict[str, float],
    by: Sequence[str] = (),
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute approximate quantiles (rank error 1/``accuracy``) and the exact count ``n_values`` in one scan."""
    sketch = percentile_approx(column, list(quantiles.values()), accuracy)
    packed = df.groupBy(*by).agg(
        count(column).alias("n_values"), sketch.alias("_quantiles")
    )
    return _unpack_quantiles(packed.where(col("n_values") > 0), quantiles)


def with_quantiles(series: Series, column: str, quantiles: dict[str, float]) -> Series:
    """Add exact per-series quantiles to every row. They are null for a series with no values."""

    def aggregate_large_groups(df: DataFrame) -> DataFrame:
        result = select_quantiles(df, column, quantiles, series.keys)
        return result.select(*series.keys, array(*quantiles).alias("_quantiles"))

    return _unpack_quantiles(
        series.totals(
            aggregate_large_groups, _quantiles=_percentile(column, quantiles)
        ),
        quantiles,
    )


def with_fences(data: Rows, k: float = IQR_MULTIPLIER) -> Rows:
    """Add ``lower_fence`` and ``upper_fence``, ``k`` interquartile ranges below ``q1`` and above ``q3``."""
    q1, q3 = col("q1"), col("q3")
    return data.withColumns(
        {"lower_fence": q1 - k * (q3 - q1), "upper_fence": q3 + k * (q3 - q1)}
    )


def clamp_to_fences(column: str) -> Column:
    """Clamp ``column`` to the fences. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = col(column)
    lower = col("lower_fence")
    upper = col("upper_fence")
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def iqr_fences(
    data: Rows,
    column: str,
    k: float = IQR_MULTIPLIER,
    by: Sequence[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Compute the quartiles and IQR fences of ``column``, globally or grouped by ``by``."""
    if exact:
        return with_fences(exact_quantiles(data, column, QUARTILES, by), k)
    rows = data.rows if isinstance(data, Series) else data
    return with_fences(
        approx_quantiles(rows, column, QUARTILES, by).drop("n_values"), k
    )


def clip_outliers(
    data: Rows, column: str, k: float = IQR_MULTIPLIER, by: Sequence[str] = ()
) -> Rows:
    """Clamp ``column`` to its exact IQR fences, globally or grouped by ``by``. No rows are dropped.

    Global fences require multiple scans of ``data``, so checkpoint it first if it is expensive to compute.
    """
    if not by:
        fences = iqr_fences(data, column, k).first()
        if fences is None:
            return data
        fenced = data.withColumns(
            {
                "lower_fence": lit(fences.lower_fence),
                "upper_fence": lit(fences.upper_fence),
            }
        )
    elif isinstance(data, Series):
        if tuple(by) != data.keys:
            raise ValueError(
                f"A series keyed by {data.keys} cannot be clamped by {tuple(by)}."
            )
        fenced = with_fences(with_quantiles(data, column, QUARTILES), k).drop(
            *QUARTILES
        )
    else:
        return clip_outliers(Series.of(data, by, [column]), column, k, by).rows
    return fenced.withColumn(column, clamp_to_fences(column)).drop(
        "lower_fence", "upper_fence"
    )


def _percentile(column: str, quantiles: dict[str, float]) -> Column:
    return percentile(nanvl(column, lit(None)), list(quantiles.values()))


def _unpack_quantiles(data: Rows, quantiles: dict[str, float]) -> Rows:
    quantile_columns = {
        name: col("_quantiles")[index] for index, name in enumerate(quantiles)
    }
    return data.withColumns(quantile_columns).drop("_quantiles")
