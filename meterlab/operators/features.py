"""Feature engineering, chronological splits, scaling and sequence generation.

Offsets are row-based rather than time-based and never cross home boundaries. All operators are independent of
the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    hour,
    inline,
    lit,
    month,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    weekday,
    when,
)

from meterlab.operators.series import Rows, Running, Series, order_series, per_home
from meterlab.schemas import UNKNOWN

LAGS = (1, 2, 3, 24)
ROLLING_SIZES = (3, 7)
DIFF_PERIODS = (1, 7)
HISTORY = max(LAGS)
TRAIN_FRACTION = 0.8
N_FOLDS = 3

# Linear model features, in coefficient order.
LINEAR_FEATURES = (
    *(f"lag_{lag}" for lag in LAGS),
    *(
        f"rolling_{statistic}_{size}"
        for statistic in ("mean", "std")
        for size in ROLLING_SIZES
    ),
    "humidity",
    "temperature",
    "humidity_temp",
    "is_weekday",
    "hour",
    "day_of_week",
    "month",
)

# Casting a timestamp difference to this type gives the exact wall-clock interval in seconds.
SECONDS_TYPE = "decimal(18, 6)"


@per_home
def history_features(
    series: Series,
    lags: Sequence[int] = (),
    sizes: Sequence[int] = (),
    periods: Sequence[int] = (),
    causal: bool = False,
    position: str | None = None,
) -> Series:
    """Add `lag_features`, `rolling_features` and `diff_features` in a single window pass.

    If ``position`` is given, the same pass adds a 1-based row number per home under that column name.
    """

    def build_window_columns(home_window: WindowSpec) -> dict[str, Column]:
        def lag_energy(offset: int) -> Column:
            return F.lag("energy", offset).over(home_window)

        columns = {f"lag_{lag}": lag_energy(lag) for lag in lags}
        columns |= {
            f"rolling_mean_{n}": avg("energy").over(home_window.rowsBetween(-n, -1))
            for n in sizes
        }
        columns |= {
            f"rolling_std_{n}": stddev_samp("energy").over(
                home_window.rowsBetween(-n, -1)
            )
            for n in sizes
        }
        if causal:
            return columns | {
                f"past_diff_{period}": lag_energy(1) - lag_energy(period + 1)
                for period in periods
            }
        return columns | {
            f"diff_{period}": col("energy") - lag_energy(period) for period in periods
        }

    numbering = {position: Running("sum", lit(1))} if position else {}
    return series.look_back(
        max([*lags, *sizes, *(p + 1 for p in periods)]),
        build_window_columns,
        **numbering,
    )


def lag_features(data: Rows, lags: Sequence[int] = LAGS) -> Rows:
    """Add ``lag_k``, the energy k rows earlier."""
    return history_features(data, lags=lags)


def rolling_features(data: Rows, sizes: Sequence[int] = ROLLING_SIZES) -> Rows:
    """Add ``rolling_mean_w`` and ``rolling_std_w`` (sample standard deviation) of energy over the previous w rows."""
    return history_features(data, sizes=sizes)


def diff_features(
    data: Rows, periods: Sequence[int] = DIFF_PERIODS, causal: bool = False
) -> Rows:
    """Add ``diff_k``, the current energy minus the energy k rows earlier.

    These features leak the target, so a model that uses them can explain a reading but cannot forecast it.
    With ``causal``, add ``past_diff_k`` instead: the same difference lagged by one row.
    """
    return history_features(data, periods=periods, causal=causal)


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Return the calendar feature expressions for a timestamp. Weeks start on Monday (day 0)."""
    return {
        "is_weekday": (weekday(ts) < 5).cast("int"),
        "hour": hour(ts),
        "day_of_week": weekday(ts),
        "month": month(ts),
    }


def calendar_features(data: Rows) -> Rows:
    """Add ``is_weekday``, ``hour``, ``day_of_week`` and ``month`` from ``ts``."""
    return data.withColumns(calendar_parts(col("ts")))


def interactions(data: Rows, pairs: dict[str, tuple[str, str]]) -> Rows:
    """Add the product of each named column pair as an interaction feature."""
    return data.withColumns(
        {name: col(left) * col(right) for name, (left, right) in pairs.items()}
    )


def linear_features(
    data: Rows,
    periods: Sequence[int] = (),
    causal: bool = False,
    position: str | None = None,
) -> Rows:
    """Add all `LINEAR_FEATURES`, plus difference features for ``periods``; see `history_features`."""
    history = history_features(data, LAGS, ROLLING_SIZES, periods, causal, position)
    return calendar_features(
        interactions(history, {"humidity_temp": ("humidity", "temperature")})
    )


def attach_region(data: Rows, regions: DataFrame, default: str = UNKNOWN) -> Rows:
    """Add each home's ``region`` from the lookup table, falling back to ``default``.

    The lookup table grows with the number of homes, so it has no broadcast hint. Pass a `Series`, or rows
    already aggregated per home, to avoid join skew from very large homes.
    """
    joined = data.join(regions.select("home_id", "region"), "home_id", "left")
    return joined.withColumn("region", coalesce("region", lit(default)))


def observed_categories(
    df: DataFrame, column: str, max_categories: int = 1_000
) -> list[str]:
    """Return the distinct non-null values of a categorical column, sorted by code point.

    Each value becomes a feature, so cardinality above ``max_categories`` is likely a mistake and raises ValueError.
    """
    rows = (
        df.select(column).dropna().distinct().orderBy(column).take(max_categories + 1)
    )
    if len(rows) > max_categories:
        raise ValueError(
            f"{column} has more than {max_categories} values; raise the limit to give each an indicator."
        )
    return [row[0] for row in rows]


def one_hot(
    data: Rows,
    column: str,
    categories: Sequence[str] | None = None,
    packed_as: str | None = None,
) -> Rows:
    """Add a 0/1 indicator ``<column>_<value>`` per category. Categories default to `observed_categories`.

    With ``packed_as``, store the indicators in a single array column of that name. This also avoids
    column name collisions between categories that differ only in case.
    """
    if categories is None:
        categories = observed_categories(
            data.rows if isinstance(data, Series) else data, column
        )
    flags = {
        f"{column}_{value}": col(column).eqNullSafe(value).cast("int")
        for value in categories
    }
    return data.withColumns(
        {packed_as: array(*flags.values()).cast("array<int>")} if packed_as else flags
    )


def feature_matrix(data: Rows, features: Sequence[str], target: str = "energy") -> Rows:
    """Add the feature vector ``x`` (an array of doubles, with nulls filled with 0) and the target ``y``."""
    values = [
        coalesce(col(f"`{feature}`").cast("double"), lit(0.0)) for feature in features
    ]
    return data.withColumns({"x": array(*values), "y": col(target).cast("double")})


@per_home
def number_samples(series: Series) -> Series:
    """Add a 0-based row index (``sample_no``) and a row count (``n_samples``) per home."""
    numbered = order_series(series.totals(n_samples=count("*")), "sample_no")
    return numbered.withColumn("sample_no", col("sample_no") - 1)


def chrono_split(data: Rows, train: float = TRAIN_FRACTION) -> Rows:
    """Add ``split``: "train" for each home's first ``n_train`` = floor(``train`` * n) rows, "test" for the rest.

    Applies `number_samples` first if ``sample_no`` is missing.
    """
    numbered = data if "sample_no" in data.columns else number_samples(data)
    ratio = Fraction(train).limit_denominator(10_000)
    with_n_train = numbered.withColumn(
        "n_train", floor(col("n_samples") * ratio.numerator / ratio.denominator)
    )
    return with_n_train.withColumn(
        "split", when(col("sample_no") < col("n_train"), "train").otherwise("test")
    )


def assign_folds(data: Rows, k: int = N_FOLDS) -> Rows:
    """Add ``fold``, splitting each home's training rows into ``k`` contiguous folds numbered from 1.

    The first n mod ``k`` folds get one extra row. Rows that `chrono_split` did not mark for training
    get null. If the data has not been split, all rows are treated as training rows.
    """
    split = data if "n_train" in data.columns else chrono_split(data, train=1)
    index = col("sample_no")
    size = floor(col("n_train") / k)
    remainder = col("n_train") % k
    fold = when(index < remainder * (size + 1), index / (size + 1)).otherwise(
        (index - remainder) / size
    )
    return split.withColumn("fold", when(col("split") == "train", fold.cast("int") + 1))


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fit min-max scalers, returning the minimum, maximum and row count for each home and column."""
    ranges = [
        struct(
            lit(column).alias("feature"),
            count("*").alias("n_rows"),
            F.min(column).cast("double").alias("data_min"),
            F.max(column).cast("double").alias("data_max"),
        )
        for column in columns
    ]
    return (
        df.groupBy("home_id")
        .agg(array(*ranges).alias("ranges"))
        .select("home_id", inline("ranges"))
    )


def apply_minmax(
    data: Rows, scalers: DataFrame, columns: Sequence[str] | None = None
) -> Rows:
    """Scale ``columns`` (by default, all with scalers) so that each home's fitted range maps to [0, 1].

    A constant column becomes 0. Homes without a scaler are dropped.
    """
    stats, scaled = {}, {}
    for column in (
        observed_categories(scalers, "feature") if columns is None else columns
    ):
        matches_feature = col("feature") == column
        min_col = f"_min_{column}"
        span_col = f"_span_{column}"
        stats[min_col] = F.max(when(matches_feature, col("data_min")))
        stats[span_col] = F.max(
            when(matches_feature, col("data_max") - col("data_min"))
        )
        scaled[column] = (col(column) - col(min_col)) / when(
            col(span_col) == 0, 1.0
        ).otherwise(col(span_col))
    home_stats = scalers.groupBy("home_id").agg(
        *(expr.alias(name) for name, expr in stats.items())
    )
    return data.join(home_stats, "home_id").withColumns(scaled).drop(*stats)


@per_home
def sequences(series: Series, columns: Sequence[str], length: int = HISTORY) -> Series:
    """Build sliding-window samples, where ``x`` holds ``columns`` from the previous ``length`` rows, oldest first.

    The target ``y`` is the current row's value of the first column. Rows with an incomplete window are dropped.
    """

    def build_window_columns(home_window: WindowSpec) -> dict[str, Column]:
        return {
            "x": collect_list(array(*columns)).over(
                home_window.rowsBetween(-length, -1)
            ),
            "_is_complete": F.lag(lit(True), length, False).over(home_window),
        }

    complete = series.look_back(length, build_window_columns).where(col("_is_complete"))
    return complete.drop("_is_complete").withColumn("y", col(columns[0]))


def latest_history(
    df: DataFrame, columns: Sequence[str], length: int = HISTORY
) -> DataFrame:
    """Return the initial forecast input for each home with at least ``length`` rows.

    ``history`` holds ``columns`` from the last ``length`` rows, oldest first. ``last_row_id`` and ``last_ts``
    identify the latest row, and ``interval_seconds`` is the mean interval between those rows, rounded down.
    Spark applies the per-home row limit before the shuffle.
    """
    newest_first = Window.partitionBy("home_id").orderBy(desc("ts"), desc("row_id"))
    recent = (
        df.withColumn("age", row_number().over(newest_first))
        .where(col("age") <= length)
        .groupBy("home_id")
        .agg(
            sort_array(
                collect_list(struct("ts", "row_id", array(*columns).alias("measures")))
            ).alias("rows")
        )
    )
    oldest = col("rows")[0]
    newest = col("rows")[length - 1]
    return recent.where(F.size("rows") == length).select(
        "home_id",
        newest["row_id"].alias("last_row_id"),
        newest["ts"].alias("last_ts"),
        floor((newest["ts"] - oldest["ts"]).cast(SECONDS_TYPE) / (length - 1))
        .cast("long")
        .alias("interval_seconds"),
        col("rows.measures").alias("history"),
    )
