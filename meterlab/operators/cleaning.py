"""Cleaning operators: filter homes and rows, fill nulls, and convert cumulative readings to cleaned consumption."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    lit,
    month,
    struct,
    try_divide,
    when,
)

from meterlab.operators.series import (
    Rows,
    Running,
    Series,
    first_known,
    last_known,
    order_series,
    per_home,
)

# Meter statuses that indicate unreliable readings.
FAULTY_STATUSES = ("Error", "Disconnected", "Power Failure")
# A meter is considered stuck after this many consecutive readings with zero consumption.
MIN_ZERO_RUN = 10

Homes = DataFrame | Sequence[str] | str | None


def filter_homes(df: DataFrame, homes: Homes) -> DataFrame:
    """Filter to one home, a list of homes, or the homes in a DataFrame with a ``home_id`` column.

    Keys are compared by exact string equality, so a null key never matches. ``None`` keeps every row.
    """
    if homes is None:
        return df
    if isinstance(homes, DataFrame):
        return df.join(homes.select("home_id").distinct(), "home_id", "left_semi")
    return df.where(
        col("home_id").isin([homes] if isinstance(homes, str) else list(homes))
    )


def missing_homes(requested: DataFrame, df: DataFrame) -> DataFrame:
    """Return the distinct, non-null home IDs in ``requested`` that do not occur in ``df``."""
    requested_ids = requested.select("home_id").dropna().distinct()
    return requested_ids.join(df.select("home_id").distinct(), "home_id", "left_anti")


def is_faulty(statuses: Sequence[str] = FAULTY_STATUSES) -> Column:
    """Check whether ``status`` is exactly one of ``statuses``; a null status is not faulty."""
    return col("status").isin(*statuses).eqNullSafe(True)


def drop_faulty(data: Rows, statuses: Sequence[str] = FAULTY_STATUSES) -> Rows:
    """Drop rows whose status is exactly one of ``statuses``. This is a no-op if there is no status column."""
    return data.where(~is_faulty(statuses)) if "status" in data.columns else data


def filter_months(df: DataFrame, last: int = 10) -> DataFrame:
    """Keep the days from January through month ``last`` of every year."""
    return df.where(month("day") <= last)


def filter_consumption(data: Rows, column: str, allow_zero: bool) -> Rows:
    """Keep rows with positive consumption, and those with zero consumption if ``allow_zero``."""
    return data.where(col(column) >= 0 if allow_zero else col(column) > 0)


def drop_incomplete(data: Rows, columns: Sequence[str]) -> Rows:
    """Drop rows with a missing value in any of ``columns``."""
    return data.transform(lambda df: df.dropna(subset=list(columns)))


@per_home
def require_min_rows(series: Series, n: int) -> Series:
    """Drop the homes with fewer than ``n`` rows."""
    return series.totals(_size=count("*")).where(col("_size") >= n).drop("_size")


def fill_constants(data: Rows, values: dict[str, float | str]) -> Rows:
    """Fill nulls with the per-column constants in ``values``."""
    return data.transform(lambda df: df.fillna(values))


@per_home
def fill_within_home(
    series: Series, columns: Sequence[str], backward: bool = True
) -> Series:
    """Forward-fill nulls within each home, then backward-fill leading nulls if ``backward``."""
    forward_fills = {column: Running("last", col(column)) for column in columns}
    if not backward:
        return series.running(**forward_fills)
    first_values = {
        f"_first_{column}": first_known(col(column), series.order) for column in columns
    }
    filled = series.totals(**first_values).running(**forward_fills)
    return filled.withColumns(
        {column: coalesce(column, f"_first_{column}") for column in columns}
    ).drop(*first_values)


@per_home
def fill_across_homes(
    series: Series, columns: Sequence[str], backward: bool = True, by: str = "home_id"
) -> Series:
    """Fill nulls as if the whole table were one series, sorted by ``by`` (nulls last) and then by time.

    A home's leading nulls take the last non-null value of the preceding homes. To avoid a global
    sort, only a one-row summary per home is sorted, and each home gets a seed row to fill from.
    ``by`` may be more granular than the series key, such as the raw key when null keys are given a label.
    """
    group_keys = tuple(dict.fromkeys([*series.keys, by]))
    boundary_aggs = []
    running_fills = {}
    seed_columns = []
    for column in columns:
        last = f"_last_{column}"
        first = f"_first_{column}"
        boundary_aggs.append(last_known(col(column), series.order).alias(last))
        running_fills[last] = Running("last", col(last), exclusive=True)
        if backward:
            boundary_aggs.append(first_known(col(column), series.order).alias(first))
            running_fills[first] = Running("last", col(first), backward=True)
        seed_columns.append(
            (coalesce(last, first) if backward else col(last)).alias(column)
        )
    summary = (
        series.rows.groupBy(*group_keys)
        .agg(*boundary_aggs)
        .withColumn("_keyless", col(by).isNull())
    )
    filled_summary = Series.whole(summary, ["_keyless", by], series.is_small).running(
        **running_fills
    )
    seeds = filled_summary.rows.select(
        *group_keys, *seed_columns, lit(True).alias("_is_seed")
    )

    # Seed rows have no timestamp, so they sort first. Partitioning by the series key lets later windows reuse the shuffle.
    seeded = series.prepend(seeds)
    seeded = replace(seeded, short=seeded.short.repartition(*series.keys))
    forward_fills = {column: Running("last", col(column)) for column in columns}
    return (
        seeded.running(*group_keys[len(series.keys) :], **forward_fills)
        .where(col("_is_seed").isNull())
        .drop("_is_seed")
    )


@per_home
def interpolate(series: Series, columns: str | Sequence[str]) -> Series:
    """Linearly interpolate nulls within each home, by row position.

    Leading and trailing nulls take the nearest non-null value. A home with only nulls is filled with 0.
    """
    anchors, filled_columns = {}, {}
    for column in [columns] if isinstance(columns, str) else columns:
        known_point = when(
            col(column).isNotNull(), struct("_at", col(column).alias("value"))
        )
        anchors[f"_before_{column}"] = Running("last", known_point)
        anchors[f"_after_{column}"] = Running("last", known_point, backward=True)
        before = col(f"_before_{column}")
        after = col(f"_after_{column}")
        fraction = try_divide(col("_at") - before["_at"], after["_at"] - before["_at"])
        interpolated = before["value"] + (after["value"] - before["value"]) * fraction
        filled_columns[column] = coalesce(
            column, interpolated, before["value"], after["value"], lit(0.0)
        )
    return (
        order_series(series, "_at")
        .running(**anchors)
        .withColumns(filled_columns)
        .drop("_at", *anchors)
    )


@per_home
def meter_delta(
    series: Series, column: str = "reading", name: str = "energy"
) -> Series:
    """Add the difference from the home's previous reading: 0 if either value is null, negative if it decreased."""
    return series.look_back(
        1,
        lambda window: {
            name: coalesce(col(column) - lag(column).over(window), lit(0.0))
        },
    )


@per_home
def mask_zero_runs(
    series: Series,
    min_len: int = MIN_ZERO_RUN,
    scope: str = "leading",
    column: str = "energy",
) -> Series:
    """Replace runs of at least ``min_len`` zeros with nulls: only a home's ``leading`` run, or ``all`` runs."""
    if scope not in ("leading", "all"):
        raise ValueError(f"scope must be 'leading' or 'all', not {scope!r}.")
    position = col("_at")
    nonzero_position = when(~col(column).eqNullSafe(0.0), position)
    numbered = order_series(series.totals(_size=count("*")), "_at")
    if scope == "leading":
        with_bounds = numbered.totals(_end=F.min(nonzero_position)).withColumn(
            "_start", lit(0)
        )
    else:
        with_bounds = numbered.running(
            _start=Running("last", nonzero_position),
            _end=Running("last", nonzero_position, backward=True),
        )
    start = coalesce("_start", lit(0))
    end = coalesce("_end", col("_size") + 1)
    masked = when((position >= end) | (end - start <= min_len), col(column))
    return with_bounds.withColumn(column, masked).drop("_size", "_at", "_start", "_end")


@per_home
def smooth(series: Series, column: str = "energy", size: int = 3) -> Series:
    """Replace ``column`` with its rolling mean over the current row and up to ``size`` - 1 preceding rows."""
    return series.look_back(
        size, lambda window: {column: avg(column).over(window.rowsBetween(1 - size, 0))}
    )
