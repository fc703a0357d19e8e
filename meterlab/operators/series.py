"""Skew-aware window operations over ordered per-home series.

A window partitioned by home processes each home in one task. `Series` keeps that plan for short
series, where any number of windows share one shuffle, and separates out the long (skewed) series with
more than ``spark.meterlab.maxGroupRows`` rows. Those are range-partitioned into consecutive segments.
Each window runs per segment, and cross-segment state (a running total, the last non-null value, the
preceding rows) comes from a summary whose size depends only on the number of segments. Both paths
produce the same results.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    lag,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from meterlab.runtime import (
    broadcast_if_small,
    run_concurrently,
    ensure_checkpoint_dir,
    get_max_group_rows,
)

SEGMENT_COLUMN = "_segment"
# Range partition boundaries are sampled, so target a segment size well below the row limit.
SEGMENTS_PER_MAX_GROUP = 2

# Builds named window expressions from the window spec of a series.
WindowExpressions = Callable[[WindowSpec], dict[str, Column]]


def first_known(value: Column, order: Sequence[str]) -> Column:
    """Return an aggregate expression for the earliest non-null value."""
    return min_by(value, when(value.isNotNull(), struct(*order)))


def last_known(value: Column, order: Sequence[str]) -> Column:
    """Return an aggregate expression for the latest non-null value."""
    return max_by(value, when(value.isNotNull(), struct(*order)))


@dataclass(frozen=True, eq=False)
class Running:
    """A running aggregate (``sum``, ``max`` or ``last`` non-null) of ``value`` up to the current row.

    ``backward`` accumulates from the end of the series instead; ``exclusive`` excludes the current row.
    """

    function: str
    value: Column
    backward: bool = False
    exclusive: bool = False

    def over(self, partition_keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return the aggregate as a window expression."""
        aggregate = {
            "sum": F.sum,
            "max": F.max,
            "last": functools.partial(last, ignorenulls=True),
        }[self.function]
        window = Window.partitionBy(*partition_keys).orderBy(
            *map(desc if self.backward else asc, order)
        )
        return aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, -1 if self.exclusive else 0)
        )

    def of_segment(self, order: Sequence[str]) -> Column:
        """Return a segment's partial aggregate, to be carried into subsequent segments."""
        if self.function == "last":
            return (first_known if self.backward else last_known)(self.value, order)
        return F.sum(self.value) if self.function == "sum" else F.max(self.value)

    def merge(self, local: Column, carry: Column) -> Column:
        """Merge the segment-local aggregate with the value carried over from other segments."""
        if self.function == "sum":
            return coalesce(carry + local, local, carry)
        return (
            greatest(local, carry) if self.function == "max" else coalesce(local, carry)
        )


@dataclass(frozen=True, eq=False)
class Series:
    """A DataFrame wrapper with one ordered series per key. Create it with `of` and convert it back with `rows`.

    Attributes:
        short: Rows of the series that each fit in one task.
        long: Rows of the skewed series, or None if there are none.
        keys: Columns that identify a series; null is a valid key.
        order: Sort columns, which must be unique within a series.
        long_keys: DataFrame with the key hash (``_digest``) of every long series.
        long_rows: Approximate row count of ``long``, which determines the number of segments.
        stored: Whether ``long`` is cheap to read twice, as every window operation does.
        is_small: Whether the entire dataset is known to fit in one task.
    """

    short: DataFrame
    long: DataFrame | None
    keys: tuple[str, ...]
    order: tuple[str, ...]
    long_keys: DataFrame | None = None
    long_rows: int = 0
    stored: bool = True
    is_small: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = ("home_id",),
        order: Sequence[str] = ("ts", "row_id"),
        among: DataFrame | None = None,
    ) -> Series:
        """Create a `Series`, detecting skewed keys with a pre-aggregated row count.

        ``df`` is read again afterwards, so it should be a scan or a checkpoint. With ``among``, only the
        series whose keys occur in that DataFrame are kept.
        """
        ensure_checkpoint_dir(df.sparkSession)
        max_rows = get_max_group_rows(df.sparkSession)
        key_hash = xxhash64(*keys).alias("_digest")
        counts = df.groupBy(key_hash).count()
        is_long = col("count") > max_rows
        if among is not None:
            counts = counts.join(
                among.dropna(subset=list(keys)).select(key_hash), "_digest", "left_semi"
            )
        total_rows, long_rows = counts.agg(
            F.sum("count"), F.sum(when(is_long, col("count")))
        ).first()

        series = cls(
            df, None, tuple(keys), tuple(order), is_small=(total_rows or 0) <= max_rows
        )
        if long_rows:
            series = replace(
                series,
                long_keys=broadcast_if_small(counts.where(is_long).select("_digest")),
            )
            short, long = series._divide(df)
            # Unless long series make up the whole input, mark them for checkpointing to avoid repeating the filter.
            series = replace(
                series,
                short=short,
                long=long,
                long_rows=long_rows,
                stored=long_rows == total_rows,
            )
        if among is None:
            return series
        # Broadcast a small key set so that other series are filtered out before any shuffle.
        selected_keys = broadcast_if_small(among.select(*keys).distinct())
        return replace(
            series, short=series.short.join(selected_keys, list(keys), "left_semi")
        )

    @classmethod
    def whole(
        cls, df: DataFrame, order: Sequence[str], is_small: bool = False
    ) -> Series:
        """Treat all of ``df`` as a single series. Counts its rows unless it is known to fit in one task."""
        if not is_small:
            ensure_checkpoint_dir(df.sparkSession)
            df = df.checkpoint()
            if (row_count := df.count()) > get_max_group_rows(df.sparkSession):
                return cls(df.limit(0), df, (), tuple(order), long_rows=row_count)
        return cls(df.coalesce(1), None, (), tuple(order), is_small=True)

    @property
    def rows(self) -> DataFrame:
        """All rows as one DataFrame."""
        return (
            self.short
            if self.long is None
            else self.short.unionByName(self.long.drop(SEGMENT_COLUMN))
        )

    @property
    def columns(self) -> list[str]:
        return self.short.columns

    @property
    def sparkSession(self) -> SparkSession:
        return self.short.sparkSession

    # Row-wise transformations mirror the DataFrame API, so row-wise operators accept either type.

    def transform(
        self, func: Callable[[DataFrame], DataFrame], costly: bool = False
    ) -> Series:
        """Apply a row-wise transformation. Set ``costly`` to avoid recomputing it for long series."""
        long = None if self.long is None else func(self.long)
        return replace(
            self, short=func(self.short), long=long, stored=self.stored and not costly
        )

    def where(self, condition: Column) -> Series:
        return self.transform(lambda df: df.where(condition))

    def withColumns(self, columns: dict[str, Column]) -> Series:
        return self.transform(lambda df: df.withColumns(columns))

    def withColumn(self, name: str, column: Column) -> Series:
        return self.withColumns({name: column})

    def drop(self, *columns: str) -> Series:
        return self.transform(lambda df: df.drop(*columns))

    def select(self, *columns: Column | str) -> Series:
        return self.transform(
            lambda df: df.select(*columns, *({SEGMENT_COLUMN} & set(df.columns)))
        )

    def join(self, other: DataFrame, on: str | list[str], how: str = "inner") -> Series:
        """Join a DataFrame that has a few rows per series, without shuffling the long series if possible."""
        long = None
        if self.long is not None:
            other = other.checkpoint()
            long = self.long.join(broadcast_if_small(self._divide(other)[1]), on, how)
        # The hint stops Spark from broadcasting the series side when it underestimates its size.
        return replace(
            self, short=self.short.join(other.hint("shuffle_hash"), on, how), long=long
        )

    def prepend(self, df: DataFrame) -> Series:
        """Add a few rows that sort before all others in their series, filling missing columns with null."""
        if self.long is None:
            return replace(
                self, short=self.short.unionByName(df, allowMissingColumns=True)
            )
        new_short, new_long = self._divide(df.checkpoint())
        short = self.short.unionByName(new_short, allowMissingColumns=True)
        long = self._segments().unionByName(
            new_long.withColumn(SEGMENT_COLUMN, lit(0)), allowMissingColumns=True
        )
        return replace(self, short=short, long=long, stored=True)

    def repeat(self, times: int, name: str) -> Series:
        """Replicate each series ``times`` times, adding the 0-based copy index as a new key column ``name``."""
        copies = self.drop(SEGMENT_COLUMN).withColumn(
            name, explode(sequence(lit(0), lit(times - 1)))
        )
        keys = (*self.keys, name)
        return replace(
            copies,
            keys=keys,
            long_keys=None,
            long_rows=times * self.long_rows,
            is_small=False,
        )

    def reorder(self, *order: str) -> Series:
        """Return the same series with different sort columns."""
        return replace(self.drop(SEGMENT_COLUMN), order=order)

    def checkpoint(self) -> Series:
        """Materialize the rows to avoid recomputation in plans that read them several times."""
        if self.long is None:
            return replace(self, short=self.short.checkpoint())
        short, long = run_concurrently(
            self.sparkSession, self.short.checkpoint, self.long.checkpoint
        )
        return replace(self, short=short, long=long, stored=True)

    # Window operations add or replace one column per named expression.

    def running(self, *extra_keys: str, **aggregates: Running) -> Series:
        """Add forward or backward running aggregates per series, further partitioned by ``extra_keys``."""
        return self._window_pass(
            (*self.keys, *extra_keys), aggregates, 0, lambda window: {}
        )

    def look_back(
        self, max_lag: int, window_fn: WindowExpressions, /, **aggregates: Running
    ) -> Series:
        """Add ``window_fn`` columns that read at most ``max_lag`` preceding rows, and ``aggregates``, in one pass."""
        return self._window_pass(self.keys, aggregates, max_lag, window_fn)

    def totals(
        self,
        summary_fn: Callable[[DataFrame], DataFrame] | None = None,
        /,
        **aggregates: Column,
    ) -> Series:
        """Add whole-series aggregates to every row.

        For aggregates that do not combine map-side, ``summary_fn`` computes the same columns for the
        long series, with at most one row per key.
        """
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        short = self.short.withColumns(
            {name: agg.over(unbounded_window) for name, agg in aggregates.items()}
        )
        if self.long is None:
            return replace(self, short=short)
        df = self.long if self.stored else self.long.checkpoint()
        agg_columns = [agg.alias(name) for name, agg in aggregates.items()]
        summary = (
            summary_fn(df) if summary_fn else df.groupBy(*self.keys).agg(*agg_columns)
        )
        # Wrap the keys in a struct to make the join null-safe.
        join_key = struct(*self.keys)
        summary = broadcast_if_small(
            summary.select(join_key.alias("_key"), *aggregates)
        )
        long = (
            df.drop(*aggregates)
            .join(summary, join_key == col("_key"), "left")
            .drop("_key")
        )
        return replace(self, short=short, long=long, stored=True)

    def _window_pass(
        self,
        keys: Sequence[str],
        aggregates: dict[str, Running],
        max_lag: int,
        window_fn: WindowExpressions,
    ) -> Series:
        def build_columns(*partition_keys: str) -> dict[str, Column]:
            running_columns = {
                name: agg.over(partition_keys, self.order)
                for name, agg in aggregates.items()
            }
            return (
                window_fn(Window.partitionBy(*partition_keys).orderBy(*self.order))
                | running_columns
            )

        short = self.short.withColumns(build_columns(*keys))
        if self.long is None:
            return replace(self, short=short)

        segments = df = self._segments()
        segment_key = struct(*keys, SEGMENT_COLUMN)
        if aggregates:
            partial_aggs = [
                agg.of_segment(self.order).alias(name)
                for name, agg in aggregates.items()
            ]
            carry_columns = {
                f"_carry_{name}": replace(agg, value=col(name), exclusive=True).over(
                    keys, [SEGMENT_COLUMN]
                )
                for name, agg in aggregates.items()
            }
            carry_df = (
                segments.groupBy(*keys, SEGMENT_COLUMN)
                .agg(*partial_aggs)
                .withColumns(carry_columns)
            )
            carry_df = broadcast_if_small(
                carry_df.select(segment_key.alias("_piece"), *carry_columns)
            )
        is_original = col("_borrowed").isNull()
        if max_lag:
            df = segments.unionByName(
                self._overlap(segments, max_lag), allowMissingColumns=True
            )
            aggregates = {
                name: replace(agg, value=when(is_original, agg.value))
                for name, agg in aggregates.items()
            }

        # Hash partitioning or AQE coalescing could put the segments of a series back into one task.
        long = df.repartitionById(self._segment_count, SEGMENT_COLUMN).withColumns(
            build_columns(*keys, SEGMENT_COLUMN)
        )
        if max_lag:
            long = long.where(is_original).drop("_borrowed")
        if aggregates:
            merged = {
                name: agg.merge(col(name), col(f"_carry_{name}"))
                for name, agg in aggregates.items()
            }
            long = (
                long.join(carry_df, segment_key == col("_piece"))
                .withColumns(merged)
                .drop(*carry_df.columns)
            )
        return replace(self, short=short, long=long, stored=False)

    @property
    def _segment_count(self) -> int:
        return math.ceil(
            SEGMENTS_PER_MAX_GROUP
            * self.long_rows
            / get_max_group_rows(self.sparkSession)
        )

    def _divide(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that belong to short series and rows that belong to long series."""
        is_long = xxhash64(*self.keys) == col("_digest")
        return df.join(self.long_keys, is_long, "left_anti"), df.join(
            self.long_keys, is_long, "left_semi"
        )

    def _segments(self) -> DataFrame:
        """Return the long series with segment IDs, checkpointed to keep the boundaries stable across reads."""
        df = self.long if self.stored else self.long.checkpoint()
        if SEGMENT_COLUMN in df.columns:
            return df
        partitioned = df.repartitionByRange(
            self._segment_count, *self.keys, *self.order
        )
        return partitioned.withColumn(SEGMENT_COLUMN, spark_partition_id()).checkpoint()

    def _overlap(self, df: DataFrame, max_lag: int) -> DataFrame:
        """Return copies of the ``max_lag`` rows preceding each segment, even if they span several segments."""
        newest_first = Window.partitionBy(*self.keys, SEGMENT_COLUMN).orderBy(
            *map(desc, self.order)
        )
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        preceding = collect_list(struct(*df.drop(SEGMENT_COLUMN).columns)).over(
            window.rowsBetween(-max_lag, -1)
        )
        return (
            df.withColumn("_age", row_number().over(newest_first))
            .where(col("_age") <= max_lag)
            .select(
                SEGMENT_COLUMN,
                lag(SEGMENT_COLUMN).over(window).alias("_previous"),
                preceding.alias("_before"),
            )
            .where(col("_previous") != col(SEGMENT_COLUMN))
            .select(SEGMENT_COLUMN, inline("_before"), lit(True).alias("_borrowed"))
        )


Rows = DataFrame | Series


def per_home(operator: Callable[..., Series]) -> Callable[..., Rows]:
    """Decorate a `Series` operator to also accept a DataFrame of readings, in which case it returns a DataFrame."""

    @functools.wraps(operator)
    def wrapper(data: Rows, *args, **kwargs) -> Rows:
        if isinstance(data, Series):
            return operator(data, *args, **kwargs)
        return operator(Series.of(data), *args, **kwargs).rows

    return wrapper


@per_home
def order_series(series: Series, name: str = "seq") -> Series:
    """Add a 1-based row number per home."""
    return series.running(**{name: Running("sum", lit(1))})
