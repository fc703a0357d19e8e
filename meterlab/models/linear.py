"""Least squares per group, as a two-stage aggregation.

Each partition reduces its rows of a group to a count, a mean and the triangular factor of the
centred rows. The factors merge exactly (tall-skinny QR; Demmel, Grigori, Hoemmen and Langou, 2012),
so only a few kilobytes per group and partition are shuffled. Gram matrices are also mergeable, but
they square the condition number, and these features are linearly dependent by construction.
Most groups are small, so the groups in an Arrow batch are factored together as a stack of matrices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    floor,
    get,
    greatest,
    lit,
    posexplode_outer,
    sequence,
    sqrt,
    struct,
    timestamp_add,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructField, StructType

from meterlab.models.groups import Batches, matrix, find_group_starts
from meterlab.operators.features import (
    HISTORY,
    LAGS,
    LINEAR_FEATURES,
    ROLLING_SIZES,
    calendar_parts,
    feature_matrix,
    latest_history,
)
from meterlab.operators.series import Rows, Series
from meterlab.runtime import get_max_group_rows, get_task_count
from meterlab.schemas import WEATHER_COLUMNS

# Singular values at or below this fraction of the largest are treated as zero.
SINGULAR_CUTOFF = 1e-6
HOME_KEYS = ("home_id",)
# Maximum number of groups factored at once; each takes a few kilobytes.
GROUPS_PER_STEP = 1024


class _Summaries(NamedTuple):
    """A batch of least-squares summaries. Single-row summaries have factors with zero rows."""

    count: np.ndarray
    mean: np.ndarray
    factor: np.ndarray


def summarize_least_squares(
    df: DataFrame,
    features: Sequence[str] = LINEAR_FEATURES,
    by: Sequence[str] = HOME_KEYS,
    target: str = "energy",
) -> DataFrame:
    """Compute mergeable least-squares summaries, one row per group and partition, without a shuffle.

    A summary may be rekeyed or reused in several fits before `solve_least_squares`, so overlapping fits need
    only one pass over the rows.
    """

    def read_summaries(batch: pa.RecordBatch) -> _Summaries:
        points = np.column_stack([matrix(batch["x"]), batch["y"].to_numpy()])
        return _Summaries(
            np.ones(len(points), np.int64),
            points,
            np.empty((len(points), 0, points.shape[1])),
        )

    def to_columns(totals: _Summaries) -> list[pa.Array]:
        return [
            pa.array(totals.count),
            _to_list_array(totals.mean),
            _to_list_array(totals.factor),
        ]

    points = (
        feature_matrix(df, features, target)
        .where(col("y").isNotNull())
        .select(*by, "x", "y")
    )
    return _reduce_groups(
        points,
        by,
        read_summaries,
        to_columns,
        "count BIGINT, mean ARRAY<DOUBLE>, factor ARRAY<DOUBLE>",
    )


def solve_least_squares(
    summaries: DataFrame,
    features: Sequence[str] = LINEAR_FEATURES,
    by: Sequence[str] = HOME_KEYS,
) -> DataFrame:
    """Merge the summaries and solve for one model per group.

    Each model has ``n_train``, ``features``, ``coefficients``, ``intercept`` and ``overflowed``.
    """
    feature_names = list(features)

    def read_summaries(batch: pa.RecordBatch) -> _Summaries:
        factors = matrix(batch["factor"]).reshape(
            len(batch), -1, len(feature_names) + 1
        )
        return _Summaries(batch["count"].to_numpy(), matrix(batch["mean"]), factors)

    def fit(totals: _Summaries) -> list[pa.Array]:
        count, mean, factor = totals
        overflowed = ~np.isfinite(factor).all(axis=(1, 2))
        coefficients = np.zeros((len(count), len(feature_names)))
        inputs = factor[..., :-1]
        targets = factor[..., -1]
        is_varying = factor[..., :-1].any(axis=1)
        for group in np.flatnonzero(~overflowed):
            feature_mask = is_varying[group]
            coefficients[group, feature_mask] = np.linalg.lstsq(
                inputs[group][:, feature_mask], targets[group], rcond=SINGULAR_CUTOFF
            )[0]
        intercepts = mean[:, -1] - np.vecdot(coefficients, np.nan_to_num(mean[:, :-1]))
        feature_lists = pa.repeat(
            pa.scalar(feature_names, pa.list_(pa.string())), len(count)
        )
        return [
            pa.array(count),
            feature_lists,
            _to_list_array(coefficients),
            pa.array(intercepts),
            pa.array(overflowed),
        ]

    schema = "n_train BIGINT, features ARRAY<STRING>, coefficients ARRAY<DOUBLE>, intercept DOUBLE, overflowed BOOLEAN"
    return _reduce_groups(summaries.repartition(*by), by, read_summaries, fit, schema)


def fit_linear(
    train: DataFrame,
    features: Sequence[str] = LINEAR_FEATURES,
    by: Sequence[str] = HOME_KEYS,
    target: str = "energy",
) -> DataFrame:
    """Fit one unpenalised model with an intercept per group.

    Uses the minimum-norm solution on centred, unscaled features, so a constant feature gets a
    coefficient of 0. A group whose values overflow a double predicts its mean, and is marked
    as ``overflowed``.
    """
    return solve_least_squares(
        summarize_least_squares(train, features, by, target), features, by
    )


def predict_linear(
    data: Rows,
    models: DataFrame,
    features: Sequence[str] = LINEAR_FEATURES,
    on: Sequence[str] = HOME_KEYS,
) -> Rows:
    """Add ``predicted`` to the rows that have a model. Model terms that are not in ``features`` are treated as 0."""
    joined = data.join(_align_coefficients(models, features, on), list(on))
    predicted = _linear_prediction([col(f"`{name}`") for name in features])
    return joined.withColumn("predicted", predicted).drop("_weights", "_intercept")


def forecast_linear(
    readings: DataFrame, models: DataFrame, steps: int = 24
) -> DataFrame:
    """Recursively forecast each home's next ``steps`` readings from its cleaned ``readings``.

    Each prediction is fed back in as history. Assumes that the recent reading interval and the last
    reported weather stay constant.
    """
    latest = col("history")[HISTORY - 1]

    def get_timestamp(step: Column) -> Column:
        return timestamp_add("SECOND", col("interval_seconds") * step, col("last_ts"))

    def append_prediction(past: Column, step: Column) -> Column:
        return _append_next_prediction(past, get_timestamp(step), latest[1], latest[2])

    horizon = sequence(lit(1), lit(steps))
    step = col("step")
    extended_history = aggregate(
        horizon, transform("history", lambda measures: measures[0]), append_prediction
    )
    return (
        latest_history(readings, ["energy", "temperature", "humidity"])
        .join(_align_coefficients(models, LINEAR_FEATURES, ["home_id"]), "home_id")
        .withColumn("path", F.slice(extended_history, HISTORY + 1, steps))
        .withColumn("step", explode(horizon))
        .select(
            "home_id",
            "step",
            get_timestamp(step).alias("ts"),
            element_at("path", step).alias("predicted"),
            aggregate(
                F.slice("path", 1, step), lit(0.0), lambda total, kwh: total + kwh
            ).alias("cum_predicted"),
        )
    )


def forecast_holdout(samples: Series, models: DataFrame, steps: int = 24) -> DataFrame:
    """Run a rolling-origin forecast from every test row, covering that row and up to ``steps`` - 1 later rows.

    Each forecast is recursive, uses the actual future timestamps, and holds the weather at the values of the row
    before its origin. Returns one row per ``home_id``, origin (``sample_no``) and ``step``, with ``actual``,
    ``predicted``, the actual row's ``lag_24``, and ``cum_error``: the cumulative forecast error through that step.

    Origins are partitioned into chunks that overlap by a few rows, so no task has to hold an entire home.
    """
    if steps < 1:
        raise ValueError("A forecast needs at least one step.")
    spark = samples.sparkSession
    test_index = col("sample_no") - col("n_train")
    chunk_size = max(HISTORY + steps, get_max_group_rows(spark) // (4 * steps))
    chunk_ids = sequence(
        floor(greatest(test_index - steps + 1, lit(0)) / chunk_size),
        floor((test_index + HISTORY) / chunk_size),
    )
    input_df = (
        samples.where(test_index >= -HISTORY)
        .join(_align_coefficients(models, LINEAR_FEATURES, HOME_KEYS), "home_id")
        .rows
    )

    chunk_window = Window.partitionBy("home_id", "stretch").orderBy("sample_no")
    context_columns = {
        measure: F.lag(measure).over(chunk_window) for measure in WEATHER_COLUMNS
    } | {
        "past": collect_list("energy").over(chunk_window.rowsBetween(-HISTORY, -1)),
        "ahead": collect_list(struct("ts", "energy", "lag_24")).over(
            chunk_window.rowsBetween(0, steps - 1)
        ),
    }
    extended_history = aggregate(
        "ahead.ts",
        col("past").cast("array<double>"),
        lambda past, ts: _append_next_prediction(past, ts, *map(col, WEATHER_COLUMNS)),
    )
    step = col("before") + 1
    actual_row = col("ahead")[col("before")]
    return (
        input_df.withColumn("stretch", explode(chunk_ids))
        .repartition(get_task_count(spark), "home_id", "stretch")
        .withColumns(context_columns)
        .where(floor(test_index / chunk_size) == col("stretch"))
        .withColumn("path", F.slice(extended_history, HISTORY + 1, steps))
        .withColumn(
            "errors",
            zip_with(
                "ahead.energy", "path", lambda actual, predicted: actual - predicted
            ),
        )
        # With a non-outer posexplode, Spark would add an empty-array filter that evaluates each path a second time.
        .select("*", posexplode_outer("path").alias("before", "predicted"))
        .select(
            "home_id",
            "sample_no",
            step.alias("step"),
            actual_row["energy"].alias("actual"),
            "predicted",
            actual_row["lag_24"].alias("lag_24"),
            aggregate(
                F.slice("errors", 1, step), lit(0.0), lambda total, kwh: total + kwh
            ).alias("cum_error"),
        )
    )


def _append_next_prediction(
    past: Column, ts: Column, temperature: Column, humidity: Column
) -> Column:
    """Append the prediction for the next reading to the energy history ``past``."""
    values = {
        "temperature": temperature,
        "humidity": humidity,
        "humidity_temp": humidity * temperature,
    }
    values |= calendar_parts(ts) | {
        f"lag_{lag}": element_at(past, -lag) for lag in LAGS
    }
    for size in ROLLING_SIZES:
        recent = [element_at(past, -lag) for lag in range(1, size + 1)]
        values[f"rolling_mean_{size}"] = mean = sum(recent) / size
        values[f"rolling_std_{size}"] = sqrt(
            sum((energy - mean) ** 2 for energy in recent) / (size - 1)
        )
    return array_append(
        past, _linear_prediction([values[name] for name in LINEAR_FEATURES])
    )


def _align_coefficients(
    models: DataFrame, features: Sequence[str], on: Sequence[str]
) -> DataFrame:
    """Reorder each model's coefficients to match ``features``, once per model rather than per row."""

    def get_weight(name: Column) -> Column:
        return coalesce(
            get("coefficients", array_position("features", name).cast("int") - 1),
            lit(0.0),
        )

    weights = transform(lit(list(features)), get_weight)
    return models.select(
        *on, weights.alias("_weights"), col("intercept").alias("_intercept")
    )


def _linear_prediction(values: Sequence[Column]) -> Column:
    total = col("_intercept")
    for index, value in enumerate(values):
        weight = col("_weights")[index]
        total += when(weight == 0, 0.0).otherwise(weight * value)
    return total


def _reduce_groups(
    df: DataFrame,
    by: Sequence[str],
    read_summaries: Callable[[pa.RecordBatch], _Summaries],
    finalize: Callable[[_Summaries], list[pa.Array]],
    schema: str,
) -> DataFrame:
    """Merge each group's summaries within a partition, returning the keys followed by the columns from ``finalize``."""
    keys = list(by)
    output_schema = StructType(
        [
            *(StructField(key, df.schema[key].dataType) for key in keys),
            *StructType.fromDDL(schema),
        ]
    )
    column_names = output_schema.names

    def split_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            offsets = find_group_starts(batch, keys)[::GROUPS_PER_STEP]
            yield from map(batch.slice, offsets, np.diff(offsets, append=len(batch)))

    def reduce_partition(batches: Batches) -> Batches:
        # Buffer the last group of each batch, since it may continue in the next batch.
        pending_keys = pending = None
        for batch in split_batches(batches):
            starts = find_group_starts(batch, keys)
            group_keys, totals = batch.select(keys).take(starts), _merge_summaries(
                read_summaries(batch), starts
            )
            if pending is not None:
                group_keys = pa.concat_batches([pending_keys, group_keys])
                starts, totals = find_group_starts(group_keys, keys), _Summaries(
                    *map(np.concatenate, zip(pending, totals))
                )
                if len(starts) < len(group_keys):
                    merged = _merge_summaries(
                        _Summaries(*(field[:2] for field in totals)), starts[:1]
                    )
                    totals = _Summaries(
                        *(
                            np.concatenate([new, old[2:]])
                            for new, old in zip(merged, totals)
                        )
                    )
                    group_keys = group_keys.take(starts)
            if len(group_keys) > 1:
                complete = _Summaries(*(field[:-1] for field in totals))
                yield pa.record_batch(
                    [*group_keys[:-1].columns, *finalize(complete)], column_names
                )
            pending_keys = group_keys.take([len(group_keys) - 1])
            pending = _Summaries(*(field[-1:] for field in totals))
        if pending is not None:
            yield pa.record_batch(
                [*pending_keys.columns, *finalize(pending)], column_names
            )

    return df.sortWithinPartitions(*keys).mapInArrow(reduce_partition, output_schema)


def _merge_summaries(parts: _Summaries, starts: np.ndarray) -> _Summaries:
    """Merge each contiguous group of ``parts`` into one summary with a square factor; groups begin at ``starts``."""
    sizes, (_, height, width) = (
        np.diff(starts, append=len(parts.count)),
        parts.factor.shape,
    )
    count = np.add.reduceat(parts.count, starts)
    origin = parts.mean[starts]
    # Subtracting the group's first mean keeps a constant column exactly zero.
    offsets = parts.mean - origin.repeat(sizes, axis=0)
    shift = np.add.reduceat(parts.count[:, None] * offsets, starts) / count[:, None]
    weighted_deviations = np.sqrt(parts.count)[:, None] * (
        offsets - shift.repeat(sizes, axis=0)
    )

    # Bucket groups of similar size into one batched QR. Padding with zero rows does not change the factors.
    rows = np.concatenate(
        [
            np.concatenate([parts.factor, weighted_deviations[:, None]], axis=1),
            np.zeros((1, height + 1, width)),
        ]
    )
    factor = np.zeros((len(starts), width, width))
    size_buckets = np.ceil(2 * np.log2(sizes))
    for bucket in np.unique(size_buckets):
        group_indices = np.flatnonzero(size_buckets == bucket)
        positions = np.arange(sizes[group_indices].max())
        stack = rows[
            np.where(
                positions < sizes[group_indices, None],
                starts[group_indices, None] + positions,
                -1,
            )
        ]
        r_factors = np.linalg.qr(stack.reshape(len(group_indices), -1, width), mode="r")
        factor[group_indices, : r_factors.shape[1]] = r_factors
    return _Summaries(count, origin + shift, factor)


def _to_list_array(values: np.ndarray) -> pa.Array:
    """Convert ``values`` to an Arrow list array with one flattened list per entry along the first axis."""
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values[0].size, values.ravel()
    )
