"""Mutual information between each feature and the target, per home.

This is the first KSG estimator (Kraskov et al., 2004): take each point's distance to its k-th
nearest neighbour in the maximum norm, then count the points that are closer along each axis.
A home that fits in one task is processed in memory. Larger homes are range-partitioned into *slabs* along each axis:

1. Each point's neighbour search runs in whichever of its two slabs has the larger margin to the slab edges. If the
   resulting radius exceeds that margin, the point is also queried against the slabs that the radius overlaps.
2. The rank of a value is the offset of its slab plus a binary search within that slab. The neighbour count
   is the difference between the ranks of the two endpoints of the radius interval.

The tie-breaking jitter is derived from a hash of the row, so both code paths use the same points and give
the same estimate.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    rint,
    sequence,
    struct,
    when,
)

from meterlab.models.groups import (
    Batches,
    Columns,
    map_cogrouped_blocks,
    map_groups,
    matrix,
    repartition_by_group,
    xxhash64,
)
from meterlab.operators.series import Rows, Series
from meterlab.runtime import run_concurrently, get_max_group_rows, get_task_count

# Magnitude of the tie-breaking noise, relative to the scaled values.
JITTER_SCALE = 1e-10
# Shrinking a radius by this factor excludes the k-th neighbour itself, regardless of rounding in the subtraction.
RADIUS_SHRINK_FACTOR = 1 - 2**-50
POINTS_PER_TASK = 30_000
# Search cost per point grows with slab size, so slabs stay well below the group row limit.
SLABS_PER_MAX_GROUP = 8
SAMPLES_PER_SLAB = 16
# Maximum number of slab edges to broadcast, at 8 bytes each.
MAX_BROADCAST_EDGES = 1 << 21
DISTANCES_PER_STEP = 1 << 15
INITIAL_WINDOW_SIZE = 32
# Harmonic numbers are summed as integer multiples of this unit, so the sum is order-independent.
FIXED_POINT_UNIT = 2.0**-40

# ``pair`` is a hash of the seed, home and feature. Axis 0 is the feature value ``u``; axis 1 is the target value ``v``.
SLAB_KEYS = ["pair", "axis", "slab"]
EDGE_FIELDS = "u_edges ARRAY<DOUBLE>, v_edges ARRAY<DOUBLE>"
# A slab's points are sorted along its axis. ``radius`` is NaN for points that are searched in their other slab.
SLAB_SCHEMA = (
    f"{EDGE_FIELDS}, row_ids ARRAY<BIGINT>, points ARRAY<DOUBLE>, radius ARRAY<DOUBLE>, "
    "visits ARRAY<STRUCT<at BIGINT, u DOUBLE, v DOUBLE, to_axis INT, first BIGINT, last BIGINT>>"
)


def mutual_information(
    samples: Rows, features: Sequence[str], k: int = 3, seed: int = 42
) -> DataFrame:
    """Return ``mutual_info`` in nats and ``n_rows`` for every home and feature, clipping negative estimates to 0.

    ``samples`` has ``row_id``, the array ``x`` of ``features`` and the target ``y``. Every feature is treated as
    continuous: it is divided by its standard deviation and jittered to break ties. NaN is replaced with 0, and
    infinity with the largest double. A DataFrame input is read twice, so checkpoint it first.
    """
    home_seed = F.xxhash64(lit(seed).cast("long"), "home_id").alias("seed")
    homes = (
        samples if isinstance(samples, Series) else Series.of(samples, order=["row_id"])
    )
    homes = homes.select("home_id", home_seed, "row_id", "x", "y")
    harmonic_means = _mean_harmonic_count_in_memory(homes.short, len(features), k)
    if homes.long is not None:
        compute_by_slabs = functools.partial(
            _mean_harmonic_count_by_slabs, homes.long, homes.long_rows, len(features), k
        )
        short_means, long_means = run_concurrently(
            homes.sparkSession, harmonic_means.checkpoint, compute_by_slabs
        )
        harmonic_means = short_means.unionByName(long_means)
    estimate = (
        _harmonic_number(col("n_rows") - 1)
        + _harmonic_number(lit(k - 1))
        - col("crowding")
    )
    return harmonic_means.select(
        "home_id",
        lit(list(features))[col("place")].alias("feature"),
        "n_rows",
        when(col("n_rows") > k, greatest(lit(0.0), estimate))
        .otherwise(0.0)
        .alias("mutual_info"),
    )


def nearest_distances(
    points: np.ndarray, queries: np.ndarray, count: int
) -> np.ndarray:
    """Return the ``count`` smallest maximum-norm distances from each query to ``points``.

    Both arrays have shape ``(2, n)``, or ``(2, n_sets, n)`` to search several independent point sets at once.

    Each query is compared with a window of its neighbours, sorted along the axis where the window covers the larger
    distance, since the other axis could not rule out more points. The window doubles until no point outside it can be
    closer, so a query scans roughly the square root of the number of points.
    """
    if points.ndim == 2:
        return nearest_distances(points[:, None], queries[:, None], count)[0]
    (_, n_sets, n_points), n = points.shape, max(points.shape[2], count)
    # Sort each set along both axes, between infinite sentinels that also pad sets with too few points.
    sorted_points, centres = np.full((2, 2, n_sets, n + 2), np.inf), np.empty(
        queries.shape, np.int64
    )
    sorted_points[..., 0] = -np.inf
    for axis, sort_indices in enumerate(np.argsort(points)):
        sorted_points[:, axis, :, 1 : n_points + 1] = points[
            :, np.arange(n_sets)[:, None], sort_indices
        ]
        centres[axis] = [
            coords[1:].searchsorted(values)
            for coords, values in zip(sorted_points[axis, axis], queries[axis])
        ]
    axis_values, sorted_points = np.append(
        sorted_points[0, 0], sorted_points[1, 1]
    ), sorted_points.reshape(2, -1)
    set_offsets = (n + 2) * np.arange(2 * n_sets).reshape(2, -1).repeat(
        queries.shape[2], axis=1
    )
    nearest = np.empty((*queries.shape[1:], count))
    centres = centres.reshape(2, -1)
    flat_queries = queries.reshape(2, -1)

    flat_nearest, pending, width = (
        nearest.reshape(-1, count),
        np.arange(flat_queries.shape[1]),
        max(INITIAL_WINDOW_SIZE, count),
    )
    while len(pending):
        width, pending_queries = min(width, n), flat_queries.take(pending, axis=1)
        left = np.clip(
            centres.take(pending, axis=1) - width // 2, 0, n - width
        ) + set_offsets.take(pending, axis=1)
        coverage = np.minimum(
            pending_queries - axis_values.take(left),
            axis_values.take(left + width + 1) - pending_queries,
        )
        window_starts, windows = np.where(
            coverage[1] > coverage[0], left[1], left[0]
        ) + 1, sliding_window_view(sorted_points, width, 1)
        chunk_size = max(1, DISTANCES_PER_STEP // width)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(pending), chunk_size)
        ):
            u, v = (
                _gaps(window[window_starts[chunk]], values[chunk])
                for window, values in zip(windows, pending_queries)
            )
            np.maximum(u, v, out=u).sort()
            flat_nearest[pending[chunk]] = u[:, :count]
        pending, width = (
            pending[flat_nearest[pending, -1] > coverage.max(axis=0)],
            2 * width,
        )
    return nearest


def _gaps(neighbours: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Overwrite each row of ``neighbours`` with its absolute distances from the matching entry of ``values``."""
    neighbours -= values[:, None]
    return np.abs(neighbours, out=neighbours)


def _harmonic_number(n: Column) -> Column:
    """Return 1 + 1/2 + ... + 1/n, used in place of the digamma function for integer arguments."""
    exact = lit([math.fsum(1 / i for i in range(1, m + 1)) for m in range(16)])
    asymptotic = (
        log(n)
        + np.euler_gamma
        + 0.5 / n
        - n**-2 / 12
        + n**-4 / 120
        - n**-6 / 252
        + n**-8 / 240
    )
    return when(n < 16, exact[n.cast("int")]).otherwise(asymptotic)


def _scale_and_jitter(
    values: np.ndarray, std: np.ndarray, size: np.ndarray, *keys: np.ndarray | int
) -> np.ndarray:
    """Scale ``values`` and add Gaussian noise derived from a hash of ``keys``; ``size`` is the mean absolute value."""
    bits = xxhash64(*keys).view(np.uint64)
    noise = np.sqrt(-2 * np.log(((bits >> 32) + 0.5) / 2**32)) * np.cos(
        (bits & 0xFFFFFFFF) * (2 * np.pi / 2**32)
    )
    scale = np.where(std > 0, std, 1.0)
    return values / scale + JITTER_SCALE * np.maximum(1, size / scale) * noise


def _compute_moments(values: np.ndarray) -> np.ndarray:
    """Compute partial statistics for each row of ``values``, to be combined by `_merge_moments`.

    Returns the count, minimum and maximum, followed by the mean, variance and mean absolute value.
    The last three are computed on values normalised to at most 1 to avoid overflow.
    """
    low = values.min(axis=1, keepdims=True)
    high = values.max(axis=1, keepdims=True)
    scaled = _safe_divide(values / 2 - low / 2, high / 2 - low / 2)
    scaled_abs = _safe_divide(np.abs(values), np.maximum(-low, high))
    count = np.full(len(values), values.shape[1])
    return np.array(
        [
            count,
            low[:, 0],
            high[:, 0],
            scaled.mean(axis=1),
            scaled.var(axis=1),
            scaled_abs.mean(axis=1),
        ]
    )


def _merge_moments(parts: np.ndarray) -> np.ndarray:
    """Merge `_compute_moments` results into two column vectors: the standard deviation and the mean absolute value.

    Both are rounded to single precision to remove differences caused by how the values were partitioned.
    """
    count, lows, highs, mean, variance, mean_abs = parts.transpose(1, 0, 2)
    low, high = lows.min(axis=0), highs.max(axis=0)
    half_range = high / 2 - low / 2
    max_abs = np.maximum(-low, high)
    range_ratio = _safe_divide(highs / 2 - lows / 2, half_range)
    average = functools.partial(np.average, axis=0, weights=count)
    mean = _safe_divide(lows / 2 - low / 2, half_range) + range_ratio * mean
    std = np.sqrt(average(range_ratio**2 * variance + (mean - average(mean)) ** 2))
    mean_abs = average(mean_abs * _safe_divide(np.maximum(-lows, highs), max_abs))
    return np.array([2 * np.float32(std) * half_range, np.float32(mean_abs) * max_abs])[
        :, :, None
    ]


def _safe_divide(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.where(whole > 0, whole, 1.0)


def _extract_finite_values(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the features (one row each) and the target (one row) as arrays, replacing NaN and infinity."""
    return (
        np.nan_to_num(matrix(batch["x"]).T.copy()),
        np.nan_to_num(batch["y"].to_numpy())[None],
    )


def _mean_harmonic_count_in_memory(
    samples: DataFrame, n_features: int, k: int
) -> DataFrame:
    """Compute the mean harmonic neighbour count for homes that fit in a task, splitting larger ones by feature."""

    def estimate(batches: Batches) -> Iterator[Columns]:
        block = pa.concat_batches(list(batches))
        (x, y), n = _extract_finite_values(block), len(block)
        feature_indices = block["first"][0].as_py() + np.arange(len(x))
        keys = (
            xxhash64(block["seed"][0].as_py(), feature_indices)[:, None],
            block["row_id"].to_numpy(),
        )
        u = _scale_and_jitter(x, *_merge_moments(_compute_moments(x)[None]), *keys, 0)
        v = _scale_and_jitter(y, *_merge_moments(_compute_moments(y)[None]), *keys, 1)
        harmonic = np.append(0, np.cumsum(1 / np.arange(1, n)))
        points = np.stack([u, v])
        radius = nearest_distances(points, points, k + 1)[..., k] * RADIUS_SHRINK_FACTOR
        sort_indices = np.argsort(points)
        sorted_values, radius = np.take_along_axis(
            points, sort_indices, 2
        ), np.take_along_axis(radius[None], sort_indices, 2)
        intervals = zip(
            *(
                values.reshape(-1, n)
                for values in (
                    sorted_values,
                    sorted_values - radius,
                    sorted_values + radius,
                )
            )
        )
        n_in_radius = np.array(
            [
                coords.searchsorted(high) - coords.searchsorted(low, "right")
                for coords, low, high in intervals
            ]
        )
        # Sum in the original row order so that rounding does not depend on the sort order.
        counts = np.empty_like(sort_indices)
        np.put_along_axis(
            counts,
            sort_indices,
            np.maximum(n_in_radius - 1, 0).reshape(sort_indices.shape),
            2,
        )
        harmonic_means = harmonic[counts].mean(axis=2).sum(axis=0)
        yield {
            "place": feature_indices,
            "n_rows": np.full(len(feature_indices), n),
            "crowding": harmonic_means,
        }

    features_per_task = floor(
        POINTS_PER_TASK / F.count("*").over(Window.partitionBy("home_id"))
    )
    feature_chunks = (
        samples.withColumn(
            "width",
            least(greatest(features_per_task, lit(1)), lit(n_features)).cast("int"),
        )
        .withColumn("first", explode(sequence(lit(0), lit(n_features - 1), "width")))
        .withColumn("x", F.slice("x", col("first") + 1, col("width")))
    )
    keys = ["home_id", "first"]
    schema = "place INT, n_rows BIGINT, crowding DOUBLE"
    return map_groups(
        repartition_by_group(feature_chunks, keys), keys, estimate, schema, ["row_id"]
    ).drop("first")


def _mean_harmonic_count_by_slabs(
    samples: DataFrame, n_rows: int, n_features: int, k: int
) -> DataFrame:
    """Compute the mean harmonic neighbour count for homes too large for one task (at most ``n_rows`` in total)."""
    # Every slab stores all slab edges. With at least sqrt(n_rows) rows per slab, they take less space than its points.
    slab_rows = max(
        get_max_group_rows(samples.sparkSession) // SLABS_PER_MAX_GROUP,
        math.isqrt(n_rows),
        SAMPLES_PER_SLAB,
    )
    schema = (
        "place INT, pair BIGINT, moments ARRAY<DOUBLE>, row_ids ARRAY<BIGINT>, points ARRAY<DOUBLE>, "
        "sampled_ids ARRAY<BIGINT>, sampled_points ARRAY<DOUBLE>"
    )
    summarize = functools.partial(_summarize_batches, slab_rows // SAMPLES_PER_SLAB)
    chunks = map_groups(samples, ["home_id", "seed"], summarize, schema).checkpoint()
    slabs = _build_and_search_slabs(
        chunks, 2 * n_features * n_rows / slab_rows <= MAX_BROADCAST_EDGES, k
    )

    queries = slabs.select(
        "pair", struct("axis", "slab").alias("origin"), inline("visits")
    ).withColumns({"axis": col("to_axis"), "slab": explode(sequence("first", "last"))})
    schema = "origin STRUCT<axis INT, slab BIGINT>, at BIGINT, distance DOUBLE"
    distances = map_cogrouped_blocks(
        slabs.select(*SLAB_KEYS, "points"),
        queries,
        SLAB_KEYS,
        functools.partial(_answer_neighbour_queries, k),
        schema,
    )
    distances = distances.select("pair", "origin.*", "at", "distance")

    schema = "to_axis INT, to_slab BIGINT, row_id BIGINT, low DOUBLE, high DOUBLE"
    endpoints = map_cogrouped_blocks(
        slabs.drop("visits"),
        distances,
        SLAB_KEYS,
        functools.partial(_route_interval_endpoints, k),
        schema,
        unvisited=True,
    )
    endpoints = endpoints.drop("axis", "slab").withColumnsRenamed(
        {"to_axis": "axis", "to_slab": "slab"}
    )
    size = F.size("row_ids")
    offset = F.sum("n").over(Window.partitionBy("pair", "axis").orderBy("slab")) - col(
        "n"
    )
    offsets = slabs.select(*SLAB_KEYS, size.alias("n")).select(
        *SLAB_KEYS, offset.alias("offset")
    )
    sorted_values = slabs.select(
        *SLAB_KEYS, F.slice("points", col("axis") * size + 1, size).alias("line")
    ).join(offsets, SLAB_KEYS)
    counts = map_cogrouped_blocks(
        sorted_values,
        endpoints,
        SLAB_KEYS,
        _rank_interval_endpoints,
        "row_id BIGINT, rank BIGINT, units BIGINT",
    )

    n_neighbours = greatest(F.sum("rank") - 1, lit(0))
    units = coalesce(
        F.sum(col("units").cast("decimal(20, 0)")),
        rint(_harmonic_number(n_neighbours) / FIXED_POINT_UNIT).cast("long"),
    )
    return (
        counts.groupBy("pair", "axis", "row_id")
        .agg(units.alias("units"))
        .groupBy("pair")
        .agg((F.sum("units").cast("double") * FIXED_POINT_UNIT).alias("total"))
        .join(
            chunks.groupBy("pair", "home_id", "place").agg(F.sum(size).alias("n_rows")),
            "pair",
        )
        .select(
            "home_id",
            "place",
            "n_rows",
            (col("total") / col("n_rows")).alias("crowding"),
        )
    )


def _summarize_batches(sample_every: int, batches: Batches) -> Iterator[Columns]:
    """Yield the points, their moments and a hash-based sample for each feature in each batch of a home's rows."""
    for batch in batches:
        (x, y), row_ids = (
            _extract_finite_values(batch),
            batch["row_id"].to_numpy().copy(),
        )
        sample_indices = (xxhash64(row_ids) % sample_every == 0).nonzero()[0]
        points = [np.vstack([values, y]) for values in x]
        yield {
            "place": np.arange(len(x)),
            "pair": xxhash64(batch["seed"][0].as_py(), np.arange(len(x))),
            "moments": [
                _compute_moments(feature_points).ravel() for feature_points in points
            ],
            "row_ids": [row_ids] * len(x),
            "points": [feature_points.ravel() for feature_points in points],
            "sampled_ids": [row_ids[sample_indices]] * len(x),
            "sampled_points": [
                feature_points[:, sample_indices].ravel() for feature_points in points
            ],
        }


def _build_and_search_slabs(
    chunks: DataFrame, broadcast_edges: bool, k: int
) -> DataFrame:
    """Partition the points into slabs and run the local neighbour search in each.

    Returns one checkpointed ``SLAB_SCHEMA`` row per slab. Slab edges are chosen from the sample and do not
    affect the estimate.
    """

    def plan_slabs(batches: Batches) -> Iterator[Columns]:
        parts = pa.concat_batches(list(batches))
        scales = _merge_moments(matrix(parts["moments"]).reshape(len(parts), -1, 2))
        sample = np.hstack(
            [
                points.values.to_numpy().reshape(2, -1)
                for points in parts["sampled_points"]
            ]
        )
        sample = _scale_and_jitter(
            sample,
            *scales,
            parts["pair"][0].as_py(),
            parts["sampled_ids"].flatten().to_numpy(),
            axes,
        )
        u_edges, v_edges = (
            np.unique(np.sort(values)[SAMPLES_PER_SLAB::SAMPLES_PER_SLAB])
            for values in sample
        )
        yield {"scales": [scales.ravel()], "u_edges": [u_edges], "v_edges": [v_edges]}

    def partition_points(batches: Batches) -> Batches:
        for chunk in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            pair = chunk["pair"][0].as_py()
            row_ids = _get_array(chunk, "row_ids")
            points = _scale_and_jitter(
                _get_points(chunk),
                *_get_array(chunk, "scales").reshape(2, 2, 1),
                pair,
                row_ids,
                axes,
            )
            slabs, margins = _assign_slabs(chunk, points), []
            for edges, values, slab in zip(_edges(chunk), points, slabs):
                edges = np.concatenate([[-np.inf], edges, [np.inf]])
                margins.append(
                    np.minimum(values - edges[slab], edges[slab + 1] - values)
                )
            for axis, slab in enumerate(slabs):
                key_columns = {
                    "pair": np.full(len(slab), pair),
                    "axis": np.full(len(slab), axis, np.int32),
                    "slab": slab,
                }
                search_margins = np.where(
                    np.argmax(margins, axis=0) == axis, margins[axis], np.nan
                )
                yield pa.record_batch(
                    key_columns
                    | {
                        "row_id": row_ids,
                        "u": points[0],
                        "v": points[1],
                        "room": search_margins,
                    }
                )

    def search_slab(header: pa.RecordBatch, batches: Batches) -> Iterator[Columns]:
        rows = pa.concat_batches([header.slice(0, 0), *batches])
        order = np.argsort(rows["uv"[header["axis"][0].as_py()]].to_numpy())
        row_ids, u, v, margins = (
            rows[name].to_numpy()[order] for name in ("row_id", "u", "v", "room")
        )
        points = np.array([u, v])
        radius = np.full(len(rows), np.nan)
        is_local_query = ~np.isnan(margins)
        radius[is_local_query] = nearest_distances(
            points, points[:, is_local_query], k + 1
        )[:, k]

        cross_slab = np.flatnonzero(radius > margins)
        # Pad the radius to allow for rounding error in both endpoints.
        padded_radius = radius[cross_slab] + 1e-15 * (
            radius[cross_slab] + np.abs(points[:, cross_slab])
        )
        first = _assign_slabs(header, points[:, cross_slab] - padded_radius)
        last = _assign_slabs(header, points[:, cross_slab] + padded_radius)
        axis = np.argmin(last - first, axis=0)
        queries = {
            "at": cross_slab,
            "u": u[cross_slab],
            "v": v[cross_slab],
            "to_axis": np.int32(axis),
        }
        queries = pa.record_batch(
            queries | {"first": axis.choose(first), "last": axis.choose(last)}
        ).to_struct_array()
        yield {name: header[name] for name in ("u_edges", "v_edges")} | {
            "row_ids": [row_ids],
            "points": [points.ravel()],
            "radius": [radius],
            "visits": pa.ListArray.from_arrays([0, len(queries)], queries),
        }

    axes = np.arange(2)[:, None]
    summaries = chunks.select("pair", "moments", "sampled_ids", "sampled_points")
    summaries = summaries.repartition(get_task_count(chunks.sparkSession), "pair")
    plans = map_groups(
        summaries, ["pair"], plan_slabs, f"scales ARRAY<DOUBLE>, {EDGE_FIELDS}"
    ).checkpoint()
    planned_chunks = chunks.select("pair", "row_ids", "points").join(
        broadcast(plans) if broadcast_edges else plans, "pair"
    )
    schema = "pair BIGINT, axis INT, slab BIGINT, row_id BIGINT, u DOUBLE, v DOUBLE, room DOUBLE"
    headers = plans.select(
        "*",
        posexplode(array(F.size("u_edges"), F.size("v_edges"))).alias("axis", "last"),
    )
    slab = explode(sequence(lit(0).cast("long"), "last")).alias("slab")
    headers = headers.select("pair", "axis", slab, "u_edges", "v_edges")
    points = planned_chunks.mapInArrow(partition_points, schema)
    return map_cogrouped_blocks(
        headers, points, SLAB_KEYS, search_slab, SLAB_SCHEMA, unvisited=True
    ).checkpoint()


def _answer_neighbour_queries(
    k: int, slab: pa.RecordBatch, visitors: Batches
) -> Iterator[Columns]:
    """Yield the k + 1 smallest distances from each query point in ``visitors`` to the slab's points."""
    for batch in visitors:
        distances = nearest_distances(
            _get_points(slab),
            np.array([batch["u"].to_numpy(), batch["v"].to_numpy()]),
            k + 1,
        )
        query_indices = np.arange(len(batch)).repeat(k + 1)
        yield {name: batch[name].take(query_indices) for name in ("origin", "at")} | {
            "distance": distances.ravel()
        }


def _route_interval_endpoints(
    k: int, slab: pa.RecordBatch, answers: Batches
) -> Iterator[Columns]:
    """Finalise the radii of points searched in this slab and route their endpoints on both axes to the matching slabs."""
    radius = _get_array(slab, "radius").copy()
    indices = np.zeros(0, np.int64)
    distance = np.zeros(0)
    for batch in answers:
        indices = np.append(indices, batch["at"].to_numpy())
        distance = np.append(distance, batch["distance"].to_numpy())
        order = np.lexsort((distance, indices))
        order = order[
            np.arange(len(order)) - np.searchsorted(indices[order], indices[order]) <= k
        ]
        indices = indices[order]
        distance = distance[order]
    radius[indices[k :: k + 1]] = distance[k :: k + 1]

    local_indices = np.flatnonzero(~np.isnan(radius))
    row_ids = _get_array(slab, "row_ids")[local_indices]
    points = _get_points(slab)[:, local_indices]
    shrunk_radius = radius[local_indices] * RADIUS_SHRINK_FACTOR
    endpoints = points - shrunk_radius, points + shrunk_radius
    for axis, (low, high, first, last) in enumerate(
        zip(*endpoints, *(_assign_slabs(slab, endpoint) for endpoint in endpoints))
    ):
        spans_slabs = first != last
        yield {
            "to_axis": np.full(len(local_indices) + spans_slabs.sum(), axis),
            "to_slab": np.append(first, last[spans_slabs]),
            "row_id": np.append(row_ids, row_ids[spans_slabs]),
            "low": np.append(low, np.full(spans_slabs.sum(), np.nan)),
            "high": np.append(np.where(spans_slabs, np.nan, high), high[spans_slabs]),
        }


def _rank_interval_endpoints(slab: pa.RecordBatch, ends: Batches) -> Iterator[Columns]:
    """Rank the interval endpoints that fall in this slab.

    An interval that spans slabs yields its endpoint's ``rank``, negated for a lower endpoint. Intervals contained
    in this slab are pre-aggregated into ``units``, a fixed-point sum of harmonic numbers.
    """
    sorted_values = _get_array(slab, "line")
    offset = slab["offset"][0].as_py()
    units = np.rint(
        np.append(0, np.cumsum(1 / np.arange(1, len(sorted_values) + 1)))
        / FIXED_POINT_UNIT
    ).astype(np.int64)
    for batch in ends:
        low = batch["low"].to_numpy()
        high = batch["high"].to_numpy()
        rank = np.where(
            np.isnan(high), 0, offset + np.searchsorted(sorted_values, high)
        )
        rank -= np.where(
            np.isnan(low), 0, offset + np.searchsorted(sorted_values, low, "right")
        )
        spans_slabs = np.isnan(low) | np.isnan(high)
        null_array = pa.nulls(1, pa.int64())
        total = pa.array([units[np.maximum(rank[~spans_slabs] - 1, 0)].sum()])
        yield {"row_id": null_array, "rank": null_array, "units": total}
        rank = pa.array(rank[spans_slabs])
        yield {
            "row_id": batch["row_id"].filter(spans_slabs),
            "rank": rank,
            "units": pa.nulls(len(rank), pa.int64()),
        }


def _get_array(row: pa.RecordBatch, name: str) -> np.ndarray:
    return row[name][0].values.to_numpy()


def _get_points(row: pa.RecordBatch) -> np.ndarray:
    return _get_array(row, "points").reshape(2, -1)


def _edges(row: pa.RecordBatch) -> list[np.ndarray]:
    return [_get_array(row, "u_edges"), _get_array(row, "v_edges")]


def _assign_slabs(row: pa.RecordBatch, points: np.ndarray) -> np.ndarray:
    """Return each point's slab index on both axes. A value on an edge belongs to the slab above it."""
    return np.array(
        [
            np.searchsorted(edges, values, "right")
            for edges, values in zip(_edges(row), points)
        ]
    )
