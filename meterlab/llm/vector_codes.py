"""Compress vectors to one byte per subvector using product quantisation and Orchard's algorithm.

Each vector is split into equal-length subvectors, and each subvector is encoded as the index of the nearest
centroid in its subspace's codebook (Jégou, Douze and Schmid, 2011). The codebooks are small and are sent to the
tasks, so vectors are never shuffled. In each training iteration, tasks compute partial sums per centroid and
Spark aggregates them.

Nearest-centroid search avoids an exhaustive scan (Orchard, 1991). Each centroid has a neighbour list sorted by
distance. The search scans the current best centroid's list and switches lists when it finds a better centroid.
It stops at a candidate more than twice as far from the best centroid as the subvector is, since the triangle
inequality rules out all remaining candidates.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    exists,
    isnull,
    lit,
    lower,
    size,
    struct,
)

from meterlab.llm import arrays
from meterlab.llm.texts import add_batch_columns, rebatch_by_size
from meterlab.llm.vectors import MAX_LONG, to_padded_matrix, quantize
from meterlab.runtime import broadcast_if_small, ensure_checkpoint_dir, spread


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 16-byte code, its squared error and the total error for its label."""
    ensure_checkpoint_dir(spark)
    embeddings = spread(
        spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
            "vec_id", "label", "embedding"
        )
    )
    vectors = embeddings.select(
        "vec_id", "label", quantize(col("embedding"), 256).alias("vector")
    ).checkpoint()
    codebooks = fit_codebooks(vectors, parts=16, entries=64, rounds=2)
    # Wrap the label in a struct to make the join null-safe.
    encoded = (
        encode_vectors(vectors, codebooks)
        .withColumn("label", struct("label"))
        .checkpoint()
    )
    label_errors = broadcast_if_small(
        encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    return encoded.join(label_errors, "label").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def fit_codebooks(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2
) -> np.ndarray:
    """Fit codebooks to the integer ``vector`` column and return an array indexed by (subspace, centroid, dimension).

    Centroids are initialised from the vectors with the smallest ``vec_id``, with null ids last and ties broken
    by vector. Each iteration updates a centroid to the floored mean of its assigned subvectors; a centroid with
    no assignments is unchanged. All arithmetic is exact, so the result is independent of partitioning.

    Vectors that are null or contain nulls are skipped, and duplicate rows each count. All vectors, including
    empty ones, are zero-padded to the maximum length, rounded up to a multiple of ``parts``. With fewer vectors
    than ``entries``, each codebook has one centroid per vector, and none for empty input. Other columns are
    ignored. ``vectors`` is scanned ``rounds + 2`` times, so checkpoint it first if it is expensive to compute.
    """
    if parts < 1 or rounds < 0 or not 1 <= entries <= 256:
        raise ValueError(
            "There must be at least one part, no negative number of rounds, and 1 to 256 entries."
        )
    vectors = _drop_incomplete_vectors(vectors).select(
        "vec_id", col("vector").cast("array<bigint>")
    )
    subvector_dim = math.ceil(
        (vectors.agg(F.max(size("vector"))).first()[0] or 1) / parts
    )
    seeds = (
        vectors.orderBy(asc_nulls_last("vec_id"), "vector")
        .limit(entries)
        .toArrow()["vector"]
        .combine_chunks()
    )
    codebooks = _split_subvectors(seeds, parts, subvector_dim).copy()
    for _ in range(rounds):
        centroid_sums = (
            vectors.select("vector")
            .mapInArrow(
                functools.partial(_sum_by_centroid, codebooks.copy()),
                "cell int, n bigint, total decimal(38, 0)",
            )
            .groupBy("cell")
            .agg(F.sum("n"), F.sum("total"))
        )
        # Safe to collect: at most one row per codebook component.
        for flat_index, count, total in centroid_sums.collect():
            codebooks.flat[flat_index] = int(total) // count
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Replace each integer ``vector`` with its ``code`` (one byte per subvector) and squared reconstruction ``error``.

    Each byte is the index of the nearest centroid, with ties going to the lowest index. Vectors that are null or
    contain nulls are dropped. Every other row produces one output row, including duplicates and null ids, and
    empty input produces empty output. Short vectors are zero-padded. The job fails if a vector is too long for
    the codebooks or its error overflows a long. No shuffle is needed. Other columns are preserved, including
    nulls, unless their names collide with an output column.
    """

    def encode_batch(batch: pa.RecordBatch) -> list:
        _, codes, distances = _assign_nearest_centroids(codebooks, batch["vector"])
        errors = distances.sum(axis=0)
        if errors.max() > MAX_LONG:
            raise OverflowError(
                f"The squared error {errors.max()} is too large for a long."
            )
        offsets = len(codebooks) * np.arange(len(batch) + 1)
        return [
            arrays.to_binary_array(codes.T.astype(np.uint8).ravel(), offsets),
            errors.astype(np.int64),
        ]

    inputs = {"vector": col("vector").cast("array<bigint>")}
    return add_batch_columns(
        _drop_incomplete_vectors(vectors),
        inputs,
        "code binary, error bigint",
        encode_batch,
        dropped=["vector"],
    )


def decode_vectors(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add the ``vector`` reconstructed from each ``code``, or an empty one for a null code. Preserve other columns."""
    parts, _, subvector_dim = codebooks.shape

    def decode_batch(batch: pa.RecordBatch) -> list:
        indices, offsets = arrays.flatten_bytes(batch["code"])
        return [
            arrays.to_list_array(
                codebooks[np.arange(len(indices)) % parts, indices].ravel(),
                subvector_dim * offsets,
            )
        ]

    return add_batch_columns(
        codes, {"code": col("code")}, "vector array<bigint>", decode_batch
    )


def _drop_incomplete_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.where(~exists("vector", isnull))


def _split_subvectors(vectors: pa.Array, parts: int, subvector_dim: int) -> np.ndarray:
    """Zero-pad and split vectors into an array indexed by (subspace, vector, dimension)."""
    if vectors.value_lengths().to_numpy().max(initial=0) > parts * subvector_dim:
        raise ValueError(
            f"The codebooks are for vectors of at most {parts * subvector_dim} components."
        )
    return (
        to_padded_matrix(vectors, parts * subvector_dim)
        .reshape(len(vectors), parts, subvector_dim)
        .transpose(1, 0, 2)
    )


def _assign_nearest_centroids(
    codebooks: np.ndarray, vectors: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the subvectors, nearest centroid indices and squared distances, each with subspace as the first axis."""
    parts, _, subvector_dim = codebooks.shape
    subvectors = _split_subvectors(vectors, parts, subvector_dim)
    value_range = max(int(subvectors.max()), int(codebooks.max()), 0) - min(
        int(subvectors.min()), int(codebooks.min()), 0
    )
    # Fall back to slower Python integers when int64 could overflow.
    dtype = (
        np.int64 if 4 * parts * subvector_dim * value_range**2 <= MAX_LONG else object
    )
    subvectors = subvectors.astype(dtype, order="C")
    assignments = [
        OrchardSearch(centroids).nearest(points)[:2]
        for centroids, points in zip(codebooks.astype(dtype), subvectors)
    ]
    return subvectors, *map(np.array, zip(*assignments))


def _sum_by_centroid(
    codebooks: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's count and sum of assigned subvector values for each centroid component."""
    counts = np.zeros(codebooks.shape, np.int64)
    totals = np.zeros(codebooks.shape, object)
    for batch in rebatch_by_size(batches, columns=["vector"]):
        subvectors, codes, _ = _assign_nearest_centroids(codebooks, batch["vector"])
        assignments = (np.arange(len(codebooks))[:, None], codes)
        batch_sums = np.zeros(codebooks.shape, subvectors.dtype)
        np.add.at(batch_sums, assignments, subvectors)
        np.add.at(counts, assignments, 1)
        totals += batch_sums.astype(object)
    flat_indices = np.flatnonzero(counts)
    decimal_totals = pa.array(
        map(Decimal, totals.flat[flat_indices]), pa.decimal128(38, 0)
    )
    yield pa.record_batch(
        {
            "cell": np.int32(flat_indices),
            "n": counts.flat[flat_indices],
            "total": decimal_totals,
        }
    )


class OrchardSearch:
    """Nearest-centroid index for one codebook, with a distance-sorted neighbour list per centroid."""

    def __init__(self, entries: np.ndarray):
        pairwise_distances = np.array(
            [_squared_norms(entries - centroid) for centroid in entries]
        )
        self._entries = entries
        self._neighbours = np.argsort(pairwise_distances, axis=1, kind="stable")
        self._gaps = np.take_along_axis(pairwise_distances, self._neighbours, axis=1)
        self._by_sum = np.argsort(entries.sum(axis=1))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index, squared distance and mask of visited centroids.

        The search is vectorised across points. Each point starts at a centroid with a similar component sum.
        """
        best = self._by_sum[
            np.searchsorted(
                self._entries[self._by_sum[:-1]].sum(axis=1), points.sum(axis=1)
            )
        ]
        best_dist = _squared_norms(points - self._entries[best])
        active = np.arange(len(points))
        cursors = np.zeros(len(points), np.int64)
        visited = np.zeros((len(points), len(self._entries)), bool)
        visited[active, best] = True
        while len(active):
            # Distances are squared, so the 2x bound becomes 4x. A centroid exactly on the bound could still tie.
            active = active[
                self._gaps[best[active], cursors[active]] <= 4 * best_dist[active]
            ]
            candidates = self._neighbours[best[active], cursors[active]]
            cursors[active] += 1

            is_unvisited = ~visited[active, candidates]
            rows = active[is_unvisited]
            candidates = candidates[is_unvisited]
            visited[rows, candidates] = True
            candidate_dist = _squared_norms(
                points.take(rows, axis=0) - self._entries.take(candidates, axis=0)
            )
            is_better = (candidate_dist < best_dist[rows]) | (
                (candidate_dist == best_dist[rows]) & (candidates < best[rows])
            )
            rows = rows[is_better]
            best[rows], best_dist[rows], cursors[rows] = (
                candidates[is_better],
                candidate_dist[is_better],
                0,
            )
            active = active[cursors[active] < len(self._entries)]
        return best, best_dist, visited


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
