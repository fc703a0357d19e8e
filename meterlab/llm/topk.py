"""Exact top-k inner-product search by distributed histogram selection.

For each block of queries, every task scores its partition's vectors and builds a score histogram per query.
The merged histograms identify the bin containing each query's k-th score, which becomes the next round's search
range. Once every range is a single value, a final pass keeps the scores at or above that threshold. Vectors are
never shuffled, and a task emits at most k bins or k rows per query, regardless of ties.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    format_string,
    lit,
    raise_error,
    row_number,
    size,
    sqrt,
    when,
)

from meterlab.llm.scale import iter_query_blocks
from meterlab.llm.vectors import MAX_LONG, to_padded_matrix, quantize
from meterlab.runtime import ensure_checkpoint_dir

BIN_BITS = 8
BINS = 1 << BIN_BITS
TILE_SCORES = 1 << 19
# A score is bounded by the product of the two norms. This margin allows for floating-point error in the norms.
NORM_MARGIN = 1 + 1e-9

BEST_MATCHES_SQL = """
WITH vectors AS (
    SELECT row_number() OVER () AS row_no, vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.row_no, q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches by quantized inner product for each embedding whose id is divisible by 20."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_k(vectors, vectors.where(col("vec_id") % 20 == 0), k=20)


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 20, block_cells: int = 1 << 21
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are broken by ascending
    ``vec_id``, and a query never matches its own id. If there are fewer than ``k`` candidates, all are returned.
    Neither candidates nor queries are deduplicated. Shorter vectors, including empty ones, are zero-padded.
    Rows with a null id, vector or component are dropped. Scores are exact for components of any magnitude, and
    the job fails only if a score in the result overflows a long. Empty input produces an empty result.

    Queries are sent to the tasks in blocks of about ``block_cells`` components and histogram bins.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors = _filter_valid_vectors(vectors).checkpoint()
    max_norm = vectors.agg(F.max("norm")).first()[0] or 0.0
    bin_window = Window.partitionBy("query").orderBy(desc("bin"))
    rank_window = Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    overflow_error = raise_error(
        format_string(
            "The score of %s and %s is too large for a long.", "query_id", "vec_id"
        )
    )

    results = []
    for query_table in iter_query_blocks(
        _filter_valid_vectors(queries), size("vector") + BINS + k, block_cells
    ):
        block = _QueryBlock(query_table, max_norm, k)
        while block.shift.any():
            # One row per query in the block: the highest bin with at least k scores in or above it.
            kth_bins = (
                vectors.mapInArrow(block.histograms, "query int, bin int, n bigint")
                .groupBy("query", "bin")
                .agg(F.sum("n").alias("n"))
                .withColumn("reached", F.sum("n").over(bin_window))
                .where(col("reached") >= k)
                .groupBy("query")
                .agg(F.max("bin").alias("bin"))
            )
            block.narrow(kth_bins.toArrow())
        results.append(
            vectors.mapInArrow(
                block.matches, "query int, query_id bigint, vec_id bigint, score bigint"
            )
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .where(col("rank") <= k)
            .withColumn(
                "score",
                when(F.abs("score") < MAX_LONG, col("score")).otherwise(overflow_error),
            )
            .checkpoint()
        )
    return functools.reduce(lambda acc, df: acc.unionByName(df), results)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop rows with a null id, vector or component, and add each vector's L2 ``norm``."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors.select(
        col("vec_id").cast("long"),
        col("vector").cast("array<bigint>"),
        sqrt(squared_norm).alias("norm"),
    ).dropna()


class _QueryBlock:
    """A block of queries, each with a search range ``[low, low + 2 ** shift)`` that contains its k-th score."""

    def __init__(self, table: pa.Table, max_norm: float, k: int):
        vectors = table["vector"].combine_chunks()
        self.k = k
        self.ids = table["vec_id"].to_numpy()
        self.norms = table["norm"].to_numpy() * NORM_MARGIN
        score_bound = np.minimum(self.norms * max_norm + 1, 2.0**62)
        self.low = np.where(
            score_bound < 2.0**62, -score_bound.astype(np.int64), -MAX_LONG
        )
        self.shift = np.frexp(2 * score_bound)[1].astype(np.int64)
        # Components beyond the longest query's length would only be multiplied by zero.
        self.matrix = to_padded_matrix(
            vectors, vectors.value_lengths().to_numpy().max(initial=0)
        )

    def narrow(self, kth_bins: pa.Table) -> None:
        """Narrow each range to its bin. Queries without a bin (fewer than k candidates) keep their lower bound."""
        self.shift = np.maximum(self.shift - BIN_BITS, 0)
        query_idx = kth_bins["query"].to_numpy()
        self.low[query_idx] += (
            kth_bins["bin"].to_numpy().astype(np.int64) << self.shift[query_idx]
        )

    def histograms(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's histograms. Bins below the local k-th score can't hold the global one and are omitted."""
        counts = np.zeros((len(self.ids), BINS + 1), np.int64)
        bin_shift = np.maximum(self.shift - BIN_BITS, 0).astype(np.uint64)
        for query_idx, _, scores in self._scores_in_reach(batches):
            bins = np.minimum(
                (scores - self.low[query_idx]).view(np.uint64) >> bin_shift[query_idx],
                BINS,
            )
            np.add.at(counts.ravel(), query_idx * (BINS + 1) + bins.view(np.int64), 1)
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bins = np.nonzero((counts > 0) & (counts_above < self.k))
        yield pa.record_batch(
            {
                "query": np.int32(query_idx),
                "bin": np.int32(bins),
                "n": counts[query_idx, bins],
            }
        )

    def matches(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's candidates at or above each query's k-th score, pruning ties to the smallest ids."""
        query_idx = ids = scores = np.zeros(0, np.int64)
        for candidates in self._scores_in_reach(batches):
            query_idx, ids, scores = map(
                np.concatenate, zip((query_idx, ids, scores), candidates)
            )
            if len(query_idx) > self.k * len(self.ids):
                order = np.lexsort((ids, -scores, query_idx))
                order = order[
                    np.arange(len(order))
                    - np.searchsorted(query_idx[order], query_idx[order])
                    < self.k
                ]
                query_idx = query_idx[order]
                ids = ids[order]
                scores = scores[order]
        columns = {
            "query": np.int32(query_idx),
            "query_id": self.ids[query_idx],
            "vec_id": ids,
            "score": scores,
        }
        yield pa.record_batch(columns)

    def _scores_in_reach(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Score all pairs in tiles and yield (query index, vector id, score) at or above each query's lower bound."""
        tile_size = max(1, TILE_SCORES // max(1, *self.matrix.shape))
        query_matrix = self.matrix.astype(np.float64)
        for batch in batches:
            for start in range(0, len(batch), tile_size):
                tile = batch.slice(start, tile_size)
                ids = tile["vec_id"].to_numpy()
                norms = tile["norm"].to_numpy()
                vectors = to_padded_matrix(tile["vector"], self.matrix.shape[1])
                scores = self._made_exact(
                    query_matrix @ vectors.astype(np.float64).T, vectors, norms
                )
                flat_idx = np.flatnonzero(
                    (scores >= self.low[:, None]) & (self.ids[:, None] != ids)
                )
                query_idx = flat_idx // len(ids)
                yield query_idx, ids[flat_idx - query_idx * len(ids)], scores.ravel()[
                    flat_idx
                ].astype(np.int64)

    def _made_exact(
        self, scores: np.ndarray, vectors: np.ndarray, norms: np.ndarray
    ) -> np.ndarray:
        """Recompute scores in integer arithmetic if they could reach 2 ** 53, where doubles lose precision.

        Scores that overflow a long are clamped to its range, which preserves their order relative to other scores.
        """
        rows = np.flatnonzero(self.norms * norms.max() >= 2**53)
        if not len(rows):
            return scores
        columns = np.flatnonzero(self.norms.max() * norms >= 2**53)
        exact_dtype = np.int64 if self.norms.max() * norms.max() < 2**63 else object
        products = (
            self.matrix[rows].astype(exact_dtype)
            @ vectors[columns].astype(exact_dtype).T
        )
        scores = scores.clip(-(2**53), 2**53).astype(np.int64)
        scores[np.ix_(rows, columns)] = products.clip(-MAX_LONG, MAX_LONG)
        return scores
