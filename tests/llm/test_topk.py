"""Tests for exact top-k search against a brute-force reference."""

import math
import random

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, lit

from meterlab.llm import topk

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(vectors, queries, k):
    def filter_valid(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id is not None and vector is not None and None not in vector
        ]

    matches = []
    for query_id, query in filter_valid(queries):
        scores = [
            (-sum(x * y for x, y in zip(query, v)), vec_id)
            for vec_id, v in filter_valid(vectors)
            if vec_id != query_id
        ]
        matches += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(matches)


@pytest.mark.parametrize(("largest", "block_cells"), [(1, 1 << 21), (10**8, 1500)])
def test_top_k_handles_ties_duplicates_and_edge_cases(spark, largest, block_cells):
    rng = random.Random(largest)
    vectors = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(5)])
        for vec_id in range(150)
    ]
    vectors += [(vec_id, vectors[0][1]) for vec_id in range(150, 230)]
    vectors += [
        vectors[3],
        (None, [1] * 5),
        (300, None),
        (301, [1, None]),
        (302, []),
        (303, [largest] * 7),
    ]
    queries = vectors[:4] + vectors[-6:]
    vectors_df = spark.createDataFrame(vectors, VECTORS_SCHEMA).withColumns(
        {"score": lit("other"), "norm": lit(None)}
    )
    result_df = topk.top_k(
        vectors_df, spark.createDataFrame(queries, VECTORS_SCHEMA), 7, block_cells
    )
    assert sorted(result_df.collect()) == reference_top_k(vectors, queries, 7)


def test_large_vectors_raise_only_when_top_k_scores_overflow(spark):
    large_value = 64 * 3 * 10**7
    vectors = [
        (0, [large_value, 1, 0]),
        (1, [large_value + 1, -5, 0]),
        (2, [3, large_value, 0]),
        (3, [1, 2, 1]),
        (4, [-2, 1, 0]),
    ]
    vectors += [(5, [-(2**62), 0, 0]), (6, [-7, 0, 2**62 + 1])]
    vectors_df = spark.createDataFrame(vectors, VECTORS_SCHEMA)
    queries_df = vectors_df.where(col("vec_id") < 4)
    assert sorted(topk.top_k(vectors_df, queries_df, 3).collect()) == reference_top_k(
        vectors, vectors[:4], 3
    )
    with pytest.raises(Exception, match="too large for a long"):
        topk.top_k(vectors_df, queries_df, 6)


def test_fewer_than_k_candidates(spark):
    vectors_df = spark.createDataFrame(
        [(1, [2, 0]), (2, [-3, 1]), (3, [0, 0])], VECTORS_SCHEMA
    )
    query_df = vectors_df.where(col("vec_id") == 1)
    assert sorted(topk.top_k(vectors_df, query_df).collect()) == [
        (1, 1, 3, 0),
        (1, 2, 2, -6),
    ]
    assert topk.top_k(vectors_df.limit(0), query_df).collect() == []
    assert topk.top_k(vectors_df, vectors_df.limit(0)).collect() == []


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.5, -0.001, 0.0156, float("nan"), float("-inf"), None]
    quantized_df = spark.createDataFrame([(values,)], "v array<float>").select(
        topk.quantize(col("v"))
    )
    assert quantized_df.first()[0] == [32, -1, 0, None, None, None]
    with pytest.raises(Exception, match="too large for a long"):
        spark.range(1).select(topk.quantize(array(col("id") + 1e30))).collect()


def test_query_matches_sql_and_brute_force_reference(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(topk.BEST_MATCHES_SQL).fetchall()
    assert expected and sorted(topk.best_matches(spark, data_dir).collect()) == sorted(
        expected
    )
    rows = pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    vectors = [
        (row["vec_id"], [math.floor(64 * x) for x in row["embedding"]]) for row in rows
    ]
    assert sorted(expected) == reference_top_k(
        vectors, [row for row in vectors if row[0] % 20 == 0], 20
    )
