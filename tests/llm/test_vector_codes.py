"""Tests for product quantization against a brute-force nearest-centroid reference."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from meterlab.llm.vector_codes import (
    OrchardSearch,
    decode_vectors,
    encode_vectors,
    fit_codebooks,
    vector_codes,
)

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_product_quantization(rows, parts, entries, rounds):
    """Return the codebooks and each vector's ID, code and squared error, skipping vectors that are or contain null."""
    rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if vector is not None and None not in vector
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    width = math.ceil(max(len(vector) for _, vector in rows) / parts)
    subspaces = [
        [(vector + [0] * parts * width)[width * part :][:width] for _, vector in rows]
        for part in range(parts)
    ]
    codebooks = [subvectors[:entries] for subvectors in subspaces]

    def find_nearest(point, codebook):
        return min(
            (sum((x - y) ** 2 for x, y in zip(point, centroid)), index)
            for index, centroid in enumerate(codebook)
        )

    for _ in range(rounds):
        for codebook, subvectors in zip(codebooks, subspaces):
            assignments = [find_nearest(point, codebook)[1] for point in subvectors]
            for index in set(assignments):
                members = [
                    point
                    for point, assignment in zip(subvectors, assignments)
                    if assignment == index
                ]
                codebook[index] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
    matches_by_vector = zip(
        *(
            [find_nearest(point, codebook) for point in subvectors]
            for codebook, subvectors in zip(codebooks, subspaces)
        )
    )
    return codebooks, [
        (vec_id, bytes(i for _, i in matches), sum(d for d, _ in matches))
        for (vec_id, _), matches in zip(rows, matches_by_vector)
    ]


@pytest.mark.parametrize(
    ("largest", "width", "size"),
    [(1, 2, 40), (3, 4, 64), (500, 4, 64), (500, 20, 9), (9, 3, 1)],
)
def test_orchard_search_returns_nearest_centroid_with_lowest_index(
    largest, width, size
):
    centroids, points = np.split(
        np.random.default_rng(size).integers(
            -largest, largest + 1, (size + 900, width)
        ),
        [size],
    )
    nearest_indices, min_distances, _ = OrchardSearch(centroids).nearest(points)
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert (nearest_indices == distances.argmin(axis=1)).all() and (
        min_distances == distances.min(axis=1)
    ).all()


def test_orchard_search_prunes_most_centroids():
    centroids, points = np.split(
        np.random.default_rng(0).normal(0, 30, (2256, 4)).astype(np.int64), [256]
    )
    assert OrchardSearch(centroids).nearest(points)[2].mean() < 0.2


@pytest.mark.parametrize("offset", [0, 2**62])
def test_quantization_handles_ties_duplicates_and_edge_cases(spark, offset):
    rng = random.Random(1)
    rows = [
        (vec_id, [offset + rng.randint(-3, 3) for _ in range(8)])
        for vec_id in range(10, 130)
    ]
    rows += [
        (1, rows[0][1]),
        (1, rows[1][1]),
        rows[2],
        (None, rows[3][1]),
        (2, None),
        (3, [1, None]),
    ]
    rows += [(4, []), (5, rows[4][1][:3])]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(
        {"error": lit("stale"), "cell": lit(None).cast("int")}
    )
    expected_codebooks, expected_codes = reference_product_quantization(
        rows, parts=3, entries=12, rounds=2
    )
    codebooks = fit_codebooks(vectors_df.repartition(3), parts=3, entries=12, rounds=2)
    encoded_df = encode_vectors(vectors_df, codebooks)
    assert codebooks.tolist() == expected_codebooks and encoded_df.columns == [
        "vec_id",
        "cell",
        "code",
        "error",
    ]
    assert Counter(map(tuple, encoded_df.drop("cell").collect())) == Counter(
        expected_codes
    )


def test_encoding_handles_small_empty_and_invalid_inputs(spark):
    rows = [(1, [5, -6, 7, 8]), (2, [0, 1, -2, 3])]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    codebooks = fit_codebooks(vectors_df, parts=2)
    assert (
        sorted(
            decode_vectors(encode_vectors(vectors_df, codebooks), codebooks)
            .select(vectors_df.columns)
            .collect()
        )
        == rows
    )
    assert (
        encode_vectors(
            vectors_df.limit(0), fit_codebooks(vectors_df.limit(0))
        ).collect()
        == []
    )
    for vector, message in (
        ([1] * 5, "at most 4 components"),
        ([2**40] * 4, "too large for a long"),
    ):
        with pytest.raises(Exception, match=message):
            encode_vectors(
                spark.createDataFrame([(3, vector)], VECTORS_SCHEMA), codebooks
            ).collect()


def test_query_matches_reference_and_skips_invalid_embeddings(
    spark, data_dir, tmp_path
):
    sample = pq.read_table(f"{data_dir}/embeddings.parquet")
    rows = sample.to_pylist()
    for row, value in zip(rows[3:], [math.nan, -math.inf, None]):
        row["embedding"][7] = value
    rows[1]["embedding"] = rows[10]["label"] = rows[11]["label"] = None
    pq.write_table(
        pa.Table.from_pylist(rows, sample.schema), tmp_path / "embeddings.parquet"
    )

    valid_rows = {
        row["vec_id"]: row
        for index, row in enumerate(rows)
        if index not in (1, 3, 4, 5)
    }
    vectors = [
        (vec_id, [math.floor(256 * x) for x in row["embedding"]])
        for vec_id, row in valid_rows.items()
    ]
    codebooks, encoded_rows = reference_product_quantization(
        vectors, parts=16, entries=64, rounds=2
    )
    error_by_label = Counter()
    for vec_id, _, error in encoded_rows:
        error_by_label[valid_rows[vec_id]["label"]] += error
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    expected = [
        (vec_id, code.hex(), error, error_by_label[valid_rows[vec_id]["label"]], digest)
        for vec_id, code, error in encoded_rows
    ]
    assert sorted(vector_codes(spark, str(tmp_path)).collect()) == expected
