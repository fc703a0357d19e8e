"""Test near-duplicate detection against a brute-force, all-pairs reference implementation."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from meterlab.llm import near_duplicates
from meterlab.llm.near_duplicates import SimilarityConfig
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_prose,
)


def reference_near_duplicates(docs, shingle_words):
    shingle_sets = []
    for _, text in docs:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_words])
                for start in range(max(len(words) - shingle_words + 1, bool(words)))
            }
        )
    components = list(range(len(docs)))
    for a, b in itertools.combinations(range(len(docs)), 2):
        if (
            components[a] != components[b]
            and shingle_sets[a]
            and 100 * len(shingle_sets[a] & shingle_sets[b])
            >= 80 * len(shingle_sets[a] | shingle_sets[b])
        ):
            components = [
                components[a] if component == components[b] else component
                for component in components
            ]
    rows = []
    for (doc_id, _), shingles, component in zip(docs, shingle_sets, components):
        member_ids = [
            other_id
            for (other_id, _), other_component in zip(docs, components)
            if other_component == component and other_id is not None
        ]
        rows.append(
            (
                doc_id,
                len(shingles),
                min(member_ids, default=None),
                doc_id == min(member_ids, default=None),
            )
        )
    return Counter(rows)


def make_near_duplicate_corpus():
    """Build a corpus with clusters near the similarity threshold, a chain of edits, and texts sharing a long passage."""
    original = generate_prose(1, 200)
    passage = generate_prose(2, 120)
    texts = [replace_random_words(original, seed % 7, seed) for seed in range(90)] + [
        original
    ] * 30
    texts += itertools.accumulate(
        range(40),
        lambda text, seed: replace_random_words(text, 3, seed),
        initial=generate_prose(3, 150),
    )
    texts += [
        f"{passage} {generate_prose(seed, 8 + seed % 40)}" for seed in range(100, 190)
    ]
    texts += [
        replace_random_words(generate_prose(4, 100), 1 + seed % 3, seed)
        for seed in range(200, 240)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, 1000))


def test_near_duplicate_groups_match_reference(spark):
    long_text = generate_prose(5, 30_000)
    docs = make_near_duplicate_corpus() + list(
        enumerate(
            EDGE_CASE_TEXTS
            + EDGE_CASE_TEXTS
            + ["A", "a b", "A\tB", long_text, replace_random_words(long_text, 200, 6)]
        )
    )
    docs += [
        (None, "a b"),
        (None, "only under no id"),
        (None, None),
        (50, "twice"),
        (50, "twice"),
        (50, "other"),
    ]
    conflicting_columns = {name: lit(name) for name in ("kept", "digest", "row")}
    docs_df = spark.createDataFrame(docs, DOCUMENTS_SCHEMA).withColumns(
        conflicting_columns
    )
    result_df = near_duplicates.find_near_duplicates(
        docs_df, SimilarityConfig(shingle_words=4)
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "digest",
        "row",
        "n_shingles",
        "component_id",
        "kept",
    ]
    assert Counter(
        map(tuple, result_df.drop("text", "digest", "row").collect())
    ) == reference_near_duplicates(docs, 4)


def test_few_initial_candidates_and_small_tiles_preserve_recall(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 1500)
    docs = make_near_duplicate_corpus()
    result_df = near_duplicates.find_near_duplicates(
        spark.createDataFrame(docs, DOCUMENTS_SCHEMA),
        SimilarityConfig(first_partners=1),
    )
    assert Counter(
        map(tuple, result_df.drop("text").collect())
    ) == reference_near_duplicates(docs, 5)


@pytest.fixture
def compared(monkeypatch):
    """Record the candidate pairs whose full shingle sets are compared, as one list per `_confirm` call."""
    pairs_per_call = []
    original_confirm = near_duplicates._confirm

    def spy_confirm(pairs, *args):
        pairs_per_call.append(list(map(frozenset, pairs.collect())))
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", spy_confirm)
    return pairs_per_call


def test_merges_large_components_without_comparing_all_pairs(spark, compared):
    passage = generate_prose(7, 40)
    rows = [
        (0, node, node % 2, f"{passage} own{node}".encode()) for node in range(2000)
    ]
    nodes_df = spark.createDataFrame(
        rows, "bucket bigint, node bigint, component bigint, text binary"
    )
    input_dfs = (
        nodes_df.select("node", "component"),
        nodes_df.drop("text"),
        nodes_df.select("node", "text"),
    )
    merged_df = near_duplicates._merge_linked_components(
        *input_dfs, SimilarityConfig(first_partners=4), compared=[]
    )
    assert [
        row["count"] for row in merged_df.groupBy("component").count().collect()
    ] == [2000]
    assert sum(map(len, compared)) < 10_000  # out of a million cross-component pairs


def test_templated_texts_need_few_comparisons_and_no_repeated_pairs(spark, compared):
    rng, docs = random.Random(0), []
    for doc_id in range(600):
        words = [
            f"w{position}-{rng.randrange(4) if position % 14 == 7 else ''}"
            for position in range(200)
        ]
        docs.append((doc_id, " ".join(words)))
    result_df = near_duplicates.find_near_duplicates(
        spark.createDataFrame(docs, DOCUMENTS_SCHEMA), SimilarityConfig(shingle_words=4)
    )
    assert Counter(
        map(tuple, result_df.drop("text").collect())
    ) == reference_near_duplicates(docs, 4)
    representative_pairs = compared[0]
    filtered_pairs = sum(compared[1:], [])
    assert len(representative_pairs) <= SimilarityConfig.bands * len(docs) and len(
        filtered_pairs
    ) < len(docs)
    assert max(Counter(representative_pairs + filtered_pairs).values()) == 1


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_group(spark):
    words = [f"w{i}" for i in range(40)]
    docs = [
        (2, " ".join(words[:14])),
        (1, " ".join(words[:12])),
    ]  # Jaccard similarity 8/10
    docs += [
        (3, " ".join(words[20:35])),
        (4, " ".join(words[20:32])),
    ]  # Jaccard similarity 8/11
    docs += [(5, "same"), (5, "same"), (None, "SAME"), (6, None), (7, ""), (8, "")]
    deduplicated_df = near_duplicates.drop_near_duplicates(
        spark.createDataFrame(docs, DOCUMENTS_SCHEMA)
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        1,
        3,
        4,
        5,
        6,
        7,
        8,
    ]


def test_minhash_estimates_jaccard_similarity():
    hashes = np.random.default_rng(1).integers(0, 2**64, 6000, np.uint64)
    flat_hashes = np.concatenate([hashes[:5000], hashes[1000:]])
    offsets = np.array([0, 5000, 10_000])
    signature_a, signature_b = near_duplicates.CirculantMinHash(
        2048, seed=3
    ).signatures(flat_hashes, offsets)
    assert abs(np.mean(signature_a == signature_b) - 4000 / 6000) < 0.04


def test_each_long_chain_forms_one_component(spark):
    edges_df = spark.range(3000).select(
        col("id").alias("node"), (col("id") + 2).alias("other")
    )
    components = near_duplicates.connected_components(edges_df).collect()
    assert (
        len(components) == 3002
        and len({(row.node % 2, row.component) for row in components}) == 2
    )
    assert len({row.component for row in components}) == 2


def test_many_iterations_on_long_chain_do_not_stall_query_planner(spark):
    edges_df = spark.range(300_000).select(
        col("id").alias("node"), (col("id") + 1).alias("other")
    )
    sizes_df = (
        near_duplicates.connected_components(edges_df).groupBy("component").count()
    )
    assert [row["count"] for row in sizes_df.collect()] == [300_001]


def test_handles_empty_table(spark):
    assert (
        near_duplicates.find_near_duplicates(
            spark.createDataFrame([], DOCUMENTS_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_reference_on_sample_documents(spark, data_dir):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]
    assert Counter(
        map(tuple, near_duplicates.near_duplicate_groups(spark, data_dir).collect())
    ) == reference_near_duplicates(docs, 4)
