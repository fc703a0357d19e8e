"""Tests for spelling variant grouping against a brute-force pairwise reference. All words are synthetic."""

import os
import random
from collections import Counter

import numpy as np
from pyspark.sql.functions import lit

from meterlab.llm import spelling
from tests.llm.corpora import DOCUMENTS_SCHEMA

WORD_COUNTS_SCHEMA = "word string, n bigint"


def is_near(left, right):
    prefix_length = len(os.path.commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (left[1:] in (right, right[1:]) or left == right[1:])


def reference_spelling_corrections(counts):
    neighbours = {
        word: [other for other in counts if is_near(word, other)] for word in counts
    }
    best_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: candidate
        for word, candidate in best_neighbour.items()
        if counts[candidate] >= 10 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w in sorted(counts)
    ]


def make_dense_vocabulary():
    rng, counts = random.Random(0), {}
    for _ in range(400):
        counts["".join(rng.choices("abé日🙂", k=rng.randrange(7)))] = (
            10 ** rng.randrange(4)
        )
    return counts


def test_group_variants_handles_ties_chains_and_edge_cases(spark):
    long_word = "".join(random.Random(1).choices("xyz", k=20_000))
    counts = make_dense_vocabulary() | {"q" * size: 10**size for size in range(8, 19)}
    counts |= {
        long_word: 50,
        long_word[1:]: 5,
        long_word[:9000] + "w" + long_word[9001:]: 6,
        "nul\0": 20,
        "nul": 2,
    }
    rows = [*counts.items(), ("nul", 0), ("nul", None), (None, 3)]
    words_df = spark.createDataFrame(rows, WORD_COUNTS_SCHEMA).withColumns(
        {name: lit(name) for name in ("form", "other", "shard")}
    )
    assert sorted(
        spelling.group_variants(words_df).collect()
    ) == reference_spelling_corrections(counts)


def test_bloom_filter_false_positives_do_not_affect_results(spark, monkeypatch):
    counts = make_dense_vocabulary() | {
        f"shared{i:06}": 10 ** (i % 3) for i in range(450)
    }
    sizes = []
    original_broadcast = spelling._broadcast_filters
    monkeypatch.setattr(spelling, "BITS_PER_WORD", 4)
    monkeypatch.setattr(
        spelling,
        "_broadcast_filters",
        lambda words_df: sizes.append(words_df.count()) or original_broadcast(words_df),
    )
    result_df = spelling.group_variants(
        spark.createDataFrame(list(counts.items()), WORD_COUNTS_SCHEMA),
        max_filter_words=500,
    )
    assert sorted(result_df.collect()) == reference_spelling_corrections(counts)
    assert len(sizes) > 3 and max(sizes) <= 500


def test_bloom_filters_prune_candidates_before_shuffle(spark):
    rng = random.Random(2)
    counts = {
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)): 1 for _ in range(3000)
    }
    assert (
        spelling._find_candidate_neighbours(
            spark.createDataFrame(list(counts.items()), WORD_COUNTS_SCHEMA), 10_000
        ).count()
        < 300
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    members, non_members = np.split(
        np.random.default_rng(0).integers(0, 2**64, 550_000, np.uint64), [50_000]
    )
    bloom = spelling.BloomFilter.empty(len(members))
    bloom.add(members)
    assert (
        len(bloom.passing(members)) == len(members)
        and len(bloom.passing(non_members)) < len(non_members) / 2000
    )


def test_counts_words_across_full_text(spark):
    texts = [
        None,
        "",
        "Ébauche ébauche, ÉBAUCHE2ébauche",
        "short word " * 50_000 + "Lastword",
        "lastword_lonelyword",
    ]
    words_df = spelling.extract_words(
        spark.createDataFrame([(None, text) for text in texts], DOCUMENTS_SCHEMA), 7
    )
    assert Counter(dict(spelling.count_words(words_df).collect())) == Counter(
        {"Ébauche": 2, "ébauche": 2, "lastword": 2}
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        spelling.group_variants(spark.createDataFrame([], WORD_COUNTS_SCHEMA)).collect()
        == []
    )
