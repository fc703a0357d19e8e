"""Test repeated passage removal against a brute-force, sliding-window reference implementation."""

import hashlib
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from meterlab.llm import arrays, repeats
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_prose,
)


def reference_remove_repeats(texts, window):
    """Return the removed spans and retained bytes for each text. Texts must be in corpus order."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            is_removed[start : start + window] |= data[start : start + window] in seen
            seen.add(data[start : start + window])
        boundaries = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                list(zip(boundaries[::2], boundaries[1::2])),
                bytes(itertools.compress(data, ~is_removed)),
            )
        )
    return results


def collect_repeats(spark, texts, **options):
    docs_df = spark.createDataFrame(
        random.Random(0).sample(list(enumerate(texts)), len(texts)), DOCUMENTS_SCHEMA
    )
    rows = sorted(repeats.find_repeats(docs_df, **options).collect())
    assert all(row.n_bytes - row.n_removed == len(row.kept) for row in rows)
    return [(row.spans, row.kept) for row in rows]


def test_suffix_arrays_are_sorted():
    for symbols in (
        [],
        [0],
        [1] * 200,
        [0, 1] * 90,
        np.random.default_rng(0).integers(0, 3, 500).tolist(),
    ):
        expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
        assert (
            arrays.build_suffix_array(np.array(symbols, np.int64)).tolist() == expected
        )


@pytest.mark.parametrize("depth", [1, 2, 3, 12, 33, 100, 250])
def test_bwt_merge_returns_suffix_order_and_lcp_array(depth):
    rng = random.Random(3)
    shards = [bytes(rng.choices(b"ab", k=size)) + b"\0" for size in (60, 1, 45)] + [
        b"a" * 30 + b"\0"
    ] * 2
    passage = bytes(rng.choices(b"abc", k=300))
    shards += [
        passage + b"\0",
        passage[40:280] + b"d" + passage[:70] + b"\0",
        b"ab" * 150 + passage + b"\0",
    ]
    rows = [
        (shard[start:], shard[start - 1])
        for shard in shards
        for start in np.argsort(_suffixes(shard))
    ]
    transforms = np.split(
        np.array([prev_byte for _, prev_byte in rows], np.uint8),
        np.cumsum(list(map(len, shards)))[:-1],
    )
    interleave, lcp = repeats.merge_transforms(transforms, depth)
    merged = [rows[index][0].rstrip(b"\0")[:depth] for index in interleave]
    assert sorted(interleave) == list(range(len(rows))) and merged == sorted(merged)
    assert lcp[1:].tolist() == [
        len(os.path.commonprefix(pair)) for pair in itertools.pairwise(merged)
    ]


def _suffixes(text):
    return np.array([text[start:] for start in range(len(text))], object)


def test_computes_bwt_per_text():
    texts = [b"banana", b"", b"banana", b"ab" * 70, generate_prose(1, 300).encode()]
    terminated_texts = [bytes(byte + 1 for byte in text) + b"\0" for text in texts]
    expected = [
        bytes(text[start - 1] for start in np.argsort(_suffixes(text)))
        for text in terminated_texts
    ]
    assert repeats.transform(pa.array(texts)).to_pylist() == expected


def test_removes_only_repeats_found_by_bwt_merge(spark, monkeypatch):
    def merge_without_matches(transforms, depth):
        return np.arange(size := sum(map(len, transforms))), np.zeros(size)

    monkeypatch.setattr(repeats, "merge_transforms", merge_without_matches)
    texts = [
        generate_prose(1, 900),
        generate_prose(1, 900),
        f"{generate_prose(2, 30)} {generate_prose(1, 60)}",
        "z" * 300,
    ]
    assert collect_repeats(spark, texts) == [([], text.encode()) for text in texts]


@pytest.mark.parametrize("max_group_pieces", [2048, 2])
def test_removes_duplicate_texts_shared_passages_and_periodic_repeats(
    spark, max_group_pieces
):
    passage = generate_prose(1, 60)
    line = generate_prose(2, 12)
    long_text = generate_prose(3, 250_000, vocabulary=10**5)
    texts = [
        f"{generate_prose(seed, 30)} {passage[seed % 50 :]} {generate_prose(-seed, 9)} {line}"
        for seed in range(10, 70)
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 9000, 4),
        passage[:99],
        passage[:100],
        passage[100:],
        "z" * 100,
        "z" * 101,
    ]
    texts += EDGE_CASE_TEXTS + EDGE_CASE_TEXTS
    assert collect_repeats(
        spark, texts, max_group_pieces=max_group_pieces
    ) == reference_remove_repeats(texts, 100)


@pytest.mark.parametrize("window", [1, 11])
def test_matches_reference_on_binary_alphabet(spark, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(50)]
    assert collect_repeats(
        spark, texts, min_bytes=window, max_group_pieces=20
    ) == reference_remove_repeats(texts, window)


def test_handles_edge_case_ids_extra_columns_and_utf8_boundaries(spark):
    shared = "-shared part-"
    docs = [
        (None, f"x{shared}"),
        (9, f"é{shared}é"),
        (9, f"é{shared}é"),
        (12, f"©{shared}è"),
        (-1, None),
    ]
    docs_df = spark.createDataFrame(docs, DOCUMENTS_SCHEMA).withColumns(
        {name: lit(name) for name in ("doc", "row", "kept")}
    )
    result_df = repeats.find_repeats(docs_df, min_bytes=8, whole_characters=True)
    assert result_df.columns == [
        "doc_id",
        "text",
        "doc",
        "row",
        "n_bytes",
        "n_removed",
        "spans",
        "kept",
    ]
    retained_texts = [
        row.kept.decode() for row in result_df.orderBy("doc_id").collect()
    ]
    assert retained_texts == ["x", "", f"é{shared}é", f"é{shared}é", "©è"]


def test_handles_empty_table(spark):
    assert collect_repeats(spark, []) == []


def test_query_matches_reference_on_sample_documents(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    rows = sorted(repeats.repeated_passages(spark, data_dir).collect())
    for row, (spans, retained_bytes) in zip(
        rows, reference_remove_repeats(docs["text"].to_pylist(), 100), strict=True
    ):
        n_removed = sum(end - start for start, end in spans)
        assert row[1:] == (
            len(retained_bytes) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
