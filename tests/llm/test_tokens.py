"""Tests for byte-level BPE and token counts, using tiktoken and SentencePiece as references."""

import base64
import hashlib
import itertools
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tiktoken

from meterlab.llm import bpe, token_counts
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_prose

TEXTS = [*EDGE_CASE_TEXTS, generate_prose(1, 60_000), "x" * 5000, EDGE_CASE_TEXTS[5]]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)


@pytest.fixture(scope="module")
def byte_vocabulary(ranks_path):
    return bpe.ByteVocabulary.load(ranks_path)


@pytest.fixture(scope="module")
def encoding(ranks_path):
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def piece_vocabulary():
    return token_counts.PieceVocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)
    )


@pytest.fixture(scope="module")
def piece_model():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)
    )


def generate_random_texts(count):
    rng = random.Random(5)
    fragments = [
        *"aabe ti  no'sST.,!0123\n\t\r\x00\x1c\x85\xa0éßЖ中▁ 🙂",
        "the",
        "ing",
        "    ",
        "'ll",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count)]


def test_encoding_matches_tiktoken_on_random_texts(byte_vocabulary, encoding):
    texts = generate_random_texts(3000) + [
        f"a{chr(code_point)}b {chr(code_point)}1" for code_point in range(0x800)
    ]
    assert byte_vocabulary.encode(pa.array(texts)).to_pylist() == [
        encoding.encode_ordinary(text) for text in texts
    ]


def test_pretokenization_matches_tiktoken_across_unicode():
    # These synthetic ranks merge a letter, digit or symbol with any byte, so the token IDs reveal split boundaries.
    tokens = [bytes([byte]) for byte in range(256)] + [
        bytes([first, byte]) for first in b"a1!" for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "pairs", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    characters = map(
        chr, [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE1000)]
    )
    texts = [
        "".join(f"a{char}1{char}!{char}" for char in batch)
        for batch in itertools.batched(characters, 64)
    ]
    encoded = bpe.ByteVocabulary(ranks).encode(pa.array(texts)).to_pylist()
    assert [
        ascii(text[1])
        for text, ids in zip(texts, encoded)
        if ids != reference.encode_ordinary(text)
    ] == []


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_preserves_edge_case_rows(spark, byte_vocabulary, encoding, packed):
    rows = [(index, None, text, "stale", "dotted") for index, text in enumerate(TEXTS)]
    docs_df = spark.createDataFrame(
        rows, "place int, doc_id bigint, text string, N_Tokens string, `a.b` string"
    )
    result_df = bpe.decode(
        bpe.encode(docs_df, byte_vocabulary, packed), byte_vocabulary
    )
    assert result_df.columns == [
        "place",
        "doc_id",
        "a.b",
        "token_ids",
        "n_tokens",
        "decoded",
    ]
    for row, text in zip(sorted(result_df.collect()), TEXTS, strict=True):
        ids = encoding.encode_ordinary(text or "")
        assert row.token_ids == (np.array(ids, "<u4").tobytes() if packed else ids)
        assert (row.n_tokens, row.decoded) == (len(ids), (text or "").encode())


def test_unknown_ids_decode_to_null(spark, byte_vocabulary, encoding):
    id_lists = [
        encoding.encode_ordinary("hi there"),
        [],
        None,
        [5, None],
        [10**6],
        [-1],
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "place int, token_ids array<int>"
    )
    decoded = [
        row.decoded
        for row in bpe.decode(encoded_df, byte_vocabulary).orderBy("place").collect()
    ]
    assert decoded == [b"hi there", b"", b"", None, None, None]


def test_prefix_counts_match_sentencepiece(piece_vocabulary, piece_model):
    texts = generate_random_texts(400) + [
        text for text in EDGE_CASE_TEXTS if text is not None
    ]
    counts, offsets = piece_vocabulary.prefix_counts(texts)
    for text, text_counts in zip(texts, np.split(counts, offsets[1:-1]), strict=True):
        assert text_counts.tolist() == [
            len(piece_model.encode(text[:end])) for end in range(len(text) + 1)
        ]


def test_token_counts_and_budgets_on_edge_case_rows(
    spark, piece_vocabulary, piece_model
):
    rows = [(index, None, text, "stale") for index, text in enumerate(TEXTS)]
    docs_df = spark.createDataFrame(
        rows, "place int, doc_id bigint, text string, n_bytes string"
    )
    budgets = [0, 5, 4096]
    for row in token_counts.count_tokens(
        docs_df, piece_vocabulary, budgets, keep_table=True
    ).collect():
        text = TEXTS[row.place] or ""
        assert (row.n_bytes, row.n_tokens) == (
            len(text.encode()),
            len(piece_model.encode(text)),
        )
        for budget, prefix_length in zip(budgets, row.fitting_chars, strict=True):
            assert len(piece_model.encode(text[:prefix_length])) <= budget
            assert all(
                count > budget for count in row.prefix_counts[prefix_length + 1 :]
            )


def test_empty_input_returns_no_rows(spark, byte_vocabulary, piece_vocabulary):
    empty_df = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    assert (
        bpe.decode(bpe.encode(empty_df, byte_vocabulary), byte_vocabulary).collect()
        == []
    )
    assert token_counts.count_tokens(empty_df, piece_vocabulary).collect() == []


def test_queries_match_reference_on_sample_documents(
    spark, data_dir, encoding, piece_model
):
    docs = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    bpe_rows = sorted(bpe.bpe_round_trip(spark, data_dir).collect())
    count_rows = sorted(token_counts.token_counts(spark, data_dir).collect())
    for doc, bpe_row, count_row in zip(docs, bpe_rows, count_rows, strict=True):
        ids, n_pieces = np.array(encoding.encode_ordinary(doc["text"]), "<u4"), len(
            piece_model.encode(doc["text"])
        )
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (ids.tobytes(), doc["text"].encode())
        ]
        assert bpe_row == (doc["doc_id"], len(ids), *digests)
        assert count_row[:4] == (
            doc["doc_id"],
            len(doc["text"].encode()),
            n_pieces,
            n_pieces > 4096,
        )
