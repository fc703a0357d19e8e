"""Test language model scores against an in-memory reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit

from meterlab.llm import language_model
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose

DOCUMENTS_SCHEMA = "doc_id bigint, text string, test boolean"


def extract_trigrams(text):
    tokens = ["<begin>", "<begin>", *(text or "").encode().lower().split(), "<end>"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def reference_ngram_counts(texts):
    """Count n-grams, keyed by (context, token), and their contexts, keyed by (context, None)."""
    ngrams = (
        (trigram[2 - context_len : 2], trigram[2])
        for text in texts
        for trigram in extract_trigrams(text)
        for context_len in range(3)
    )
    return Counter(
        key for context, token in ngrams for key in ((context, token), (context, None))
    )


def reference_deleted_interpolation(train_texts, texts):
    """Score texts by deleted interpolation, fitting weights with exact expectation-maximisation over all held-out tokens."""
    counts = reference_ngram_counts(train_texts)
    vocab_size = sum(context == () and token is not None for context, token in counts)

    def estimate(trigram, excluded_counts):
        bucket, estimates = (0, 0), [1 / (vocab_size + 1)]
        for context_len in range(3):
            context = (trigram[2 - context_len : 2], None)
            ngram = (trigram[2 - context_len : 2], trigram[2])
            if context_count := counts[context] - excluded_counts[context]:
                bucket = (
                    context_len + 1,
                    context_count.bit_length() if context_len else 0,
                )
                estimates.append(
                    (counts[ngram] - excluded_counts[ngram]) / context_count
                )
        return bucket, estimates

    held_out, weights = defaultdict(list), {}
    for text in train_texts:
        doc_counts = reference_ngram_counts([text])
        for trigram in extract_trigrams(text):
            bucket, estimates = estimate(trigram, doc_counts)
            held_out[bucket].append(estimates)
    for bucket, estimates in sorted(held_out.items()):
        estimates, weights[bucket] = np.array(estimates), np.full(
            bucket[0] + 1, 1 / (bucket[0] + 1)
        )
        for _ in range(500):
            expected_counts = (
                weights[bucket] * (estimates.T @ (1 / (estimates @ weights[bucket])))
                + 1
            )
            weights[bucket] = expected_counts / expected_counts.sum()

    def score_text(text, excluded_counts):
        log_prob = 0.0
        for trigram in extract_trigrams(text):
            bucket, estimates = estimate(trigram, excluded_counts)
            nearest_bucket = min(
                (other for other in weights if other[0] == bucket[0]),
                key=lambda b: abs(b[1] - bucket[1]),
            )
            log_prob += math.log10(weights[nearest_bucket] @ estimates)
        return log_prob

    for text, is_train in texts:
        unigram_counts = [counts[(), trigram[2]] for trigram in extract_trigrams(text)]
        base_score = sum(
            math.log10((count + 1) / (counts[(), None] + vocab_size + 1))
            for count in unigram_counts
        )
        unseen_score = score_text(text, reference_ngram_counts([text] * is_train))
        yield len(unigram_counts), sum(map(bool, unigram_counts)), counts[
            (), None
        ], base_score, score_text(text, Counter()), unseen_score


def phrased(seed):
    """Generate text from a fixed set of phrases, so each word strongly predicts the next."""
    rng = random.Random(seed)
    return " ".join(
        generate_prose(rng.randrange(60), 5) for _ in range(rng.randrange(3, 30))
    )


@pytest.fixture(scope="module")
def corpus():
    texts = [
        *map(phrased, range(150)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(1, 8000),
    ]
    return [
        (doc_id, text, None if doc_id == 3 else doc_id % 5 == 0)
        for doc_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def scores(spark, corpus):
    docs_df = spark.createDataFrame(corpus, DOCUMENTS_SCHEMA).withColumns(
        {"score": lit("stale"), "trains": lit(0)}
    )
    return sorted(language_model.score_texts(docs_df, col("test")).collect())


@pytest.fixture(scope="module")
def by_dictionaries(corpus):
    train_texts = [text for _, text, is_test in corpus if not is_test]
    return list(
        reference_deleted_interpolation(
            train_texts, [(text, not is_test) for _, text, is_test in corpus]
        )
    )


def test_scores_match_reference(corpus, scores, by_dictionaries):
    for (
        row,
        (doc_id, _, is_test),
        (*token_counts, base_score, score, unseen_score),
    ) in zip(scores, corpus, by_dictionaries, strict=True):
        assert row[:5] == (doc_id, bool(is_test), *token_counts)
        assert row.base_score == pytest.approx(base_score, rel=1e-12)
        # The weights differ slightly because the Spark job aggregates held-out tokens by quantised ratios.
        assert row[-2:] == pytest.approx((score, unseen_score), abs=0.01 * row.n_tokens)


def test_finer_ratio_quantisation_approaches_exact_weights(
    spark, corpus, by_dictionaries
):
    result_df = language_model.score_texts(
        spark.createDataFrame(corpus, DOCUMENTS_SCHEMA),
        col("test"),
        passes=1,
        ratio_steps=128,
    )
    for row, expected in zip(sorted(result_df.collect()), by_dictionaries, strict=True):
        assert row[-2:] == pytest.approx(expected[-2:], abs=0.0002 * row.n_tokens)


def test_duplicates_have_highest_leave_one_out_scores(spark):
    texts = [generate_prose(seed, 80) for seed in [*range(100), *range(5)]]
    docs_df = spark.createDataFrame(
        [(doc_id, text, False) for doc_id, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    top_rows = (
        language_model.score_texts(docs_df, col("test"), passes=1)
        .orderBy(desc("unseen_score"))
        .take(11)
    )
    assert {row.doc_id % 100 for row in top_rows[:10]} == set(range(5))
    assert top_rows[9].unseen_score > 0.6 * top_rows[10].unseen_score


def test_multilevel_exchange_limits_fan_out_and_preserves_scores(
    spark, corpus, scores, monkeypatch
):
    monkeypatch.setattr(language_model, "FAN_OUT", 4)
    monkeypatch.setattr(language_model, "NGRAMS_PER_RANGE", 1000)
    max_request_counts = []
    original_exchange = language_model._exchange

    def spy_exchange(requests, span, fan_out, *args):
        sender_keys = "shard", (
            floor(col("hash_range") / fan_out)
            if max_request_counts
            else lit("all ranges")
        )
        max_request_counts.append(
            requests.groupBy(*sender_keys).count().agg(F.max("count")).first()[0]
        )
        return original_exchange(requests, span, fan_out, *args)

    monkeypatch.setattr(language_model, "_exchange", spy_exchange)
    result_df = language_model.score_texts(
        spark.createDataFrame(corpus, DOCUMENTS_SCHEMA),
        col("test"),
        shard_bytes=2000,
        passes=1,
    )
    assert sorted(result_df.collect()) == scores and max_request_counts == [4, 4, 4]


def test_context_improves_held_out_scores(scores):
    held_out_rows = [row for row in scores[:150] if row.held_out]
    assert sum(row.score for row in held_out_rows) > 0.5 * sum(
        row.base_score for row in held_out_rows
    )


def test_scores_are_independent_of_sharding_and_passes(spark, corpus, scores):
    docs_df = spark.createDataFrame(corpus[::-1], DOCUMENTS_SCHEMA)
    assert (
        sorted(
            language_model.score_texts(
                docs_df, col("test"), shard_bytes=2000, passes=1
            ).collect()
        )
        == scores
    )


def test_handles_empty_training_set(spark):
    docs_df = spark.createDataFrame([(None, "two words", True)], DOCUMENTS_SCHEMA)
    assert language_model.score_texts(docs_df, col("test"), passes=1).collect() == [
        (None, True, 3, 0, 0, 0, 0, 0)
    ]
    assert (
        language_model.score_texts(docs_df.limit(0), col("test"), passes=1).collect()
        == []
    )


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    rows = language_model.language_model_scores(spark, data_dir).collect()
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
