"""Document quality scoring based on text content and source site.

Hashed words and byte trigrams are counted separately for texts labelled good and bad. A logistic regression scores
each text from the log-ratios of its n-gram frequencies in the two classes, plus a few text statistics. The good-class
counts also distinguish natural language from gibberish, which a sample of bad texts might not contain.

The text scores are then pooled by path and by host in a hierarchical model whose variances are estimated from the
corpus itself (empirical Bayes): a path with few documents is shrunk toward its host, and a host with few toward
the global prior. The leave-one-out site estimate is the prior for each document, and is updated with that document's
text score. Texts are never shuffled; all steps after feature extraction are grouped sums over narrow rows.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    exp,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    sqrt,
    struct,
    try_parse_url,
    var_pop,
    when,
    xxhash64,
)

from meterlab.llm import arrays
from meterlab.llm.texts import add_batch_columns, rebatch_by_size, split_words
from meterlab.runtime import ensure_checkpoint_dir, spread

# Probabilities are clipped to [EPSILON, 1 - EPSILON] so that log-odds and precisions stay finite.
EPSILON = 1e-6
HASH_BITS = 18
# Start offsets of the byte unigram, bigram, hashed trigram and hashed word buckets, then the total bucket count.
SINGLES, PAIRS, TRIPLES, WORDS, CELLS = itertools.accumulate(
    [0, 1 << 8, 1 << 16, 1 << HASH_BITS, 1 << HASH_BITS]
)
NGRAM_BATCH_BYTES = 1 << 17
# Smoothing weight: a context outweighs the lower-order model once its count exceeds this value.
CONTEXT_WEIGHT = 20.0
# Fraction of bytes assumed to be independent of their context even in good text, such as names and numbers.
OUTLIER_FRACTION = 0.1
# Prior log-odds that a text is natural language.
LANGUAGE_PRIOR = 9.0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, training on the labels of three quarters of them.

    The table has no URLs, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs = spread(
        spark.read.parquet(f"{data_dir}/documents.parquet").select(
            "doc_id", "text", "source", "lang"
        )
    )
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    scored = score_quality(
        docs, labels.where(~held_out), host=col("source"), path=col("lang")
    )
    return scored.withColumn("held_out", held_out)


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's lower-cased host, without ``www.``, and its first path segment; null if malformed."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_examples: int = 50_000,
) -> DataFrame:
    """Score each document's ``text`` and site, training on ``labels`` (``doc_id``, ``quality``).

    The classifier is fitted on at most ``max_examples`` labelled ids, sampled by hash. The good examples should
    cover the corpus's languages; a missing language that shares their alphabet may be classified as gibberish.

    Returns ``doc_id``, ``host``, ``path``, the classifier's ``text_score``, the leave-one-out posterior means
    ``host_score`` and ``path_score``, the combined ``score``, and ``kept`` (``score >= threshold``).
    If sites differ no more than expected by chance, ``score`` equals ``text_score``.

    Texts are never truncated; a text that is null or has no words gets the lowest ``text_score``.
    A null host or path is treated as empty. Every row is a separate document, including duplicates and null ids.
    Null labels are ignored, and conflicting ones count as good. Unless both classes are present, only gibberish
    detection applies. Other columns are ignored, and empty input returns no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    normalized = docs.select(
        "doc_id",
        coalesce(host.cast("string"), lit("")).alias("host"),
        coalesce(path.cast("string"), lit("")).alias("path"),
        coalesce("text", lit("")).alias("text"),
    )
    doc_labels = labels.groupBy("doc_id").agg(
        F.max((col("quality").cast("int") != 0).cast("int")).alias("label")
    )
    sample = (
        doc_labels.dropna().orderBy(xxhash64("doc_id")).limit(max_examples).checkpoint()
    )
    labelled = normalized.join(broadcast(sample), "doc_id", "left").fillna(
        {"label": -1}
    )
    score_batch = functools.partial(
        _score_ngrams, _count_ngrams(labelled.where(col("label") >= 0))
    )
    inputs = {"text": col("text"), "labels": array("label")}
    output_schema = "triples double, words double, order double"
    scored = _compute_text_scores(
        add_batch_columns(
            _add_text_features(labelled),
            inputs,
            output_schema,
            score_batch,
            ["text"],
            NGRAM_BATCH_BYTES,
        ).checkpoint()
    )
    return _pool_by_site(scored).withColumn("kept", col("score") >= threshold)


def _add_text_features(docs: DataFrame) -> DataFrame:
    """Add ``n_words`` and a ``measures`` struct of features that separate prose from menus, spam and repetition."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = docs.withColumns(
        {
            "words": array_remove(split(text, r"\s+"), ""),
            "lines": array_remove(split(text, "\n"), ""),
        }
    )
    n_chars, n_words, n_lines = (
        greatest(size, lit(1)) for size in (length(text), F.size(words), F.size(lines))
    )
    ratios = {
        "capitals": regexp_count(text, lit(r"\p{Lu}")) / n_chars,
        "digits": regexp_count(text, lit("[0-9]")) / n_chars,
        "symbols": regexp_count(text, lit(r"[!#$%&*+<=>@^_|~{}\[\]]")) / n_chars,
        "sentence_marks": regexp_count(text, lit("[.,;?]")) / n_words,
        "short_words": F.size(F.filter(words, lambda word: length(word) <= 3))
        / n_words,
        "repeated_words": 1 - F.size(array_distinct(words)) / n_words,
        "stutters": F.size(F.filter(words, lambda word, i: word == get(words, i + 1)))
        / n_words,
        "repeated_lines": 1 - F.size(array_distinct(lines)) / n_lines,
        "line_breaks": n_lines / n_words,
    }
    # Square-root and log transforms spread out the small values, where the decision boundary lies.
    features = [sqrt(ratio).alias(name) for name, ratio in ratios.items()]
    features += [
        log(n_words).alias("length"),
        log(n_chars / n_words).alias("word_length"),
    ]
    return tokenized.select(
        *docs.columns,
        F.size(words).alias("n_words"),
        struct(*features).alias("measures"),
    )


class _HashedNGrams:
    """Bucket indices for a batch of texts: one per word, and one per unigram, bigram and trigram ending at each byte."""

    def __init__(self, texts: pa.Array):
        (data, self.bounds), words = arrays.flatten_bytes(texts), split_words(texts)
        bigrams = self.previous(data.astype(np.int64)) << 8 | data
        trigram_hashes = arrays.mix64(
            (self.previous(bigrams) << 8 | data).view(np.uint64)
        )
        self.singles = SINGLES + data.astype(np.int64)
        self.pairs = PAIRS + bigrams
        self.triples = TRIPLES + (trigram_hashes >> 64 - HASH_BITS).view(np.int64)
        self.words = (
            WORDS
            + (words.vocabulary_hashes() >> 64 - HASH_BITS).view(np.int64)[words.codes]
        )
        self.word_bounds = words.bounds

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag per-byte ``values`` by one position, filling with 0 at the start of each text."""
        shifted = np.append(0, values)
        shifted[self.bounds] = 0
        return shifted[:-1]


def _count_ngrams(examples: DataFrame) -> np.ndarray:
    """Count n-grams per bucket and class: row 0 for bad texts, row 1 for good texts."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, CELLS), np.int64)
        for batch in rebatch_by_size(batches, NGRAM_BATCH_BYTES):
            for label, class_counts in enumerate(counts):
                ngrams = _HashedNGrams(
                    batch["text"].filter(batch["label"].to_numpy() == label)
                )
                np.add.at(
                    class_counts,
                    np.concatenate(
                        [ngrams.singles, ngrams.pairs, ngrams.triples, ngrams.words]
                    ),
                    1,
                )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = examples.select("text", "label").mapInArrow(
        count_partition, "cell bigint, n bigint"
    )
    buckets, totals = (
        column.to_numpy()
        for column in partial_counts.groupBy("cell").sum("n").toArrow().columns
    )
    return np.bincount(buckets, totals, 2 * CELLS).reshape(2, CELLS)


def _score_ngrams(counts: np.ndarray, batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return each text's mean good-to-bad log-ratios for trigrams and words, and its byte-order log-likelihood ratio."""
    ngrams = _HashedNGrams(batch["text"])
    labels = batch["labels"].flatten().to_numpy()
    n_bytes = counts[:, SINGLES:PAIRS].sum(axis=1)
    n_words = counts[:, WORDS:].sum(axis=1)

    # Log-likelihood of the text under an interpolated trigram model, minus that under a unigram model.
    ngram_counts = counts[1].take(ngrams.singles)
    interpolated_probs = unigram_probs = (ngram_counts + 1) / (n_bytes[1] + 256)
    for buckets in (ngrams.pairs, ngrams.triples):
        context_counts = ngrams.previous(ngram_counts)
        ngram_counts = np.minimum(
            counts[1].take(buckets), np.minimum(ngram_counts, context_counts)
        )
        interpolated_probs = (ngram_counts + CONTEXT_WEIGHT * interpolated_probs) / (
            context_counts + CONTEXT_WEIGHT
        )
    return [
        _mean_log_ratio(counts, n_bytes, ngrams.triples, ngrams.bounds, labels),
        _mean_log_ratio(counts, n_words, ngrams.words, ngrams.word_bounds, labels),
        arrays.row_sums(
            np.log(
                OUTLIER_FRACTION
                + (1 - OUTLIER_FRACTION) * interpolated_probs / unigram_probs
            ),
            ngrams.bounds,
        ),
    ]


def _mean_log_ratio(
    counts: np.ndarray,
    totals: np.ndarray,
    buckets: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Return each text's mean log-ratio of good to bad n-gram frequencies, using leave-one-out counts."""
    lengths = np.diff(offsets)
    rows = arrays.offsets_to_row_indices(offsets)
    ngram_counts = counts.take(buckets, axis=1)
    labelled_indices = np.flatnonzero(labels[rows] >= 0)
    _, inverse, term_counts = np.unique(
        rows[labelled_indices] << 32 | buckets[labelled_indices],
        return_inverse=True,
        return_counts=True,
    )
    ngram_counts[labels[rows[labelled_indices]], labelled_indices] -= term_counts[
        inverse
    ]
    inverse_totals = 1 / np.maximum(
        totals[:, None] - lengths * (labels == np.arange(2)[:, None]), 1
    )
    bad_freqs, good_freqs = ngram_counts * inverse_totals.repeat(
        lengths, axis=1
    ) + inverse_totals.sum(axis=0).repeat(lengths)
    return arrays.row_sums(np.log(good_freqs / bad_freqs), offsets) / np.maximum(
        lengths, 1
    )


def _compute_text_scores(features: DataFrame) -> DataFrame:
    """Compute ``text_score``: the probability, from text alone, that a document is natural language and good."""
    examples = (
        features.where((col("n_words") > 0) & (col("label") >= 0))
        .select("measures.*", "triples", "words", "label")
        .repartition(features.sparkSession.sparkContext.defaultParallelism)
        .checkpoint()
    )
    n_examples, n_good = examples.agg(count("*"), count_if(col("label") == 1)).first()
    if 0 < n_good < n_examples:
        feature_names = examples.drop("label").columns
        vectors = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(examples)
        model = LogisticRegression(regParam=0.3 / n_examples).fit(vectors)
        log_odds = sum(
            col(name) * float(weight)
            for name, weight in zip(feature_names, model.coefficients)
        )
        quality_prob = 1 / (1 + exp(-model.intercept - log_odds))
    else:
        quality_prob = lit((n_good + 1) / (n_examples + 1.5))
    language_prob = 1 / (1 + exp(-LANGUAGE_PRIOR - col("order")))
    clipped_prob = greatest(
        lit(EPSILON), least(lit(1 - EPSILON), quality_prob * language_prob)
    )
    text_score = when(col("n_words") > 0, clipped_prob).otherwise(EPSILON)
    return features.select("*", "measures.*").select(
        "doc_id", "host", "path", text_score.alias("text_score")
    )


def _pool_by_site(scored: DataFrame) -> DataFrame:
    """Add ``host_score``, ``path_score`` and ``score``.

    Text scores vary around their path mean with variance ``within_path_var``, path means around their host mean
    with ``between_path_var``, and host means around the prior with ``between_host_var``. The variances are
    estimated by the method of moments, as in hierarchical credibility theory (Bühlmann and Gisler, 2005).
    """
    text_score = col("text_score")
    n = col("n")
    mean = col("mean")
    path_stats = (
        scored.groupBy("host", "path")
        .agg(
            count("*").cast("double").alias("n"),
            avg(text_score).alias("mean"),
            var_pop(text_score).alias("variance"),
        )
        .checkpoint()
    )
    totals = (
        path_stats.groupBy("host")
        .agg(
            F.sum(n).alias("docs"),
            F.sum(n * mean).alias("verdicts"),
            count("*").alias("paths"),
            F.sum(n * col("variance")).alias("squares_within"),
            (F.sum(n * mean**2) - F.sum(n * mean) ** 2 / F.sum(n)).alias(
                "squares_between"
            ),
            (F.sum(n) - F.sum(n**2) / F.sum(n)).alias("spread"),
        )
        .agg(
            count("*").alias("hosts"),
            *(
                coalesce(F.sum(name), lit(0.0)).alias(name)
                for name in (
                    "docs",
                    "verdicts",
                    "paths",
                    "squares_within",
                    "squares_between",
                    "spread",
                )
            ),
        )
        .first()
    )
    corpus_mean = totals.verdicts / totals.docs if totals.docs else 0.5
    within_path_var = max(
        totals.squares_within / max(totals.docs - totals.paths, 1), EPSILON
    )
    excess_sum_squares = (
        totals.squares_between - (totals.paths - totals.hosts) * within_path_var
    )
    between_path_var = (
        max(excess_sum_squares / totals.spread, 0.0)
        if totals.paths > totals.hosts
        else 0.0
    )

    def path_precision(n_docs: Column) -> Column:
        """Return the precision (inverse variance) of a path mean over ``n_docs`` as an estimate of its host mean."""
        return n_docs / (n_docs * between_path_var + within_path_var)

    precision = col("precision")
    evidence = col("evidence")
    host_stats = (
        path_stats.groupBy("host")
        .agg(
            F.sum(path_precision(n)).alias("precision"),
            F.sum(path_precision(n) * mean).alias("evidence"),
        )
        .checkpoint()
    )
    between_host_var = 0.0
    if totals.hosts > 1:
        host_sum_squares = F.sum(evidence**2 / precision) - F.sum(
            evidence
        ) ** 2 / F.sum(precision)
        estimate = (host_sum_squares - (totals.hosts - 1)) / (
            F.sum(precision) - F.sum(precision**2) / F.sum(precision)
        )
        between_host_var = max(host_stats.agg(estimate).first()[0], 0.0)
    # When hosts differ, cap each host's weight so that large hosts do not dominate the prior.
    damping = 1 + between_host_var * precision
    prior = (
        host_stats.agg(F.sum(evidence / damping) / F.sum(precision / damping)).first()[
            0
        ]
        or corpus_mean
    )

    n_others = n - 1
    others_mean = (n * mean - text_score) / greatest(n_others, lit(1))
    others_precision = precision - path_precision(n) + path_precision(n_others)
    others_evidence = (
        evidence - path_precision(n) * mean + path_precision(n_others) * others_mean
    )
    host_score = (prior + between_host_var * others_evidence) / (
        1 + between_host_var * others_precision
    )
    credibility = between_path_var * path_precision(n_others)
    path_score = credibility * others_mean + (1 - credibility) * col("host_score")

    # The classifier's odds already include the corpus base rate, so replace it with the site's posterior.
    site_score = greatest(lit(EPSILON), least(lit(1 - EPSILON), col("path_score")))
    odds = (
        text_score
        / (1 - text_score)
        * site_score
        / (1 - site_score)
        * (1 - corpus_mean)
        / corpus_mean
    )
    return (
        scored.join(path_stats.join(host_stats, "host").checkpoint(), ["host", "path"])
        .withColumn("host_score", host_score)
        .withColumn("path_score", path_score)
        .select(
            "doc_id",
            "host",
            "path",
            "text_score",
            "host_score",
            "path_score",
            (odds / (1 + odds)).alias("score"),
        )
    )
