"""Score texts with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of every
order. The weights depend on a *bucket*: the length and frequency of the longest context seen in training. They
are fitted by leave-one-out expectation-maximisation (EM): each training document's tokens are predicted from
the corpus counts minus that document's counts.

The counts grow with the corpus, so they are never collected or broadcast. The corpus is tokenised once into
shards. Each shard sends its distinct n-gram hashes and local counts to tasks partitioned by hash range, which
aggregate them and respond with the totals. A frequent word therefore costs one entry per shard rather than
one per occurrence, and entries are shuffled as compressed arrays rather than as rows.

The number of requests per shard is capped. When the corpus needs more hash ranges than that, counts are
tree-aggregated: a group of shards (``team``) merges its requests for a coarse range, requests the subranges
within it, and forwards the responses.
"""

from __future__ import annotations

import functools
import itertools
import math
import operator
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    crc32,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from meterlab.llm import arrays
from meterlab.llm.texts import rebatch_by_size, split_words
from meterlab.runtime import (
    checkpoint_and_release,
    ensure_checkpoint_dir,
    spread,
    get_task_count,
)

SHARD_SCHEMA = "doc_ids array<bigint>, trains array<boolean>, lengths array<bigint>, codes binary, vocabulary binary"
COUNT_REQUEST_SCHEMA = "shard bigint, hash_range bigint, hashes binary, counts binary"
COUNT_RESPONSE_SCHEMA = "shard bigint, hash_range bigint, totals binary, n_types bigint"
SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double, unseen_score double"
)

MAX_ORDER = 6
NGRAMS_PER_RANGE = 1 << 21
# Maximum number of requests per shard per pass, and per shard group per hash range.
FAN_OUT = 256
SHARDS_PER_TASK = 2
# Sentinel hash for the end-of-text token.
END_TOKEN = np.uint64(0)
# Number of buckets per context length, one for each power of two of the context count.
FREQUENCY_CLASSES = 64
# Held-out tokens are binned by the ratios of their estimates. This is the log2 range that the bins cover.
RATIO_OCTAVES = 64
EM_ROUNDS, EM_TOLERANCE = 500, 1e-7


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six sevenths of the corpus."""
    docs_df = spread(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    return score_texts(docs_df, held_out=crc32(col("doc_id").cast("string")) % 7 == 2)


def score_texts(
    docs_df: DataFrame,
    held_out: Column,
    order: int = 3,
    shard_bytes: int = 4 << 20,
    passes: int = 3,
    ratio_steps: int = 2,
) -> DataFrame:
    """Train on the documents where ``held_out`` is not true, then score all documents (``SCORE_SCHEMA``).

    Texts are split on ASCII whitespace, with A-Z lower-cased and one end-of-text token appended.
    ``n_known`` counts the tokens seen in training, and ``train_tokens`` is the size N of the training corpus.
    ``score`` is the text's log10 probability under the model, and ``base_score`` is the same under an add-one
    unigram baseline. Both treat all out-of-vocabulary words as a single extra type.

    The model overfits its training texts, so filter a corpus by ``unseen_score``: the ``score`` excluding the
    text's own counts. It is comparable across all texts, and is unusually high for one with a duplicate in training.

    A null or empty text consists of just the end token, and long texts are never truncated. Every row, including
    duplicates and null ids, is counted and scored as a separate document. Other columns are ignored. Empty
    input returns no rows; without training documents every token is unknown and all scores are 0.

    The count exchange is split into ``passes``, each needing ``1 / passes`` of the shuffle space. Neither
    ``passes`` nor ``shard_bytes`` affects the result. To fit the weights, the ratios between a token's estimates
    are quantised to ``ratio_steps`` steps per factor of two; more steps improve precision but shuffle more data.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 1 and {MAX_ORDER}.")
    if (
        not 0
        < (order + 1) * FREQUENCY_CLASSES * (RATIO_OCTAVES * ratio_steps) ** (order + 1)
        < 2**63
    ):
        raise ValueError(
            "There must be at least one ratio step, and few enough for a token's ratios to fit in a long."
        )
    spark = docs_df.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs_df.select(
        col("doc_id").cast("long"),
        col("text").cast("binary"),
        (~held_out.eqNullSafe(True)).alias("trains"),
    )
    shards = checkpoint_and_release(
        texts.mapInArrow(
            functools.partial(_tokenise, shard_bytes),
            f"{SHARD_SCHEMA}, n_tokens bigint, n_train bigint",
        ).withColumn("shard", monotonically_increasing_id())
    )
    train_docs_per_shard = F.size(array_remove("trains", False))
    corpus_stats = shards.agg(
        F.count("*"), F.sum("n_tokens"), F.sum("n_train"), F.sum(train_docs_per_shard)
    ).first()
    n_shards, n_tokens, train_tokens, train_docs = (
        value or 0 for value in corpus_stats
    )

    n_ranges = max(
        min(get_task_count(spark), FAN_OUT),
        math.ceil(order * n_tokens / passes / NGRAMS_PER_RANGE),
    )
    levels = next(level for level in itertools.count(1) if FAN_OUT**level >= n_ranges)
    fan_out = next(size for size in itertools.count(1) if size**levels >= n_ranges)
    span = (2**63 - 1) // (passes * fan_out**levels) * fan_out ** (levels - 1)
    responses = None
    for pass_index in range(passes):
        requests = shards.mapInArrow(
            functools.partial(_build_count_requests, order, span, passes, pass_index),
            COUNT_REQUEST_SCHEMA,
        )
        pass_responses = _exchange(requests, span, fan_out, levels, fan_out**levels)
        responses = (
            pass_responses
            if responses is None
            else responses.unionByName(pass_responses)
        )
    n_types = responses.agg(F.sum("n_types")).first()[0] or 0
    model = _NGramModel(order, train_tokens, train_docs, n_types, ratio_steps)
    n_tasks = max(get_task_count(spark), n_shards // SHARDS_PER_TASK)
    shards, responses = (
        df.repartition(n_tasks, "shard").groupBy("shard") for df in (shards, responses)
    )
    cogrouped = shards.cogroup(responses)

    # The histogram has a bounded number of bins regardless of corpus size, and each bucket is fitted independently.
    weights = checkpoint_and_release(
        cogrouped.applyInArrow(
            functools.partial(_count_leave_one_out, model),
            "bucket bigint, ratios bigint, n bigint",
        )
        .groupBy("bucket", "ratios")
        .agg(F.sum("n").alias("n"))
        .groupBy("bucket")
        .applyInArrow(
            lambda histogram: _fit_bucket_weights(model, histogram),
            "bucket bigint, weights array<double>",
        )
    )
    model.set_weights({row.bucket: row.weights for row in weights.collect()})
    return cogrouped.applyInArrow(functools.partial(_score_shard, model), SCORE_SCHEMA)


def _exchange(
    requests: DataFrame, span: int, fan_out: int, levels: int, n_tasks: int
) -> DataFrame:
    """Tree-aggregate requests for ranges of ``span`` hashes over ``levels`` and return the checkpointed responses."""
    requests = requests.withColumn(
        "team", pmod(xxhash64("shard", lit(levels)), fan_out ** (levels - 1))
    )
    partition_keys = ["team", "hash_range"]
    upstream = None
    if levels > 1:
        requests = checkpoint_and_release(requests)
        sub_span = span // fan_out
        partitioned = requests.repartition(
            n_tasks, *partition_keys
        ).sortWithinPartitions(partition_keys)
        combined = partitioned.mapInArrow(
            functools.partial(_combine_requests, sub_span), COUNT_REQUEST_SCHEMA
        )
        upstream = _exchange(combined, sub_span, fan_out, levels - 1, n_tasks).toDF(
            "team", "part", "totals", "n_types"
        )
        upstream = upstream.withColumn("hash_range", floor(col("part") / fan_out))

    # A reducer reads its requests twice, to aggregate and then to respond, so it only holds the totals in memory.
    messages = (
        requests
        if upstream is None
        else requests.unionByName(upstream, allowMissingColumns=True)
    )
    phases = when(col("shard").isNull(), lit([0])).otherwise(lit([1, 2]))
    reducer_input = messages.repartition(n_tasks, *partition_keys).withColumn(
        "reading", explode(phases)
    )
    return checkpoint_and_release(
        reducer_input.sortWithinPartitions(*partition_keys, "reading").mapInArrow(
            _resolve_count_requests, COUNT_RESPONSE_SCHEMA
        )
    )


def _tokenise(
    shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per shard, with its tokens dictionary-encoded against a shard-local vocabulary of hashes."""
    for batch in rebatch_by_size(batches, shard_bytes):
        words = split_words(batch["text"])
        lengths = np.diff(words.bounds) + 1
        shard_offsets = np.array([0, len(batch)])
        yield pa.record_batch(
            {
                "doc_ids": arrays.to_list_array(batch["doc_id"], shard_offsets),
                "trains": arrays.to_list_array(batch["trains"], shard_offsets),
                "lengths": arrays.to_list_array(lengths, shard_offsets),
                "codes": [
                    _compress_ints(np.insert(words.codes + 1, words.bounds[1:], 0))
                ],
                "vocabulary": [
                    np.append(END_TOKEN, words.vocabulary_hashes()).tobytes()
                ],
                "n_tokens": [lengths.sum()],
                "n_train": [lengths[batch["trains"].to_numpy(False)].sum()],
            }
        )


class _Shard:
    """A deserialised shard, where ``ngrams[k]`` holds the hash of the (k + 1)-gram ending at each token.

    Hashes are non-negative: odd for unigrams and even otherwise. Every text starts with an empty context.
    """

    def __init__(self, row: pa.RecordBatch | pa.Table, order: int):
        self.doc_ids = row["doc_ids"][0].values
        self.trains = row["trains"][0].values.to_numpy(False)
        self.lengths = row["lengths"][0].values.to_numpy()
        self.bounds = arrays.lengths_to_offsets(self.lengths)
        self.in_training = np.repeat(self.trains, self.lengths)
        hashes = tokens = np.frombuffer(row["vocabulary"][0].as_py(), np.uint64)[
            _decompress_ints(row["codes"][0].as_py())
        ]
        self.ngrams = [(tokens >> 1 | 1).view(np.int64)]
        for context_length in range(1, order):
            hashes = arrays.chain(self.previous(hashes, context_length), tokens)
            self.ngrams.append((hashes >> 2 << 1).view(np.int64))

    def previous(self, values: np.ndarray, fill_value: int | np.ndarray) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1]] = fill_value
        return shifted


def _build_count_requests(
    order: int, span: int, passes: int, number: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's sorted n-gram hashes and training counts for every hash range in pass ``number``."""
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        shard = _Shard(row, order)
        # Pack the training flag into the lowest bit so one sort groups the hashes and keeps the flags aligned.
        flagged_hashes = [
            (hashes.view(np.uint64) << 1 | shard.in_training).compress(
                hashes // span % passes == number
            )
            for hashes in shard.ngrams
        ]
        flagged_hashes = np.sort(np.concatenate(flagged_hashes))
        run_starts = np.flatnonzero(arrays.run_start_mask(flagged_hashes >> 1))
        hashes = (flagged_hashes[run_starts] >> 1).view(np.int64)
        counts = np.diff(
            arrays.lengths_to_offsets(flagged_hashes & 1)[
                np.append(run_starts, len(flagged_hashes))
            ]
        )
        yield from _to_request_batches(row["shard"][0].as_py(), hashes, counts, span)


def _combine_requests(
    span: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate requests by shard group and hash range, then split them into subranges of ``span`` hashes."""
    for (group_id, _), requests in itertools.groupby(
        _iter_rows(batches), operator.itemgetter("team", "hash_range")
    ):
        yield from _to_request_batches(group_id, *_sum_counts(requests), span)


def _to_request_batches(
    sender_id: int, hashes: np.ndarray, counts: np.ndarray, span: int
) -> Iterator[pa.RecordBatch]:
    range_starts = np.flatnonzero(arrays.run_start_mask(hashes // span))
    if len(range_starts):
        yield pa.record_batch(
            {
                "shard": np.full(len(range_starts), sender_id),
                "hash_range": hashes[range_starts] // span,
                "hashes": [
                    _compress_ints(np.diff(chunk, prepend=0))
                    for chunk in np.split(hashes, range_starts[1:])
                ],
                "counts": [
                    _compress_ints(chunk)
                    for chunk in np.split(counts, range_starts[1:])
                ],
            }
        )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for batch in rebatch_by_size(batches, columns=["hashes"])
        for row in batch.to_pylist()
    )


def _resolve_count_requests(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the corpus count of every requested n-gram. A range's first response also carries its word type count.

    An intermediate reducer sees only one shard group, so it first reads that group's upstream responses and
    forwards their totals.
    """
    upstream, group_key = [], operator.itemgetter("team", "hash_range", "reading")
    for (_, hash_range, phase), group in itertools.groupby(
        _iter_rows(batches), group_key
    ):
        if phase == 0:
            upstream = sorted(group, key=operator.itemgetter("part"))
            continue
        if phase == 1:
            hashes, totals = _sum_counts(group)
            n_types = np.count_nonzero((hashes & 1) * totals)
            if upstream:
                totals = np.concatenate(
                    [_decompress_ints(response["totals"]) for response in upstream]
                )
                n_types, upstream = (
                    sum(response["n_types"] for response in upstream),
                    [],
                )
            continue
        for request_batch in itertools.batched(group, 256):
            requested_hashes = (
                np.cumsum(_decompress_ints(request["hashes"]))
                for request in request_batch
            )
            yield pa.record_batch(
                {
                    "shard": [request["shard"] for request in request_batch],
                    "hash_range": [hash_range] * len(request_batch),
                    "totals": [
                        _compress_ints(totals[np.searchsorted(hashes, keys)])
                        for keys in requested_hashes
                    ],
                    "n_types": [n_types] + [0] * (len(request_batch) - 1),
                }
            )
            n_types = 0


def _sum_counts(requests: Iterable[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Incrementally merge a stream of requests into sorted distinct hashes and their summed counts."""

    def merge_chunks(
        chunks: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes, counts = map(np.concatenate, zip(*chunks))
        sort_indices = arrays.stable_argsort(hashes)
        run_starts = np.flatnonzero(arrays.run_start_mask(hashes[sort_indices]))
        return hashes[sort_indices[run_starts]], np.diff(
            arrays.lengths_to_offsets(counts[sort_indices])[
                np.append(run_starts, len(sort_indices))
            ]
        )

    chunks, buffered_size = [], 0
    for request in requests:
        chunks.append(
            (
                np.cumsum(_decompress_ints(request["hashes"])),
                _decompress_ints(request["counts"]),
            )
        )
        buffered_size += len(chunks[-1][0]) + 16
        if buffered_size > NGRAMS_PER_RANGE:
            chunks, buffered_size = [merge_chunks(chunks)], 0
    return merge_chunks(chunks)


class _NGramModel:
    """Training corpus statistics and per-bucket mixture weights."""

    def __init__(
        self,
        order: int,
        train_tokens: int,
        train_docs: int,
        n_types: int,
        ratio_steps: int,
    ):
        self.order = order
        self.train_tokens = train_tokens
        self.train_docs = train_docs
        self.n_types = n_types
        self.ratio_steps = ratio_steps
        self.ratio_levels = RATIO_OCTAVES * ratio_steps
        # Initialise with uniform weights over the estimates available in each bucket.
        estimate_mask = np.tri(order + 1).repeat(FREQUENCY_CLASSES, axis=0)
        self.weights = estimate_mask / estimate_mask.sum(axis=1, keepdims=True)

    def set_weights(self, fitted_weights: dict[int, list[float]]) -> None:
        """Set the weights. Buckets without held-out tokens use the nearest fitted bucket of the same context length."""
        for bucket in range(len(self.weights)):
            candidates = [
                other
                for other in sorted(fitted_weights)
                if other // FREQUENCY_CLASSES == bucket // FREQUENCY_CLASSES
            ]
            if candidates:
                self.weights[bucket] = fitted_weights[
                    min(candidates, key=lambda other: abs(other - bucket))
                ]


def _count_leave_one_out(
    model: _NGramModel, row: pa.Table, answers: pa.Table
) -> pa.Table:
    """Count training tokens by bucket and by the quantised ratios of their leave-one-out estimates."""
    shard = _Shard(row, model.order)
    corpus_counts, in_doc_counts = _look_up_counts(shard, answers)
    buckets, estimates = _estimate_probabilities(
        model, shard, corpus_counts - in_doc_counts, shard.in_training
    )
    bin_ids = buckets
    max_estimate = estimates.max(axis=0)
    for estimate in estimates:
        steps = np.rint(
            -model.ratio_steps * np.log2(np.maximum(estimate / max_estimate, 1e-300))
        )
        bin_ids = bin_ids * model.ratio_levels + np.minimum(
            steps, model.ratio_levels - 1
        ).astype(np.int64)
    bin_ids, token_counts = np.unique(bin_ids[shard.in_training], return_counts=True)
    buckets, ratios = np.divmod(bin_ids, model.ratio_levels ** len(estimates))
    return pa.table({"bucket": buckets, "ratios": ratios, "n": token_counts})


def _fit_bucket_weights(model: _NGramModel, histogram: pa.Table) -> pa.Table:
    """Fit one bucket's weights with EM. A pseudocount of one per available estimate keeps its weight positive."""
    histogram = histogram.sort_by("ratios")
    bucket = histogram["bucket"][0].as_py()
    token_counts = histogram["n"].to_numpy()
    steps = np.unravel_index(
        histogram["ratios"].to_numpy(), [model.ratio_levels] * (model.order + 1)
    )
    estimates = 2.0 ** (-np.array(steps) / model.ratio_steps)
    weights = model.weights[bucket]
    for _ in range(EM_ROUNDS):
        expected_counts = weights * (
            estimates @ (token_counts / (weights @ estimates))
        ) + (weights > 0)
        previous_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous_weights).max() < EM_TOLERANCE:
            break
    return pa.table({"bucket": [bucket], "weights": [weights]})


def _score_shard(model: _NGramModel, row: pa.Table, answers: pa.Table) -> pa.Table:
    """Score a shard's documents and return a table matching ``SCORE_SCHEMA``."""
    shard = _Shard(row, model.order)
    corpus_counts, in_doc_counts = _look_up_counts(shard, answers)

    def compute_scores(counts: np.ndarray, excluded_mask: np.ndarray) -> np.ndarray:
        buckets, estimates = _estimate_probabilities(
            model, shard, counts, excluded_mask
        )
        token_probs = sum(
            weights[buckets] * estimate
            for weights, estimate in zip(model.weights.T, estimates)
        )
        return arrays.row_sums(np.log10(token_probs), shard.bounds)

    baseline_probs = (corpus_counts[0] + 1) / (model.train_tokens + model.n_types + 1)
    return pa.table(
        {
            "doc_id": shard.doc_ids,
            "held_out": ~shard.trains,
            "n_tokens": shard.lengths,
            "n_known": arrays.row_sums(corpus_counts[0] > 0, shard.bounds),
            "train_tokens": np.full(len(shard.lengths), model.train_tokens),
            "base_score": arrays.row_sums(np.log10(baseline_probs), shard.bounds),
            "score": compute_scores(corpus_counts, np.zeros_like(shard.in_training)),
            "unseen_score": compute_scores(
                corpus_counts - in_doc_counts, shard.in_training
            ),
        }
    )


def _look_up_counts(shard: _Shard, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's corpus count and its own document's contribution to it, indexed by order and token.

    When sorted by hash range, the responses align with the shard's sorted distinct hashes.
    """
    totals = np.concatenate(
        [
            _decompress_ints(chunk)
            for chunk in answers.sort_by("hash_range")["totals"].to_pylist()
        ]
    )
    hashes = np.concatenate(shard.ngrams)
    sort_indices = arrays.stable_argsort(hashes)
    is_new_hash = arrays.run_start_mask(hashes[sort_indices])
    is_new_doc = arrays.run_start_mask(
        np.tile(
            arrays.offsets_to_row_indices(shard.bounds).astype(np.int32),
            len(shard.ngrams),
        )[sort_indices]
    )
    hash_run_lengths, doc_run_lengths = (
        np.diff(np.flatnonzero(mask), append=len(sort_indices))
        for mask in (is_new_hash, is_new_hash | is_new_doc)
    )
    corpus_counts, in_doc_counts = (
        np.empty((len(shard.ngrams), shard.bounds[-1]), dtype)
        for dtype in (np.int64, np.int32)
    )
    corpus_counts.ravel()[sort_indices], in_doc_counts.ravel()[sort_indices] = (
        totals.repeat(hash_run_lengths),
        doc_run_lengths.repeat(doc_run_lengths),
    )
    return corpus_counts, in_doc_counts * shard.in_training


def _estimate_probabilities(
    model: _NGramModel, shard: _Shard, counts: np.ndarray, excluded_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and its uniform and maximum-likelihood estimates (0 for an unseen context).

    ``excluded_mask`` marks the tokens whose own document has been subtracted from ``counts``.
    """
    n_tokens = model.train_tokens - excluded_mask * shard.lengths.repeat(shard.lengths)
    n_docs = model.train_docs - excluded_mask[shard.bounds[:-1]]
    # Every word is followed by a token, so a context's count equals that of the (n-1)-gram ending one token earlier.
    context_counts = [
        n_tokens,
        *(shard.previous(ngram_counts, n_docs) for ngram_counts in counts[:-1]),
    ]
    buckets = np.zeros(len(counts[0]), np.int64)
    estimates = np.full((model.order + 1, len(buckets)), 1 / (model.n_types + 1))
    for order, (count, context_count) in enumerate(zip(counts, context_counts), 1):
        np.divide(count, np.maximum(context_count, 1), out=estimates[order])
        frequency_class = np.frexp(context_count)[1] if order > 1 else 0
        buckets = np.where(
            context_count > 0, order * FREQUENCY_CLASSES + frequency_class, buckets
        )
    return buckets, estimates


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers, so that their unused high bytes take almost no space."""
    return zstandard.compress(
        np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T), 1
    )


def _decompress_ints(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.stack(byte_planes, axis=1).view("<i8").ravel()
