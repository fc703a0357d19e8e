"""Group spelling variants in a corpus, using Bloom filters to prune candidate edits.

Two words are *neighbours* if their edit distance is 1: one code point inserted, deleted or substituted. Each word
generates its deletions and its substitutions with smaller code points, so each pair is found exactly once.
That is hundreds of edits per word, and almost none are in the vocabulary. Edits are therefore only hashed and
probed against a broadcast Bloom filter of the words of the same length. The few that pass are materialized as
strings and joined with the vocabulary to remove false positives.

A vocabulary that is too large for one broadcast is sharded. An edit leaves one half of a word unchanged, so each
word is assigned to a shard by the hash of each half, and an edit only needs to be probed in one shard.
"""

from __future__ import annotations

import functools
import math
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    inline,
    left,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    overlay,
    pmod,
    regexp_extract_all,
    right,
    shiftright,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from meterlab.llm import arrays
from meterlab.llm.texts import rebatch_by_size
from meterlab.runtime import (
    checkpoint_and_release,
    ensure_checkpoint_dir,
    make_scratch_path,
)

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

# Gives a Bloom filter false positive rate of about 1 in 4,000.
BITS_PER_WORD = 24
# Maximum number of tasks that build partial Bloom filters for a shard, which are then merged.
FILTER_TASKS = 16
# Keep batches small enough for their edit hashes to fit in the CPU cache.
PROBE_BATCH_BYTES = 1 << 18
# A word and the ``letter`` to substitute at the zero-based position ``place``. An empty letter is a deletion.
EDIT_SCHEMA = "word string, n bigint, place int, letter string"


def extract_words(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Tokenize ``text`` into one (``doc_id``, ``word``) row per maximal run of at least ``min_length`` letters.

    Only A-Z are lowercased. Null or empty text produces no rows, long text is never truncated, and input rows
    are not deduplicated. Other columns are dropped.
    """
    token = col("run")
    tokens = regexp_extract_all("text", lit(f"{letter_pattern}{{{min_length},}}"), 0)
    # F.lower is much faster, but would also lowercase accented capitals, so use it only for ASCII tokens.
    translated = translate(token, string.ascii_uppercase, string.ascii_lowercase)
    word = when(octet_length(token) == F.length(token), lower(token)).otherwise(
        translated
    )
    return docs.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def count_words(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Count each non-null ``word`` of at least ``min_length`` code points, keeping counts ``n`` >= ``min_count``."""
    counts = (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts.where(col("n") >= min_count)


def group_variants(
    words: DataFrame, min_ratio: float = 10, max_filter_words: int = 1 << 22
) -> DataFrame:
    """Return one row per ``word`` with its ``form``, ``root``, count ``n``, neighbour count ``n_near`` and ``form_n``.

    ``form`` is the word's preferred spelling: its most frequent neighbour, with ties broken by code point order,
    provided it is at least ``min_ratio`` times as frequent. Otherwise ``form`` and its count ``form_n`` are null.
    ``root`` is the last word in the chain of forms and identifies the word's group.

    Rows with a null ``word`` or ``n`` are dropped, and counts for duplicate words are summed. Words of any
    length and script are supported, including the empty string; malformed UTF-8 is read as U+FFFD. Other columns
    are ignored, and empty input produces no rows.

    Each broadcast is limited to about ``max_filter_words`` words, at 3 bytes each. This does not affect the result.
    """
    if min_ratio <= 1 or max_filter_words < 1:
        raise ValueError(
            "min_ratio must be above 1, or forms could go in circles, and max_filter_words at least 1."
        )
    ensure_checkpoint_dir(words.sparkSession)
    valid_words = words.select(
        make_valid_utf8("word").alias("word"), col("n").cast("long")
    ).dropna()
    vocabulary = checkpoint_and_release(
        valid_words.groupBy("word").agg(F.sum("n").alias("n"))
    )

    def make_edge(
        word_col: str, count_col: str, neighbour_col: str, neighbour_count_col: str
    ) -> Column:
        neighbour = struct(
            (-col(neighbour_count_col)).alias("rarity"),
            col(neighbour_col).alias("word"),
        )
        return struct(
            col(word_col).alias("word"),
            col(count_col).alias("n"),
            neighbour.alias("near"),
        )

    pairs = _find_candidate_neighbours(vocabulary, max_filter_words).join(
        vocabulary.toDF("other", "other_n"), "other"
    )
    symmetric_edges = array(
        make_edge("word", "n", "other", "other_n"),
        make_edge("other", "other_n", "word", "n"),
    )
    form = when(
        -col("best.rarity") >= min_ratio * col("n").cast("decimal(19, 0)"), col("best")
    )
    word_forms = checkpoint_and_release(
        pairs.select(inline(symmetric_edges))
        .unionByName(vocabulary, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(F.count("near").alias("n_near"), F.min("near").alias("best"))
        .select(
            "word",
            form["word"].alias("form"),
            "n",
            "n_near",
            (-form["rarity"]).alias("form_n"),
        )
    )
    return (
        word_forms.withColumn("start", coalesce("form", "word"))
        .join(_resolve_root_forms(word_forms), "start", "left")
        .select(
            "word",
            "form",
            coalesce("root", "start").alias("root"),
            "n",
            "n_near",
            "form_n",
        )
    )


def _resolve_root_forms(word_forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each form (``start``) that has a form of its own.

    Uses pointer jumping, so each iteration doubles the number of hops covered.
    """
    edges = word_forms.where(col("form").isNotNull()).select(
        col("word").alias("start"), col("form").alias("root")
    )
    edges = edges.join(
        edges.select(col("root").alias("start")).distinct(), "start", "left_semi"
    ).checkpoint()
    while True:
        next_hops = edges.join(edges.toDF("root", "next"), "root", "left").checkpoint()
        if next_hops.where(col("next").isNotNull()).isEmpty():
            return edges
        edges = next_hops.select("start", coalesce("next", "root").alias("root"))


def _find_candidate_neighbours(
    vocabulary: DataFrame, max_filter_words: int
) -> DataFrame:
    """Pair each ``word`` and ``n`` with every ``other`` spelling at edit distance 1 that passes the Bloom filters."""
    spark = vocabulary.sparkSession
    vocab_size = vocabulary.count()
    scratch_dir = make_scratch_path(spark, "spelling")
    # Each word is indexed twice, once per half; 10% headroom keeps a typical shard below the limit.
    n_shards = (
        1
        if vocab_size <= max_filter_words
        else math.ceil(2.2 * vocab_size / max_filter_words)
    )

    # Target shards for first-half and second-half edits: substitutions first, then deletions.
    shard_ids = []
    for length in (F.length("word"), F.length("word") - 1):
        half_length = shiftright(length, 1)
        for unchanged_half in (
            right("word", length - half_length),
            left("word", half_length),
        ):
            shard_ids.append(
                pmod(xxhash64(length, unchanged_half), n_shards).cast("int")
            )
    partitioned = (
        vocabulary.withColumn("shards", array(*shard_ids))
        .withColumn("shard", explode(array_distinct("shards")))
        .select(
            "word",
            "n",
            transform("shards", lambda shard: shard == col("shard")).alias("asks"),
            "shard",
        )
    )
    partitioned.write.partitionBy("shard").parquet(f"{scratch_dir}/words")
    partitioned = spark.read.schema(partitioned.schema).parquet(f"{scratch_dir}/words")
    is_member = col("asks")[0] | col("asks")[1]

    output_paths = []
    for shard, n_members in (
        partitioned.where(is_member).groupBy("shard").count().toLocalIterator()
    ):
        # Handle skew: if too many words share a half, build and probe their shard's filters one part at a time.
        shard_words = partitioned.where(col("shard") == shard)
        n_parts = math.ceil(n_members / max_filter_words)
        for part in range(n_parts):
            filters = _broadcast_filters(
                shard_words.where(is_member & (pmod(xxhash64("word"), n_parts) == part))
            )
            edits = shard_words.sortWithinPartitions(F.length("word")).mapInArrow(
                functools.partial(_probe_bloom_filters, filters), EDIT_SCHEMA
            )
            candidates = edits.select(
                "word",
                "n",
                overlay("word", "letter", col("place") + 1, 1).alias("other"),
            )
            output_paths.append(f"{scratch_dir}/edits-{shard}-{part}")
            candidates.where(pmod(xxhash64("other"), n_parts) == part).write.parquet(
                output_paths[-1]
            )
            filters.destroy()
    return spark.read.schema("word string, n bigint, other string").parquet(
        *output_paths
    )


def _broadcast_filters(words: DataFrame) -> Broadcast:
    """Build and broadcast a mapping from word length to the Bloom filter and alphabet of those words."""
    counts_by_length = dict(words.groupBy(F.length("word")).count().collect())

    def build_partial_filters(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filters = {
            length: BloomFilter.empty(count)
            for length, count in counts_by_length.items()
        }
        alphabets = defaultdict(set)
        for batch in rebatch_by_size(batches, columns=["word"]):
            for length, _, codes in _by_length(batch["word"]):
                filters[length].add(codes @ _position_weights(length))
                alphabets[length].update(arrays.distinct(codes.ravel()).tolist())
        for length, alphabet in alphabets.items():
            yield to_record_batch(
                length, filters[length].blocks, np.int64(list(alphabet))
            )

    def merge_filters(partial_filters: pa.Table) -> pa.Table:
        blocks = functools.reduce(
            np.bitwise_or,
            (BloomFilter(part.as_py()).blocks for part in partial_filters["blocks"]),
        )
        return pa.table(
            to_record_batch(
                partial_filters["length"][0].as_py(),
                blocks,
                np.unique(pc.list_flatten(partial_filters["letters"])),
            )
        )

    def to_record_batch(
        length: int, blocks: np.ndarray, letters: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"length": [length], "blocks": [blocks.tobytes()], "letters": [letters]}
        )

    spark = words.sparkSession
    schema = "length bigint, blocks binary, letters array<bigint>"
    partial_filters = (
        words.select("word")
        .coalesce(FILTER_TASKS)
        .mapInArrow(build_partial_filters, schema)
    )
    merged_rows = (
        partial_filters.groupBy("length").applyInArrow(merge_filters, schema).collect()
    )
    return spark.sparkContext.broadcast(
        {row.length: (bytes(row.blocks), row.letters) for row in merged_rows}
    )


def _probe_bloom_filters(
    filters: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``EDIT_SCHEMA`` batches of the edits that pass the Bloom filter for their resulting length.

    Only the edits routed to this shard by each word's ``asks`` flags are probed.
    """
    filters_by_length = {
        length: (BloomFilter(blocks), letters)
        for length, (blocks, letters) in filters.value.items()
    }
    for batch in rebatch_by_size(batches, PROBE_BATCH_BYTES, ["word"]):
        probe_flags = arrays.flatten_lists(batch["asks"])[0].reshape(-1, 2, 2)
        for length, row_indices, codes in _by_length(batch["word"]):
            for n_deleted, find_edits in enumerate(
                [_find_substitutions, _find_deletions]
            ):
                if length and length - n_deleted in filters_by_length:
                    in_second_half = np.arange(length) >= (length - n_deleted) // 2
                    probe_mask = probe_flags[row_indices, n_deleted][
                        :, in_second_half.astype(int)
                    ]
                    flat_indices, letters = find_edits(
                        codes, probe_mask, *filters_by_length[length - n_deleted]
                    )
                    source_rows = batch.select(["word", "n"]).take(
                        row_indices[flat_indices // length]
                    )
                    yield source_rows.append_column(
                        "place", np.int32(flat_indices % length)
                    ).append_column("letter", letters)


def _find_substitutions(
    codes: np.ndarray, wanted: np.ndarray, bloom: BloomFilter, letters: list[int]
) -> tuple[np.ndarray, pa.Array]:
    """Return flat indices into ``codes`` and replacement letters for substitutions that pass the Bloom filter.

    Only positions in the ``wanted`` mask are probed, and only with code points smaller than the original.
    """
    weights, flat_indices = _position_weights(codes.shape[1]), np.flatnonzero(wanted)
    flat_indices = flat_indices[np.argsort(codes.ravel()[flat_indices])]
    original_codes = codes.ravel()[flat_indices]
    edit_weights = weights[flat_indices % len(weights)]
    base_hashes = (codes @ weights)[
        flat_indices // len(weights)
    ] - edit_weights * original_codes
    matches = [
        flat_indices[
            start + bloom.passing(base_hashes[start:] + edit_weights[start:] * letter)
        ]
        for letter, start in zip(
            letters, np.searchsorted(original_codes, np.uint64(letters), "right")
        )
    ]
    letter_indices = np.repeat(np.arange(len(letters)), list(map(len, matches)))
    return np.concatenate(matches), pa.array(map(chr, letters), pa.string()).take(
        letter_indices
    )


def _find_deletions(
    codes: np.ndarray, wanted: np.ndarray, bloom: BloomFilter, _: list[int]
) -> tuple[np.ndarray, pa.Array]:
    """Return flat indices into ``codes`` and empty replacements for deletions that pass the Bloom filter.

    Only positions in the ``wanted`` mask are probed, and only the first in each run of identical letters.
    """
    weights = _position_weights(codes.shape[1] - 1)
    # Hash incrementally: moving the deletion one position right restores a letter in place of its successor.
    hash_deltas = np.column_stack(
        [codes[:, 1:] @ weights, (codes[:, :-1] - codes[:, 1:]) * weights]
    )
    flat_indices = np.flatnonzero(
        wanted
        & np.column_stack([np.ones(len(codes), bool), codes[:, 1:] != codes[:, :-1]])
    )
    flat_indices = flat_indices[
        bloom.passing(hash_deltas.cumsum(axis=1).ravel()[flat_indices])
    ]
    return flat_indices, pa.repeat("", len(flat_indices))


def _by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Group words by length, yielding each length with its row indices and code point matrix."""
    codes = np.frombuffer(
        arrays.flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(words).to_numpy()
    offsets = arrays.lengths_to_offsets(lengths)
    for length in arrays.distinct(lengths).tolist():
        row_indices = np.flatnonzero(lengths == length)
        yield length, row_indices, codes[
            offsets[row_indices, None] + np.arange(length)
        ].astype(np.uint64)


def _position_weights(length: int) -> np.ndarray:
    """Return the hash weight for each position in a word.

    A word's hash is the dot product of its code points and these weights, so an edit is hashed in constant time.
    """
    return arrays.mix64(np.arange(1, length + 1, dtype=np.uint64)) | 1


class BloomFilter:
    """A blocked Bloom filter (Putze, Sanders and Singler, 2007) of 64-bit hashes.

    A hash sets three bits in each of the four lanes of a single block, so a lookup reads just one cache line.
    """

    LANES = 4

    def __init__(self, blocks: bytes | bytearray):
        self.blocks = np.frombuffer(blocks, np.uint64)

    @classmethod
    def empty(cls, capacity: int) -> BloomFilter:
        return cls(
            bytearray(
                8 * cls.LANES * math.ceil(capacity * BITS_PER_WORD / (64 * cls.LANES))
            )
        )

    def add(self, hashes: np.ndarray) -> None:
        for lane in range(self.LANES):
            np.bitwise_or.at(self.blocks, *self._bits(hashes, lane))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter. The first lane rejects most misses."""
        candidate_indices = np.arange(len(hashes))
        for lane in range(self.LANES):
            offsets, bitmasks = self._bits(hashes, lane)
            matches = np.flatnonzero(self.blocks.take(offsets) & bitmasks == bitmasks)
            candidate_indices = candidate_indices[matches]
            hashes = hashes[matches]
        return candidate_indices

    def _bits(self, hashes: np.ndarray, lane: int) -> tuple[np.ndarray, np.ndarray]:
        block_indices = (hashes >> 32) * (len(self.blocks) // self.LANES) >> 32
        lane_hashes = hashes * pow(0x9E3779B97F4A7C15, lane + 1, 1 << 64) >> 46
        return block_indices.view(np.int64) * self.LANES + lane, 1 << (
            lane_hashes & 63
        ) | 1 << (lane_hashes >> 6 & 63) | 1 << (lane_hashes >> 12)
