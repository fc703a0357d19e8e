"""Exact substring deduplication of a corpus by merging Burrows-Wheeler transforms (BWTs).

A *window* is a substring of ``min_bytes`` bytes. The job finds the first occurrence of every window and removes
the bytes covered by the other occurrences. A BWT of the whole corpus would not fit in one task, so the job first
determines which BWTs need to be merged:

1. A window's *anchor* (minimizer) is the substring of a third of its length whose leading bytes have the lowest hash.
   Adjacent windows with the same anchor form a *chunk* (``piece`` in column names). A chunk with a unique anchor
   cannot contain a duplicate. Every other chunk is assigned to a *group* keyed by the location of its anchor's
   first occurrence, so equal windows share a group.
2. A document's consecutive chunks in the same group form a *shard*. The task holding the document sorts each shard's
   suffixes, and the BWTs are shuffled by group. This step sends no raw text, and no windows have been compared yet.
3. A group's BWTs are merged by refining their interleave (Holt and McMillan, 2014). When adjacent suffixes diverge,
   their source blocks give their longest common prefix, or LCP (Egidi and Manzini, 2017). An interval of suffixes
   sharing a ``min_bytes`` prefix holds the occurrences of one window, of which the earliest is kept.
4. An oversized group is salted and merged in subgroups. The first occurrences from each subgroup are regrouped by
   anchor and surrounding text until no group is oversized, and are then merged again.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    make_valid_utf8,
    min_by,
    pmod,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from meterlab.llm import arrays
from meterlab.llm.texts import (
    BATCH_BYTES,
    SPANS_TYPE,
    add_batch_columns,
    rebatch_by_size,
    to_span_lists,
)
from meterlab.runtime import (
    broadcast_if_small,
    checkpoint_and_release,
    ensure_checkpoint_dir,
    spread,
    get_task_count,
)

# Document join and sort key: the id, plus a hash of the text that breaks ties between rows with the same id.
DOCUMENT_KEY = ["doc", "variant"]
# ``windows`` is a run of window starts in a document, packed as first << 32 | count.
RUN_SCHEMA = "doc bigint, variant bigint, windows bigint"
SHARD_SCHEMA = (
    "doc bigint, variant bigint, start bigint, group bigint, transform binary"
)
CHUNK_SCHEMA = "doc bigint, variant bigint, start bigint, anchor_at int, piece binary"

# Fibonacci hashing multiplier (2 ** 64 / golden ratio), which mixes every byte of a word into the product's high bits.
HASH_FACTOR = 0x9E3779B97F4A7C15
# Batch sizes for hashing and merging, small enough for the arrays to fit in the CPU cache.
SCAN_BYTES = 1 << 15
MERGE_BYTES = 1 << 16
# Documents are split at multiples of this size, both to derive group keys and to form shards.
SHARD_BYTES = 1 << 12
BYTES_PER_TASK = 8 << 20
# Number of subranges that an oversized group's range of anchor positions is split into per iteration.
FAN_OUT = 8


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier 100-byte windows, with a checksum of the remaining text."""
    docs = spread(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    return find_repeats(docs, min_bytes=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    whole_characters: bool = False,
    max_group_pieces: int = 2048,
) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, the removed byte ``spans`` and the ``kept`` bytes of each ``text``.

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs earlier: in a document with a
    smaller ``doc_id``, or earlier in the same one. Occurrences may overlap, but never cross documents. With
    ``whole_characters``, partially covered characters are retained so that ``kept`` is valid UTF-8.

    Null text is treated as empty, malformed UTF-8 is read as U+FFFD, and texts are never truncated.
    Null ids sort last. Different texts with the same id are ordered by hash; rows with the same id and text
    count as one document and all get the same result. Empty input returns no rows. Other columns pass
    through, nulls included, unless their names collide with an output column.

    ``max_group_pieces`` limits each merge to roughly that many windows' worth of text. It does not affect the result.
    """
    if min_bytes < 1 or max_group_pieces < 1:
        raise ValueError("min_bytes and max_group_pieces must be at least 1.")
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.drop("n_bytes", "n_removed", "spans", "kept").select(
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("doc"),
        xxhash64("text").alias("variant"),
        struct("*").alias("row"),
    )
    text = make_valid_utf8("row.text")
    texts = keyed.select(*DOCUMENT_KEY, text.alias("text"))

    candidates = checkpoint_and_release(_find_candidate_chunks(texts, min_bytes))
    candidate_docs = texts.join(candidates, DOCUMENT_KEY).dropDuplicates(DOCUMENT_KEY)
    shards = checkpoint_and_release(
        candidate_docs.mapInArrow(
            functools.partial(_build_bwt_shards, min_bytes), SHARD_SCHEMA
        )
    )
    first_occurrences = _find_first_occurrences(shards, min_bytes, max_group_pieces)
    earliest_by_doc = checkpoint_and_release(
        first_occurrences.groupBy(DOCUMENT_KEY).agg(
            collect_list("windows").alias("earliest")
        )
    )

    deduplicated = add_batch_columns(
        keyed.join(candidates, DOCUMENT_KEY, "left").join(
            earliest_by_doc, DOCUMENT_KEY, "left"
        ),
        {
            "text": text,
            "suspect_windows": col("pieces.windows"),
            "first_windows": col("earliest"),
        },
        f"n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary",
        functools.partial(_remove_duplicate_windows, min_bytes, whole_characters),
        dropped=["pieces", "earliest"],
    )
    return deduplicated.select("row.*", "n_bytes", "n_removed", "spans", "kept")


def _find_candidate_chunks(texts: DataFrame, window: int) -> DataFrame:
    """Collect chunks with a recurring anchor into ``pieces`` (``windows``, ``group``) for each document that has any."""
    anchors = texts.mapInArrow(
        functools.partial(_list_anchors, window), f"{RUN_SCHEMA}, anchor bigint"
    )
    group_key = xxhash64(
        F.min("doc"), floor(shiftright(min_by("windows", "doc"), 32) / SHARD_BYTES)
    )
    # Hot anchors are aggregated map-side, and adaptive query execution splits their skewed join partitions.
    recurring_anchors = checkpoint_and_release(
        anchors.groupBy("anchor")
        .agg(count("*").alias("pieces"), group_key.alias("group"))
        .where(col("pieces") > 1)
        .drop("pieces")
    )
    chunks = collect_list(struct("windows", "group")).alias("pieces")
    return (
        anchors.join(recurring_anchors.hint("shuffle_hash"), "anchor")
        .repartition(*DOCUMENT_KEY)
        .groupBy(DOCUMENT_KEY)
        .agg(chunks)
    )


def _find_first_occurrences(
    shards: DataFrame, window: int, max_chunks: int
) -> DataFrame:
    """Return the first occurrence of each window in ``shards``, as ``RUN_SCHEMA`` rows."""

    def partition_by_group(df: DataFrame, n_bytes: int) -> DataFrame:
        n_tasks = max(
            get_task_count(df.sparkSession), math.ceil(n_bytes / BYTES_PER_TASK)
        )
        return df.repartition(n_tasks, "group").sortWithinPartitions("group")

    group_sizes = (
        shards.groupBy("group")
        .agg(F.sum(F.length("transform")).alias("bytes"))
        .checkpoint()
    )
    n_parts = ceil(col("bytes") / (max_chunks * window))
    oversized_groups = broadcast_if_small(
        group_sizes.where(n_parts > 1).select("group", n_parts.alias("n_parts"))
    )
    salt = pmod(xxhash64(*DOCUMENT_KEY, "start"), col("n_parts"))
    salted = shards.join(oversized_groups, "group", "left").select(
        *DOCUMENT_KEY,
        "start",
        "transform",
        xxhash64("group", salt).alias("group"),
        salt.isNull().alias("is_whole"),
    )
    salted = partition_by_group(salted, group_sizes.agg(F.sum("bytes")).first()[0] or 0)
    merged = checkpoint_and_release(
        salted.mapInArrow(
            functools.partial(_merge_shards, window), f"{RUN_SCHEMA}, text binary"
        )
    )
    resolved_runs = merged.where(col("text").isNull()).drop("text")
    if oversized_groups.isEmpty():
        return resolved_runs

    chunks = merged.dropna().mapInArrow(
        functools.partial(_extract_chunks, window), CHUNK_SCHEMA
    )
    regrouped, n_chunks = _split_oversized_groups(chunks, window, max_chunks)
    return resolved_runs.union(
        partition_by_group(regrouped, n_chunks * window).mapInArrow(
            functools.partial(_merge_chunks, window), RUN_SCHEMA
        )
    )


def _split_oversized_groups(
    chunks: DataFrame, window: int, max_chunks: int
) -> tuple[DataFrame, int]:
    """Return the earliest copy of each distinct chunk, in a ``group`` of at most ``max_chunks``, and the chunk count.

    Windows whose anchor offset is between ``low`` and ``high`` all contain the ``low`` bytes before the anchor
    and the ``window - high`` bytes starting at it. That text is the group key, so narrowing the range splits a
    group without separating equal windows. A range of one position leaves a single distinct window per group.
    """
    n_positions = band_width = window - _anchor_bytes(window) + 1
    anchor_offset = col("anchor_at")
    band = col("band")
    first_window = col("first")
    last_window = F.length("piece") - window
    completed, n_chunks = [], 0
    while True:
        bands = sequence(
            floor((anchor_offset - last_window) / band_width),
            floor(anchor_offset / band_width),
        )
        low = band * band_width
        high = least((band + 1) * band_width, lit(n_positions)) - 1
        common_text = substring("piece", anchor_offset - low + 1, low + window - high)
        chunks = checkpoint_and_release(
            chunks.withColumn("band", explode(bands.cast("array<int>")))
            .withColumn("first", greatest(anchor_offset - high, lit(0)))
            .groupBy(
                xxhash64(lit(band_width), band, common_text).alias("group"),
                substring(
                    "piece",
                    first_window + 1,
                    least(anchor_offset - low, last_window) - first_window + window,
                ).alias("piece"),
                (anchor_offset - first_window).alias("anchor_at"),
            )
            .agg(
                F.min(
                    struct(*DOCUMENT_KEY, (col("start") + first_window).alias("start"))
                ).alias("earliest")
            )
            .select("group", "piece", "anchor_at", "earliest.*")
        )
        n_chunks = n_chunks or chunks.count()
        oversized_groups = broadcast_if_small(
            chunks.groupBy("group")
            .count()
            .where(col("count") > max_chunks)
            .select("group")
        )
        if band_width == 1 or oversized_groups.isEmpty():
            return (
                functools.reduce(
                    lambda acc, df: acc.unionByName(df), completed, chunks
                ),
                n_chunks,
            )
        completed.append(chunks.join(oversized_groups, "group", "left_anti"))
        chunks = chunks.join(oversized_groups, "group", "left_semi")
        band_width = math.ceil(band_width / FAN_OUT)


def _anchor_bytes(window: int) -> int:
    return max(1, window // 3)


def _list_anchors(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per chunk, with the hash of its anchor."""
    for batch in rebatch_by_size(batches):
        data, offsets = arrays.flatten_bytes(batch["text"])
        for rows, starts, counts, _, anchor_hashes in _iter_chunks(
            data, offsets, window
        ):
            runs = (
                batch.select(DOCUMENT_KEY)
                .take(rows)
                .append_column("windows", (starts - offsets[rows]) << 32 | counts)
            )
            yield runs.append_column("anchor", anchor_hashes.view(np.int64))


def _build_bwt_shards(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Combine each document's candidate chunks (``pieces``) into ``SHARD_SCHEMA`` rows."""
    for batch in rebatch_by_size(batches):
        data, offsets = arrays.flatten_bytes(batch["text"])
        packed, groups = (
            field.to_numpy() for field in batch["pieces"].flatten().flatten()
        )
        packed = packed + (
            np.repeat(offsets[:-1], batch["pieces"].value_lengths().to_numpy()) << 32
        )
        packed, first_indices = np.unique(packed, return_index=True)
        starts = packed >> 32
        ends = (packed >> 32) + (packed & 0xFFFFFFFF)
        groups = groups[first_indices]
        rows = arrays.find_row_indices(offsets, starts)
        is_shard_start = (
            arrays.run_start_mask(rows)
            | arrays.run_start_mask(groups)
            | arrays.run_start_mask((starts - offsets[rows]) // SHARD_BYTES)
        )
        is_shard_start[1:] |= starts[1:] != ends[:-1]

        rows, starts, lengths = (
            rows[is_shard_start],
            starts[is_shard_start],
            ends[np.roll(is_shard_start, -1)] - starts[is_shard_start] + window - 1,
        )
        text = arrays.to_binary_array(
            data[arrays.concat_ranges(starts, lengths)],
            arrays.lengths_to_offsets(lengths),
        )
        columns = [
            *batch.select(DOCUMENT_KEY).take(rows).columns,
            starts - offsets[rows],
            groups[is_shard_start],
            text,
        ]
        for shards in rebatch_by_size(
            [pa.record_batch(columns, [*DOCUMENT_KEY, "start", "group", "text"])],
            SCAN_BYTES,
        ):
            yield shards.drop_columns("text").append_column(
                "transform", transform(shards["text"])
            )


def transform(texts: pa.Array) -> pa.Array:
    """Compute the Burrows-Wheeler transform of each text, with every byte incremented and 0 as the end sentinel."""
    data, offsets = arrays.flatten_bytes(texts)
    # UTF-8 never contains byte 255, so incrementing frees 0 for the sentinel without overflow.
    symbols = np.insert(data + 1, offsets[1:], 0)
    offsets = offsets + np.arange(len(offsets))
    return arrays.to_binary_array(
        symbols[arrays.build_suffix_array(symbols, offsets) - 1], offsets
    )


def _extract_chunks(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split the ``text`` of each run of ``windows`` into ``CHUNK_SCHEMA`` rows."""
    for batch in rebatch_by_size(batches):
        data, offsets = arrays.flatten_bytes(batch["text"])
        for rows, starts, counts, anchor_offsets, _ in _iter_chunks(
            data, offsets, window
        ):
            lengths = counts + window - 1
            starts_in_doc = (
                (batch["windows"].to_numpy()[rows] >> 32) + starts - offsets[rows]
            )
            text = arrays.to_binary_array(
                data[arrays.concat_ranges(starts, lengths)],
                arrays.lengths_to_offsets(lengths),
            )
            columns = [
                *batch.select(DOCUMENT_KEY).take(rows).columns,
                starts_in_doc,
                np.int32(anchor_offsets),
                text,
            ]
            yield pa.record_batch(
                columns, [*DOCUMENT_KEY, "start", "anchor_at", "piece"]
            )


def _iter_chunks(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield runs of windows that share an anchor, as arrays of row, start, count, anchor offset and anchor hash."""
    is_window_start = _window_start_mask(offsets, window)
    anchor_length = _anchor_bytes(window)
    position_bits = (SCAN_BYTES + window).bit_length()
    for scan_start in range(0, len(data), SCAN_BYTES):
        starts = np.flatnonzero(is_window_start[scan_start : scan_start + SCAN_BYTES])
        if not len(starts):
            continue
        padded = np.append(
            data[scan_start : scan_start + starts[-1] + window], np.zeros(7, np.uint8)
        )
        prefixes = np.ndarray(len(padded) - 7, "<u8", padded, strides=1) << 8 * max(
            8 - anchor_length, 0
        )

        # Pack the position into the low bits so that each window's minimum also locates its leftmost anchor.
        minima = (prefixes * np.uint64(HASH_FACTOR) >> 32 + position_bits).astype(
            np.uint32
        ) << position_bits
        minima |= np.arange(len(prefixes), dtype=np.uint32)
        for step in _doubling_steps(window - anchor_length + 1):
            minima = np.minimum(minima[:-step], minima[step:])
        anchor_positions = minima.take(starts) & (1 << position_bits) - 1
        first_indices = np.flatnonzero(arrays.run_start_mask(anchor_positions))
        counts = np.diff(first_indices, append=len(starts))
        starts, anchor_positions = (
            starts[first_indices],
            anchor_positions[first_indices],
        )
        anchor_words = [
            prefixes[anchor_positions + min(offset, max(anchor_length - 8, 0))]
            for offset in range(0, anchor_length, 8)
        ]
        hashes = functools.reduce(arrays.chain, anchor_words)
        yield arrays.find_row_indices(
            offsets, scan_start + starts
        ), scan_start + starts, counts, anchor_positions - starts, hashes


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from one element to ``length`` elements by doubling."""
    covered = 1
    while covered < length:
        yield (step := min(covered, length - covered))
        covered += step


def _merge_shards(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the first occurrences within each group, with ``text`` only for salted groups (``is_whole`` is false)."""
    for shards in _rebatch_by_group(batches, MERGE_BYTES, "transform"):
        runs = _deduplicate_windows(shards, window)
        unresolved_text = pc.if_else(runs["is_whole"], None, runs["text"])
        yield runs.select([*DOCUMENT_KEY, "windows"]).append_column(
            "text", unresolved_text
        )


def _merge_chunks(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the first occurrence of each window from chunks sorted by group.

    Singleton groups skip the merge: the windows of one chunk are all distinct, because each has the anchor
    at a different offset.
    """
    for batch in _rebatch_by_group(batches, BATCH_BYTES, "piece"):
        is_group_start = arrays.run_start_mask(batch["group"].to_numpy())
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        counts = np.diff(arrays.flatten_bytes(batch["piece"])[1]) - window + 1
        yield batch.select(DOCUMENT_KEY).append_column(
            "windows", batch["start"].to_numpy() << 32 | counts
        ).filter(is_singleton)
        for chunks in _rebatch_by_group(
            [batch.filter(~is_singleton)], MERGE_BYTES, "piece"
        ):
            shards = chunks.drop_columns("piece").append_column(
                "transform", transform(chunks["piece"])
            )
            yield _deduplicate_windows(shards, window).select(
                [*DOCUMENT_KEY, "windows"]
            )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], size: int, column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by group to about ``size`` bytes of ``column`` per batch, without splitting any group."""
    pending = []
    for batch in rebatch_by_size(batches, size, [column]):
        batch = pa.concat_batches([*pending, batch])
        groups = batch["group"].to_numpy()
        last_group_start = np.searchsorted(groups, groups[-1])
        pending = [batch.slice(last_group_start)]
        if last_group_start:
            yield batch.slice(0, last_group_start)
    yield from pending


def _deduplicate_windows(shards: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the runs of first-occurrence ``windows`` in ``shards``, with their ``text`` and their shard's columns."""
    shards = shards.sort_by([(name, "ascending") for name in [*DOCUMENT_KEY, "start"]])
    bwt, offsets = arrays.flatten_bytes(shards["transform"])
    interleave, lcp = merge_transforms(np.split(bwt, offsets[1:-1]), window)
    suffix_array = _recover_suffix_array(bwt, offsets)
    is_first = np.zeros(len(bwt), bool)
    text = np.empty_like(bwt)
    is_first[
        np.minimum.reduceat(suffix_array[interleave], np.flatnonzero(lcp < window))
    ] = True
    text[suffix_array - 1] = bwt - 1

    starts, ends = _find_runs(is_first & _window_start_mask(offsets, window + 1))
    rows = arrays.find_row_indices(offsets, starts)
    lengths = ends - starts + window - 1
    windows = (shards["start"].to_numpy()[rows] + starts - offsets[rows]) << 32 | (
        ends - starts
    )
    text = arrays.to_binary_array(
        text[arrays.concat_ranges(starts, lengths)], arrays.lengths_to_offsets(lengths)
    )
    return (
        shards.drop_columns("transform")
        .take(rows)
        .append_column("windows", windows)
        .append_column("text", text)
    )


def _recover_suffix_array(last: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Recover the suffix arrays of the concatenated BWTs in ``last`` by pointer doubling from the end of each text."""
    rows = offsets[:-1]
    positions = np.diff(offsets) - 1
    lf_mapping = _compute_lf_mapping(last, offsets)
    stride = 1
    while len(rows) < len(last):
        active = np.flatnonzero(positions >= stride)
        rows = np.append(rows, lf_mapping[rows[active]])
        positions = np.append(positions, positions[active] - stride)
        lf_mapping = lf_mapping.take(lf_mapping, mode="clip")
        stride = 2 * stride
    suffix_array = np.repeat(offsets[:-1], np.diff(offsets))
    suffix_array[rows] += positions
    return suffix_array


def _compute_lf_mapping(last: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the last-to-first (LF) mapping, from each BWT row to the row of the suffix that is one symbol longer."""
    bwt_ids = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.min_scalar_type(len(offsets))),
        np.diff(offsets),
    )
    symbol_order = np.argsort(last, kind="stable")
    lf_mapping = np.empty(len(last), np.int64)
    lf_mapping[symbol_order[np.argsort(bwt_ids[symbol_order], kind="stable")]] = (
        np.arange(len(last))
    )
    return lf_mapping


def merge_transforms(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the Burrows-Wheeler transforms of collections of 0-terminated strings.

    Returns the interleave (indices into the concatenated BWTs that order all suffixes by their first ``depth``
    symbols) and the LCP array (each suffix's common prefix length with its predecessor, capped at ``depth``).
    Only the BWTs are read: no text is compared and suffixes are not re-sorted from scratch.
    """
    bwt = np.concatenate(transforms)
    lf_mapping = _compute_lf_mapping(
        bwt, arrays.lengths_to_offsets(list(map(len, transforms)))
    )
    inverse_lf = np.empty_like(lf_mapping)
    inverse_lf[lf_mapping] = np.arange(len(bwt))

    # Initialize the interleave from the first two symbols of each suffix, ignoring anything after a sentinel.
    take = functools.partial(np.take, mode="clip")
    first = take(bwt, inverse_lf)
    prefixes = (first.astype(np.uint16) << 8 | take(first, inverse_lf)) * (first > 0)
    interleave = np.argsort(prefixes, kind="stable")
    first, second = np.divmod(take(prefixes, interleave), 256)
    lcp = np.full(len(bwt), depth, np.min_scalar_type(2 * depth))
    lcp[arrays.run_start_mask(second) | (second == 0)] = 1
    lcp[arrays.run_start_mask(first) | (first == 0)] = 0

    # Prefix doubling: a block is a run of suffixes that are still tied. Each round stably sorts the interleave by
    # the ``prefix_length`` symbols preceding each row, which orders the target blocks by twice as many symbols.
    prefix_length = 2
    while prefix_length < depth and (is_tied := lcp == depth).any():
        lf_mapping = take(lf_mapping, lf_mapping)
        block_ids = np.cumsum(
            ~is_tied,
            dtype=np.uint16 if np.count_nonzero(~is_tied) < 1 << 16 else np.uint32,
        )
        block_by_row = np.empty_like(block_ids)
        rows = take(lf_mapping, interleave)
        block_by_row[interleave] = block_ids
        # NumPy radix-sorts 16-bit keys in linear time.
        order = np.lexsort(
            take(block_by_row, rows).view("<u2").reshape(len(rows), -1).T
        )
        interleave = take(rows, order)

        # Tied neighbours diverge if their source blocks differ. Their LCP is that of the blocks plus ``prefix_length``.
        split_indices = np.flatnonzero(
            is_tied & arrays.run_start_mask(take(block_ids, order))
        )
        block_lcp = _range_minima(
            lcp, take(order, split_indices - 1) + 1, take(order, split_indices) + 1
        )
        lcp[split_indices], prefix_length = (
            np.minimum(block_lcp + prefix_length, depth),
            2 * prefix_length,
        )
    return interleave, lcp


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each half-open range, using a sparse table of overlapping power-of-two ranges."""
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.tile(values, (levels.max(initial=0) + 1, 1))
    for level, (prev_row, next_row) in enumerate(itertools.pairwise(table)):
        np.minimum(
            prev_row[: -(1 << level)],
            prev_row[1 << level :],
            out=next_row[: -(1 << level)],
        )
    level_offsets = levels * len(values)
    return np.minimum(
        table.take(level_offsets + starts),
        table.take(level_offsets + ends - (1 << levels)),
    )


def _remove_duplicate_windows(
    window: int, whole_characters: bool, batch: pa.RecordBatch
) -> list:
    """Remove from each text the bytes covered by ``suspect_windows`` that are not in ``first_windows``."""
    data, offsets = arrays.flatten_bytes(batch["text"])
    starts, ends = _find_runs(
        _runs_to_mask(batch["suspect_windows"], offsets)
        & ~_runs_to_mask(batch["first_windows"], offsets),
        offsets,
    )
    starts, ends = arrays.merge_spans(starts, ends + window - 1, offsets)
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts = starts + is_continuation_byte[starts]
            ends = ends - is_continuation_byte[ends]
        starts, ends = starts[starts < ends], ends[starts < ends]
    cumulative_removed = arrays.lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, offsets)
    ]
    deduplicated_text = arrays.to_binary_array(
        data[~_span_mask(starts, ends, len(data))], offsets - cumulative_removed
    )
    return [
        np.diff(offsets),
        np.diff(cumulative_removed),
        to_span_lists(starts, ends, offsets),
        deduplicated_text,
    ]


def _window_start_mask(offsets: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the positions where a full window fits in the rest of the row."""
    return _span_mask(
        offsets[:-1], np.maximum(offsets[1:] - window + 1, offsets[:-1]), offsets[-1]
    )


def _runs_to_mask(runs: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the window starts in each row's packed ``runs``."""
    packed, run_offsets = arrays.flatten_lists(runs)
    packed = np.sort(
        packed + (offsets[arrays.offsets_to_row_indices(run_offsets)] << 32)
    )
    return _span_mask(packed >> 32, (packed >> 32) + (packed & 0xFFFFFFFF), offsets[-1])


def _span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by half-open spans, which must be sorted by start."""
    edges = np.maximum.accumulate(
        np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    )
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def _find_runs(
    mask: np.ndarray, breaks: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the runs of true values, splitting runs at ``breaks``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    if breaks is not None:
        continues_run[breaks] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )
