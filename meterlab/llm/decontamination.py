"""Detect benchmark contamination in training text using an FM-index of each corpus shard.

Each task splits its documents into shards and indexes each shard's words (Ferragina and Manzini, 2000).
Benchmark phrases are matched by backward search using wavelet-tree rank queries. Matches are located with a
sampled suffix array and merged into removal spans.

Phrases with a common suffix share search steps. The benchmark's suffixes are also sorted, so a phrase suffix
maps to one range in each index and is extended with the preceding words from the smaller range. The work per
shard is therefore bounded by the shard size, regardless of how many phrases a benchmark block contains. Blocks
are written once to shared storage, and the corpus is read once and never shuffled.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, sha2, size

from meterlab.llm import arrays
from meterlab.llm.texts import (
    ALPHANUMERIC,
    BATCH_BYTES,
    SPANS_TYPE,
    TokenizedBatch,
    add_batch_columns,
    to_span_lists,
    split_words,
)
from meterlab.runtime import make_scratch_path, resolve_filesystem, spread

FINDINGS_SCHEMA = (
    f"n_words bigint, n_hit bigint, spans {SPANS_TYPE}, item_ids array<string>"
)
BLOCK_SCHEMA = "vocabulary array<binary>, item_ids array<string>, transform binary, items binary, whole binary"
# Maximum number of benchmark blocks cached in memory per task. The rest are re-read for each shard.
MAX_CACHED_BLOCKS = 3
# Suffix array sampling interval. Locating a match steps back to the nearest sampled position.
SAMPLE_RATE = 16
# Index symbols: the end-of-shard and end-of-document sentinels, followed by word ids.
SHARD_END, DOCUMENT_END, FIRST_WORD = 0, 1, 2

CONTAMINATION_REPORT_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), phrases AS (
    SELECT id::VARCHAR AS item_id, width, array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM (SELECT *, least(len(words), 13) AS width, unnest(range(1, greatest(len(words) - 11, 2))) AS start
          FROM texts WHERE is_item AND len(words) > 0)
), passages AS (
    SELECT row_no, unnest(range(1, len(words) - width + 2)) AS start, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
    FROM texts, (SELECT DISTINCT width FROM phrases) WHERE NOT is_item
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT row_no, item_id, unnest(range(start, start + width)) AS place
          FROM passages JOIN phrases USING (phrase))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
"""


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by 13-word benchmark phrases, and which items match."""
    docs = spread(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    phrase_words: int = 13,
    min_percent: int = 5,
    shard_bytes: int = BATCH_BYTES,
    block_bytes: int = 12 << 20,
) -> DataFrame:
    """Annotate each document with the overlap between its ``text`` and ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An item's phrases are its
    n-grams of ``phrase_words`` words; a shorter item is a single phrase. The added columns are ``n_words``,
    ``n_hit`` (words covered by a matching phrase), ``spans`` (maximal runs of those words, as half-open
    byte ranges to remove), ``item_ids`` (sorted strings) and ``contaminated``, which is true if there are
    matches and they cover at least ``min_percent`` of the words.

    Null or empty text has no words and matches nothing, and text is never truncated. Each document row,
    including duplicates, yields one output row. Matching ``item_id`` values are deduplicated; items with a null
    id count as matches but are not listed. An empty benchmark flags no documents. Other columns of ``docs``
    pass through, including nulls, unless an output column has the same name.

    The corpus is indexed once in shards of ``shard_bytes``, and each shard is searched once per ``block_bytes``
    of benchmark text. Neither size affects the result.
    """
    if phrase_words < 1:
        raise ValueError("A phrase needs at least one word.")
    search = functools.partial(
        _search_shard, _BenchmarkIndex(benchmark, block_bytes), phrase_words
    )
    docs = add_batch_columns(
        docs,
        {"text": col("text").cast("binary")},
        FINDINGS_SCHEMA,
        search,
        batch_bytes=shard_bytes,
    )
    n_hit = col("n_hit")
    return docs.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
    )


class _BenchmarkIndex:
    """A benchmark index built by Spark and stored as one Parquet file per block. Tasks iterate over the blocks."""

    def __init__(self, benchmark: DataFrame, block_bytes: int):
        spark = benchmark.sparkSession
        index_dir = make_scratch_path(spark, "benchmark")
        items = benchmark.select(
            col("item_id").cast("string"), col("text").cast("binary")
        ).dropna(subset="text")
        n_blocks = math.ceil(
            (items.agg(F.sum(F.length("text") + 64)).first()[0] or 1) / block_bytes
        )
        blocks = items.repartition(n_blocks).mapInArrow(_index_block, BLOCK_SCHEMA)
        blocks.write.option("parquet.enable.dictionary", False).parquet(index_dir)
        self._files = spark.read.schema(BLOCK_SCHEMA).parquet(index_dir).inputFiles()
        self._resident = {}

    def __iter__(self) -> Iterator[_IndexBlock]:
        for uri in self._files:
            blocks = self._resident.get(uri)
            if blocks is None:
                filesystem, path = resolve_filesystem(uri)
                with filesystem.open_input_file(path) as file:
                    blocks = list(
                        map(
                            _IndexBlock,
                            pq.ParquetFile(file).iter_batches(1, use_threads=False),
                        )
                    )
                if len(self._resident) < MAX_CACHED_BLOCKS:
                    self._resident[uri] = blocks
            yield from blocks


def _index_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index all benchmark items in a partition into one ``BLOCK_SCHEMA`` row.

    For each suffix in sorted order, ``transform`` holds the preceding symbol, ``items`` the item index, and
    ``whole`` the item's word count if the suffix starts at the beginning of the item, or 0 otherwise.
    """
    if batches := list(batches):
        items = pa.concat_batches(batches)
        words = split_words(items["text"], ALPHANUMERIC)
        symbols = _encode_symbols(words)
        lengths = np.diff(words.bounds)
        suffixes = arrays.build_suffix_array(symbols)
        item_lengths = np.zeros(len(symbols), np.int32)
        item_lengths[words.bounds[:-1] + np.arange(len(items))] = lengths
        item_indices = np.append(np.repeat(np.arange(len(items)), lengths + 1), 0)
        columns = {
            "transform": symbols[suffixes - 1],
            "items": item_indices[suffixes],
            "whole": item_lengths[suffixes],
        }
        list_columns = {
            "vocabulary": words.vocabulary.cast(pa.binary()),
            "item_ids": items["item_id"],
        }
        yield pa.record_batch(
            {
                name: arrays.to_list_array(values, [0, len(values)])
                for name, values in list_columns.items()
            }
            | {
                name: [values.astype(np.int32).tobytes()]
                for name, values in columns.items()
            }
        )


def _encode_symbols(words: TokenizedBatch) -> np.ndarray:
    return np.append(
        np.insert(words.codes + FIRST_WORD, words.bounds[1:], DOCUMENT_END), SHARD_END
    )


class _IndexBlock:
    """A ``BLOCK_SCHEMA`` row deserialized for searching within a task."""

    def __init__(self, row: pa.RecordBatch):
        self.vocabulary = row["vocabulary"].flatten().cast(pa.large_binary())
        self.item_ids = row["item_ids"].flatten()
        columns = (
            np.frombuffer(row[name][0].as_buffer(), np.int32)
            for name in ("transform", "items", "whole")
        )
        self.transform, self.items, item_lengths = columns
        self._by_symbol = np.sort(
            self.transform.astype(np.int64) << 32 | np.arange(len(self.transform))
        )
        self._by_length = np.sort(
            item_lengths[item_lengths > 0].astype(np.int64) << 32
            | np.flatnonzero(item_lengths)
        )

    def extend(self, ranges: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Run one backward search step. See `FMIndex.extend`."""
        return np.searchsorted(self._by_symbol, symbols << 32 | ranges)

    def whole_items(
        self, ranges: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand ranges like `_expand_ranges`, keeping only suffixes that start an item of ``length`` words."""
        range_indices, positions = _expand_ranges(
            np.searchsorted(self._by_length, length << 32 | ranges)
        )
        return range_indices, self._by_length[positions] & 0xFFFFFFFF


def _find_shared_phrases(
    index: FMIndex, vocabulary: pa.Array, block: _IndexBlock, phrase_words: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Find the phrases of a benchmark block that occur in a shard.

    For each length, yield the length, FM-index ranges and item indices, with one entry per phrase and item.
    ``shard_ranges`` and ``block_ranges`` track the phrase suffixes that occur in both indexes.
    """
    block_to_shard = (
        pc.add(pc.index_in(block.vocabulary, vocabulary), FIRST_WORD)
        .fill_null(0)
        .to_numpy()
    )
    block_to_shard = np.append(np.zeros(FIRST_WORD, np.int64), block_to_shard)
    shard_to_block, shared_symbols = np.zeros(
        FIRST_WORD + len(vocabulary), np.int64
    ), np.flatnonzero(block_to_shard)
    shard_to_block[block_to_shard[shared_symbols]] = shared_symbols

    shard_ranges, block_ranges = (
        np.tile([[0], [len(side.transform)]], len(shared_symbols))
        for side in (index, block)
    )
    for length in range(1, phrase_words + 1):
        block_ranges = block.extend(block_ranges, shared_symbols)
        in_block = block_ranges[0] < block_ranges[1]
        shard_ranges = index.extend(
            shard_ranges[:, in_block], block_to_shard[shared_symbols[in_block]]
        )
        block_ranges = block_ranges[:, in_block]
        shard_ranges, block_ranges = (
            shard_ranges[:, shard_ranges[0] < shard_ranges[1]],
            block_ranges[:, shard_ranges[0] < shard_ranges[1]],
        )

        range_indices, rows = (
            _expand_ranges(block_ranges)
            if length == phrase_words
            else block.whole_items(block_ranges, length)
        )
        matches = arrays.distinct(range_indices << 32 | block.items[rows])
        yield length, shard_ranges[:, matches >> 32], matches & 0xFFFFFFFF

        shard_is_smaller = (
            shard_ranges[1] - shard_ranges[0] < block_ranges[1] - block_ranges[0]
        )
        (shard_range_ids, shard_rows), (block_range_ids, block_rows) = _expand_ranges(
            shard_ranges * shard_is_smaller
        ), _expand_ranges(block_ranges * ~shard_is_smaller)
        prev_symbols = np.append(
            shard_to_block[index.transform[shard_rows]], block.transform[block_rows]
        )
        extensions = arrays.distinct(
            (prev_symbols << 32 | np.append(shard_range_ids, block_range_ids))[
                block_to_shard[prev_symbols] > 0
            ]
        )
        if not len(extensions):
            return
        shared_symbols, shard_ranges, block_ranges = (
            extensions >> 32,
            shard_ranges[:, extensions & 0xFFFFFFFF],
            block_ranges[:, extensions & 0xFFFFFFFF],
        )


def _expand_ranges(ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and row indices."""
    sizes = ranges[1] - ranges[0]
    return np.repeat(np.arange(len(sizes)), sizes), arrays.concat_ranges(
        ranges[0], sizes
    )


def _search_shard(
    benchmark: Iterable[_IndexBlock], phrase_words: int, shard: pa.RecordBatch
) -> list:
    """Search a shard's documents for benchmark phrases and return the ``FINDINGS_SCHEMA`` columns."""
    words = split_words(shard["text"], ALPHANUMERIC)
    index = FMIndex(_encode_symbols(words))
    item_ids_by_doc = [set() for _ in range(len(shard))]
    starts = ends = np.zeros(0, np.int64)
    for block in benchmark:
        for length, ranges, item_indices in _find_shared_phrases(
            index, words.vocabulary, block, phrase_words
        ):
            # Deduplicate phrases shared by several items so each occurrence is located only once.
            run_starts = np.flatnonzero(arrays.run_start_mask(ranges[0]))
            phrase_indices, suffix_rows = _expand_ranges(ranges[:, run_starts])
            positions = index.locate(suffix_rows)
            doc_indices = arrays.find_row_indices(
                words.bounds + np.arange(len(words.bounds)), positions
            )
            starts = np.append(starts, positions - doc_indices)
            ends = np.append(ends, positions - doc_indices + length)
            item_ids = block.item_ids.take(item_indices).to_pylist()
            offsets = [*run_starts.tolist(), len(item_indices)]
            for pair in arrays.distinct(phrase_indices << 32 | doc_indices).tolist():
                item_ids_by_doc[pair & 0xFFFFFFFF].update(
                    item_ids[offsets[pair >> 32] : offsets[(pair >> 32) + 1]]
                )
        starts, ends = arrays.merge_spans(starts, ends, words.bounds)
    return [
        np.diff(words.bounds),
        arrays.row_sums(ends - starts, np.searchsorted(starts, words.bounds)),
        to_span_lists(
            words.starts[starts],
            words.ends[ends - 1],
            arrays.flatten_bytes(shard["text"])[1],
        ),
        [sorted(ids - {None}) for ids in item_ids_by_doc],
    ]


class FMIndex:
    """An FM-index over a symbol sequence that ends with a 0 sentinel and contains no other 0.

    The Burrows-Wheeler transform is stored as a wavelet tree with one bit vector per level (Claude and Navarro,
    2012). Levels run from the least to the most significant bit, so the leaves are sorted by symbol. Descending
    from a position gives the number of smaller symbols plus its rank, which is the last-to-first (LF) mapping.
    """

    def __init__(self, symbols: np.ndarray):
        suffixes = arrays.build_suffix_array(symbols)
        self._levels = []
        self.transform = bwt = symbols.astype(np.int32)[suffixes - 1]
        for level in range(int(symbols.max()).bit_length()):
            bits = (bwt & (1 << level)) != 0
            self._levels.append(_BitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])
        is_sampled = suffixes % SAMPLE_RATE == 0
        self._sampled = _BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def extend(self, ranges: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Run one backward search step for each column of ``ranges`` and the corresponding entry of ``symbols``.

        The suffix array range of each phrase is mapped to the range of that phrase with the symbol prepended.
        """
        for level, bit_vector in enumerate(self._levels):
            ranges = bit_vector.descend(ranges, symbols >> level & 1)
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position in the sequence for each of the given suffix array rows."""
        positions = np.zeros(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            steps = steps + 1
            for bit_vector in self._levels:
                rows = bit_vector.descend(rows, bit_vector.at(rows))
        return positions


class _BitVector:
    """A packed bit vector that stores the cumulative popcount before each 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones = arrays.lengths_to_offsets(np.bitwise_count(self._words))
        self._zeros = len(bits) - self._ones[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_bits_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions with the given bits to the next wavelet tree level, where zeros precede ones."""
        ranks = self.rank(positions)
        return np.where(bits, self._zeros + ranks, positions - ranks)
