"""Byte-level BPE encoding and decoding from a file of token ranks.

Each task pre-tokenizes a batch of texts into pieces, deduplicates them and buckets them by length into padded
matrices. Each iteration merges the leftmost lowest-ranked pair in every row, using a hash table of pairs, and
then compacts the matrix. Encoding and decoding are both map-only, so they scale with the input scan.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import os
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, sha2

from meterlab.llm import arrays
from meterlab.llm.texts import add_batch_columns
from meterlab.runtime import spread

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern for GPT-2 style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits assigned after Unicode 16.0. tiktoken splits using that version, so it treats them as symbols.
RECENT_UNICODE_PATTERN = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)

NO_RANK = np.iinfo(np.int32).max
# Matrix merging takes up to one iteration per column, so longer rows use an equivalent heap-based merge.
MAX_WIDTH = 256
MATRIX_CELLS = 1 << 17


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning checksums of its token ids and decoded bytes."""
    vocabulary = ByteVocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )
    docs = spread(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    return decode(encode(docs, vocabulary, packed=True), vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and the token count ``n_tokens``, without special tokens.

    The ids are an ``array<int>`` or, if ``packed`` is set, a binary of little-endian unsigned 32-bit integers,
    the format training data loaders read. Null or empty text yields no ids, malformed UTF-8 is read as U+FFFD,
    and text is never truncated. Each input row, including duplicates, yields one output row, so empty input
    yields empty output. Other columns pass through, including nulls, unless an output column has the same name.

    If ``round_trip`` is set, add a boolean column of that name indicating whether the ids decode back to the text.
    """

    def encode_batch(batch: pa.RecordBatch) -> list:
        id_lists = vocabulary.encode(batch["text"])
        ids, offsets = arrays.flatten_lists(id_lists)
        columns = [
            arrays.to_binary_array(ids.astype("<u4"), offsets) if packed else id_lists,
            np.diff(offsets),
        ]
        if round_trip:
            columns.append(
                pc.equal(
                    vocabulary.decode(id_lists),
                    batch["text"].fill_null("").cast(pa.binary()),
                )
            )
        return columns

    output_schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
    output_schema += ", round_trip boolean" if round_trip else ""
    return add_batch_columns(
        docs,
        {"text": make_valid_utf8("text")},
        output_schema,
        encode_batch,
        dropped=["text"],
    )


def decode(encoded_docs: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Decode array or packed ``token_ids`` into a new binary column, ``decoded``.

    A null or empty list decodes to empty bytes. A list with a null, unknown or truncated id decodes to null.
    Rows and other columns are handled as in ``encode``.
    """

    def decode_batch(batch: pa.RecordBatch) -> list:
        ids = batch["token_ids"]
        if not pa.types.is_list(ids.type):
            is_truncated = pc.not_equal(pc.bit_wise_and(pc.binary_length(ids), 3), 0)
            data, offsets = arrays.flatten_bytes(
                pc.if_else(is_truncated, b"\xff" * 4, ids)
            )
            ids = arrays.to_list_array(data.view("<u4"), offsets // 4)
        return [vocabulary.decode(ids)]

    return add_batch_columns(
        encoded_docs, {"token_ids": col("token_ids")}, "decoded binary", decode_batch
    )


class ByteVocabulary:
    """A byte-level BPE vocabulary and its pre-tokenization pattern. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._merges = MergeTable(ranks, range(len(self._tokens)))
        self._pattern = regex.compile(pattern)

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteVocabulary:
        """Read a ``.tiktoken`` file: a base64 token and its rank on each line. Executors do not need the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        texts = texts.cast(pa.large_string()).fill_null("")
        has_recent_unicode = pc.match_substring_regex(
            texts, RECENT_UNICODE_PATTERN
        ).to_pylist()
        matches = list(map(self._split, texts.to_pylist(), has_recent_unicode))
        text_offsets = arrays.lengths_to_offsets(
            np.fromiter(map(len, matches), np.int64)
        )
        pieces = pa.array(
            list(itertools.chain.from_iterable(matches)), pa.large_binary()
        ).dictionary_encode()
        del matches

        # A piece already in the vocabulary maps directly to its token, even if merging would not produce it.
        direct_ids = pc.index_in(pieces.dictionary, self._tokens)
        data, offsets = arrays.flatten_bytes(
            pieces.dictionary.filter(direct_ids.is_null())
        )
        merged_ids, offsets = self._merges.merge_rows(self._byte_ids[data], offsets)
        ids = np.concatenate([merged_ids, direct_ids.drop_null().to_numpy()])
        offsets = np.concatenate([offsets, np.arange(len(merged_ids), len(ids)) + 1])
        in_vocab = direct_ids.is_valid().to_numpy(False)
        rows = (
            np.where(
                in_vocab,
                direct_ids.null_count + np.cumsum(in_vocab),
                np.cumsum(~in_vocab),
            )
            - 1
        )

        rows = rows[pieces.indices.to_numpy()]
        lengths = np.diff(offsets)[rows]
        return arrays.to_list_array(
            ids[arrays.concat_ranges(offsets[rows], lengths)],
            arrays.lengths_to_offsets(lengths)[text_offsets],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains a null or unknown id."""
        ids, offsets = arrays.flatten_lists(id_lists)
        in_range = (ids >= 0) & (ids < len(self._tokens))
        tokens = self._tokens.take(
            pa.array(np.where(in_range, ids, 0).astype(np.int32), mask=~in_range)
        )
        data, token_offsets = arrays.flatten_bytes(tokens)
        is_valid = arrays.row_sums(tokens.is_null().to_numpy(False), offsets) == 0
        return pc.if_else(
            is_valid, arrays.to_binary_array(data, token_offsets[offsets]), None
        )

    def _split(self, text: str, has_recent_unicode: bool) -> list[str]:
        """Pre-tokenize the text, treating characters that match ``RECENT_UNICODE_PATTERN`` as symbols."""
        if not has_recent_unicode:
            return self._pattern.findall(text)
        masked = regex.sub(RECENT_UNICODE_PATTERN, "\ufffd", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]


class MergeTable:
    """BPE merge rules, stored in an open-addressing hash table that maps token id pairs to merged token ids."""

    def __init__(
        self, token_to_id: Mapping[bytes, int] | Mapping[str, int], ranks: Sequence[int]
    ):
        """Add a merge with rank ``ranks[merged_id]`` for each token pair whose concatenation is also a token."""
        self.padding = len(ranks)
        merges = [
            (token_to_id[token[:split_pos]], token_to_id[token[split_pos:]], merged_id)
            for token, merged_id in token_to_id.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in token_to_id and token[split_pos:] in token_to_id
        ]
        left_ids, right_ids, merged_ids = np.array(merges, np.int64).reshape(-1, 3).T
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._tokens = np.full(1 << self._bits, self.padding, np.int32)
        self._ranks = np.append(ranks, NO_RANK).astype(np.int32)
        self._as_dict: dict[int, tuple[int, int]] = {}

        keys = left_ids << 32 | right_ids
        slots = self._home(keys)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._tokens[slots[inserted]] = merged_ids[inserted]
            keys = keys[~inserted]
            merged_ids = merged_ids[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def merge_rows(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to ragged rows, bucketed by length into padded matrices. Return the tokens and offsets."""
        tokens = symbols.astype(np.int32)
        lengths = np.diff(offsets)
        widths = np.where(
            lengths <= 32, (lengths + 3) // 4 * 4, (lengths + 31) // 32 * 32
        )
        for width in arrays.distinct(widths[(lengths > 1) & (lengths <= MAX_WIDTH)]):
            bucket = np.flatnonzero(widths == width)
            for rows in np.array_split(bucket, len(bucket) * width // MATRIX_CELLS + 1):
                token_mask = np.arange(width) < lengths[rows, None]
                cells = arrays.concat_ranges(offsets[rows], lengths[rows])
                matrix = np.full(token_mask.shape, self.padding, np.int32)
                matrix[token_mask] = tokens[cells]
                tokens[cells] = self._merge_matrix(matrix)[token_mask]
        for row in np.flatnonzero(lengths > MAX_WIDTH):
            cells = tokens[offsets[row] : offsets[row + 1]]
            merged_ids = self.merge_one(cells.tolist())
            cells[: len(merged_ids)], cells[len(merged_ids) :] = (
                merged_ids,
                self.padding,
            )
        non_padding = tokens != self.padding
        return tokens[non_padding], arrays.lengths_to_offsets(non_padding)[offsets]

    def merge_one(self, symbols: list[int]) -> list[int]:
        """Apply merges to a single row of any length in O(n log n) time using a heap."""
        if not self._as_dict:
            keys = self._keys[self._keys >= 0]
            merged = self._tokens[self._keys >= 0]
            self._as_dict = dict(
                zip(keys.tolist(), zip(self._ranks[merged].tolist(), merged.tolist()))
            )
        tokens = [self.padding, *symbols, self.padding]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        heap: list[int] = []

        def lookup_merge(pos: int) -> tuple[int, int]:
            return self._as_dict.get(
                tokens[pos] << 32 | tokens[next_pos[pos]], (NO_RANK, self.padding)
            )

        def push_candidate(pos: int) -> None:
            if (rank := lookup_merge(pos)[0]) != NO_RANK:
                heapq.heappush(heap, rank << 32 | pos)

        for pos in range(1, len(symbols)):
            push_candidate(pos)
        while heap:
            queued_rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            rank, merged = lookup_merge(pos)
            if rank == queued_rank:
                removed_pos = next_pos[pos]
                tokens[pos], tokens[removed_pos] = merged, self.padding
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [token for token in tokens if token != self.padding]

    def _merge_matrix(self, matrix: np.ndarray) -> np.ndarray:
        """Merge one pair per unfinished row in each iteration, compacting the matrix by one column."""
        result = np.full_like(matrix, self.padding)
        active_rows = np.arange(len(matrix))
        matrix = np.pad(matrix, ((0, 0), (1, 1)), constant_values=self.padding)
        ranks = self._ranks[
            self._lookup(matrix[:, :-1].ravel(), matrix[:, 1:].ravel())
        ].reshape(len(active_rows), -1)
        while len(active_rows):
            merge_pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(active_rows)), merge_pos] == NO_RANK
            if done.any():
                result[active_rows[done], : matrix.shape[1] - 2] = matrix[done, 1:-1]
                active_rows = active_rows[~done]
                matrix = matrix[~done]
                ranks = ranks[~done]
                merge_pos = merge_pos[~done]
            rows = np.arange(len(active_rows))
            merged_ids = self._lookup(
                matrix[rows, merge_pos], matrix[rows, merge_pos + 1]
            )
            prefix_mask = np.arange(ranks.shape[1]) < merge_pos[:, None]
            matrix = np.where(prefix_mask, matrix[:, :-1], matrix[:, 1:])
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            matrix[rows, merge_pos] = merged_ids
            ranks[rows, merge_pos - 1] = self._ranks[
                self._lookup(matrix[rows, merge_pos - 1], merged_ids)
            ]
            ranks[rows, merge_pos] = self._ranks[
                self._lookup(merged_ids, matrix[rows, merge_pos + 1])
            ]
        return result

    def _lookup(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or ``padding`` if the pair has no merge rule."""
        keys = left_ids.astype(np.int64) << 32 | right_ids
        slots = self._home(keys)
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._keys)
            stored_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys >= 0)
            ]
        return self._tokens[slots]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (arrays.mix64(keys.view(np.uint64)) >> (64 - self._bits)).view(np.int64)
