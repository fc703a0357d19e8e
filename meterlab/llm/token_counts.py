"""Exact SentencePiece BPE token counts for every prefix of a text, computed by dynamic programming.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own
text (Berglund and van der Merwe, 2023). So among the tokens that end at a position, exactly one can follow the
last token of the preceding prefix, and the count at that position is that prefix's count plus one. A single pass
fills the table; totals, truncation points and budgets are then looked up without re-encoding.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from meterlab.llm import arrays
from meterlab.llm.bpe import MergeTable
from meterlab.llm.texts import add_batch_columns
from meterlab.runtime import spread

MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

SPACE_MARKER = "▁"
MAX_CACHED_PAIRS = 1 << 20
# Below this many remaining words, a plain loop is cheaper per step than vectorized operations.
MIN_VECTORIZED_WORDS = 16
# Counts for this text are compared with SentencePiece's at load time to detect unsupported models.
PROBE_TEXT = (
    "  Ｆull-width ﬁne,\tcafé  1234\n\n\U0001fae0 unbelievably internationalized  "
)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, whether it exceeds the context window, and how many characters fit."""
    vocabulary = PieceVocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )
    docs = spread(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    return count_tokens(docs, vocabulary, [CONTEXT_TOKENS]).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        col("fitting_chars")[0].alias("fitting_chars"),
    )


def count_tokens(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    budgets: Sequence[int] = (),
    keep_table: bool = False,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full ``text``, and ``fitting_chars`` with one entry per budget.

    Each entry is the length of the longest prefix that fits the token budget when encoded on its own, so
    ``left(text, entry)`` truncates exactly. Note that a longer prefix can have fewer tokens than a shorter one.
    ``keep_table`` also adds ``prefix_counts``, where entry i is the token count of the first i characters.

    BOS and EOS tokens are not counted, and their literal strings are treated as ordinary text. Null or empty texts
    have zero bytes and tokens, and long texts are counted in full. The output has one row per input row, including
    duplicates, and is empty for empty input. Other columns pass through, including nulls, unless their names
    collide with an output column.
    """
    if any(budget < 0 for budget in budgets):
        raise ValueError("A token budget cannot be negative.")

    def count_batch(batch: pa.RecordBatch) -> list:
        counts, offsets = vocabulary.prefix_counts(
            batch["text"].fill_null("").to_pylist()
        )
        fitting_chars = np.zeros((len(batch), len(budgets)), np.int32)
        for budget_idx, budget in enumerate(budgets):
            within_budget = np.flatnonzero(counts <= budget)
            fitting_chars[:, budget_idx] = (
                within_budget[np.searchsorted(within_budget, offsets[1:]) - 1]
                - offsets[:-1]
            )
        return [
            np.diff(arrays.flatten_bytes(batch["text"])[1]),
            counts[offsets[1:] - 1],
            arrays.to_list_array(
                fitting_chars.ravel(), np.arange(len(batch) + 1) * len(budgets)
            ),
            *([arrays.to_list_array(counts, offsets)] if keep_table else []),
        ]

    prefix_counts_field = ", prefix_counts array<int>" if keep_table else ""
    added_schema = f"n_bytes bigint, n_tokens bigint, fitting_chars array<int>{prefix_counts_field}"
    return add_batch_columns(
        docs, {"text": make_valid_utf8("text")}, added_schema, count_batch
    )


class PieceVocabulary:
    """A character-level BPE vocabulary with byte fallback. A space marker replaces spaces and prefixes each text."""

    def __init__(self, scores: Mapping[str, float]):
        """Build the vocabulary from the ``scores`` of non-special pieces. Higher-scoring pieces are merged first."""
        pieces = sorted({*scores, *"".join(scores), SPACE_MARKER})
        ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        # Four extra symbols represent out-of-vocabulary characters, one per UTF-8 byte length.
        self._size = len(pieces) + 4
        self._symbol_of = np.repeat(
            np.arange(len(pieces), self._size, dtype=np.int32),
            [0x80, 0x780, 0xF800, 0x100000],
        )
        for piece in pieces:
            if len(piece) == 1:
                self._symbol_of[ord(piece)] = ids[piece]
        self._symbol_of[ord(" ")] = self._space = ids[SPACE_MARKER]
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces):
            raise ValueError("Pieces that span several words are not supported.")

        token_symbols = [[ids[character] for character in piece] for piece in pieces]
        token_symbols += [[symbol] for symbol in range(len(pieces), self._size)]
        self._lengths = np.array([len(symbols) for symbols in token_symbols])
        self._spellings, self._spelling_bounds = np.concatenate(
            token_symbols
        ), arrays.lengths_to_offsets(self._lengths)
        self._costs = np.array(
            [1 if piece in scores else len(piece.encode()) for piece in pieces]
            + [1, 2, 3, 4]
        )
        suffixes = (
            (
                ids[piece[start:]]
                for start in range(1, len(piece))
                if piece[start:] in ids
            )
            for piece in pieces
        )
        self._next_shorter = np.array(
            [next(suffix_ids, -1) for suffix_ids in suffixes] + [-1] * 4, np.int32
        )
        ranks = np.unique(
            [-scores.get(piece, 0.0) for piece in pieces] + [0.0] * 4,
            return_inverse=True,
        )[1]
        self._merges = MergeTable(ids, ranks)
        self._build_trie(token_symbols)
        self._known_pairs = np.array([np.iinfo(np.int64).max])
        self._known_answers = np.array([False])

    @classmethod
    def load(cls, path: str) -> PieceVocabulary:
        """Load a SentencePiece ``.model`` file, rejecting unsupported models. Executors do not need the file."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(is_special(i) for is_special in special_checks)
        ]
        vocabulary = cls(
            {
                model.id_to_piece(piece_id): model.get_score(piece_id)
                for piece_id in normal_ids
            }
        )
        expected = [
            len(model.encode(PROBE_TEXT[: end + 1])) for end in range(len(PROBE_TEXT))
        ]
        if vocabulary.prefix_counts([PROBE_TEXT])[0][1:].tolist() != expected:
            raise ValueError(
                f"{path} is not a BPE model with byte fallback that leaves its input unnormalised."
            )
        return vocabulary

    def prefix_counts(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a ragged array (values, offsets) where a text's entry i counts tokens in its first i characters."""
        offsets = arrays.lengths_to_offsets(np.fromiter(map(len, texts), np.int64) + 1)
        symbols = self._symbol_of[
            np.frombuffer((" " + " ".join(texts)).encode("utf-32-le"), "<u4")
        ]
        is_space = symbols == self._space
        is_word_start = is_space & arrays.run_start_mask(is_space)
        is_word_start[offsets[:-1]] = True
        word_offsets = np.append(np.flatnonzero(is_word_start), len(symbols))

        # Tokens never cross a word boundary, so each distinct word only needs to be counted once.
        words = arrays.to_binary_array(symbols, word_offsets).dictionary_encode()
        distinct_bytes, byte_offsets = arrays.flatten_bytes(words.dictionary)
        distinct_offsets = byte_offsets // symbols.itemsize
        word_prefix_counts = self._solve(
            distinct_bytes.view(np.int32), distinct_offsets
        )
        deltas = np.diff(word_prefix_counts, prepend=np.int32(0))
        deltas[distinct_offsets[:-1]] = word_prefix_counts[distinct_offsets[:-1]]

        deltas = deltas[
            arrays.concat_ranges(
                distinct_offsets[words.indices.to_numpy()], np.diff(word_offsets)
            )
        ]
        deltas[offsets[1:-1]] -= arrays.row_sums(deltas, offsets)[:-1]
        counts = np.cumsum(deltas, dtype=np.int32)
        counts[offsets[:-1]] = 0
        return counts, offsets

    def _solve(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the tokens in every prefix of every word, advancing all words one character at a time."""
        last_tokens = self._longest_tokens(symbols, offsets)
        counts = np.zeros(len(symbols), np.int32)
        starts = offsets[:-1]
        ends = offsets[1:]
        prefix_len = 0
        while len(starts) >= MIN_VECTORIZED_WORDS:
            pos = pending = starts + prefix_len
            prefix_len += 1
            while len(
                pending := pending[self._lengths[last_tokens[pending]] < prefix_len]
            ):
                tokens = last_tokens[pending]
                pending = pending[
                    ~self._can_follow(
                        last_tokens[pending - self._lengths[tokens]], tokens
                    )
                ]
                last_tokens[pending] = self._next_shorter[last_tokens[pending]]
            lengths = self._lengths[last_tokens[pos]]
            counts[pos] = (
                np.where(lengths < prefix_len, counts[pos - lengths], 0)
                + self._costs[last_tokens[pos]]
            )
            starts = starts[pos + 1 < ends]
            ends = ends[pos + 1 < ends]
        for start, end in zip(starts, ends):
            self._finish_word(last_tokens[start:end], counts[start:end], prefix_len)
        return counts

    def _finish_word(
        self, last_tokens: np.ndarray, counts: np.ndarray, prefix_len: int
    ) -> None:
        """Apply the ``_solve`` recurrence in place to the remainder of a single long word."""
        pair_cache: dict[tuple[int, int], bool] = {}

        def can_follow(*pair: int) -> bool:
            if pair not in pair_cache:
                pair_symbols = [
                    self._spellings[slice(*self._spelling_bounds[token : token + 2])]
                    for token in pair
                ]
                pair_cache[pair] = (
                    tuple(self._merges.merge_one(np.concatenate(pair_symbols).tolist()))
                    == pair
                )
            return pair_cache[pair]

        for pos in range(prefix_len, len(last_tokens)):
            token = last_tokens[pos]
            while (prev_pos := pos - self._lengths[token]) >= 0 and not can_follow(
                last_tokens[prev_pos], token
            ):
                token = self._next_shorter[token]
            last_tokens[pos], counts[pos] = token, self._costs[token] + (
                counts[prev_pos] if prev_pos >= 0 else 0
            )

    def _can_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each token pair's concatenated text encodes back to the same two tokens."""
        pairs, inverse = np.unique(
            left.astype(np.int64) << 32 | right, return_inverse=True
        )
        if len(self._known_pairs) > MAX_CACHED_PAIRS:
            self._known_pairs, self._known_answers = (
                self._known_pairs[-1:],
                self._known_answers[-1:],
            )
        cache_idx = np.searchsorted(self._known_pairs, pairs)
        is_miss = self._known_pairs[cache_idx] != pairs
        if is_miss.any():
            tokens = np.column_stack(np.divmod(pairs[is_miss], 1 << 32)).ravel()
            symbols = self._spellings[
                arrays.concat_ranges(
                    self._spelling_bounds[tokens], self._lengths[tokens]
                )
            ]
            encoded, offsets = self._merges.merge_rows(
                symbols, arrays.lengths_to_offsets(self._lengths[tokens])[::2]
            )
            is_valid = (np.diff(offsets) == 2) & (encoded[offsets[:-1]] == tokens[::2])
            self._known_pairs = np.insert(
                self._known_pairs, cache_idx[is_miss], pairs[is_miss]
            )
            self._known_answers = np.insert(
                self._known_answers, cache_idx[is_miss], is_valid
            )
            cache_idx += np.cumsum(is_miss) - is_miss
        return self._known_answers[cache_idx][inverse]

    def _build_trie(self, token_symbols: list[list[int]]) -> None:
        """Build a trie of reversed tokens. A node that represents a complete token uses that token's id."""
        nodes = {tuple(symbols): token for token, symbols in enumerate(token_symbols)}
        edges = {}
        for symbols in token_symbols:
            node = symbols[-1]
            for start in range(len(symbols) - 2, -1, -1):
                child = nodes.setdefault(tuple(symbols[start:]), len(nodes))
                edges[node << 32 | symbols[start]], node = child, child
        self._edges, self._children = pa.array(list(edges), pa.int64()), np.array(
            list(edges.values()), np.int64
        )

    def _longest_tokens(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token that ends at each position without crossing a word boundary."""
        longest = symbols.copy()
        is_word_start = np.zeros(len(symbols), bool)
        is_word_start[offsets[:-1]] = True
        pos = np.arange(len(symbols))
        nodes = symbols.astype(np.int64)
        depth = 0
        while len(pos):
            can_extend = ~is_word_start[pos]
            pos, depth = pos[can_extend] - 1, depth + 1
            edges = pc.index_in(nodes[can_extend] << 32 | symbols[pos], self._edges)
            pos = pos[edges.is_valid().to_numpy(False)]
            nodes = self._children[edges.drop_null().to_numpy()]
            longest[pos[nodes < self._size] + depth] = nodes[nodes < self._size]
        return longest
