"""Text utilities for Arrow tasks: size-bounded batching, tokenization and grouping spans by row."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from meterlab.llm import arrays

BATCH_BYTES = 1 << 20
# Fixed overhead added to each row's size, so that batches of empty texts are also bounded.
ROW_OVERHEAD_BYTES = 64

NON_SPACE = rb"[^\x20\x09-\x0D]"
ALPHANUMERIC = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    target_size: int = BATCH_BYTES,
    columns: Sequence[str] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches that exceed ``target_size`` by at most one row.

    Size is measured over ``columns`` in bytes (elements for list columns), plus a fixed overhead per row.
    """
    pending, remaining = [], target_size
    for batch in batches:
        row_sizes = np.full(len(batch), ROW_OVERHEAD_BYTES)
        for column in batch.select(columns).columns:
            lengths = (
                pc.list_value_length(column)
                if pa.types.is_list(column.type)
                else pc.binary_length(column)
            )
            row_sizes += lengths.fill_null(0).to_numpy()
        row_offsets = arrays.lengths_to_offsets(row_sizes)
        start = 0
        while start < len(batch):
            end = min(
                len(batch), np.searchsorted(row_offsets, row_offsets[start] + remaining)
            )
            pending.append(batch.slice(start, end - start))
            remaining -= row_offsets[end] - row_offsets[start]
            start = end
            if remaining <= 0:
                yield pa.concat_batches(pending)
                pending, remaining = [], target_size
    if pending:
        yield pa.concat_batches(pending)


def add_batch_columns(
    df: DataFrame,
    inputs: Mapping[str, Column],
    added_ddl: str,
    compute: Callable[[pa.RecordBatch], Sequence],
    dropped: Sequence[str] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns declared in ``added_ddl`` by applying ``compute`` to size-bounded batches of ``inputs``.

    No shuffle is required. Existing columns pass through regardless of their names, except for those listed in
    ``dropped`` and those replaced by an added column.
    """
    added_schema = StructType.fromDDL(added_ddl)
    excluded_names = {name.lower() for name in (*added_schema.names, *dropped)}
    passthrough_fields = {
        f"_{i}": field
        for i, field in enumerate(df.schema)
        if field.name.lower() not in excluded_names
    }
    passthrough_cols = list(passthrough_fields)
    input_cols = list(inputs)
    arrow_schema = to_arrow_schema(added_schema)
    renamed = df.select("*", *inputs.values()).toDF(
        *(f"_{i}" for i in range(len(df.columns))), *input_cols
    )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, batch_bytes, input_cols):
            computed = pa.record_batch(list(compute(batch)), schema=arrow_schema)
            yield pa.record_batch(
                batch.select(passthrough_cols).columns + computed.columns,
                passthrough_cols + arrow_schema.names,
            )

    output_schema = StructType(
        [
            StructField(name, field.dataType)
            for name, field in passthrough_fields.items()
        ]
        + added_schema.fields
    )
    annotated = renamed.select(*passthrough_cols, *input_cols).mapInArrow(
        process_batches, output_schema
    )
    return annotated.toDF(
        *(field.name for field in passthrough_fields.values()), *added_schema.names
    )


@dataclass
class TokenizedBatch:
    """The tokens of a batch of texts, dictionary-encoded against a per-batch vocabulary.

    ``bounds`` holds the token offsets of each text; ``starts`` and ``ends`` are byte offsets into the batch.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across batches."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(False)), np.uint64
        )


def split_words(texts: pa.Array, byte_pattern: bytes = NON_SPACE) -> TokenizedBatch:
    """Lowercase A-Z and tokenize into maximal runs of bytes matching ``byte_pattern``. Null text has no tokens."""
    data, row_offsets = arrays.flatten_bytes(texts)
    lowercased = data.tobytes().lower()
    lookup_table = bytes(
        bool(re.match(byte_pattern, bytes([byte]))) for byte in range(256)
    )
    in_token = np.frombuffer(lowercased.translate(lookup_table), bool)
    continues_token = np.zeros(len(in_token) + 1, bool)
    continues_token[1:-1] = in_token[1:] & in_token[:-1]
    continues_token[row_offsets] = False
    starts = np.flatnonzero(in_token & ~continues_token[:-1])
    ends = np.flatnonzero(in_token & ~continues_token[1:]) + 1

    # Tokens alternate with separators. Marking the separators as null avoids copying the tokens.
    offsets = np.append(np.column_stack([starts, ends]), len(data))
    buffers = [
        pa.py_buffer(b"\x55" * (len(starts) // 4 + 1)),
        pa.py_buffer(offsets),
        pa.py_buffer(lowercased),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), 2 * len(starts), buffers
    ).dictionary_encode()
    codes = np.frombuffer(encoded.indices.buffers()[1], np.int32, len(encoded))[
        ::2
    ].copy()
    return TokenizedBatch(
        codes, encoded.dictionary, np.searchsorted(starts, row_offsets), starts, ends
    )


def to_span_lists(
    starts: np.ndarray, ends: np.ndarray, row_offsets: np.ndarray
) -> pa.Array:
    """Convert sorted batch-level spans to one ``SPANS_TYPE`` list per row, with offsets relative to the row start."""
    row_starts = row_offsets[arrays.find_row_indices(row_offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - row_starts, ends - row_starts], ["start", "end"]
    )
    return arrays.to_list_array(spans, np.searchsorted(starts, row_offsets))
