"""Stream sorted groups of rows to NumPy code as Arrow batches."""

from __future__ import annotations

import itertools
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructField, StructType

from meterlab.runtime import get_task_count

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, np.ndarray | pa.Array | list]

BYTES_PER_OUTPUT_BATCH = 2 << 20
# The five prime constants of the XXH64 hash.
XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def repartition_by_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Colocate each group in one partition, using an explicit partition count to keep small inputs parallel.

    If the last of several keys is an integer, it is treated as the block index within a home, and each home's
    blocks are assigned to partitions round-robin.
    """
    n_partitions = get_task_count(df.sparkSession)
    *parent_keys, block_key = keys
    if not parent_keys or not isinstance(df.schema[block_key].dataType, IntegralType):
        return df.repartition(n_partitions, *keys)
    partition_id = pmod(
        F.hash(*parent_keys) + col(block_key).cast("long"), n_partitions
    )
    return df.repartitionById(n_partitions, partition_id.cast("int"))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Batches], Iterable[Columns]],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each group within a partition and prepend the key columns to its output.

    Unlike ``applyInArrow``, this sorts each group by ``order_by`` and does not shuffle. Call
    `repartition_by_group` first to process complete groups, or skip it for a partial aggregation.
    """
    key_fields = [StructField(key, df.schema[key].dataType) for key in keys]
    output_schema = StructType([*key_fields, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for key, group in iter_groups(batches, keys):
            for columns in func(group):
                buffer.append((key, columns))
                buffered_bytes += sum(map(_size, columns.values()))
                if buffered_bytes >= BYTES_PER_OUTPUT_BATCH:
                    yield _to_record_batch(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield _to_record_batch(buffer, arrow_schema)

    return df.sortWithinPartitions(*keys, *order_by).mapInArrow(
        process_partition, output_schema
    )


def map_cogrouped_blocks(
    buffered_df: DataFrame,
    streamed_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, Batches], Iterable[Columns]],
    schema: str,
    order_by: Sequence[str] = (),
    unvisited: bool = False,
) -> DataFrame:
    """Call ``func`` with each bounded block of ``buffered_df`` and the ``streamed_df`` batches with the same keys.

    Only the block is held in memory, so the streamed side can be arbitrarily large. Keys without a block are
    skipped. Blocks without matching streamed rows are also skipped unless ``unvisited`` is set.
    """

    def process_cogroup(batches: Batches) -> Iterable[Columns]:
        block = None
        for (is_streamed,), side_batches in iter_groups(batches, ["_is_visitor"]):
            if is_streamed:
                return () if block is None else func(block, side_batches)
            block = pa.concat_batches(list(side_batches))
        return func(block, iter(())) if unvisited else ()

    def prepare_for_union(
        df: DataFrame, other_df: DataFrame, is_streamed: bool
    ) -> DataFrame:
        # Fill missing array columns with empty arrays: Arrow takes quadratic time on consecutive null arrays.
        existing_columns = set(df.columns)
        missing_arrays = [
            name
            for name, data_type in other_df.dtypes
            if data_type.startswith("array") and name not in existing_columns
        ]
        return df.withColumns(
            {"_is_visitor": lit(is_streamed)} | dict.fromkeys(missing_arrays, array())
        )

    combined_df = prepare_for_union(buffered_df, streamed_df, False).unionByName(
        prepare_for_union(streamed_df, buffered_df, True), allowMissingColumns=True
    )
    return map_groups(
        repartition_by_group(combined_df, keys),
        keys,
        process_cogroup,
        schema,
        ["_is_visitor", *order_by],
    )


def xxhash64(*columns: np.ndarray | int) -> np.ndarray:
    """Reproduce Spark's ``xxhash64`` for long columns, so NumPy code and Spark SQL make the same random choices."""
    prime1, prime2, prime3, prime4, prime5 = XXH64_PRIMES
    hashes = np.array([42], np.uint64)
    for column in columns:
        lane = np.atleast_1d(column).astype(np.uint64) * prime2
        hashes = (hashes + prime5 + 8) ^ (lane << 31 | lane >> 33) * prime1
        hashes = (hashes << 27 | hashes >> 37) * prime1 + prime4
        hashes = (hashes ^ hashes >> 33) * prime2
        hashes = (hashes ^ hashes >> 29) * prime3
        hashes ^= hashes >> 32
    return hashes.view(np.int64)


def matrix(column: pa.Array) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def iter_records(batches: Batches) -> Iterator[dict]:
    """Yield rows as dictionaries, materialising only a few megabytes at a time."""
    for batch in filter(len, batches):
        chunk_rows = max(1, len(batch) * BYTES_PER_OUTPUT_BATCH // max(1, batch.nbytes))
        for start in range(0, len(batch), chunk_rows):
            yield from batch.slice(start, chunk_rows).to_pylist()


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each group of consecutive rows with equal keys."""
    codes = [
        batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        for key in keys
    ]
    return np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))


def iter_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, Batches]]:
    """Yield ``(key, batches)`` for each group of consecutive rows with equal keys. Groups may span batches."""

    def iter_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            starts = find_group_starts(batch, keys)
            key_values = zip(*(batch[key].take(starts).to_pylist() for key in keys))
            for key, start, length in zip(
                key_values, starts, np.diff(starts, append=len(batch))
            ):
                yield key, batch.slice(start, length)

    for key, group in itertools.groupby(iter_slices(), key=itemgetter(0)):
        yield key, map(itemgetter(1), group)


def _to_record_batch(
    outputs: list[tuple[tuple, Columns]], schema: pa.Schema
) -> pa.RecordBatch:
    """Combine group outputs into one batch, since converting each separately costs more than fitting a small model."""
    keys, columns = zip(*outputs)
    key_indices = np.arange(len(keys)).repeat(
        [len(next(iter(output.values()))) for output in columns]
    )
    arrays = [
        pa.array(values, field.type).take(key_indices)
        for values, field in zip(zip(*keys), schema)
    ]
    for field in list(schema)[len(arrays) :]:
        chunks = [output[field.name] for output in columns]
        if isinstance(chunks[0], pa.Array):
            arrays.append(pa.concat_arrays(chunks).cast(field.type))
        elif isinstance(chunks[0], np.ndarray):
            arrays.append(pa.array(np.concatenate(chunks), field.type))
        else:
            arrays.append(
                pa.array(list(itertools.chain.from_iterable(chunks)), field.type)
            )
    return pa.record_batch(arrays, schema=schema)


def _size(values: np.ndarray | pa.Array | list) -> int:
    """Estimate the size of an output column in bytes."""
    if not isinstance(values, list):
        return values.nbytes
    return sum(
        getattr(value, "nbytes", None) or sys.getsizeof(value) for value in values
    )
