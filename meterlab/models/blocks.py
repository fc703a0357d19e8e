"""Shared block storage for tree training data.

Hyperparameter tuning fits thousands of trees on the same rows. Sending each task its own copy would shuffle those
rows hundreds of times, so Spark serializes them into blocks and writes one Parquet table to shared storage.
After that, only block *addresses* are shuffled, and each task reads the row groups it needs. The stored data
survives executor loss.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    var_pop,
    when,
    xxhash64,
)

from meterlab.models.groups import (
    Batches,
    Columns,
    map_groups,
    matrix,
    repartition_by_group,
)
from meterlab.operators.series import Running, Series
from meterlab.runtime import (
    run_concurrently,
    get_max_group_rows,
    make_scratch_path,
    resolve_filesystem,
    get_task_count,
)

# Multiplier on the per-task row limit, since single-precision feature rows use much less memory than other rows.
COMPACT_ROWS = 4
BLOCKS_PER_TASK = 8
# The Java functions track a home's rows in a 64-word bitset. Disable them if the session cannot add a JAR.
JAVA_TREES = "spark.meterlab.javaTrees"
JAVA_TREE_ROWS = 4096
# Small row groups limit read amplification when a task fetches its blocks.
WRITE_OPTIONS = {
    "parquet.block.size": 2 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def max_task_rows(spark: SparkSession) -> int:
    """Return the row limit for fitting a tree in one task, capped so that sums of encoded targets stay exact."""
    return min(COMPACT_ROWS * get_max_group_rows(spark), 2**20)


def uses_java_trees(spark: SparkSession) -> bool:
    """Return whether `meterlab.models.java_trees` is enabled. The fitted trees are identical either way."""
    return spark.conf.get(JAVA_TREES, "true").lower() == "true"


@dataclass(frozen=True)
class TrainingSet:
    """Persisted training data for multiple homes. Build it once with `of` and reuse it across searches and fits.

    Attributes:
        blocks: The ``address`` of each ``home_id`` and ``block``.
        folds: Statistics per home and ``fold``: the row count ``n_fold``, the home's ``n_train``, the target's
            ``low``, ``high`` and ``variance``, and ``is_small`` (the home has one small block and finite targets).
        block_rows: Number of rows in a full block.
        largest: Row count of the largest home.
        checksums: Each home's ``n_train`` and a ``checksum`` of its rows exactly as serialized for training.
        small_blocks: Serialized rows of all small homes, and possibly others.
        small_rows: Total row count of small homes.
        other_rows: Total row count of all other homes.
    """

    blocks: DataFrame
    folds: DataFrame
    block_rows: int
    largest: int
    checksums: DataFrame
    small_blocks: DataFrame
    small_rows: int
    other_rows: int

    @classmethod
    def of(cls, train: DataFrame | TrainingSet) -> TrainingSet:
        """Persist the features ``x``, target ``y`` and optional contiguous ``fold``, shuffling the rows only once.

        ``sample_no`` is the zero-based row index within a home. ``train`` is scanned twice, so checkpoint it first.
        """
        if isinstance(train, TrainingSet):
            return train
        spark = train.sparkSession
        keys = ["home_id", "block"]
        scratch_dir = make_scratch_path(spark, "training")
        block_rows = max(1, max_task_rows(spark) // BLOCKS_PER_TASK)
        fold = col("fold").cast("int") if "fold" in train.columns else lit(1)
        samples = train.select("home_id", "sample_no", fold.alias("fold"), "x", "y")
        samples = repartition_by_group(
            samples.withColumn("block", floor(col("sample_no") / block_rows)), keys
        )
        schema = "n_rows BIGINT, folds ARRAY<INT>, x_type STRING, x BINARY, y BINARY, fold BINARY"
        serialized = map_groups(samples, keys, _serialize_blocks, schema, ["sample_no"])
        serialized = serialized.withColumn(
            "checksum", xxhash64("block", *TrainingRows._fields)
        )
        max_small_rows = (
            min(JAVA_TREE_ROWS, block_rows) if uses_java_trees(spark) else 0
        )

        def compute_fold_stats() -> tuple[DataFrame, list[int]]:
            home_window = Window.partitionBy("home_id")
            is_small = col("is_small")
            target_aggs = (
                F.min("y").alias("low"),
                F.max("y").alias("high"),
                var_pop("y").alias("variance"),
            )
            folds = train.groupBy("home_id", fold.alias("fold")).agg(
                F.count("*").alias("n_fold"), *target_aggs
            )
            n_train = F.sum("n_fold").over(home_window)
            target_range = F.max("high").over(home_window) - F.min("low").over(
                home_window
            )
            size_columns = {
                "n_train": n_train,
                "is_small": (n_train <= max_small_rows) & (target_range < math.inf),
            }
            folds = folds.withColumns(size_columns).checkpoint()
            count_aggs = (
                F.sum(when(condition, col("n_fold")))
                for condition in (is_small, ~is_small)
            )
            return folds, [
                count or 0 for count in folds.agg(F.max("n_train"), *count_aggs).first()
            ]

        writer = serialized.write.options(**WRITE_OPTIONS)
        (folds, (max_home_rows, *row_counts)), _ = run_concurrently(
            spark, compute_fold_stats, lambda: writer.parquet(scratch_dir)
        )
        address = struct(
            "block",
            (col("block") * block_rows).alias("first"),
            "folds",
            col("_metadata.file_path").alias("file"),
            col("_metadata.row_index").alias("row"),
        )
        stored_blocks = spark.read.schema(serialized.schema).parquet(scratch_dir)
        home_aggs = F.sum("n_rows").alias("n_train"), bit_xor("checksum").alias(
            "checksum"
        )
        blocks = stored_blocks.select(*keys, address.alias("address"))
        checksums = stored_blocks.groupBy("home_id").agg(*home_aggs)
        small_candidates = stored_blocks.where(
            (col("block") == 0) & (col("n_rows") <= max_small_rows)
        )
        small_blocks = small_candidates.select(
            "home_id", "x_type", *TrainingRows._fields
        )
        return cls(
            blocks,
            folds,
            block_rows,
            max_home_rows,
            checksums,
            small_blocks,
            *row_counts,
        )

    def with_addresses(self, plans: DataFrame, max_rows: int) -> DataFrame:
        """Join each home's sorted block ``addresses`` to ``plans``, whose homes must have at most ``max_rows`` rows."""
        blocks_by_home = self.blocks.where(
            col("block") * self.block_rows < max_rows
        ).groupBy("home_id")
        return plans.join(
            blocks_by_home.agg(sort_array(collect_list("address")).alias("addresses")),
            "home_id",
        )


class TrainingRows(NamedTuple):
    """Consecutive training rows for one home."""

    x: np.ndarray
    y: np.ndarray
    fold: np.ndarray


class BlockReader:
    """Read blocks within a task, caching the current row group because blocks of small homes share one."""

    def __init__(self):
        self._uri = self._file = self._starts = self._number = self._group = None

    def read(self, *addresses: dict) -> TrainingRows:
        """Read the blocks at ``addresses`` and concatenate their rows in order."""
        return TrainingRows(
            *map(
                np.concatenate,
                zip(
                    *(
                        self._read_one(address["file"], address["row"])
                        for address in addresses
                    )
                ),
            )
        )

    def _read_one(self, uri: str, row_index: int) -> TrainingRows:
        if uri != self._uri:
            filesystem, path = resolve_filesystem(uri)
            self._uri, self._file, self._number = (
                uri,
                pq.ParquetFile(filesystem.open_input_file(path)),
                None,
            )
            row_counts = [
                self._file.metadata.row_group(i).num_rows
                for i in range(self._file.num_row_groups)
            ]
            self._starts = np.cumsum([0, *row_counts])
        row_group_index = int(np.searchsorted(self._starts, row_index, "right")) - 1
        if row_group_index != self._number:
            self._group = self._file.read_row_group(
                row_group_index, ["x_type", *TrainingRows._fields], use_threads=False
            )
            self._number = row_group_index
        (block,) = self._group.slice(
            row_index - self._starts[row_group_index], 1
        ).to_pylist()
        x = np.frombuffer(block["x"], block["x_type"])
        y = np.frombuffer(block["y"])
        return TrainingRows(
            x.reshape(len(y), -1), y, np.frombuffer(block["fold"], np.int32)
        )


def to_single_precision(x: np.ndarray) -> np.ndarray:
    """Round to 24 significant bits to halve memory use and discard floating-point noise.

    The result is float64 only if a value overflows float32, so that such values remain distinct. Infinity and
    NaN would produce invalid split thresholds, so they are replaced with the most extreme finite values.
    """
    x = np.nan_to_num(x.astype(np.float64), nan=np.finfo(np.float64).max)
    with np.errstate(over="ignore"):
        x_float32 = x.astype(np.float32)
    in_range = np.isfinite(x_float32)
    return (
        x_float32
        if in_range.all()
        else np.where(
            in_range, x_float32, (x.view(np.int64) & -(1 << 29)).view(np.float64)
        )
    )


def _serialize_blocks(batches: Batches) -> Iterator[Columns]:
    block = pa.concat_batches(list(batches))
    rows = TrainingRows(
        to_single_precision(matrix(block["x"])),
        block["y"].to_numpy(),
        block["fold"].to_numpy(),
    )
    serialized = {name: [values.tobytes()] for name, values in rows._asdict().items()}
    yield {
        "n_rows": [len(block)],
        "folds": [np.unique(rows.fold)],
        "x_type": [rows.x.dtype.str],
    } | serialized


def assign_trees_to_tasks(
    plans: DataFrame, tree_cost: Column, max_task_cost: int, order_by: Sequence[str]
) -> DataFrame:
    """Order ``plans`` by ``order_by`` and partition their ``n_trees`` trees into tasks of roughly equal cost.

    Each output row is a plan, identified by ``forest``, with a half-open tree range from ``first`` to ``end``.
    Each partition holds one task's ranges. The task count is chosen to keep the cluster busy and each task within
    ``max_task_cost``. Plans are split only at task boundaries, so adding trees mostly lengthens the ranges.
    """
    spark = plans.sparkSession
    plans_with_cost = plans.withColumns(
        {"cost": tree_cost.cast("long"), "forest": monotonically_increasing_id()}
    ).checkpoint()
    tree_cost, n_trees, task = col("cost"), col("n_trees"), col("task")
    n_plans, total_cost = plans_with_cost.agg(
        F.count("*"), coalesce(F.sum(tree_cost * n_trees), lit(1))
    ).first()
    n_tasks = max(get_task_count(spark, waves=3), math.ceil(total_cost / max_task_cost))
    task_budget = lit(total_cost // n_tasks + 1).cast("long")

    ordered_plans = Series.whole(
        plans_with_cost,
        [*order_by, "forest"],
        is_small=n_plans <= get_max_group_rows(spark),
    )
    cost_offset = col("spent") - tree_cost * n_trees
    task_ids = sequence(
        *(
            call_function("div", start, task_budget)
            for start in (cost_offset, col("spent") - tree_cost)
        )
    )
    first, end = (
        call_function(
            "div", boundary * task_budget - cost_offset + tree_cost - 1, tree_cost
        )
        for boundary in (task, task + 1)
    )
    return (
        ordered_plans.running(spent=Running("sum", tree_cost * n_trees))
        .rows.withColumn("task", explode(task_ids))
        .withColumns({"first": greatest(first, lit(0)), "end": least(end, n_trees)})
        .where(col("first") < col("end"))
        .repartitionById(n_tasks, task.cast("int"))
        .drop("cost", "spent")
    )
