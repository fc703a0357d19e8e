"""Versioned result tables that stay consistent across failed or repeated runs.

Every write is a regular Spark write to a new versioned subdirectory (a part), and is committed only once Spark
writes its ``_SUCCESS`` marker. Nothing is overwritten or deleted, so readers see the previous version
until the new one is complete. Concurrent writers are not supported.

A keyed table is partitioned by a hash bucket of its first key column and sorted by key, so that key lookups
prune partitions and Parquet pages. Larger parts have more buckets, which keeps lookups cheap as
the table grows. The current version of each row is resolved from the key columns alone.
"""

from __future__ import annotations

import bisect
import functools
import math
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    rank,
    struct,
    xxhash64,
)

from meterlab.runtime import MAX_BROADCAST_ROWS, ensure_checkpoint_dir, get_task_count

# Number of adjacent same-tier parts compacted into one, so a row is rewritten only a logarithmic number of times.
MERGED_PARTS = 8
# Minimum (also the default if the part name has no count) and maximum buckets per part. Counts are powers of two,
# so a key's bucket out of MAX_BUCKETS determines its bucket in every part.
KEY_BUCKETS, MAX_BUCKETS = 16, 4096
BUCKET_BYTES = 256 << 20
PART_NAME_PATTERN = re.compile(
    r"(\d+)-(?:(?P<full>full)|delta|since(?P<since>\d+))(?:-in(?P<buckets>\d+))?-[0-9a-f]+(?:-(?P<batch>.+))?"
)

# These options round-trip any string, preserving whitespace, quotes, line breaks, and empty versus null.
CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n"}
WRITE_OPTIONS = {
    "csv": CSV_OPTIONS
    | {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    # A single tree can be many megabytes, so the writer must check the page size from the first row.
    "parquet": {"parquet.page.size.row.check.min": "1"},
}
READ_OPTIONS = {
    "parquet": {},
    "csv": CSV_OPTIONS | {"multiLine": "true", "nullValue": "\0"},
}


class Part(NamedTuple):
    """A subdirectory covering versions ``since`` through ``version``, and the micro-batch that wrote it."""

    version: int
    since: int
    path: str
    batch: str | None
    buckets: int


@dataclass(frozen=True)
class Store:
    """A versioned table stored under ``path``.

    Attributes:
        spark: The session used to read the table.
        path: The table directory, on any filesystem that Spark can write to.
        schema: The table schema, as a DDL string.
        key: The `upsert` key columns. Rows that share a key, such as all trees of a home, are replaced together.
            Partition directories are named by bucket rather than by key, so any string is a valid key.
        format: ``parquet``, or ``csv`` for tables without a key.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    format: str = "parquet"

    @classmethod
    def like(
        cls, df: DataFrame, path: str, key: Sequence[str] = (), format: str = "parquet"
    ) -> Store:
        """Return a store at ``path`` with the schema of ``df``."""
        return cls(df.sparkSession, path, df.schema.toNullable().toDDL(), key, format)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Store:
        """Open an existing Parquet table, using the schema and key of its latest write."""
        parts = cls(spark, path, schema="").parts()
        if not parts:
            raise FileNotFoundError(f"No finished write under {path}.")
        latest_df = spark.read.parquet(parts[0].path)
        key = (
            latest_df.schema["_version"].metadata["key"]
            if "_version" in latest_df.columns
            else ()
        )
        return cls.like(latest_df.drop("_version"), path, key)

    def read(
        self, before: str | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows or, if ``before`` is the last committed micro-batch, the snapshot preceding it.

        If given, ``matching`` holds a subset of the columns and filters the rows with a semi join. Its buckets and
        value ranges are pushed down to the scan. Rows are shuffled only if the matching keys exceed the broadcast
        limit, or if both the superseded and the retained older keys do. A new table reads as empty.
        """
        if (
            self.key
            and matching is not None
            and not set(matching.columns) <= set(self.key)
        ):
            raise ValueError(
                "A table with a key can only be matched on key columns, or replaced rows would reappear."
            )
        return self._load(self.parts(before), matching)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, self.next_version(), "full", self._buckets_like(self.parts()))

    def upsert(self, df: DataFrame, batch: str | None = None) -> None:
        """Upsert ``df``, replacing stored rows with the same key. If the table has no key, append.

        Streaming writers pass ``batch`` as ``<stream id>_<number>``; only an exact replay of the last one is skipped.
        A different stream id is rejected, since it implies a lost checkpoint and would redeliver all data.
        """
        listing = self._entries()
        if batch and (
            last_batch := next(
                (part.batch for part in self._finished(listing) if part.batch), None
            )
        ):
            if last_batch == batch:
                return
            if last_batch.rpartition("_")[0] != batch.rpartition("_")[0]:
                raise RuntimeError(
                    f"Another stream has written {self.path}. Restore its checkpoint or start afresh."
                )
        parts, compaction_span = self._current(listing), 1
        version = parts[0].version + 1 if parts else 0
        while (version + 1) % (compaction_span * MERGED_PARTS) == 0:
            compaction_span *= MERGED_PARTS
        parts_to_compact = [
            part for part in parts if part.version > version - compaction_span
        ]
        if not parts_to_compact:
            n_writes = version - parts[0].since if parts else 1
            self._write(
                df, version, "delta", self._buckets_like(parts[:1], 1 / n_writes), batch
            )
            return
        retained_df = self._load(parts_to_compact)
        if self.key:
            # Wrap the key in a struct to make the join null-safe.
            key = struct(*self.key)
            retained_df = retained_df.join(
                df.select(key.alias("_key")), key == col("_key"), "left_anti"
            )
        df = retained_df.unionByName(df, allowMissingColumns=True)
        self._write(
            df,
            version,
            f"since{parts_to_compact[-1].since}",
            self._buckets_like(parts_to_compact),
            batch,
        )

    def next_version(self) -> int:
        """Return the version number of the next write, starting at 0."""
        return next((part.version + 1 for part in self._finished(self._entries())), 0)

    def parts(self, before: str | None = None) -> list[Part]:
        """Return the table's active parts, newest first. Other subdirectories are history and can be archived."""
        listing = self._entries()
        last_batch_part = before and next(
            (part for part in self._finished(listing) if part.batch), None
        )
        return self._current(
            listing,
            (
                last_batch_part.version
                if last_batch_part and last_batch_part.batch == before
                else None
            ),
        )

    def _current(self, listing: Sequence, end: int | None = None) -> list[Part]:
        latest_part = next(self._finished(listing, end), None)
        return (
            [latest_part, *self._current(listing, latest_part.since)]
            if latest_part
            else []
        )

    def _finished(self, listing: Sequence, end: int | None = None) -> Iterator[Part]:
        """Yield the committed parts before version ``end``, newest first. Entries are inspected lazily."""

        def get_name(entry) -> str:
            return entry.getPath().getName()

        for i in reversed(
            range(
                len(listing)
                if end is None
                else bisect.bisect(listing, f"{end:010d}", key=get_name)
            )
        ):
            m = PART_NAME_PATTERN.fullmatch(get_name(listing[i]))
            if m and self._entries(f"{m[0]}/_SUCCESS"):
                since = 0 if m["full"] else int(m["since"] or m[1])
                yield Part(
                    int(m[1]),
                    since,
                    f"{self.path}/{m[0]}",
                    m["batch"],
                    int(m["buckets"] or KEY_BUCKETS),
                )

    def _entries(self, pattern: str = "[0-9]*") -> Sequence:
        """List the Hadoop file statuses matching ``pattern`` under the table directory, sorted by name."""
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(
            f"{self.path}/{pattern}"
        )
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(
                hadoop_path
            )
            or []
        )

    def _bytes(self, part: Part) -> int:
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(part.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
            .getContentSummary(hadoop_path)
            .getLength()
        )

    def _buckets_like(self, parts: Sequence[Part], fraction: float = 1.0) -> int:
        """Return the bucket count for a write estimated at ``fraction`` of the total size of ``parts``."""
        n_buckets = (
            fraction * sum(map(self._bytes, parts)) / BUCKET_BYTES if self.key else 0
        )
        return min(
            MAX_BUCKETS,
            2
            ** math.ceil(
                math.log2(max(n_buckets, self._fewest_buckets(is_first=not parts)))
            ),
        )

    def _fewest_buckets(self, is_first: bool) -> int:
        """Return the minimum bucket count. A first write has no size estimate, so it gets at least one per task."""
        return max(KEY_BUCKETS, get_task_count(self.spark) if is_first else 0)

    def _load(self, parts: list[Part], matching: DataFrame | None = None) -> DataFrame:
        apply_filter, bucket_ids = (
            self._narrowing(matching)
            if matching is not None and parts
            else (lambda df: df, [])
        )
        reader = self.spark.read.format(self.format).options(
            **READ_OPTIONS[self.format]
        )
        if not self.key or not parts:
            return apply_filter(
                reader.schema(self.schema).load([part.path for part in parts])
            )

        def scan_part(part: Part) -> DataFrame:
            df = reader.schema(f"{self.schema}, _version BIGINT, key_bucket INT").load(
                part.path
            )
            bucket_list = ", ".join(
                sorted({str(bucket_id % part.buckets) for bucket_id in bucket_ids})
            )
            return (
                df.where(f"key_bucket IN ({bucket_list}) OR key_bucket IS NULL")
                if bucket_list
                else df
            )

        df, *older_dfs = map(scan_part, parts)
        df = apply_filter(df)
        if older_dfs:
            df = self._resolved(
                apply_filter(functools.reduce(type(df).union, older_dfs)), df
            )
        return df.drop("_version", "key_bucket")

    def _resolved(self, older_df: DataFrame, latest_df: DataFrame) -> DataFrame:
        """Union ``latest_df`` with the rows of ``older_df`` that have not been superseded.

        Joins on the smaller of the retained and superseded key sets, which is usually small enough to broadcast.
        """
        ensure_checkpoint_dir(self.spark)
        versioned_key = struct(*self.key, "_version")
        is_current = col("_version") == col("_last")
        versions_df = (
            older_df.withColumn("_older", col("_version"))
            .unionByName(latest_df, allowMissingColumns=True)
            .groupBy(*self.key)
            .agg(
                F.max("_version").alias("_last"),
                explode(collect_set("_older")).alias("_version"),
            )
            .select(versioned_key.alias("_entry"), is_current.alias("_stays"))
            .checkpoint()
        )
        n_retained, n_superseded = versions_df.agg(
            count_if("_stays"), count_if(~col("_stays"))
        ).first()
        keys_df = versions_df.where(col("_stays") == (n_retained < n_superseded))
        keys_df = (
            broadcast(keys_df)
            if min(n_retained, n_superseded) <= MAX_BROADCAST_ROWS
            else keys_df
        )
        join_type = "left_semi" if n_retained < n_superseded else "left_anti"
        return latest_df.union(
            older_df.join(keys_df, versioned_key == col("_entry"), join_type)
        )

    def _narrowing(
        self, matching: DataFrame
    ) -> tuple[Callable[[DataFrame], DataFrame], list[int]]:
        """Return a filter function for the matching rows and, if known, their bucket ids out of ``MAX_BUCKETS``."""
        ensure_checkpoint_dir(self.spark)
        keys_df, join_cols = matching.distinct().checkpoint(), matching.columns
        can_prune_buckets = bool(self.key) and self.key[0] in join_cols
        n_keys, bucket_ids, *ranges = keys_df.agg(
            count("*"),
            collect_set(
                self._bucket(MAX_BUCKETS)
                if can_prune_buckets
                else lit(None).cast("int")
            ),
            *(
                array(F.min(name), F.max(name)).cast("array<string>")
                for name in join_cols
            ),
        ).first()
        in_range = lit(True)
        for field, bounds in zip(matching.schema, ranges):
            in_range &= col(field.name).between(
                *(lit(bound).cast(field.dataType) for bound in bounds)
            )
        keys_df = broadcast(keys_df) if n_keys <= MAX_BROADCAST_ROWS else keys_df
        return (
            lambda df: df.where(in_range)
            .join(keys_df, join_cols, "left_semi")
            .select(df.columns),
            bucket_ids,
        )

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(col(self.key[0]).cast("string")), n_buckets).cast("int")

    def _write(
        self,
        df: DataFrame,
        version: int,
        kind: str,
        n_buckets: int,
        batch: str | None = None,
    ) -> None:
        layout = f"{kind}-in{n_buckets}" if self.key else kind
        part_name = f"{version:010d}-{layout}-{uuid.uuid4().hex[:8]}" + (
            f"-{batch}" if batch else ""
        )
        part_path = f"{self.path}/{part_name}"
        options = WRITE_OPTIONS[self.format] | {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"
        }
        if not self.key:
            df.write.save(part_path, self.format, **options)
            return
        df = df.select(
            "*",
            lit(version)
            .cast("long")
            .alias("_version", metadata={"key": list(self.key)}),
        )
        bucketed_df = df.withColumn("key_bucket", self._bucket(n_buckets))
        if n_buckets > 1:
            # Rebalancing writes a small bucket as a single file and splits a large one across tasks.
            bucketed_df = bucketed_df.hint("rebalance", "key_bucket")
        writer = bucketed_df.sortWithinPartitions(
            "key_bucket", *self.key
        ).write.options(**options)
        writer.partitionBy("key_bucket").parquet(part_path)
        if not self._entries(f"{part_name}/key_bucket=*"):
            # An empty partitioned write produces only _SUCCESS, but `open` needs a file to read the schema from.
            df.limit(0).write.parquet(part_path, mode="append")


class NarrowStore(Store):
    """A `Store` for tables with a few narrow rows per key, such as streaming state. The file layout is the same.

    The keys are nearly as large as the full rows, so deduplicating with a single shuffle is cheaper than
    a separate pass over the keys. Small writes use a single bucket and skip the shuffle.
    """

    def _fewest_buckets(self, is_first: bool) -> int:
        return 1

    def _resolved(self, older_df: DataFrame, latest_df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("_version"))
        )
        return (
            latest_df.union(older_df)
            .withColumn("_age", version_rank)
            .where(col("_age") == 1)
            .drop("_age")
        )


def publish(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored rows."""
    store = Store.like(df, path)
    store.replace(df)
    return store.read()


def write_report(report_df: DataFrame, path: str) -> DataFrame:
    """Replace the CSV report at ``path`` and return the stored rows. An empty report is not written.

    ``report_df`` is evaluated twice, so checkpoint it first if it is expensive to compute.
    """
    if report_df.isEmpty():
        return report_df
    store = Store.like(report_df, path, format="csv")
    store.replace(report_df)
    return store.read()


def save_models(models: DataFrame, path: str) -> DataFrame:
    """Upsert ``models`` by ``home_id`` and return the full table."""
    store = Store.like(models, path, key=["home_id"])
    store.upsert(models)
    return store.read()


def load_models(
    spark: SparkSession, path: str, homes: DataFrame | None = None
) -> DataFrame:
    """Load the models for ``homes``, scanning only their buckets. Defaults to all homes."""
    return Store.open(spark, path).read(
        matching=None if homes is None else homes.select("home_id")
    )


def save_scalers(scalers: DataFrame, path: str) -> DataFrame:
    """Upsert ``scalers`` by ``home_id`` and return the full table."""
    return save_models(
        scalers.select("home_id", "feature", "n_rows", "data_min", "data_max"), path
    )
