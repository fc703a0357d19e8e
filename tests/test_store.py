"""Tests for table storage: round trips, upserts and recovery from interrupted writes."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    pmod,
    raise_error,
    rand,
    when,
    xxhash64,
)

from meterlab.sources import store as stores
from meterlab.sources.store import (
    NarrowStore,
    Store,
    load_models,
    publish,
    save_models,
    write_report,
)
from tests.helpers import make_df, collect_shuffle_stats

SCHEMA = "home_id STRING, value DOUBLE"
EDGE_CASE_KEYS = [
    "a",
    "A",
    " a",
    "a ",
    "",
    "a/b=1%",
    'say "x", y',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "Åby",
    "#1",
    "007",
]


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_save_models_replaces_all_rows_of_matching_homes_only(spark, tmp_path):
    save_models(
        make_df(
            spark, [(key, value) for key in EDGE_CASE_KEYS for value in (1, 2)], SCHEMA
        ),
        str(tmp_path),
    )
    stored_df = save_models(
        make_df(spark, [("a", 9), ("new", 9)], SCHEMA), str(tmp_path)
    )
    assert rows(stored_df) == sorted(
        [
            ("a", 9),
            ("new", 9),
            *((key, value) for key in EDGE_CASE_KEYS[1:] for value in (1, 2)),
        ]
    )
    assert rows(Store.open(spark, str(tmp_path)).read()) == rows(stored_df)


def test_publish_replaces_table_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    first_version_df = publish(make_df(spark, [("a", 1)], SCHEMA), str(tmp_path))
    assert rows(publish(make_df(spark, [("b", 2)], SCHEMA), str(tmp_path))) == [
        ("b", 2)
    ]
    assert rows(first_version_df) == [("a", 1)] and (tmp_path / "notes.txt").exists()


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path), SCHEMA, ["home_id"])
    assert rows(store.read()) == []
    store.upsert(make_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(PySparkException):
        failing_expr = when(col("id") == 3, raise_error("stopped")).otherwise(2.0)
        store.upsert(
            spark.range(4).select(
                lit("a").alias("home_id"), failing_expr.alias("value")
            )
        )
    assert rows(store.read()) == [("a", 1)]
    store.upsert(make_df(spark, [("a", 3)], SCHEMA))
    assert rows(store.read()) == [("a", 3)]


def test_batch_replay_is_idempotent_and_history_stays_readable(spark, tmp_path):
    store = Store(spark, str(tmp_path), SCHEMA)
    for version, key in ((0, "a"), (1, "b"), (1, "b")):
        store.upsert(make_df(spark, [(key, version)], SCHEMA), f"stream_{version}")
    assert rows(store.read()) == [("a", 0), ("b", 1)]
    assert rows(store.read(before="stream_1")) == [("a", 0)]


def test_upsert_allows_batch_and_stream_writes_but_rejects_second_stream(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path), SCHEMA)
    for key, batch_name in (
        ("a", None),
        ("b", "first_0"),
        ("c", None),
        ("b", "first_0"),
    ):
        store.upsert(make_df(spark, [(key, 0)], SCHEMA), batch_name)
    assert rows(store.read()) == [("a", 0), ("b", 0), ("c", 0)]
    with pytest.raises(RuntimeError, match="Another stream"):
        store.upsert(make_df(spark, [("b", 0)], SCHEMA), "second_0")


@pytest.mark.parametrize("key", [["home_id"], []])
def test_compaction_merges_only_recent_parts(spark, tmp_path, monkeypatch, key):
    monkeypatch.setattr(stores, "MERGED_PARTS", 2)
    store = Store(spark, str(tmp_path), SCHEMA, key)
    records = [(home, index) for index, home in enumerate("abacbdd")]
    for row in records:
        store.upsert(make_df(spark, [row], SCHEMA))
    assert [(part.since, part.version) for part in store.parts()] == [
        (6, 6),
        (4, 5),
        (0, 3),
    ]
    assert rows(store.read()) == sorted(dict(records).items() if key else records)


def test_key_lookup_pushes_down_range_filter(spark, tmp_path, capsys):
    store = Store(spark, str(tmp_path), SCHEMA, ["home_id"])
    for version, homes in enumerate(["abcd", "bz"]):
        store.upsert(make_df(spark, [(home, version) for home in homes], SCHEMA))
    matched_df = store.read(
        matching=make_df(spark, [("b",), ("d",), ("d",)], "home_id STRING")
    )
    matched_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(home_id,b), LessThanOrEqual(home_id,d)"
        in capsys.readouterr().out
    )
    assert rows(matched_df) == [("b", 1), ("d", 0)]
    with pytest.raises(ValueError, match="key columns"):
        store.read(matching=matched_df)


def test_single_home_lookup_reads_one_bucket_without_shuffle(spark, data_dir, tmp_path):
    trees_df = spark.read.parquet(f"{data_dir}/deployed_trees.parquet")
    save_models(trees_df, str(tmp_path))
    all_trees_df = save_models(trees_df.where(col("tree").between(3, 4)), str(tmp_path))
    home_df = trees_df.where(col("tree") == 4).orderBy("home_id").limit(1)
    home_trees_df = load_models(spark, str(tmp_path), home_df)
    assert (
        sorted(row.tree for row in home_trees_df.collect()) == [3, 4]
        and collect_shuffle_stats(home_trees_df)
        == collect_shuffle_stats(all_trees_df)
        == []
    )

    # Corrupt the other buckets so the read fails unless they are pruned.
    store = Store.open(spark, str(tmp_path))
    target_bucket = (
        spark.read.parquet(store.parts()[0].path)
        .join(home_df, "home_id")
        .first()
        .key_bucket
    )
    other_files = [
        file
        for file in tmp_path.glob("*/*/*.parquet")
        if file.parent.name != f"key_bucket={target_bucket}"
    ]
    for file in other_files:
        file.write_text("not Parquet")
    assert (
        len(other_files) > 10
        and len(store.read(matching=home_df.select("home_id")).collect()) == 2
    )


def test_read_uses_broadcast_after_most_homes_are_replaced(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(stores, "MAX_BROADCAST_ROWS", 2)
    for version, homes in enumerate(["abcdef", "bcdef", "cdefg"]):
        stored_df = save_models(
            make_df(spark, [(home, version) for home in homes], SCHEMA), str(tmp_path)
        )
    stored_df.explain("extended")
    assert (
        "strategy=broadcast" in capsys.readouterr().out
        and collect_shuffle_stats(stored_df) == []
    )
    assert rows(stored_df) == [("a", 0), ("b", 1), *((home, 2) for home in "cdefg")]


def test_handles_null_keys_and_empty_writes_above_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_BROADCAST_ROWS", 0)
    for records in ([("a", 1), (None, 1), ("b", 1)], [(None, 2), ("a", 2)], []):
        save_models(make_df(spark, records, SCHEMA), str(tmp_path))
    assert sorted(load_models(spark, str(tmp_path)).collect(), key=str) == [
        ("a", 2),
        ("b", 1),
        (None, 2),
    ]
    assert rows(
        load_models(spark, str(tmp_path), make_df(spark, [("a", 0), ("c", 0)], SCHEMA))
    ) == [("a", 2)]


@pytest.mark.parametrize("kind", [Store, NarrowStore])
def test_read_returns_latest_rows_per_key_before_and_after_compaction(
    spark, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr(stores, "MERGED_PARTS", 3)
    store = kind(spark, str(tmp_path), SCHEMA, ["home_id"])
    latest_by_key = {}
    for version, homes in enumerate(
        [["a", "a", None, "b"], ["b", "b", "c"], [None, "c"], [], ["a", None, None]]
    ):
        store.upsert(make_df(spark, [(home, version) for home in homes], SCHEMA))
        latest_by_key |= {home: [(home, version)] * homes.count(home) for home in homes}
        assert Counter(map(tuple, store.read().collect())) == Counter(
            sum(latest_by_key.values(), [])
        )


def test_bucket_count_scales_with_size_and_pruning_handles_mixed_counts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "MERGED_PARTS", 4)
    store = NarrowStore(spark, str(tmp_path), SCHEMA, ["home_id"])
    for version in range(6):
        homes_df = spark.range(4000 * version, 4000 * version + 5000, numPartitions=1)
        store.upsert(
            homes_df.select(
                col("id").cast("string").alias("home_id"),
                (version + rand(0)).alias("value"),
            )
        )
        if version == 0:
            assert store.parts()[0].buckets == 1
        monkeypatch.setattr(stores, "BUCKET_BYTES", 20_000 if version < 4 else 1 << 30)
    latest_part, previous_part, compacted_part = store.parts()
    assert 1 == latest_part.buckets < previous_part.buckets < compacted_part.buckets

    # Corrupt the other buckets in each part so the read fails unless they are pruned.
    keys_df = make_df(spark, [("7",), ("16500",), ("20500",)], "home_id STRING")
    hashes = [row[0] for row in keys_df.select(xxhash64("home_id")).collect()]
    for part in (previous_part, compacted_part):
        target_dirs = {f"key_bucket={key_hash % part.buckets}" for key_hash in hashes}
        other_files = [
            file
            for file in Path(part.path).glob("*/*.parquet")
            if file.parent.name not in target_dirs
        ]
        assert other_files
        for file in other_files:
            file.write_text("not Parquet")
    for table in (store, Store.open(spark, str(tmp_path))):
        matched_df = table.read(matching=keys_df).withColumn("value", floor("value"))
        assert rows(matched_df) == [("16500", 4), ("20500", 5), ("7", 0)]


def test_bucket_count_defaults_to_sixteen_when_missing_from_part_name(spark, tmp_path):
    bucket = pmod(xxhash64("home_id"), 16).cast("int")
    part_df = make_df(spark, [(key, 0) for key in EDGE_CASE_KEYS], SCHEMA).withColumn(
        "_version", lit(0).cast("long")
    )
    part_df.withColumn("key_bucket", bucket).write.partitionBy("key_bucket").parquet(
        f"{tmp_path}/0000000000-delta-0a"
    )
    store = NarrowStore(spark, str(tmp_path), SCHEMA, ["home_id"])
    store.upsert(make_df(spark, [("a", 1)], SCHEMA))
    assert [part.buckets for part in store.parts()] == [1, 16]
    assert rows(
        store.read(matching=make_df(spark, [("a",), ("A",)], "home_id STRING"))
    ) == [("A", 0), ("a", 1)]
    assert rows(store.read(matching=make_df(spark, [], "home_id STRING"))) == []


def test_report_csv_round_trip_is_lossless(spark, tmp_path):
    report_df = make_df(
        spark,
        [(key, 0.1 + 1e-17 * 10**index) for index, key in enumerate(EDGE_CASE_KEYS)],
        SCHEMA,
    )
    assert rows(write_report(report_df, str(tmp_path))) == rows(report_df)
    assert all(
        file.read_text().startswith("home_id,value\n")
        for file in tmp_path.glob("*/*.csv")
    )


def test_empty_report_writes_no_files(spark, tmp_path):
    assert (
        rows(write_report(make_df(spark, [], SCHEMA), str(tmp_path)))
        == []
        == list(tmp_path.iterdir())
    )
