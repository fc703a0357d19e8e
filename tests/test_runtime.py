"""Tests for scratch paths, filesystem resolution and broadcast size checks."""

from types import SimpleNamespace

import pytest

from meterlab import runtime


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    paths = {runtime.make_scratch_path(spark, "x") for _ in range(2)}
    assert len(paths) == 2 and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.ensure_checkpoint_dir(cluster_session)


def test_lookup_is_broadcast_only_within_row_limit(spark, monkeypatch, capsys):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 3)
    for n_rows, expect_broadcast in ((3, True), (4, False)):
        runtime.broadcast_if_small(spark.range(n_rows)).explain(extended=True)
        assert ("broadcast" in capsys.readouterr().out) == expect_broadcast


def test_resolve_filesystem_converts_hadoop_uris(monkeypatch):
    assert (
        runtime.resolve_filesystem("file:/shared/two%20words")[1] == "/shared/two words"
    )
    monkeypatch.setattr(runtime.pyarrow.fs, "FileSystem", SimpleNamespace(from_uri=str))
    assert (
        runtime.resolve_filesystem("s3a://made-up-bucket/s3a")
        == "s3://made-up-bucket/s3a"
    )
