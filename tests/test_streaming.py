"""Tests that streaming output is unaffected by micro-batch boundaries or a restart after a mid-batch failure."""

import dataclasses
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from meterlab.jobs import streams
from meterlab.jobs.feeds import split_into_batches, land_responses
from meterlab.jobs.preparation import RUN_TIME
from meterlab.schemas import FEED_RESPONSES_SCHEMA
from meterlab.sources.feeds import validate_responses
from meterlab.sources.store import Store
from tests.helpers import START, SqlReference, assert_same_rows, make_df, stored


def run_with_stop_before_commit(source_df, build_job, output_dir):
    """Run a job on two batches, fail after the second is written but before Spark commits it, then restart."""
    first_batch_df, second_batch_df = split_into_batches(
        source_df, source_df.columns[0], 2
    )
    first_batch_df.write.parquet(f"{output_dir}/inbox")
    job = build_job(
        source_df.sparkSession.readStream.schema(source_df.schema).parquet(
            f"{output_dir}/inbox"
        ),
        str(output_dir),
    )
    job.catch_up()
    second_batch_df.write.mode("append").parquet(f"{output_dir}/inbox")

    def write_then_fail(batch_df, batch_name):
        job.write_batch(batch_df, batch_name)
        raise RuntimeError("stopped")

    with pytest.raises(StreamingQueryException, match="stopped"):
        dataclasses.replace(job, write_batch=write_then_fail).catch_up()
    return job.catch_up()


@pytest.mark.parametrize(
    ("name", "build"),
    [
        ("stream_daily_consumption", streams.daily_consumption_job),
        ("stream_home_state", streams.home_state_job),
        ("stream_stuck_meters", streams.stuck_meters_job),
    ],
)
def test_batch_replay_is_idempotent(spark, odd_dir, tmp_path, name, build):
    result_df = run_with_stop_before_commit(
        spark.read.parquet(f"{odd_dir}/meter_readings.parquet"), build, tmp_path
    )
    expected = SqlReference(odd_dir).arrow(name)
    assert_same_rows(result_df.select(expected.column_names), expected)
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_failure_between_state_and_output_writes_loses_no_data(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_upsert = Store.upsert
    pending_failures = [RuntimeError("stopped")]

    def fail_once(store, df, batch=None):
        if store.path.endswith("deltas") and batch.endswith("_1") and pending_failures:
            raise pending_failures.pop()
        original_upsert(store, df, batch)

    monkeypatch.setattr(Store, "upsert", fail_once)
    readings_df = spark.read.parquet(f"{odd_dir}/meter_readings.parquet")
    result_df = run_with_stop_before_commit(
        readings_df, streams.meter_deltas_job, tmp_path
    )
    assert not pending_failures
    assert_same_rows(result_df, SqlReference(odd_dir).arrow("stream_meter_deltas"))


def test_quality_monitor_does_not_double_count_on_replay(spark, odd_dir, tmp_path):
    build_job = partial(
        streams.quality_monitor_job,
        regions=spark.read.parquet(f"{odd_dir}/home_regions.parquet"),
        run_time=RUN_TIME,
    )
    result_df = run_with_stop_before_commit(
        spark.read.parquet(f"{odd_dir}/raw_readings.parquet"), build_job, tmp_path
    )
    assert_same_rows(result_df, SqlReference(odd_dir).arrow("stream_quality_monitor"))


def test_responses_are_landed_or_quarantined_exactly_once(spark, odd_dir, tmp_path):
    responses_df = spark.read.parquet(f"{odd_dir}/feed_responses.parquet")
    health_df = run_with_stop_before_commit(
        responses_df, streams.feed_health_job, tmp_path
    )
    validation_results, expected_records = (
        SqlReference(odd_dir)(name) for name in ("feed_validation", "feed_ingest_job")
    )
    assert stored(tmp_path / "landing", "response_id", "record_no") == sorted(
        zip(expected_records.response_id, expected_records.record_no)
    )
    assert stored(tmp_path / "quarantine", "response_id") == sorted(
        zip(validation_results.query("verdict != 'ok'").response_id)
    )
    assert sum(row.n_responses for row in health_df.collect()) == len(
        validation_results
    )


def test_stream_deduplicates_backfilled_responses_and_rejects_checkpoint_reset(
    spark, tmp_path
):
    first, second = [
        (response_id, "https://site.invalid", START, 200, '{"data": [{"Reading": 1}]}')
        for response_id in (1, 2)
    ]
    land_responses(
        validate_responses(make_df(spark, [first], FEED_RESPONSES_SCHEMA)),
        str(tmp_path),
    )
    make_df(spark, [first, second], FEED_RESPONSES_SCHEMA).write.parquet(
        f"{tmp_path}/inbox"
    )
    job = streams.feed_health_job(
        spark.readStream.schema(FEED_RESPONSES_SCHEMA).parquet(f"{tmp_path}/inbox"),
        str(tmp_path),
    )
    job.catch_up()
    with pytest.raises(StreamingQueryException, match="Another stream"):
        dataclasses.replace(job, output=f"{tmp_path}/new-checkpoint").catch_up()
    assert stored(tmp_path / "landing", "response_id") == [(1,), (2,)]
