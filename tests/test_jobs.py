"""End-to-end tests that run jobs through the CLI and check their output tables."""

import json

import pandas as pd
import pyarrow.parquet as pq
import pytest

from meterlab.cli import JOBS, main
from meterlab.jobs.forest import forest_causal_metrics, refit_forests
from meterlab.jobs.preparation import parse_raw_records
from meterlab.schemas import FEED_FIELD_TO_COLUMN, TABLE_SCHEMAS
from meterlab.sources.store import Store
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    make_raw_readings,
    stored,
)


def write(directory, name, rows, table="raw_readings", without=()):
    pq.write_table(
        make_arrow_table(rows, table).drop_columns(list(without)), directory / name
    )
    return str(directory / name)


def run_cli(job, input_path, output_path, *options):
    main(
        [
            job,
            "--input",
            str(input_path),
            "--output",
            str(output_path),
            *map(str, options),
        ]
    )


def test_daily_job_from_json_response(spark, tmp_path):
    records = [
        *make_raw_readings("A", 48),
        *make_raw_readings("B", 1),
        *make_raw_readings("unasked", 5),
        (0, "A", "junk", "1:00", "5", None, None, None),
    ]
    (tmp_path / "feed.json").write_text(
        json.dumps(
            {"data": [dict(zip(FEED_FIELD_TO_COLUMN, row[1:])) for row in records]}
        )
    )
    run_cli(
        "daily",
        tmp_path / "feed.json",
        tmp_path,
        "--format",
        "json",
        "--homes",
        "A",
        "B",
        "C",
        "--run-time",
        "2024-02-01",
    )
    assert stored(tmp_path / "profile", "home_id", "span_days") == [("A", 1), ("A", 1)]
    assert stored(tmp_path / "missing_homes", "home_id", "reason") == [
        ("B", "no_valid_days"),
        ("C", "no_readings"),
    ]
    assert stored(tmp_path / "run_report", "rows_fetched", "failed_timestamps") == [
        (55, 1)
    ]


@pytest.mark.parametrize(
    ("status", "body", "verdict"),
    [(503, '{"data": []}', "bad_status"), (200, "{}", "no_data")],
)
def test_rejected_response_fails_job_before_writing_output(
    spark, tmp_path, status, body, verdict
):
    log_path = write(
        tmp_path,
        "log",
        [(1, "https://site.invalid", pd.Timestamp("2024"), status, body)],
        "feed_responses",
    )
    with pytest.raises(SystemExit, match=verdict):
        run_cli("linear", log_path, tmp_path / "out", "--format", "responses")
    assert not (tmp_path / "out").exists()


def test_linear_job_without_weather_columns(spark, tmp_path):
    rows = [*make_raw_readings("A", 74), *make_raw_readings("short", 73, first_id=100)]
    run_cli(
        "linear",
        write(tmp_path, "raw", rows, without=["temperature_raw", "humidity_raw"]),
        tmp_path,
        "--fill-scope",
        "home",
    )
    assert stored(tmp_path / "metrics", "home_id", "n_train", "n_test") == [
        ("A", 40, 10)
    ]
    assert stored(tmp_path / "predictions", "sample_no") == list(zip(range(10)))
    assert stored(tmp_path / "run_report", "homes_trained") == [(1,)]


def test_forest_job_writes_models_reports_and_importances(spark, tmp_path):
    rows = [
        *make_raw_readings("A", 120),
        *make_raw_readings("short", 30, first_id=200),
        *make_raw_readings("unasked", 80, first_id=300),
    ]
    regions_path = write(
        tmp_path, "regions", [("A", "Hills"), ("short", "Coast")], "home_regions"
    )
    requests_path = write(
        tmp_path,
        "lists",
        [("A", "forest"), ("short", "forest"), ("unasked", "daily")],
        "home_requests",
    )
    run_cli(
        "forest",
        write(tmp_path, "raw", rows, without=["status"]),
        tmp_path,
        "--regions",
        regions_path,
        "--requests",
        requests_path,
        "--causal",
    )

    ((n_trees, r2),) = stored(tmp_path / "metrics", "n_trees", "r2")
    assert r2 > 0.9
    assert stored(tmp_path / "models", "home_id", "tree") == [
        ("A", tree) for tree in range(n_trees)
    ]
    assert stored(tmp_path / "skipped_homes", "home_id", "n_rows") == [("short", 30)]
    assert stored(
        tmp_path / "run_report", "rows_fetched", "rows_selected", "rows_cleaned"
    ) == [(230, 150, 150)]
    features = set(
        pd.concat(map(pd.read_csv, tmp_path.glob("importances/*/*.csv"))).feature
    )
    tuning = stored(tmp_path / "tuning", "search_round", "is_best", "n_trees")
    assert sum(row[0] == "random" for row in tuning) == 20 and sum(
        row[0] == "grid" for row in tuning
    ) in (6, 12)
    assert [row[0] for row in tuning if row[1]] == ["grid", "random"] and (
        "grid",
        True,
        n_trees,
    ) in tuning
    assert (
        len(features) == 21
        and {"region_Coast", "region_Hills", "past_diff_1"} < features
    )


def test_refit_replaces_all_trees_of_refitted_homes_only(spark, tmp_path):
    readings = parse_raw_records(
        make_df(
            spark,
            [*make_raw_readings("A", 80), *make_raw_readings("B", 80, first_id=100)],
            "raw_readings",
        )
    ).checkpoint()
    for tree_counts in ({"A": 5, "B": 3}, {"A": 2, "gone": 2}):
        settings = make_df(
            spark,
            [(home, n, 3, 5, 2, "sqrt", None) for home, n in tree_counts.items()],
            "forest_settings",
        )
        refit_forests(readings, settings, str(tmp_path))
    deployed_trees = Store(
        spark, f"{tmp_path}/models", TABLE_SCHEMAS["deployed_trees"], ["home_id"]
    ).read()
    assert sorted(row[:2] for row in deployed_trees.collect()) == [
        ("A", 0),
        ("A", 1),
        ("B", 0),
        ("B", 1),
        ("B", 2),
    ]
    assert stored(tmp_path / "skipped_homes", "home_id", "n_rows") == [("gone", 0)]

    readings.write.parquet(f"{tmp_path}/readings")
    run_cli("forest-score", tmp_path / "readings", tmp_path, "--homes", "A", "gone")
    assert stored(tmp_path / "predictions", "home_id", "n_trees") == [("A", 2)] * 56


def test_horizon_job_reports_useful_forecast_horizon_per_model(spark, tmp_path):
    records = [
        *make_raw_readings("A", 200),
        *make_raw_readings("brief", 74, 1, 200),
        *make_raw_readings("short", 73, 2, 300),
    ]
    parse_raw_records(make_df(spark, records, "raw_readings")).write.parquet(
        f"{tmp_path}/readings"
    )
    run_cli("horizon", tmp_path / "readings", tmp_path, "--steps", 12)
    step_errors = stored(
        tmp_path / "horizon_errors", "home_id", "step", "rmse", "lag_24_rmse"
    )
    expected_horizons = []
    for home, tested_steps in (("A", 12), ("brief", 10)):
        beats_baseline = [
            rmse < baseline_rmse
            for home_id, _, rmse, baseline_rmse in step_errors
            if home_id == home
        ]
        expected_horizons.append(
            (home, [*beats_baseline, False].index(False), tested_steps)
        )
    assert (
        stored(tmp_path / "useful_horizons", "home_id", "useful_steps", "tested_steps")
        == expected_horizons
    )
    assert stored(tmp_path / "skipped_homes", "home_id", "n_rows") == [("short", 73)]


def test_lstm_model_is_not_used_with_scaler_from_interrupted_run(
    spark, tmp_path, monkeypatch
):
    input_path = write(
        tmp_path,
        "both",
        [*make_raw_readings("A", 124), *make_raw_readings("B", 124, first_id=200)],
    )
    run_cli("lstm", input_path, tmp_path)
    original_upsert = Store.upsert

    def fail_on_model_upsert(store, rows, batch=None):
        if store.path.endswith("models"):
            raise RuntimeError("stopped")
        original_upsert(store, rows, batch)

    monkeypatch.setattr(Store, "upsert", fail_on_model_upsert)
    with pytest.raises(RuntimeError, match="stopped"):
        run_cli(
            "lstm",
            write(tmp_path, "again", make_raw_readings("A", 130, seed=1)),
            tmp_path,
        )
    run_cli("lstm-forecast", input_path, tmp_path, "--steps", 1)
    assert stored(tmp_path / "forecast", "home_id") == [("B",)]


def test_conform_quarantines_invalid_rows_and_valid_rows_can_be_streamed(
    spark, tmp_path
):
    rows = [
        *make_raw_readings("A", 3),
        (8, None, "1/1/23", "", "1", "", "", ""),
        (9, "A", "2024-14-03", "", "x", "", "", ""),
    ]
    run_cli("conform", write(tmp_path, "raw", rows), tmp_path)
    assert stored(tmp_path / "quarantine", "row_id", "reading_raw", "reason") == [
        (8, "1", "no_home"),
        (9, "x", "bad_date"),
    ]
    run_cli("stream-state", f"{tmp_path}/readings/*", tmp_path / "live")
    assert stored(tmp_path / "live/home_state", "home_id", "n_readings") == [("A", 3)]


def test_query_job_publishes_named_query(spark, data_dir, expected, tmp_path):
    run_cli("query", data_dir, tmp_path, "--name", "home_counts")
    assert_same_rows(
        Store.open(spark, str(tmp_path)).read(), expected.arrow("home_counts")
    )


def test_every_job_prints_help(capsys):
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            main([job, "--help"])
        assert "--output" in capsys.readouterr().out
