"""Query tests on small synthetic tables with hand-calculated expected results."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pytest import approx

from meterlab.catalog import QUERIES
from meterlab.schemas import TABLE_SCHEMAS
from tests.helpers import START, make_arrow_table

MARCH_FIRST = date(2023, 3, 1)
HALF_LAG_1_MODEL = (["lag_1"], [0.5], 0.25)


def at(hours):
    """Return the timestamp `hours` hours after START (midnight on Monday, 6 March 2023)."""
    return START + timedelta(hours=hours)


def make_typed_readings(
    home_id, register_values, hours=None, temperatures=None, statuses=None, first_id=0
):
    """Build typed readings in arrival order, defaulting to hourly intervals, 10 degrees and status OK."""
    n = len(register_values)
    timestamps = map(at, hours or range(n))
    weather = (temperatures or [10] * n, [50] * n)
    rows = zip(
        timestamps, register_values, *weather, statuses or ["OK"] * n, strict=True
    )
    return [(row_id, home_id, *values) for row_id, values in enumerate(rows, first_id)]


def make_raw_records(home_id, register_values, first_id):
    """Build hourly raw records for one home."""
    return [
        (
            first_id + i,
            home_id,
            f"{at(i):%d/%m/%Y}",
            f"{at(i):%H:%M}",
            str(kwh),
            "10",
            "50",
            "OK",
        )
        for i, kwh in enumerate(register_values)
    ]


def make_stump(home_id, features, gain=1.0):
    """Build a decision stump that splits on the first feature and predicts 1.5 for values up to 1000."""
    leaves = [(None, None, None, None, value, None) for value in (1.5, 9.0)]
    return home_id, 0, features, [(0, 1000.0, 1, 2, 2.0, gain), *leaves]


@pytest.fixture
def result(spark, tmp_path):
    """Provide a function that runs a query and returns its sorted rows. Unspecified input tables are empty."""

    def run_query(query_name, **tables):
        for table in TABLE_SCHEMAS:
            pq.write_table(
                make_arrow_table(tables.get(table, []), table),
                tmp_path / f"{table}.parquet",
            )
        rows = sorted(QUERIES[query_name](spark, str(tmp_path)).collect())
        return [
            tuple(approx(value) if isinstance(value, float) else value for value in row)
            for row in rows
        ]

    return run_query


@pytest.fixture
def fleet():
    """Provide raw readings and home requests with known data quality issues.

    Home A uses 1 kWh per hour. Home B has a register rollback, a fault status, an invalid time and an invalid date.
    One reading has a null home ID.
    """
    dirty_records = [
        (100, "B", "06/03/2023", "junk", "10", "10", "50", "OK"),
        (101, "B", "06/03/2023", "01:00", "11", "10", "50", "Error"),
        (102, "B", "06/03/2023", "02:00", "5", "10", "50", "OK"),
        (103, "B", "junk", "03:00", "6", "10", "50", "OK"),
        (104, None, "06/03/2023", "00:00", "7", "10", "50", "OK"),
    ]
    requests = [
        ("A", "daily"),
        ("A", "daily"),
        ("Unknown", "daily"),
        ("B", "forest"),
        (None, "forest"),
    ]
    return {
        "raw_readings": make_raw_records("A", range(74), 0) + dirty_records,
        "home_requests": requests,
    }


def test_run_quality_counts_are_reported_per_job(result, fleet):
    assert result("run_quality_counts", **fleet) == [
        ("daily", 79, 75, 1, 79, 3, 1),
        ("forest", 79, 4, 1, 3, 1, 0),
        ("linear", 79, 79, 1, 79, 3, 1),
        ("lstm", 79, 79, 2, 79, 3, 0),
    ]


def test_training_eligibility_reports_row_shortfall_per_model(result, fleet):
    assert result("training_eligibility", **fleet) == [
        ("A", "linear", 74, 50, True, 0),
        ("A", "lstm", 74, 50, False, 50),
        ("B", "forest", 3, 0, False, 71),
        ("B", "linear", 4, 0, False, 70),
        ("B", "lstm", 4, 0, False, 120),
        ("Unknown", "linear", 1, 0, False, 73),
        ("Unknown", "lstm", 1, 0, False, 123),
    ]


def test_cleaning_comparison_reports_differences_between_rules(result, fleet):
    # Across all homes, both quartiles are 1 kWh, so every interval is clamped to 1. B's own deltas (0, -5, 1) are
    # within its IQR bounds and are smoothed to 0, -5/2 and -4/3. A's daily totals exclude consumption across midnight.
    assert result("cleaning_comparison", **fleet) == [
        ("A", 74, 70, 74, None, 74, 4),
        ("B", 4, 6, 4, -23 / 6, 4, 6 + 23 / 6),
        ("Unknown", 1, 0, 1, None, 1, 1),
    ]


def test_quality_issues_and_duplicates_are_counted_per_home(result):
    bad_values = ("1/1/23", "25:00", "3 kWh", None, "50", "Power Failure")
    rows = [
        (1, None, *bad_values),
        (2, None, *bad_values),
        (3, "Unknown", *bad_values),
        (4, "a", "x", "", "1", "2", "50%", "error"),
    ]
    assert result("home_quality_counts", raw_readings=rows) == [
        ("Unknown", 3, 3, 0, 3, 3, 0, 3, 1),
        ("a", 1, 0, 1, 0, 0, 1, 0, 0),
    ]


def test_daily_profile_clamps_outliers_per_home(result):
    # The quartiles of 0, 1, 2, 3 and 999 are 1 and 3, so the spike is clamped to 9.
    rows = (
        make_raw_records("low", [0, 1, 2, 3, 999], 0)
        + make_raw_records("high", ["N/A", 90_000, 90_004], 10)
        + make_raw_records("none", ["", ""], 20)
    )
    assert result("daily_profile_per_home", raw_readings=rows) == [
        ("high", START.date(), 1, 4, 10, 50),
        ("low", START.date(), 1, 9, 10, 50),
    ]


def test_zero_runs_require_at_least_ten_rows(result):
    rows = make_typed_readings("A", [5] * 10 + [6] * 10 + [7] * 6 + [None] + [7] * 5)
    assert result("zero_runs", meter_readings=rows) == [
        (0, "A", at(0), at(9), 10, True, False),
        (21, "A", at(21), at(31), 11, False, True),
    ]


def test_stuck_meter_detection_alerts_once_and_ignores_late_rows(result):
    rows = make_typed_readings(
        "A", [5] * 5 + [99, 5] + [5] * 8, hours=[0, 1, 2, 3, 4, 2.5, 4, *range(5, 13)]
    )
    assert result("stream_stuck_meters", meter_readings=rows) == [
        (11, "A", at(9), at(0))
    ]


def test_consecutive_faults_are_grouped_into_episodes(result):
    rows = make_typed_readings(
        "A",
        range(5),
        statuses=["OK", "Disconnected", "Error", "error", "Power Failure"],
    )
    assert result("fault_episodes", meter_readings=rows) == [
        (1, "A", "Disconnected", at(1), at(2), 2, at(3)),
        (4, "A", "Power Failure", at(4), at(4), 1, None),
    ]


def test_coverage_deduplicates_timestamps_and_counts_late_arrivals(result):
    rows = make_typed_readings(
        "A", range(5), hours=[0, 3, 1, 3, 27]
    ) + make_typed_readings("B", [1], first_id=9)
    assert result("home_coverage", meter_readings=rows) == [
        ("A", 5, 4, 2, at(0), at(27), 7200, 86_400, 1),
        ("B", 1, 1, 1, at(0), at(0), None, None, 0),
    ]


def test_register_spike_is_flagged_as_jump_then_rollback(result):
    rows = make_typed_readings("A", [0, 1, 2, 3, 4, 1000, 6, 7, 8, 9, 10, 11])
    assert result("register_anomalies", meter_readings=rows) == [
        (5, "A", at(5), "jump", 996, 1),
        (6, "A", at(6), "rollback", -994, 1),
    ]


def test_consumption_is_prorated_across_hourly_buckets(result):
    rows = make_typed_readings(
        "A", [0, 5, 6, 10], hours=[0.5, 3, 3, 3.25], temperatures=[1, 2, 3, 4]
    )
    assert result("hourly_consumption_job", meter_readings=rows) == [
        ("A", at(0), 1, 1, 1, 50),
        ("A", at(1), 0, 2, 1, 50),
        ("A", at(2), 0, 2, 1, 50),
        ("A", at(3), 3, 5, 4, 50),
    ]


def test_summaries_by_weather_region_and_hour(result):
    # A uses 0, 2 and 4 kWh on three weekdays; B uses 0 and then 8 kWh on one Saturday.
    rows = make_typed_readings(
        "A", [0, 2, 6], hours=[6, 30, 55], temperatures=[0, 10, 20]
    )
    rows += make_typed_readings(
        "B", [0, 8], hours=[120, 121], temperatures=[20, 40], first_id=5
    ) + make_typed_readings("C", [3], first_id=9)
    tables = {
        "meter_readings": rows,
        "home_regions": [("A", "Hills"), ("B", "Hills"), ("C", None)],
    }
    assert result("weather_sensitivity", **tables) == [
        ("A", 3, 2, 10, 0.2, 0, 1),
        ("B", 1, 8, 30, None, None, None),
        ("C", 1, 0, 10, None, None, None),
    ]
    assert result("region_monthly_consumption", **tables) == [
        ("Hills", MARCH_FIRST, 2, 4, 14, 3, 15),
        ("Unknown", MARCH_FIRST, 1, 1, 0, 0, 10),
    ]
    assert result("hourly_load_shape", **tables) == [
        ("Hills", 0, 0, 1, 1, 0, 0),
        ("Hills", 0, 1, 1, 1, 8, 1),
        ("Hills", 1, 6, 2, 1, 2, 1 / 3),
        ("Hills", 1, 7, 1, 1, 4, 2 / 3),
        ("Unknown", 1, 0, 1, 1, 0, None),
    ]


def test_residual_outliers_and_monthly_error_metrics(result):
    # Six rows use 1 kWh each. The model predicts 0 for five of them and 3 for the 30-degree reading.
    rows = make_typed_readings("A", range(30), temperatures=[0] * 27 + [30, 0, 0])
    tables = {
        "meter_readings": rows,
        "deployed_linear": [("A", ["temperature"], [0.1], 0)],
    }
    assert result("residual_outliers", **tables) == [
        (27, "A", at(27), 1, 3, -2, "low", 1)
    ]
    assert result("model_error_by_month", **tables) == [
        ("Unknown", MARCH_FIRST, 6, 1, 3 / 6, 7 / 6, (9 / 6) ** 0.5)
    ]


def test_recursive_forecast_uses_prior_predictions_as_lag_features(result):
    rows = make_typed_readings("A", range(24)) + make_typed_readings(
        "short", range(23), first_id=50
    )
    models = [("A", *HALF_LAG_1_MODEL), ("short", *HALF_LAG_1_MODEL)]
    # Starting from 1 kWh, the forecast converges to 0.5, halving the difference at each step.
    assert result(
        "recursive_linear_forecast", meter_readings=rows, deployed_linear=models
    ) == [
        ("A", step, at(23 + step), 0.5 + 0.5 ** (step + 1), (step + 1 - 0.5**step) / 2)
        for step in range(1, 25)
    ]


def test_stream_scoring_uses_unclamped_history_and_ignores_late_rows(result):
    rows = make_typed_readings(
        "A", [*range(24), 500, 63, 65], hours=[*range(24), 3, 24, 25]
    )
    assert result(
        "stream_linear_scoring",
        meter_readings=rows,
        deployed_linear=[("A", *HALF_LAG_1_MODEL)],
    ) == [
        (25, "A", at(24), 40, 0.75),
        (26, "A", at(25), 2, 20.25),
    ]


def test_region_feature_ranking_excludes_homes_without_split_gain(result):
    trees = [
        make_stump("A", ["hour", "month"]),
        make_stump("B", ["lag_1", "hour"]),
        make_stump("C", ["lag_1"]),
        make_stump("D", ["x"], 0),
    ]
    regions = [(home_id, "Hills") for home_id in "ABCD"]
    assert result(
        "region_feature_ranking", deployed_trees=trees, home_regions=regions
    ) == [
        ("Hills", "hour", 3, 1 / 3, 1, 2),
        ("Hills", "lag_1", 3, 2 / 3, 2, 1),
        ("Hills", "month", 3, 0, 0, 3),
    ]
