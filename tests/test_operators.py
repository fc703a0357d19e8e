"""Unit tests for each operator, with hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, count, count_if, lit
from pytest import approx

from meterlab import operators as op
from tests.helpers import collect_by_home, make_df, make_hourly_series

SERIES_WITH_NULLS = {"A": [None, 1, None], "B": [None, None], "C": [None, 7]}
DAILY_SCHEMA = "home_id STRING, day DATE, daily_consumption DOUBLE, temperature DOUBLE, humidity DOUBLE"


def test_filter_homes_accepts_string_list_or_dataframe(spark):
    df = make_df(spark, [("a",), ("A",), ("b",), (None,)], "home_id STRING")
    homes_df = make_df(spark, [("a",), ("a",), (None,), ("z",)], "home_id STRING")
    for homes, expected in (
        ("a", ["a"]),
        (["a", "b"], ["a", "b"]),
        (homes_df, ["a"]),
        ([], []),
    ):
        assert (
            sorted(row.home_id for row in op.filter_homes(df, homes).collect())
            == expected
        )
    assert [
        row.home_id for row in op.missing_homes(homes_df.dropna(), df).collect()
    ] == ["z"]


def test_drop_faulty_requires_exact_status_match(spark):
    df = make_df(
        spark,
        [("OK",), ("Error",), ("error",), (None,), ("Power Failure",)],
        "status STRING",
    )
    assert [row.status for row in op.drop_faulty(df).collect()] == ["OK", "error", None]
    assert op.drop_faulty(df.withColumnRenamed("status", "other")).count() == 5


def test_home_requires_74_readings_for_50_complete_rows(spark):
    lagged = op.lag_features(
        op.Series.of(make_hourly_series(spark, A=[1] * 73, B=[1] * 74))
    )
    eligible_df = op.require_min_rows(op.drop_incomplete(lagged, ["lag_24"]), 50).rows
    assert op.home_counts(eligible_df).collect() == [("B", 50)]


def test_fill_within_home_fills_each_home_independently(spark):
    assert collect_by_home(
        op.fill_within_home(make_hourly_series(spark, **SERIES_WITH_NULLS), ["energy"])
    ) == {
        "A": [1, 1, 1],
        "B": [None] * 2,
        "C": [7, 7],
    }


def test_fill_across_homes_propagates_through_all_null_homes(spark):
    df = make_hourly_series(spark, **SERIES_WITH_NULLS)
    assert collect_by_home(op.fill_across_homes(df, ["energy"])) == {
        "A": [1, 1, 1],
        "B": [1, 1],
        "C": [1, 7],
    }
    ffilled_df = op.fill_constants(
        op.fill_across_homes(df, ["energy"], backward=False), {"energy": 0}
    )
    assert collect_by_home(ffilled_df) == {"A": [0, 1, 1], "B": [1, 1], "C": [1, 7]}


def test_interpolate_uses_row_position(spark):
    df = make_hourly_series(spark, A=[None, 2, None, None, 8, None], B=[None])
    assert collect_by_home(op.interpolate(df, "energy")) == {
        "A": [2, 2, 4, 6, 8, 8],
        "B": [0],
    }


def test_meter_delta_keeps_negative_deltas_and_fills_nulls_with_zero(spark):
    df = make_hourly_series(spark, "reading", A=[10, 12, 12, 5], B=[3, None, 9])
    assert collect_by_home(op.meter_delta(df)) == {"A": [0, 2, 0, -7], "B": [0, 0, 0]}


def test_clip_outliers_preserves_rows_and_nulls(spark):
    df = make_hourly_series(spark, A=[1, 2, 3, 4, 5, 100, None])
    assert op.iqr_fences(df, "energy").collect() == [(2.25, 4.75, -5.25, 12.25)]
    assert collect_by_home(op.clip_outliers(df, "energy")) == {
        "A": [1, 2, 3, 4, 5, 12.25, None]
    }
    assert op.iqr_fences(df, "energy", exact=False).collect() == [(2, 5, -7, 14)]


@pytest.mark.parametrize("scope", ["leading", "all"])
def test_masks_zero_runs_of_at_least_ten_rows(spark, scope):
    homes = {
        "long": [0] * 10 + [3],
        "short": [0] * 9 + [3],
        "inner": [0, 3] + [0] * 10 + [4],
        "idle": [0] * 10,
    }
    expected = homes | {"long": [None] * 10 + [3], "idle": [None] * 10}
    if scope == "all":
        expected["inner"] = [0, 3] + [None] * 10 + [4]
    assert (
        collect_by_home(
            op.mask_zero_runs(make_hourly_series(spark, **homes), scope=scope)
        )
        == expected
    )


def test_smoothing_includes_current_row(spark):
    assert collect_by_home(op.smooth(make_hourly_series(spark, A=[3, 6, 9, 12]))) == {
        "A": [3, 4.5, 6, 9]
    }


def test_rolling_features_exclude_current_row(spark):
    df = op.rolling_features(make_hourly_series(spark, A=[1, 2, 3, 4], B=[9]), [3])
    assert collect_by_home(df, "rolling_mean_3") == {
        "A": [None, 1, 1.5, 2],
        "B": [None],
    }
    assert collect_by_home(df, "rolling_std_3")["A"] == [
        None,
        None,
        approx(0.5**0.5),
        1,
    ]


def test_causal_diff_features_avoid_target_leakage(spark):
    df = make_hourly_series(spark, A=[1, 3, 7])
    assert collect_by_home(op.diff_features(df, [1]), "diff_1") == {"A": [None, 2, 4]}
    assert collect_by_home(op.diff_features(df, [1], causal=True), "past_diff_1") == {
        "A": [None, None, 2]
    }


def test_calendar_weeks_start_on_monday(spark):
    df = make_df(
        spark,
        [(datetime(2024, 1, 1, 5),), (datetime(2023, 3, 12, 2, 30),)],
        "ts TIMESTAMP_NTZ",
    )
    assert op.calendar_features(df).drop("ts").collect() == [(1, 5, 0, 1), (0, 2, 6, 3)]


def test_feature_matrix_includes_one_hot_regions_and_interactions(spark):
    regions_df = make_df(spark, [("A", "Hills"), ("B", None)], "home_regions")
    encoded_df = op.one_hot(
        op.attach_region(make_hourly_series(spark, A=[2], B=[3], C=[None]), regions_df),
        "region",
    )
    interactions_df = op.interactions(
        encoded_df, {"hill_energy": ("energy", "region_Hills")}
    )
    matrix_df = op.feature_matrix(
        interactions_df, ["region_Hills", "region_Unknown", "hill_energy"]
    )
    assert collect_by_home(matrix_df, "x") == {
        "A": [[1, 0, 2]],
        "B": [[0, 1, 0]],
        "C": [[0, 1, 0]],
    }


def test_sequences_contain_preceding_rows(spark):
    df = op.sequences(
        make_hourly_series(spark, A=[1, 2, 3, 4], B=[5, 6]), ["energy"], length=2
    )
    assert collect_by_home(df, "x") == {"A": [[[1], [2]], [[2], [3]]]}
    assert collect_by_home(df, "y") == {"A": [3, 4]}


def test_split_and_folds_are_chronological(spark):
    df = op.assign_folds(op.chrono_split(make_hourly_series(spark, A=[0] * 51)))
    assert collect_by_home(df, "split") == {"A": ["train"] * 40 + ["test"] * 11}
    assert collect_by_home(df, "fold") == {
        "A": [1] * 14 + [2] * 13 + [3] * 13 + [None] * 11
    }
    assert collect_by_home(
        op.assign_folds(make_hourly_series(spark, A=[0] * 2, B=[0] * 5)), "fold"
    ) == {"A": [1, 2], "B": [1, 1, 2, 2, 3]}


def test_daily_filters_drop_zero_consumption_and_months_after_october(spark):
    days = {(1, 1): [10, 14, 12], (1, 2): [20], (11, 1): [30, 40]}
    rows = [
        (0, "A", datetime(2023, *day, hour), v, 5, None, "OK")
        for day in days
        for hour, v in enumerate(days[day])
    ]
    daily_df = op.filter_months(
        op.daily_consumption(make_df(spark, rows, "meter_readings"))
    )
    assert op.filter_consumption(daily_df, "daily_consumption", False).collect() == [
        ("A", date(2023, 1, 1), 3, 4, 5, None)
    ]


def test_downsample_dense_aligns_bins_to_first_day_per_home(spark):
    points = [("A", 3, 2), ("A", 12, 4), ("A", 25, 9), ("B", 1, 1), ("B", 20, 1)]
    daily_df = make_df(
        spark,
        [(home, date(2024, 1, day), kwh, None, 1) for home, day, kwh in points],
        DAILY_SCHEMA,
    )
    binned = sorted(op.downsample_dense(daily_df, threshold=2).collect())
    assert [
        (row.home_id, row.day.day, row.span_days, row.daily_consumption)
        for row in binned
    ] == [
        ("A", 3, 10, 3),
        ("A", 13, 10, None),
        ("A", 23, 10, 9),
        ("B", 1, 1, 1),
        ("B", 20, 1, 1),
    ]


def test_minmax_scales_per_home_and_maps_constants_to_zero(spark):
    df = make_hourly_series(spark, A=[2, 4, 6], B=[5, 5])
    assert collect_by_home(op.apply_minmax(df, op.fit_minmax(df, ["energy"]))) == {
        "A": [0, 0.5, 1],
        "B": [0, 0],
    }


def test_regression_metrics_handle_varying_and_constant_targets(spark):
    df = make_hourly_series(spark, "actual", A=[1, 2, 3], flat=[2, 2], exact=[2, 2])
    error = (col("home_id") != "exact").cast("int")
    metrics_df = op.regression_metrics(
        df.withColumn("predicted", col("actual") + error)
    )
    assert sorted(metrics_df.collect()) == [
        ("A", 3, 1, 1, -0.5),
        ("exact", 2, 0, 0, 1),
        ("flat", 2, 1, 1, 0),
    ]


def test_report_adds_sample_numbers_residuals_and_cumulative_sums(spark):
    df = make_hourly_series(spark, "actual", A=[1, 2, 3]).withColumn(
        "predicted", lit(2.0)
    )
    report_df = op.residuals(
        op.cumulative_comparison(op.actual_vs_predicted(op.Series.of(df)))
    ).rows
    result_df = report_df.select("sample_no", "residual", "cum_actual", "cum_predicted")
    assert sorted(result_df.collect()) == [(0, -1, 1, 2), (1, 0, 3, 4), (2, 1, 6, 6)]


def test_quality_counts_are_zero_for_empty_stage(spark):
    df = make_hourly_series(spark, A=[1, 2], B=[3])
    stages = {"all": count("*"), "none": count_if(col("energy") < 0)}
    assert sorted(op.quality_counts(df, stages).collect()) == [
        ("all", 3, 2),
        ("none", 0, 0),
    ]


def test_observed_categories_enforces_max_categories(spark):
    df = make_hourly_series(spark, A=[1], B=[1], C=[1])
    assert op.observed_categories(df, "home_id", max_categories=3) == ["A", "B", "C"]
    with pytest.raises(ValueError, match="more than 2"):
        op.observed_categories(df, "home_id", max_categories=2)
