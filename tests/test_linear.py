"""Tests comparing the distributed least-squares fits with a per-group NumPy reference."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from meterlab.jobs import linear
from meterlab.jobs.preparation import home_feature_table, parse_raw_records
from meterlab.models.linear import fit_linear, predict_linear
from meterlab.operators.features import LINEAR_FEATURES
from tests.helpers import reference_metrics, make_df, to_pandas, make_raw_readings

FEATURES = list(LINEAR_FEATURES)


def reference_least_squares(rows, features=FEATURES):
    x = rows[features].to_numpy(float)
    y = rows.energy.to_numpy()
    coefficients = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-6)[0]
    return coefficients, y.mean() - x.mean(axis=0) @ coefficients


def reference_predictions(train, test):
    coefficients, intercept = reference_least_squares(train)
    return test[FEATURES].to_numpy(float) @ coefficients + intercept


def assert_metrics_match(row, train, test):
    assert [row.mae, row.rmse, row.r2] == approx(
        list(reference_metrics(test.energy, reference_predictions(train, test))),
        abs=1e-7,
    )


def group_by_home(table):
    return dict(list(table.sort_values(["ts", "row_id"]).groupby("home_id")))


@pytest.fixture(scope="module")
def raw_homes(expected):
    return group_by_home(expected("linear_feature_table"))


@pytest.fixture(scope="module")
def typed_homes(expected):
    return group_by_home(expected("home_feature_table"))


def test_identical_features_share_weight_and_constant_features_get_zero(spark):
    rows = [("A", x, x, 0.1, 2 * x + 1) for x in range(7)] + [
        ("flat", 0.1, 0.7, 0.3, y) for y in (1, 2, 6)
    ]
    df = make_df(
        spark,
        [*rows, ("A", 9, 9, 9, None)],
        "home_id STRING, a DOUBLE, b DOUBLE, c DOUBLE, energy DOUBLE",
    )
    models = {
        row.home_id: row
        for row in fit_linear(df.repartition(3), ["a", "b", "c"]).collect()
    }
    assert models["A"].coefficients == [approx(1), approx(1), 0] and models[
        "A"
    ].intercept == approx(1)
    assert models["flat"].coefficients == [0, 0, 0] and models[
        "flat"
    ].intercept == approx(3)


def test_ill_conditioned_fit_is_stable_when_merged_across_partitions(spark):
    rng = np.random.default_rng(0)
    a = 1e4 + rng.normal(size=30_000)
    table = pd.DataFrame(
        {
            "home_id": "A",
            "a": a,
            "b": a + 2e-5 * rng.normal(size=len(a)),
            "energy": rng.normal(size=len(a)),
        }
    )
    model = fit_linear(spark.createDataFrame(table).repartition(2), ["a", "b"]).first()
    assert model.n_train == len(table)
    assert model.coefficients == approx(
        list(reference_least_squares(table, ["a", "b"])[0]), rel=1e-6
    )


def test_predict_matches_features_by_name_and_treats_unknown_as_zero(spark):
    df = make_df(
        spark, [("A", 2, 3), ("no model", 1, 1)], "home_id STRING, a DOUBLE, b DOUBLE"
    )
    models = make_df(
        spark, [("A", ["b", "other", "a"], [10, 100, 1], 0.5)], "deployed_linear"
    )
    assert [
        row.predicted for row in predict_linear(df, models, ["a", "b"]).collect()
    ] == [32.5]


def test_coefficients(spark, data_dir, raw_homes):
    actual = (
        to_pandas(linear.linear_coefficients(spark, data_dir))
        .set_index(["home_id", "term"])
        .coefficient
    )
    assert len(actual) == 16 * len(raw_homes)
    for home, rows in raw_homes.items():
        coefficients, intercept = reference_least_squares(rows[rows.split == "train"])
        assert list(actual[home][[*FEATURES, "intercept"]]) == approx(
            [*coefficients, intercept], abs=1e-7
        )


def test_linear_job_report_and_metrics(spark, data_dir, raw_homes):
    report = group_by_home(to_pandas(linear.linear_test_report(spark, data_dir)))
    metrics = {
        row.home_id: row
        for row in linear.linear_forecast_job(spark, data_dir).collect()
    }
    assert report.keys() == metrics.keys() == raw_homes.keys()
    for home, rows in raw_homes.items():
        train = rows[rows.split == "train"]
        test = rows[rows.split == "test"]
        assert list(report[home].sample_no) == list(range(len(test)))
        assert list(report[home].cum_predicted) == approx(
            list(reference_predictions(train, test).cumsum()), abs=1e-7
        )
        assert (metrics[home].n_train, metrics[home].n_test) == (len(train), len(test))
        assert_metrics_match(metrics[home], train, test)


def test_backtest(spark, data_dir, raw_homes):
    actual = linear.linear_backtest(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == [
        (home, percent) for home in raw_homes for percent in range(50, 100, 10)
    ]
    for row in actual:
        rows = raw_homes[row.home_id]
        start, stop = (
            len(rows) * percent // 100
            for percent in (row.train_percent, row.train_percent + 10)
        )
        assert (row.n_fit, row.n_held, row.first_ts) == (
            start,
            stop - start,
            rows.ts.iloc[start],
        )
        assert_metrics_match(row, rows[:start], rows[start:stop])


def test_cross_validation_with_split_home(spark, data_dir, typed_homes, split_above):
    split_above(130)
    actual = linear.linear_cross_validation(spark, data_dir).collect()
    assert len(actual) == 3 * sum(
        "train" in set(rows.split) for rows in typed_homes.values()
    )
    for row in actual:
        train = typed_homes[row.home_id].query("split == 'train'")
        train_folds = train[train.fold != row.fold]
        validation_fold = train[train.fold == row.fold]
        assert (row.n_fit, row.n_held) == (len(train_folds), len(validation_fold))
        assert_metrics_match(row, train_folds, validation_fold)


def test_regional_models_also_score_small_homes(spark, data_dir, typed_homes):
    samples = pd.concat(typed_homes.values()).merge(
        pd.read_parquet(f"{data_dir}/home_regions.parquet"), how="left"
    )
    samples["region"] = samples.region.fillna("Unknown")
    train_by_region = dict(list(samples[samples.split == "train"].groupby("region")))
    actual = linear.region_linear_models(spark, data_dir).collect()
    assert {row.home_id for row in actual} == set(
        samples[samples.region.isin(train_by_region)].home_id
    )
    assert any(row.is_small for row in actual)
    for row in actual:
        holdout = typed_homes[row.home_id].query("split != 'train'")
        assert (row.n_fit, row.n_scored) == (
            len(train_by_region[row.region]),
            len(holdout),
        )
        assert_metrics_match(row, train_by_region[row.region], holdout)


def test_retraining_upserts_only_trained_homes(spark, data_dir, typed_homes):
    deployed = pd.read_parquet(f"{data_dir}/deployed_linear.parquet").set_index(
        "home_id"
    )
    train_by_home = {
        home: rows[rows.split == "train"]
        for home, rows in typed_homes.items()
        if "train" in set(rows.split)
    }
    actual = linear.model_store_upsert_job(spark, data_dir).collect()
    assert sorted(row.home_id for row in actual) == sorted(
        {*deployed.index, *train_by_home}
    )
    for row in actual:
        if row.home_id in train_by_home:
            assert row.action == (
                "replaced" if row.home_id in deployed.index else "inserted"
            )
            assert row.features == FEATURES
            assert row.coefficients == approx(
                list(reference_least_squares(train_by_home[row.home_id])[0]), abs=1e-7
            )
        else:
            assert (row.action, row.n_train) == ("kept", None)
            assert row.coefficients == list(deployed.coefficients[row.home_id])


def test_model_retained_from_previous_run_has_null_training_count(spark, tmp_path):
    for home in "AB":
        result = linear.retrain_linear(
            parse_raw_records(
                make_df(spark, make_raw_readings(home, 74), "raw_readings")
            ),
            str(tmp_path),
        )
    assert sorted(row[:3] for row in result.collect()) == [
        ("A", "kept", None),
        ("B", "inserted", 40),
    ]


def test_fit_flags_numeric_overflow(spark):
    rows = [
        (home, scale * (-1) ** x, x)
        for home, scale in (("huge", 1.7e308), ("plain", 1.0))
        for x in range(9)
    ]
    models = fit_linear(
        make_df(spark, rows, "home_id STRING, a DOUBLE, energy DOUBLE"), ["a"]
    )
    assert {row.home_id: row.overflowed for row in models.collect()} == {
        "huge": True,
        "plain": False,
    }


def horizon_errors(rows):
    """Return a home's error metrics per horizon step, computing each forecast recursively one reading at a time."""
    coefficients, intercept = reference_least_squares(rows[rows.split == "train"])
    readings, errors = rows.to_dict("records"), []
    for origin in np.flatnonzero(rows.split == "test"):
        history, last_observed, cumulative_error = (
            list(rows.energy[:origin]),
            readings[origin - 1],
            0.0,
        )
        for step, row in enumerate(readings[origin : origin + 24], 1):
            values = row | {
                name: last_observed[name]
                for name in ("temperature", "humidity", "humidity_temp")
            }
            values |= {f"lag_{lag}": history[-lag] for lag in (1, 2, 3, 24)}
            for n in (3, 7):
                values |= {
                    f"rolling_mean_{n}": np.mean(history[-n:]),
                    f"rolling_std_{n}": np.std(history[-n:], ddof=1),
                }
            history.append(
                intercept + coefficients @ [values[name] for name in FEATURES]
            )
            cumulative_error += (error := row["energy"] - history[-1])
            errors.append(
                (
                    step,
                    abs(error),
                    error**2,
                    abs(cumulative_error),
                    (row["energy"] - row["lag_24"]) ** 2,
                )
            )
    errors_by_step = pd.DataFrame(errors).groupby(0)
    return np.column_stack(
        [
            errors_by_step.size().index,
            errors_by_step.size(),
            errors_by_step.mean() ** [1, 0.5, 1, 0.5],
        ]
    )


@pytest.mark.parametrize("limit", [250_000, 400])
def test_rolling_origin_forecast_errors_match_reference(
    spark, data_dir, tmp_path, split_above, limit
):
    """The added home has enough test rows to span several chunks once it is split."""
    readings = spark.read.parquet(f"{data_dir}/meter_readings.parquet")
    large_home_df = parse_raw_records(
        make_df(spark, make_raw_readings("long", 700, first_id=-1000), "raw_readings")
    ).select(readings.columns)
    readings.union(large_home_df).write.parquet(f"{tmp_path}/meter_readings.parquet")
    homes = group_by_home(
        to_pandas(home_feature_table(spark, str(tmp_path))).query("split != 'small'")
    )
    split_above(limit)
    actual = to_pandas(linear.forecast_horizon_job(spark, str(tmp_path)), "step")
    assert set(actual.home_id) == set(homes)
    for home, step_errors in actual.groupby("home_id"):
        np.testing.assert_allclose(
            step_errors.drop(columns="home_id"),
            horizon_errors(homes[home]),
            rtol=1e-6,
            atol=1e-6,
        )
