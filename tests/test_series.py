"""Tests that splitting skewed groups changes the query plan without changing the result."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, lit, spark_partition_id

from meterlab import runtime
from meterlab.jobs import meters, preparation
from meterlab.operators import (
    Running,
    Series,
    exact_quantiles,
    fill_across_homes,
    meter_delta,
)
from tests.helpers import (
    START,
    assert_same_rows,
    collect_by_home,
    make_df,
    make_hourly_series,
    collect_shuffle_stats,
)


@pytest.fixture
def skewed(spark):
    """Return readings where one home has half the rows, all with the same timestamp. The null key is also skewed."""
    rng = random.Random(3)
    homes = ["hot"] * 200 + [None] * 100 + [f"home {i % 20}" for i in range(100)]
    rows = [
        (
            row_id,
            home,
            START + timedelta(hours=0 if home == "hot" else rng.randrange(40)),
            rng.choice([None, rng.random()]),
        )
        for row_id, home in enumerate(homes)
    ]
    rng.shuffle(rows)
    return make_df(
        spark, rows, "row_id BIGINT, home_id STRING, ts TIMESTAMP_NTZ, reading DOUBLE"
    )


def apply_all_window_types(df):
    running_aggs = {
        f"{function}_{backward}_{exclusive}": Running(
            function, col("reading"), backward, exclusive
        )
        for function in ("sum", "max", "last")
        for backward in (False, True)
        for exclusive in (False, True)
    }
    series = (
        Series.of(df)
        .totals(size=count("*"), lowest=F.min("reading"))
        .running(**running_aggs)
    )
    # The filter leaves some segments empty or shorter than the lookback window.
    filtered_series = series.where(
        ~col("row_id").between(30, 130) | col("row_id").isin(60, 100)
    )
    return filtered_series.look_back(
        9,
        lambda window: {
            "far": lag("row_id", 9).over(window),
            "mean": avg("reading").over(window.rowsBetween(-4, -1)),
        },
        place=Running("sum", lit(1)),
    )


def test_split_series_match_unsplit_windows(skewed, split_above):
    unsplit_series = apply_all_window_types(skewed)
    expected = unsplit_series.rows.toArrow()
    split_above(50)
    split_series = apply_all_window_types(skewed)
    assert unsplit_series.long is None and split_series.long is not None
    assert_same_rows(split_series.rows, expected)


def test_skewed_homes_are_split_across_partitions(skewed, split_above):
    split_above(50)
    partition_counts_df = (
        meter_delta(skewed)
        .groupBy("home_id", spark_partition_id())
        .agg(count("*").alias("n"), F.sum("energy"))
    )
    assert max(row.n for row in partition_counts_df.collect()) <= 50


def test_many_oversized_homes_are_split_without_large_broadcast(
    spark, split_above, monkeypatch, capsys
):
    split_above(12)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 10)
    series = Series.of(
        make_hourly_series(spark, **{f"h{i}": [1] * 20 for i in range(15)})
    )
    result_df = (
        series.totals(size=count("*"))
        .running(so_far=Running("sum", col("energy")))
        .rows
    )
    result_df.explain(extended=True)
    assert (
        series.short.isEmpty() and "strategy=broadcast" not in capsys.readouterr().out
    )
    assert collect_by_home(result_df, "so_far") == {
        f"h{i}": list(range(1, 21)) for i in range(15)
    }
    partition_groups = meter_delta(series, "energy").rows.groupBy(
        "home_id", spark_partition_id()
    )
    assert (
        max(
            row[2]
            for row in partition_groups.agg(count("*"), F.sum("energy")).collect()
        )
        <= 12
    )


def test_fill_across_homes_when_home_count_exceeds_split_threshold(spark, split_above):
    split_above(8)
    df = make_hourly_series(
        spark, **{f"h{i:02}": [None, i if i in (13, 31) else None] for i in range(40)}
    )
    expected = {
        f"h{i:02}": [13 if i <= 31 else 31, 13 if i < 31 else 31] for i in range(40)
    }
    assert collect_by_home(fill_across_homes(df, ["energy"])) == expected


def test_feature_table_uses_one_shuffle_without_skew(spark, data_dir, capsys):
    preparation.home_feature_table(spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan
    assert "IsNotNull(home_id)" in plan


@pytest.mark.parametrize("is_short_list", [True, False])
def test_short_home_list_filters_rows_before_shuffle(
    spark, skewed, monkeypatch, is_short_list
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 10 if is_short_list else 1)
    homes_df = make_df(
        spark,
        [("home 3",), ("home 3",), ("home 4",), ("absent",), (None,)],
        "home_id STRING",
    )
    counts_df = (
        Series.of(skewed, among=homes_df)
        .totals(n=count("*"))
        .rows.select("home_id", "row_id", "n")
    )
    assert (
        sorted((row.home_id, row.n) for row in counts_df.collect())
        == [("home 3", 5)] * 5 + [("home 4", 5)] * 5
    )
    if is_short_list:
        assert [n_rows for _, n_rows in collect_shuffle_stats(counts_df)] == [10]


def test_meter_deltas_prunes_unused_columns(spark, data_dir, capsys):
    meters.meter_deltas(spark, data_dir).explain("formatted")
    assert (
        "ReadSchema: struct<row_id:bigint,home_id:string,ts:timestamp_ntz,reading:double>"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize("by", [[], ["shape"]])
def test_quantiles_of_large_groups_are_exact(spark, split_above, by):
    rng = np.random.default_rng(4)
    distributions = {
        "normal": rng.normal(size=501),
        "ties": rng.integers(0, 3, 400).astype(float),
        "narrow": 1e6 + 1e-9 * rng.integers(0, 1000, 400),
        "wide": rng.choice([-1, 1], 402) * 10 ** rng.uniform(-30, 300, 402),
        "two far values": np.repeat([-1e12, 5.0], 100),
        None: rng.random(99),
        "few": np.array([1.0, 2.0]),
    }
    rows = [
        (shape, value)
        for shape, values in distributions.items()
        for value in [*values, None, float("nan")]
    ]
    split_above(20)
    probabilities = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "high": 0.99}
    df = make_df(
        spark, [*rows, *[("no values", None)] * 30], "shape STRING, value DOUBLE"
    )
    actual = {
        row.shape if by else None: row[len(by) :]
        for row in exact_quantiles(df, "value", probabilities, by).collect()
    }
    groups = (
        distributions if by else {None: np.concatenate(list(distributions.values()))}
    )
    assert actual.keys() == groups.keys()
    for shape, values in groups.items():
        np.testing.assert_allclose(
            actual[shape], np.quantile(values, list(probabilities.values())), rtol=1e-12
        )
