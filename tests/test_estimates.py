"""Tests that approximate queries stay within their documented error bounds."""

import math

import numpy as np
import pandas as pd

from meterlab.jobs import fleet
from tests.helpers import to_pandas


def assert_rank_error(estimate, values, quantile, relative_error):
    sorted_values, n = np.sort(values), len(values)
    low = max(0, math.floor((quantile - relative_error) * n) - 1)
    high = min(n - 1, math.ceil((quantile + relative_error) * n))
    assert sorted_values[low] <= estimate <= sorted_values[high]


def lookup_regions(df, data_dir):
    region_by_home = (
        pd.read_parquet(f"{data_dir}/home_regions.parquet").set_index("home_id").region
    )
    return df.home_id.map(region_by_home).fillna("Unknown")


def test_approx_iqr_fences_within_error_bounds(spark, data_dir, expected):
    values_by_measure = dict(list(expected("measure_values").groupby("measure").value))
    rows = fleet.approx_iqr_fences(spark, data_dir).collect()
    assert {row.measure: row.n_values for row in rows} == {
        measure: len(values) for measure, values in values_by_measure.items()
    }
    for row in rows:
        assert_rank_error(row.q1, values_by_measure[row.measure], 0.25, 0.001)
        assert_rank_error(row.q3, values_by_measure[row.measure], 0.75, 0.001)
        assert row.upper_fence == row.q3 + 3 * (row.q3 - row.q1)


def test_approx_clip_energy_uses_regional_iqr_fences(spark, data_dir, expected):
    clipped_df = to_pandas(fleet.approx_clip_energy(spark, data_dir), "row_id")
    deltas_df = expected("meter_deltas").sort_values("row_id", ignore_index=True)
    assert clipped_df.raw_energy.equals(deltas_df.energy) and clipped_df.region.equals(
        lookup_regions(deltas_df, data_dir)
    )
    for _, region_df in clipped_df.groupby("region"):
        ((q1, q3),) = region_df[["q1", "q3"]].drop_duplicates().to_numpy()
        assert_rank_error(q1, region_df.raw_energy, 0.25, 0.001)
        assert_rank_error(q3, region_df.raw_energy, 0.75, 0.001)
        assert region_df.energy.equals(
            region_df.raw_energy.clip(q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1))
        )


def test_approx_reporting_homes_within_error_bounds(spark, data_dir, expected):
    readings_df = expected("usable_readings")
    periods_df = pd.concat(
        readings_df.assign(period=readings_df.ts.dt.strftime(fmt))
        for fmt in ("%Y-%m-%d", "%Y-%m", "all")
    )
    actual = {
        row.period: row
        for row in fleet.approx_reporting_homes(spark, data_dir).collect()
    }
    assert actual.keys() == set(periods_df.period)
    for period, group_df in periods_df.groupby("period"):
        assert actual[period].n_readings == len(group_df)
        assert (
            abs(actual[period].n_homes - group_df.home_id.nunique())
            <= 0.05 * group_df.home_id.nunique()
        )
        assert (
            actual[period].n_faulty_homes
            == group_df[group_df.is_faulty].home_id.nunique()
        )


def test_approx_consumption_quantiles_within_error_bounds(spark, data_dir, expected):
    daily_df = (
        expected("daily_consumption")
        .query("daily_consumption > 0")
        .dropna(subset="temperature")
    )
    kwh_by_band = dict(
        list(
            daily_df.groupby(
                [
                    lookup_regions(daily_df, data_dir),
                    daily_df.temperature.round(6) // 5 * 5,
                ]
            ).daily_consumption
        )
    )
    rows = fleet.approx_consumption_quantiles(spark, data_dir).collect()
    assert {(row.region, row.band_start): row.n_days for row in rows} == {
        band: len(kwh) for band, kwh in kwh_by_band.items()
    }
    for row in rows:
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert_rank_error(
                row[column], kwh_by_band[row.region, row.band_start], quantile, 0.005
            )
