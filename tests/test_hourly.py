"""Tests for the hourly job on sparse readings, from meters that report far less often than hourly."""

from datetime import timedelta

from pytest import approx

from meterlab.jobs import profiles
from tests.helpers import START, make_df, collect_shuffle_stats


def test_gap_filled_hours_are_not_shuffled(spark, split_above, monkeypatch):
    rows = [
        (i, "A", START + timedelta(hours=100 * i + 0.5), 50.0 * i, float(i), 50.0, "OK")
        for i in range(12)
    ]
    monkeypatch.setattr(profiles, "publish", lambda df, path: df)
    split_above(10)
    hourly_df = profiles.run_hourly(make_df(spark, rows, "meter_readings"), "unused")
    assert max(count for _, count in collect_shuffle_stats(hourly_df)) <= 2 * len(rows)

    actual = sorted(hourly_df.collect())
    assert [row.hour_start for row in actual] == [
        START + timedelta(hours=hour) for hour in range(1101)
    ]
    assert [row.n_readings for row in actual] == [
        int(hour % 100 == 0) for hour in range(1101)
    ]
    assert [row.temperature for row in actual] == [hour // 100 for hour in range(1101)]
    assert sum(row.energy for row in actual[1:-1]) == approx(0.5 * 1099) and actual[
        -1
    ].energy == approx(0.25)
