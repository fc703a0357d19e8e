"""Tests comparing mutual information estimates with brute-force and analytical values."""

import numpy as np
import pytest
from pytest import approx

from meterlab.jobs import forest
from meterlab.models import information
from meterlab.models.information import mutual_information, nearest_distances
from tests.helpers import make_df


def reference_mutual_information(u, v, rng):
    """Estimate mutual information from the full pairwise distance matrix."""
    distances = []
    for values in (u, v):
        scaled = values / values.std() if np.ptp(values) else values
        jittered = scaled + 1e-10 * max(1, np.abs(scaled).mean()) * rng.standard_normal(
            len(values)
        )
        distances.append(np.abs(jittered[:, None] - jittered))
    radius = np.sort(np.maximum(*distances))[:, [3]]
    harmonic = np.append(0, np.cumsum(1 / np.arange(1, len(u))))
    return max(
        0,
        harmonic[-1]
        + harmonic[2]
        - sum(harmonic[(d < radius).sum(axis=1) - 1].mean() for d in distances),
    )


def collect_mutual_information(spark, y, **features):
    rows = [
        ("A", i, [values[i] for values in features.values()], y[i])
        for i in range(len(y))
    ]
    df = make_df(
        spark,
        [*rows, ("tiny", -1, rows[0][2], 1.0)],
        "home_id STRING, row_id BIGINT, x ARRAY<DOUBLE>, y DOUBLE",
    )
    estimates = mutual_information(df, list(features)).collect()
    assert {(row.home_id, row.n_rows) for row in estimates} == {
        ("A", len(y)),
        ("tiny", 1),
    }
    assert all(row.mutual_info == 0 for row in estimates if row.home_id == "tiny")
    return {row.feature: row.mutual_info for row in estimates if row.home_id == "A"}


@pytest.mark.parametrize(
    "levels", [(2, 2), (2, 10**6), (10**6, 5), (10**6, 10**6), (1, 1)]
)
def test_nearest_distances_are_exact_with_tied_values(levels):
    rng = np.random.default_rng(0)
    points = np.array(
        [rng.integers(0, cardinality, 700) / cardinality for cardinality in levels]
    ) + 1e-10 * rng.normal(size=(2, 700))
    queries = np.hstack([points, rng.normal(size=(2, 30))])
    distances = np.abs(queries[:, :, None] - points[:, None]).max(axis=0)
    assert (
        np.sort(nearest_distances(points, queries, 4)) == np.sort(distances)[:, :4]
    ).all()


def test_correlated_gaussians_match_analytical_mutual_information(spark):
    rng = np.random.default_rng(1)
    y, noise = rng.normal(size=(2, 3000))
    actual = collect_mutual_information(
        spark, y, related=0.8 * y + 0.6 * noise, unrelated=noise
    )
    assert actual == {
        "related": approx(-0.5 * np.log(1 - 0.8**2), abs=0.04),
        "unrelated": approx(0, abs=0.03),
    }


def test_estimates_match_brute_force_for_split_and_unsplit_homes(spark, split_above):
    rng = np.random.default_rng(2)
    y = rng.normal(size=600)
    features = {
        "smooth": 50 * np.sin(y) + 10 * rng.normal(size=600),
        "flag": 1.0 * (y > 0.3),
        "constant": np.full(600, 7.0),
    }
    unsplit = collect_mutual_information(spark, y, **features)
    split_above(500)
    assert collect_mutual_information(spark, y, **features) == approx(
        unsplit, abs=1e-10
    )
    assert unsplit["smooth"] == approx(
        reference_mutual_information(features["smooth"], y, rng), abs=1e-8
    )
    assert unsplit["flag"] == approx(
        reference_mutual_information(features["flag"], y, rng), abs=1e-8
    )
    assert unsplit["constant"] == approx(0, abs=1e-8)


def test_split_home_matches_unsplit_with_tied_or_extreme_values(spark, split_above):
    rng = np.random.default_rng(4)
    y = rng.integers(0, 4, 300).astype(float)
    features = {
        "tied": y // 2 + rng.integers(0, 2, 300),
        "huge": 1e300 * (y + rng.random(300)),
    }
    unsplit = collect_mutual_information(spark, y, **features)
    split_above(299)
    assert collect_mutual_information(spark, y, **features) == approx(
        unsplit, abs=1e-10
    )
    assert unsplit["huge"] == approx(np.log(4), abs=0.15)


def test_radii_spanning_many_buckets_with_edges_over_broadcast_limit(
    spark, split_above, monkeypatch
):
    """Range buckets of a few dozen points are narrower than many search radii, and outlier radii span all buckets."""
    rng = np.random.default_rng(5)
    y = np.append(rng.standard_cauchy(1497), [1e9, -1e9, 0])
    features = {
        "wide": np.append(y[:-3] + rng.normal(size=1497), [0, np.nan, 1e12]),
        "sign": np.sign(y),
    }
    unsplit = collect_mutual_information(spark, y, **features)
    split_above(100)
    monkeypatch.setattr(information, "MAX_BROADCAST_EDGES", 0)
    assert (
        collect_mutual_information(spark, y, **features) == approx(unsplit, abs=1e-10)
        and unsplit["sign"] > 0.5
    )


def test_split_home_with_too_few_neighbours_has_zero_mutual_information(
    spark, split_above
):
    split_above(2)
    assert collect_mutual_information(spark, np.arange(3.0), rising=np.arange(3.0)) == {
        "rising": 0
    }


def test_mutual_information_query_matches_reference_within_jitter_tolerance(
    spark, data_dir, expected
):
    homes = dict(
        list(
            expected("home_feature_table").query("split != 'small'").groupby("home_id")
        )
    )
    actual = forest.mutual_information(spark, data_dir).collect()
    rng = np.random.default_rng(3)
    assert len(actual) == 15 * len(homes)
    within_tolerance = []
    for row in actual:
        u, v = homes[row.home_id][[row.feature, "energy"]].to_numpy(float).T
        reference_mean = np.mean(
            [reference_mutual_information(u, v, rng) for _ in range(20)]
        )
        within_tolerance.append(
            abs(row.mutual_info - reference_mean) <= 0.01 + row.n_rows**-0.5
        )
    assert np.mean(within_tolerance) >= 0.95


@pytest.mark.parametrize("n", [2, 40, 300])
def test_nearest_distances_supports_batched_point_sets(n):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(2, 3, n))
    points[0, 1], points[:, 2] = points[0, 1].round(), points[:, 2].round()
    distances = np.abs(points[..., None] - points[:, :, None]).max(axis=0)
    padded = np.pad(
        np.sort(distances), ((0, 0), (0, 0), (0, 4)), constant_values=np.inf
    )
    assert (np.sort(nearest_distances(points, points, 4)) == padded[..., :4]).all()
