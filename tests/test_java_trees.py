"""Parity tests for the trees and scores produced by the Java and NumPy implementations."""

import numpy as np
import pytest
from meterlab.models.blocks import JAVA_TREES, TrainingSet
from meterlab.schemas import FOREST_SETTING_FIELDS
from tests.helpers import make_df

FEATURE_NAMES = list("abcdefghi")
SETTINGS = [
    (1, 7, None, 2, 1, "sqrt", None),
    (2, 5, 3, 10, 1, "sqrt", None),
    (3, 6, 0, 5, 1, "log2", None),
    (4, 4, 12, 5, 4, "log2", 0.7),
    (5, 3, None, 0, 0, "sqrt", 1.5),
]


def make_home_rows(
    home_id, n_rows, scales=(1, 0.3, 0, 1000, 0.2, 0, 10, -1e-3, 7), target_scale=1.0
):
    """Generate training rows with ties, constant features and signed zeros."""
    rng = np.random.default_rng(n_rows)
    x = (
        np.round(rng.normal(size=(n_rows, len(scales))) * 3 ** np.arange(len(scales)))
        * scales
    )
    y = np.round(target_scale * (x[:, 0] + rng.normal(size=n_rows)), 1)
    return [
        (home_id, i, i * 3 // n_rows + 1, x[i].tolist(), float(y[i]))
        for i in range(n_rows)
    ]


def tables(spark, rows):
    train = make_df(
        spark,
        rows,
        "home_id STRING, sample_no BIGINT, fold INT, x ARRAY<DOUBLE>, y DOUBLE",
    )
    settings = make_df(spark, SETTINGS, f"candidate INT, {FOREST_SETTING_FIELDS}")
    return train, train.select("home_id").distinct().crossJoin(settings)


def run_with_and_without_java(spark, build_df):
    java_rows = sorted(build_df().collect(), key=repr)
    spark.conf.set(JAVA_TREES, "false")
    try:
        return java_rows, sorted(build_df().collect(), key=repr)
    finally:
        spark.conf.unset(JAVA_TREES)


def test_home_with_non_finite_target_is_not_flagged_small(spark):
    last_targets = {"plain": 1.0, "nan": np.nan, "inf": np.inf, "-inf": -np.inf}
    rows = [
        (home_id, i, 1, [0.0], y)
        for home_id, target in last_targets.items()
        for i, y in enumerate((0.0, target))
    ]
    train = spark.createDataFrame(
        rows, "home_id STRING, sample_no BIGINT, fold INT, x ARRAY<DOUBLE>, y DOUBLE"
    )
    assert [
        row.home_id for row in TrainingSet.of(train).folds.where("is_small").collect()
    ] == ["plain"]
