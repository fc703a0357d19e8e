"""Tests for least-squares fitting of many small groups using batched QR factorisation."""

import numpy as np
from pytest import approx

from meterlab.models import linear
from tests.helpers import make_df


def test_similar_sized_groups_share_one_batched_qr_call(monkeypatch):
    points = np.random.default_rng(0).normal(size=(3000, 3))
    batch_sizes = []
    original_qr = np.linalg.qr
    monkeypatch.setattr(
        np.linalg,
        "qr",
        lambda matrices, mode: batch_sizes.append(len(matrices))
        or original_qr(matrices, mode),
    )
    row_summaries = linear._Summaries(
        np.ones(3000, np.int64), points, np.empty((3000, 0, 3))
    )
    merged = linear._merge_summaries(row_summaries, np.arange(0, 3000, 10))
    centred = points.reshape(300, 10, 3) - merged.mean[:, None]
    assert batch_sizes == [300] and merged.factor.mT @ merged.factor == approx(
        centred.mT @ centred
    )


def test_one_summary_and_model_per_group_across_batches_and_steps(spark, monkeypatch):
    rng = np.random.default_rng(1)
    group_sizes = {None: 9, "a": 1, "b": 40, "c": 2, "d": 3, "e": 5, "f": 17}
    groups = {home: rng.normal(size=(n, 3)) for home, n in group_sizes.items()}
    rows = [
        (home, *point) for home, points in groups.items() for point in points.tolist()
    ]
    df = make_df(
        spark, rows, "home_id STRING, u DOUBLE, v DOUBLE, energy DOUBLE"
    ).coalesce(1)
    monkeypatch.setattr(linear, "GROUPS_PER_STEP", 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 13)
    try:
        assert linear.summarize_least_squares(df, ["u", "v"]).count() == len(
            group_sizes
        )
        models = linear.fit_linear(df, ["u", "v"]).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {model.home_id: model.n_train for model in models} == group_sizes
    for model in models:
        centred = groups[model.home_id] - groups[model.home_id].mean(axis=0)
        assert model.coefficients == approx(
            np.linalg.lstsq(centred[:, :2], centred[:, 2], rcond=1e-6)[0]
        )
