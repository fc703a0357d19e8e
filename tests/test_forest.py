"""Random forest tests, with a brute-force reference that recomputes every split from the tree's bootstrap sample."""

import itertools
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id
from pytest import approx

from meterlab.jobs import forest
from meterlab.models.blocks import BlockReader, TrainingSet, assign_trees_to_tasks
from meterlab.models.groups import xxhash64
from meterlab.schemas import FOREST_SETTING_FIELDS
from meterlab.sources.store import Store
from tests.helpers import reference_metrics, make_df, to_pandas

FEATURE_NAMES = ["step", "noise", "levels", "constant", "signed"]
SAMPLES_SCHEMA = "home_id STRING, row_id BIGINT, sample_no BIGINT, fold INT, x ARRAY<DOUBLE>, y DOUBLE"
CANDIDATES_SCHEMA = f"home_id STRING, candidate INT, {FOREST_SETTING_FIELDS}"


def make_step_dataset(n, seed=0):
    """Return (x, y) where y is a noisy step function of the first feature. The other features cover edge cases."""
    rng = np.random.default_rng(seed)
    columns = [
        rng.random(n),
        1000 + rng.random(n),
        rng.integers(0, 3, n),
        np.ones(n),
        rng.normal(size=n).round(1),
    ]
    x = np.column_stack(columns).astype(np.float32).astype(float)
    return x, 5.0 * (x[:, 0] > 0.5) + rng.normal(0, 0.3, n)


def make_samples(spark, **homes):
    rows = [
        (home, i, i, 1 + 3 * i // len(y), list(x[i]), y[i])
        for home, (x, y) in homes.items()
        for i in range(len(y))
    ]
    return make_df(spark, rows, SAMPLES_SCHEMA)


def predict_row(nodes, row):
    node = nodes[0]
    while node["feature"] is not None:
        node = nodes[
            node["left"] if row[node["feature"]] <= node["threshold"] else node["right"]
        ]
    return node["value"]


def squared_error(y):
    return np.square(y - y.mean()).sum()


def best_split_gain(values, y, rows, min_leaf):
    """Return the largest squared error reduction for the sampled ``rows``, or None if no threshold is valid."""
    left_masks, y = [
        values[rows] <= threshold for threshold in np.unique(values[rows])
    ], y[rows]
    valid_masks = [
        left
        for left in left_masks
        if min(len(set(rows[left])), len(set(rows[~left]))) >= min_leaf
    ]
    return max(
        (
            squared_error(y) - squared_error(y[left]) - squared_error(y[~left])
            for left in valid_masks
        ),
        default=None,
    )


def assert_valid_tree(tree, x, y, counts):
    """Assert that splits are optimal for their feature, leaves meet a stopping criterion and tree stats are correct."""
    leaves = []

    def check_node(node_index, rows, depth):
        node = tree.nodes[node_index]
        assert node.value == approx(y[rows].mean(), abs=1e-7)
        can_split = (
            depth < (tree.max_depth or 99)
            and len(set(rows)) >= tree.min_split
            and np.ptp(y[rows]) > 0
        )
        if node.feature is None:
            assert not can_split or all(
                best_split_gain(values, y, rows, tree.min_leaf) is None
                for values in x.T
            )
            leaves.append((depth, len(set(rows))))
            return
        left = x[rows, node.feature] <= node.threshold
        gain = (
            squared_error(y[rows])
            - squared_error(y[rows[left]])
            - squared_error(y[rows[~left]])
        )
        assert can_split and gain == approx(
            best_split_gain(x[:, node.feature], y, rows, tree.min_leaf), abs=1e-6
        )
        assert (
            node.threshold
            == (x[rows[left], node.feature].max() + x[rows[~left], node.feature].min())
            / 2
        )
        assert node.gain == approx(gain / tree.n_draws, abs=1e-6)
        check_node(node.left, rows[left], depth + 1)
        check_node(node.right, rows[~left], depth + 1)

    check_node(0, np.repeat(np.arange(len(y)), counts), 0)
    depths, sizes = zip(*leaves)
    assert (tree.n_draws, tree.depth, tree.n_leaves, tree.smallest_leaf) == (
        sum(counts),
        max(depths),
        len(sizes),
        min(sizes),
    )
    assert len(tree.nodes) == 2 * len(leaves) - 1 and min(sizes) >= tree.min_leaf


def test_numpy_xxhash64_matches_spark(spark):
    rows = spark.range(-3, 4).select("id", F.xxhash64(lit(2**62), "id")).collect()
    assert xxhash64(2**62, np.array([row[0] for row in rows])).tolist() == [
        row[1] for row in rows
    ]


def make_tied_splits_dataset(n):
    """Return (x, y) with many tied splits: two identical features, two constant ones and a low-cardinality target."""
    x, y = make_step_dataset(n, 4)
    binned = np.round(10 * x[:, 0])
    return np.column_stack([binned, binned, x[:, 2], x[:, 3], x[:, 3]]), np.round(y / 2)


def test_stored_blocks_round_trip_rows_for_each_home(spark, split_above):
    split_above(20)
    homes = {
        "A": make_step_dataset(95),
        "a/b=%": make_step_dataset(1, 1),
        "": make_step_dataset(10, 2),
    }
    training_set = TrainingSet.of(make_samples(spark, **homes).repartition(3))
    reader = BlockReader()
    home_addresses = training_set.with_addresses(
        training_set.folds.select("home_id").distinct(), 100
    ).collect()
    assert (training_set.largest, training_set.blocks.count(), len(home_addresses)) == (
        95,
        12,
        3,
    )
    for home, addresses in home_addresses:
        rows = reader.read(*addresses)
        assert (rows.x == homes[home][0]).all() and (rows.y == homes[home][1]).all()


def test_each_tree_is_assigned_once_and_tasks_are_balanced(spark):
    sizes = [(300, 1000), (1, 7), *[(50, 3)] * 200, (7, 900)]
    assignments = assign_trees_to_tasks(
        make_df(spark, sizes, "n_trees INT, work INT"), col("work"), 20_000, ["work"]
    )
    trees = defaultdict(list)
    work_by_partition = defaultdict(int)
    for assignment in assignments.withColumn(
        "partition", spark_partition_id()
    ).collect():
        trees[assignment.forest, assignment.n_trees] += range(
            assignment.first, assignment.end
        )
        work_by_partition[assignment.partition] += assignment.work * (
            assignment.end - assignment.first
        )
    assert len(trees) == len(sizes) and all(
        sorted(tree_ids) == list(range(n)) for (_, n), tree_ids in trees.items()
    )
    assert (
        len(work_by_partition) == 17
        and max(work_by_partition.values()) - min(work_by_partition.values()) <= 2000
    )


def test_tuned_forest_report_reproduces_metrics(spark, data_dir, expected):
    table = expected("forest_feature_table")
    report = to_pandas(forest.forest_test_report(spark, data_dir))
    metrics = forest.forest_forecast_job(spark, data_dir).collect()
    assert sorted(report.row_id) == sorted(table[table.split == "test"].row_id)
    assert {row.home_id for row in metrics} == set(table.home_id)
    for row in metrics:
        y_train = table[
            (table.home_id == row.home_id) & (table.split == "train")
        ].energy
        rows = report[report.home_id == row.home_id]
        assert [row.mae, row.rmse, row.r2] == approx(
            list(reference_metrics(rows.actual, rows.predicted))
        )
        assert row.baseline_rmse == approx(
            reference_metrics(rows.actual, y_train.mean()).rmse
        )
        assert rows.predicted.between(y_train.min() - 1e-9, y_train.max() + 1e-9).all()
    assert np.mean([row.rmse < row.baseline_rmse for row in metrics]) > 0.5


def test_importance_report_covers_every_feature(spark, data_dir, expected):
    table = expected("forest_feature_table")
    report = to_pandas(
        forest.forest_importance_report(spark, data_dir), "importance_rank"
    )
    assert (
        report.groupby("home_id").n_rows.max().equals(table.groupby("home_id").size())
    )
    for _, rows in report.groupby("home_id"):
        assert list(rows.importance_rank) == list(
            range(1, 20 + len(table.region_names[0]))
        )
        assert (
            rows.feature_importance.is_monotonic_decreasing
            and rows.feature_importance.sum() in (0, approx(1))
        )
    region_flags = report[
        report.feature.isin([f"region_{name}" for name in table.region_names[0]])
    ]
    assert not region_flags[["feature_importance", "permutation_importance"]].any(
        axis=None
    )


@pytest.mark.parametrize(
    "query", [forest.forest_random_search, forest.forest_grid_search]
)
def test_searches_mark_one_best_candidate_per_home(spark, data_dir, query):
    candidates_by_home = defaultdict(list)
    for row in sorted(
        query(spark, data_dir).collect(), key=lambda row: (-row.mean_r2, row.candidate)
    ):
        candidates_by_home[row.home_id].append(row)
    assert candidates_by_home
    for best, *others in candidates_by_home.values():
        assert (
            best.is_best
            and best.mean_r2 <= 1
            and not any(row.is_best for row in others)
        )
        assert len(others) + 1 in (6, 12, 20)


def test_configured_homes_get_refitted_forests_and_causal_metrics(
    spark, data_dir, expected
):
    settings = pd.read_parquet(f"{data_dir}/forest_settings.parquet").set_index(
        "home_id"
    )
    test = expected("home_feature_table").query(
        "split == 'test' and home_id in @settings.index"
    )
    trees = to_pandas(forest.forest_refit_store(spark, data_dir))
    assert (
        trees.groupby("home_id").tree.nunique().to_dict()
        == settings.n_trees[test.home_id.unique()].to_dict()
    )
    metrics = {
        row.home_id: row.lag_1_rmse
        for row in forest.forest_causal_metrics(spark, data_dir).collect()
    }
    assert metrics == {
        home: approx(reference_metrics(rows.energy, rows.lag_1).rmse)
        for home, rows in test.groupby("home_id")
    }
