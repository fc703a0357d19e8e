"""Random forest jobs: tune, store, evaluate and explain one forest per home, and monitor deployed models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    row_number,
    size,
    sqrt,
    when,
)

from meterlab import operators as op
from meterlab.jobs.feeds import split_into_batches
from meterlab.jobs.preparation import (
    CAUSAL_FEATURES,
    MIN_ROWS,
    RUN_TIME,
    clean_for_forest,
    build_home_samples,
    build_training_samples,
)
from meterlab.models import forest, forest_scoring, information
from meterlab.models.blocks import TrainingSet
from meterlab.models.forest import SEARCH_SPACE, SETTING, Space
from meterlab.models.trees import TREE_FIGURES
from meterlab.operators import Series
from meterlab.operators.features import DIFF_PERIODS, N_FOLDS, LINEAR_FEATURES
from meterlab.operators.summaries import METRICS, RANKING_DECIMALS
from meterlab.runtime import run_concurrently, ensure_checkpoint_dir, make_scratch_path
from meterlab.schemas import (
    DEPLOYED_TREES_SCHEMA,
    FOREST_SETTINGS_SCHEMA,
    HOME_REGIONS_SCHEMA,
    HOME_REQUESTS_SCHEMA,
    METER_READINGS_SCHEMA,
    RAW_READINGS_SCHEMA,
    ROW_KEYS,
)
from meterlab.sources import store

BRANCH_KEY = ("home_id", "tree", "branch_set")


@dataclass(frozen=True)
class ForestOptions:
    """Configuration for a forest job.

    Attributes:
        fill_scope: Whether missing weather may be imputed from other homes (``table``) or not (``home``).
        zero_runs: Which runs of zeros are repaired, ``leading`` or ``all``.
        temperature_region: The region where consumption is expected to depend on temperature.
        weekday_region: The region where consumption is expected to differ between weekdays and weekends.
        causal: Prevent target leakage in the difference features. Otherwise the metrics understate forecast error.
        max_regions: The maximum number of regions to one-hot encode.
        space: The hyperparameter space for the random search.
    """

    fill_scope: str = "table"
    zero_runs: str = "leading"
    temperature_region: str = "Hills"
    weekday_region: str = "Plains"
    causal: bool = False
    max_regions: int = 1_000
    space: Space = field(default_factory=SEARCH_SPACE.copy)


def build_regional_samples(
    cleaned: Series, regions: DataFrame, options: ForestOptions = ForestOptions()
) -> tuple[Series, list[str]]:
    """Assemble linear, difference and regional features into the array ``x``; return the samples and feature names.

    ``region_temp`` is the temperature in one region and ``region_weekday`` the weekday flag in another;
    both are 0 elsewhere. The observed regions are also one-hot encoded.
    """
    homes = op.attach_region(cleaned.rows.select("home_id").distinct(), regions)
    region_names = op.observed_categories(homes, "region", options.max_regions)
    samples = build_training_samples(cleaned, DIFF_PERIODS, options.causal).where(
        col("split") != "small"
    )
    encoded = op.one_hot(
        op.attach_region(samples, regions),
        "region",
        region_names,
        packed_as="region_flags",
    ).withColumns(
        {
            "region_temp": col("temperature")
            * (col("region") == options.temperature_region).cast("int"),
            "region_weekday": col("is_weekday")
            * (col("region") == options.weekday_region).cast("int"),
            "region_names": lit(region_names).cast("array<string>"),
        }
    )
    diff_cols = [
        f"{'past_' if options.causal else ''}diff_{period}" for period in DIFF_PERIODS
    ]
    feature_cols = [*LINEAR_FEATURES, *diff_cols, "region_temp", "region_weekday"]
    region_flags = col("region_flags").cast("array<double>")
    assembled = op.feature_matrix(encoded, feature_cols).withColumn(
        "x", concat("x", region_flags)
    )
    return assembled, [*feature_cols, *(f"region_{name}" for name in region_names)]


def split_train_test(samples: Series) -> tuple[DataFrame, DataFrame]:
    """Split assembled samples into train and test sets, backed by one checkpoint shared by all steps of a forest job."""
    projected = samples.select(
        *ROW_KEYS, "sample_no", "n_train", "split", "fold", "lag_1", "x", "y"
    )
    is_train = col("split") == "train"
    checkpointed = projected.totals(
        train_mean=avg(when(is_train, col("y")))
    ).rows.checkpoint()
    return checkpointed.where(is_train), checkpointed.where(
        col("split") == "test"
    ).withColumn("actual", col("y"))


def compute_holdout_metrics(predictions: DataFrame) -> DataFrame:
    """Compute each home's hold-out metrics, plus the RMSE of the training-mean and previous-reading baselines."""
    return op.regression_metrics(
        predictions,
        ["home_id", "n_train"],
        baseline_rmse=sqrt(avg((col("actual") - col("train_mean")) ** 2)),
        lag_1_rmse=sqrt(avg((col("actual") - col("lag_1")) ** 2)),
    )


def compute_feature_importances(
    train: DataFrame, test: DataFrame, trees: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute feature importances per home by impurity, mutual information (all rows) and permutation (test rows)."""
    return forest_scoring.importance_report(
        forest_scoring.impurity_importance(trees),
        information.mutual_information(
            train.unionByName(test.drop("actual")), features
        ),
        forest_scoring.permutation_importance(test, trees, features),
    ).checkpoint()


def save_forests(trees: DataFrame, output: str) -> DataFrame:
    """Replace the forests of only the homes in ``trees``, and return the ``models`` store with one row per tree.

    Subtrees split off from an oversized tree go to the ``branches`` store. They are written first and take effect only
    once their tree references their ``branch_set``, so a failure between the two writes leaves existing forests intact.
    """
    is_branch = coalesce(col("branch"), lit(0)) > 0
    branches = (
        trees.where(is_branch)
        .select(*BRANCH_KEY, "branch", "features", "nodes")
        .checkpoint()
    )
    if not branches.isEmpty():
        store.Store.like(branches, f"{output}/branches", BRANCH_KEY).upsert(branches)
    return store.save_models(trees.where(~is_branch).drop("branch"), f"{output}/models")


def load_forests(
    spark: SparkSession, output: str, homes: DataFrame | None = None
) -> DataFrame:
    """Load the forests written by `save_forests` for scoring or explanation, optionally filtered to ``homes``."""
    models = store.load_models(spark, f"{output}/models", homes).where(
        col("tree").isNotNull()
    )
    trees = models.select(
        "home_id", "tree", "features", "nodes", lit(0).alias("branch"), "cuts"
    )
    branch_store = store.Store(
        spark,
        f"{output}/branches",
        f"{DEPLOYED_TREES_SCHEMA}, branch INT, branch_set BIGINT",
        BRANCH_KEY,
    )
    if not branch_store.parts():
        return trees
    referenced_branches = branch_store.read(
        matching=models.select(*BRANCH_KEY).dropna()
    )
    return trees.unionByName(
        referenced_branches.drop("branch_set").withColumn("cuts", array())
    )


def run_forest(
    raw: DataFrame,
    regions: DataFrame,
    output: str,
    homes: DataFrame | None = None,
    run_time: datetime | None = None,
    options: ForestOptions = ForestOptions(),
    memory: str | None = None,
) -> DataFrame:
    """Tune a forest for each of ``homes`` and return its hyperparameters and hold-out metrics.

    Upserts each trained home's trees and hyperparameters into the ``models`` store in one write, leaving other
    homes unchanged. Overwrites ``metrics``, ``predictions``, ``tuning`` (the scores of both search rounds),
    ``skipped_homes``, ``run_report`` and the ``importances`` CSV report.

    If the cache directory ``memory`` is set, a rerun searches only homes that changed or whose search was interrupted.
    """
    cleaned = clean_for_forest(
        raw, homes, run_time, options.fill_scope, options.zero_runs
    )
    samples, features = build_regional_samples(cleaned, regions, options)
    train, test = split_train_test(samples)
    trees, scores = forest.tune_forest(train, features, options.space, memory=memory)
    best_params = scores.where(col("is_best") & (col("search_round") == "grid")).select(
        "home_id", *SETTING
    )

    def write_results() -> DataFrame:
        predictions = forest_scoring.predict_forest(test, trees, features).checkpoint()
        store.publish(op.prediction_report(predictions), f"{output}/predictions")
        metrics = compute_holdout_metrics(predictions).join(best_params, "home_id")
        output_cols = (
            "home_id",
            "n_train",
            "n_test",
            *SETTING,
            *METRICS,
            "baseline_rmse",
        )
        return store.publish(metrics.select(*output_cols), f"{output}/metrics")

    def write_run_summary() -> None:
        skipped = store.publish(
            _find_homes_below_min_rows(cleaned.rows, homes), f"{output}/skipped_homes"
        )
        report = op.filter_homes(op.home_counts(op.conform(raw)).dropna(), homes).agg(
            lit(raw.count()).cast("long").alias("rows_fetched"),
            coalesce(F.sum("n_rows"), lit(0)).alias("rows_selected"),
            lit(cleaned.rows.count()).cast("long").alias("rows_cleaned"),
            lit(skipped.count()).cast("long").alias("homes_skipped"),
            lit(best_params.count()).cast("long").alias("homes_trained"),
        )
        store.publish(report, f"{output}/run_report")

    return run_concurrently(
        raw.sparkSession,
        write_results,
        write_run_summary,
        lambda: save_forests(trees, output),
        lambda: store.publish(scores, f"{output}/tuning"),
        lambda: store.write_report(
            compute_feature_importances(train, test, trees, features),
            f"{output}/importances",
        ),
    )[0]


def refit_forests(readings: DataFrame, settings: DataFrame, output: str) -> DataFrame:
    """Retrain the forest of each home in ``settings`` with its hyperparameters, and return the ``models`` store.

    Configured homes with too few typed readings keep their existing forest and are listed in ``skipped_homes``.
    """
    store.publish(
        _find_homes_below_min_rows(
            op.drop_faulty(op.usable_readings(readings)), settings
        ),
        f"{output}/skipped_homes",
    )
    train, _ = split_train_test(
        op.feature_matrix(build_home_samples(readings, settings), CAUSAL_FEATURES)
    )
    return save_forests(forest.fit_forest(train, CAUSAL_FEATURES, settings), output)


def retune_forests(
    readings: DataFrame, settings: DataFrame, output: str, memory: str | None = None
) -> DataFrame:
    """Grid search around each home's hyperparameters, store the best forest in ``models``, and return the ``scores``.

    If the cache directory ``memory`` is set, a rerun searches only homes that changed or whose search was interrupted.
    """
    train, _ = split_train_test(
        op.feature_matrix(build_home_samples(readings, settings), CAUSAL_FEATURES)
    )
    training_set = TrainingSet.of(train)
    scores = store.publish(
        forest.grid_search(training_set, CAUSAL_FEATURES, settings, memory=memory),
        f"{output}/scores",
    )
    save_forests(
        forest.fit_forest(training_set, CAUSAL_FEATURES, scores.where(col("is_best"))),
        output,
    )
    return scores


def score_stored_forests(
    readings: DataFrame, output: str, homes: DataFrame | None = None
) -> DataFrame:
    """Score typed readings with the forests saved in ``output`` by a refit or retune, and overwrite ``predictions``."""
    trees = load_forests(readings.sparkSession, output, homes)
    samples = op.feature_matrix(
        build_home_samples(readings, trees), CAUSAL_FEATURES
    ).rows
    inputs = samples.select(
        *ROW_KEYS, "sample_no", "split", "x", col("y").alias("actual")
    ).checkpoint()
    scored = forest_scoring.predict_forest(inputs, trees, CAUSAL_FEATURES)
    output_cols = (*ROW_KEYS, "split", "n_trees", "actual", "predicted")
    return store.publish(
        op.residuals(scored.select(*output_cols)), f"{output}/predictions"
    )


def _find_homes_below_min_rows(
    cleaned: DataFrame, requested: DataFrame | None
) -> DataFrame:
    """Return homes with too few cleaned rows to train a forest. A ``requested`` home with no rows has a count of 0."""
    row_counts = op.home_counts(cleaned)
    if requested is not None:
        row_counts = (
            requested.select("home_id")
            .dropna()
            .distinct()
            .join(row_counts, "home_id", "left")
            .fillna({"n_rows": 0})
        )
    return row_counts.where(col("n_rows") < MIN_ROWS["forest"])


def forest_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forest job: tune, store and explain one forest per requested home, and return the hold-out metrics."""
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(
        f"{data_dir}/raw_readings.parquet"
    )
    requests = spark.read.schema(HOME_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/home_requests.parquet"
    )
    regions = spark.read.schema(HOME_REGIONS_SCHEMA).parquet(
        f"{data_dir}/home_regions.parquet"
    )
    homes = requests.where(col("list_name") == "forest")
    return run_forest(raw, regions, make_scratch_path(spark, "forest"), homes, RUN_TIME)


def forest_tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forest job and return the published scores of both search rounds, with the best candidates flagged."""
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(
        f"{data_dir}/raw_readings.parquet"
    )
    requests = spark.read.schema(HOME_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/home_requests.parquet"
    )
    regions = spark.read.schema(HOME_REGIONS_SCHEMA).parquet(
        f"{data_dir}/home_regions.parquet"
    )
    output = make_scratch_path(spark, "forest")
    run_forest(
        raw, regions, output, requests.where(col("list_name") == "forest"), RUN_TIME
    )
    tuning = store.Store.open(spark, f"{output}/tuning").read()
    return tuning.select(
        "home_id",
        "search_round",
        "candidate",
        "n_train",
        *SETTING,
        "mean_r2",
        "is_best",
    )


def _build_requested_samples(
    spark: SparkSession, data_dir: str
) -> tuple[Series, list[str]]:
    """Build the forest job's samples and feature names for the requested homes."""
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(
        f"{data_dir}/raw_readings.parquet"
    )
    requests = spark.read.schema(HOME_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/home_requests.parquet"
    )
    regions = spark.read.schema(HOME_REGIONS_SCHEMA).parquet(
        f"{data_dir}/home_regions.parquet"
    )
    return build_regional_samples(
        clean_for_forest(raw, requests.where(col("list_name") == "forest"), RUN_TIME),
        regions,
    )


def forest_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forest job's feature table: the linear features plus differences, regions, split and folds."""
    samples, _ = _build_requested_samples(spark, data_dir)
    extra_cols = (
        "diff_1",
        "diff_7",
        "region_temp",
        "region_weekday",
        "region",
        "region_names",
        "region_flags",
    )
    return samples.rows.select(
        *ROW_KEYS, "energy", *LINEAR_FEATURES, *extra_cols, "split", "fold"
    )


def forest_random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 20 random hyperparameter candidates for each requested home and flag the best."""
    samples, features = _build_requested_samples(spark, data_dir)
    train, _ = split_train_test(samples)
    scores = forest.random_search(train, features)
    return scores.select(
        "home_id", "candidate", "n_train", *SETTING, "mean_r2", "is_best"
    )


def forest_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report actual versus predicted energy for each home's tuned forest, with residuals and running totals."""
    samples, features = _build_requested_samples(spark, data_dir)
    train, test = split_train_test(samples)
    trees, _ = forest.tune_forest(train, features)
    return op.prediction_report(
        forest_scoring.predict_forest(test, trees, features).checkpoint()
    )


def forest_importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export three feature importance measures for each home's tuned forest as a CSV report, and read it back."""
    samples, features = _build_requested_samples(spark, data_dir)
    train, test = split_train_test(samples)
    trees, _ = forest.tune_forest(train, features)
    return store.write_report(
        compute_feature_importances(train, test, trees, features),
        make_scratch_path(spark, "importances"),
    )


def refine_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a small search grid around each home's configured hyperparameters."""
    return forest.refine_grid(
        spark.read.schema(FOREST_SETTINGS_SCHEMA).parquet(
            f"{data_dir}/forest_settings.parquet"
        )
    )


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the grid around each configured home's hyperparameters, then refit and store the best forest."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    settings = spark.read.schema(FOREST_SETTINGS_SCHEMA).parquet(
        f"{data_dir}/forest_settings.parquet"
    )
    scores = retune_forests(readings, settings, make_scratch_path(spark, "forest-grid"))
    fold_scores = [
        col("fold_r2")[fold].alias(f"r2_{fold + 1}") for fold in range(N_FOLDS)
    ]
    return scores.select(
        "home_id", "candidate", "n_train", *SETTING, *fold_scores, "mean_r2", "is_best"
    )


def forest_incremental_retune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retune on the first batch and then on all readings, repeating the search only for homes that changed."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    settings = spark.read.schema(FOREST_SETTINGS_SCHEMA).parquet(
        f"{data_dir}/forest_settings.parquet"
    )
    output = make_scratch_path(spark, "forest-retune")
    for snapshot in (split_into_batches(readings, "row_id", 2)[0], readings):
        scores = retune_forests(snapshot, settings, output, memory=f"{output}/searches")
    return scores.select(
        "home_id", "candidate", "n_train", *SETTING, "mean_r2", "is_best", "is_reused"
    )


def forest_refit_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and store each configured home's forest with its hyperparameters; return one row per stored tree."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    settings = spark.read.schema(FOREST_SETTINGS_SCHEMA).parquet(
        f"{data_dir}/forest_settings.parquet"
    )
    trees = refit_forests(readings, settings, make_scratch_path(spark, "forest-refit"))
    return trees.select("home_id", "tree", "n_train", *TREE_FIGURES)


def forest_store_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the deployed forests to a store, and return tree and node counts for the configured homes only."""
    deployed = spark.read.schema(DEPLOYED_TREES_SCHEMA).parquet(
        f"{data_dir}/deployed_trees.parquet"
    )
    settings = spark.read.schema(FOREST_SETTINGS_SCHEMA).parquet(
        f"{data_dir}/forest_settings.parquet"
    )
    path = make_scratch_path(spark, "forest-models")
    store.save_models(deployed, path)
    size_aggs = count("*").alias("n_trees"), F.sum(size("nodes.feature")).alias(
        "n_nodes"
    )
    return store.load_models(spark, path, settings).groupBy("home_id").agg(*size_aggs)


def forest_causal_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hold-out metrics for forests trained without target leakage, along with two naive baselines."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    settings = spark.read.schema(FOREST_SETTINGS_SCHEMA).parquet(
        f"{data_dir}/forest_settings.parquet"
    )
    train, test = split_train_test(
        op.feature_matrix(build_home_samples(readings, settings), CAUSAL_FEATURES)
    )
    trees = forest.fit_forest(train, CAUSAL_FEATURES, settings).checkpoint()
    return compute_holdout_metrics(
        forest_scoring.predict_forest(test, trees, CAUSAL_FEATURES)
    )


def score_forest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading with its home's deployed forest."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    trees = spark.read.schema(DEPLOYED_TREES_SCHEMA).parquet(
        f"{data_dir}/deployed_trees.parquet"
    )
    samples = op.feature_matrix(
        build_home_samples(readings, trees), LINEAR_FEATURES
    ).rows
    inputs = samples.select(
        *ROW_KEYS, "sample_no", "x", col("y").alias("actual")
    ).checkpoint()
    scored = forest_scoring.predict_forest(inputs, trees, LINEAR_FEATURES)
    return op.residuals(scored.select(*ROW_KEYS, "n_trees", "actual", "predicted"))


def impurity_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each deployed forest's features by how much their splits reduce the squared error."""
    trees = spark.read.schema(DEPLOYED_TREES_SCHEMA).parquet(
        f"{data_dir}/deployed_trees.parquet"
    )
    importances = forest_scoring.impurity_importance(trees)
    return forest_scoring.rank_features(
        importances, F.round("importance", RANKING_DECIMALS)
    )


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the deployed forests' ranked importances as a CSV report, and read it back."""
    ensure_checkpoint_dir(spark)
    return store.write_report(
        impurity_importance(spark, data_dir).checkpoint(),
        make_scratch_path(spark, "importances"),
    )


def region_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their mean importance in each region's deployed forests, to show what drives consumption."""
    regions = spark.read.schema(HOME_REGIONS_SCHEMA).parquet(
        f"{data_dir}/home_regions.parquet"
    )
    has_splits = F.max("importance").over(Window.partitionBy("home_id")) > 0
    ranked = (
        impurity_importance(spark, data_dir)
        .withColumn("has_splits", has_splits)
        .where(col("has_splits"))
    )
    # Every home has exactly one top feature, so summing n_top gives the number of homes.
    n_homes = F.sum("n_top").over(Window.partitionBy("region"))
    rank_window = Window.partitionBy("region").orderBy(
        F.round("mean_importance", RANKING_DECIMALS).desc(), "feature"
    )
    return (
        op.attach_region(ranked, regions)
        .groupBy("region", "feature")
        .agg(
            F.sum("importance").alias("total"),
            count_if(col("importance_rank") == 1).alias("n_top"),
        )
        .withColumns({"n_homes": n_homes, "mean_importance": col("total") / n_homes})
        .withColumn("region_rank", row_number().over(rank_window))
        .select(
            "region", "feature", "n_homes", "mean_importance", "n_top", "region_rank"
        )
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in each deployed forest's hold-out R-squared when one feature is permuted."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    trees = spark.read.schema(DEPLOYED_TREES_SCHEMA).parquet(
        f"{data_dir}/deployed_trees.parquet"
    )
    test = build_home_samples(readings, trees).rows.where(col("split") == "test")
    inputs = (
        op.feature_matrix(test, LINEAR_FEATURES)
        .select("home_id", "row_id", "x", "y")
        .checkpoint()
    )
    return forest_scoring.permutation_importance(inputs, trees, LINEAR_FEATURES)


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mutual information between each feature and a home's consumption, without fitting a model."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    samples = build_home_samples(readings).where(col("split") != "small")
    return information.mutual_information(
        op.feature_matrix(samples, LINEAR_FEATURES), LINEAR_FEATURES
    )
