"""Tests that cached grid searches match full-search scores and retrain only the homes that changed."""

import pytest
from pyspark.sql.functions import col, lit

from meterlab.jobs.forest import forest_grid_search, forest_incremental_retune
from meterlab.jobs.preparation import parse_raw_records
from tests.helpers import assert_same_rows, make_df, make_raw_readings


def collect_reused_homes(scores_df):
    return sorted({row.home_id for row in scores_df.collect() if row.is_reused})


class SearchSpy:
    """Test double for tree training that records the homes in each batch and raises after ``limit`` batches."""

    def __init__(self, limit=None):
        self.waves, self.limit = [], limit

    def __call__(self, candidates_df):
        if len(self.waves) == self.limit:
            raise RuntimeError("stopped")
        self.waves.append(sorted({row.home_id for row in candidates_df.collect()}))
        score_columns = {
            "fold_r2": lit([0.5]),
            "mean_r2": lit(0.5),
            "is_best": col("candidate") == 1,
        }
        return candidates_df.withColumns(
            score_columns | {"n_train": lit(30).cast("long")}
        )


def test_incremental_retune_matches_full_grid_search(spark, tmp_path):
    records = [
        *make_raw_readings("finished", 80),
        *make_raw_readings("reporting", 240, seed=1, first_id=80),
    ]
    parse_raw_records(make_df(spark, records, "raw_readings")).write.parquet(
        f"{tmp_path}/meter_readings.parquet"
    )
    settings = [
        (home, 100, 10, 10, 4, "sqrt", None)
        for home in ("finished", "reporting", "absent")
    ]
    make_df(spark, settings, "forest_settings").write.parquet(
        f"{tmp_path}/forest_settings.parquet"
    )
    scores_df = forest_incremental_retune(spark, str(tmp_path))
    assert collect_reused_homes(scores_df) == ["finished"]
    assert_same_rows(
        scores_df.drop("is_reused"),
        forest_grid_search(spark, str(tmp_path)).drop("r2_1", "r2_2", "r2_3"),
    )
