"""Tests that fitting and scoring avoid redundant computation."""

import numpy as np
from pyspark.sql.functions import udf

from meterlab.jobs import linear


def test_linear_job_scores_each_test_row_once(spark, monkeypatch, tmp_path):
    # Synthetic hourly readings for two homes.
    records = [
        (
            200 * home_index + hour,
            home,
            f"{1 + hour // 24}/03/2023",
            f"{hour % 24}:00",
            f"{hour + hour % 7 / 9}",
        )
        for home_index, home in enumerate("AB")
        for hour in range(124)
    ]
    schema = "row_id BIGINT, home_raw STRING, date_raw STRING, time_raw STRING, reading_raw STRING"
    scored_row_count = spark.sparkContext.accumulator(0)
    original_predict = linear.predict_linear

    def count_scored_row(value):
        scored_row_count.add(1)
        return value

    def predict_and_count(*args):
        return original_predict(*args).withColumn(
            "predicted", udf(count_scored_row, "double")("predicted")
        )

    monkeypatch.setattr(linear, "predict_linear", predict_and_count)
    metrics = linear.run_linear(
        spark.createDataFrame(records, schema), str(tmp_path)
    ).collect()
    assert [row.n_test for row in metrics] == [20, 20] and scored_row_count.value == 40
