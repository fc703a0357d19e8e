"""Helpers for building small test tables and comparing results."""

from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlab import catalog
from meterlab.schemas import TABLE_SCHEMAS

START = datetime(2023, 3, 6)


class SqlReference:
    """Runs the reference SQL queries in DuckDB against a directory of Parquet tables."""

    def __init__(self, data_dir):
        self.connection = duckdb.connect()
        for table in TABLE_SCHEMAS:
            self.connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)

    def arrow(self, name):
        return self.connection.sql(catalog.build_sql(name)).to_arrow_table()

    def __call__(self, name):
        return self.arrow(name).to_pandas()


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    """Build a DataFrame from tuples; ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), TABLE_SCHEMAS.get(schema, schema)
    )


def make_hourly_series(spark, column="energy", **homes):
    """Build an hourly time series for each ``home_id=values`` keyword argument."""
    points = [
        (home, hour, value)
        for home, values in homes.items()
        for hour, value in enumerate(values)
    ]
    rows = [
        (row_id, home, START + timedelta(hours=hour), value)
        for row_id, (home, hour, value) in enumerate(points)
    ]
    return make_df(
        spark,
        rows[::-1],
        f"row_id BIGINT, home_id STRING, ts TIMESTAMP_NTZ, {column} DOUBLE",
    )


def collect_by_home(df, column="energy"):
    """Collect the values of ``column`` for each home, in timestamp order."""
    values_by_home = {}
    for row in sorted(df.collect(), key=lambda row: (row.ts, row.row_id)):
        values_by_home.setdefault(row.home_id, []).append(row[column])
    return values_by_home


def to_pandas(df, *sort_cols):
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def stored(table_dir, *columns):
    """Read ``columns`` from every version of a stored table without Spark, and return sorted tuples."""
    tables = [
        pq.read_table(file, columns=list(columns))
        for file in Path(table_dir).glob("*/**/*.parquet")
    ]
    return sorted(tuple(row.values()) for table in tables for row in table.to_pylist())


def collect_shuffle_stats(df):
    """Execute ``df`` and return the column names and row count of each shuffle in its final plan."""
    df.collect()
    queue = [df._jdf.queryExecution().executedPlan()]
    stats = []
    for node in queue:
        if node.nodeName() == "Exchange":
            stats.append(
                (
                    list(node.schema().fieldNames()),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
        if node.nodeName() == "AdaptiveSparkPlan":
            queue.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            queue.append(node.plan())
        else:
            queue += [node.children().apply(i) for i in range(node.children().size())]
    return stats


def assert_same_rows(actual, expected, tolerance=1e-8):
    """Assert that two DataFrames or Arrow tables are equal, ignoring row order, with a tolerance for floats."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    non_float_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in non_float_cols
        if not pa.types.is_nested(actual[name].type)
    ]
    for name, left, right in zip(
        actual.column_names, actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    ):
        left, right = left.combine_chunks(), right.combine_chunks()
        while pa.types.is_list(left.type):
            assert left.value_lengths() == right.value_lengths(), name
            left, right = left.flatten(), right.flatten()
        assert left.type == right.type, name
        if pa.types.is_floating(left.type):
            assert left.is_null() == right.is_null(), name
            arrays = (column.to_numpy(zero_copy_only=False) for column in (left, right))
            np.testing.assert_allclose(*arrays, rtol=1e-9, atol=tolerance, err_msg=name)
        else:
            assert left.to_pylist() == right.to_pylist(), name


def reference_metrics(actual, predicted):
    """Compute MAE, RMSE and R-squared using the textbook formulas."""
    actual = np.asarray(actual, float)
    predicted = np.asarray(predicted, float)
    mse = np.mean((actual - predicted) ** 2)
    variance = actual.var()
    r2 = float(mse < 1e-12) if variance < 1e-12 else 1 - mse / variance
    return pd.Series(
        {"mae": np.abs(actual - predicted).mean(), "rmse": np.sqrt(mse), "r2": r2}
    )


def make_raw_readings(home_id, n_rows, seed=0, first_id=0):
    """Generate synthetic hourly raw readings for a home whose consumption has daily seasonality."""
    rng = np.random.default_rng(seed)
    hours = np.arange(n_rows)
    cumulative_readings = 1000 + np.cumsum(
        1 + 0.8 * np.sin(hours * np.pi / 12) + 0.1 * rng.random(n_rows)
    )
    timestamps = [START + timedelta(hours=int(hour)) for hour in hours]
    return [
        (
            first_id + i,
            home_id,
            f"{ts:%d/%m/%Y}",
            f"{ts:%H:%M}",
            f"{cumulative_readings[i]:.3f}",
            f"{rng.normal(20, 3):.1f}",
            "50",
            "OK",
        )
        for i, ts in enumerate(timestamps)
    ]
