import os

import pytest
from pyspark.sql import SparkSession

from meterlab.runtime import MAX_GROUP_ROWS_KEY, SESSION_DEFAULTS
from tests.helpers import SqlReference
from tests.odd_tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession shared by all tests, tuned for many small jobs."""
    settings = {
        "spark.master": "local[4]",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving to expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = (
        SparkSession.builder.appName("meterlab tests")
        .config(map=SESSION_DEFAULTS | settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def expected(data_dir):
    """Provide a callable that runs a named reference SQL query against the sample tables."""
    return SqlReference(data_dir)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def split_above(spark):
    """Provide a setter for the home split threshold, so that small tables exercise the large-home code path."""
    yield lambda max_rows: spark.conf.set(MAX_GROUP_ROWS_KEY, max_rows)
    spark.conf.unset(MAX_GROUP_ROWS_KEY)
