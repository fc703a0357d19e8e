"""Split an arbitrarily large query set into bounded-size blocks for distribution to tasks."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, pmod, xxhash64

from meterlab.runtime import make_scratch_path


def iter_query_blocks(
    queries: DataFrame, weight: Column, block_weight: int
) -> Iterator[pa.Table]:
    """Collect ``queries`` to the driver in blocks of about ``block_weight``, to be sent to tasks one at a time.

    Empty input yields one empty block.
    """
    n_blocks = math.ceil((queries.agg(F.sum(weight)).first()[0] or 0) / block_weight)
    if n_blocks <= 1:
        yield queries.toArrow()
        return
    spark = queries.sparkSession
    scratch_path = make_scratch_path(spark, "queries")
    queries_with_block = queries.withColumn(
        "block", pmod(xxhash64(monotonically_increasing_id()), n_blocks)
    ).checkpoint()
    queries_with_block.repartition("block").write.partitionBy("block").parquet(
        scratch_path
    )
    staged_queries = spark.read.schema(queries_with_block.schema).parquet(scratch_path)
    for block_id in range(n_blocks):
        yield staged_queries.where(col("block") == block_id).drop("block").toArrow()
