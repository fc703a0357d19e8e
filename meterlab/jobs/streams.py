"""Streaming jobs, and queries that backfill each job from its archived table with restarts between batches.

Rows are processed no matter how late they arrive, so state can never expire. It is therefore kept in the jobs'
own tables rather than in Spark's state store, and each micro-batch reads only the keys that it affects.

Some results depend on arrival order, and are emitted once and never updated. A reading is ``on_time`` if its
timestamp is later than all those already received for its home, a ``repeat`` if it equals the latest, and ``late``
otherwise. A home's state is its last few on-time rows. Each micro-batch prepends them to its new rows and applies
the same window functions as the batch jobs, so a home that skews a micro-batch is split like any other large home,
whereas a per-key stateful function would process it in a single task.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count_if,
    lag,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from meterlab import operators as op
from meterlab.jobs.feeds import RECENCY_COLUMNS, split_into_batches, land_responses
from meterlab.jobs.preparation import RUN_TIME
from meterlab.models.linear import predict_linear
from meterlab.operators import Running, Series
from meterlab.operators.cleaning import MIN_ZERO_RUN
from meterlab.operators.features import HISTORY
from meterlab.runtime import (
    run_concurrently,
    ensure_checkpoint_dir,
    make_scratch_path,
    spread,
)
from meterlab.schemas import (
    DEPLOYED_LINEAR_SCHEMA,
    FEED_RESPONSES_SCHEMA,
    HOME_REGIONS_SCHEMA,
    MEASURE_COLUMNS,
    METER_READINGS_SCHEMA,
    RAW_READINGS_SCHEMA,
    ROW_KEYS,
    WEATHER_COLUMNS,
)
from meterlab.sources.feeds import validate_responses
from meterlab.sources.store import NarrowStore, Store

ROW_KEY_SCHEMA = "row_id BIGINT, home_id STRING, ts TIMESTAMP_NTZ"
RECENT_READINGS_SCHEMA = f"{ROW_KEY_SCHEMA}, reading DOUBLE, temperature DOUBLE, humidity DOUBLE, energy DOUBLE"
DAILY_SCHEMA = (
    "home_id STRING, day DATE, n_readings BIGINT, daily_consumption DOUBLE, temperature DOUBLE, humidity DOUBLE, "
    "lowest DOUBLE, highest DOUBLE, "
    "temperature_sum DOUBLE, temperature_count BIGINT, humidity_sum DOUBLE, humidity_count BIGINT"
)
HOME_STATE_SCHEMA = (
    "home_id STRING, n_readings BIGINT, last_ts TIMESTAMP_NTZ, last_row_id BIGINT, last_status STRING, "
    "good_ts TIMESTAMP_NTZ, good_row_id BIGINT, good_reading DOUBLE"
)
QUALITY_SCHEMA = (
    "region STRING, day DATE, n_records BIGINT, n_bad_time BIGINT, n_bad_reading BIGINT, "
    "n_bad_weather BIGINT, n_faulty BIGINT"
)
RESPONSE_TYPE = "STRUCT<fetched_at: TIMESTAMP_NTZ, response_id: BIGINT, verdict: STRING, n_records: BIGINT>"
FEED_HEALTH_SCHEMA = f"feed_url STRING, n_responses BIGINT, n_rejected BIGINT, n_records BIGINT, newest {RESPONSE_TYPE}, newest_ok {RESPONSE_TYPE}"


@dataclass(frozen=True)
class StreamJob:
    """A stream and its sink. Writes are tagged with the batch name, so a restart neither loses nor duplicates rows.

    Attributes:
        stream: The streaming DataFrame whose micro-batches are passed to ``write_batch``.
        write_batch: Writes one micro-batch, given its name (the query ID and the batch ID).
        result: The job's main output table.
        output: The directory for the job's tables and the stream's checkpoint, which must be kept together.
    """

    stream: DataFrame
    write_batch: Callable[[DataFrame, str], None]
    result: Store
    output: str

    def start(self, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the job, passing the keyword arguments to ``DataStreamWriter.trigger``."""
        spark = self.stream.sparkSession
        ensure_checkpoint_dir(spark)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so it survives a restart and changes after a reset.
            self.write_batch(
                batch,
                f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}_{batch_id}",
            )

        writer = self.stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the main output table."""
        self.start(availableNow=True).awaitTermination()
        return self.result.read()


def backfill(
    archive: DataFrame,
    order: str,
    job_factory: Callable[[DataFrame, str], StreamJob],
    count: int = 3,
) -> DataFrame:
    """Replay an archived table through a job in a new directory, and return the job's main output table.

    Rows are appended unchanged to the source directory in ``count`` batches, split by ``order``. The job stops
    after each batch and resumes from its checkpoint for the next.
    """
    spark, job = archive.sparkSession, None
    output = make_scratch_path(spark, "stream")
    for batch in split_into_batches(archive, order, count):
        batch.write.mode("append").parquet(f"{output}/inbox")
        job = job or job_factory(
            spark.readStream.schema(archive.schema).parquet(f"{output}/inbox"), output
        )
        job.start(availableNow=True).awaitTermination()
    return job.result.read()


def daily_consumption_job(readings: DataFrame, output: str) -> StreamJob:
    """Maintain ``daily_consumption``, merging late readings into the stored aggregates for their day."""
    # A batch covers most homes but few days, so the day is the first key column and determines the bucket.
    daily_store = NarrowStore(
        readings.sparkSession,
        f"{output}/daily_consumption",
        DAILY_SCHEMA,
        ["day", "home_id"],
    )

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        incoming = op.usable_readings(batch).select(
            "home_id",
            col("ts").cast("date").alias("day"),
            lit(1).alias("n_readings"),
            col("reading").alias("lowest"),
            col("reading").alias("highest"),
            *(col(measure).alias(f"{measure}_sum") for measure in WEATHER_COLUMNS),
            *(
                col(measure).isNotNull().cast("long").alias(f"{measure}_count")
                for measure in WEATHER_COLUMNS
            ),
        )
        existing = daily_store.read(
            before=batch_name, matching=incoming.select("home_id", "day")
        ).select(incoming.columns)
        sum_columns = [
            "n_readings",
            *(
                f"{measure}_{stat}"
                for measure in WEATHER_COLUMNS
                for stat in ("sum", "count")
            ),
        ]
        updated = (
            incoming.unionByName(existing)
            .groupBy("home_id", "day")
            .agg(
                F.min("lowest").alias("lowest"),
                F.max("highest").alias("highest"),
                *(F.sum(column).alias(column) for column in sum_columns),
            )
            .withColumn("daily_consumption", col("highest") - col("lowest"))
            .withColumns(
                {
                    measure: try_divide(f"{measure}_sum", f"{measure}_count")
                    for measure in WEATHER_COLUMNS
                }
            )
        )
        daily_store.upsert(updated, batch_name)

    return StreamJob(readings, write_batch, daily_store, output)


def home_state_job(readings: DataFrame, output: str) -> StreamJob:
    """Maintain ``home_state``: each home's latest status and latest non-faulty register reading."""
    home_store = NarrowStore(
        readings.sparkSession, f"{output}/home_state", HOME_STATE_SCHEMA, ["home_id"]
    )

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        is_valid = col("reading").isNotNull() & ~op.is_faulty()
        incoming = op.usable_readings(batch).select(
            "home_id",
            lit(1).alias("n_readings"),
            *(
                col(column).alias(f"last_{column}")
                for column in ("ts", "row_id", "status")
            ),
            *(
                when(is_valid, col(column)).alias(f"good_{column}")
                for column in ("ts", "row_id", "reading")
            ),
        )
        updated = (
            incoming.unionByName(
                home_store.read(before=batch_name, matching=incoming.select("home_id"))
            )
            .groupBy("home_id")
            .agg(
                F.sum("n_readings").alias("n_readings"),
                F.max(struct("last_ts", "last_row_id", "last_status")).alias("last"),
                F.max(struct("good_ts", "good_row_id", "good_reading")).alias("good"),
            )
        )
        home_store.upsert(
            updated.select("home_id", "n_readings", "last.*", "good.*"), batch_name
        )

    return StreamJob(readings, write_batch, home_store, output)


def quality_monitor_job(
    raw: DataFrame, output: str, regions: DataFrame, run_time: datetime | None = None
) -> StreamJob:
    """Maintain ``quality``: daily counts of invalid values and faults per region.

    Records with an unparseable date are counted on the date of ``run_time``, which defaults to the processing time.
    """
    quality_store = NarrowStore(
        raw.sparkSession, f"{output}/quality", QUALITY_SCHEMA, ["region", "day"]
    )

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        parsed = op.parse_measures(
            op.parse_timestamps(op.conform(spread(batch)), run_time)
        )
        # Pre-aggregate per home so that a very large home does not skew the join with the regions.
        home_counts = parsed.groupBy(
            "home_id", col("ts").cast("date").alias("day")
        ).agg(
            F.count("*").alias("n_records"),
            count_if(col("ts_source") != "full").alias("n_bad_time"),
            count_if(col("reading").isNull()).alias("n_bad_reading"),
            count_if(col("temperature").isNull() | col("humidity").isNull()).alias(
                "n_bad_weather"
            ),
            count_if(op.is_faulty()).alias("n_faulty"),
        )
        combined = (
            op.attach_region(home_counts, regions)
            .drop("home_id")
            .unionByName(quality_store.read(before=batch_name))
        )
        sum_exprs = [F.sum(column).alias(column) for column in home_counts.columns[2:]]
        quality_store.upsert(
            combined.groupBy("region", "day").agg(*sum_exprs), batch_name
        )

    return StreamJob(raw, write_batch, quality_store, output)


def feed_health_job(responses: DataFrame, output: str) -> StreamJob:
    """Append accepted records to ``landing`` and rejected responses to ``quarantine``, and maintain ``feed_health``.

    Each feed's row holds its streamed response counts, latest response (``newest``) and latest valid one (``newest_ok``).
    """
    health_store = NarrowStore(
        responses.sparkSession,
        f"{output}/feed_health",
        FEED_HEALTH_SCHEMA,
        ["feed_url"],
    )

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        validated = validate_responses(batch)
        response = struct(*RECENCY_COLUMNS, "verdict", "n_records")
        is_ok = col("verdict") == "ok"
        incoming = validated.select(
            "feed_url",
            lit(1).alias("n_responses"),
            (~is_ok).cast("int").alias("n_rejected"),
            coalesce("n_records", lit(0)).alias("n_records"),
            response.alias("newest"),
            when(is_ok, response).alias("newest_ok"),
        )
        updated = (
            incoming.unionByName(
                health_store.read(
                    before=batch_name, matching=validated.select("feed_url")
                )
            )
            .groupBy("feed_url")
            .agg(
                *(
                    F.sum(column).alias(column)
                    for column in ("n_responses", "n_rejected", "n_records")
                ),
                *(F.max(column).alias(column) for column in ("newest", "newest_ok")),
            )
        )
        land_responses(validated, output, batch_name)
        health_store.upsert(updated, batch_name)

    return StreamJob(responses, write_batch, health_store, output)


def meter_deltas_job(readings: DataFrame, output: str) -> StreamJob:
    """Append to ``deltas`` each reading's ``arrival`` and, if on time, its consumption since the last on-time reading."""

    def select_deltas(series: Series) -> Series:
        return series.where(col("is_new")).select(*ROW_KEYS, "arrival", "energy")

    deltas_store = Store(
        readings.sparkSession,
        f"{output}/deltas",
        f"{ROW_KEY_SCHEMA}, arrival STRING, energy DOUBLE",
    )
    return _build_lookback_job(readings, output, 1, select_deltas, deltas_store)


def stuck_meters_job(
    readings: DataFrame, output: str, run_length: int = MIN_ZERO_RUN
) -> StreamJob:
    """Append to ``alerts`` when a home reaches ``run_length`` consecutive on-time readings with zero consumption."""

    def zero_run_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(1 - run_length, 0)
        return {
            "zeros": count_if(col("energy") == 0).over(trailing_window),
            "start_ts": F.min("ts").over(trailing_window),
            "was_stuck": lag("energy", run_length).over(window).eqNullSafe(0.0),
        }

    def detect_stuck_meters(series: Series) -> Series:
        runs = series.where(col("arrival") == "on_time").look_back(
            run_length, zero_run_columns
        )
        is_newly_stuck = (
            col("is_new") & (col("zeros") == run_length) & ~col("was_stuck")
        )
        return runs.where(is_newly_stuck).select(*ROW_KEYS, "start_ts")

    alerts_store = Store(
        readings.sparkSession,
        f"{output}/alerts",
        f"{ROW_KEY_SCHEMA}, start_ts TIMESTAMP_NTZ",
    )
    return _build_lookback_job(
        readings, output, run_length, detect_stuck_meters, alerts_store
    )


def linear_scoring_job(
    readings: DataFrame, output: str, models: DataFrame
) -> StreamJob:
    """Append to ``predictions`` each on-time reading with a full lag history, scored by its home's linear model."""

    def score_readings(series: Series) -> Series:
        features = op.linear_features(series.where(col("arrival") == "on_time"))
        samples = features.where(col("is_new") & col(f"lag_{HISTORY}").isNotNull())
        return predict_linear(samples, models).select(
            *ROW_KEYS, col("energy").alias("actual"), "predicted"
        )

    predictions_store = Store(
        readings.sparkSession,
        f"{output}/predictions",
        f"{ROW_KEY_SCHEMA}, actual DOUBLE, predicted DOUBLE",
    )
    return _build_lookback_job(
        readings, output, HISTORY, score_readings, predictions_store
    )


def _build_lookback_job(
    readings: DataFrame,
    output: str,
    memory: int,
    transform: Callable[[Series], Series],
    result_store: Store,
) -> StreamJob:
    """Build a job that prepends each home's last ``memory`` on-time rows (``recent``) to a batch and applies ``transform``.

    Rows include ``is_new``, ``arrival`` and ``energy``. Missing weather is forward-filled from on-time rows, or set to 0.
    """
    recent_store = NarrowStore(
        readings.sparkSession, f"{output}/recent", RECENT_READINGS_SCHEMA, ["home_id"]
    )

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        ts = col("ts")
        is_new = col("is_new")
        previous = col("last")
        is_on_time = col("arrival") == "on_time"
        incoming = op.usable_readings(batch).select(*ROW_KEYS, *MEASURE_COLUMNS)
        incoming = incoming.withColumns({"is_new": lit(True), "turn": col("row_id")})
        # Stored rows were all on time, so their arrival order matches their timestamp order.
        existing = recent_store.read(
            before=batch_name, matching=incoming.select("home_id")
        ).withColumns(
            {
                "is_new": lit(False),
                "turn": row_number().over(Window.partitionBy("home_id").orderBy(ts)),
            }
        )

        # The previous on-time row has the latest timestamp so far, with ties broken by earliest arrival.
        running_latest = Running(
            "max", struct(ts, ~is_new, bitwise_not("turn"), "reading"), exclusive=True
        )
        is_newer = previous.isNull() | (ts > previous["ts"])
        arrival = (
            when(is_newer, "on_time")
            .when(ts == previous["ts"], "repeat")
            .otherwise("late")
        )
        reading_delta = coalesce(col("reading") - previous["reading"], lit(0.0))
        series = (
            Series.of(incoming, order=["is_new", "turn"])
            .prepend(existing)
            .running(last=running_latest)
            .withColumn("arrival", arrival)
            .withColumn(
                "energy", when(~is_new, col("energy")).when(is_on_time, reading_delta)
            )
            .drop("last")
            .running(
                **{
                    measure: Running("last", when(is_on_time, col(measure)))
                    for measure in WEATHER_COLUMNS
                }
            )
            .withColumns(
                {measure: coalesce(measure, lit(0.0)) for measure in WEATHER_COLUMNS}
            )
            .checkpoint()
        )
        updated_state = (
            series.rows.where(is_on_time)
            .withColumn(
                "age",
                row_number().over(Window.partitionBy("home_id").orderBy(ts.desc())),
            )
            .where(col("age") <= memory)
            .select(*ROW_KEYS, *MEASURE_COLUMNS, "energy")
        )
        run_concurrently(
            batch.sparkSession,
            lambda: result_store.upsert(transform(series).rows, batch_name),
            lambda: recent_store.upsert(updated_state, batch_name),
        )

    return StreamJob(readings, write_batch, result_store, output)


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feed responses as they arrive, and return health metrics for each feed."""
    responses = spark.read.schema(FEED_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/feed_responses.parquet"
    )
    return backfill(responses, "response_id", feed_health_job).select(
        "feed_url",
        "n_responses",
        "n_rejected",
        "n_records",
        col("newest.verdict").alias("last_verdict"),
        col("newest_ok.fetched_at").alias("last_ok_at"),
        col("newest_ok.n_records").alias("last_ok_records"),
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of invalid values and faults per region, updated incrementally as raw records arrive."""
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(
        f"{data_dir}/raw_readings.parquet"
    )
    regions = spark.read.schema(HOME_REGIONS_SCHEMA).parquet(
        f"{data_dir}/home_regions.parquet"
    )
    return backfill(
        raw,
        "row_id",
        functools.partial(quality_monitor_job, regions=regions, run_time=RUN_TIME),
    )


def stream_daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily consumption and weather, updated incrementally, with late readings merged into their own day."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    days = backfill(readings, "row_id", daily_consumption_job)
    return days.select(
        "home_id", "day", "n_readings", "daily_consumption", *WEATHER_COLUMNS
    )


def stream_home_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per home with its latest status and latest valid register reading."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    return backfill(readings, "row_id", home_state_job).drop(
        "last_row_id", "good_row_id"
    )


def stream_meter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit interval consumption as each reading arrives, and flag readings that are too late to use."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    return backfill(readings, "row_id", meter_deltas_job)


def stream_stuck_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert as soon as a home reports ten consecutive readings with zero consumption."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    return backfill(readings, "row_id", stuck_meters_job)


def stream_linear_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming readings with their home's deployed linear model, computing features incrementally."""
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(
        f"{data_dir}/meter_readings.parquet"
    )
    models = spark.read.schema(DEPLOYED_LINEAR_SCHEMA).parquet(
        f"{data_dir}/deployed_linear.parquet"
    )
    return backfill(
        readings, "row_id", functools.partial(linear_scoring_job, models=models)
    )
