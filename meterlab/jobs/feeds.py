"""Feed ingestion jobs. Each response is a full snapshot of its feed's history, and later ones correct earlier ones."""

from __future__ import annotations

import itertools
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    max_by,
    percentile_approx,
    row_number,
    struct,
    when,
)

from meterlab import operators as op
from meterlab.jobs.preparation import RUN_TIME, clean_for_daily
from meterlab.jobs.profiles import get_valid_days
from meterlab.runtime import (
    run_concurrently,
    ensure_checkpoint_dir,
    make_scratch_path,
    spread,
)
from meterlab.schemas import FEED_RESPONSES_SCHEMA, MEASURE_COLUMNS, TEXT_COLUMNS
from meterlab.sources.feeds import (
    Transport,
    explode_feed_records,
    fetch_feeds,
    http_transport,
    parse_envelopes,
    recorded_transport,
    validate_responses,
)
from meterlab.sources.store import NarrowStore, Store, publish

RECENCY_COLUMNS = ("fetched_at", "response_id")
READING_KEY = ["home_id", "ts"]


def land_responses(
    validated: DataFrame, output: str, batch_id: str | None = None
) -> DataFrame:
    """Append accepted responses' records to ``landing`` and rejected responses to ``quarantine``; return ``landing``.

    Writes are idempotent: responses already in the target table are skipped, so reruns, overlapping inputs and
    streaming after a backfill are safe. Streaming callers pass ``batch_id`` to identify the micro-batch.
    """
    rejected = validated.where(col("verdict") != "ok").drop(
        "seal", "records", "n_records"
    )
    landing = Store.like(explode_feed_records(validated), f"{output}/landing")
    quarantine = Store.like(rejected, f"{output}/quarantine")

    def filter_new_responses(responses: DataFrame, store: Store) -> DataFrame:
        existing_ids = (
            store.read(matching=responses.select("response_id"))
            .select("response_id")
            .distinct()
        )
        return (
            responses.join(existing_ids, "response_id", "left_anti")
            if store.parts()
            else responses
        )

    run_concurrently(
        validated.sparkSession,
        lambda: landing.upsert(
            explode_feed_records(filter_new_responses(validated, landing)), batch_id
        ),
        lambda: quarantine.upsert(filter_new_responses(rejected, quarantine), batch_id),
    )
    return landing.read()


def merge_responses(responses: DataFrame, output: str) -> DataFrame:
    """Upsert a batch of responses into ``readings``, keyed by home and timestamp, and return that table.

    The most recently fetched record takes precedence, including its nulls. The merge is idempotent, and the
    result does not depend on how responses are batched. Records without a home id or a full timestamp are
    written to ``quarantine``.
    """
    ensure_checkpoint_dir(responses.sparkSession)
    parsed = op.parse_timestamps(
        op.conform(
            explode_feed_records(parse_envelopes(spread(responses)), RECENCY_COLUMNS)
        )
    )
    reject_reason = when(col("home_id").isNull(), "no_home").when(
        col("ts_source") != "full", "bad_timestamp"
    )
    records = parsed.withColumn("reason", reject_reason).checkpoint()

    rejected = records.where(col("reason").isNotNull()).select(
        *RECENCY_COLUMNS, "record_no", *TEXT_COLUMNS, "reason"
    )
    NarrowStore.like(
        rejected, f"{output}/quarantine", key=["response_id", "record_no"]
    ).upsert(rejected)

    value_cols = [*MEASURE_COLUMNS, "status"]
    fetch_time_cols = col("fetched_at").alias("first_fetched_at"), col(
        "fetched_at"
    ).alias("last_fetched_at")
    valid_records = op.parse_measures(records.where(col("reason").isNull()))
    updates = valid_records.select(
        *READING_KEY, *fetch_time_cols, "response_id", "record_no", *value_cols
    )
    readings = NarrowStore.like(updates, f"{output}/readings", key=READING_KEY)
    readings.upsert(
        updates.unionByName(readings.read(matching=updates.select(READING_KEY)))
        .groupBy(READING_KEY)
        .agg(
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max(
                struct("last_fetched_at", "response_id", "record_no", *value_cols)
            ).alias("winner"),
        )
        .select(*READING_KEY, "first_fetched_at", "winner.*")
    )
    return readings.read().select(
        *READING_KEY, *value_cols, "response_id", "first_fetched_at", "last_fetched_at"
    )


def refresh_profile(
    responses: DataFrame, output: str, run_time: datetime | None = None
) -> DataFrame:
    """Overwrite ``profile`` with the daily profile built from each feed's latest accepted response, and return it.

    Feeds with no accepted response are written to ``failed_feeds`` with their latest validation result.
    """
    ensure_checkpoint_dir(responses.sparkSession)
    is_ok = col("verdict") == "ok"
    feed_window = Window.partitionBy("feed_url").orderBy(
        is_ok.desc(), *map(desc, RECENCY_COLUMNS)
    )
    parsed = parse_envelopes(spread(responses)).drop("body")
    latest = (
        parsed.withColumn("place", row_number().over(feed_window))
        .where(col("place") == 1)
        .checkpoint()
    )
    publish(
        latest.where(~is_ok).select("feed_url", "verdict"), f"{output}/failed_feeds"
    )

    raw = explode_feed_records(latest).select(
        struct("response_id", "record_no").alias("row_id"), *TEXT_COLUMNS
    )
    return publish(
        op.downsample_dense(get_valid_days(clean_for_daily(raw, run_time).rows)),
        f"{output}/profile",
    )


def fetch_snapshot(
    feeds: DataFrame, output: str, transport: Transport = http_transport
) -> tuple[DataFrame, DataFrame]:
    """Fetch each feed once, then overwrite and return the ``snapshot`` (records) and ``failed_feeds`` tables.

    A feed whose response fails validation produces no records and is listed as failed with the server's message.
    """
    validated = validate_responses(fetch_feeds(feeds, transport=transport))
    message = when(
        col("http_status").isNotNull() & (col("body") != ""), col("body")
    ).alias("message")
    failed = validated.where(col("verdict") != "ok").select(
        "feed_url", "http_status", "verdict", message
    )
    return publish(
        explode_feed_records(validated, ["feed_url"]), f"{output}/snapshot"
    ), publish(failed, f"{output}/failed_feeds")


def split_into_batches(df: DataFrame, order: str, count: int) -> list[DataFrame]:
    """Split ``df`` into up to ``count`` similarly sized batches by consecutive ranges of the non-null column ``order``."""
    quantiles = [i / count for i in range(1, count)]
    boundaries = sorted(
        set(df.agg(percentile_approx(order, quantiles, 100)).first()[0] or [])
    )
    batches = []
    for lower, upper in itertools.pairwise([None, *boundaries, None]):
        lower_bounded = df if lower is None else df.where(col(order) > lower)
        batches.append(
            lower_bounded if upper is None else lower_bounded.where(col(order) <= upper)
        )
    return batches


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's validation result, to detect outages and malformed exports before jobs consume them."""
    responses = spark.read.schema(FEED_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/feed_responses.parquet"
    )
    return parse_envelopes(spread(responses)).select(
        "response_id", "feed_url", "verdict", "n_records"
    )


def feed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted responses' records to the landing table as strings, and quarantine rejected responses."""
    responses = spark.read.schema(FEED_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/feed_responses.parquet"
    )
    return land_responses(
        validate_responses(responses), make_scratch_path(spark, "ingest")
    )


def feed_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping snapshots in batches, keeping the latest version of each reading."""
    responses = spark.read.schema(FEED_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/feed_responses.parquet"
    )
    output = make_scratch_path(spark, "merge")
    for batch in split_into_batches(responses, "response_id", count=2):
        readings = merge_responses(batch, output)
    return readings


def feed_to_daily_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every home's daily profile directly from each feed's latest accepted snapshot."""
    responses = spark.read.schema(FEED_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/feed_responses.parquet"
    )
    return refresh_profile(
        responses, make_scratch_path(spark, "feed-profile"), RUN_TIME
    )


def feed_fetch_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each feed's latest logged response through the connector and return the records."""
    snapshot, _ = _fetch_from_log(spark, data_dir)
    return snapshot


def feed_fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feeds whose fetch failed, with the HTTP status, validation result and server message."""
    _, failed = _fetch_from_log(spark, data_dir)
    return failed


def _fetch_from_log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    responses = spark.read.schema(FEED_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/feed_responses.parquet"
    )
    latest_response = max_by(struct("http_status", "body"), struct(*RECENCY_COLUMNS))
    feeds = (
        responses.groupBy("feed_url")
        .agg(latest_response.alias("newest"))
        .select("feed_url", "newest.*")
    )
    return fetch_snapshot(feeds, make_scratch_path(spark, "fetch"), recorded_transport)
