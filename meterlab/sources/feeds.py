"""Fetch meter feeds on the executors and parse their JSON envelopes, ``{"data": [record, ...]}``."""

from __future__ import annotations

import base64
import http.client
import itertools
import os
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode_outer,
    regexp_replace,
    replace,
    shiftleft,
    size,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from meterlab.operators.series import Series, order_series
from meterlab.runtime import ensure_checkpoint_dir, spread, get_task_count
from meterlab.schemas import FEED_FIELD_TO_COLUMN, TEXT_COLUMNS

TIMEOUT_SECONDS = 30
RESPONSES_PER_BATCH = 32

RECORD_SCHEMA = StructType(
    [StructField(name, StringType()) for name in FEED_FIELD_TO_COLUMN]
)
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Each match is anchored to the end of the previous one and skips whole strings, so it never starts inside a string.
UP_TO_NUMBER = rf'\G((?:[^"0-9-]++|{JSON_STRING})*+)({JSON_NUMBER})(?=\s*+[,}}\]])'
UP_TO_STRING_VALUE = rf'\G((?:[^"]++|{JSON_STRING}\s*+:)*+){JSON_STRING}'

# Takes a feed row, the request headers and the timeout; returns the HTTP status and the body.
Transport = Callable[[dict, dict[str, str], float], tuple[int | None, str | None]]


class FeedError(RuntimeError):
    """Raised when a required feed response fails validation."""


@dataclass(frozen=True)
class Credentials:
    """A user and password for HTTP Basic authentication."""

    user: str
    password: str = field(repr=False)

    @classmethod
    def configured(cls, spark: SparkSession) -> Credentials | None:
        """Load from ``spark.meterlab.feed.user`` and ``.password``, or ``METERLAB_FEED_USER`` and ``_PASSWORD``."""
        user, password = (
            spark.conf.get(f"spark.meterlab.feed.{name}", None)
            or os.environ.get(f"METERLAB_FEED_{name.upper()}")
            for name in ("user", "password")
        )
        return cls(user, password or "") if user else None

    def headers(self) -> dict[str, str]:
        token = base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
        return {"Authorization": f"Basic {token}"}


def http_transport(
    feed: dict, headers: dict[str, str], timeout: float
) -> tuple[int | None, str | None]:
    """GET the feed URL. HTTP errors keep their status and body; timeouts and connection errors return neither."""
    try:
        request = urllib.request.Request(feed["feed_url"])
        for name, value in headers.items():
            # Credentials must not follow a redirect to another host.
            request.add_unredirected_header(name, value)
        try:
            response = urllib.request.urlopen(request, timeout=timeout)
        except urllib.error.HTTPError as error:
            response = error
        with response:
            return response.status or 200, response.read().decode(
                "utf-8-sig", errors="replace"
            )
    except (OSError, ValueError, http.client.HTTPException):
        return None, None


def recorded_transport(
    feed: dict, headers: dict[str, str], timeout: float
) -> tuple[int | None, str | None]:
    """Return the ``http_status`` and ``body`` recorded in the feed row, to replay a response log offline."""
    return feed["http_status"], feed["body"]


def fetch_feeds(
    feeds_df: DataFrame,
    auth: Credentials | None = None,
    timeout: float = TIMEOUT_SECONDS,
    transport: Transport = http_transport,
) -> DataFrame:
    """Fetch each distinct ``feed_url`` and return the responses in the response log schema.

    A failing feed does not affect the others. The responses are checkpointed, so downstream steps and
    executor loss do not repeat completed requests. ``auth`` defaults to the configured credentials.
    """
    spark = feeds_df.sparkSession
    ensure_checkpoint_dir(spark)
    auth = auth or Credentials.configured(spark)
    headers = auth.headers() if auth else {}
    response_schema = pa.schema(
        [("feed_url", pa.string()), ("http_status", pa.int32()), ("body", pa.string())]
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for feed_chunk in itertools.batched(batch.to_pylist(), RESPONSES_PER_BATCH):
                rows = [
                    (feed["feed_url"], *transport(feed, headers, timeout))
                    for feed in feed_chunk
                ]
                yield pa.record_batch(list(zip(*rows)), schema=response_schema)

    fetched_at = lit(datetime.now().isoformat(" ")).cast("timestamp_ntz")
    return (
        feeds_df.dropDuplicates(["feed_url"])
        .repartition(get_task_count(spark))
        .mapInArrow(fetch_partition, "feed_url STRING, http_status INT, body STRING")
        .withColumns(
            {"response_id": xxhash64("feed_url", fetched_at), "fetched_at": fetched_at}
        )
        .select("response_id", "feed_url", "fetched_at", "http_status", "body")
        .checkpoint()
    )


def parse_envelopes(responses_df: DataFrame, key: str = "data") -> DataFrame:
    """Add each response's ``verdict`` and, if it is ``ok``, ``n_records`` and ``records`` for `explode_feed_records`.

    The other verdicts, in order of precedence: ``bad_status`` if the HTTP status is not 200,
    ``bad_json`` if the body is not exactly one JSON value, and ``no_data`` if that value is not an
    object with an array named ``key``. Also supports streaming DataFrames.
    """
    # The JSON parser would turn 12345678.5 into 1.23456785E7. To preserve their text, numbers are quoted and
    # prefixed with a sentinel (`seal`), a hash of the body that cannot occur in it. `explode_feed_records` strips it.
    sentinel = col("seal")
    text = col("_text")
    pair = col("_pair")
    values = col("_values")
    quoted_body = regexp_replace(
        "body", lit(UP_TO_NUMBER), concat(lit('$1"'), sentinel, lit('$2"'))
    )

    # The parser also ignores trailing content after the first value. Wrap the body in an array that ends with
    # the sentinel: the body is a single value if and only if the sentinel is parsed as the second element.
    wrapped = concat(lit("["), text, lit(',{"_seal":"'), sentinel, lit('"}]'))
    wrapped_schema = ArrayType(
        StructType().add(key, ArrayType(RECORD_SCHEMA)).add("_seal", StringType())
    )
    is_single_value = (size(pair) == 2) & (get(pair, 1)["_seal"] == sentinel)
    needs_reparse = col("_records").isNull()
    ends_with_sentinel = get(values, 1) == concat(
        lit('{"_seal":"'), sentinel, lit('"}')
    )

    # Only bodies that do not hold a plain array of objects are reparsed, element by element. A copy with its
    # string values nulled out distinguishes real objects from strings that contain a serialized object.
    string_array_schema = StructType().add(key, ArrayType(StringType()))
    reparsed_records = zip_with(
        from_json(text, string_array_schema, STRICT_JSON_OPTIONS)[key],
        from_json(
            regexp_replace(text, UP_TO_STRING_VALUE, "$1null"),
            string_array_schema,
            STRICT_JSON_OPTIONS,
        )[key],
        lambda element, masked: when(
            masked.startswith("{"), from_json(element, RECORD_SCHEMA)
        ),
    )
    verdict = (
        when(~col("http_status").eqNullSafe(200), "bad_status")
        .when(col("records").isNotNull(), "ok")
        .when(col("_well_formed"), "no_data")
        .otherwise("bad_json")
    )
    return (
        responses_df.withColumn("seal", F.hex(xxhash64("body")))
        .withColumn("_text", when(col("http_status") == 200, quoted_body))
        .withColumn("_pair", from_json(wrapped, wrapped_schema, STRICT_JSON_OPTIONS))
        .withColumn("_records", when(is_single_value, pair[0][key]))
        .withColumn(
            "_values",
            when(
                needs_reparse,
                from_json(wrapped, ArrayType(StringType()), STRICT_JSON_OPTIONS),
            ),
        )
        .withColumn(
            "_well_formed", ((size(values) == 2) & ends_with_sentinel).eqNullSafe(True)
        )
        .withColumn(
            "records",
            when(col("_well_formed"), reparsed_records).otherwise(col("_records")),
        )
        .withColumns(
            {"verdict": verdict, "n_records": array_size("records").cast("long")}
        )
        .drop("_text", "_pair", "_records", "_values", "_well_formed")
    )


def explode_feed_records(
    parsed_df: DataFrame,
    keep_cols: Sequence[str] = ("response_id", "feed_url", "fetched_at"),
) -> DataFrame:
    """Explode valid responses into one row of string columns per record, with a zero-based ``record_no``."""
    sentinel = col("seal")

    def strip_sentinel(value: Column) -> Column:
        nested_json = regexp_replace(
            value, concat(lit('"'), sentinel, lit('([^"]*)"')), lit("$1")
        )
        number = replace(value, sentinel)
        return (
            when(value.startswith(sentinel), number)
            .when(value.contains(sentinel), nested_json)
            .otherwise(value)
        )

    # posexplode_outer stops the optimizer from inferring a filter that would parse each body again.
    exploded_df = parsed_df.select(
        *keep_cols, "seal", posexplode_outer("records").alias("record_no", "record")
    )
    fields = [
        strip_sentinel(col("record")[name]).alias(column)
        for name, column in FEED_FIELD_TO_COLUMN.items()
    ]
    return exploded_df.where(col("record_no").isNotNull()).select(
        keep_cols[0], "record_no", *keep_cols[1:], *fields
    )


def validate_responses(responses_df: DataFrame, key: str = "data") -> DataFrame:
    """Parse the responses and checkpoint them for reuse, retaining ``body`` only for rejected responses."""
    ensure_checkpoint_dir(responses_df.sparkSession)
    parsed_df = parse_envelopes(spread(responses_df), key)
    return parsed_df.withColumn(
        "body", when(col("verdict") != "ok", col("body"))
    ).checkpoint()


def extract_raw_readings(
    responses_df: DataFrame, order: Sequence[str] = ("response_id",), key: str = "data"
) -> DataFrame:
    """Return the records in ``responses_df`` as raw readings, or raise `FeedError` if any response is rejected.

    ``row_id`` is ordered by the ``order`` columns, then by position within the response.
    """
    parsed_df = validate_responses(responses_df, key)
    rejected = (
        parsed_df.where(col("verdict") != "ok")
        .select("feed_url", "verdict", "http_status", "body")
        .first()
    )
    if rejected:
        detail = (
            f" Status {rejected.http_status}: {rejected.body or ''}"
            if rejected.verdict == "bad_status"
            else ""
        )
        raise FeedError(
            f"The response of {rejected.feed_url} was rejected: {rejected.verdict}.{detail}"
        )
    ranks_df = order_series(
        Series.whole(parsed_df.select(*{"response_id", *order}), order), "rank"
    ).rows
    records_df = explode_feed_records(
        parsed_df.join(ranks_df.select("response_id", "rank"), "response_id"), ["rank"]
    )
    return records_df.select(
        (shiftleft(col("rank") - 1, 31) + col("record_no")).alias("row_id"),
        *TEXT_COLUMNS,
    )


def read_response_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read saved JSON responses, one per file, into the response log schema.

    ``response_id`` is a hash of the file's path and content, so it is stable across runs.
    """
    return spark.read.text(
        paths if isinstance(paths, str) else list(paths), wholetext=True
    ).select(
        xxhash64("_metadata.file_path", "value").alias("response_id"),
        col("_metadata.file_path").alias("feed_url"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        lit(200).alias("http_status"),
        col("value").alias("body"),
    )


def read_envelope(
    spark: SparkSession, paths: str | Sequence[str], key: str = "data"
) -> DataFrame:
    """Read raw readings from JSON files in path order; raise `FeedError` if a file has no ``key`` array."""
    return extract_raw_readings(read_response_files(spark, paths), ["feed_url"], key)


def read_feed(
    spark: SparkSession,
    urls: Sequence[str],
    auth: Credentials | None = None,
    timeout: float = TIMEOUT_SECONDS,
    transport: Transport = http_transport,
) -> DataFrame:
    """Fetch raw readings from the feeds at ``urls``; raise `FeedError` if any feed fails."""
    feeds_df = spark.createDataFrame(
        pa.table({"feed_url": pa.array(urls, pa.string())})
    )
    return extract_raw_readings(
        fetch_feeds(feeds_df, auth, timeout, transport), order=["feed_url"]
    )
