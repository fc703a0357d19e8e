"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from meterlab.catalog import QUERIES
from meterlab.jobs import (
    comparison,
    feeds,
    forest,
    linear,
    lstm,
    preparation,
    profiles,
    streams,
)
from meterlab.jobs.forest import ForestOptions
from meterlab.runtime import SESSION_DEFAULTS
from meterlab.schemas import (
    DEPLOYED_LINEAR_SCHEMA,
    FEED_RESPONSES_SCHEMA,
    FOREST_SETTINGS_SCHEMA,
    HOME_REGIONS_SCHEMA,
    HOME_REQUESTS_SCHEMA,
    METER_READINGS_SCHEMA,
    RAW_READINGS_SCHEMA,
)
from meterlab.sources.feeds import (
    FeedError,
    extract_raw_readings,
    read_envelope,
    read_feed,
    read_response_files,
    validate_responses,
)
from meterlab.sources.store import Store, publish

INPUT_FORMATS = {
    "records": "Parquet files of raw records",
    "responses": "Parquet files of logged feed responses",
    "json": "saved JSON responses, one per file",
    "urls": "feed addresses to fetch now",
}

OPTIONS = {
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "time given to records with an unreadable date (default: now)",
    },
    "--requests": {
        "help": "Parquet table of home lists; the job takes the list with its own name"
    },
    "--homes": {
        "nargs": "+",
        "help": "homes to process, instead of --requests (default: all)",
    },
    "--fill-scope": {
        "choices": ("table", "home"),
        "default": "table",
        "help": "whether gaps may be filled from other homes",
    },
    "--regions": {"required": True, "help": "Parquet table with each home's region"},
    "--zero-runs": {
        "choices": ("leading", "all"),
        "default": "leading",
        "help": "which idle stretches to repair",
    },
    "--temperature-region": {
        "default": ForestOptions.temperature_region,
        "help": "region with a temperature feature",
    },
    "--weekday-region": {
        "default": ForestOptions.weekday_region,
        "help": "region with a weekday feature",
    },
    "--causal": {
        "action": "store_true",
        "help": "keep the target out of the difference features",
    },
    "--max-regions": {
        "type": int,
        "default": ForestOptions.max_regions,
        "help": "most regions to give a feature",
    },
    "--settings": {
        "required": True,
        "help": "Parquet table with each home's forest setting",
    },
    "--linear-models": {
        "required": True,
        "help": "Parquet table with each home's linear model",
    },
    "--models": {"help": "folder of the network store (default: OUTPUT/models)"},
    "--scalers": {"help": "folder of the scaler store (default: OUTPUT/scalers)"},
    "--steps": {"type": int, "default": 24, "help": "readings to forecast per home"},
    "--every": {
        "help": "keep running with this trigger interval, such as '1 minute' (default: catch up and stop)"
    },
    "--max-files": {"type": int, "help": "most files per batch"},
    "--name": {
        "required": True,
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}
HOME_OPTIONS = ("--requests", "--homes")
FOREST_OPTIONS = (
    "--fill-scope",
    "--zero-runs",
    "--temperature-region",
    "--weekday-region",
    "--causal",
    "--max-regions",
)
STORE_OPTIONS = ("--models", "--scalers")
STREAM_OPTIONS = ("--every", "--max-files")

# Job descriptions and options, grouped by input type.
RAW_JOBS = {
    "daily": (
        "Daily consumption and mean weather per home.",
        *HOME_OPTIONS,
        "--run-time",
        "--fill-scope",
    ),
    "linear": (
        "Fit and evaluate one least-squares model per home.",
        "--run-time",
        "--fill-scope",
    ),
    "forest": (
        "Tune, store and explain one random forest per home.",
        "--regions",
        *HOME_OPTIONS,
        "--run-time",
        *FOREST_OPTIONS,
    ),
    "lstm": (
        "Train and store one recurrent network and scaler per home.",
        *STORE_OPTIONS,
        "--run-time",
    ),
    "lstm-forecast": (
        "Forecast each home's next readings with its stored network.",
        *STORE_OPTIONS,
        "--steps",
        "--run-time",
    ),
    "conform": (
        "Turn raw records into typed readings, and quarantine those without a home or a date.",
    ),
}
READING_JOBS = {
    "hourly": ("Spread typed readings' consumption over clock hours.",),
    "linear-retrain": (
        "Replace the stored linear models of the homes with enough typed readings.",
    ),
    "horizon": (
        "Measure how many readings ahead each home's linear model beats a naive forecast.",
        "--steps",
    ),
    "forest-refit": (
        "Retrain each configured home's forest on typed readings, without tuning.",
        "--settings",
    ),
    "forest-retune": (
        "Search the grid around each home's forest setting, and store the best forest.",
        "--settings",
    ),
    "forest-score": (
        "Score typed readings by the forests that a refit or retune stored in the output.",
        *HOME_OPTIONS,
    ),
    "select-models": (
        "Test each home's linear, forest and recurrent model, and store the best.",
        "--settings",
    ),
}
RESPONSE_JOBS = {
    "feed-ingest": (
        "Land the records of feed responses as text, and quarantine rejected responses.",
    ),
    "feed-merge": ("Merge a load of feed responses into one typed row per reading.",),
    "feed-profile": (
        "Refresh the daily profile from each feed's newest accepted response.",
        "--run-time",
    ),
}
STREAM_JOBS = {
    "stream-feeds": (
        "Land arriving feed responses and keep each feed's health.",
        *STREAM_OPTIONS,
    ),
    "stream-quality": (
        "Count bad values and faults in arriving raw records.",
        "--regions",
        "--run-time",
        *STREAM_OPTIONS,
    ),
    "stream-daily": (
        "Keep daily consumption current as typed readings arrive.",
        *STREAM_OPTIONS,
    ),
    "stream-state": (
        "Keep each home's latest status and last good register as typed readings arrive.",
        *STREAM_OPTIONS,
    ),
    "stream-deltas": (
        "Emit interval consumption as typed readings arrive.",
        *STREAM_OPTIONS,
    ),
    "stream-stuck": (
        "Raise an alert when a meter's arriving readings stop moving.",
        *STREAM_OPTIONS,
    ),
    "stream-scores": (
        "Score arriving typed readings with their home's linear model.",
        "--linear-models",
        *STREAM_OPTIONS,
    ),
}
OTHER_JOBS = {
    "feed-fetch": (
        "Fetch the current records of the feeds listed in text files, one address per line.",
    ),
    "query": (
        "Publish the result of a ready-made query over a folder of tables.",
        "--name",
    ),
}
JOBS = RAW_JOBS | READING_JOBS | RESPONSE_JOBS | STREAM_JOBS | OTHER_JOBS


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterlab", description="Household electricity-meter jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (description, *options) in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=description, description=description
        )
        input_nargs = None if name in STREAM_JOBS or name == "query" else "+"
        job_parser.add_argument(
            "--input", nargs=input_nargs, required=True, help="files or folders to read"
        )
        job_parser.add_argument(
            "--output", required=True, help="folder for the job's tables"
        )
        if name in RAW_JOBS or name in RESPONSE_JOBS:
            formats = list(INPUT_FORMATS) if name in RAW_JOBS else ["responses", "json"]
            format_help = "; ".join(f"{fmt}: {INPUT_FORMATS[fmt]}" for fmt in formats)
            job_parser.add_argument(
                "--format",
                choices=formats,
                default=formats[0],
                help=f"what the input is ({format_help})",
            )
        for option in options:
            job_parser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    builder = SparkSession.builder.appName(f"meterlab {args.job}").config(
        map=SESSION_DEFAULTS
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    try:
        if args.job in RAW_JOBS:
            _run_on_raw_records(spark, args)
        elif args.job in READING_JOBS:
            _run_on_readings(spark, args)
        elif args.job in RESPONSE_JOBS:
            _run_on_responses(spark, args)
        elif args.job in STREAM_JOBS:
            _run_stream(spark, args)
        elif args.job == "feed-fetch":
            lines = spark.read.text(args.input).select(trim("value").alias("feed_url"))
            feed_urls = lines.where(
                (col("feed_url") != "") & ~col("feed_url").startswith("#")
            )
            feeds.fetch_snapshot(feed_urls, args.output)
        else:
            publish(QUERIES[args.name](spark, args.input), args.output)
    except FeedError as error:
        raise SystemExit(str(error)) from error


def _run_on_raw_records(spark: SparkSession, args: argparse.Namespace) -> None:
    match args.format:
        case "records":
            raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(*args.input)
        case "responses":
            raw = extract_raw_readings(
                spark.read.schema(FEED_RESPONSES_SCHEMA).parquet(*args.input)
            )
        case "json":
            raw = read_envelope(spark, args.input)
        case _:
            raw = read_feed(spark, args.input)

    match args.job:
        case "daily":
            profiles.run_daily(
                raw,
                args.output,
                _load_requested_homes(spark, args),
                args.run_time,
                args.fill_scope,
            )
        case "linear":
            linear.run_linear(raw, args.output, args.run_time, args.fill_scope)
        case "forest":
            regions = spark.read.schema(HOME_REGIONS_SCHEMA).parquet(args.regions)
            options = ForestOptions(
                *(
                    getattr(args, option[2:].replace("-", "_"))
                    for option in FOREST_OPTIONS
                )
            )
            homes = _load_requested_homes(spark, args)
            search_cache_path = f"{args.output}/searches"
            forest.run_forest(
                raw,
                regions,
                args.output,
                homes,
                args.run_time,
                options,
                search_cache_path,
            )
        case "lstm":
            stores = lstm.SequenceStores.under(
                spark, args.output, args.models, args.scalers
            )
            lstm.train_networks(preparation.clean_for_lstm(raw, args.run_time), stores)
        case "lstm-forecast":
            stores = lstm.SequenceStores.under(
                spark, args.output, args.models, args.scalers
            )
            forecast = lstm.forecast_from_store(
                preparation.clean_for_lstm(raw, args.run_time), stores, args.steps
            )
            publish(forecast, f"{args.output}/forecast")
        case "conform":
            preparation.conform_records(raw, args.output)
    if args.job in ("daily", "linear", "forest", "lstm"):
        Store.open(spark, f"{args.output}/run_report").read().show()


def _load_requested_homes(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | None:
    if args.homes:
        return spark.createDataFrame(pa.table({"home_id": args.homes}))
    if args.requests:
        return (
            spark.read.schema(HOME_REQUESTS_SCHEMA)
            .parquet(args.requests)
            .where(col("list_name") == args.job)
        )
    return None


def _run_on_readings(spark: SparkSession, args: argparse.Namespace) -> None:
    readings = spark.read.schema(METER_READINGS_SCHEMA).parquet(*args.input)
    settings = (
        spark.read.schema(FOREST_SETTINGS_SCHEMA).parquet(args.settings)
        if "settings" in args
        else None
    )
    match args.job:
        case "hourly":
            profiles.run_hourly(readings, args.output)
        case "linear-retrain":
            linear.retrain_linear(readings, f"{args.output}/models")
        case "horizon":
            linear.run_horizon(readings, args.output, args.steps)
        case "forest-refit":
            forest.refit_forests(readings, settings, args.output)
        case "forest-retune":
            forest.retune_forests(
                readings, settings, args.output, f"{args.output}/searches/retune"
            )
        case "forest-score":
            forest.score_stored_forests(
                readings, args.output, _load_requested_homes(spark, args)
            )
        case "select-models":
            comparison.select_models(readings, settings, args.output)


def _run_on_responses(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.format == "json":
        responses = read_response_files(spark, args.input)
    else:
        responses = spark.read.schema(FEED_RESPONSES_SCHEMA).parquet(*args.input)
    match args.job:
        case "feed-ingest":
            feeds.land_responses(validate_responses(responses), args.output)
        case "feed-merge":
            feeds.merge_responses(responses, args.output)
        case "feed-profile":
            feeds.refresh_profile(responses, args.output, args.run_time)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    schema = {
        "stream-feeds": FEED_RESPONSES_SCHEMA,
        "stream-quality": RAW_READINGS_SCHEMA,
    }.get(args.job, METER_READINGS_SCHEMA)
    options = {"maxFilesPerTrigger": args.max_files} if args.max_files else {}
    input_stream = (
        spark.readStream.schema(schema).options(**options).parquet(args.input)
    )
    match args.job:
        case "stream-feeds":
            job = streams.feed_health_job(input_stream, args.output)
        case "stream-quality":
            regions = spark.read.schema(HOME_REGIONS_SCHEMA).parquet(args.regions)
            job = streams.quality_monitor_job(
                input_stream, args.output, regions, args.run_time
            )
        case "stream-daily":
            job = streams.daily_consumption_job(input_stream, args.output)
        case "stream-state":
            job = streams.home_state_job(input_stream, args.output)
        case "stream-deltas":
            job = streams.meter_deltas_job(input_stream, args.output)
        case "stream-stuck":
            job = streams.stuck_meters_job(input_stream, args.output)
        case _:
            models = spark.read.schema(DEPLOYED_LINEAR_SCHEMA).parquet(
                args.linear_models
            )
            job = streams.linear_scoring_job(input_stream, args.output, models)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(**trigger).awaitTermination()
