"""Run a batch or streaming job. Exit status: 0 on success, 1 on an expected error, 130 if interrupted."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import DataError, TallyhouseError
from tallyhouse.functions.dates import DAY_FORMATS
from tallyhouse.models.selection import FOLDS, PENALTIES
from tallyhouse.operators.outliers import exact_fence
from tallyhouse.operators.ranking import PREVIEW_ROWS
from tallyhouse.operators.sales_rules import HIGH_VALUE
from tallyhouse.operators.sampling import TEST_FRACTION
from tallyhouse.plans import (
    csv_profile,
    district_sales,
    iqr_aggregate,
    model_selection,
    order_ingest,
    order_scoring,
    rejection_report,
    sales_model,
    sales_summary,
    validation_etl,
    weather_etl,
)
from tallyhouse.session import build_session
from tallyhouse.sources.orders import read_orders
from tallyhouse.sources.tables import read_feed, read_table, stream_table
from tallyhouse.storage import glob_paths
from tallyhouse.streaming.districts import DistrictLoader
from tallyhouse.streaming.orders import (
    CurrentOrders,
    InlierTotals,
    ModelScoring,
    load_pinned_fence,
)
from tallyhouse.streaming.sales import EntryValidation, RunningSalesSummary
from tallyhouse.streaming.weather import CurrentWeather, ResponseMonitor

log = logging.getLogger("tallyhouse")

_MAX_DISPLAY_ROWS = 20

_OPTIONS = {
    "output": {"required": True, "help": "folder for the results"},
    "strict": {
        "action": "store_true",
        "help": "fail on bad input instead of reporting it",
    },
    "threshold": {
        "type": float,
        "default": HIGH_VALUE,
        "help": "smallest amount that is high-value",
    },
    "preview_rows": {
        "type": int,
        "default": PREVIEW_ROWS,
        "help": "groups in the preview",
    },
    "test_fraction": {
        "type": float,
        "default": TEST_FRACTION,
        "help": "share of rows held out, 0.05 to 0.5",
    },
    "own_columns": {
        "action": "store_true",
        "help": "profile the columns that the files have, with inferred types",
    },
    "date_format": {
        "help": "Spark datetime pattern of the order dates, such as 'yyyy/MM/dd HH:mm'"
    },
    "date_formats": {
        "nargs": "+",
        "default": DAY_FORMATS,
        "help": "ways to write a day, such as DD.MM.YYYY",
    },
    "penalties": {
        "nargs": "+",
        "type": float,
        "default": PENALTIES,
        "help": "ridge penalties to compare",
    },
    "folds": {"type": int, "default": FOLDS, "help": "parts that are held out in turn"},
    "training": {"nargs": "+", "help": "order CSV files or folders to fit a model on"},
    "saved_model": {"help": "a model folder to use instead of fitting one"},
    "api_responses": {"required": True, "help": "Parquet table of logged responses"},
    "cities": {"required": True, "help": "Parquet table of cities"},
    "zone_countries": {
        "required": True,
        "help": "Parquet table of time zones and their countries",
    },
    "load": {"required": True, "help": "Parquet table with one load of order rows"},
    "data_dir": {
        "required": True,
        "help": "folder that holds the feeds as <name>.parquet",
    },
    "every": {
        "help": "keep running at this interval, such as '1 minute', instead of stopping when caught up"
    },
    "files_per_batch": {"type": int, "help": "most Parquet files to take in one batch"},
    "model_path": {"required": True, "help": "the model folder that sales-model wrote"},
}

# Batch jobs that read a single file feed: job name -> (module, CLI options).
_FILE_JOBS = {
    "sales-summary": (sales_summary, ["threshold", "strict"]),
    "validation-etl": (validation_etl, []),
    "iqr-aggregate": (iqr_aggregate, ["preview_rows", "strict", "own_columns"]),
    "sales-model": (sales_model, ["test_fraction", "strict", "date_format"]),
    "district-sales": (district_sales, ["test_fraction", "strict"]),
    "explain-rejections": (rejection_report, ["strict"]),
    "profile-csv": (csv_profile, ["strict"]),
    "ingest-orders": (order_ingest, ["date_formats", "strict"]),
    "select-model": (model_selection, ["penalties", "folds", "strict"]),
    "score-orders": (order_scoring, ["training", "saved_model", "strict"]),
}

# Streaming jobs: job name -> (job class, dependencies other than the output folder).
_STREAM_JOBS = {
    "follow-entries": (EntryValidation, []),
    "follow-sales": (RunningSalesSummary, []),
    "follow-orders": (InlierTotals, ["fence"]),
    "follow-scores": (ModelScoring, ["model_path", "fence"]),
    "follow-weather": (CurrentWeather, ["cities"]),
    "follow-responses": (ResponseMonitor, []),
    "follow-districts": (DistrictLoader, []),
}

_WEATHER_FEEDS = ("api_responses", "cities", "zone_countries")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in ``argv``, show the first rows of its result and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = SparkSession.getActiveSession() or build_session(
            f"tallyhouse {arguments.job}"
        )
        arguments.run(spark, arguments).show(_MAX_DISPLAY_ROWS, truncate=False)
    except (TallyhouseError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    except KeyboardInterrupt:
        return 130
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")

    def add_job(
        name: str, job, handler, options: Sequence[str]
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        job_parser.set_defaults(run=handler)
        for option in ("output", *options):
            job_parser.add_argument("--" + option.replace("_", "-"), **_OPTIONS[option])
        return job_parser

    for name, (module, options) in _FILE_JOBS.items():
        source_group = add_job(
            name, module, _run_file_job, options
        ).add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--files", nargs="+", help="input folders, files or glob patterns"
        )
        source_group.add_argument("--table", help="Parquet table that holds the input")
    add_job("weather-etl", weather_etl, _run_weather_job, [*_WEATHER_FEEDS, "strict"])
    add_job("merge-orders", CurrentOrders, _merge_orders, ["load"])
    for name, (job_class, dependencies) in _STREAM_JOBS.items():
        extra_options = ["model_path"] if "model_path" in dependencies else []
        add_job(
            name,
            job_class,
            _run_stream_job,
            ["data_dir", "every", "files_per_batch", *extra_options],
        )
    return parser


def _run_file_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    module, options = _FILE_JOBS[arguments.job]
    if arguments.files and not any(glob_paths(spark, path) for path in arguments.files):
        raise DataError(f"no input found at {', '.join(arguments.files)}")
    source = arguments.files or spark.read.parquet(arguments.table)
    return module.run(
        spark,
        source,
        arguments.output,
        **{name: getattr(arguments, name) for name in options},
    )


def _run_weather_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    feeds = (
        read_feed(spark, getattr(arguments, name), name) for name in _WEATHER_FEEDS
    )
    return weather_etl.run(spark, *feeds, arguments.output, arguments.strict)


def _merge_orders(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    current_orders = CurrentOrders(spark, arguments.output)
    current_orders.upsert(read_feed(spark, arguments.load, "sale_orders"))
    return current_orders.monthly_totals()


def _run_stream_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job_class, dependencies = _STREAM_JOBS[arguments.job]
    data_dir = arguments.data_dir
    output_dir = arguments.output
    providers = {
        "fence": lambda: load_pinned_fence(spark, output_dir)
        or exact_fence(read_orders(spark, data_dir), "amount"),
        "cities": lambda: read_table(spark, data_dir, "cities"),
        "model_path": lambda: arguments.model_path,
    }
    job = job_class(
        spark, output_dir, **{name: providers[name]() for name in dependencies}
    )
    stream = stream_table(spark, data_dir, job.feed, arguments.files_per_batch)
    return job.follow(stream, arguments.every) if arguments.every else job.drain(stream)
