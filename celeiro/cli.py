"""Load farm surveys and public farm statistics into a Spark warehouse.

Commands exit with 0 on success, 1 on error, and 3 on a partial load in which some files or
requests failed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro import plans
from celeiro.functions.names import resolve_names
from celeiro.operators.periods import parse_year_ranges
from celeiro.operators.relational import union_all
from celeiro.plans.crops.load import CROP_SOURCES, load_crop_files
from celeiro.plans.cubes.load import load_cubes
from celeiro.plans.livestock.load import LivestockLoader
from celeiro.plans.livestock.spec import DATASETS
from celeiro.plans.refresh.jobs import JOBS, refresh
from celeiro.plans.service.feeds import LiveFeed, RecordedFeed
from celeiro.plans.sheets.files import load_sheet_files
from celeiro.plans.surveys.facts import load_uploaded_facts
from celeiro.plans.surveys.spec import SURVEYS, build_survey_dimensions
from celeiro.plans.surveys.upload import upload_csv
from celeiro.session import build_session
from celeiro.sources.database import JDBC_CONF_PREFIX, Database
from celeiro.sources.delimited import DEFAULT_ENCODING, DEFAULT_SEPARATOR
from celeiro.sources.web import WebService
from celeiro.streaming.jobs import STREAMS
from celeiro.streaming.runner import Runner, read_table_stream
from celeiro.warehouse import LOAD_MODES, Warehouse

DONE, REFUSED, INCOMPLETE = 0, 1, 3

Command = Callable[[SparkSession, argparse.Namespace], int]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    spark = spark or build_session(persistent_catalog="warehouse" in options)
    try:
        return options.run(spark, options)
    except (ValueError, LookupError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return REFUSED


def _upload(spark: SparkSession, options: argparse.Namespace) -> int:
    """Upload survey CSV files into their raw table."""
    report = upload_csv(
        _create_warehouse(spark, options),
        options.paths,
        options.source,
        create=options.create,
        reset=options.reset,
        separator=options.sep,
        encoding=options.encoding,
    )
    return _summarize_report(report, failures=["mismatch", "unreadable"])


def _facts(spark: SparkSession, options: argparse.Namespace) -> int:
    """Encode a survey's raw table into its fact table."""
    dimensions = build_survey_dimensions(spark.read.parquet(options.dimensions))
    warehouse = _create_warehouse(spark, options)
    table = load_uploaded_facts(warehouse, options.source, dimensions, options.mode)
    print(f"{table.identifier} has {table.read().count()} rows")
    return DONE


def _cubes(spark: SparkSession, options: argparse.Namespace) -> int:
    """Fetch statistical cubes for every municipality."""
    feed = _create_feed(spark, options)
    result = load_cubes(
        _create_warehouse(spark, options),
        feed.service,
        feed.catalog(),
        feed.register(),
        options.period,
        options.datasets,
        create=options.create,
        reset=options.reset,
        debug=options.debug,
        url_template=feed.endpoints.cubes,
    )
    return _summarize_report(result.requests, failures=["failed", "malformed"])


def _crops(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the published grain and sugarcane estimates."""
    files = _create_feed(spark, options).crop_files(options.datasets)
    warehouse = _create_warehouse(spark, options)
    result = load_crop_files(warehouse, files, options.datasets, reset=options.reset)
    return _summarize_report(result.files, failures=["unreadable"])


def _livestock(spark: SparkSession, options: argparse.Namespace) -> int:
    """Fetch the herd sizes, animal products and product values that are still missing."""
    year_ranges = parse_year_ranges(options.years) if options.years else []
    years = [year for first, last in year_ranges for year in range(first, last + 1)]
    feed = _create_feed(spark, options)
    loader = LivestockLoader(
        _create_warehouse(spark, options),
        feed.service,
        feed.register(),
        feed.glossary(),
        feed.units(),
        feed.endpoints.livestock,
    )
    progress = union_all(
        loader.load(DATASETS[name], years) for name in options.datasets or DATASETS
    )
    progress.orderBy("dataset", "year").show(100)
    return DONE if progress.where("failed + pending > 0").isEmpty() else INCOMPLETE


def _sheets(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load a folder of CSV exports with title rows, preserving line order."""
    report = load_sheet_files(
        _create_warehouse(spark, options), options.folder, options.sep, options.encoding
    )
    return _summarize_report(
        report, failures=["unnamed", "unreadable", "headerless", "too_wide"]
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run all load jobs. Rerun with the same run id to resume an interrupted run."""
    counts = refresh(
        _create_warehouse(spark, options), options.inputs, options.run_id, options.jobs
    )
    counts.show(truncate=False)
    return DONE


def _stream(spark: SparkSession, options: argparse.Namespace) -> int:
    """Incrementally load new files from an input table's folder, once or on an interval."""
    warehouse = _create_warehouse(spark, options)
    job = STREAMS[options.job]
    runner = Runner(f"{warehouse.root}/streams/{options.job}", options.interval)
    stream_df = read_table_stream(spark, options.inputs, job.table)
    job.start(stream_df, options.inputs, warehouse, runner).awaitTermination()
    return DONE


def _publish(spark: SparkSession, options: argparse.Namespace) -> int:
    """Copy a warehouse table to the JDBC database set in the Spark configuration."""
    database = Database.from_settings(spark)
    if database is None:
        raise LookupError(f"set {JDBC_CONF_PREFIX}url to the database's JDBC address")
    df = (
        _create_warehouse(spark, options).table(options.namespace, options.table).read()
    )
    database.publish(df, options.to or options.table, options.reset)
    return DONE


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a query on a folder of input tables, and show or write its result."""
    package = "celeiro" if options.subject == "streaming" else "celeiro.plans"
    module = importlib.import_module(f"{package}.{options.subject}.queries")
    queries = {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and "spark" in inspect.signature(function).parameters
    }
    (name,) = resolve_names([options.name], queries, "query")
    result = queries[name](spark, options.inputs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
    return DONE


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.prefix)


def _create_feed(
    spark: SparkSession, options: argparse.Namespace
) -> LiveFeed | RecordedFeed:
    if options.live:
        return LiveFeed(
            _create_warehouse(spark, options), WebService(options.connections)
        )
    return RecordedFeed(spark, options.inputs)


def _summarize_report(report: DataFrame, failures: list[str]) -> int:
    report.groupBy("status").count().orderBy("status").show()
    failed_df = report.where(F.col("status").isin(failures))
    if failed_df.isEmpty():
        return DONE
    failed_df.show(truncate=False)
    return INCOMPLETE


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="celeiro", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    warehouse_args, feed_args, input_args, create_args, reset_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the tables' files"
    )
    warehouse_args.add_argument(
        "--prefix", default="", help="start of every namespace's name"
    )
    source_group = feed_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--live", action="store_true", help="ask the public services"
    )
    source_group.add_argument(
        "--inputs", help="replay this folder of input tables instead"
    )
    feed_args.add_argument(
        "--connections", type=int, default=8, help="live requests in flight"
    )
    input_args.add_argument("--inputs", required=True, help="folder of input tables")
    create_args.add_argument(
        "--create", action="store_true", help="create the target if absent"
    )
    reset_args.add_argument(
        "--reset", action="store_true", help="replace the rows, don't append"
    )

    add_argument = add_command(
        "upload", _upload, warehouse_args, create_args, reset_args
    )
    add_argument("source", choices=SURVEYS)
    add_argument("paths", nargs="+", help="CSV files, folders or globs")
    add_argument("--sep", default=DEFAULT_SEPARATOR, help="default: %(default)s")
    add_argument("--encoding", default=DEFAULT_ENCODING, help="default: %(default)s")

    add_argument = add_command("facts", _facts, warehouse_args)
    add_argument("source", choices=SURVEYS)
    add_argument(
        "--dimensions",
        required=True,
        help="Parquet table of dim_name, label_id, label_text",
    )
    add_argument("--mode", choices=LOAD_MODES, default="append")

    add_argument = add_command(
        "cubes", _cubes, warehouse_args, feed_args, create_args, reset_args
    )
    add_argument(
        "period", help="such as 2022, 2000,2007:2020, 'first 10', 'last 10' or all"
    )
    add_argument("--datasets", nargs="+", help="default: the whole catalog")
    add_argument("--debug", action="store_true", help="ask for one municipality only")

    add_argument = add_command("crops", _crops, warehouse_args, feed_args, reset_args)
    add_argument("--datasets", nargs="+", choices=CROP_SOURCES)

    add_argument = add_command("livestock", _livestock, warehouse_args, feed_args)
    add_argument("--datasets", nargs="+", choices=DATASETS)
    add_argument(
        "--years", help="such as 2000,2007:2020; default: the latest published year"
    )

    add_argument = add_command("sheets", _sheets, warehouse_args)
    add_argument("folder", help="files named <sheet id>.csv")
    add_argument("--sep", default=DEFAULT_SEPARATOR, help="default: %(default)s")
    add_argument("--encoding", default="utf-8", help="default: %(default)s")

    add_argument = add_command("refresh", _refresh, warehouse_args, input_args)
    add_argument("--run-id", required=True)
    add_argument("--jobs", nargs="+", choices=JOBS)

    add_argument = add_command("stream", _stream, warehouse_args, input_args)
    add_argument("job", choices=STREAMS)
    add_argument(
        "--interval", help="such as '5 minutes'; default: load what is there and end"
    )

    add_argument = add_command("publish", _publish, warehouse_args, reset_args)
    add_argument("namespace")
    add_argument("table")
    add_argument("--to", help="name in the database; default: the table's own")

    add_argument = add_command("query", _query, input_args)
    subjects = [
        module.name for module in pkgutil.iter_modules(plans.__path__) if module.ispkg
    ]
    add_argument("subject", choices=[*subjects, "streaming"])
    add_argument("name")
    add_argument("--output", help="new folder for the result as Parquet")
    return parser
