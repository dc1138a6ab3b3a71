"""Run the warehouse's jobs from a shell or a scheduler."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import utc_now
from tallyhouse.plans.batch import BatchFailed, load_log, open_batch
from tallyhouse.plans.bronze import load_bronze
from tallyhouse.plans.gold import attach_catalog, publish_gold
from tallyhouse.plans.incremental import CustomerDimension, OrderFacts, ProductSummary
from tallyhouse.plans.quality import run_quality_checks
from tallyhouse.plans.refresh import refresh_warehouse
from tallyhouse.plans.reporting import refresh_report, read_report_manifest
from tallyhouse.plans.sharing import (
    LeakFound,
    build_export_manifest,
    export_masked,
    release_demographics,
)
from tallyhouse.plans.silver import load_calendar, load_silver
from tallyhouse.plans.star import SalesStar
from tallyhouse.queries.layers import Layers
from tallyhouse.queries.listing import discover_queries
from tallyhouse.queries.settings import AS_OF_SETTING, SALT_SETTING
from tallyhouse.session import build_session
from tallyhouse.sources.deliveries import read_event_list
from tallyhouse.sources.inputs import read_input, stream_input
from tallyhouse.sources.versions import VersionStore
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import jobs
from tallyhouse.streaming.ingest import FeedIngest

INCREMENTAL_TABLES = {
    "orders": OrderFacts,
    "customers": CustomerDimension,
    "products": ProductSummary,
}

# Maps each streaming job name to its source table and job factory.
STREAMS = {
    "feeds": ("feed_lines", FeedIngest),
    "revenue": ("bank_transactions", jobs.live_revenue_daily),
    "prices": ("order_details", jobs.live_product_prices),
    "customers": ("order_details", jobs.live_customer_value),
    "campaigns": ("email_campaigns", jobs.live_campaigns),
}

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild all layers from a folder of CSV files."""
    warehouse = _warehouse(spark, args)
    print(
        "batch",
        refresh_warehouse(args.source, warehouse, args.as_of, args.salt, args.batch_id),
    )


def bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of CSV files into the raw tables."""
    with open_batch(_warehouse(spark, args), args.batch_id) as batch:
        load_bronze(batch, args.source)


def silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the cleaned tables from the raw ones."""
    with open_batch(_warehouse(spark, args), args.batch_id) as batch:
        for path in load_silver(batch, salt=args.salt):
            print("still holds true amounts:", path)


def calendar(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload the special events from a folder's event list, and the date dimension."""
    with open_batch(_warehouse(spark, args), args.batch_id) as batch:
        load_calendar(batch, read_event_list(spark, args.source))


def gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the reporting views."""
    with open_batch(_warehouse(spark, args)) as batch:
        publish_gold(batch, args.as_of)


def check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the quality checks; exit with 1 if any fails or cannot run."""
    with open_batch(_warehouse(spark, args)) as batch:
        results = run_quality_checks(batch)
    results.show(truncate=False)
    return 0 if results.filter("status IN ('fail', 'error')").isEmpty() else 1


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the business report datasets and print the output path."""
    output_dir = refresh_report(
        _warehouse(spark, args), args.target, args.as_of or utc_now()
    )
    read_report_manifest(spark, args.target).show(truncate=False)
    print(output_dir)


def star(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the sales star schema from the raw order lines."""
    orders = Layers(spark, args.inputs).raw("order_details")
    print("facts:", SalesStar(spark, args.target).load(orders))


def log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the load log, newest first."""
    _write_or_show(
        load_log(_warehouse(spark, args)).orderBy("finished_at", ascending=False), args
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement against the warehouse's tables and views."""
    attach_catalog(_warehouse(spark, args))
    _write_or_show(spark.sql(args.statement), args)


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the paths of superseded table versions, which loads never delete."""
    for path in _warehouse(spark, args).superseded():
        print(path)


def share(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a masked copy of the input tables."""
    layers = Layers(spark, args.inputs)
    terms = layers.raw("sensitive_terms")
    locations = layers.raw("location_pool")
    export_masked(
        layers.raw_feeds(),
        terms,
        locations,
        args.target,
        args.salt,
        args.accept_terms_in_ids,
    )
    build_export_manifest(spark, args.target).show(truncate=False)


def demographics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish anonymised customer demographics and print the output path."""
    layers = Layers(spark, args.inputs)
    release_demographics(
        layers.silver("dim_customers"), layers.silver("order_details"), args.target
    )
    print(VersionStore(spark, args.target).latest())


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply new order exports to an incremental table, initialising it first if needed."""
    table = INCREMENTAL_TABLES[args.table](spark, args.target)
    table.start(read_input(spark, args.inputs, "order_details"))
    print(
        "applied exports:", table.apply(read_input(spark, args.inputs, "order_exports"))
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the available input files, once or continuously."""
    source_table, job_factory = STREAMS[args.job]
    job = job_factory(
        stream_input(spark, args.inputs, source_table, args.files_per_batch),
        args.target,
    )
    if args.every:
        job.start(args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on input tables, or a report on a warehouse."""
    if args.as_of:
        spark.conf.set(AS_OF_SETTING, args.as_of.isoformat())
    if args.salt:
        spark.conf.set(SALT_SETTING, args.salt)
    _write_or_show(discover_queries()[args.name](spark, args.inputs), args)


COMMANDS: dict[Command, str] = {
    refresh: "source warehouse --prefix --as-of --salt-file --batch-id",
    bronze: "source warehouse --prefix --batch-id",
    silver: "warehouse --prefix --salt-file --batch-id",
    calendar: "source warehouse --prefix --batch-id",
    gold: "warehouse --prefix --as-of",
    check: "warehouse --prefix",
    report: "warehouse target --as-of",
    star: "inputs target",
    log: "warehouse --rows --output",
    sql: "warehouse statement --prefix --rows --output",
    superseded: "warehouse",
    share: "inputs target salt --accept-terms-in-ids",
    demographics: "inputs target",
    follow: "table inputs target",
    stream: "job inputs target --every --files-per-batch",
    query: "name inputs --as-of --salt-file --rows --output",
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        return args.command(build_session(), args) or 0
    except BatchFailed as failure:
        print(f"{failure}: {failure.__cause__}", file=sys.stderr)
    except (FileNotFoundError, FileExistsError, LeakFound) as error:
        print(error, file=sys.stderr)
    return 1


def _build_parser() -> argparse.ArgumentParser:
    salt_file_spec = dict(type=_read_salt, metavar="SALT_FILE")
    arg_specs = {
        "source": dict(help="folder of CSV files named <feed>*.csv"),
        "inputs": dict(help="folder of input tables named <table>.parquet"),
        "warehouse": dict(help="root folder of the warehouse"),
        "target": dict(help="folder to keep the job's output in"),
        "statement": dict(
            help="Spark SQL, such as 'SELECT * FROM gold.vw_revenue_daily'"
        ),
        "salt": dict(salt_file_spec, help="file that holds the secret salt"),
        "table": dict(choices=INCREMENTAL_TABLES),
        "job": dict(choices=STREAMS),
        "name": dict(
            choices=sorted(discover_queries()),
            metavar="name",
            help="one of %(choices)s",
        ),
        "--prefix": dict(default="", help="prefix of the layers' database names"),
        "--as-of": dict(
            type=datetime.fromisoformat, help="judge age and recency at this time"
        ),
        "--salt-file": dict(
            salt_file_spec, dest="salt", help="mask with the salt in this file"
        ),
        "--batch-id": dict(help="name of the batch; give a failed one's to resume it"),
        "--accept-terms-in-ids": dict(
            action="store_true", help="share ids with listed terms"
        ),
        "--every": dict(
            help="keep running, with a batch every so often, such as '1 minute'"
        ),
        "--files-per-batch": dict(type=int),
        "--rows": dict(type=int, default=20, help="how many rows to print"),
        "--output": dict(
            help="write all rows to this new Parquet folder instead of printing"
        ),
    }
    parser = argparse.ArgumentParser("tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for command, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command, prefix="")
        for name in arg_names.split():
            subparser.add_argument(name, **arg_specs[name])
    return parser


def _read_salt(path: str) -> str:
    try:
        salt = Path(path).read_text(encoding="utf-8").strip()
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    if not salt:
        raise argparse.ArgumentTypeError(f"{path} is empty")
    return salt


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.prefix)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
