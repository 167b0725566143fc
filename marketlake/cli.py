"""Command-line interface. The exit status is 0 only if the command fully succeeded."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlake.jobs.build import build_report, build_tables
from marketlake.jobs.etl import run_etl
from marketlake.jobs.from_catalog import run_in_catalog
from marketlake.jobs.incremental import run_incremental
from marketlake.jobs.load import load_report, load_tables
from marketlake.jobs.load_inferred import inferred_schema_report, load_inferred
from marketlake.jobs.publish import CONSUMER_TABLES, publish_if_valid, publish_report
from marketlake.jobs.sql_publish import SqlWarehouse
from marketlake.quality.checks import build_check_report, validate_scorecard
from marketlake.quality.copies import reconcile
from marketlake.quality.readiness import table_readiness
from marketlake.registry import INSPECTIONS, JOBS, REPORTS, STREAMS
from marketlake.session import build_session
from marketlake.sources.database import Database, open_database
from marketlake.sources.landing import FILE_PREFIX, open_landing_zone
from marketlake.sources.market import Market
from marketlake.sources.schemas import LANDED_TABLES, LOADABLE_TABLES
from marketlake.steps import Retry
from marketlake.streaming.feed import Pace
from marketlake.streaming.item_files import start_item_files_stream


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("marketlake").setLevel(logging.INFO)
    return 0 if args.command(build_session(args.master), args) else 1


def _run(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the ETL pipeline, or resume an interrupted run."""
    landing = open_landing_zone(spark, args.landing, args.prefix)
    job = run_incremental if args.incremental else run_etl
    result = job(
        spark, landing, args.lake, args.warehouse, Retry(args.retries, args.retry_delay)
    )
    if args.register_as and not result.stopped_by:
        result.warehouse.register(args.register_as, CONSUMER_TABLES)
    _show(result.report(), args)
    return not result.stopped_by


def _run_in_catalog(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build, validate and publish from one Spark catalog database to another."""
    result = run_in_catalog(spark, args.source, args.target)
    _show(result.report(), args)
    return not result.stopped_by


def _register(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Register lake or warehouse tables in the Spark catalog. Entries stay in sync with later writes."""
    Database(spark, args.source).register(args.database, args.tables)
    return True


def _inspect(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Inspect the landing zone files without loading them."""
    _show(
        INSPECTIONS[args.what](open_landing_zone(spark, args.landing, args.prefix)),
        args,
    )
    return True


def _load(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Overwrite lake tables with data from the landing zone."""
    landing = open_landing_zone(spark, args.landing, args.prefix)
    lake = open_database(spark, args.lake)
    if args.infer:
        _show(inferred_schema_report(lake, load_inferred(landing, lake)), args)
    else:
        load_tables(landing, lake, args.tables, args.blank_as_null, args.by_name)
        _show(load_report(lake, args.tables), args)
    return True


def _build(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build any analytical tables missing from the lake."""
    lake = Database(spark, args.lake)
    _show(
        build_report(lake, build_tables(Market.of_lake(lake), lake, args.replace)), args
    )
    return True


def _validate(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run data quality checks on the lake's seller scorecard."""
    results = validate_scorecard(Database(spark, args.lake))
    _show(build_check_report(spark, results), args)
    return all(result.passed for result in results)


def _publish(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Validate the lake, then publish its tables to the warehouse."""
    warehouse = open_database(spark, args.warehouse)
    outcomes = publish_if_valid(Database(spark, args.lake), warehouse, args.tables)
    published = [outcome.table for outcome in outcomes if outcome.status == "published"]
    if args.register_as:
        warehouse.register(args.register_as, published)
    _show(publish_report(warehouse, outcomes), args)
    return len(published) == len(outcomes)


def _publish_sql(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Publish tables to a SQL database."""
    target = SqlWarehouse(
        spark, args.catalog, args.schema, args.connections, args.upper_case
    )
    outcomes = target.publish(
        Database(spark, args.source), args.tables, Retry(args.retries, args.retry_delay)
    )
    _show(target.report(outcomes), args)
    return all(outcome.status == "published" for outcome in outcomes)


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Reconcile the warehouse against the lake at row level."""
    report = reconcile(
        Database(spark, args.lake), Database(spark, args.warehouse), args.tables
    ).cache()
    _show(report, args)
    return report.filter("NOT in_sync").isEmpty()


def _tables(spark: SparkSession, args: argparse.Namespace) -> bool:
    """List the tables and superseded snapshots in a lake or warehouse."""
    database = Database(spark, args.source)
    _show(table_readiness(database, database.tables()), args)
    for snapshot in database.superseded_snapshots():
        print(f"superseded: {snapshot}")
    return True


def _report(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Compute a report from an extract or a lake."""
    report = REPORTS[args.name]
    result = report(spark, args.source, **_parse_parameters(report, args.set))
    _show(
        (
            open_database(spark, args.store).write(args.name, result)
            if args.store
            else result
        ),
        args,
    )
    return True


def _job(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a job that writes tables or a model to the target location."""
    job = JOBS[args.name]
    _show(
        job(spark, args.source, args.target, **_parse_parameters(job, args.set)), args
    )
    return True


def _follow_files(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Append order item files to the lake as they arrive in the landing zone."""
    landing = open_landing_zone(spark, args.landing, args.prefix)
    lake = open_database(spark, args.lake)
    start_item_files_stream(landing, lake, _stream_options(args)).awaitTermination()
    return True


def _follow(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Incrementally update a streaming table from Parquet files arriving in <inbox>/<table>."""
    STREAMS[args.name](
        args.inbox, open_database(spark, args.lake), _stream_options(args)
    ).awaitTermination()
    return True


def _stream_options(args: argparse.Namespace) -> Pace:
    return Pace(args.files_per_batch, args.every, args.kept_versions)


def _parse_parameters(function: Callable, assignments: Sequence[str]) -> dict:
    """Parse `name=value` strings into keyword arguments, casting each to the type of its default."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(function).parameters.items()
    }
    types = {
        name: type(default)
        for name, default in defaults.items()
        if isinstance(default, int | float | str)
    }
    overrides = {
        name: value
        for name, _, value in (assignment.partition("=") for assignment in assignments)
    }
    if unknown := sorted(overrides.keys() - types.keys()):
        raise SystemExit(
            f"{function.__name__} has no parameter {unknown[0]}; it has: {', '.join(types) or 'none'}"
        )
    return {name: types[name](value) for name, value in overrides.items()}


def _format_summaries(functions: dict[str, Callable]) -> str:
    return "\n".join(
        f"{name}\n    {function.__doc__.splitlines()[0]}"
        for name, function in functions.items()
    )


def _show(df: DataFrame, args: argparse.Namespace) -> None:
    df.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "marketlake", description="Marketplace analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="a Spark master, such as local[*]; leave out under spark-submit",
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of the result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in required_options:
            subparser.add_argument(f"--{option}", required=True)
        return subparser

    run_parser = add_command("run", _run, "landing", "lake", "warehouse")
    add_command("run-in-catalog", _run_in_catalog, "source", "target")
    register_parser = add_command("register", _register, "source", "database")
    inspect_parser = add_command("inspect", _inspect, "landing")
    load_parser = add_command("load", _load, "landing", "lake")
    build_parser = add_command("build", _build, "lake")
    add_command("validate", _validate, "lake")
    publish_parser = add_command("publish", _publish, "lake", "warehouse")
    sql_parser = add_command("publish-sql", _publish_sql, "source", "catalog", "schema")
    reconcile_parser = add_command("reconcile", _reconcile, "lake", "warehouse")
    add_command("tables", _tables, "source")
    report_parser = add_command("report", _report, "source")
    job_parser = add_command("job", _job, "source", "target")
    follow_files_parser = add_command("follow-files", _follow_files, "landing", "lake")
    follow_parser = add_command("follow", _follow, "inbox", "lake")

    run_parser.add_argument(
        "--incremental",
        action="store_true",
        help="take only new files and merge their order exports",
    )
    register_parser.add_argument("--tables", nargs="+", help="all, if left out")
    inspect_parser.add_argument("what", choices=INSPECTIONS)
    table_selection = load_parser.add_mutually_exclusive_group()
    table_selection.add_argument(
        "--tables", nargs="+", choices=LOADABLE_TABLES, default=list(LANDED_TABLES)
    )
    table_selection.add_argument(
        "--infer",
        action="store_true",
        help="take tables, columns and types from the files",
    )
    load_parser.add_argument(
        "--blank-as-null",
        action="store_true",
        help="store empty text in declared tables as null",
    )
    load_parser.add_argument(
        "--by-name",
        action="store_true",
        help="match fields by each file's header, not by position",
    )
    build_parser.add_argument(
        "--replace", action="store_true", help="rebuild tables that exist, too"
    )
    sql_parser.add_argument(
        "--connections",
        type=int,
        default=SqlWarehouse.connections_per_table,
        help="per table",
    )
    sql_parser.add_argument(
        "--upper-case",
        action="store_true",
        help="the database folds names to upper case",
    )
    report_parser.add_argument(
        "--store", help="a lake or warehouse to keep the result in"
    )
    follow_parser.add_argument("name", choices=STREAMS)
    for subparser, functions in ((report_parser, REPORTS), (job_parser, JOBS)):
        subparser.epilog, subparser.formatter_class = (
            _format_summaries(functions),
            argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "name", choices=functions, metavar="name", help="one of those below"
        )
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="change a parameter",
        )
    for subparser in (run_parser, inspect_parser, load_parser, follow_files_parser):
        subparser.add_argument(
            "--prefix", default=FILE_PREFIX, help="what the file names start with"
        )
    for subparser in (run_parser, sql_parser):
        subparser.add_argument("--retries", type=int, default=Retry.retries)
        subparser.add_argument(
            "--retry-delay", type=float, default=Retry.delay_seconds, help="in seconds"
        )
    for subparser in (run_parser, publish_parser):
        subparser.add_argument(
            "--register-as",
            metavar="DATABASE",
            help="list the published tables in Spark's catalog",
        )
    for subparser in (publish_parser, sql_parser, reconcile_parser):
        subparser.add_argument("--tables", nargs="+", default=CONSUMER_TABLES)
    for subparser in (follow_files_parser, follow_parser):
        subparser.add_argument(
            "--every",
            help="such as '5 minutes'; without it, the stream ends once it has caught up",
        )
        subparser.add_argument(
            "--files-per-batch", type=int, default=Pace.files_per_batch
        )
        subparser.add_argument(
            "--kept-versions",
            type=int,
            default=Pace.kept_versions,
            help="for queries still reading them",
        )
    return parser
