"""Load a job-postings feed into a warehouse, and report on it."""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from jobmart import catalog, clock
from jobmart.listing.search import DEFAULT_LIMIT, Search
from jobmart.plans import archive, database_jobs, export, inspection, load
from jobmart.plans.warehouse import Warehouse
from jobmart.schemas import FILTER_COLUMNS, PAGE_KEYS, Tables
from jobmart.session import build_session
from jobmart.sources import database, landing, tables
from jobmart.sources.documents import as_documents
from jobmart.sources.store import Store
from jobmart.streaming.feed import incremental_load

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser

_LANDING_HELP = "folder of run=<n>/page=<n>.json files"


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _add_feed_options(parser: Parser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--landing", help=_LANDING_HELP)
    source.add_argument("--feed", help="folder that holds feed_pages.parquet")


def _read_pages(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.landing:
        return landing.pages_to_load(spark, args.landing)
    return tables.read_pages(spark, args.feed)


def _add_warehouse_options(parser: Parser) -> None:
    parser.add_argument("--warehouse", required=True, help="where the tables are kept")
    parser.add_argument(
        "--initial", help="folder of tables from which an empty warehouse starts"
    )
    parser.add_argument(
        "--buckets", type=int, help="buckets of the postings; default unchanged"
    )
    parser.add_argument(
        "--load-time", type=_parse_timestamp, help="ISO time, taken as UTC; default now"
    )


def _open_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    initial_tables = (
        tables.read_stored_tables(spark, args.initial) if args.initial else None
    )
    return Warehouse(spark, args.warehouse, initial_tables, args.buckets)


def _get_load_time(args: Arguments) -> datetime:
    return args.load_time or clock.now()


def _read_crawl_ranges(spark: SparkSession, args: Arguments) -> DataFrame | None:
    return (
        tables.read_table(spark, args.ranges, "crawl_ranges") if args.ranges else None
    )


def _add_table_options(parser: Parser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--warehouse", help="a warehouse that a load has filled")
    source.add_argument(
        "--tables", help="folder with vacantes.parquet and prestadores.parquet"
    )
    source.add_argument(
        "--database", action="store_true", help="the one in the Spark settings"
    )


def _get_database(spark: SparkSession) -> database.Database:
    db = database.Database.from_settings(spark)
    if db is None:
        raise SystemExit(f"set {database.URL_SETTING} to the database's JDBC URL")
    return db


def _read_tables(spark: SparkSession, args: Arguments) -> Tables:
    if args.tables:
        return tables.read_stored_tables(spark, args.tables)
    if args.database:
        return database.read_tables(spark, _get_database(spark))
    warehouse = Warehouse(spark, args.warehouse)
    if "vacantes" not in warehouse.snapshot():
        raise SystemExit(f"nothing has been loaded into {args.warehouse}")
    return warehouse.tables()


def _add_view_options(parser: Parser) -> None:
    parser.add_argument(
        "--as-of", type=date.fromisoformat, help="date of the trend; default today"
    )
    parser.add_argument("--collation", help="how labels compare, such as UNICODE_CI_AI")
    parser.add_argument("--page", type=int, default=1, help="page of the listing")
    parser.add_argument(
        "--limit", type=int, default=DEFAULT_LIMIT, help="postings per page"
    )
    for name in FILTER_COLUMNS:
        parser.add_argument(f"--{name.replace('_', '-')}", help="filter of the listing")


def _build_view(args: Arguments) -> export.ReportOptions:
    try:
        search = Search(
            args.page,
            args.limit,
            **{name: getattr(args, name) for name in FILTER_COLUMNS},
        )
    except ValueError as error:
        raise SystemExit(str(error)) from error
    return export.ReportOptions(
        args.as_of or clock.now().date(), search, args.collation
    )


def _add_output_option(parser: Parser) -> None:
    parser.add_argument(
        "--output", required=True, help="where the results are published"
    )


def _print_json_lines(df: DataFrame) -> None:
    """Print rows as JSON lines, fetching one partition at a time to the driver."""
    for row in as_documents(df).toLocalIterator():
        print(row.document)


def _print_folders(store: Store, names: Sequence[str]) -> None:
    snapshot = store.snapshot()
    for name in names:
        print(name, *snapshot.folders(name))


def _print_or_publish(name: str, result: DataFrame, output: str | None) -> None:
    """Print a result or, if ``output`` is set, write it from the executors and print its path."""
    if output is None:
        _print_json_lines(result)
        return
    result_store = Store(result.sparkSession, f"{output}/results")
    result_store.publish(name, result)
    _print_folders(result_store, [name])


def _load(spark: SparkSession, args: Arguments) -> None:
    """Validate a feed, merge it into the warehouse and print each crawl's counters."""
    warehouse = _open_warehouse(spark, args)
    load.load_pages(
        warehouse,
        _read_pages(spark, args),
        _get_load_time(args),
        _read_crawl_ranges(spark, args),
    )
    _print_json_lines(warehouse.read(load.METRICS).orderBy("run"))


def _resume(spark: SparkSession, args: Arguments) -> None:
    """Load only the pages that the saved progress of each range leaves pending."""
    warehouse = _open_warehouse(spark, args)
    load.resume_load(
        warehouse,
        _read_pages(spark, args),
        _read_crawl_ranges(spark, args),
        _get_load_time(args),
    )
    _print_folders(warehouse, [load.PROGRESS])


def _follow(spark: SparkSession, args: Arguments) -> None:
    """Start or resume loading pages as they arrive."""
    if args.landing:
        pages = landing.stream_landed_pages(spark, args.landing, args.files_per_batch)
    else:
        pages = tables.stream_table(
            spark, args.feed, "feed_pages", args.files_per_batch
        )
    warehouse = _open_warehouse(spark, args)
    ranges = _read_crawl_ranges(spark, args)
    job = incremental_load(pages, warehouse, lambda: _get_load_time(args), ranges)
    job.start(args.every).awaitTermination()


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge typed posting updates into the warehouse."""
    updates = tables.read_updates(spark, args.updates)
    load.merge_updates(_open_warehouse(spark, args), updates, _get_load_time(args))


def _report(spark: SparkSession, args: Arguments) -> None:
    """Print one dashboard report as JSON lines."""
    _print_json_lines(
        export.report(args.name, _read_tables(spark, args), _build_view(args))
    )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Publish all dashboard reports, or the named ones, as JSON files."""
    store = Store(spark, args.output)
    export.export_reports(
        _read_tables(spark, args), store, _build_view(args), args.report
    )
    _print_folders(store, args.report or list(export.REPORTS))


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Load a feed, publish every report and print how the top providers moved."""
    warehouse = _open_warehouse(spark, args)
    report_store = Store(spark, args.output)
    pages = _read_pages(spark, args)
    report_options = _build_view(args)
    _print_json_lines(
        export.refresh_dashboard(
            warehouse, pages, report_store, _get_load_time(args), report_options
        )
    )


def _inventory(spark: SparkSession, args: Arguments) -> None:
    """Print the size, readability and number of records of each landed page file."""
    files = landing.build_file_inventory(
        spark, args.landing, args.first_page, args.last_page
    )
    _print_or_publish("pages", files.orderBy(*PAGE_KEYS), args.output)


def _profile(spark: SparkSession, args: Arguments) -> None:
    """Publish a profile of a raw feed and print the part on its fields."""
    _print_json_lines(
        inspection.profile_feed(_read_pages(spark, args), Store(spark, args.output))
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Bring the database that the Spark settings name up to date with both tables."""
    database.publish(_read_tables(spark, args), _get_database(spark))


def _load_database(spark: SparkSession, args: Arguments) -> None:
    """Merge a feed into the database that the Spark settings name, and print the counters."""
    store = Store(spark, args.output)
    database_jobs.load_pages(
        _get_database(spark), _read_pages(spark, args), store, _get_load_time(args)
    )
    _print_json_lines(store.read(load.METRICS).orderBy("run"))


def _replay(spark: SparkSession, args: Arguments) -> None:
    """Recover rejected records by correcting their flags, and print how many of them load."""
    replay_results = load.replay_quarantine(
        _open_warehouse(spark, args), args.corrections, _get_load_time(args)
    )
    _print_json_lines(
        replay_results.groupBy("status", "applied").count().orderBy("status", "applied")
    )


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Move expired postings and their links from the warehouse to an archive."""
    as_of = args.as_of or clock.now().date()
    archive.archive_expired(
        _open_warehouse(spark, args), Warehouse(spark, args.archive), as_of
    )


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a folder, warehouse or database, and print or publish its result."""
    try:
        result = catalog.run(
            args.name, spark, args.tables or _read_tables(spark, args), args.output
        )
    except LookupError as error:
        raise SystemExit(str(error)) from error
    _print_or_publish(args.name, result, args.output)


def _obsolete(spark: SparkSession, args: Arguments) -> None:
    """List the folders of a warehouse or output that may be expired. Nothing is removed."""
    for folder in Store(spark, args.location).obsolete_folders():
        print(folder)


def _build_parser() -> Parser:
    parser = Parser(prog="jobmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *option_sets: Callable[[Parser], None]
    ) -> Parser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for add_options in option_sets:
            add_options(subparser)
        return subparser

    ranges_help = (
        "folder that holds crawl_ranges.parquet, the pages that were asked for"
    )
    load_options = (_add_feed_options, _add_warehouse_options)

    add_command("load", _load, *load_options).add_argument("--ranges", help=ranges_help)
    add_command("resume", _resume, *load_options).add_argument(
        "--ranges", required=True, help=ranges_help
    )

    follow_parser = add_command("follow", _follow, *load_options)
    follow_parser.add_argument("--ranges", help=ranges_help)
    follow_parser.add_argument("--files-per-batch", type=int, default=10_000)
    follow_parser.add_argument(
        "--every", help="keep polling, such as '5 minutes'; default stop when done"
    )

    merge_parser = add_command("merge", _merge, _add_warehouse_options)
    merge_parser.add_argument(
        "--updates", required=True, help="folder that holds posting_updates.parquet"
    )

    report_parser = add_command(
        "report", _report, _add_table_options, _add_view_options
    )
    report_parser.add_argument("name", choices=list(export.REPORTS))

    export_parser = add_command(
        "export", _export, _add_table_options, _add_view_options, _add_output_option
    )
    export_parser.add_argument(
        "--report", action="append", choices=list(export.REPORTS)
    )

    add_command(
        "refresh", _refresh, *load_options, _add_view_options, _add_output_option
    )
    add_command("profile", _profile, _add_feed_options, _add_output_option)
    add_command("publish", _publish, _add_table_options)
    add_command("obsolete", _obsolete).add_argument("location")

    inventory_parser = add_command("pages", _inventory)
    inventory_parser.add_argument("--landing", required=True, help=_LANDING_HELP)
    inventory_parser.add_argument("--first-page", type=int)
    inventory_parser.add_argument("--last-page", type=int)
    inventory_parser.add_argument(
        "--output", help="write the result here instead of printing it"
    )

    load_db_parser = add_command(
        "load-database", _load_database, _add_feed_options, _add_output_option
    )
    load_db_parser.add_argument(
        "--load-time", type=_parse_timestamp, help="ISO time, taken as UTC; default now"
    )

    replay_parser = add_command("replay", _replay, _add_warehouse_options)
    replay_parser.add_argument(
        "--corrections", required=True, type=json.loads, help='such as {"SI": 1}'
    )

    archive_parser = add_command("archive", _archive, _add_warehouse_options)
    archive_parser.add_argument(
        "--archive", required=True, help="where the expired rows are kept"
    )
    archive_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="first live day; default today"
    )

    query_parser = add_command("query", _query, _add_table_options)
    query_parser.add_argument(
        "name", choices=list(catalog.get_named_queries()), metavar="name"
    )
    query_parser.add_argument(
        "--output", help="where the query keeps its tables and its result"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.action(SparkSession.getActiveSession() or build_session(), args)
