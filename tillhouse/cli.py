"""Run the catalog and sales jobs. CATALOG and SALES are each a .parquet table or a folder of CSV files."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog.export import write_snapshots
from tillhouse.catalog.latest import upsert_colors
from tillhouse.crawl.snapshot import CrawlOptions, crawl_to_catalog, crawl_to_warehouse
from tillhouse.operators.dedup import drop_redelivered
from tillhouse.plans.registry import get_named_queries
from tillhouse.reports.rankings import write_reports
from tillhouse.sales.export import write_daily_sales
from tillhouse.session import build_session
from tillhouse.sources.csv_format import CATALOG_CSV, SALES_CSV
from tillhouse.sources.inputs import read_input
from tillhouse.sources.landing import open_landing
from tillhouse.sources.positions import convert_positions
from tillhouse.sources.raw_lake import export_raw_lake
from tillhouse.sources.tables import read_table
from tillhouse.storage import materialize
from tillhouse.streaming.inbox import Inbox
from tillhouse.streaming.loads import start_catalog_load, start_sales_load
from tillhouse.streaming.prices import start_price_changes
from tillhouse.streaming.totals import start_daily_category_sales, start_top_products
from tillhouse.warehouse.corrections import apply_corrections
from tillhouse.warehouse.facts import DailyGrainBatch, FileDatesBatch
from tillhouse.warehouse.integrity import audit_integrity
from tillhouse.warehouse.load import load_batches, load_landed_files, load_warehouse
from tillhouse.warehouse.rebuild import rebuild_warehouse
from tillhouse.warehouse.store import Warehouse
from tillhouse.warehouse.validation import validate
from tillhouse.warehouse.views import quarantine_summary

Args = argparse.Namespace


def _read_catalog(spark: SparkSession, args: Args) -> DataFrame:
    return read_input(spark, args.catalog, CATALOG_CSV).set_aside(args.output)


def _read_sales(spark: SparkSession, args: Args) -> DataFrame:
    return read_input(spark, args.sales, SALES_CSV).set_aside(args.output)


def _open_warehouse(spark: SparkSession, args: Args) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _open_inbox(spark: SparkSession, args: Args) -> Inbox:
    return Inbox(
        spark, args.inbox, args.format, args.every, args.max_files, args.archive
    )


def _read_crawl_tables(spark: SparkSession, args: Args) -> list[DataFrame]:
    return [
        read_table(spark, args.data_dir, name)
        for name in ("feed_pages", "product_pages", "search_terms")
    ]


def _build_crawl_options(args: Args) -> CrawlOptions:
    return CrawlOptions(args.max_pages, args.category, args.page_details)


def _crawl(spark: SparkSession, args: Args) -> None:
    """Turn the crawls in a data folder into CSV catalog snapshots."""
    crawl_to_catalog(
        *_read_crawl_tables(spark, args), args.output, _build_crawl_options(args)
    )


def _load_crawl(spark: SparkSession, args: Args) -> None:
    """Write the crawls' snapshots to a lake, and load them into the warehouse."""
    crawl_to_warehouse(
        *_read_crawl_tables(spark, args),
        args.lake,
        _open_warehouse(spark, args),
        _build_crawl_options(args),
    )


def _export_lake(spark: SparkSession, args: Args) -> None:
    """Write a catalog and sales as a raw lake of CSV files that are named by their dates."""
    export_raw_lake(_read_catalog(spark, args), _read_sales(spark, args), args.output)


def _export_catalog(spark: SparkSession, args: Args) -> None:
    """Write a catalog as CSV by snapshot and category."""
    write_snapshots(_read_catalog(spark, args), args.output)


def _export_sales(spark: SparkSession, args: Args) -> None:
    """Write sales as CSV in one folder per day."""
    write_daily_sales(drop_redelivered(_read_sales(spark, args)), args.output)


def _positions(spark: SparkSession, args: Args) -> None:
    """Convert JSON files of visitor positions to CSV."""
    convert_positions(spark, args.landing, args.output)


def _validate(spark: SparkSession, args: Args) -> None:
    """List the input values that break the warehouse's declarations."""
    inputs = read_input(spark, args.catalog, CATALOG_CSV), read_input(
        spark, args.sales, SALES_CSV
    )
    unparsed = [
        parsed.bad_records for parsed in inputs if parsed.bad_records is not None
    ]
    validate(*(parsed.rows for parsed in inputs), args.output, args.strict, unparsed)


def _load(spark: SparkSession, args: Args) -> None:
    """Load a catalog and sales into the warehouse."""
    load_warehouse(
        _open_warehouse(spark, args),
        args.catalog,
        args.sales,
        lake_dir=args.lake,
        keep_quotes=args.keep_quotes,
    )


def _load_landed(spark: SparkSession, args: Args) -> None:
    """Load the new CSV files of a landing folder or archive into the warehouse."""
    load_landed_files(
        _open_warehouse(spark, args),
        args.landing,
        lake_dir=args.lake,
        keep_quotes=args.keep_quotes,
    )


def _load_daily_grain(spark: SparkSession, args: Args) -> None:
    """Load sales at the older grain of one fact per colourway and day."""
    sales = read_input(spark, args.sales, SALES_CSV)
    load_batches(
        _open_warehouse(spark, args), DailyGrainBatch(sales.rows), inputs=[sales]
    )


def _load_dates(spark: SparkSession, args: Args) -> None:
    """Load the days in the names of a landing folder's sales files, without reading the files."""
    load_batches(
        _open_warehouse(spark, args),
        FileDatesBatch(open_landing(spark, args.landing).files()),
    )


def _correct(spark: SparkSession, args: Args) -> None:
    """Restate the stored sales whose tickets were sent again."""
    sales = read_input(spark, args.sales, SALES_CSV)
    updated = apply_corrections(_open_warehouse(spark, args), sales.rows)
    load_batches(_open_warehouse(spark, args), inputs=[sales])
    print(f"{updated:,} sales took the values of a resend")


def _compact(spark: SparkSession, args: Args) -> None:
    """Merge the small files of the warehouse, or of a streaming job's ledger."""
    _open_warehouse(spark, args).compact()


def _rebuild(spark: SparkSession, args: Args) -> None:
    """Fill the warehouse from a lake's processed folder."""
    rebuild_warehouse(_open_warehouse(spark, args), args.processed)


def _upsert_colors(spark: SparkSession, args: Args) -> None:
    """Merge snapshots into a table of each colour's latest state."""
    upsert_colors(_read_catalog(spark, args), args.output)


def _create(spark: SparkSession, args: Args) -> None:
    """Create the warehouse tables that are missing."""
    _open_warehouse(spark, args).create()


def _count(spark: SparkSession, args: Args) -> None:
    """Show the number of rows in each warehouse table."""
    for table, count in _open_warehouse(spark, args).row_counts().items():
        print(f"{table:20} {count:>15,}")


def _empty(spark: SparkSession, args: Args) -> None:
    """Truncate the warehouse tables."""
    _open_warehouse(spark, args).empty()


def _drop(spark: SparkSession, args: Args) -> None:
    """Drop the warehouse tables."""
    _open_warehouse(spark, args).drop()


def _audit(spark: SparkSession, args: Args) -> None:
    """Show the warehouse's duplicate keys and orphaned foreign keys."""
    audit_integrity(_open_warehouse(spark, args)).orderBy("check_type", "subject").show(
        truncate=False
    )


def _quarantine(spark: SparkSession, args: Args) -> None:
    """Show what the warehouse has turned away, by table and reason."""
    summary = materialize(
        quarantine_summary(_open_warehouse(spark, args)), "quarantine-summary"
    )
    summary.orderBy("table_name", "reason").show(summary.count(), truncate=False)


def _reports(spark: SparkSession, args: Args) -> None:
    """Write the five standing reports from the warehouse."""
    write_reports(_open_warehouse(spark, args), args.output)


def _stream_sales(spark: SparkSession, args: Args) -> None:
    """Load sales files into the warehouse as they arrive."""
    start_sales_load(
        _open_inbox(spark, args), _open_warehouse(spark, args), args.checkpoint
    ).awaitTermination()


def _stream_catalog(spark: SparkSession, args: Args) -> None:
    """Load catalog snapshots into the warehouse as they arrive."""
    start_catalog_load(
        _open_inbox(spark, args), _open_warehouse(spark, args), args.checkpoint
    ).awaitTermination()


def _stream_daily_sales(spark: SparkSession, args: Args) -> None:
    """Keep sales per day and category current as sales files arrive."""
    start_daily_category_sales(
        _open_inbox(spark, args), _read_catalog(spark, args), args.output
    ).awaitTermination()


def _stream_top_products(spark: SparkSession, args: Args) -> None:
    """Keep the top three products per category current as sales files arrive."""
    start_top_products(
        _open_inbox(spark, args), _read_catalog(spark, args), args.output
    ).awaitTermination()


def _stream_price_changes(spark: SparkSession, args: Args) -> None:
    """Record price changes as catalog snapshots arrive."""
    start_price_changes(_open_inbox(spark, args), args.output).awaitTermination()


def _query(spark: SparkSession, args: Args) -> None:
    """Run a named query on a data folder."""
    result = get_named_queries()[args.name](spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=60)


def _add_shared_options(parser: argparse.ArgumentParser, paths: Sequence[str]) -> None:
    if "warehouse" in paths:
        parser.add_argument(
            "--database", help="register the tables for SQL in this database"
        )
    if "inbox" in paths:
        parser.add_argument("--format", choices=["csv", "parquet"], default="csv")
        parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, and look for files this often",
        )
        parser.add_argument("--max-files", type=int, help="files per batch")
        parser.add_argument(
            "--archive",
            metavar="FOLDER",
            help="move finished files out of the inbox, to this folder",
        )


def build_parser() -> argparse.ArgumentParser:
    """A subcommand for each function above, named after it and described by its docstring."""
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Args], None], *paths: str, **options
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, **options
        )
        sub.set_defaults(run=run)
        for path in paths:
            sub.add_argument(path, metavar=path.upper())
        _add_shared_options(sub, paths)
        return sub

    for crawl in (
        command(_crawl, "data_dir", "output"),
        command(_load_crawl, "data_dir", "lake", "warehouse"),
    ):
        crawl.add_argument(
            "--max-pages",
            type=int,
            default=CrawlOptions.max_pages,
            help="pages per search term",
        )
        crawl.add_argument("--category", help="use only this search term")
        crawl.add_argument(
            "--page-details", action=argparse.BooleanOptionalAction, default=True
        )

    command(_export_lake, "catalog", "sales", "output")
    command(_export_catalog, "catalog", "output")
    command(_export_sales, "sales", "output")
    command(_positions, "landing", "output")
    check = command(_validate, "catalog", "sales", "output")
    check.add_argument("--strict", action="store_true", help="fail on any finding")
    for load in (
        command(_load, "catalog", "sales", "warehouse"),
        command(_load_landed, "landing", "warehouse"),
    ):
        load.add_argument(
            "--lake", help="publish the staged input under this folder after the load"
        )
        load.add_argument(
            "--keep-quotes", action="store_true", help="store text unaltered"
        )
    command(_load_daily_grain, "sales", "warehouse")
    command(_load_dates, "landing", "warehouse")
    command(_correct, "sales", "warehouse")
    command(_rebuild, "processed", "warehouse")
    command(_upsert_colors, "catalog", "output")
    for run in (_create, _count, _compact, _empty, _drop, _audit, _quarantine):
        command(run, "warehouse")
    command(_reports, "warehouse", "output")
    for run in (_stream_sales, _stream_catalog):
        command(run, "inbox", "warehouse", "checkpoint")
    for run in (_stream_daily_sales, _stream_top_products):
        command(run, "inbox", "catalog", "output")
    command(_stream_price_changes, "inbox", "output")

    listing = "\n".join(
        f"  {name:28}{function.__doc__}"
        for name, function in get_named_queries().items()
    )
    query = command(
        _query,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", metavar="NAME", choices=get_named_queries())
    query.add_argument("data_dir", metavar="DATA_DIR")
    query.add_argument(
        "--save", metavar="PATH", help="write the result as a new Parquet table"
    )
    query.add_argument("--rows", type=int, default=50, help="rows to show otherwise")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (OSError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
