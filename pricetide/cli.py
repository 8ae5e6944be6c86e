"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricetide.dashboard.page import DASHBOARD_SCHEMA, serve_dashboard
from pricetide.models import publishing, staging
from pricetide.operators.checks import DuplicateKeyError
from pricetide.plans import export, incremental, ingest, refresh, resume, rolling
from pricetide.plans.analyses import ANALYSES, StoredModels, publish_analysis
from pricetide.profiling import studies
from pricetide.profiling.tables import schema_drift, table_inventory
from pricetide.registry import discover_queries
from pricetide.session import build_session
from pricetide.sources import inputs
from pricetide.sources.catalog import publish_view, query_warehouse
from pricetide.sources.jdbc import Database
from pricetide.sources.warehouse import TableNotFound, Warehouse
from pricetide.streaming import inbox, jobs

log = logging.getLogger("pricetide")

EXIT_ERROR = 1
EXIT_CHECKS_FAILED = 3
SHOW_MAX_ROWS = 60
SHOW_MAX_CHARS = 40
STREAM_JOBS = ("land", "trend", "current", "alerts", "health")

OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--landing": {"required": True, "help": "folder of landed CSV files"},
    "--pattern": {"required": True, "help": "glob pattern of landed CSV files"},
    "--payloads": {"required": True, "help": "Parquet table of stored rate responses"},
    "--rates": {"required": True, "help": "CSV file headed currency_code,to_usd_rate"},
    "--feed": {"required": True, "help": "Parquet table of raw feed rows"},
    "--feed-table": {
        "default": refresh.FEED_TABLE,
        "help": "the raw feed (default: %(default)s)",
    },
    "--like": {
        "default": "*",
        "help": "shell pattern of raw table names (default: all)",
    },
    "--updates": {"required": True, "help": "Parquet table of update messages"},
    "--run-id": {
        "required": True,
        "help": "name of the run; repeat it to continue that run",
    },
    "--price-cap": {
        "type": lambda text: None if text == "none" else int(text),
        "default": staging.PRICE_CAP,
        "help": "drop list prices from this amount up, or 'none' (default: %(default)s)",
    },
    "--strict": {
        "action": "store_true",
        "help": f"exit with {EXIT_CHECKS_FAILED} if a check fails",
    },
    "--category": {
        "action": "extend",
        "nargs": "*",
        "type": lambda text: None if text == "null" else text,
        "help": "select these categories, or none; 'null' is the unknown one (default: all)",
    },
    "--gender": {"action": "extend", "nargs": "*", "help": "likewise for genders"},
    "--schema": {"required": True, "help": "schema of Spark's catalog to publish in"},
    "--restart": {
        "action": "store_true",
        "help": "start again from the feed, after a refresh",
    },
    "--url": {"required": True, "help": "JDBC address of the database"},
    "--login": {
        "type": Path,
        "help": "JSON file of connection properties, such as the user",
    },
    "--inbox": {
        "required": True,
        "help": "folder into which message files are dropped",
    },
    "--every": {
        "type": int,
        "help": "keep running, with a batch every so many seconds",
    },
    "--data": {"required": True, "help": "folder of input tables"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "job": {"choices": STREAM_JOBS},
    "analyses": {
        "choices": ANALYSES,
        "nargs": "+",
        "metavar": "name",
        "help": "%(choices)s",
    },
    "table": {"help": "the table, as schema.table"},
    "statement": {
        "help": "Spark SQL; the table mart.dim_product is called mart_dim_product"
    },
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "one of the queries below",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    target = Warehouse(spark, options.warehouse) if "warehouse" in options else spark
    try:
        return options.run(target, options) or 0
    except (
        FileNotFoundError,
        DuplicateKeyError,
        TableNotFound,
        refresh.FeedNotLoaded,
    ) as error:
        log.error("%s: %s", type(error).__name__, error)
        return EXIT_ERROR


def _ingest(warehouse: Warehouse, options: Namespace) -> None:
    """Load each landed CSV file into its own raw table."""
    _show(ingest.ingest_csv_folder(warehouse, options.landing))


def _refresh(warehouse: Warehouse, options: Namespace) -> int:
    """Refresh exchange rates, ingest the landing directory, and rebuild and test the marts."""
    payloads = warehouse.spark.read.parquet(options.payloads)
    _show(
        refresh.refresh_warehouse(
            warehouse, options.landing, payloads, options.price_cap
        )
    )
    refresh.require_feed(warehouse)
    return _report_checks(warehouse, options.strict)


def _refresh_files(warehouse: Warehouse, options: Namespace) -> int:
    """Rebuild and test the marts from all files that match a glob pattern."""
    if not warehouse.files.glob(options.pattern):
        raise FileNotFoundError(options.pattern)
    publishing.write_fx_seed(
        warehouse, inputs.read_fx_seed(warehouse.spark, options.rates)
    )
    rates = publishing.load_fx_seed(warehouse)
    refresh.refresh_from_market_files(
        warehouse, options.pattern, rates, options.price_cap
    )
    return _report_checks(warehouse, options.strict)


def _resume(warehouse: Warehouse, options: Namespace) -> int:
    """Start or resume a refresh, skipping completed tasks."""
    feed, payloads = map(warehouse.spark.read.parquet, (options.feed, options.payloads))
    resume.resume_refresh(
        warehouse, feed, payloads, options.run_id, price_cap=options.price_cap
    )
    _show(resume.describe_run(warehouse, options.run_id))
    return _report_checks(warehouse, options.strict)


def _check(warehouse: Warehouse, options: Namespace) -> int:
    """Run data quality checks on the existing warehouse and write the report."""
    sources = map(warehouse.read, (options.feed_table, publishing.RATES))
    with refresh.staged_feed(*sources, options.price_cap) as staged:
        refresh.publish_quality_report(warehouse, staged)
    return _report_checks(warehouse, options.strict)


def _merge(warehouse: Warehouse, options: Namespace) -> None:
    """Merge update messages into the stored observations and the product dimension."""
    if not warehouse.exists(incremental.OBSERVATIONS):
        feed = warehouse.read(options.feed_table)
        incremental.store_observations(warehouse, feed, options.price_cap)
    updates = warehouse.spark.read.parquet(options.updates)
    incremental.merge_price_updates(warehouse, updates, options.price_cap)
    products = incremental.upsert_dim_product(warehouse, updates, options.price_cap)
    _show(products.groupBy("outcome").count())


def _update(warehouse: Warehouse, options: Namespace) -> int:
    """Incrementally update the marts from messages and test them. Results match a full rebuild."""
    rates = warehouse.read(publishing.RATES)
    price_cap = options.price_cap
    if options.restart or not warehouse.exists(rolling.DAILY_SUMMARY):
        rolling.start(warehouse, warehouse.read(options.feed_table), rates, price_cap)
    rolling.apply_updates(
        warehouse, warehouse.spark.read.parquet(options.updates), rates, price_cap
    )
    rolling.check(warehouse, rates, price_cap)
    return _report_checks(warehouse, options.strict)


def _publish(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild staging and the marts and register them in the catalog for other Spark sessions."""
    models = _stored_models(warehouse, options)
    staged = models.staged(
        staging.DetailLevel.FULL, staging.PartitionStrategy.PRODUCT_RANGE
    )
    refresh.publish_named(warehouse, staged, options.schema)


def _backfill(warehouse: Warehouse, options: Namespace) -> None:
    """Backfill the fact table with late-arriving and new market snapshots."""
    updates = warehouse.spark.read.parquet(options.updates)
    rates = warehouse.read(publishing.RATES)
    _show(
        incremental.backfill_missing_snapshots(
            warehouse, updates, rates, options.price_cap
        )
    )


def _reprice(warehouse: Warehouse, options: Namespace) -> None:
    """Refresh exchange rates and recompute the USD amounts in the fact table."""
    rates = publishing.publish_rates(
        warehouse, warehouse.spark.read.parquet(options.payloads)
    )
    incremental.reprice_fact(warehouse, rates)


def _dashboard(warehouse: Warehouse, options: Namespace) -> None:
    """Write and show the dashboard metrics and chart tables."""
    tables = serve_dashboard(warehouse, options.category, options.gender)
    _show_all(warehouse.publish_all(DASHBOARD_SCHEMA, tables))


def _profile(warehouse: Warehouse, options: Namespace) -> None:
    """Write and show the data profile and acceptance audit of the raw feed."""
    feed = warehouse.read(options.feed_table)
    tables = studies.explore_feed(feed) | studies.audit_acceptance(feed)
    _show_all(warehouse.publish_all(studies.PROFILE_SCHEMA, tables))


def _analyse(warehouse: Warehouse, options: Namespace) -> None:
    """Run audits, analytics or models on the warehouse, then write and show the results."""
    models = _stored_models(warehouse, options)
    _show_all({name: publish_analysis(models, name) for name in options.analyses})


def _inventory(warehouse: Warehouse, options: Namespace) -> None:
    """List the raw tables and report schema drift (columns missing from some tables)."""
    _show(table_inventory(warehouse, ingest.RAW, options.like))
    _show(schema_drift(warehouse, ingest.RAW, options.like))


def _export(warehouse: Warehouse, options: Namespace) -> None:
    """Export the marts to a relational database over JDBC, replacing existing tables."""
    connection_properties = (
        json.loads(options.login.read_text()) if options.login else {}
    )
    export.export_marts(warehouse, Database(options.url, connection_properties))


def _baselines(warehouse: Warehouse, options: Namespace) -> None:
    """Write the raw feed's latest prices as baselines for the alerts stream."""
    jobs.publish_baselines(warehouse, _stored_models(warehouse, options).observations())


def _stream(warehouse: Warehouse, options: Namespace) -> None:
    """Run a streaming job on the messages that arrived since its last run."""
    updates = inbox.read_updates(warehouse.spark, options.inbox)
    price_cap = options.price_cap
    match options.job:
        case "land":
            writer = jobs.land_updates(updates, warehouse)
        case "trend":
            writer = jobs.price_trend(
                updates, warehouse, warehouse.read(publishing.RATES), price_cap
            )
        case "current":
            writer = jobs.current_prices(updates, warehouse, price_cap)
        case "alerts":
            writer = jobs.price_drop_alerts(updates, warehouse, price_cap)
        case _:
            writer = jobs.feed_health(updates, warehouse)
    if options.every:
        writer.trigger(
            processingTime=f"{options.every} seconds"
        ).start().awaitTermination()
    else:
        inbox.run_available_now(writer)


def _compact(warehouse: Warehouse, options: Namespace) -> None:
    """Compact a table into fewer files and list its superseded directories."""
    warehouse.compact(options.table)
    print(*warehouse.superseded(options.table), sep="\n")


def _sql(warehouse: Warehouse, options: Namespace) -> None:
    """Run SQL over the warehouse's tables and the views stage_prices and current_prices."""
    if warehouse.exists(options.feed_table) and warehouse.exists(publishing.RATES):
        staged = _stored_models(warehouse, options).staged(staging.DetailLevel.FULL)
        publish_view(staged, publishing.STAGING_VIEW)
    if warehouse.exists(jobs.CURRENT_PRICES):
        publish_view(jobs.current_price_table(warehouse).read(), "current_prices")
    _write_or_show(query_warehouse(warehouse, options.statement), options.output)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query over a directory of input tables."""
    _write_or_show(
        discover_queries()[options.name](spark, options.data), options.output
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pricetide", description="Retail price monitoring."
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit's choice"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names:
            subparser.add_argument(option, **OPTIONS[option])
        return subparser

    rebuild_options = ("--warehouse", "--price-cap", "--strict")
    stored_feed_options = ("--warehouse", "--feed-table", "--price-cap")
    add_command("ingest", _ingest, "--warehouse", "--landing")
    add_command("refresh", _refresh, *rebuild_options, "--landing", "--payloads")
    add_command(
        "refresh-files", _refresh_files, *rebuild_options, "--pattern", "--rates"
    )
    add_command("resume", _resume, *rebuild_options, "--feed", "--payloads", "--run-id")
    add_command("check", _check, *stored_feed_options, "--strict")
    add_command("merge", _merge, *stored_feed_options, "--updates")
    add_command(
        "update", _update, *stored_feed_options, "--updates", "--restart", "--strict"
    )
    add_command("publish", _publish, *stored_feed_options, "--schema")
    add_command("backfill", _backfill, "--warehouse", "--updates", "--price-cap")
    add_command("reprice", _reprice, "--warehouse", "--payloads")
    add_command("dashboard", _dashboard, "--warehouse", "--category", "--gender")
    add_command("profile", _profile, "--warehouse", "--feed-table")
    add_command("analyse", _analyse, "analyses", *stored_feed_options)
    add_command("inventory", _inventory, "--warehouse", "--like")
    add_command("export", _export, "--warehouse", "--url", "--login")
    add_command("baselines", _baselines, *stored_feed_options)
    add_command(
        "stream", _stream, "job", "--warehouse", "--inbox", "--every", "--price-cap"
    )
    add_command("compact", _compact, "table", "--warehouse")
    add_command("sql", _sql, "statement", *stored_feed_options, "--output")
    query_parser = add_command("query", _query, "name", "--data", "--output")
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:30} {query.__doc__.splitlines()[0]}"
        for name, query in discover_queries().items()
    )
    return parser


def _stored_models(warehouse: Warehouse, options: Namespace) -> StoredModels:
    return StoredModels(warehouse, options.feed_table, options.price_cap)


def _report_checks(warehouse: Warehouse, strict: bool) -> int:
    failed_checks = warehouse.read(refresh.QUALITY_REPORT).filter(
        col("status") == "fail"
    )
    if failed_checks.isEmpty():
        return 0
    _show_all({"failed checks": failed_checks})
    return EXIT_CHECKS_FAILED if strict else 0


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(SHOW_MAX_ROWS, truncate=SHOW_MAX_CHARS)


def _show(df: DataFrame) -> None:
    _write_or_show(df.orderBy(df.columns), output=None)


def _show_all(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        print(name)
        _show(df)
