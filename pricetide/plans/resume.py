"""Resumable warehouse refresh that skips finished tasks after an interruption."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import cache
from operator import methodcaller

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pricetide.models import marts, publishing
from pricetide.models.staging import PRICE_CAP, PartitionStrategy, stage_prices
from pricetide.operators.frames import union_all
from pricetide.plans import refresh
from pricetide.sources.catalog import publish_view
from pricetide.sources.files import escape_glob
from pricetide.sources.scans import read_partition_per_file
from pricetide.sources.scratch import write_and_reload_by_partition
from pricetide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Output table of each task, in execution order.
TASK_OUTPUTS = {
    "rates": publishing.RATES,
    "ingest": refresh.FEED_TABLE,
    "dim_product": publishing.DIM_PRODUCT,
    "dim_geography": publishing.DIM_GEOGRAPHY,
    "fct_daily_prices": publishing.FACT,
    "quality_report": refresh.QUALITY_REPORT,
}


def resume_refresh(
    warehouse: Warehouse,
    feed: DataFrame,
    payloads: DataFrame,
    run_id: str,
    after_write: Callable[[str], None] | None = None,
    price_cap: int | None = PRICE_CAP,
) -> None:
    """Start or resume run ``run_id``, executing only its unfinished tasks.

    A task is finished once its completion marker is written, which happens after its output is
    published and ``after_write`` has returned. Otherwise the next attempt overwrites that output.
    Tasks read the tables published upstream, and staged data from an interrupted attempt is
    reused. Rerunning a completed run is a no-op.
    """
    finished = get_finished_tasks(warehouse, run_id)
    pending = [task for task in TASK_OUTPUTS if task not in finished]
    if not pending:
        return
    attempt = _begin_attempt(warehouse, run_id)
    staging_dir = f"{_run_folder(warehouse, run_id)}/staged/{attempt}"

    @cache
    def get_staged() -> DataFrame:
        return _get_or_create_staged(warehouse, run_id, staging_dir, price_cap)

    def ingest() -> None:
        publishing.quarantine_feed(
            warehouse, warehouse.publish(refresh.FEED_TABLE, feed)
        )

    def publish_mart(name: str, model: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return publishing.publish_mart(warehouse, name, model(get_staged()))

    actions = {
        "rates": lambda: publishing.publish_rates(warehouse, payloads),
        "ingest": ingest,
        "dim_product": lambda: publish_mart(publishing.DIM_PRODUCT, marts.dim_product),
        "dim_geography": lambda: publish_mart(
            publishing.DIM_GEOGRAPHY, marts.dim_geography
        ),
        "fct_daily_prices": lambda: publish_mart(
            publishing.FACT, marts.fct_daily_prices
        ),
        "quality_report": lambda: refresh.publish_quality_report(
            warehouse, get_staged()
        ),
    }
    for task in pending:
        log.info("run %s, attempt %d: %s", run_id, attempt, task)
        actions[task]()
        if after_write:
            after_write(task)
        marker_path = f"{_run_folder(warehouse, run_id)}/finished/{task}.json"
        warehouse.files.write_marker(marker_path, {"task": task, "attempt": attempt})
    warehouse.files.remove_if_claimed(staging_dir)


def get_finished_tasks(warehouse: Warehouse, run_id: str) -> dict[str, int]:
    """Map each finished task in the run to the attempt that completed it."""
    records = map(
        warehouse.files.read_marker, _list_run_records(warehouse, run_id, "finished")
    )
    return {record["task"]: record["attempt"] for record in records}


def describe_run(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Return one row per finished task with its attempt number, output size and USD total."""
    finished = get_finished_tasks(warehouse, run_id)
    if not finished:
        raise LookupError(f"run {run_id!r} has finished no task")
    return union_all(
        refresh.measure_relation(warehouse.read(TASK_OUTPUTS[task])).select(
            lit(task).alias("task_name"), lit(attempt).alias("finished_in_attempt"), "*"
        )
        for task, attempt in finished.items()
    )


def _get_or_create_staged(
    warehouse: Warehouse, run_id: str, staging_dir: str, price_cap: int | None
) -> DataFrame:
    """Reuse a previous attempt's staged data, or stage the feed into ``staging_dir``.

    Data is reused only if it was fully written from the same table versions and price cap.
    """
    files = warehouse.files
    tables = (refresh.FEED_TABLE, publishing.RATES)
    versions = [warehouse.current(table) for table in tables]
    feed, rates = map(warehouse.read_version, versions)
    publish_view(
        stage_prices(feed, rates, price_cap=price_cap), publishing.STAGING_VIEW
    )

    lineage = {
        "tables": [version.path for version in versions],
        "price_cap": str(price_cap),
    }
    for attempt_dir in files.list_folder(f"{_run_folder(warehouse, run_id)}/staged"):
        marker_path = f"{attempt_dir.path}/origin.json"
        data_path = escape_glob(f"{attempt_dir.path}/rows")
        if files.exists(marker_path) and files.read_marker(marker_path) == lineage:
            return read_partition_per_file(
                warehouse.spark, methodcaller("parquet", data_path)
            )

    files.claim(staging_dir)
    staged = stage_prices(
        feed, rates, price_cap=price_cap, grouping=PartitionStrategy.PRODUCT_RANGE
    )
    materialized = write_and_reload_by_partition(staged, f"{staging_dir}/rows")
    files.write_marker(f"{staging_dir}/origin.json", lineage)
    return materialized


def _begin_attempt(warehouse: Warehouse, run_id: str) -> int:
    attempt = len(_list_run_records(warehouse, run_id, "attempts")) + 1
    marker_path = f"{_run_folder(warehouse, run_id)}/attempts/{attempt}.json"
    warehouse.files.write_marker(marker_path, {"attempt": attempt})
    return attempt


def _list_run_records(warehouse: Warehouse, run_id: str, record_type: str) -> list[str]:
    entries = warehouse.files.list_folder(
        f"{_run_folder(warehouse, run_id)}/{record_type}"
    )
    return [entry.path for entry in entries if entry.name.endswith(".json")]


def _run_folder(warehouse: Warehouse, run_id: str) -> str:
    return f"{warehouse.root}/_runs/{run_id}"
