"""Warehouse jobs exposed as named queries over a directory of input tables.

Each runs its job on a new warehouse in the shared scratch directory and reports what was written.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.labels import normalize_currency
from pricetide.models import marts, publishing
from pricetide.models.loading import build_marts, load_observations
from pricetide.models.staging import DetailLevel, PartitionStrategy, stage_prices
from pricetide.operators.frames import all_not_null, create_small_df, union_all
from pricetide.plans import resume
from pricetide.schemas import FEED_COLUMNS
from pricetide.session import run_concurrently
from pricetide.sources import inputs
from pricetide.sources.csv_format import is_single_record
from pricetide.sources.files import escape_glob
from pricetide.sources.scratch import checkpoint, scratch_folder
from pricetide.sources.warehouse import Warehouse


def resume_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure in the fact task, then resume the refresh and summarise the run."""

    def interrupt_fact_task(task: str) -> None:
        if task == "fct_daily_prices":
            raise InterruptedError(task)

    root = Warehouse.scratch(spark).root
    sources = inputs.raw_prices(spark, data_dir), inputs.fx_payloads(spark, data_dir)
    with suppress(InterruptedError):
        resume.resume_refresh(
            Warehouse(spark, root), *sources, "drill", interrupt_fact_task
        )
    reopened_warehouse = Warehouse(spark, root)
    resume.resume_refresh(reopened_warehouse, *sources, "drill")
    return resume.describe_run(reopened_warehouse, "drill")
