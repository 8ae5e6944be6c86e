"""Tests for publishing, updating and reading warehouse tables, and for the scratch directory."""

from datetime import date
from hashlib import md5
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from pricetide.operators.frames import create_small_df
from pricetide.session import SESSION_DEFAULTS, build_session
from pricetide.sources import scratch
from pricetide.sources.warehouse import TableLayout, TableNotFound, Warehouse
from tests.support import list_data_files, collect_sorted_rows

TABLE = "mart.days"
BY_DAY = TableLayout(partition_by="day")
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def days(spark):
    return lambda *rows: create_small_df(spark, rows, "day date, key string")


def test_publish_leaves_no_stale_partitions(warehouse, days):
    warehouse.publish(TABLE, days((MONDAY, "a")), BY_DAY)
    first_version_path = warehouse.current(TABLE).path
    warehouse.publish(TABLE, days((TUESDAY, "b"), (None, "c")), BY_DAY)
    reopened = Warehouse(warehouse.spark, warehouse.root)
    assert collect_sorted_rows(reopened.read(TABLE)) == [(TUESDAY, "b"), (None, "c")]
    assert reopened.superseded(TABLE) == [first_version_path]


def test_failed_or_uncommitted_write_preserves_current_version(warehouse, days):
    warehouse.publish(TABLE, days((MONDAY, "a")))
    warehouse.draft(TABLE, days((TUESDAY, "draft")))
    failing_df = warehouse.read(TABLE).filter(raise_error("planted failure").isNull())
    with pytest.raises(Exception, match="planted failure"):
        warehouse.publish(TABLE, failing_df)
    assert collect_sorted_rows(warehouse.read(TABLE)) == [(MONDAY, "a")]
    assert collect_sorted_rows(warehouse.publish(TABLE, days((MONDAY, "b")))) == [
        (MONDAY, "b")
    ]


def test_only_published_tables_with_valid_names_are_visible(warehouse, days):
    warehouse.draft("mart.unfinished", days())
    warehouse.publish(TABLE, days(), BY_DAY)
    assert warehouse.tables("mart") == ["days"]
    assert warehouse.read(TABLE).dtypes == [("day", "date"), ("key", "string")]
    with pytest.raises(TableNotFound):
        warehouse.read("mart.unfinished")
    with pytest.raises(ValueError):
        warehouse.read("../elsewhere")


def test_discard_only_deletes_drafts_from_same_instance(warehouse, days):
    draft = warehouse.draft(TABLE, days((MONDAY, "a")))
    Warehouse(warehouse.spark, warehouse.root).discard(draft)
    assert Path(draft.path).exists()
    warehouse.discard(draft)
    assert not Path(draft.path).exists()


def test_replace_partitions_preserves_files_in_other_partitions(warehouse, days):
    warehouse.publish(TABLE, days((MONDAY, "a"), (TUESDAY, "b"), (None, "c")), BY_DAY)
    changes_df = days((TUESDAY, "x"), (None, "y"))
    assert collect_sorted_rows(warehouse.read_touched(TABLE, changes_df), "key") == [
        ("b",),
        ("c",),
    ]

    files_before = list_data_files(warehouse, TABLE)
    warehouse.replace_partitions(TABLE, changes_df)
    assert collect_sorted_rows(warehouse.read(TABLE), "key") == [("a",), ("x",), ("y",)]
    assert [
        file.parent.name for file in files_before & list_data_files(warehouse, TABLE)
    ] == [f"day={MONDAY}"]


def test_versions_with_referenced_partitions_are_not_superseded(warehouse, days):
    first_version_df = warehouse.publish(
        TABLE, days((MONDAY, "a"), (TUESDAY, "b")), BY_DAY
    )
    warehouse.replace_partitions(TABLE, days((TUESDAY, "c")))
    second_version_path = warehouse.current(TABLE).path
    warehouse.replace_partitions(TABLE, days((TUESDAY, "d")))
    warehouse.extend_partitions(TABLE, days((MONDAY, "e")))
    warehouse.append(TABLE, days((None, "f")))
    expected = [(MONDAY, "a"), (MONDAY, "e"), (TUESDAY, "d"), (None, "f")]
    assert collect_sorted_rows(warehouse.read(TABLE)) == expected
    assert collect_sorted_rows(first_version_df, "key") == [("a",), ("b",)]
    assert warehouse.superseded(TABLE) == [second_version_path]


def test_append_new_deduplicates_keys_and_is_idempotent(warehouse, days):
    warehouse.publish(TABLE, days((MONDAY, "a")), BY_DAY)
    for _ in range(2):
        warehouse.append_new(
            TABLE, days((MONDAY, "a"), (MONDAY, "b"), (MONDAY, "b")), "key"
        )
    assert collect_sorted_rows(warehouse.read(TABLE), "key") == [("a",), ("b",)]


def test_compact_preserves_rows_and_batch_id(warehouse, days):
    warehouse.publish(TABLE, days((MONDAY, "a")), BY_DAY, batch_id=4)
    warehouse.append(TABLE, days((MONDAY, "b")))
    warehouse.compact(TABLE)
    assert collect_sorted_rows(warehouse.read(TABLE)) == [(MONDAY, "a"), (MONDAY, "b")]
    assert (
        len(list_data_files(warehouse, TABLE)),
        warehouse.current(TABLE).batch_id,
    ) == (1, 4)


def test_hot_partition_is_clustered_into_files_with_disjoint_key_ranges(
    warehouse, days, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    keys = [md5(bytes(i)).hexdigest() for i in range(400)]
    df = days(*[(MONDAY, key) for key in keys])
    warehouse.publish(
        TABLE, df, TableLayout("day", cluster_by=["key"], range_bytes=1_000)
    )
    keys_per_file = [
        pq.read_table(file)["key"].to_pylist()
        for file in list_data_files(warehouse, TABLE)
    ]
    assert len(keys_per_file) > 1
    assert sum(sorted(keys_per_file), []) == sorted(keys)


def test_scratch_folder_uses_configured_checkpoint_dir(spark):
    with scratch.scratch_folder(spark, "trial") as scratch_dir:
        assert Path(scratch_dir).parent == Path(
            spark.conf.get(scratch.CHECKPOINT_SETTING)
        )
        assert Path(scratch_dir).is_dir()
    assert not Path(scratch_dir).exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_launch_config_overrides_session_defaults(spark):
    timezone_key = "spark.sql.session.timeZone"
    launch_timezone = spark.conf.get(timezone_key)
    assert (
        build_session().conf.get(timezone_key)
        == launch_timezone
        != SESSION_DEFAULTS[timezone_key]
    )
