"""End-to-end tests of the warehouse lifecycle through the CLI."""

from pathlib import Path

import pytest

from pricetide import cli
from pricetide.models.publishing import FACT, RATES, publish_star
from pricetide.models.staging import stage_prices
from pricetide.sources import inputs
from tests.support import (
    assert_matches_sql,
    make_feed_df,
    make_feed_row,
    make_rates_df,
    collect_sorted_rows,
)


@pytest.fixture
def run(warehouse):
    return lambda *args: cli.main([*map(str, args), "--warehouse", warehouse.root])


def test_commands_read_outputs_of_earlier_commands(
    spark, run, warehouse, awkward_data, tmp_path, capsys
):
    feed_path, payloads_path, updates_path = (
        Path(awkward_data, f"{table}.parquet")
        for table in ("raw_prices", "fx_payloads", "price_updates")
    )
    inputs.price_updates(spark, awkward_data).write.parquet(str(tmp_path / "inbox"))
    commands = [
        (
            "resume",
            "--feed",
            feed_path,
            "--payloads",
            payloads_path,
            "--run-id",
            "first",
        ),
        ("merge", "--updates", updates_path),
        ("backfill", "--updates", updates_path),
        ("reprice", "--payloads", payloads_path),
        ("dashboard", "--category", "FOOTWEAR", "--category", "APPAREL"),
        ("update", "--updates", updates_path),
        ("publish", "--schema", "from_the_command_line"),
        ("check",),
        ("stream", "current", "--inbox", tmp_path / "inbox"),
        ("sql", "SELECT count(*) FROM current_prices"),
        ("profile",),
        ("inventory",),
        ("analyse", "price_spikes"),
        ("sql", "SELECT count(*) FROM stage_prices"),
        ("baselines",),
        ("stream", "alerts", "--inbox", tmp_path / "inbox"),
        ("compact", "live.price_drop_alerts"),
        (
            "sql",
            "SELECT * FROM live_price_drop_alerts",
            "--output",
            tmp_path / "alerts",
        ),
    ]
    assert [run(*command) for command in commands] == [0] * len(commands)
    assert "market_ranking" in capsys.readouterr().out
    assert not spark.newSession().table("from_the_command_line.stage_prices").isEmpty()
    alerts = spark.read.parquet(str(tmp_path / "alerts"))
    assert_matches_sql(alerts, "stream_price_drop_alerts", awkward_data)


def test_dashboard_accepts_null_category_and_empty_selection(spark, run, warehouse):
    feed = make_feed_df(spark, make_feed_row(), make_feed_row(sku="B", category=None))
    publish_star(warehouse, stage_prices(feed, make_rates_df(spark)))
    assert run("dashboard", "--category", "null", "--gender") == 0
    selected_options = warehouse.read("dashboard.filter_options").filter("is_selected")
    assert collect_sorted_rows(selected_options) == [("category", None, True)]


def test_missing_inputs_return_error_code_without_traceback(run, tmp_path, caplog):
    assert (
        run("refresh-files", "--pattern", tmp_path / "*.cvs", "--rates", "any")
        == cli.EXIT_ERROR
    )
    assert run("dashboard") == cli.EXIT_ERROR
    assert "is not published" in caplog.text


@pytest.mark.usefixtures("spark")
def test_query_command_prints_results(small_data, capsys):
    assert cli.main(["query", "category_counts", "--data", small_data]) == 0
    assert "FOOTWEAR" in capsys.readouterr().out
