"""Tests for the CLI commands, invoked as a scheduler would invoke them."""

import pytest

from tests import awkward
from tests.compare import assert_matches_sql, to_local_path
from tiffin import tables
from tiffin.cli import STREAMS, main
from tiffin.queries import pay_sql
from tiffin.queries.catalog import get_all_queries
from tiffin.sources.landing import write_landing


@pytest.fixture
def run(warehouse, awkward_dir):
    def run_command(*args: str) -> int:
        return main([*args, "--warehouse", warehouse.root, "--data-dir", awkward_dir])

    assert (
        run_command("init", "--adopt", "stg_deliveries", "dm_couriers", "dm_deliveries")
        == 0
    )
    return run_command


@pytest.fixture(scope="module")
def landed(inputs, tmp_path_factory) -> list[str]:
    root = tmp_path_factory.mktemp("landed")
    options = []
    feeds = (tables.COURIER_FEED, tables.DELIVERY_PAGES)
    for table in (*feeds, tables.SALE_LINES, tables.ORDERS, tables.DELIVERIES):
        write_landing(inputs.read(table), str(root / table.name))
        options += ["--landed", f"{table.name}={root / table.name}"]
    return options


def test_loaded_tables_can_be_queried_with_sql(run, capsys):
    assert run("restaurants") == run("loyalty") == 0
    assert run("sql", "SELECT name FROM bonussystem_ranks WHERE bonus_percent = 5") == 0
    assert "|Gold|" in capsys.readouterr().out


def test_complete_only_rejects_incomplete_run(run, caplog):
    assert run("courier-run", "--run-ts", str(awkward.RUN_4), "--complete-only") == 1
    assert "was not fetched completely" in caplog.text


def test_check_reports_constraint_violations(run, capsys):
    assert run("check") == 0
    assert "|dm_deliveries|rate_out_of_range|" in capsys.readouterr().out


@pytest.mark.parametrize("name", STREAMS)
def test_stream_processes_landed_files_and_terminates(run, warehouse, landed, name):
    assert run("stream", name, *landed) == 0
    assert list(to_local_path(warehouse.root).glob("_streams/*/commits/0"))


def test_query_lists_queries_and_writes_output(spark, awkward_dir, tmp_path, capsys):
    assert main(["query"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(get_all_queries())
    output = str(tmp_path / "result")
    assert (
        main(["query", "ledger_rollup", "--data-dir", awkward_dir, "--output", output])
        == 0
    )
    assert_matches_sql(spark.read.parquet(output), pay_sql.LEDGER_ROLLUP, awkward_dir)


def test_only_init_creates_a_warehouse(warehouse, caplog):
    assert main(["ledger", "--warehouse", warehouse.root]) == 1
    assert (
        "run init first" in caplog.text and not to_local_path(warehouse.root).exists()
    )


def test_missing_input_location_is_reported(warehouse, caplog):
    assert main(["init", "--warehouse", warehouse.root]) == 0
    assert main(["settle", "--warehouse", warehouse.root]) == 1
    assert "no location is given for fct_product_sales" in caplog.text
    with pytest.raises(SystemExit):
        main(["settle", "--warehouse", warehouse.root, "--table", "unknown=/somewhere"])
