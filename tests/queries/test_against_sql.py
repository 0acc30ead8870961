"""Tests that compare every query that has a SQL equivalent with DuckDB on several datasets."""

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from configparser import ConfigParser
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.compare import assert_matches_sql
from tests.samples import write_tables
from tests.tangled import generate_random_rows
from tiffin.queries import estimates
from tiffin.queries.catalog import get_all_queries

QUERIES = get_all_queries()
ESTIMATES = [
    name for name, query in QUERIES.items() if query.__module__ == estimates.__name__
]
WITHOUT_SQL = [*ESTIMATES, "payout_audit_sample"]
WITH_SQL = [name for name in QUERIES if name not in WITHOUT_SQL]
# Queries that process multiple runs in a single pass instead of applying them sequentially.
ONE_PASS = [
    "ledger_restatements",
]
QUERIES_BY_DATASET = {
    "awkward": WITH_SQL,
    "tangled-0": ONE_PASS,
    "tangled-1": ONE_PASS,
    "generated": WITH_SQL,
    "empty": WITH_SQL,
}
CASES = [
    pytest.param(
        dataset, name, marks=[] if dataset == "awkward" else [pytest.mark.slow]
    )
    for dataset, query_names in QUERIES_BY_DATASET.items()
    for name in query_names
]


def get_reference_sql(name: str) -> str:
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper()
    )


def assert_declared_columns(name: str, result_df: DataFrame) -> None:
    config = ConfigParser()
    config.read(Path(__file__).with_name("columns.ini"))
    actual_schema = ", ".join(f"{column} {dtype}" for column, dtype in result_df.dtypes)
    assert actual_schema.split() == config["columns"][name].split()


@pytest.fixture(scope="module")
def folders(awkward_dir, data_root, tmp_path_factory) -> dict[str, str]:
    datasets = {
        "tangled-0": generate_random_rows(0),
        "tangled-1": generate_random_rows(1),
        "empty": {},
    }
    return {
        "awkward": awkward_dir,
        "generated": str(data_root / "sf0.01"),
        **{
            name: write_tables(tmp_path_factory.mktemp(name), rows)
            for name, rows in datasets.items()
        },
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single case leaves most cores idle."""

    def compare_with_sql(dataset: str, name: str) -> int:
        result_df = QUERIES[name](spark.newSession(), folders[dataset])
        assert_declared_columns(name, result_df)
        return assert_matches_sql(result_df, get_reference_sql(name), folders[dataset])

    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(comparisons, tables, name):
    row_count = comparisons[tables, name].result()
    assert row_count > 0 or tables == "empty"


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_estimate_is_empty_or_zero_for_empty_tables(spark, folders, name):
    expected = [("all", None, 0, 0, 0)] if name == "approx_distinct_orders" else []
    result_df = QUERIES[name](spark, folders["empty"])
    assert_declared_columns(name, result_df)
    assert result_df.collect() == expected
