"""Tests for query plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.compare import get_physical_plan
from tiffin.operators import joins
from tiffin.operators.joins import (
    bloom_semi_join,
    skew_join,
    join_small_lookup,
    bloom_prefilter,
)
from tiffin.operators.latest import get_latest_by_key
from tiffin.plans import courier_work, ledger, restaurants, settlement
from tiffin.session import settings
from tiffin.sources.documents import parse_valid_page_documents
from tiffin.sources.runs import get_distinct_runs, with_covering_runs
from tiffin.tables import COURIERS, DELIVERIES, DELIVERY_PAGES, RESTAURANT_FEED

pytestmark = pytest.mark.usefixtures("many_tasks")


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.fixture(scope="module")
def sales(inputs):
    return settlement.Sales(*map(inputs.read, settlement.SALES_TABLES))


def test_courier_months_prune_columns_and_shuffle_only_partial_sums(inputs):
    plan = get_physical_plan(ledger.aggregate_courier_months(inputs.read(DELIVERIES)))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == set(ledger.LEDGER_INPUT_COLUMNS)
    assert count_shuffles(plan) == 1 and "partial_sum" in plan


def test_daily_report_pushes_down_filter_without_forcing_broadcast(sales):
    plan = get_physical_plan(settlement.daily_report(sales))
    assert "EqualTo(order_status,CLOSED)" in plan
    assert "Broadcast" not in plan and "distinct" not in plan


def test_downstream_filters_do_not_reparse_page_json(inputs):
    plan = get_physical_plan(
        parse_valid_page_documents(inputs.read(DELIVERY_PAGES)).filter("rate > 3")
    )
    assert plan.count("parseJson") == 1 and "Python" not in plan


def test_rankings_apply_window_group_limit_before_shuffle(inputs, sales):
    leaderboard_df = courier_work.build_leaderboard(
        inputs.read(DELIVERIES), inputs.read(COURIERS)
    )
    for ranking_df in (leaderboard_df, settlement.get_top_products(sales)):
        assert re.search(r"row_number\(\), \d+, Partial", get_physical_plan(ranking_df))


def test_top_products_shuffle_narrow_partial_sums_without_forcing_broadcast(sales):
    plan = get_physical_plan(settlement.get_top_products(sales))
    exchanges = re.findall(
        r"\(\d+\) Exchange\nInput \[(\d+)\].*\nArguments: (.*)", plan
    )
    assert [
        int(num_columns)
        for num_columns, partitioning in exchanges
        if "month" in partitioning
    ] == [5, 6]
    assert "partial_count" in plan and "Broadcast" not in plan


def test_latest_by_key_partially_aggregates_before_shuffle(spark):
    versions_df = spark.range(100).selectExpr("id % 3 AS key", "id")
    assert "partial_max_by" in get_physical_plan(
        get_latest_by_key(versions_df, ["key"], ["id"])
    )


def test_skew_join_splits_skewed_partition(spark):
    key_expr = "IF(id % 3 = 0, 0, id % 5000) AS key"
    df = spark.range(300_000).selectExpr(key_expr, "hash(id) AS value")
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
    }
    with settings(spark, skew_conf):
        joined_df = skew_join(df, df.groupBy("key").count(), ["key"])
        result_df = joined_df.agg(count("count"), F.max("count"), F.max("value"))
        assert result_df.collect()[0][:2] == (300_000, 100_040)
    assert "skew=true" in get_physical_plan(result_df)


def test_run_lookups_do_not_shuffle(inputs):
    changes_df = restaurants.classify_changes(inputs.read(RESTAURANT_FEED), None)
    deliveries_df = with_covering_runs(
        inputs.read(DELIVERIES), get_distinct_runs(inputs.read(DELIVERY_PAGES))
    )
    assert (
        count_shuffles(get_physical_plan(changes_df))
        == count_shuffles(get_physical_plan(deliveries_df))
        == 0
    )


def test_lookup_above_row_threshold_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "FEW_ROWS", 9)
    joined_df = join_small_lookup(
        spark.range(20), spark.range(10).selectExpr("id", "id AS value"), ["id"]
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert tuple(joined_df.agg(count("*"), F.sum("value")).first()) == (20, 45)


def test_bloom_prefilter_drops_most_rows_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 64)
    df = spark.range(50_000)
    keys_df = spark.range(0, 50_000, 100)
    filtered_df = bloom_prefilter(df, keys_df, ["id"])
    assert (
        500 < filtered_df.count() < 8000
        and "hashpartitioning(id" not in get_physical_plan(filtered_df)
    )
    assert sorted(bloom_semi_join(df, keys_df, ["id"]).collect()) == keys_df.collect()
