"""Tests that compare sketch estimates and the audit sample with exact counts."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests import awkward
from tests.compare import assert_matches_sql, run_sql
from tests.samples import fact, write_tables
from tiffin.plans import estimates
from tiffin.queries.estimates import approx_distinct_orders
from tiffin.queries.estimates_sql import EXACT_DISTINCT_ORDERS
from tiffin.queries.pay import payout_audit_sample
from tiffin.queries.pay_sql import PAYOUT_AUDIT_POPULATION
from tiffin.tables import DELIVERIES, SALE_LINES


def test_distinct_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    counts_df = approx_distinct_orders(spark, awkward_dir)
    assert_matches_sql(counts_df, EXACT_DISTINCT_ORDERS, awkward_dir)


def test_distinct_counts_are_within_tolerance_at_high_cardinality(spark, tmp_path):
    days = [
        (number, None, date(2024, 1, 30) + timedelta(days=number))
        for number in range(4)
    ]
    orders = [(n, None, 1, n % 4, f"buyer {n % 9001}", "CLOSED") for n in range(40_000)]
    rows_by_table = {
        "dm_restaurants": awkward.RESTAURANTS,
        "dm_timestamps": days,
        "dm_orders": orders,
        "fct_product_sales": [(n // 2,) for n in range(80_000)],
    }
    data_dir = write_tables(tmp_path, rows_by_table)
    exact = {row[:3]: row[3:] for row in run_sql(EXACT_DISTINCT_ORDERS, data_dir)[1]}
    estimated = {
        row[:3]: row[3:] for row in approx_distinct_orders(spark, data_dir).collect()
    }
    assert estimated == {
        key: pytest.approx(counts, rel=0.03) for key, counts in exact.items()
    }


def test_quantiles_are_input_values_within_rank_tolerance(frame):
    rng = random.Random(7)
    amounts = [
        (1, Decimal(rng.randrange(10**6)) / 100, Decimal(rng.choice([0, 0, 1, 5, n])))
        for n in range(30_000)
    ]
    amounts += [(1, Decimal("999999999999.99"), 0), (2, Decimal(0), 0)]
    values = defaultdict(list)
    for month, order_sum, tip_sum in amounts:
        values[month, "order_sum"].append(order_sum)
        if tip_sum:
            values[month, "tip_sum"].append(tip_sum)
    facts = [
        fact(number, ordered=f"2024-0{month}-01", order_sum=order_sum, tip_sum=tip_sum)
        for number, (month, order_sum, tip_sum) in enumerate(amounts)
    ]

    rows = estimates.estimate_value_quantiles(
        frame(DELIVERIES, facts).repartition(6)
    ).collect()
    assert len(rows) == 4 * len(values)
    for _, month, measure, percentile, count, estimate in rows:
        sorted_values = sorted(values[month, measure])
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = 0.002 * count + 1
        assert count == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(frame):
    product_ids = (
        [7] * 60_000 + [-1] * 400 + [8] * 190 + list(range(100, 139_510)) + [None] * 500
    )
    random.Random(8).shuffle(product_ids)
    lines_df = frame(
        SALE_LINES, [(None, product_id) for product_id in product_ids]
    ).repartition(6)
    rows = estimates.find_frequent_products(lines_df).collect()
    assert {row.total_lines for row in rows} == {200_000}
    estimated = {row.product_id: row.lines_estimate for row in rows}
    assert estimated == pytest.approx({7: 60_000, -1: 400}, abs=100)


def test_audit_sample_selects_one_in_fifty_per_month_and_tier(spark, tmp_path):
    extra_facts = [
        fact(number, courier=number % 4, rate=number % 4 + 2)
        for number in range(100, 900)
    ]
    data_dir = write_tables(
        tmp_path, {"dm_deliveries": awkward.DELIVERIES + extra_facts}
    )
    _, population = run_sql(PAYOUT_AUDIT_POPULATION, data_dir)
    expected_sizes = {row[2:5]: math.ceil(row[6] / 50) for row in population}

    sample = payout_audit_sample(spark, data_dir).collect()
    assert len({row[:7] for row in sample} & set(population)) == len(sample)
    assert Counter(row[2:5] for row in sample) == expected_sizes
    assert all(row.sample_size == expected_sizes[row[2:5]] for row in sample)
