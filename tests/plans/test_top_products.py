"""Tests for top product rankings with nulls, duplicate rows, refunds and ties."""

from collections import Counter
from datetime import date
from decimal import Decimal

from tests.compare import collect_row_counts
from tiffin.plans.settlement import SALES_TABLES, Sales, get_top_products


def test_edge_case_rows_are_ranked_per_year_and_month(frame, many_tasks):
    amounts = [
        *[(1, 10, "1.25")] * 2,
        (2, 10, "0.50"),
        (1, 11, "3.00"),
        (2, 12, "0.00"),
        (2, 13, "-9.01"),
        (3, 10, "2.00"),
        (1, None, "7.00"),
        (2, 11, None),
        *((order, 10, "7.00") for order in (None, 4, 5, 6, 7, 8, 9)),
    ]
    lines = [
        (order, product, 1, 1, total and Decimal(total))
        for order, product, total in amounts
    ]
    order_keys = [(1, 1, 1), (2, 1, 2), (3, 1, 3), (3, 1, 3)]
    order_keys += [(4, None, 1), (5, 2, 1), (6, 1, 4), (7, 1, None)]
    orders = [
        (order, "key", restaurant, ts_id, "u", "CLOSED")
        for order, restaurant, ts_id in order_keys
    ]
    orders.append((8, "key", 1, 1, "u", None))
    days = [date(2024, 1, 1), date(2024, 1, 31), date(2025, 1, 1), None]
    timestamps = [(ts_id, None, day) for ts_id, day in enumerate(days, 1)]
    sales = Sales(
        *map(frame, SALES_TABLES, [lines, orders, [(1, "r1", "Wok")], timestamps])
    )

    assert collect_row_counts(get_top_products(sales)) == Counter(
        [
            (1, 2024, 1, 1, 10, Decimal("3.00"), 2, Decimal("-3.01")),
            (1, 2024, 1, 2, 11, Decimal("3.00"), 1, Decimal("-3.01")),
            (1, 2024, 1, 3, 12, Decimal("0.00"), 1, Decimal("-3.01")),
            (1, 2025, 1, 1, 10, Decimal("4.00"), 1, Decimal("4.00")),
        ]
    )
    assert get_top_products(sales._replace(lines=frame(SALES_TABLES[0]))).isEmpty()
