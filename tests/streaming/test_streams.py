"""Streaming tests for restarts between batches, mid-batch failures and out-of-order input."""

import re

import pytest

from tests import awkward
from tests.awkward import RUN_1, RUN_2, RUN_4
from tests.compare import assert_matches_sql, get_physical_plan, collect_row_counts
from tests.samples import at, document, fact, make_courier_feed_row, page
from tiffin import tables
from tiffin.plans.settlement import SALES_TABLES, Sales
from tiffin.queries import streams_sql
from tiffin.session import settings
from tiffin.sources.landing import write_landing, read_landing_stream
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming import facts, matching, orphans


class LandingZone:
    """An initially empty landing folder for one table, with a stream that reads from it."""

    def __init__(self, spark, frame, folder, table):
        folder.mkdir()
        self.stream = read_landing_stream(spark, str(folder), table)
        self.add = lambda *rows: write_landing(frame(table, rows), str(folder))


@pytest.fixture
def landing(spark, frame, tmp_path):
    return lambda table: LandingZone(spark, frame, tmp_path / table.name, table)


def test_orders_and_deliveries_match_in_any_arrival_order(warehouse, frame, landing):
    orders = landing(tables.ORDERS)
    deliveries = landing(tables.DELIVERIES)
    order_ts = "2024-02-29 23:00:00"
    timestamps_df = frame(tables.TIMESTAMPS, [(1, at(order_ts))])

    def run_matching():
        streams = orders.stream, deliveries.stream
        matching.start_order_matching(
            warehouse, *streams, timestamps_df
        ).awaitTermination()
        return sorted(
            warehouse.read(tables.ORDER_MATCHES).select("dm_order_id").collect()
        )

    orders.add((1, "o1", 1, 1, "u", "CLOSED"), (3, "o3", 1, 1, "u", "CLOSED"))
    deliveries.add(fact(2, ordered=order_ts, minutes=0))
    assert run_matching() == []
    orders.add((2, "o2", 1, 1, "u", "CLOSED"), (4, "o2", None, 1, "u", "CLOSED"))
    deliveries.add(
        fact(1, ordered=order_ts, minutes=180),
        fact(3, ordered=order_ts, minutes=180.01),
    )
    assert run_matching() == run_matching() == [(1,), (2,), (4,)]


def test_matching_scans_batch_and_pending_rows_once(
    warehouse, frame, landing, many_tasks, monkeypatch
):
    orders = landing(tables.ORDERS)
    deliveries = landing(tables.DELIVERIES)
    order_ts = "2024-03-01 12:00:00"
    timestamps_df = frame(tables.TIMESTAMPS, [(1, at(order_ts))])
    plans = {}
    original_hold = Warehouse.hold
    original_write = Warehouse.write

    def hold_and_capture_plan(self, df, purpose):
        plans[purpose] = get_physical_plan(df)
        return original_hold(self, df, purpose)

    def write_and_capture_plan(self, table, df):
        plans[table.name] = get_physical_plan(df)
        original_write(self, table, df)

    monkeypatch.setattr(Warehouse, "hold", hold_and_capture_plan)
    monkeypatch.setattr(Warehouse, "write", write_and_capture_plan)
    five_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "5",
    }
    for order_id in (1, 2):
        orders.add((order_id, f"o{order_id}", 1, 1, "u", "CLOSED"))
        deliveries.add(fact(3 - order_id, ordered=order_ts))
        streams = orders.stream, deliveries.stream
        with settings(warehouse.spark, five_partition_conf):
            matching.start_order_matching(
                warehouse, *streams, timestamps_df
            ).awaitTermination()

    last_batch_plans = "".join(plans.values())
    assert (
        len(
            re.findall(
                r"\(\d+\) Scan ExistingRDD.*\nOutput.*order_key", last_batch_plans
            )
        )
        == 1
    )
    assert (
        len(re.findall(r"\(\d+\) Scan parquet.*\nOutput.* day#", last_batch_plans)) == 1
    )
    join_plan = plans[tables.ORDER_MATCHES.name]
    assert re.findall(r"hashpartitioning\(.*, (\d+)\), ENSURE", join_plan) == [
        "10",
        "10",
    ]
    assert collect_row_counts(warehouse.read(tables.ORDER_MATCHES), "dm_order_id") == {
        (1,): 1,
        (2,): 1,
    }


def test_matching_reads_only_day_partitions_present_in_batch(
    warehouse, frame, landing, monkeypatch
):
    orders = landing(tables.ORDERS)
    deliveries = landing(tables.DELIVERIES)
    timestamps_df = frame(
        tables.TIMESTAMPS, [(day, at(f"2024-03-0{day}")) for day in (1, 2)]
    )
    requested_partitions = []
    original_read = Warehouse.read

    def read_and_capture_partitions(self, table, partitions=None):
        requested_partitions.append(partitions)
        return original_read(self, table, partitions)

    monkeypatch.setattr(Warehouse, "read", read_and_capture_partitions)
    for status, days in [
        ("CLOSED", [1, 2]),
        ("OPEN", [1]),
        ("CLOSED", [3]),
        ("CLOSED", [2]),
    ]:
        orders.add(*((day, "key", 1, day, "u", status) for day in days))
        streams = orders.stream, deliveries.stream
        matching.start_order_matching(
            warehouse, *streams, timestamps_df
        ).awaitTermination()
    assert requested_partitions == [[], [], [], ["day=2024-03-02"]]


@pytest.mark.parametrize("first", ["orders", "deliveries", "both"])
def test_edge_case_and_duplicate_rows_match_like_a_batch_join(
    warehouse, frame, landing, first
):
    orders = landing(tables.ORDERS)
    deliveries = landing(tables.DELIVERIES)
    order_ts = "2024-02-29 23:00:00"
    timestamps_df = frame(tables.TIMESTAMPS, [(1, at(order_ts)), (2, None)])
    edge_case_orders = [
        (1, "o1", None, 1, "u", "CLOSED"),
        (2, "o2", 7, 1, "u", "CLOSED"),
        (None, "o1", 7, 1, "u", "CLOSED"),
        (3, None, 7, 1, "u", "CLOSED"),
        (4, "o1", 7, None, "u", "CLOSED"),
        (5, "o1", 7, 2, "u", "CLOSED"),
        (6, "o1", 7, 1, "u", "closed"),
        (7, "o1", 7, 1, "u", None),
    ]

    def make_delivery(number, **overrides):
        row = dict(
            zip(tables.DELIVERIES.names, fact(number, ordered=order_ts, minutes=90))
        )
        return tuple({**row, "courier_id": 9, **overrides}.values())

    edge_case_deliveries = [
        make_delivery(1),
        make_delivery(2, courier_id=None),
        *(
            make_delivery(1, **{name: None})
            for name in ("order_id", "delivery_id", "delivery_ts")
        ),
    ]
    # Every row is sent twice in total.
    copies = {
        "orders": [(2, 0), (0, 2)],
        "deliveries": [(0, 2), (2, 0)],
        "both": [(1, 1)] * 2,
    }
    for order_copies, delivery_copies in copies[first]:
        orders.add(*edge_case_orders * order_copies)
        deliveries.add(*edge_case_deliveries * delivery_copies)
        streams = orders.stream, deliveries.stream
        matching.start_order_matching(
            warehouse, *streams, timestamps_df
        ).awaitTermination()

    expected_timestamps = at(order_ts), at("2024-03-01 00:30:00")
    assert collect_row_counts(warehouse.read(tables.ORDER_MATCHES)) == {
        (1, "d1", None, 9, *expected_timestamps): 4,
        (2, "d2", 7, None, *expected_timestamps): 4,
    }


def test_unchanged_courier_list_does_not_reprocess_deliveries(
    warehouse, landing, monkeypatch
):
    pages = landing(tables.DELIVERY_PAGES)
    courier_feed = landing(tables.COURIER_FEED)
    processed_counts = []
    original_hold = Warehouse.hold

    def hold_and_count(self, df, purpose):
        materialized_df = original_hold(self, df, purpose)
        if purpose == "decided":
            processed_counts.append(materialized_df.count())
        return materialized_df

    def run_and_collect_orphans():
        sources = pages.stream, courier_feed.stream, warehouse.read(tables.COURIERS)
        orphans.start_orphan_release(warehouse, *sources).awaitTermination()
        return sorted(
            orphans.read_orphans(warehouse).select("delivery_id", "order_sum").collect()
        )

    monkeypatch.setattr(Warehouse, "hold", hold_and_count)
    courier_feed.add(make_courier_feed_row(1, RUN_2, "ann", "Ann"))
    pages.add(page(1, RUN_1, [document(1)]), page(3, RUN_2, [document(2, sum=7)]))
    assert run_and_collect_orphans() == [("d1", 1000)]
    courier_feed.add(make_courier_feed_row(2, RUN_4, "ann", "Ann"))
    assert run_and_collect_orphans() == [("d1", 1000)]
    # A late-arriving page shows that d2 also arrived before its courier, making it an orphan.
    pages.add(page(2, RUN_1, [document(2, sum=6)]))
    assert run_and_collect_orphans() == [("d1", 1000), ("d2", 7)]
    assert processed_counts == [2, 0, 1]


def test_settlement_stream_rewrites_only_affected_day_partition(
    warehouse, frame, landing
):
    sale_lines = landing(tables.SALE_LINES)
    timestamp_rows = [
        (day, at(f"2024-03-0{day}"), at(f"2024-03-0{day}").date()) for day in (1, 2)
    ]
    sales = Sales(
        sale_lines.stream,
        frame(tables.ORDERS, [(day, "key", 1, day, "u", "CLOSED") for day in (1, 2)]),
        frame(tables.RESTAURANTS, [(1, "r1", "Wok")]),
        frame(tables.TIMESTAMPS, timestamp_rows),
    )

    def settle_and_get_folders(*order_ids):
        sale_lines.add(*((order_id, 1, 1, 10, 10, 0, 0) for order_id in order_ids))
        facts.start_settlement_stream(warehouse, sales).awaitTermination()
        return warehouse.folders(tables.SETTLEMENT_REPORT)

    before = settle_and_get_folders(1, 2)
    after = settle_and_get_folders(2)
    assert [day for day in before if before[day] != after[day]] == ["day=2024-03-02"]


def test_settlement_stream_does_not_broadcast_order_level_tables(
    warehouse, inputs, awkward_dir, landing, monkeypatch
):
    plans = []
    original_hold = Warehouse.hold
    original_write = Warehouse.write

    def hold_and_capture_plan(self, df, purpose):
        plans.append(get_physical_plan(df))
        return original_hold(self, df, purpose)

    def write_and_capture_plan(self, table, df, **options):
        plans.append(get_physical_plan(df))
        original_write(self, table, df, **options)

    monkeypatch.setattr(Warehouse, "hold", hold_and_capture_plan)
    monkeypatch.setattr(Warehouse, "write", write_and_capture_plan)
    sale_lines = landing(tables.SALE_LINES)
    sales = Sales(*map(inputs.read, SALES_TABLES))._replace(lines=sale_lines.stream)
    for batch_index in range(2):
        sale_lines.add(*awkward.SALE_LINES[batch_index::2])
        facts.start_settlement_stream(warehouse, sales).awaitTermination()
    join_keys = re.findall(
        r"BroadcastHashJoin.*\n.*\nRight keys \[1\]: \[(\w+)", "".join(plans)
    )
    assert set(join_keys) == {"_word", "restaurant_id"}
    report_df = warehouse.read(tables.SETTLEMENT_REPORT)
    assert_matches_sql(report_df, streams_sql.STREAM_SETTLEMENT_REPORT, awkward_dir)
