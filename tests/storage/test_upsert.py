import random

import pytest

from tiffin.storage.upsert import (
    UpsertCounts,
    find_target_partitions,
    find_partitions_with_keys,
    upsert,
)
from tiffin.tables import DELETE, Table

PRICES = Table(
    "prices",
    ("id bigint", "name string", "shelf int", "price int"),
    key=("name",),
    partition_by={"place": "shelf"},
)
INCOMING_SCHEMA = "name string, shelf int, price int"


@pytest.fixture
def stocked(warehouse, frame):
    upsert(
        warehouse,
        PRICES,
        frame(INCOMING_SCHEMA, [("a", 1, 10), ("b", 1, 20), ("c", 2, 30)]),
    )
    return warehouse


def read_prices(warehouse) -> dict[str, tuple]:
    rows = warehouse.read(PRICES).collect()
    assert len({row.name for row in rows}) == len({row.id for row in rows}) == len(rows)
    return {row.name: (row.shelf, row.price) for row in rows}


def ids(warehouse) -> dict[str, int]:
    return dict(warehouse.read(PRICES).select("name", "id").collect())


def test_upsert_overwrites_matched_rows_even_with_nulls_and_preserves_ids(
    stocked, frame
):
    ids_before = ids(stocked)
    counts = upsert(
        stocked,
        PRICES,
        frame(INCOMING_SCHEMA, [("a", 1, None), ("c", 2, 30), ("d", 3, 1)]),
    )
    assert counts == UpsertCounts(inserted=1, updated=1, unchanged=1)
    assert read_prices(stocked) == {
        "a": (1, None),
        "b": (1, 20),
        "c": (2, 30),
        "d": (3, 1),
    }
    ids_after = ids(stocked)
    assert ids_after.pop("d") > max(ids_before.values()) and ids_after == ids_before


def test_upsert_rewrites_only_partitions_with_updated_rows(stocked, frame):
    folders_before = stocked.folders(PRICES)
    upsert(
        stocked,
        PRICES,
        frame(INCOMING_SCHEMA, [("a", 1, 11), ("c", 2, 30), ("e", 2, 5)]),
    )
    folders_after = stocked.folders(PRICES)
    assert not set(folders_before["place=1"]) & set(folders_after["place=1"])
    assert set(folders_before["place=2"]) < set(folders_after["place=2"])


def test_noop_upsert_does_not_commit(stocked, frame):
    version = stocked.manifest.version
    assert upsert(
        stocked, PRICES, frame(INCOMING_SCHEMA, [("a", 1, 10)])
    ) == UpsertCounts(unchanged=1)
    assert upsert(stocked, PRICES, frame(INCOMING_SCHEMA)) == UpsertCounts()
    assert stocked.manifest.version == version


def test_upsert_updates_only_rows_matching_condition(stocked, frame):
    incoming_df = frame(INCOMING_SCHEMA, [("a", 1, 5), ("b", 1, 25)])
    upsert(stocked, PRICES, incoming_df, replaces="new.price > stored.price")
    assert read_prices(stocked) == {"a": (1, 10), "b": (1, 25), "c": (2, 30)}


def test_finds_current_and_target_partitions_of_moved_row(stocked, frame):
    incoming_df = frame(INCOMING_SCHEMA, [("a", 2, 10), ("z", 7, 0)])
    assert find_partitions_with_keys(stocked, PRICES, incoming_df) == ["place=1"]
    assert find_target_partitions(stocked, PRICES, incoming_df) == ["place=2"]


def test_random_upserts_on_adopted_files_match_reference_dict(
    warehouse, frame, tmp_path
):
    expected = {name: (1, 0) for name in "abcdef"}
    existing_rows = [
        (3 * number, name, 1, 0) for number, name in enumerate(expected, start=1)
    ]
    frame(PRICES, existing_rows).write.parquet(str(tmp_path / "old"))
    warehouse.adopt(PRICES, str(tmp_path / "old"))
    rng = random.Random(4)
    for names in ["xyz", *(rng.sample("abcdefghxyz", 6) for _ in range(4))]:
        batch = [
            (
                name,
                rng.choice([1, 2, 3, None]),
                rng.choice([0, None]),
                rng.random() < 0.3,
            )
            for name in names
        ]
        incoming_df = frame(f"{INCOMING_SCHEMA}, {DELETE} boolean", batch)
        upsert(
            warehouse,
            PRICES,
            incoming_df,
            partitions=find_partitions_with_keys(warehouse, PRICES, incoming_df),
        )
        for name, shelf, price, is_delete in batch:
            expected[name] = (shelf, price)
            if is_delete:
                del expected[name]
        assert read_prices(warehouse) == expected
