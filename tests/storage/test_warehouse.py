from dataclasses import replace

import pytest

from tests.compare import get_file_mtimes, to_local_path
from tiffin.jobs.maintenance import compact, find_unused_folders
from tiffin.storage.warehouse import ADOPTED, Warehouse
from tiffin.tables import Table

ITEMS = Table(
    "items", ("item int", "kind string"), key=("item",), partition_by={"group": "kind"}
)
NOTES = Table("notes", ("note string",))


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.root)


def items(warehouse: Warehouse, **partition_filters) -> list[int]:
    df = warehouse.read(ITEMS, warehouse.partitions(ITEMS, **partition_filters))
    return sorted(row.item for row in df.collect())


def test_missing_table_reads_as_empty_with_declared_schema(warehouse):
    df = warehouse.read(ITEMS)
    assert df.dtypes == [("item", "int"), ("kind", "string")]
    assert df.isEmpty() and not warehouse.exists(ITEMS)


def test_transaction_commits_writes_atomically(warehouse, frame):
    reader = reopen_warehouse(warehouse)
    with warehouse.transaction():
        warehouse.write(ITEMS, frame(ITEMS, [(1, "a")]))
        warehouse.write(NOTES, frame(NOTES, [("one",)]))
        assert items(warehouse) == [1]
        assert items(reader) == [] and not reader.exists(NOTES)
    assert items(reader) == [1] and reader.read(NOTES).count() == 1
    assert reader.manifest.version == 1


def test_failed_write_rolls_back_transaction(warehouse, frame):
    warehouse.write(ITEMS, frame(ITEMS, [(1, "a")]))
    failing_df = warehouse.spark.range(9).selectExpr(
        "IF(id = 8, raise_error('lost'), '') AS note"
    )
    with pytest.raises(Exception, match="lost"), warehouse.transaction():
        warehouse.replace(ITEMS, frame(ITEMS, [(2, "a")]))
        warehouse.write(NOTES, failing_df)
    for reader in (warehouse, reopen_warehouse(warehouse)):
        assert items(reader) == [1] and not reader.exists(NOTES)


def test_dataframe_keeps_its_snapshot_after_table_is_replaced(warehouse, frame):
    warehouse.write(ITEMS, frame(ITEMS, [(1, "a")]))
    snapshot_df = warehouse.read(ITEMS)
    warehouse.replace(ITEMS, snapshot_df.selectExpr("item + 1 AS item", "kind"))
    assert snapshot_df.collect() == [(1, "a")]
    assert items(warehouse) == [2]


def test_partition_lookup_handles_special_characters_leading_zeros_and_nulls(
    warehouse, frame
):
    kinds = ["a/b=c", "50% + x", "007", None]
    warehouse.write(ITEMS, frame(ITEMS, list(enumerate(kinds))))
    assert [items(warehouse, group=[kind]) for kind in kinds] == [[0], [1], [2], [3]]
    assert all(
        row.kind == row.group for row in warehouse.read_with_levels(ITEMS).collect()
    )


def test_replace_partitions_preserves_other_partitions(warehouse, frame):
    warehouse.write(ITEMS, frame(ITEMS, [(1, "a"), (2, "b")]))
    folders_before = warehouse.folders(ITEMS)["group=b"]
    warehouse.replace_partitions(ITEMS, frame(ITEMS, [(3, "a"), (4, "c")]))
    assert items(warehouse) == [2, 3, 4]
    assert warehouse.folders(ITEMS)["group=b"] == folders_before


def test_table_keeps_original_partition_spec(warehouse, frame):
    warehouse.create(replace(ITEMS, partition_by={"tens": "item DIV 10"}))
    reopen_warehouse(warehouse).write(ITEMS, frame(ITEMS, [(1, "a"), (12, "a")]))
    assert warehouse.partitions(ITEMS) == ["tens=0", "tens=1"]


def test_adopted_files_are_read_in_place_and_never_modified(warehouse, frame, tmp_path):
    source_dir = tmp_path / "source"
    frame(ITEMS, [(1, "a")]).write.parquet(str(source_dir))
    original_mtimes = get_file_mtimes(source_dir)
    assert warehouse.adopt(ITEMS, str(source_dir))
    assert warehouse.partitions(ITEMS, group=["b"]) == [ADOPTED]
    warehouse.replace(ITEMS, frame(ITEMS, [(2, "b")]))
    assert not warehouse.adopt(ITEMS, str(source_dir))
    assert items(warehouse) == [2] and get_file_mtimes(source_dir) == original_mtimes
    with pytest.raises(FileNotFoundError):
        warehouse.adopt(NOTES, str(tmp_path / "nowhere"))


def test_concurrent_writes_to_different_partitions_both_commit(warehouse, frame):
    with warehouse.transaction():
        warehouse.write(ITEMS, frame(ITEMS, [(1, "a")]))
        reopen_warehouse(warehouse).write(ITEMS, frame(ITEMS, [(2, "b")]))
    assert items(reopen_warehouse(warehouse)) == [1, 2]


def test_materialized_rows_are_cleaned_up_when_outer_transaction_ends(warehouse, frame):
    with warehouse.transaction():
        with warehouse.transaction():
            materialized_df = warehouse.hold(frame(NOTES, [("one",)]), "notes")
        assert materialized_df.collect() == [("one",)]
        scratch_dir = to_local_path(materialized_df.inputFiles()[0]).parent
        assert scratch_dir.exists()
    assert not scratch_dir.exists()
    with pytest.raises(RuntimeError):
        warehouse.hold(materialized_df, "notes")


def test_compaction_preserves_rows_and_leaves_old_folders_eligible_for_cleanup(
    warehouse, frame
):
    warehouse.write(ITEMS, frame(ITEMS, [(0, "b")]))
    for item in (1, 2, 3):
        warehouse.write(ITEMS, frame(ITEMS, [(item, "a")]))
    old_folders = [
        f"{warehouse.root}/{folder}" for folder in warehouse.folders(ITEMS)["group=a"]
    ]

    assert compact(warehouse, ITEMS, max_folders=2) == ["group=a"]
    assert items(warehouse) == [0, 1, 2, 3]
    assert find_unused_folders(warehouse, ITEMS, keep_versions=2) == []
    assert find_unused_folders(warehouse, ITEMS, keep_versions=1) == sorted(old_folders)
    assert all(to_local_path(folder).exists() for folder in old_folders)
