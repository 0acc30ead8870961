"""Warehouse maintenance: partition compaction and detection of unused folders."""

from tiffin.storage.files import Folder
from tiffin.storage.warehouse import Warehouse
from tiffin.tables import Table


def compact(warehouse: Warehouse, table: Table, max_folders: int = 16) -> list[str]:
    """Compact partitions that span more than ``max_folders`` folders and return their names."""
    with warehouse.transaction():
        folders = warehouse.folders(table)
        fragmented = sorted(
            name for name in folders if len(folders[name]) > max_folders
        )
        if fragmented:
            warehouse.write(
                table, warehouse.read(table, fragmented), replacing=fragmented
            )
    return fragmented


def find_unused_folders(
    warehouse: Warehouse, table: Table, keep_versions: int
) -> list[str]:
    """Return the table's folders not referenced by any of the last ``keep_versions`` manifests.

    They contain superseded rows or output from interrupted jobs. The library never deletes them;
    use the storage system's tools for that. Call this only while no job is running, because its
    uncommitted folders would also be listed.
    """
    if keep_versions < 1:
        raise ValueError("the current version must be kept")
    latest_version = warehouse.manifest.version
    referenced_folders = {
        folder
        for version in range(
            max(latest_version - keep_versions, 0) + 1, latest_version + 1
        )
        for name, folders in warehouse.manifest.entries_at(version).items()
        if name.startswith(f"{table.name}/")
        for folder in folders
    }
    partition_glob = "/*=*" * len(warehouse.as_created(table).partition_by)
    all_folders = Folder(warehouse.spark, warehouse.root).matching(
        f"{table.name}/write=*{partition_glob}"
    )
    return [
        f"{warehouse.root}/{folder}"
        for folder in all_folders
        if folder not in referenced_folders
    ]
