"""File-based tables with atomic commits.

Overwriting a directory in place exposes partial writes and destroys the input needed for a retry.
Instead, each write goes to a new directory, which is committed to the manifest when the job ends::

    <root>/_manifests/0000000007.json
    <root>/dm_deliveries/write=3f2a9c0d41be7a10/month=2024-02-01/part-....parquet

All reads and writes go through Spark. Data files are never modified or deleted, so a DataFrame
always reads the snapshot it was created from.
"""

from collections.abc import Collection, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from functools import reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tiffin.session import configure_session
from tiffin.storage.files import Folder, generate_unique_token
from tiffin.storage.manifest import Manifest
from tiffin.storage.scratch import materialized
from tiffin.tables import Table

# Partition for pre-existing external files. Its rows may have any partition values.
ADOPTED = "adopted"
# Spark's directory name for a null partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class Warehouse:
    """A collection of tables under one root directory.

    Jobs may run concurrently, each with its own ``Warehouse`` instance, if they write to different
    tables. The quarantine and load state tables have separate partitions for each job.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self._folder = Folder(spark, root)
        self.root = self._folder.location
        self.manifest = Manifest(self._folder)
        self._held: ExitStack | None = None

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's writes atomically on exit. Nested transactions join the outer one."""
        if self._held is not None:
            yield
            return
        try:
            with ExitStack() as self._held, self.manifest.editing():
                yield
        finally:
            self._held = None

    def hold(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize ``df`` for reuse. The result is valid until the transaction ends."""
        if self._held is None:
            raise RuntimeError("rows can only be held inside a transaction")
        return self._held.enter_context(materialized(df, label))

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created, adopted or written."""
        return table.name in self.manifest.entries()

    def as_created(self, table: Table) -> Table:
        """Return the table with its original schema and partition spec, or as is if not created."""
        definition = self.manifest.entries().get(table.name)
        if definition is None:
            return table
        return replace(
            table,
            columns=tuple(definition["columns"]),
            partition_by=definition["partition_by"],
        )

    def create(self, table: Table) -> bool:
        """Create an empty table if it does not exist. Return whether it was created."""
        with self.transaction():
            if self.exists(table):
                return False
            definition = {
                "columns": list(table.columns),
                "partition_by": dict(table.partition_by),
            }
            self.manifest.update({table.name: definition})
            return True

    def adopt(self, table: Table, location: str) -> bool:
        """Create a missing table from existing files, which are read in place and not modified."""
        source_dir = Folder(self.spark, location)
        if not source_dir.exists():
            raise FileNotFoundError(location)
        with self.transaction():
            created = self.create(table)
            if created:
                self.manifest.update({f"{table.name}/{ADOPTED}": [source_dir.location]})
            return created

    def folders(self, table: Table) -> dict[str, list[str]]:
        """Return the current data paths by partition, relative to the root unless adopted."""
        prefix = f"{table.name}/"
        return {
            name.removeprefix(prefix): paths
            for name, paths in self.manifest.entries().items()
            if name.startswith(prefix)
        }

    def partitions(self, table: Table, **filters: Collection[Any]) -> list[str]:
        """List the table's partitions, optionally pruned by partition column values."""
        allowed_values = {
            name: {
                _NULL_PARTITION_VALUE if value is None else str(value)
                for value in values
            }
            for name, values in filters.items()
        }

        def matches_filters(partition: str) -> bool:
            segments = (segment.partition("=") for segment in partition.split("/"))
            return all(
                unquote(value) in allowed_values[name]
                for name, _, value in segments
                if name in allowed_values
            )

        return sorted(filter(matches_filters, self.folders(table)))

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. A missing table reads as empty."""
        return self.read_with_levels(table, partitions).selectExpr(*table.names)

    def read_with_levels(
        self, table: Table, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Like ``read``, but include the partition columns as strings (null for adopted rows)."""
        partition_paths = self.folders(table)
        if partitions is not None:
            partition_paths = {
                partition: partition_paths.get(partition, [])
                for partition in partitions
            }
        partition_types = {
            name: "string" for name in ["write", *self.as_created(table).partition_by]
        }
        column_types = {**table.types, **partition_types}

        def load(locations: list[str], **options: str) -> DataFrame:
            schema = ", ".join(
                f"`{name}` {dtype}" for name, dtype in column_types.items()
            )
            reader = self.spark.read.format(table.format).schema(schema)
            return reader.options(**table.options, **options).load(locations)

        dfs = []
        if external_paths := partition_paths.pop(ADOPTED, None):
            null_partition_exprs = (
                f"string(NULL) AS `{name}`" for name in partition_types
            )
            dfs.append(
                load(external_paths).selectExpr(*table.names, *null_partition_exprs)
            )
        if managed_paths := [
            f"{self.root}/{path}"
            for paths in partition_paths.values()
            for path in paths
        ]:
            dfs.append(load(managed_paths, basePath=f"{self.root}/{table.name}"))
        if not dfs:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS `{name}`"
                for name, dtype in column_types.items()
            )
            return self.spark.range(1).selectExpr(*null_exprs).filter("false")
        return reduce(DataFrame.unionByName, dfs)

    def write(self, table: Table, df: DataFrame, replacing: Iterable[str] = ()) -> None:
        """Append ``df`` to the table, dropping existing data in the ``replacing`` partitions."""
        with self.transaction():
            self._switch(table, replacing, self._write_files(table, df))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        with self.transaction():
            self.write(table, df, replacing=self.partitions(table))

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        with self.transaction():
            written_paths = self._write_files(table, df)
            self._switch(table, written_paths, written_paths)

    def _write_files(self, table: Table, df: DataFrame) -> dict[str, str]:
        """Write ``df`` to a new directory and return the leaf path of each partition."""
        partition_spec = self.as_created(table).partition_by
        partition_exprs = (
            f"{expr} AS `{name}`" for name, expr in partition_spec.items()
        )
        df = df.selectExpr(*table.casts(table.names), *partition_exprs)
        if partition_spec:
            # Rebalance to write few files for small partitions and split large ones across tasks.
            df = df.hint("rebalance", *partition_spec)
        base_path = f"{table.name}/write={generate_unique_token()}"
        writer = df.write.format(table.format).options(**table.options)
        writer.partitionBy(*partition_spec).save(f"{self.root}/{base_path}")
        leaf_paths = self._folder.matching(base_path + "/*=*" * len(partition_spec))
        return {path.removeprefix(base_path).lstrip("/"): path for path in leaf_paths}

    def _switch(
        self,
        table: Table,
        stale_partitions: Iterable[str],
        written_paths: dict[str, str],
    ) -> None:
        self.create(table)
        current_paths = self.folders(table)
        changes: dict[str, list[str] | None] = dict.fromkeys(stale_partitions)
        for partition, path in written_paths.items():
            retained_paths = (
                [] if partition in changes else current_paths.get(partition, [])
            )
            changes[partition] = [*retained_paths, path]
        self.manifest.update(
            {f"{table.name}/{name}": paths for name, paths in changes.items()}
        )
