"""Schema job: create any missing warehouse tables."""

import logging
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tiffin import tables
from tiffin.storage.warehouse import Warehouse
from tiffin.tables import Table

log = logging.getLogger(__name__)

# Tables present in every warehouse. All others are created on first write.
BASE_TABLES = (
    tables.STAGED_COURIERS,
    tables.STAGED_DELIVERIES,
    tables.STAGED_RESTAURANTS,
    tables.STAGED_RANKS,
    tables.STAGED_ACCOUNTS,
    tables.WORKFLOW_SETTINGS,
    tables.COURIERS,
    tables.DELIVERIES,
    tables.LEDGER,
)


def create_missing_tables(
    warehouse: Warehouse, definitions: Iterable[Table] = BASE_TABLES
) -> list[str]:
    """Create missing tables in name order and return the names of those created."""
    sorted_tables = sorted(definitions, key=lambda table: table.name)
    created = [table.name for table in sorted_tables if warehouse.create(table)]
    if created:
        log.info("created %s", ", ".join(created))
    return created


def import_table(warehouse: Warehouse, table: Table, location: str) -> bool:
    """Initialize a missing table from existing Parquet files, which must contain its columns."""
    source_columns = warehouse.spark.read.parquet(location).columns
    if missing := [name for name in table.public_names if name not in source_columns]:
        raise ValueError(
            f"{location} lacks these columns of {table.name}: {', '.join(missing)}"
        )
    return warehouse.adopt(table, location)


def describe_tables(
    warehouse: Warehouse, definitions: Iterable[Table] = BASE_TABLES
) -> DataFrame:
    """Return each table's stored column names (excluding internal columns) and row count."""

    def describe(table: Table) -> DataFrame:
        return warehouse.read(table).agg(
            lit(table.name).alias("table_name"),
            lit(",".join(warehouse.as_created(table).public_names)).alias(
                "column_names"
            ),
            count("*").alias("row_count"),
        )

    return reduce(DataFrame.union, map(describe, definitions))


def register_views(warehouse: Warehouse) -> None:
    """Register each existing table as a temp view of the same name, from a consistent snapshot."""
    with warehouse.transaction():
        for table in filter(warehouse.exists, tables.get_tables_by_name().values()):
            warehouse.read(table).select(*table.public_names).createOrReplaceTempView(
                table.name
            )
