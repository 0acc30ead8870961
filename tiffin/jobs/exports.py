"""File exports for downstream teams and systems, partitioned by month.

Each export is a warehouse table, so a new export atomically replaces the previous one. Every
export function returns the table's current folders after the write.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json

from tiffin.plans import courier_pay, settlement
from tiffin.sources.documents import DELIVERY_FIELDS
from tiffin.storage.warehouse import Warehouse
from tiffin.tables import (
    COURIER_STATEMENTS,
    COURIERS,
    DELIVERIES,
    DELIVERY_EXPORT,
    RESTAURANT_STATEMENTS,
    Table,
)


def export_deliveries(warehouse: Warehouse) -> list[str]:
    """Export all delivery facts as JSON lines using the feed's document schema."""
    select_exprs = (
        f"{name} AS {field.json_name}" for name, field in DELIVERY_FIELDS.items()
    )
    with warehouse.transaction():
        external_ids_df = warehouse.read(COURIERS).selectExpr(
            "id AS courier_id", "courier_ext_id"
        )
        facts_df = warehouse.read(DELIVERIES).join(external_ids_df, "courier_id")
        warehouse.replace(DELIVERY_EXPORT, facts_df.selectExpr(*select_exprs))
    return _list_current_folders(warehouse, DELIVERY_EXPORT)


def read_exported_deliveries(warehouse: Warehouse) -> DataFrame:
    """Read the exported deliveries, returning the parsed fields and the raw ``payload``."""
    raw_df = warehouse.read(
        replace(DELIVERY_EXPORT, columns=("payload string",), format="text")
    )
    document = from_json("payload", DELIVERY_EXPORT.schema, DELIVERY_EXPORT.options)
    select_exprs = (
        f"document.{field.json_name} AS {name}"
        for name, field in DELIVERY_FIELDS.items()
    )
    return raw_df.withColumn("document", document).selectExpr(*select_exprs, "payload")


def export_courier_statements(warehouse: Warehouse) -> list[str]:
    """Export all couriers' monthly pay statements as CSV files with headers."""
    with warehouse.transaction():
        statements_df = courier_pay.build_pay_statements(
            warehouse.read(DELIVERIES), warehouse.read(COURIERS)
        )
        warehouse.replace(COURIER_STATEMENTS, statements_df)
    return _list_current_folders(warehouse, COURIER_STATEMENTS)


def read_courier_statements(warehouse: Warehouse) -> DataFrame:
    """Read the exported pay statements.

    Courier names are never null, so restore the empty strings that the CSV reader parses as null.
    """
    return warehouse.read(COURIER_STATEMENTS).fillna({"courier_name": ""})


def export_restaurant_statements(
    warehouse: Warehouse, report_df: DataFrame
) -> list[str]:
    """Export statements for the months in ``report_df``, which must cover each month in full."""
    warehouse.replace_partitions(
        RESTAURANT_STATEMENTS, settlement.build_monthly_statements(report_df)
    )
    return _list_current_folders(warehouse, RESTAURANT_STATEMENTS)


def _list_current_folders(warehouse: Warehouse, table: Table) -> list[str]:
    partition_folders = warehouse.folders(table)
    return [
        f"{warehouse.root}/{folder}"
        for folders in partition_folders.values()
        for folder in folders
    ]
