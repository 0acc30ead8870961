"""Builders for small test inputs. All names, addresses and malformed payloads are synthetic."""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin import tables
from tiffin.tables import Table

INPUT_TABLES = (
    tables.COURIER_FEED,
    tables.DELIVERY_PAGES,
    tables.RESTAURANT_FEED,
    tables.BONUS_RANK_FEED,
    tables.BONUS_USER_FEED,
    tables.STAGED_DELIVERIES,
    tables.COURIERS,
    tables.DELIVERIES,
    tables.SALE_LINES,
    tables.ORDERS,
    tables.RESTAURANTS,
    tables.TIMESTAMPS,
)

# Sentinel value that omits a field from its document.
ABSENT = object()

at = datetime.fromisoformat


def to_ddl(schema: Table | str) -> str:
    """Return a table's DDL schema, or pass a DDL string through unchanged."""
    return schema.schema if isinstance(schema, Table) else schema


def make_arrow_table(schema: Table | str, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls. Decimals may be strings or numbers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(to_ddl(schema)))

    def coerce(field: pa.Field, value: Any) -> Any:
        is_decimal = pa.types.is_decimal(field.type) and value is not None
        return Decimal(str(value)) if is_decimal else value

    records = [
        {field.name: coerce(field, value) for field, value in zip(arrow_schema, row)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def write_tables(
    data_dir: Path, rows_by_table: Mapping[str, Sequence[Sequence]]
) -> str:
    """Write all input tables as Parquet. Tables missing from ``rows_by_table`` are empty."""
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(table, rows_by_table.get(table.name, ())).select(
            table.public_names
        )
        pq.write_table(arrow_table, data_dir / f"{table.name}.parquet")
    return str(data_dir)


def document(
    number: int | str, delivered_at: str = "2024-03-01 12:30:00", **overrides: Any
) -> dict:
    """Build a valid delivery ``d<number>`` for order ``o<number>``, then apply ``overrides``."""
    defaults = {
        "order_id": f"o{number}",
        "order_ts": str(at(delivered_at) - timedelta(minutes=30)),
        "delivery_id": f"d{number}",
        "courier_id": "ann",
        "address": "Northgate, Mill Lane 1, apt 2",
        "delivery_ts": delivered_at,
        "rate": 5,
        "sum": 1000,
        "tip_sum": 10,
    }
    return {
        name: value
        for name, value in (defaults | overrides).items()
        if value is not ABSENT
    }


def page(
    page_id: int,
    run_ts: datetime,
    body: list | str | None,
    fetch: int = 0,
    offset: int = 0,
) -> tuple:
    """Build a delivery page row. The fetch ID defaults to ``page_id``."""
    body_text = json.dumps(body, ensure_ascii=False) if isinstance(body, list) else body
    return page_id, fetch or page_id, run_ts, offset, body_text


def make_courier_feed_row(
    feed_id: int, run_ts: datetime, courier: Any, name: Any, **fields: Any
) -> tuple:
    """Build a courier feed row."""
    return (
        feed_id,
        run_ts,
        json.dumps({"_id": courier, "name": name, **fields}, ensure_ascii=False),
    )


def staged(stage_id: int, delivery: dict) -> tuple:
    """Build a row for the delivery staging table."""
    return stage_id, delivery["delivery_id"], json.dumps(delivery, ensure_ascii=False)


def fact(
    number: int,
    courier: int = 1,
    ordered: str = "2024-03-01 12:00:00",
    rate: int = 5,
    order_sum: Any = 1000,
    tip_sum: Any = 10,
    minutes: float = 30,
    address: str = "Northgate, Mill Lane 1, apt 2",
) -> tuple:
    """Build a delivery fact row whose defaults match ``document(number)``."""
    order_ts = at(ordered)
    delivery_ts = order_ts + timedelta(minutes=minutes)
    keys = (number, f"o{number}", order_ts, f"d{number}", courier)
    return *keys, address, delivery_ts, rate, order_sum, tip_sum
