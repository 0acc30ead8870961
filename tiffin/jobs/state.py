"""Workflow state, stored as one JSON settings object per workflow.

A job commits its state and its data in the same transaction, so the two are always consistent.
"""

import hashlib
import json
from collections.abc import Iterable
from datetime import datetime
from typing import Any

from pyspark.sql.functions import col

from tiffin.storage.upsert import upsert
from tiffin.storage.warehouse import Warehouse
from tiffin.tables import WORKFLOW_SETTINGS, Table

LAST_RUN_KEY = "last_run_ts"


def read_settings(warehouse: Warehouse, workflow: str) -> dict[str, Any]:
    """Return a workflow's saved settings, or an empty dict before its first run."""
    partitions = warehouse.partitions(WORKFLOW_SETTINGS, workflow=[workflow])
    if not partitions:
        return {}
    settings_df = warehouse.read(WORKFLOW_SETTINGS, partitions)
    row = settings_df.filter(col("workflow_key") == workflow).first()
    return json.loads(row.workflow_settings) if row else {}


def save_settings(
    warehouse: Warehouse, workflow: str, settings: dict[str, Any]
) -> None:
    """Replace the settings of this workflow only. Datetimes are serialized as ISO 8601 strings."""
    values = [workflow, json.dumps(settings, default=datetime.isoformat)]
    row = warehouse.spark.sql("VALUES (?, ?)", values).toDF(
        *WORKFLOW_SETTINGS.business_names
    )
    upsert(warehouse, WORKFLOW_SETTINGS, row)


def get_timestamp_setting(settings: dict[str, Any], name: str) -> datetime | None:
    """Parse the named setting as a datetime, or return None if it is unset."""
    return datetime.fromisoformat(settings[name]) if settings.get(name) else None


def get_last_finished_run(warehouse: Warehouse, workflow: str) -> datetime | None:
    """Return the timestamp of the workflow's latest committed run, if any."""
    return get_timestamp_setting(read_settings(warehouse, workflow), LAST_RUN_KEY)


def record_finished_run(warehouse: Warehouse, workflow: str, run_ts: datetime) -> None:
    """Record the workflow's latest run timestamp, overwriting any other settings it has."""
    save_settings(warehouse, workflow, {LAST_RUN_KEY: run_ts})


def record_table_fingerprint(
    warehouse: Warehouse, workflow: str, tables: Iterable[Table]
) -> None:
    """Record the tables' current fingerprint for a workflow in the open transaction."""
    warehouse.manifest.update(
        {f"_left_by/{workflow}": _compute_fingerprint(warehouse, tables)}
    )


def tables_unchanged(
    warehouse: Warehouse, workflow: str, tables: Iterable[Table]
) -> bool:
    """Return whether the tables are unchanged since the last ``record_table_fingerprint`` call."""
    recorded = warehouse.manifest.entries().get(f"_left_by/{workflow}")
    return recorded == _compute_fingerprint(warehouse, tables)


def _compute_fingerprint(warehouse: Warehouse, tables: Iterable[Table]) -> str:
    """Hash the tables' folder names. Folders are immutable, so a name identifies its content."""
    folders = json.dumps([warehouse.folders(table) for table in tables], sort_keys=True)
    return hashlib.sha256(folders.encode()).hexdigest()
