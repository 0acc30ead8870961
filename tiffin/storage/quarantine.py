"""The quarantine table, which stores rejected or flagged input with its reasons and raw payload.

Both ``quarantine`` and ``report`` take validated rows and store those with non-null ``reasons``.
``record_id`` is a SQL expression that identifies a row. If those columns are missing, ``payload``
defaults to the whole row as JSON and ``rejected`` to true. ``run_ts``, if present, is stored as
``first_run_ts``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sha2, struct, to_json

from tiffin.functions.times import moment
from tiffin.operators.joins import bloom_prefilter
from tiffin.storage.warehouse import Warehouse
from tiffin.tables import QUARANTINE

# The payload with JSON whitespace and field order normalized.
CONTENT = "coalesce(to_json(try_parse_json(concat('[', payload, ']'))), payload, '')"
_ID_AND_CONTENT = f"to_json(array(record_id, {CONTENT}))"
# Compact a step's monthly partition into one folder once appends have created this many.
MAX_FOLDERS = 32


def quarantine(
    warehouse: Warehouse,
    step: str,
    checked: DataFrame,
    record_id: str,
    same: str = _ID_AND_CONTENT,
) -> None:
    """Append a step's new quarantine records. Existing records are never updated or deleted.

    Rows are deduplicated on the SQL expression ``same``, which defaults to record ID and content.
    The write is therefore idempotent and independent of how rows are batched.
    """
    details = struct("first_run_ts", "record_id", "reasons", "rejected", "payload")
    records = (
        _build_quarantine_records(step, checked, record_id, same)
        .groupBy("step_name", "_digest")
        .agg(F.min(details).alias("first"))
        .select("step_name", "_digest", "first.*")
    )
    with warehouse.transaction():
        step_partitions = warehouse.partitions(QUARANTINE, step=[step])
        folders = warehouse.folders(QUARANTINE)
        if step_partitions:
            existing_records = bloom_prefilter(
                warehouse.read(QUARANTINE, step_partitions), records, ["_digest"]
            )
            records = records.join(existing_records, "_digest", "left_anti")
        if to_compact := [
            partition
            for partition in step_partitions
            if len(folders[partition]) >= MAX_FOLDERS
        ]:
            records = records.unionByName(warehouse.read(QUARANTINE, to_compact))
        warehouse.write(QUARANTINE, records, replacing=to_compact)


def report(warehouse: Warehouse, step: str, checked: DataFrame, record_id: str) -> None:
    """Overwrite a step's quarantine records, for steps that report current issues, not history."""
    records = _build_quarantine_records(step, checked, record_id, _ID_AND_CONTENT)
    with warehouse.transaction():
        warehouse.write(
            QUARANTINE, records, warehouse.partitions(QUARANTINE, step=[step])
        )


def read_quarantine(warehouse: Warehouse, step: str) -> DataFrame:
    """Read all quarantine records for a step."""
    return warehouse.read(QUARANTINE, warehouse.partitions(QUARANTINE, step=[step]))


def build_digest_column(same: str) -> Column:
    """Build the ``_digest`` deduplication key, a SHA-256 hash of the SQL expression ``same``."""
    return sha2(expr(same), 256)


def _build_quarantine_records(
    step: str, checked: DataFrame, record_id: str, same: str
) -> DataFrame:
    columns = checked.columns
    row_struct = struct(*(name for name in columns if name != "reasons"))
    defaults = {
        "payload": to_json(
            row_struct, {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
        ),
        "rejected": lit(True),
        "run_ts": moment(None),
    }
    missing_cols = {
        name: value for name, value in defaults.items() if name not in columns
    }
    return (
        checked.filter("reasons IS NOT NULL")
        .withColumns({**missing_cols, "record_id": expr(f"string({record_id})")})
        .withColumns(
            {
                "step_name": lit(step),
                "first_run_ts": col("run_ts"),
                "_digest": build_digest_column(same),
            }
        )
        .select(*QUARANTINE.names)
    )
