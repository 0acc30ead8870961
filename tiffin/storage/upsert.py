"""Keyed upserts that rewrite only the partitions containing changed rows."""

import logging
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from tiffin.operators.joins import bloom_prefilter
from tiffin.operators.keys import assign_surrogate_keys
from tiffin.storage.warehouse import Warehouse
from tiffin.tables import DELETE, Table

log = logging.getLogger(__name__)

# Update conditions that determine when an incoming row replaces the stored row.
RECEIVED_LATER = "stored._received IS NULL OR new._received > stored._received"
RECEIVED_CHANGED = "NOT new._received <=> stored._received"


@dataclass(frozen=True)
class UpsertCounts:
    """Number of source rows per upsert action."""

    inserted: int = 0
    updated: int = 0
    unchanged: int = 0
    deleted: int = 0

    def __str__(self) -> str:
        return ", ".join(f"{count} {action}" for action, count in vars(self).items())


def upsert(
    warehouse: Warehouse,
    table: Table,
    source_df: DataFrame,
    *,
    replaces: str | None = None,
    partitions: Sequence[str] | None = None,
) -> UpsertCounts:
    """Update rows that match on the table key and insert new ones, preserving all other rows.

    Keys in ``source_df`` must be unique and non-null. A true ``DELETE`` flag deletes the matching
    row instead. Existing rows keep their surrogate key. See ``plan_changes`` for the options.
    """
    with warehouse.transaction():
        if not warehouse.partitions(table):
            return _run_initial_load(warehouse, table, source_df)
        changes_df = plan_changes(
            warehouse, table, source_df, replaces=replaces, partitions=partitions
        )
        return apply_changes(warehouse, table, warehouse.hold(changes_df, "changes"))


def with_deletions(
    table: Table, source_df: DataFrame, expected_df: DataFrame
) -> DataFrame:
    """Add a delete marker for each key in ``expected_df`` that is missing from ``source_df``."""
    flagged_df = source_df.withColumn(DELETE, lit(False))
    return flagged_df.join(
        expected_df.select(*table.key), list(table.key), "full"
    ).fillna({DELETE: True})


def plan_changes(
    warehouse: Warehouse,
    table: Table,
    source_df: DataFrame,
    *,
    replaces: str | None = None,
    partitions: Sequence[str] | None = None,
    remember: Sequence[str] = (),
) -> DataFrame:
    """Label each source row with its upsert ``action``, without writing anything.

    Unchanged rows are included only for counting, so all their other columns are null.

    :param replaces: SQL condition over ``new.*`` and ``stored.*`` under which a matched row is
        updated. By default, a row is updated if any compared column differs.
    :param partitions: the only partitions that can contain the keys, from
        ``find_target_partitions`` or ``find_partitions_with_keys``. Defaults to all partitions.
    :param remember: stored columns to return as ``stored_<name>``, without a leading underscore.
    """
    if replaces is None:
        compare_cols = (
            name
            for name in table.names
            if name in source_df.columns and name != "_received"
        )
        replaces = " OR ".join(
            f"NOT new.{name} <=> stored.{name}" for name in compare_cols
        )
    delete_expr = f"new.{DELETE}" if DELETE in source_df.columns else "false"
    action_expr = f"""
        CASE WHEN stored.{table.key[0]} IS NULL THEN IF({delete_expr}, 'unchanged', 'inserted')
             WHEN {delete_expr} THEN 'deleted'
             WHEN {replaces} THEN 'updated'
             ELSE 'unchanged' END AS action"""
    id_cols = ["id"] if table.has_surrogate_id else []
    stored_cols = [*id_cols, *remember, *warehouse.as_created(table).partition_by]
    stored_df = warehouse.read_with_levels(table, partitions)
    changes_df = (
        source_df.alias("new")
        .join(stored_df.alias("stored"), list(table.key), "left")
        .selectExpr(
            *(f"new.{name}" for name in source_df.columns),
            *(f"stored.`{name}` AS stored_{name.lstrip('_')}" for name in stored_cols),
            action_expr,
        )
    )
    value_cols = changes_df.columns[:-1]
    return changes_df.selectExpr(
        *(f"IF(action = 'unchanged', NULL, {name}) AS {name}" for name in value_cols),
        "action",
    )


def apply_changes(
    warehouse: Warehouse, table: Table, changes_df: DataFrame
) -> UpsertCounts:
    """Apply the materialized result of ``plan_changes``. Both must run in the same transaction."""
    partition_cols = [
        f"stored_{name}" for name in warehouse.as_created(table).partition_by
    ]
    # Collects at most four rows per table partition.
    partition_counts = changes_df.groupBy(*partition_cols, "action").count().collect()
    counts: Counter[str] = Counter()
    for row in partition_counts:
        counts[row["action"]] += row["count"]
    modified_groups = [
        row for row in partition_counts if row["action"] in ("updated", "deleted")
    ]
    stale_partitions = _resolve_partitions(warehouse, table, modified_groups)

    dfs = []
    if stale_partitions:
        modified_df = changes_df.filter("action IN ('updated', 'deleted')")
        dfs.append(
            warehouse.read(table, stale_partitions).join(
                modified_df, list(table.key), "left_anti"
            )
        )
    if counts["updated"]:
        dfs.append(
            changes_df.filter("action = 'updated'").withColumnRenamed("stored_id", "id")
        )
    if counts["inserted"]:
        dfs.append(
            _assign_surrogate_keys(
                warehouse, table, changes_df.filter("action = 'inserted'")
            )
        )
    if dfs:
        output_df = reduce(DataFrame.union, (df.selectExpr(*table.names) for df in dfs))
        warehouse.write(table, output_df, replacing=stale_partitions)
    return _log_counts(table, UpsertCounts(**counts))


def find_target_partitions(
    warehouse: Warehouse, table: Table, source_df: DataFrame
) -> list[str]:
    """Return the existing partitions that ``source_df`` would be written to.

    If the table key determines the partition, no other partition can contain the source keys.
    """
    existing_partitions = warehouse.partitions(table)
    partition_spec = warehouse.as_created(table).partition_by
    if not existing_partitions or not partition_spec:
        return existing_partitions
    partition_values_df = source_df.selectExpr(
        *(f"string({expr})" for expr in partition_spec.values())
    )
    return _resolve_partitions(
        warehouse, table, partition_values_df.distinct().collect()
    )


def find_partitions_with_keys(
    warehouse: Warehouse,
    table: Table,
    source_df: DataFrame,
    known_partitions: Collection[str] = (),
) -> list[str]:
    """Return the partitions containing source keys, for tables whose rows can change partition.

    ``known_partitions`` are assumed to match. Keys in the others are scanned but not shuffled.
    """
    existing_partitions = warehouse.partitions(table)
    partition_spec = warehouse.as_created(table).partition_by
    to_scan = [
        partition
        for partition in existing_partitions
        if partition not in known_partitions
    ]
    if len(existing_partitions) <= 1 or not partition_spec or not to_scan:
        return existing_partitions
    candidates_df = bloom_prefilter(
        warehouse.read_with_levels(table, to_scan), source_df, table.key
    )
    matched_df = candidates_df.join(
        source_df.select(*table.key).distinct(), list(table.key), "left_semi"
    )
    matches = _resolve_partitions(
        warehouse, table, matched_df.select(*partition_spec).distinct().collect()
    )
    return sorted({*known_partitions, *matches})


def _resolve_partitions(
    warehouse: Warehouse, table: Table, partition_rows: list[Row]
) -> list[str]:
    """Resolve rows to existing partition names. Each row must start with its partition values."""
    if not partition_rows:
        return []
    partition_spec = warehouse.as_created(table).partition_by
    filters = {
        name: [row[index] for row in partition_rows]
        for index, name in enumerate(partition_spec)
    }
    return warehouse.partitions(table, **filters)


def _run_initial_load(
    warehouse: Warehouse, table: Table, source_df: DataFrame
) -> UpsertCounts:
    if DELETE in source_df.columns:
        source_df = source_df.filter(f"NOT {DELETE}")
    warehouse.write(table, _assign_surrogate_keys(warehouse, table, source_df))
    return _log_counts(table, UpsertCounts(inserted=warehouse.read(table).count()))


def _assign_surrogate_keys(
    warehouse: Warehouse, table: Table, df: DataFrame
) -> DataFrame:
    if not table.has_surrogate_id:
        return df
    stored_df = warehouse.read(table) if warehouse.partitions(table) else None
    return assign_surrogate_keys(df, table.key, stored_df)


def _log_counts(table: Table, counts: UpsertCounts) -> UpsertCounts:
    log.info("%s: %s", table.name, counts)
    return counts
