"""Bonus system load jobs. Each reprocesses the full feed, so it is idempotent."""

from pyspark.sql import DataFrame

from tiffin.operators.rules import check
from tiffin.plans import loyalty
from tiffin.session import run_concurrently
from tiffin.storage.quarantine import quarantine
from tiffin.storage.upsert import UpsertCounts, upsert
from tiffin.storage.warehouse import Warehouse
from tiffin.tables import STAGED_ACCOUNTS, STAGED_RANKS, Table


def stage_ranks(warehouse: Warehouse, feed_df: DataFrame) -> UpsertCounts:
    """Upsert the loyalty ranks; quarantine rows with a missing id or name, or a negative value."""
    ranks_df = loyalty.get_current_ranks(feed_df).withColumnsRenamed(
        {"rank_id": "id", "rank_name": "name"}
    )
    return _load_staging_table(
        warehouse,
        STAGED_RANKS,
        ranks_df,
        "stage_ranks",
        check(feed_df, loyalty.RANK_RULES),
    )


def stage_accounts(warehouse: Warehouse, feed_df: DataFrame) -> UpsertCounts:
    """Upsert the loyalty accounts; quarantine rows without an account or a buyer."""
    accounts_df = loyalty.get_current_accounts(feed_df).withColumnsRenamed(
        {"user_id": "id", "times_received": "_times_received"}
    )
    checked_df = check(feed_df, loyalty.ACCOUNT_RULES)
    return _load_staging_table(
        warehouse, STAGED_ACCOUNTS, accounts_df, "stage_accounts", checked_df
    )


def _load_staging_table(
    warehouse: Warehouse,
    table: Table,
    source_df: DataFrame,
    step: str,
    checked_df: DataFrame,
) -> UpsertCounts:
    with warehouse.transaction():
        counts, _ = run_concurrently(
            warehouse.spark,
            lambda: upsert(warehouse, table, source_df),
            lambda: quarantine(warehouse, step, checked_df, "feed_id"),
        )
    return counts
