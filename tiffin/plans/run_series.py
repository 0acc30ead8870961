"""Compute the facts and ledger after a series of runs without applying the runs sequentially.

The final staging table is not sufficient: facts and ledger rows are never deleted, so rows persist
for a delivery staged in only one run or a courier-month that later lost its orders. These
functions track each order and courier-month across the series. Runs are numbered from 1 as
*steps*; array and window sizes are bounded by the number of steps rather than by data volume.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, element_at, expr, inline, struct

from tiffin.functions.times import moment, settlement_month_columns
from tiffin.operators.joins import bloom_semi_join, skew_join
from tiffin.operators.latest import get_latest_by_key
from tiffin.operators.rules import check, filter_valid_rows
from tiffin.plans.couriers import get_latest_names
from tiffin.plans.facts import PRECEDENCE, check_stage
from tiffin.plans.ledger import (
    LEDGER_INPUT_COLUMNS,
    LEDGER_RULES,
    build_courier_month_history,
)
from tiffin.plans.staging import faulty_versions, first_staged
from tiffin.sources.documents import VALID_DELIVERY
from tiffin.tables import COURIER_MONTH, LEDGER


def build_order_histories(
    versions: DataFrame,
    known: DataFrame,
    dimension: DataFrame,
    runs: Sequence[datetime],
) -> DataFrame:
    """Build each order's ``history``: its highest-precedence delivery at each step it may change.

    ``versions`` comes from ``staging.staged_versions``; ``dimension`` must hold all known couriers.
    """
    courier_ids = dimension.selectExpr("courier_ext_id", "id AS courier_id")
    couriers = known.join(courier_ids, "courier_ext_id")
    candidates = (
        skew_join(
            versions.filter(VALID_DELIVERY), couriers, ["courier_ext_id"], "inner"
        )
        .select(
            "order_id",
            _first_step_at_or_after("greatest(run_ts, known_from)", runs).alias(
                "since"
            ),
            _first_step_at_or_after("staged_until", runs).alias("until"),
            struct(*PRECEDENCE, *LEDGER_INPUT_COLUMNS, "address", "_received").alias(
                "fact"
            ),
        )
        .filter("since < until")
    )
    # Among candidates with the same validity interval, only the highest precedence can be selected.
    order_intervals = (
        candidates.groupBy("order_id", "since", "until")
        .agg(F.max("fact").alias("fact"))
        .groupBy("order_id")
        .agg(expr("collect_list(struct(fact, since, until)) AS spans"))
    )
    top_fact_expr = "array_max(filter(spans, span -> span.since <= step AND step < span.until).fact)"
    history_expr = f"""transform(sort_array(array_union(spans.since, spans.until)),
                          step -> named_struct('step', step, 'fact', {top_fact_expr}))"""
    return order_intervals.selectExpr(
        "order_id", f"filter({history_expr}, turn -> turn.fact IS NOT NULL) AS history"
    )


def final_facts(histories: DataFrame) -> DataFrame:
    """Return the last fact written for each order."""
    latest = histories.selectExpr("order_id", "element_at(history, -1).fact AS fact")
    return latest.select("order_id", "fact.*")


def build_ledger_states(stored_facts: DataFrame, histories: DataFrame) -> DataFrame:
    """Build all courier-month states across the runs and flag constraint violations."""
    first_writes = histories.selectExpr("order_id", "history[0].step AS until")
    stored_versions = stored_facts.join(first_writes, "order_id", "left").selectExpr(
        *LEDGER_INPUT_COLUMNS, "1 AS since", "until"
    )
    new_versions = histories.selectExpr(
        """inline(transform(history, (turn, index) -> named_struct(
               'fact', turn.fact, 'since', turn.step, 'until', get(history, index + 1).step)))"""
    ).select(*(f"fact.{name}" for name in LEDGER_INPUT_COLUMNS), "since", "until")
    return check(
        build_courier_month_history(stored_versions.union(new_versions)), LEDGER_RULES
    )


def get_courier_names_by_step(
    documents: DataFrame,
    stored_couriers: DataFrame,
    dimension: DataFrame,
    runs: Sequence[datetime],
) -> DataFrame:
    """Collect each courier's ``names``: the stored name as step 0, then the latest per step."""
    documents_with_step = documents.withColumn(
        "step", _first_step_at_or_after("run_ts", runs)
    )
    feed_names = get_latest_names(documents_with_step, "step").select(
        "courier_ext_id", "step", "courier_name"
    )
    names = feed_names.union(
        stored_couriers.selectExpr("courier_ext_id", "0 AS step", "courier_name")
    )
    return (
        names.groupBy("courier_ext_id")
        .agg(expr("collect_list(struct(step, courier_name)) AS names"))
        .join(
            dimension.selectExpr("courier_ext_id", "id AS courier_id"), "courier_ext_id"
        )
    )


def build_final_ledger(states: DataFrame, names: DataFrame) -> DataFrame:
    """Return each courier-month's latest valid state and the courier name as of its last write."""
    ledger_columns = [name for name in LEDGER.business_names if name != "courier_name"]
    valid_states = filter_valid_rows(states).select(*ledger_columns, "since", "until")
    latest_valid = get_latest_by_key(valid_states, COURIER_MONTH, ["since"])
    as_of_name = "array_max(filter(names, name -> until IS NULL OR name.step < until)).courier_name"
    enriched = latest_valid.join(names, "courier_id").withColumn(
        "courier_name", expr(as_of_name)
    )
    return enriched.select(*LEDGER.business_names)


def find_affected_months(stored_facts: DataFrame, histories: DataFrame) -> DataFrame:
    """Return the courier-months containing an order from ``histories`` before or after any run."""
    key_columns = ["courier_id", "order_ts"]
    stored_keys = bloom_semi_join(stored_facts, histories, ["order_id"]).select(
        *key_columns
    )
    affected_keys = stored_keys.union(
        histories.select(inline("history.fact")).select(*key_columns)
    )
    return affected_keys.select(
        "courier_id", *settlement_month_columns("order_ts")
    ).distinct()


def with_first_run(states: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """Add ``run_ts``, the timestamp of the run that produced each state."""
    return states.withColumn(
        "run_ts", element_at(array(*map(moment, runs)), col("since"))
    )


def validate_versions(
    staged: DataFrame,
    classified: DataFrame,
    known: DataFrame,
    dimension: DataFrame,
    first_run_ts: datetime,
) -> DataFrame:
    """Validate each version against the fact load rules as of its first ``run_ts``.

    A version's first check is its strictest, because the set of known couriers only grows.
    """
    initially_known = known.filter(col("known_from") <= moment(first_run_ts))
    initial_couriers = dimension.join(initially_known, "courier_ext_id", "left_semi")
    initial_stage = (
        first_staged(staged, classified, first_run_ts)
        .drop("id")
        .withColumn("run_ts", moment(first_run_ts))
    )
    checked_versions = check_stage(faulty_versions(classified), dimension)
    return check_stage(initial_stage, initial_couriers).unionByName(checked_versions)


def _first_step_at_or_after(timestamp_expr: str, runs: Sequence[datetime]) -> Column:
    """Return the first step at or after a timestamp.

    Defaults to ``len(runs) + 1`` if there is no such step or the timestamp is null.
    """
    cases = " ".join(
        f"WHEN {timestamp_expr} <= TIMESTAMP_NTZ '{run_ts}' THEN {step}"
        for step, run_ts in enumerate(runs, start=1)
    )
    return expr(f"CASE {cases} ELSE {len(runs) + 1} END")
