"""Tests for last-write-wins deduplication, surrogate keys and data quality rules."""

from pyspark.sql.functions import count

from tests.compare import collect_row_counts
from tiffin.operators.keys import assign_surrogate_keys
from tiffin.operators.latest import get_latest_by_key
from tiffin.operators.rules import (
    check,
    non_negative_rules,
    filter_valid_rows,
    find_duplicate_keys,
    not_null_rules,
)


def test_latest_by_key_keeps_entire_row_including_nulls(frame):
    df = frame(
        "key string, run int, place int, value string",
        [
            ("a", 1, 9, "old"),
            ("a", 2, 2, None),
            ("a", 2, 1, "newer"),
            (None, 1, 1, "no key"),
        ],
    )
    latest_df = get_latest_by_key(
        df, ["key"], ["run", "place"], count("*").alias("versions")
    )
    assert set(latest_df.collect()) == {("a", 2, 2, None, 3), (None, 1, 1, "no key", 1)}


def test_surrogate_keys_are_unique_deterministic_and_above_existing_ids(spark, frame):
    keys_df = spark.range(20_000).selectExpr("string(id) AS key")
    existing_df = frame("id bigint", [(3,), (700,)])
    first_result = collect_row_counts(
        assign_surrogate_keys(keys_df, ["key"], existing_df)
    )
    assert len({new_id for _, new_id in first_result if new_id > 700}) == 20_000
    assert (
        collect_row_counts(
            assign_surrogate_keys(keys_df.repartition(5), ["key"], existing_df)
        )
        == first_result
    )


def test_check_lists_all_violations_and_treats_null_results_as_passing(frame):
    df = frame("name string, amount int", [("a", 0), ("b", None), (None, -1)])
    checked_df = check(
        df, {**non_negative_rules(["amount"]), **not_null_rules(["name"])}
    )
    reasons = [row.reasons for row in checked_df.collect()]
    assert reasons == [None, None, "missing_name,negative_amount"]
    assert filter_valid_rows(checked_df).collect() == [("a", 0), ("b", None)]


def test_duplicate_key_detection_is_case_and_whitespace_sensitive(frame):
    df = frame("key string", [("a",), ("a",), ("A",), ("a ",)])
    assert find_duplicate_keys(df, ["key"]).collect() == [("a", 2)]
