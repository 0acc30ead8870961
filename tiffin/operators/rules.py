"""Data-quality rules for constraints that file-based storage cannot enforce."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

# Maps each rule name to a SQL condition that is true when a row violates the rule.
Rules = Mapping[str, str]


def concat_matching_names(conditions: Mapping[str, str]) -> Column:
    """Return the sorted, comma-separated names of the true conditions, or null if none match."""
    names_sql = ", ".join(
        f"IF({conditions[name]}, '{name}', NULL)" for name in sorted(conditions)
    )
    return expr(f"nullif(concat_ws(',', {names_sql}), '')")


def check(df: DataFrame, rules: Rules) -> DataFrame:
    """Add a ``reasons`` column listing the rules each row violates, or null if it is valid."""
    return df.withColumn("reasons", concat_matching_names(rules))


def filter_valid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the checked rows with no rule violations, dropping ``reasons``."""
    return checked_df.filter("reasons IS NULL").drop("reasons")


def not_null_rules(columns: Iterable[str]) -> dict[str, str]:
    """Build rules that flag null values in the given columns."""
    return {f"missing_{name}": f"{name} IS NULL" for name in columns}


def non_negative_rules(columns: Iterable[str]) -> dict[str, str]:
    """Build rules that flag negative values in the given columns."""
    return {f"negative_{name}": f"{name} < 0" for name in columns}


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the key values that occur in more than one row, with their ``row_count``."""
    return df.groupBy(*key).agg(count("*").alias("row_count")).filter("row_count > 1")
