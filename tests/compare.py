"""Test helpers to compare unordered rows, inspect plans and files, and validate against DuckDB."""

import io
import json
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from fractions import Fraction
from pathlib import Path
from typing import Any
from urllib.parse import urlparse

import duckdb
from pyspark.sql import DataFrame

from tiffin.storage.quarantine import read_quarantine
from tiffin.storage.warehouse import Warehouse


def normalize_json(text: str) -> str:
    """Return a canonical form of a JSON string, so that equivalent values compare equal."""

    def parse_number(literal: str) -> dict[str, str]:
        return {"number": str(Fraction(literal))}

    return json.dumps(
        json.loads(text, parse_int=parse_number, parse_float=parse_number),
        sort_keys=True,
    )


def bag(columns: Sequence[str], rows: Iterable[Sequence[Any]]) -> Counter:
    """Return rows as a multiset, normalizing JSON payloads and rounding floats to nine decimals."""

    def normalize_value(column: str, value: Any) -> Any:
        if isinstance(value, float):
            return round(value, 9)
        return (
            normalize_json(value)
            if column == "payload" and value is not None
            else value
        )

    return Counter(tuple(map(normalize_value, columns, row)) for row in rows)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.selectExpr(*columns) if columns else df).collect()))


def get_quarantine_reasons(warehouse: Warehouse, step: str) -> dict[str, str]:
    """Return a step's quarantine reasons, keyed by record id."""
    return dict(
        read_quarantine(warehouse, step).select("record_id", "reasons").collect()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After ``collect``, it shows the final executed plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def to_local_path(uri: str) -> Path:
    """Convert a ``file:`` URI to a local path."""
    return Path(urlparse(uri).path)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, recursively."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``df`` matches the query result on the query's columns and return the row count.

    Reference queries omit surrogate keys, so these are checked separately. They must be unique,
    positive and equal to ``stored_id`` where it is set. New keys must exceed all stored keys.
    """
    columns, expected_rows = run_sql(sql, data_dir)
    rows = df.collect()
    expected = bag(columns, expected_rows)
    actual = bag(columns, ([row[column] for column in columns] for row in rows))
    missing = sorted((expected - actual).elements(), key=repr)
    unexpected = sorted((actual - expected).elements(), key=repr)
    assert not missing and not unexpected, (
        f"{columns}: {len(missing)} of {len(expected_rows)} rows lacking, such as {missing[:3]}; "
        f"{len(unexpected)} surplus, such as {unexpected[:3]}"
    )
    if "id" in df.columns:
        assert len({row.id for row in rows if row.id > 0}) == len(rows)
    if "stored_id" in df.columns:
        max_stored_id = max((row.stored_id or 0 for row in rows), default=0)
        assert all(
            row.id == row.stored_id if row.stored_id else row.id > max_stored_id
            for row in rows
        )
    return len(rows)
