"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and give
incorrect results around DST transitions. These expressions are independent of the time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, month, year

from tiffin.tables import MONTH

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def moment(value: datetime | None) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    if value is None:
        return expr("CAST(NULL AS TIMESTAMP_NTZ)")
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def micros_between(start: str, end: str) -> Column:
    """Return ``end - start`` in microseconds. Both arguments are SQL expressions."""
    return expr(_micros_between_sql(start, end))


def whole_units_between(start: str, end: str, unit_micros: int) -> Column:
    """Return ``end - start`` in units of ``unit_micros`` microseconds, floored even if negative."""
    micros = _micros_between_sql(start, end)
    return expr(f"({micros} - pmod({micros}, {unit_micros})) DIV {unit_micros}")


def settlement_month_columns(column: str) -> list[Column]:
    """Derive ``settlement_year`` and ``settlement_month`` from a date or timestamp column."""
    year_col, month_col = MONTH
    return [year(column).alias(year_col), month(column).alias(month_col)]


def _micros_between_sql(start: str, end: str) -> str:
    return f"(({end} - {start}) DIV INTERVAL '0.000001' SECOND)"
