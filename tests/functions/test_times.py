import pytest

from tests.samples import at
from tiffin.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    moment,
    whole_units_between,
)


@pytest.mark.parametrize(
    ("start", "end", "unit", "expected"),
    [
        ("2024-03-10 01:30:00", "2024-03-10 03:30:00", MICROS_PER_HOUR, 2),
        ("2024-11-03 00:30:00", "2024-11-03 02:30:00", MICROS_PER_HOUR, 2),
        ("2024-01-01 00:00:00", "2024-01-01 00:00:00.999999", MICROS_PER_SECOND, 0),
        ("2024-01-01 00:00:00.000001", "2024-01-01 00:00:00", MICROS_PER_DAY, -1),
        ("1970-01-01 00:00:00", "2024-01-01 00:00:00", MICROS_PER_DAY, 19723),
    ],
)
def test_whole_units_between_rounds_down_and_ignores_dst(
    frame, start, end, unit, expected
):
    df = frame("a timestamp_ntz, b timestamp_ntz", [(at(start), at(end))])
    assert df.select(whole_units_between("a", "b", unit)).first() == (expected,)


def test_timestamp_literal_preserves_time_in_dst_gap(spark):
    dst_gap_ts = at("2024-03-10 02:30:00.000001")
    assert spark.range(1).select(moment(dst_gap_ts), moment(None)).first() == (
        dst_gap_ts,
        None,
    )
