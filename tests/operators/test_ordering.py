import random
from itertools import accumulate

import pytest

from tiffin.operators.ordering import with_row_number, with_running_total


@pytest.mark.usefixtures("many_tasks")
def test_row_numbers_follow_code_point_order_across_partitions(frame):
    keys = [
        f"{prefix}{number}"
        for prefix in ("", "a", "Z", "я", "😀")
        for number in range(100)
    ]
    numbered_df = with_row_number(
        frame("key string", [(key,) for key in keys]), ["key"], "number"
    )
    assert dict(numbered_df.collect()) == {
        key: n for n, key in enumerate(sorted(keys), start=1)
    }


@pytest.mark.usefixtures("many_tasks")
def test_running_totals_continue_across_partitions_of_skewed_group(frame):
    rng = random.Random(1)
    rows = [
        ("hot" if rng.random() < 0.6 else rng.choice("aghiz"), step, rng.randint(-5, 5))
        for step in range(600)
    ]
    expected = {}
    for group in {row[0] for row in rows}:
        _, steps, values = zip(*(row for row in rows if row[0] == group))
        expected |= dict(zip(steps, accumulate(values)))
    rng.shuffle(rows)
    input_df = frame("owner string, step int, value bigint", rows)
    totals_df = with_running_total(input_df, ["owner"], ["step"], "value", "total")
    assert dict(totals_df.select("step", "total").collect()) == expected
