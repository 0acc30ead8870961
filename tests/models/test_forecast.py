import math
import statistics
from datetime import date, timedelta

import pytest

from tiffin.models.forecast import (
    daily_orders,
    forecast_orders,
    forecast_platform_orders,
)
from tiffin.queries.estimates import FIRST_FORECAST_DAY, restaurant_orders_forecast
from tiffin.sources.inputs import read_tables
from tiffin.tables import ORDERS, RESTAURANTS, TIMESTAMPS

MONDAY = date(2024, 3, 18)
DAILY_ORDERS_SCHEMA = "restaurant_id bigint, day date, orders bigint"


def get_seasonal_order_count(base_count: int, day: date) -> int:
    return base_count * (3 if day.weekday() >= 5 else 1)


def test_forecasts_weekly_seasonality_without_lookahead(frame):
    past_days = [MONDAY - timedelta(days=lag) for lag in range(1, 43)]
    rows = [
        (size, day, get_seasonal_order_count(size, day))
        for size in (1, 10)
        for day in past_days
    ]
    future_rows = [(10, MONDAY, 999), (77, MONDAY, 5)]
    forecast = forecast_orders(
        frame(DAILY_ORDERS_SCHEMA, rows + future_rows), MONDAY
    ).collect()
    assert len(forecast) == 2 * 14
    for restaurant, day, actual, predicted in forecast:
        assert predicted == pytest.approx(get_seasonal_order_count(restaurant, day))
        assert actual == (999 if (restaurant, day) == (10, MONDAY) else 0)


def test_forecast_is_clamped_at_zero_and_uses_mean_for_short_history():
    declining_history = {lag: 100 if lag > 7 else 1 for lag in range(1, 15)}
    assert forecast_platform_orders(declining_history, 7) == [0] * 7
    assert forecast_platform_orders({1: 4, 3: 2}, 2) == [2, 2]
    assert forecast_platform_orders({}, 2) == [0, 0]


def test_older_weeks_have_lower_but_nonzero_weight():
    flat_history = dict.fromkeys(range(1, 211), 100)
    old_effect, recent_effect = (
        forecast_platform_orders(flat_history | {lag: 800}, 1)[0] - 100
        for lag in (203, 7)
    )
    assert 1e-6 < abs(old_effect) < recent_effect / 20


def test_counts_only_closed_dated_orders_of_known_restaurants(spark, awkward_dir):
    rows = restaurant_orders_forecast(spark, awkward_dir).collect()
    assert len(rows) == 28 and {row.restaurant_id for row in rows} == {1, 2}
    assert [row[:3] for row in rows if row.actual_orders] == [(1, date(2024, 3, 30), 2)]
    assert all(0 <= row.forecast_orders < math.inf for row in rows)


@pytest.mark.slow
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline_on_generated_data(
    spark, data_root, scale
):
    data_dir = str(data_root / scale)
    daily = daily_orders(*read_tables(spark, data_dir, ORDERS, RESTAURANTS, TIMESTAMPS))
    counts = {(row.restaurant_id, row.day): row.orders for row in daily.collect()}
    errors, baseline_errors = [], []
    for restaurant, day, actual, forecast in restaurant_orders_forecast(
        spark, data_dir
    ).collect():
        baseline_day = FIRST_FORECAST_DAY + timedelta(
            days=(day - FIRST_FORECAST_DAY).days % 7 - 7
        )
        baseline = counts.get((restaurant, baseline_day), 0)
        errors.append((math.log1p(forecast) - math.log1p(actual)) ** 2)
        baseline_errors.append((math.log1p(baseline) - math.log1p(actual)) ** 2)
    assert statistics.fmean(errors) <= 0.75 * statistics.fmean(baseline_errors)
