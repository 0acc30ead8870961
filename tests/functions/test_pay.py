from decimal import Decimal

import pytest

from tiffin.functions import pay


@pytest.mark.parametrize(
    ("rate_sum", "ratings", "tier", "shown"),
    [
        (399, 100, 1, "3.99"),
        (400, 100, 2, "4.00"),
        (449, 100, 2, "4.49"),
        (450, 100, 3, "4.50"),
        (612, 125, 3, "4.90"),
        (49 * 10**12 - 1, 10**13, 3, "4.90"),
        (490, 100, 4, "4.90"),
        (50, 1, 4, "50.00"),
        (-1, 200, 1, "-0.01"),
    ],
)
def test_tier_uses_unrounded_mean_rating(frame, rate_sum, ratings, tier, shown):
    monthly_df = frame("rate_sum bigint, ratings bigint", [(rate_sum, ratings)])
    result_df = monthly_df.select(
        pay.tier("rate_sum", "ratings"), pay.rounded_mean_rating("rate_sum", "ratings")
    )
    assert result_df.first() == (tier, Decimal(shown))


def test_tier_and_reward_are_null_without_ratings(frame):
    monthly_df = frame(
        "rate_sum bigint, ratings bigint, total decimal(14,2)", [(None, 0, 5)]
    )
    tiered_df = monthly_df.withColumn("tier", pay.tier("rate_sum", "ratings"))
    assert tiered_df.select("tier", pay.courier_reward("total", "tier")).first() == (
        None,
        None,
    )


@pytest.mark.parametrize(
    ("total", "rewards"),
    [
        ("0.00", ["100", "150", "175", "200"]),
        ("2000.10", ["100.01", "150", "175", "200.01"]),
        ("10000.00", ["500", "700", "800", "1000"]),
    ],
)
def test_courier_reward_applies_tier_percentage_and_minimum(frame, total, rewards):
    monthly_df = frame(
        "total decimal(14,2), tier int", [(total, tier) for tier in (1, 2, 3, 4)]
    )
    rows = monthly_df.select(pay.courier_reward("total", "tier")).collect()
    assert [reward for (reward,) in rows] == list(map(Decimal, rewards))


@pytest.mark.parametrize(
    ("total", "bonuses", "fee", "reward"),
    [
        ("100.00", "10.00", "25.00", "65.00"),
        ("0.02", "0.00", "0.01", "0.02"),
        ("-0.02", "0.00", "-0.01", "-0.02"),
        ("0.02", "1.00", "0.01", "-0.99"),
        ("100.00", None, "25.00", None),
        (None, "1.00", None, None),
    ],
)
def test_fee_and_restaurant_reward_have_no_intermediate_rounding(
    frame, total, bonuses, fee, reward
):
    daily_df = frame("total decimal(18,2), bonuses decimal(18,2)", [(total, bonuses)])
    row = daily_df.select(
        pay.fee("total"), pay.restaurant_reward("total", "bonuses")
    ).first()
    assert row == (fee and Decimal(fee), reward and Decimal(reward))


def test_amounts_round_trip_through_cents(frame):
    rows = [("999999999999.99",), ("-0.01",), ("0.29",), (None,)]
    amounts_df = frame("amount decimal(14,2)", rows).withColumn(
        "cents", pay.cents("amount")
    )
    assert all(
        a == b
        for a, b in amounts_df.select("amount", pay.from_cents("cents")).collect()
    )
