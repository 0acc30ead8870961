"""Pay rules for the platform fee and courier reward tiers, using exact decimal arithmetic.

Arguments are column names or SQL expressions. Amounts round to cents, half away from zero.
"""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest


class Tier(NamedTuple):
    """A reward tier for months whose unrounded mean rating is below ``rating_below``."""

    number: int
    rating_below: Decimal | None
    share: Decimal
    minimum: Decimal


# A courier's share of the month's order total, and the guaranteed minimum, by mean rating.
TIERS = (
    Tier(
        1, rating_below=Decimal("4.0"), share=Decimal("0.05"), minimum=Decimal("100.00")
    ),
    Tier(
        2, rating_below=Decimal("4.5"), share=Decimal("0.07"), minimum=Decimal("150.00")
    ),
    Tier(
        3, rating_below=Decimal("4.9"), share=Decimal("0.08"), minimum=Decimal("175.00")
    ),
    Tier(4, rating_below=None, share=Decimal("0.10"), minimum=Decimal("200.00")),
)
# The platform's share of an order total.
FEE_RATE = Decimal("0.25")
# Bounds of the customer rating scale, and the highest rating that counts as poor.
WORST_RATE, BEST_RATE, POOR_RATE = 1, 5, 3

RATE_IN_RANGE = f"rate BETWEEN {WORST_RATE} AND {BEST_RATE}"
RATE_IS_POOR = f"rate BETWEEN {WORST_RATE} AND {POOR_RATE}"


def to_money(amount: Column | str) -> Column:
    """Cast an amount to decimal(18,2), the money type used in reports, rounding to cents."""
    return (expr(amount) if isinstance(amount, str) else amount).cast("decimal(18,2)")


def total(amount: str) -> Column:
    """Sum an amount as the money type, ignoring nulls. Return 0 if there are no values."""
    return to_money(f"coalesce(sum({amount}), 0)")


def cents(amount: str) -> Column:
    """Convert an amount to integer cents, which Spark sums exactly and far faster than decimals."""
    return expr(f"bigint({amount} * 100)")


def from_cents(amount_cents: str) -> Column:
    """Convert integer cents to the money type."""
    return to_money(f"({amount_cents}) * 0.01")


def fee(orders_total: str) -> Column:
    """Compute the platform fee on an order total."""
    return expr(f"round({orders_total} * {FEE_RATE}, 2)")


def restaurant_reward(orders_total: str, bonus_payments: str) -> Column:
    """Subtract the unrounded fee and bonus payments from the total; null if an input is null."""
    return expr(f"round({orders_total} * {1 - FEE_RATE} - {bonus_payments}, 2)")


def mean_rating(rating_sum: str, rating_count: str) -> Column:
    """Compute the mean rating to 19 decimal places, or null if there are no ratings."""
    return expr(
        f"try_divide(CAST({rating_sum} AS DECIMAL(19,0)), CAST({rating_count} AS DECIMAL(19,0)))"
    )


def rounded_mean_rating(rating_sum: str, rating_count: str) -> Column:
    """Round the mean rating for display. The rounded value is never used to assign tiers."""
    return mean_rating(rating_sum, rating_count).cast("decimal(14,2)")


def tier(rating_sum: str, rating_count: str) -> Column:
    """Compute the tier number, cross-multiplying to avoid rounding the mean rating."""
    *bounded_tiers, top_tier = TIERS
    cases = " ".join(
        f"WHEN {rating_sum} < {t.rating_below} * {rating_count} THEN {t.number}"
        for t in bounded_tiers
    )
    return expr(
        f"CASE WHEN {rating_count} = 0 THEN NULL {cases} ELSE {top_tier.number} END"
    )


def tier_attribute(tier_number: str, attribute: str) -> Column:
    """Look up a ``Tier`` attribute by tier number."""
    values = {t.number: getattr(t, attribute) for t in TIERS}
    cases = " ".join(
        f"WHEN {number} THEN {value}"
        for number, value in values.items()
        if value is not None
    )
    return expr(f"CASE {tier_number} {cases} END")


def base_reward(orders_total: str, tier_number: str) -> Column:
    """Compute the tier's share of the monthly order total, before applying the minimum."""
    return F.round(expr(orders_total) * tier_attribute(tier_number, "share"), 2)


def courier_reward(orders_total: str, tier_number: str) -> Column:
    """Compute the monthly reward as the greater of the base reward and the tier minimum."""
    return greatest(
        base_reward(orders_total, tier_number), tier_attribute(tier_number, "minimum")
    )
