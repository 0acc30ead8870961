"""Courier ratings adjusted for restaurant effects.

Each rating is modelled as the global mean plus a courier effect plus a restaurant effect, fitted
by ridge regression. Given the courier effects, the optimal restaurant effects are shrunken means,
so they are eliminated by substitution. This leaves one linear equation per courier, solved by the
conjugate gradient method. All vectors are DataFrames; only scalars are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tiffin.functions.pay import RATE_IN_RANGE
from tiffin.operators.joins import skew_join
from tiffin.plans.finance import with_restaurant
from tiffin.storage.scratch import IterationCheckpointer, materialize


def compute_adjusted_ratings(
    facts: DataFrame,
    orders: DataFrame,
    l2_penalty: float = 10.0,
    tolerance: float = 1e-6,
    max_iterations: int = 1000,
) -> DataFrame:
    """Return each courier's rating count, raw mean rating and adjusted rating.

    The adjusted rating is the global mean plus the courier's effect, and is within ``tolerance``
    of the exact solution.
    """
    rated = with_restaurant(facts.filter(RATE_IN_RANGE), orders).filter(
        "restaurant_id IS NOT NULL"
    )
    pairs = rated.groupBy("courier_id", "restaurant_id").agg(
        count("*").alias("ratings"), F.sum("rate").alias("rate_sum")
    )
    pairs = materialize(pairs, "rated-pairs")
    (global_mean,) = pairs.selectExpr(
        "coalesce(sum(rate_sum) / sum(ratings), 0)"
    ).first()

    centred_sum = col("rate_sum") - global_mean * col("ratings")
    couriers = (
        pairs.groupBy("courier_id")
        .agg(F.sum("ratings").alias("ratings"), F.sum("rate_sum").alias("rate_sum"))
        .join(
            _sum_absorbed_by_restaurants(
                pairs, pairs.withColumn("value", centred_sum), l2_penalty
            ),
            "courier_id",
        )
        .withColumns(
            {
                "weight": col("ratings") + l2_penalty,
                "residual": centred_sum - col("absorbed"),
            }
        )
        .drop("absorbed")
    )
    # The system is diagonally dominant by at least the penalty, so the error in any effect is
    # bounded by the largest residual divided by the penalty.
    with IterationCheckpointer() as checkpointer:
        solution = _solve_conjugate_gradient(
            pairs,
            couriers,
            checkpointer,
            l2_penalty,
            tolerance * l2_penalty,
            max_iterations,
        )
        solution = materialize(solution, "rating-effects")
    return solution.select(
        "courier_id",
        "ratings",
        expr("rate_sum / ratings AS raw_rate"),
        (global_mean + col("effect")).alias("adjusted_rate"),
    )


def _sum_absorbed_by_restaurants(
    pairs: DataFrame, pair_values: DataFrame, l2_penalty: float
) -> DataFrame:
    """Sum, per courier, the portion of the pairs' ``value`` explained by restaurant effects."""
    restaurant_effects = pair_values.groupBy("restaurant_id").agg(
        (F.sum("value") / (F.sum("ratings") + l2_penalty)).alias("restaurant_effect")
    )
    return (
        skew_join(pairs, restaurant_effects, ["restaurant_id"], "inner")
        .groupBy("courier_id")
        .agg(expr("sum(ratings * restaurant_effect) AS absorbed"))
    )


def _solve_conjugate_gradient(
    pairs: DataFrame,
    couriers: DataFrame,
    checkpointer: IterationCheckpointer,
    l2_penalty: float,
    residual_tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Solve for courier effects by conjugate gradient from zero, preconditioned by ``weight``."""
    state = checkpointer.advance(
        couriers.selectExpr("*", "0D AS effect", "0D AS direction"), "solver"
    )
    prev_squared_norm = float("inf")
    for _ in range(max_iterations):
        residual_stats = state.selectExpr(
            "max(abs(residual))", "sum(residual * residual / weight)"
        )
        max_residual, squared_norm = residual_stats.first()
        if max_residual is None or max_residual <= residual_tolerance:
            return state
        direction = expr("residual / weight") + squared_norm / prev_squared_norm * col(
            "direction"
        )
        state = state.withColumn("direction", direction)
        pair_values = pairs.join(state.select("courier_id", "direction"), "courier_id")
        pair_values = pair_values.withColumn("value", expr("ratings * direction"))
        state = checkpointer.advance(
            state.join(
                _sum_absorbed_by_restaurants(pairs, pair_values, l2_penalty),
                "courier_id",
            ),
            "solver",
        )

        matvec = expr("weight * direction - absorbed")
        (curvature,) = state.select(F.sum(col("direction") * matvec)).first()
        step_size = squared_norm / curvature
        state = state.withColumns(
            {
                "effect": col("effect") + step_size * col("direction"),
                "residual": col("residual") - step_size * matvec,
            }
        ).drop("absorbed")
        prev_squared_norm = squared_norm
    raise RuntimeError(
        f"the rating effects did not converge in {max_iterations} iterations"
    )
