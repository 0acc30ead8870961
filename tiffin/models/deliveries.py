"""Per-delivery predictions of duration and low-rating probability."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, hour

from tiffin.functions.pay import RATE_IN_RANGE, RATE_IS_POOR
from tiffin.functions.times import MICROS_PER_MINUTE, micros_between, moment
from tiffin.models.effects import EffectModel
from tiffin.plans.finance import with_restaurant
from tiffin.storage.scratch import materialize

# Longer durations are treated as recording errors.
MAX_DELIVERY_MINUTES = 240


class PredictionTask(NamedTuple):
    """A model specification. ``examples`` builds its input from facts enriched with a restaurant."""

    examples: Callable[[DataFrame], DataFrame]
    factors: tuple[str, ...]
    label: str
    link: str
    prediction: str


def _with_actual_minutes(facts: DataFrame) -> DataFrame:
    return facts.withColumn(
        "actual_minutes", micros_between("order_ts", "delivery_ts") / MICROS_PER_MINUTE
    )


def _build_duration_examples(facts: DataFrame) -> DataFrame:
    """Build duration examples using only features available at order time.

    The district is the first comma-separated field of the address.
    """
    return (
        _with_actual_minutes(facts)
        .filter(f"actual_minutes > 0 AND actual_minutes <= {MAX_DELIVERY_MINUTES}")
        .withColumn("district", expr("lower(trim(substring_index(address, ',', 1)))"))
        .withColumn("hour", hour("order_ts"))
    )


def _build_rating_examples(facts: DataFrame) -> DataFrame:
    """Build low-rating examples, bucketing wait time on a log scale as long waits are rarer."""
    wait_bucket_sql = f"IF(actual_minutes > 0, floor(4 * ln(least(actual_minutes, {MAX_DELIVERY_MINUTES}))), NULL)"
    return _with_actual_minutes(facts.filter(RATE_IN_RANGE)).selectExpr(
        "*", f"{wait_bucket_sql} AS wait_band", f"{RATE_IS_POOR} AS is_low"
    )


DELIVERY_TIME_TASK = PredictionTask(
    _build_duration_examples,
    factors=("district", "hour", "courier_id", "restaurant_id"),
    label="actual_minutes",
    link="log",
    prediction="predicted_minutes",
)
LOW_RATING_TASK = PredictionTask(
    _build_rating_examples,
    factors=("wait_band", "courier_id", "restaurant_id"),
    label="is_low",
    link="logit",
    prediction="probability",
)


def backtest(
    task: PredictionTask,
    facts: DataFrame,
    orders: DataFrame,
    cutoff: datetime,
    model_path: str,
) -> DataFrame:
    """Train on orders before ``cutoff``, save and reload the model, and score the remaining orders.

    Returns each held-out order with its actual label and the prediction.
    """
    examples = task.examples(with_restaurant(facts, orders))
    examples = materialize(
        examples.select("order_id", "order_ts", task.label, *task.factors), "examples"
    )
    is_train = col("order_ts") < moment(cutoff)
    EffectModel.fit(
        examples.filter(is_train), task.label, task.factors, task.link
    ).save(model_path)
    model = EffectModel.load(facts.sparkSession, model_path)
    predictions = model.predict(examples.filter(~is_train), task.prediction)
    return predictions.select("order_id", task.label, task.prediction)
