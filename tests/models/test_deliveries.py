import random
import statistics

import pytest
from pyspark.sql.functions import expr

from tests.compare import bag, run_sql
from tests.samples import at, fact
from tiffin.models.deliveries import DELIVERY_TIME_TASK, LOW_RATING_TASK, backtest
from tiffin.models.effects import EffectModel
from tiffin.queries.estimates import delivery_time_model, low_rating_model
from tiffin.queries.estimates_sql import MEDIAN_TRAINING_MINUTES
from tiffin.tables import DELIVERIES, ORDERS

CUTOFF = at("2024-02-01")


def compute_auc(rows) -> float:
    positives = [row.probability for row in rows if row.is_low]
    negatives = [row.probability for row in rows if not row.is_low]
    return statistics.fmean(
        (a > b) + (a == b) / 2 for a in positives for b in negatives
    )


def compute_mean_absolute_error(rows, baseline: float | None = None) -> float:
    return statistics.fmean(
        abs(row[1] - (baseline or row.predicted_minutes)) for row in rows
    )


@pytest.fixture(scope="module")
def deliveries(frame):
    """Build deliveries where far districts take 3x as long and odd courier IDs mostly get low ratings."""
    rng, facts = random.Random(6), []
    for row_id in range(1200):
        courier, (district, minutes) = row_id % 10, rng.choice(
            [("Near", 20), ("Far", 60)]
        )
        is_low = rng.random() < (0.7 if courier % 2 else 0.05)
        order_ts = "2024-01-10 12:00:00" if row_id < 900 else "2024-02-10 12:00:00"
        minutes *= rng.uniform(0.9, 1.1)
        address = f"{district}, Mill Lane {row_id}"
        facts.append(
            fact(row_id, courier, order_ts, 5 - 3 * is_low, 10, 0, minutes, address)
        )
    after_cutoff = "2024-02-11 03:00:00"
    facts += [
        fact(2000, courier=99, ordered=after_cutoff, address=""),
        fact(2001, ordered=after_cutoff, rate=50, minutes=240),
        fact(2002, ordered=after_cutoff, minutes=0),
        fact(2003, ordered=after_cutoff, minutes=240.001),
        fact(2004, ordered="1970-01-01 00:00:00", minutes=-5),
    ]
    orders = [(row_id, f"o{row_id}", row_id % 3 or None) for row_id in range(1100)]
    return frame(DELIVERIES, facts), frame(ORDERS, [*orders, (5000, "o1000", 7)])


def test_delivery_time_model_is_accurate_and_handles_unseen_values(
    deliveries, tmp_path
):
    rows = backtest(DELIVERY_TIME_TASK, *deliveries, CUTOFF, str(tmp_path)).collect()
    expected = [f"o{row_id}" for row_id in (*range(900, 1200), 2000, 2001)]
    assert sorted(row.order_id for row in rows) == sorted(expected)
    assert all(0 < row.predicted_minutes < 240 for row in rows)
    assert compute_mean_absolute_error(rows) < 4


def test_low_rating_model_is_accurate_and_handles_unseen_values(deliveries, tmp_path):
    rows = backtest(LOW_RATING_TASK, *deliveries, CUTOFF, str(tmp_path)).collect()
    assert len(rows) == 303 and all(0 < row.probability < 1 for row in rows)
    assert compute_auc(rows) > 0.78


@pytest.mark.parametrize(
    ("task", "outcomes"),
    [
        (LOW_RATING_TASK, {"rate": "1", "tip_sum": "99"}),
        (
            DELIVERY_TIME_TASK,
            {"rate": "1", "delivery_ts": "order_ts + INTERVAL 1 MINUTE"},
        ),
    ],
    ids=["low rating", "delivery time"],
)
def test_held_out_outcomes_do_not_leak_into_predictions(
    deliveries, tmp_path, task, outcomes
):
    facts = deliveries[0].filter("id < 2000")
    orders = deliveries[1]
    modified_facts = facts.withColumns(
        {
            name: expr(f"IF(id >= 900, {value}, {name})")
            for name, value in outcomes.items()
        }
    )
    columns = ["order_id", task.prediction]
    expected, actual = (
        backtest(task, df, orders, CUTOFF, str(tmp_path / str(i)))
        .select(*columns)
        .collect()
        for i, df in enumerate([facts, modified_facts])
    )
    assert bag(columns, expected) == bag(columns, actual)


def test_save_and_load_preserve_predictions(spark, frame, tmp_path):
    df = frame(
        "size double, kind string", [(1.0, "a"), (9.0, ""), (3.0, None), (1.0, "a")]
    )
    model = EffectModel.fit(df, "size", ["kind"], "log")
    model.save(str(tmp_path))
    reloaded = EffectModel.load(spark, str(tmp_path))
    assert (
        reloaded.predict(df, "guess").collect() == model.predict(df, "guess").collect()
    )


@pytest.mark.slow
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_low_rating_model_auc_and_calibration_on_generated_data(
    spark, data_root, scale
):
    rows = low_rating_model(spark, str(data_root / scale)).collect()
    assert compute_auc(rows) >= 0.70
    assert abs(statistics.fmean(row.probability - row.is_low for row in rows)) <= 0.06


@pytest.mark.slow
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_delivery_time_model_beats_median_baseline_on_generated_data(
    spark, data_root, scale
):
    data_dir = str(data_root / scale)
    _, [(median,)] = run_sql(MEDIAN_TRAINING_MINUTES, data_dir)
    rows = delivery_time_model(spark, data_dir).collect()
    assert compute_mean_absolute_error(rows) <= 0.7 * compute_mean_absolute_error(
        rows, median
    )
