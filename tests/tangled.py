"""Random feeds with a small id range, so order, delivery and courier keys collide often.

All documents, valid or malformed, are synthetic test data.
"""

import random
from datetime import datetime, timedelta
from itertools import accumulate

from tests.samples import (
    ABSENT,
    at,
    document,
    fact,
    make_courier_feed_row,
    page,
    staged,
)

COURIERS = ("ann", "bob", "cy", "dee", "eve")
NUM_IDS = 30


def generate_random_rows(seed: int) -> dict[str, list]:
    """Generate initial table rows and eight courier and delivery feed runs spanning a month end."""
    rng = random.Random(seed)
    start_ts = at("2024-02-24 10:00:00")
    run_intervals = [timedelta(days=rng.choice([1, 1, 2, 3, 8])) for _ in range(7)]
    runs = list(accumulate(run_intervals, initial=start_ts))

    def make_delivery(number: int, base_ts: datetime) -> dict:
        fields = {
            "order_id": f"o{rng.choice([number, number, rng.randrange(NUM_IDS)])}",
            "courier_id": rng.choice(COURIERS),
            "rate": rng.choice([1, 4, 5, 5, 5, 9]),
            "sum": rng.randrange(9000),
        }
        invalid_fields = rng.choice(
            [{"sum": -1}, {"delivery_ts": ABSENT}, {"order_id": None}, *[{}] * 12]
        )
        delivery_ts = base_ts - timedelta(days=rng.randint(-2, 10))
        return document(number, str(delivery_ts), **(fields | invalid_fields))

    def make_page_body(run_ts: datetime) -> list | None:
        documents = [
            make_delivery(rng.randrange(NUM_IDS), run_ts)
            for _ in range(rng.randrange(8))
        ]
        return documents if rng.random() < 0.7 else None

    return {
        "dm_couriers": [(1, "ann", "Stored"), (2, "bob", "Stored")],
        "dm_deliveries": [
            fact(
                number,
                rng.randint(1, 2),
                f"2024-0{rng.randint(1, 2)}-20 12:00:00",
                rate=4,
            )
            for number in rng.sample(range(1, NUM_IDS), 8)
        ],
        "stg_deliveries": [
            staged(number, make_delivery(number, start_ts))
            for number in rng.sample(range(1, NUM_IDS), 15)
        ],
        "courier_feed": [
            make_courier_feed_row(
                number, run_ts, rng.choice(COURIERS), rng.choice(["Old", "New", None])
            )
            for number, run_ts in enumerate(runs * 2, start=1)
        ],
        "delivery_pages": [
            page(number, run_ts, make_page_body(run_ts))
            for number, run_ts in enumerate(runs * 2, start=1)
        ],
    }
