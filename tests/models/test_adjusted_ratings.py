import random

import numpy as np
import pytest

from tests.samples import fact
from tiffin.models.adjusted_ratings import compute_adjusted_ratings
from tiffin.tables import DELIVERIES, ORDERS


def solve_ridge(ratings: list[tuple[int, int, int]]) -> dict[int, float]:
    couriers, restaurants, rates = map(np.array, zip(*ratings))
    one_hot = [
        column[:, None] == np.unique(column) for column in (couriers, restaurants)
    ]
    design = np.hstack(one_hot).astype(float)
    normal_matrix = design.T @ design + 10 * np.eye(design.shape[1])
    effects = np.linalg.solve(normal_matrix, design.T @ (rates - rates.mean()))
    return dict(zip(np.unique(couriers).tolist(), rates.mean() + effects))


@pytest.fixture(scope="module")
def rated(frame):
    """Build ratings where a fleet account mostly serves one low-rated restaurant, slowing convergence."""
    rng = random.Random(5)
    valid_ratings = [(0, 0, rng.randint(1, 3)) for _ in range(1500)]
    valid_ratings += [
        (rng.randrange(25), rng.randrange(12), rng.randint(2, 5)) for _ in range(700)
    ]
    invalid_ratings = [(1, 1, 50), (1, 1, 0), (77, None, 5)]
    rows = list(enumerate(valid_ratings + invalid_ratings))
    facts = [fact(row_id, courier, rate=rate) for row_id, (courier, _, rate) in rows]
    orders = [(row_id, f"o{row_id}", restaurant) for row_id, (_, restaurant, _) in rows]
    unmatched_fact = fact(9000, courier=78)
    duplicate_order = (9001, "o0", 5)
    return (
        valid_ratings,
        frame(DELIVERIES, [*facts, unmatched_fact]),
        frame(ORDERS, [*orders, duplicate_order]),
    )


def test_adjusted_ratings_match_exact_ridge_solution(rated):
    valid_ratings, facts, orders = rated
    rows = compute_adjusted_ratings(facts, orders).collect()
    adjusted = {row.courier_id: row.adjusted_rate for row in rows}
    assert adjusted == pytest.approx(solve_ridge(valid_ratings), abs=1e-6)
    for row in rows:
        rates = [
            rate for courier, _, rate in valid_ratings if courier == row.courier_id
        ]
        assert (row.ratings, row.raw_rate) == (
            len(rates),
            pytest.approx(np.mean(rates)),
        )


def test_raises_when_solver_does_not_converge(rated):
    _, facts, orders = rated
    with pytest.raises(RuntimeError, match="converge"):
        compute_adjusted_ratings(facts, orders, max_iterations=1)
