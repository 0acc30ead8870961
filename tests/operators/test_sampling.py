import math

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests.compare import collect_row_counts
from tiffin.operators.sampling import stratified_sample

SIZES = {"single": 1, "full": 50, "one over": 51, "hot": 30_000}


@pytest.fixture(scope="module")
def population(frame):
    rows = [
        (name, f"{name}-{n}", n) for name, size in SIZES.items() for n in range(size)
    ]
    return frame("stratum string, key string, place int", rows)


def test_sample_selects_lowest_unsigned_hashes_per_stratum(population):
    hashed_rows = population.select(
        "stratum", "key", xxhash64(lit(0), "key").alias("draw")
    ).collect()
    expected = set()
    for stratum, size in SIZES.items():
        sorted_by_hash = sorted(
            (row.draw % 2**64, row.key) for row in hashed_rows if row.stratum == stratum
        )
        sample_size = math.ceil(size / 50)
        expected |= {
            (key, size, sample_size) for _, key in sorted_by_hash[:sample_size]
        }
    sample_df = stratified_sample(population, ["stratum"], "key", 50)
    assert sorted(
        sample_df.select("key", "stratum_size", "sample_size").collect()
    ) == sorted(expected)


def test_sample_depends_on_seed_but_not_row_order(population):
    baseline = collect_row_counts(stratified_sample(population, ["stratum"], "key", 50))
    assert (
        collect_row_counts(
            stratified_sample(population.repartition(7), ["stratum"], "key", 50)
        )
        == baseline
    )
    assert (
        collect_row_counts(
            stratified_sample(population, ["stratum"], "key", 50, seed=1)
        )
        != baseline
    )


def test_sample_is_unbiased_within_stratum(population):
    sample_df = stratified_sample(population, ["stratum"], "key", 50).filter(
        "stratum = 'hot'"
    )
    first_half_count = sample_df.filter(col("place") < SIZES["hot"] / 2).count()
    assert abs(first_half_count - 300) < 4 * math.sqrt(600 / 4)
