"""Tests for properties of the Hamming distance search that only matter at scale."""

from tests.compare import get_physical_plan
from tiffin.llm import hamming
from tiffin.llm.corpus import save


def test_probes_are_not_broadcast_without_skewed_buckets(spark, monkeypatch):
    plans, original_links = [], hamming._links

    def find_links_and_capture_plan(*args):
        links_df = original_links(*args)
        links_df.collect()
        plans.append(get_physical_plan(links_df).partition("== Initial Plan ==")[0])
        return links_df

    monkeypatch.setattr(hamming, "_links", find_links_and_capture_plan)
    near_duplicates_df = save(
        spark.range(2000).selectExpr("xxhash64(id DIV 2) ^ (id % 2) AS code"), "codes"
    )
    component_sizes_df = (
        hamming.find_hamming_components(near_duplicates_df, 4)
        .groupBy("component")
        .count()
    )
    assert [row["count"] for row in component_sizes_df.collect()] == [2] * 1000
    (plan,) = plans
    assert "SortMergeJoin Inner" in plan and "BroadcastHashJoin" not in plan
