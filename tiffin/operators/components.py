"""Connected components by alternating large-star and small-star passes.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of passes is logarithmic in component size, the edge count never increases, and a node's
neighbours are never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tiffin.operators.joins import skew_join
from tiffin.storage.scratch import IterationCheckpointer, materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` in the edge list ``df`` to its ``component``, the smallest reachable node.

    Nodes with no edge to another node are omitted.
    """
    edges = df.filter(f"{src_col} <> {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS high", f"least({src_col}, {dst_col}) AS low"
    )
    with IterationCheckpointer() as checkpointer:
        edges = checkpointer.advance(edges, "links")
        while not _is_star_forest(edges):
            edges = checkpointer.advance(_small_star(_large_star(edges)), "links")
        members = edges.selectExpr(
            "explode(array(high, low)) AS node", "low AS component"
        )
        return materialize(members.distinct(), "components")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return skew_join(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = skew_join(edges, min_neighbours, ["high"], "inner")
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star's centre or a leaf of exactly one centre."""
    endpoints = edges.selectExpr("stack(2, high, low, low, low) AS (node, centre)")
    centres = endpoints.groupBy("node").agg(
        expr("min(centre) <> max(centre) AS several")
    )
    return centres.filter("several").isEmpty()
