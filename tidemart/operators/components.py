"""Connected components of a graph of ids.

Each node's parent is its lowest neighbour. Each iteration rewires the edges to those parents, until
every component is a star rooted at its lowest id. The edge count never increases, and the number
of iterations is logarithmic in the path length (Liu and Tarjan, "Simple Concurrent Labeling
Algorithms for Connected Components", 2019).
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, greatest, least

from tidemart.operators.hot_keys import HotKeys, hot_key_rows
from tidemart.sources.workspace import materialize


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each `node` that is linked to another with the lowest id in its `component`."""
    edges = materialize(
        _to_canonical_edges(links, src_col, dst_col).distinct(), "links"
    )
    changed_count = edge_count = edges.count()
    while changed_count:
        edges, edge_count, changed_count = _contract_edges(edges, edge_count)
    members = edges.selectExpr("high AS node", "low AS component")
    return members.union(edges.selectExpr("low AS node", "low AS component").distinct())


def _to_canonical_edges(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = (src_col, dst_col)
    edges = links.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    return edges.filter("high > low")


def _contract_edges(edges: DataFrame, edge_count: int) -> tuple[DataFrame, int, int]:
    """Contract once; return the new edges, an upper bound on their count and the number rewired."""
    parents = edges.groupBy("high").agg(F.min("low"))
    may_be_skewed = edge_count >= hot_key_rows(edges.sparkSession)
    with_parents = edges
    for endpoint in ("high", "low"):
        hot_keys = (
            HotKeys.of(edges, [endpoint]) if may_be_skewed else HotKeys([endpoint])
        )
        with_parents = hot_keys.join(
            with_parents, parents.toDF(endpoint, f"below_{endpoint}"), "left"
        )

    metrics = Observation()
    rewired = with_parents.selectExpr(
        "if(low = below_high, high, below_high) AS one_end",
        "coalesce(below_low, low) AS other_end",
        "low != below_high OR below_low IS NOT NULL AS moved",
    ).observe(metrics, count("*").alias("edges"), count_if("moved").alias("moved"))
    contracted = materialize(
        _to_canonical_edges(rewired, "one_end", "other_end").distinct(), "links"
    )
    return contracted, metrics.get["edges"], metrics.get["moved"]
