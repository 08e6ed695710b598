"""Connected components by hooking and pointer jumping (after Liu and Tarjan 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.llm.shuffles import materialise, salted_join


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from higher to lower id, drop self-loops and duplicates, and materialise."""
    cols = F.greatest("doc_id", "other").alias("doc_id"), F.least(
        "doc_id", "other"
    ).alias("other")
    non_loop_edges = edges.filter(F.col("doc_id") != F.col("other"))
    return materialise(non_loop_edges.select(*cols).distinct(), "links")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with an outgoing edge has no other incident edges."""
    endpoints = edges.select("doc_id", F.lit(True).alias("points")).union(
        edges.select("other", F.lit(False))
    )
    violates_star = F.bool_or("points") & (F.count("*") > 1)
    return (
        endpoints.groupBy("doc_id")
        .agg(violates_star.alias("busy"))
        .filter("busy")
        .isEmpty()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return doc_id and component_id (the smallest reachable id) from edges (doc_id, other).

    The smallest id in each component has no output row. In each iteration, a vertex keeps only the
    edge to its minimum neighbour and reattaches its other edges to that neighbour. Pointer jumping
    then advances each edge one step towards the root. Long chains therefore converge in few
    iterations, the edge count never grows, and no component is collected into a single task.
    """
    edges = _orient_edges(links)
    while not _is_star_forest(edges):
        parents = edges.groupBy("doc_id").agg(F.min("other").alias("lowest"))
        joined = salted_join(
            edges, parents.toDF("other", "onward"), "other", ["doc_id"], "left"
        )
        is_parent_edge = F.col("other") == F.col("lowest")
        edges = _orient_edges(
            joined.join(parents, "doc_id").select(
                F.when(is_parent_edge, F.col("doc_id"))
                .otherwise(F.col("lowest"))
                .alias("doc_id"),
                F.coalesce("onward", "other").alias("other"),
            )
        )
    return edges.withColumnRenamed("other", "component_id")
