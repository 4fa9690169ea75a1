"""Distributed connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from ridemill.scratch import materialize


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in an edge list to ``component_id``, the minimum id in its component.

    The minimum id itself gets no row. Edges are directed from a node to a parent with a smaller id.
    Each iteration attaches a node's other parents to its minimum parent and repoints the node to
    that parent's parent (pointer jumping), until every component is a star.

    The edge count never grows and adjacency lists are never collected: minima are aggregated
    map-side, and both sides of the joins are plain tables, which lets Spark split the skewed
    partition of a star's centre. Each iteration starts from a table on shared storage.
    """
    pairs = id_pairs.toDF("one", "other").filter("one != other")
    edges = pairs.select(greatest("one", "other"), least("one", "other")).toDF(
        "node", "parent"
    )
    while True:
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("least")), "parents"
        )
        is_min_parent = col("parent") == col("least")
        updated_edges = (
            edges.join(min_parents, "node")
            .join(min_parents.toDF("parent", "above"), "parent", "left")
            .select(
                when(is_min_parent, col("node")).otherwise(col("parent")).alias("node"),
                coalesce(when(is_min_parent, col("above")), "least").alias("parent"),
                (~is_min_parent | col("above").isNotNull()).alias("moved"),
            )
        )
        deduped = updated_edges.groupBy("node", "parent").agg(
            bool_or("moved").alias("moved")
        )
        edges = materialize(deduped, "links")
        if edges.filter("moved").isEmpty():
            return min_parents.toDF("doc_id", "component_id")
