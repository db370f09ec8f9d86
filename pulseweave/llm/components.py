"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from pulseweave.llm.corpus import compact_partitions
from pulseweave.sources.workspace import materialize, staging


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``root``, given edges from ``node`` to a smaller ``parent``.

    Roots have no output row. Each iteration shortcuts a node's edge to its smallest parent to that parent's parent,
    and moves its other edges to the parents of their endpoints (Liu and Tarjan), halving the length of long chains.
    Join inputs are materialized so that adaptive query execution can split the skewed partitions of a huge component.
    """
    with staging(edges.sparkSession, "components") as checkpoint:
        edges = checkpoint(edges.select("node", "parent"))
        num_edges = edges.count()
        while True:
            parents = checkpoint(
                compact_partitions(
                    edges.groupBy("node").agg(F.min("parent").alias("smallest")),
                    num_edges,
                )
            )
            joined = edges.join(parents, "node").join(
                parents.toDF("parent", "above"), "parent", "left"
            )
            is_min_parent = col("parent") == col("smallest")
            src, dst = when(is_min_parent, col("node")).otherwise(
                col("smallest")
            ), coalesce("above", "parent")
            next_edges = (
                joined.filter(src != dst)
                .groupBy(
                    greatest(src, dst).alias("node"), least(src, dst).alias("parent")
                )
                .agg(bool_or(~is_min_parent | col("above").isNotNull()).alias("moved"))
            )
            edges = checkpoint(compact_partitions(next_edges, num_edges))
            if edges.filter("moved").isEmpty():
                return materialize(
                    edges.select("node", col("parent").alias("root")), "component-roots"
                )
