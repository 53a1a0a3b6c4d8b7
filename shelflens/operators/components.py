"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and a chain shrinks by a constant factor in each iteration, so long chains converge quickly.
An edge is a row (``high``, ``low``) with ``high`` greater than ``low``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.operators.skew import skew_join, materialize_if_needed
from shelflens.storage.folders import materialize, remove_owned_path, scratch_folder


def _min_neighbour(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(name)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(edges, _min_neighbour(edges, "low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = skew_join(edges, _min_neighbour(edges, "high"), ["high"])
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has no other edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_high) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return every ``node`` in ``edges`` with its ``component``, identified by the component's smallest node."""
    spark = edges.sparkSession
    folder = scratch_folder(spark, "edges")
    edges = materialize(edges.select("high", "low").distinct(), folder)
    while not _has_converged(edges):
        previous_folder = folder
        folder = scratch_folder(spark, "edges")
        edges = materialize(
            _small_star(materialize_if_needed(_large_star(edges), previous_folder)),
            folder,
        )
        remove_owned_path(spark, previous_folder)
    roots = edges.select("low").distinct().selectExpr("low AS high", "low")
    return edges.union(roots).toDF("node", "component")
