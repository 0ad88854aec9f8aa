"""Connected components and tree roots, with iteration counts that grow with log(path length).

Each iteration is written to the shared checkpoint directory, so plans stay short and an executor
failure loses at most one iteration. Map-side aggregation and salted joins prevent skew from
high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policymart.operators.joins import lookup
from policymart.scratch import materialize, replace_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest node in its ``component``.

    The smallest node itself has no output row. Uses the alternating large-star/small-star
    algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    node_cols = edges.columns
    links = materialize(
        edges.select(
            F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
        )
        .filter(F.col("high") != F.col("low"))
        .distinct(),
        "links",
    )
    while True:
        links = replace_materialized(links, _large_star(links), "links")
        links = replace_materialized(links, _small_star(links), "links")
        if links.filter("moved").isEmpty():
            return links.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )


def find_roots(parents: DataFrame) -> DataFrame:
    """Find each node's ``root`` and ``depth`` in a forest of ``node`` and ``parent`` pairs.

    Roots have no output row. Pointer jumping doubles the distance covered in each iteration.
    """
    ancestors = materialize(
        parents.select("node", F.col("parent").alias("root"), F.lit(1).alias("depth")),
        "ancestors",
    )
    while True:
        next_hops = ancestors.select("node", "root", "depth").toDF(
            "root", "beyond", "steps"
        )
        ancestors = replace_materialized(
            ancestors,
            lookup(ancestors, next_hops, ["root"], row_id=["node"]).select(
                "node",
                F.coalesce("beyond", "root").alias("root"),
                (F.col("depth") + F.coalesce("steps", F.lit(0))).alias("depth"),
                # A node has reached its root if the second hop is shorter than the first.
                F.col("steps").eqNullSafe(F.col("depth")).alias("under_way"),
            ),
            "ancestors",
        )
        if ancestors.filter("under_way").isEmpty():
            return ancestors.drop("under_way")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return (
        lookup(edges, min_neighbours, ["low"], row_id=["high", "low"])
        .groupBy("high", F.coalesce("lowest", "low").alias("low"))
        .agg(F.bool_or(F.isnotnull("lowest")).alias("moved"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    is_relinked = F.col("low") != F.col("lowest")
    high = F.when(is_relinked, F.col("low")).otherwise(F.col("high"))
    return (
        lookup(edges, _min_neighbours(edges), ["high"], row_id=["high", "low"])
        .groupBy(high.alias("high"), F.col("lowest").alias("low"))
        .agg(F.bool_or(F.col("moved") | is_relinked).alias("moved"))
    )
