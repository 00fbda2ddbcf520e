"""Iterative graph algorithms. Each step is a skew-safe join and a partial aggregation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.operators.skew import lookup_join
from newsrank.sources.scratch import materialize

# Iterations within one query plan reuse the edge table shuffles, but longer plans slow planning.
_ITERATIONS_PER_PLAN = 5

Step = Callable[[DataFrame], DataFrame]


def iterate(
    initial: DataFrame, step: Step, n_iterations: int, postprocess: Step | None = None
) -> DataFrame:
    """Apply `step` repeatedly, materializing the result periodically to truncate the lineage.

    `step` must read its input only once. `postprocess` is applied to each materialized result,
    including the last, and may read it multiple times.
    """
    result = initial
    for iteration in range(1, n_iterations + 1):
        result = step(result)
        if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == n_iterations:
            materialized = materialize(result)
            result = postprocess(materialized) if postprocess else materialized
    return result


def propagate(
    values: DataFrame, edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Sum `value * weight` over the incoming edges of each destination node."""
    weighted_sum = F.sum(F.col("value") * F.col("weight")).alias("value")
    return lookup_join(edges, values, src_col).groupBy(dst_col).agg(weighted_sum)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected components of a two-column edge table as `(node, root)` rows.

    The root is the component's smallest node and has no row of its own. Uses the alternating
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge
    count never grows, and a long chain converges in a polylogarithmic number of iterations.
    """
    src, dst = edges.columns
    parent_edges = materialize(
        edges.filter(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root"))
        .distinct()
    )
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)))
    return parent_edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest parent, if the target has one."""
    min_parents = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_parents, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    src_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, _min_root_per_node(edges), "node")
    return joined.select(
        src_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether each node has exactly one parent and no node is also a root."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "id")
    )
    stats = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), F.count("*").alias("n_ends")
    )
    return stats.filter((F.col("points") == 1) & (F.col("n_ends") > 1)).isEmpty()
