"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.frames import Materializer, salted_join


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's smallest parent, if there is one."""
    grandparents_df = _get_min_parents(edges_df).withColumnRenamed("node", "parent")
    joined_df = salted_join(edges_df, grandparents_df, "parent", "node", "left")
    return joined_df.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Attach each node, and all its other parents, to its smallest parent."""
    joined_df = salted_join(edges_df, _get_min_parents(edges_df), "node", "parent")
    node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined_df.select(
        node.alias("node"), F.col("least").alias("parent")
    ).distinct()


def _check_star_violations(edges_df: DataFrame) -> tuple[bool, bool]:
    """Return whether any node has multiple parents, and whether any node has a grandparent."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "id")
    )
    is_parent = F.col("is_parent")
    stats_df = endpoints_df.groupBy("id").agg(
        F.sum(1 - is_parent).alias("parents"), F.max(is_parent).alias("is_parent")
    )
    has_multiple_parents, has_grandparent = stats_df.agg(
        F.max("parents") > 1, F.max(F.col("parents") * is_parent) > 0
    ).first()
    return bool(has_multiple_parents), bool(has_grandparent)


def connected_components(edges_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Rewrite ``(node, parent)`` edges so that each node has one parent: the smallest node in its component.

    That root node has no row of its own. Edge direction, self-loops, duplicate edges and edges with a null endpoint
    are ignored. The number of steps is logarithmic in the component size, and each step is materialized.
    """
    valid_df = edges_df.filter(F.col("node") != F.col("parent"))
    oriented_df = valid_df.select(
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    )
    edges_df = materialize(oriented_df.distinct())
    while True:
        has_multiple_parents, has_grandparent = _check_star_violations(edges_df)
        if not has_multiple_parents and not has_grandparent:
            return edges_df
        if has_multiple_parents:
            edges_df = materialize(_small_star(edges_df))
        edges_df = materialize(_large_star(edges_df))
