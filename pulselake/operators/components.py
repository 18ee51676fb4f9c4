"""Compute connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.operators.frames import add_pushdown_barrier, union_by_name
from pulselake.operators.joins import lookup_join
from pulselake.storage.scratch import IterationCheckpointer


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    oriented_df = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    return oriented_df.filter(F.col("node") != F.col("root")).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined_df = lookup_join(
        edges,
        _get_min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return add_pushdown_barrier(
        joined_df.select("node", F.coalesce("least", "root").alias("root")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges, _get_min_neighbours(edges), ["node"])
    member = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return _orient_edges(joined_df.withColumn("member", member), "member", "least")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root points to another node."""
    endpoints_df = union_by_name(
        edges.select("node", F.lit(1).alias("has_root")),
        edges.select(F.col("root").alias("node")),
    )
    flagged_df = endpoints_df.groupBy("node").agg(
        ((F.count("has_root") > 0) & (F.count("*") > 1)).alias("tangled")
    )
    return flagged_df.filter("tangled").isEmpty()


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component."""
    checkpointer = IterationCheckpointer(edges.sparkSession, "components")
    current_df = checkpointer.advance(_orient_edges(edges, src_col, dst_col))
    while not _is_star_forest(current_df):
        current_df = checkpointer.advance(_small_star(_large_star(current_df)))
    return current_df
