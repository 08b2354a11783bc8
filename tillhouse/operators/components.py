"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations grows
with the logarithm of a component's size rather than with its diameter, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import IterationCheckpointer


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge (``high``, ``low``) in both directions as (``node``, ``other``)."""
    directed_edges = [
        F.struct(F.col(a).alias("node"), F.col(b).alias("other"))
        for a, b in (("high", "low"), ("low", "high"))
    ]
    return edges.select(F.inline(F.array(*directed_edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest neighbour, if it has a smaller one."""
    parents = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("parent")
    )
    joined = lookup_join(edges, parents.withColumnRenamed("node", "low"), "low")
    return joined.select("high", F.coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame, probe: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, parents, "high", "inner", probe=probe)
    return joined.select(child.alias("high"), F.col("parent").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("edges"), F.min("other").alias("smallest"))
    )
    return degrees.filter(
        (F.col("smallest") < F.col("node")) & (F.col("edges") > 1)
    ).isEmpty()


def connected_components(
    input_edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, identified by the smallest node in that component."""
    non_loop_edges = input_edges.filter(F.col(src_column) != F.col(dst_column))
    checkpointer = IterationCheckpointer()
    edges = checkpointer.pin(
        non_loop_edges.select(
            F.greatest(src_column, dst_column).alias("high"),
            F.least(src_column, dst_column).alias("low"),
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpointer.pin(_small_star(_large_star(edges), probe=edges))
    roots = edges.select("low").distinct().select("low", "low")
    return edges.union(roots).toDF("node", "component")
