"""Connected components by iterative graph contraction."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from vanehouse.operators.joins import prepare_lookup
from vanehouse.session import ScratchSpace

EDGES_PER_TASK = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, omitting nodes that only have self-loops.

    ``edges`` has the bigint columns ``one`` and ``other``. Each iteration labels a node with the
    minimum-hash node among itself and its neighbours, then merges nodes with the same label.
    This shrinks every component by a constant factor, so even a long chain needs only
    O(log n) iterations (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale
    via Local Contractions", 2018). The task count decreases with the edge count.
    """
    spark, iterations = edges.sparkSession, []
    with ScratchSpace(spark) as scratch:
        edges = scratch.store(_deduplicate_edges(edges))
        while num_tasks := math.ceil(edges.count() / EDGES_PER_TASK):
            edges = edges.coalesce(num_tasks)
            mapping = prepare_lookup(
                _find_min_neighbours(edges, seed=len(iterations)).coalesce(num_tasks)
            )
            iterations.append((mapping, num_tasks))
            relabelled = _relabel_nodes(
                _relabel_nodes(edges, "one", mapping), "other", mapping
            )
            edges = scratch.replace(_deduplicate_edges(relabelled).coalesce(num_tasks))
    if not iterations:
        return spark.range(0).select(
            col("id").alias("node"), col("id").alias("component")
        )

    labels, _ = iterations.pop()
    for mapping, num_tasks in reversed(iterations):
        labels = prepare_lookup(
            _relabel_nodes(mapping, "component", labels).coalesce(num_tasks)
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("one") != col("other"))
        .select(
            least("one", "other").alias("one"), greatest("one", "other").alias("other")
        )
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    min_endpoint = when(hash_node("one") < hash_node("other"), col("one")).otherwise(
        col("other")
    )
    return (
        edges.withColumn("candidate", min_endpoint)
        .withColumn("node", explode(array("one", "other")))
        .groupBy("node")
        .agg(min_by("candidate", hash_node("candidate")).alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    mapping = mapping.select(col("node").alias(column), col("component").alias("_name"))
    return (
        df.join(mapping, column, "left")
        .withColumn(column, coalesce("_name", column))
        .select(*df.columns)
    )
