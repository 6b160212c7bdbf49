"""Connected components by randomised contraction.

Implements the algorithm of Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). Each iteration merges every node into the member of its neighbourhood with the lowest
hash. This eliminates a constant fraction of the nodes, so even a long chain converges in a
logarithmic number of iterations, and no iteration collects a node's full adjacency list.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.keyed import join_summary
from daybook.session import materialize, step_tables


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the connected components of distinct `node` values, given `edges` between `a` and `b`.

    Returns every `node` with `group`, the smallest node in its component, and `group_size`.
    """
    with step_tables(nodes.sparkSession) as store:
        joined_df = nodes.join(_label_components(edges, store), "node", "left")
        labelled_nodes = materialize(
            joined_df.select("node", F.coalesce("label", "node").alias("label"))
        )
    components = labelled_nodes.groupBy("label").agg(
        F.min("node").alias("group"), F.count("*").alias("group_size")
    )
    return join_summary(labelled_nodes, components, ["label"]).drop("label")


def _label_components(
    edges: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row per non-isolated `node`, with a `label` identifying its component."""
    contractions = []
    for seed in count():
        edges = store(_deduplicate_edges(edges))
        if contractions and edges.isEmpty():
            break
        contractions.append(store(_choose_merges(edges, seed)))
        for endpoint in ("a", "b"):
            endpoint_labels = contractions[-1].withColumnRenamed("node", endpoint)
            edges = (
                edges.join(endpoint_labels, endpoint)
                .withColumn(endpoint, F.col("label"))
                .drop("label")
            )

    labels = contractions.pop()
    for contraction in reversed(contractions):
        final_labels = labels.select(
            F.col("node").alias("label"), F.col("label").alias("final")
        )
        labels = contraction.join(final_labels, "label", "left").select(
            "node", F.coalesce("final", "label").alias("label")
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*hashed_endpoints).alias("winner"),
        )
        .groupBy("node")
        .agg(F.min("winner")["node"].alias("label"))
    )
