"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, least, struct

from coverbook.functions.draws import KeyedRandom
from coverbook.operators.joins import lookup_join
from coverbook.storage.scratch import pin

_EDGES_PER_TASK = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return one ``(node, component)`` row per non-isolated node in the undirected edge list ``(a, b)``.

    Each component is labelled with one of its nodes. In each iteration, every node merges into the node with the lowest
    random priority among itself and its neighbours, until no edges remain. The graph shrinks by a constant fraction on
    average, so even a long chain takes O(log n) iterations. A high-degree node's edges are only aggregated or joined.
    """
    mappings = []
    edges_df = pin(_deduplicate_edges(edges_df))
    while n_edges := edges_df.count():
        n_partitions = n_edges // _EDGES_PER_TASK + 1
        mapping_df = pin(
            _choose_representatives(edges_df, len(mappings)).coalesce(n_partitions)
        )
        edges_df = pin(
            _deduplicate_edges(
                _relabel(_relabel(edges_df, "a", mapping_df), "b", mapping_df)
            ).coalesce(n_partitions)
        )
        mappings.append(mapping_df)

    labels_df = edges_df.toDF("node", "component")
    for mapping_df in reversed(mappings):
        labels_df = _relabel(mapping_df, "component", labels_df)
    return labels_df


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate undirected edges."""
    return (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_representatives(edges_df: DataFrame, iteration: int) -> DataFrame:
    candidates = [
        struct(
            KeyedRandom(iteration, col).bits("leader").alias("draw"),
            F.col(col).alias("node"),
        )
        for col in ("a", "b")
    ]
    endpoints_df = edges_df.select(
        explode(array("a", "b")).alias("node"), least(*candidates).alias("bid")
    )
    return endpoints_df.groupBy("node").agg(F.min("bid")["node"].alias("component"))


def _relabel(df: DataFrame, node_col: str, labels_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    joined_df = lookup_join(
        df,
        labels_df.select(
            F.col("node").alias(node_col), F.col("component").alias("_label")
        ),
        [node_col],
    )
    return joined_df.withColumn(node_col, coalesce("_label", node_col)).drop("_label")
