"""Networks of policyholders linked by shared or transferred policies, each of which may represent a single risk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from coverbook.operators.components import connected_components
from coverbook.operators.joins import lookup_join, drop_null_rows
from coverbook.storage.scratch import pin


def policyholder_networks(policies: DataFrame) -> DataFrame:
    """Return each holder's connected component, identified by its minimum holder ID, with holder and policy counts.

    Each holder of a policy gets an edge to the policy's minimum holder ID, which avoids generating all holder pairs.
    The policy is attributed to that same holder, so it is counted once in its network.
    """
    links = (
        drop_null_rows(policies, "policy_id", "policyholder_id")
        .select("policy_id", "policyholder_id")
        .distinct()
    )
    min_holders = links.groupBy("policy_id").agg(
        F.min("policyholder_id").alias("first_holder")
    )
    edges = pin(
        lookup_join(links, min_holders, ["policy_id"]).selectExpr(
            "policyholder_id AS a", "first_holder AS b"
        )
    )

    nodes = edges.groupBy(col("a").alias("node")).agg(
        count_if(col("a") == col("b")).alias("n_first")
    )
    labelled_nodes = nodes.join(connected_components(edges), "node", "left")
    members = pin(labelled_nodes.withColumn("component", coalesce("component", "node")))
    networks = members.groupBy("component").agg(
        F.min("node").alias("network_id"),
        count("*").alias("n_holders"),
        F.sum("n_first").alias("n_policies"),
    )
    holder_components = members.select(
        col("node").alias("policyholder_id"), "component"
    )
    return lookup_join(holder_components, networks, ["component"], "inner").drop(
        "component"
    )
