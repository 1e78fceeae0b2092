"""Connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, expr, least

from wickline.scratch import coalesce_for_workload, materialize, materialize_and_measure


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node in the undirected ``links`` (``node``, ``peer``) with its component's minimum as ``root``.

    Each iteration hooks every tree onto its smallest adjacent root and halves tree depth by pointer jumping,
    so even long chains converge in a few iterations. Stops when no label changes.
    """
    edges = links.select("node", "peer").union(links.select("peer", "node"))
    edge_count = 2 * links.count()
    labels = materialize(
        coalesce_for_workload(
            edges.groupBy("node").agg(least("node", F.min("peer")).alias("root")),
            edge_count,
        )
    )
    while True:
        peer_labels = labels.toDF("peer", "offer")
        candidates = edges.join(peer_labels, "peer").join(labels, "node")
        hooks = candidates.select(explode(array("node", "root")).alias("node"), "offer")
        pointer_jumps = labels.join(peer_labels, col("root") == col("peer")).select(
            "node", "offer", "root"
        )
        updated = (
            pointer_jumps.unionByName(hooks, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("offer").alias("offer"), F.min("root").alias("root"))
        )
        updated, changed_count = materialize_and_measure(
            coalesce_for_workload(updated, edge_count), count_if(expr("offer < root"))
        )
        labels = updated.select("node", col("offer").alias("root"))
        if not changed_count:
            return labels
