"""Connected components of a graph represented as an edge DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least

from stationlake.storage.scratch import write_checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected component, as ``component``.

    ``edges_df`` has ``node`` and ``neighbour`` columns and must list each edge in both directions.
    Each iteration propagates a neighbour's smaller label to the node and its parent (hooking) and
    the parent's label to the node (shortcutting), so long chains converge in few iterations
    (Zhang et al., "FastSV", 2020).
    """
    labels_df = write_checkpoint(
        edges_df.groupBy("node").agg(
            least("node", F.min("neighbour")).alias("component")
        )
    )
    while True:
        neighbour_labels_df = labels_df.select(
            col("node").alias("neighbour"), col("component").alias("offer")
        )
        active_edges_df = (
            edges_df.join(labels_df, "node")
            .join(neighbour_labels_df, "neighbour")
            .filter(col("offer") < col("component"))
        )
        if active_edges_df.isEmpty():
            return labels_df
        hooks_df = active_edges_df.select(
            explode(array("node", "component")).alias("node"), "offer"
        )
        shortcuts_df = labels_df.withColumnRenamed("component", "neighbour").join(
            neighbour_labels_df, "neighbour"
        )
        candidates_df = hooks_df.union(shortcuts_df.select("node", "offer"))
        labels_df = write_checkpoint(
            candidates_df.groupBy("node").agg(F.min("offer").alias("component"))
        )
