"""Connected components of large graphs, computed by per-task edge contraction."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, pmod, xxhash64

from stationlake.llm.hot_keys import salted_join
from stationlake.storage.scratch import stored, temporary_tables

EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, as ``root``. Roots have no row.

    ``edges`` has two long columns. In each iteration, tasks contract their edges into star graphs,
    which never adds an edge, and a salted join points every edge at its root's root. Edges are
    partitioned by their larger endpoint, so the root of a huge component does not cause skew.
    """
    endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "root"
    )
    with temporary_tables(edges.sparkSession) as materialize:
        edges = materialize(edges.select(*endpoints))
        while (n_tasks := ceil(edges.count() / links_per_task)) > 1:
            stars = materialize(_contract_edges(edges, n_tasks))
            min_roots = stars.groupBy("node").agg(F.min("root").alias("next"))
            joined = salted_join(
                stars, min_roots.withColumnRenamed("node", "root"), ["root"], "left"
            )
            if joined.dropna().isEmpty() and min_roots.count() == stars.count():
                return stored(stars, "components")
            edges = materialize(
                joined.select("node", coalesce("next", "root").alias("root"))
            )
        return stored(_contract_edges(edges, 1), "components")


def _contract_edges(edges: DataFrame, n_tasks: int) -> DataFrame:
    bucketed = edges.withColumn("share", pmod(xxhash64("node"), lit(n_tasks)))
    return bucketed.groupBy("share").applyInArrow(_union_find, "node long, root long")


def _union_find(edges: pa.Table) -> pa.Table:
    """Run vectorized union-find: attach roots to their smallest adjacent root, compress paths."""
    nodes, endpoints = np.unique_inverse(np.stack([edges["node"], edges["root"]]))
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return pa.table({"node": nodes, "root": nodes[roots]}).filter(nodes != nodes[roots])
