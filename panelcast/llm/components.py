"""Connected components by alternating large-star and small-star steps.

See Kiveris et al. 2014, "Connected Components in MapReduce and Beyond". The edge count never grows,
and the number of steps scales with the logarithm of a component's size, not its diameter. Between
steps, each task also contracts its local edges into stars, saving several steps on dense clusters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.documents import store
from panelcast.operators.balance import core_count, join_sharded

EDGES_PER_TASK = 1_000_000
BATCHES_PER_CHUNK = 100


def compute_spanning_edges(links: np.ndarray) -> np.ndarray:
    """Reduce a task's 2 x N edge array to a minimal edge set with the same connectivity."""
    nodes, endpoints = np.unique(links, return_inverse=True)
    endpoints = endpoints.reshape(links.shape)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for links in map(pa.concat_batches, batched(batches, BATCHES_PER_CHUNK)):
        node, root = compute_spanning_edges(
            np.array([endpoints.to_numpy() for endpoints in links.columns])
        )
        yield pa.record_batch({"node": node, "root": root})


def _large_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    roots = nodes.withColumnRenamed("node", "root")
    joined = join_sharded(
        links, roots.select("root", "smallest"), ["root"], counts=roots
    )
    return joined.select("node", F.least("root", "smallest").alias("root"))


def _small_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_sharded(
        links, nodes.select("node", "smallest"), ["node"], counts=nodes
    )
    larger_endpoint = F.when(
        F.col("root") == F.col("smallest"), F.col("node")
    ).otherwise(F.col("root"))
    return joined.select(larger_endpoint.alias("node"), F.col("smallest").alias("root"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node in its component.

    Roots do not get a row of their own. Duplicate edges, self-loops and edges with a null endpoint
    are ignored. Each step is materialized, so losing an executor only affects the current step.
    """
    node, root = F.col("node"), F.col("root")
    endpoints = [F.col(name).cast("bigint") for name in edges.columns]
    links = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    stored_links = store(links.filter(node > root))
    for step in cycle([_large_star, _small_star]):
        # The session's partition count is sized for the documents, which far outnumber the edges.
        num_tasks = max(core_count(edges), stored_links.count // EDGES_PER_TASK)
        neighbours = stored_links.rows.union(
            stored_links.rows.select(root, node)
        ).groupBy(node)
        min_max_aggs = F.min(root).alias("smallest"), F.max(root).alias("largest")
        is_child = F.col("smallest") < node
        node_stats = store(
            neighbours.agg(*min_max_aggs, F.count("*").alias("count")).coalesce(
                num_tasks
            ),
            unsettled=F.count_if(is_child & (F.col("smallest") < F.col("largest"))),
        )
        if not node_stats.measures["unsettled"]:
            return node_stats.rows.filter(is_child).select(
                node, F.col("smallest").alias("root")
            )
        links = step(stored_links.rows, node_stats.rows).distinct().coalesce(num_tasks)
        stored_links = store(
            links.mapInArrow(_contract_edges, "node bigint, root bigint")
        )
