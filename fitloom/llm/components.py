"""Connected components: a distributed version for graphs of any size, and an in-memory one for use within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from fitloom.frames import materialize

# Approximate number of edges contracted per task.
_TASK_EDGES = 2**19


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``a`` - ``b``, map each non-root ``node`` to its ``root``, the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star. The number of
    steps is logarithmic in the graph size, and no step collects a node's neighbours into a single row.
    """
    node = col("node")
    neighbour = col("neighbour")
    min_neighbour = col("lowest")
    links = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("neighbour")
    )
    while True:
        links = materialize(links.filter(node != neighbour).distinct())
        symmetric = links.union(links.select(neighbour, node))
        bounds = symmetric.groupBy(node).agg(
            F.min(neighbour).alias("lowest"), F.max(neighbour).alias("highest")
        )
        # Materialize so that Spark can split the skewed join partitions of high-degree nodes. It does not do so
        # when the other side of the join is an aggregate that it would have to recompute.
        bounds = materialize(bounds)
        if not bounds.filter(
            (min_neighbour < node) & (col("highest") != min_neighbour)
        ).count():
            return links.withColumnRenamed("neighbour", "root")

        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        larger_neighbours = symmetric.filter(neighbour > node).join(bounds, "node")
        relinked = larger_neighbours.select(
            neighbour.alias("node"), least(node, min_neighbour).alias("neighbour")
        )
        # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
        minima = materialize(
            relinked.groupBy(node).agg(F.min(neighbour).alias("lowest"))
        )
        links = (
            relinked.join(minima, "node")
            .select(neighbour, min_neighbour)
            .union(minima)
            .toDF("node", "neighbour")
        )


def contract_edges(edges: DataFrame) -> DataFrame:
    """Contract materialized edges ``a`` - ``b`` into stars within each partition.

    The components are unchanged, but ``connected_components`` converges in fewer steps.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = np.hstack(
            [
                np.zeros((2, 0), np.int64),
                *([batch["a"], batch["b"]] for batch in batches),
            ]
        )
        nodes, node_indices = np.unique(endpoints.ravel(), return_inverse=True)
        roots = nodes[
            find_local_roots(len(nodes), *node_indices.reshape(endpoints.shape))
        ]
        yield pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})

    return edges.repartition(edges.count() // _TASK_EDGES + 1).mapInArrow(
        contract_partition, "a long, b long"
    )


def find_local_roots(count: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Map nodes 0 to ``count`` - 1 to the smallest node in their component, given edges ``first`` - ``second``."""
    roots = np.arange(count)
    while (unmerged := roots[first] != roots[second]).any():
        first = roots[first[unmerged]]
        second = roots[second[unmerged]]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
