"""Connected components of nodes that are linked by shared keys.

Uses the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), so the iteration count grows logarithmically with the graph diameter. Between
iterations, each task contracts the edges in its partition, which eliminates most iterations.
An edge always points from a ``node`` to a smaller ``root``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from jobmart.operators.joins import lookup_join, salted_lookup, disable_broadcast
from jobmart.sources.scratch import compact_checkpoint

# Approximate number of edges a task contracts at a time, which bounds its memory use.
EDGES_PER_CHUNK = 500_000
# Each iteration roughly halves path lengths, so hitting this limit means a bug, not a large input.
MAX_ITERATIONS = 100


def _collapse_partitions(edges: DataFrame) -> DataFrame:
    """Contract partition-local components into stars rooted at their smallest nodes."""
    chunk_size = EDGES_PER_CHUNK

    # Nested functions are serialized by value, so executors do not need this package installed.
    def to_stars(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        chunk = pa.Table.from_batches(batches)
        nodes = (
            pa.chunked_array(chunk["node"].chunks + chunk["root"].chunks)
            .unique()
            .sort()
        )
        endpoints = np.stack(
            [pc.index_in(column, nodes).to_numpy() for column in chunk.columns]
        )
        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch(
            {"node": nodes.take(leaves), "root": nodes.take(root[leaves])}
        )

    def contract_edges(batches):
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += batch.num_rows
            if num_rows >= chunk_size:
                yield to_stars(buffer)
                buffer, num_rows = [], 0
        if num_rows:
            yield to_stars(buffer)

    # Rebalancing co-locates each node's edges while still splitting skewed partitions.
    return compact_checkpoint(
        edges.hint("rebalance", "node").mapInArrow(contract_edges, edges.schema)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node that its root points to, if any."""
    next_roots = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("onward")
    )
    joined = salted_lookup(edges, next_roots, ["root"], "left")
    return joined.select("node", coalesce("onward", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest root, and point its other roots at that one."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = lookup_join(edges, min_roots, ["node"])
    # Deduplicate here because duplicate edges may never land in the same chunk.
    return joined.select(source.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no leaf appears in more than one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("edges")
    )
    return degrees.filter((col("side") == 0) & (col("edges") > 1)).isEmpty()


def connected_components(memberships: DataFrame) -> DataFrame:
    """Find connected components in ``(node, key)`` rows, linking nodes that share a key.

    Returns ``(node, root)``, where ``root`` is the smallest node in the component. Roots and
    isolated nodes are omitted. Each key links its nodes to the smallest one rather than pairwise.
    ``memberships`` is read three times, so it should be cheap to compute.
    """
    shared_keys = (
        memberships.groupBy("key")
        .agg(F.min("node").alias("root"), F.max("node").alias("last"))
        .filter(col("root") != col("last"))
        .drop("last")
    )
    edges = salted_lookup(memberships, disable_broadcast(shared_keys), ["key"]).select(
        "node", "root"
    )
    edges = _collapse_partitions(edges.filter(col("node") != col("root")))
    for _ in range(MAX_ITERATIONS):
        if _is_star_forest(edges):
            return edges
        edges = _collapse_partitions(_small_star(_large_star(edges)))
    raise RuntimeError(f"the components did not settle in {MAX_ITERATIONS} passes")
