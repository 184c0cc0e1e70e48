"""Connected components and multi-source shortest paths in undirected graphs.

Both algorithms traverse many edges within a task, so long chains converge in a few iterations.
Each iteration is materialized to shared storage, which keeps query plans short and limits the cost
of a lost executor to one iteration. To handle skew, high-degree nodes only go through partial
aggregations or joins that can be split.
"""

from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from riskledger.operators.skew import skew_join, union_by_name
from riskledger.sources.scratch import materialize, materialize_counting

# Maximum Arrow batches a task holds in memory at a time (10,000 edges each by default).
BATCHES_AT_ONCE = 100

# Maximum edges a search holds in memory, at roughly 300 bytes each.
EDGES_PER_BLOCK = 2**19


def _find_local_components(edges: DataFrame, salt: str) -> DataFrame:
    """Map each ``node`` to a ``component``: the lowest-hash node reachable within any one task.

    A task only traverses the edges it holds. Each node reaches at least its neighbours, and
    reaches further when the edges are spread over fewer tasks.
    """

    def run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, BATCHES_AT_ONCE):
            # Index the nodes in hash order.
            edge_table = pa.Table.from_batches(batch_group)
            endpoints = pa.concat_arrays(
                edge_table["a"].chunks + edge_table["b"].chunks
            ).dictionary_encode()
            ranks = np.empty(len(endpoints.dictionary), np.int64)
            ranks[endpoints.indices] = np.concatenate(
                [edge_table["rank_a"], edge_table["rank_b"]]
            )
            rank_order = np.argsort(ranks)
            a, b = np.split(np.argsort(rank_order)[endpoints.indices], 2)

            # Link the higher root of each edge to the lower, then apply path compression.
            parent = np.arange(len(ranks))
            while (parent[a] != parent[b]).any():
                higher = np.maximum(parent[a], parent[b])
                lower = np.minimum(parent[a], parent[b])
                np.minimum.at(parent, higher, lower)
                while (parent != parent[parent]).any():
                    parent = parent[parent]

            nodes = endpoints.dictionary.take(rank_order)
            output_arrays = [
                nodes,
                nodes.take(parent),
                pa.array(ranks[rank_order][parent]),
            ]
            yield pa.record_batch(output_arrays, ["node", "reached", "rank"])

    id_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.withColumns(
            {
                f"rank_{endpoint}": xxhash64(lit(salt), endpoint)
                for endpoint in ("a", "b")
            }
        )
        .mapInArrow(run_union_find, f"node {id_type}, reached {id_type}, rank BIGINT")
        .groupBy("node")
        .agg(min_by("reached", "rank").alias("component"))
    )


def _contract_graph(edges: DataFrame) -> list[DataFrame]:
    """Contract the graph, returning one ``node`` to ``component`` mapping per iteration.

    Each remaining node merges into its lowest-hash reachable node, which removes at least a
    constant fraction of the nodes on average (Boegeholz, Brand and Todor, "In-database connected
    component analysis", 2020). The edges should be materialized, as they are read twice.
    """
    mappings: list[DataFrame] = []
    edge_count = None
    while edge_count != 0:
        mapping = materialize(
            _find_local_components(edges, f"pass {len(mappings)}"), "merge"
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = skew_join(
                edges, mapping.withColumnRenamed("node", endpoint), endpoint
            )
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
        contracted = edges.filter(col("a") != col("b")).select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges, edge_count = materialize_counting(
            contracted.distinct(), lit(True), "edges"
        )
    return mappings


def _with_ancestors(mappings: list[DataFrame]) -> DataFrame:
    """Return each ``node`` with the ``ancestors`` it was merged into, root first."""
    nodes = mappings[-1].select("node", array("component").alias("ancestors"))
    ancestors = array_append(coalesce("later", array()), col("component"))
    for mapping in reversed(mappings[:-1]):
        joined = skew_join(
            mapping, nodes.toDF("component", "later"), "component", "left"
        )
        nodes = joined.select("node", ancestors.alias("ancestors"))
    return nodes


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to a representative node of its ``component``."""
    nodes = _with_ancestors(_contract_graph(materialize(edges, "edges")))
    return nodes.select("node", col("ancestors")[0].alias("component"))


def _assign_blocks(edges: DataFrame) -> DataFrame:
    """Add a ``block`` id, co-locating edges that were contracted together early."""
    edges = materialize(edges, "edges")
    nodes = _with_ancestors(_contract_graph(edges.select("a", "b"))).toDF(
        "a", "ancestors"
    )
    block_id = call_function("div", monotonically_increasing_id(), lit(EDGES_PER_BLOCK))
    sorted_edges = skew_join(edges, nodes, "a").orderBy("ancestors", "a", "b")
    return materialize(
        sorted_edges.select(*edges.columns, block_id.alias("block")), "blocks"
    )


def _run_dijkstra_per_block(blocks: DataFrame, seeds: DataFrame) -> DataFrame:
    """Run Dijkstra's algorithm within each block, starting from the labels in ``seeds``."""

    def run_dijkstra(edges: pa.Table, block_seeds: pa.Table) -> pa.Table:
        adjacency = defaultdict(list)
        for a, b, length in zip(
            *(edges[name].to_pylist() for name in ("a", "b", "length"))
        ):
            adjacency[a].append((b, length))
            adjacency[b].append((a, length))
        block_seeds = block_seeds.select(["distance", "source", "node"])
        queue = sorted(zip(*block_seeds.to_pydict().values()))
        settled = {}
        while queue:
            distance, source, node = heappop(queue)
            if node not in settled:
                settled[node] = {"distance": distance, "source": source, "node": node}
                for neighbour, length in adjacency[node]:
                    if neighbour not in settled:
                        heappush(queue, (distance + length, source, neighbour))
        return pa.Table.from_pylist(list(settled.values()), block_seeds.schema)

    seeds = materialize(seeds, "seeds")
    active_blocks = blocks.join(seeds.select("block").distinct(), "block", "left_semi")
    schema = seeds.select("distance", "source", "node").schema
    return (
        active_blocks.groupBy("block")
        .cogroup(seeds.groupBy("block"))
        .applyInArrow(run_dijkstra, schema)
    )


def _select_best_labels(labels: DataFrame, *extra_cols: str) -> DataFrame:
    best_label = F.min(struct("distance", "source", *extra_cols)).alias("best")
    return labels.groupBy("node").agg(best_label).select("node", "best.*")


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its ``distance`` for every reachable ``node``.

    Ties are broken by lowest source id. The graph is partitioned into blocks of neighbouring edges,
    each searched within one task. Iteration is only needed where a path crosses blocks. Iterations
    update labels for boundary nodes only, and search only blocks where such a label improved.

    Args:
        edges: Endpoints ``a`` and ``b``, and a positive ``length``.
        sources: Distinct ``node`` values, with or without edges.
    """
    blocks = _assign_blocks(edges)
    node_blocks = blocks.select(
        explode(array("a", "b")).alias("node"), "block"
    ).distinct()
    node_blocks = materialize(node_blocks, "members")
    boundary_nodes = (
        node_blocks.groupBy("node").count().filter(col("count") > 1).select("node")
    )
    boundary_nodes, active_count = materialize_counting(
        boundary_nodes, lit(True), "borders"
    )

    initial_label = {"distance": lit(0).cast("long"), "source": col("node")}
    frontier = labels = materialize(sources.withColumns(initial_label), "labels")
    while active_count:
        block_labels = _run_dijkstra_per_block(
            blocks, skew_join(node_blocks, frontier, "node")
        )
        candidates = skew_join(block_labels, boundary_nodes, "node", "left_semi")
        # On a tie the existing label is kept, because false sorts before true.
        flagged_labels = [
            labels.withColumn("improved", lit(False)),
            candidates.withColumn("improved", lit(True)),
        ]
        labels, active_count = materialize_counting(
            _select_best_labels(union_by_name(flagged_labels), "improved"),
            col("improved"),
            "labels",
        )
        frontier = labels.filter("improved")
    return _select_best_labels(
        union_by_name(
            [
                labels,
                _run_dijkstra_per_block(blocks, skew_join(node_blocks, labels, "node")),
            ]
        )
    )
