"""Approximate k-nearest-neighbour graph construction with NN-descent.

Implements Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic
Similarity Measures" (2011): a neighbour of a neighbour is likely to be a neighbour. Each iteration
joins every node's neighbours with their vectors, compares them pairwise, and merges the better
pairs into the graph. Nodes are hash-partitioned into blocks of bounded size, so a vector is
shuffled to a block only once, however many nodes there need it. Vectors are quantized to int8.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    collect_set,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from barmill.llm.arrays import (
    from_lists,
    positions_in_row,
    row_indices,
    find_run_offsets,
    to_list_array,
)
from barmill.workspace import materialize

BLOCK_NODES = 4096
MIN_BLOCKS = 16

# A node's initial neighbours are the nearest in two random groups of at most this many nodes.
INITIAL_GROUP_NODES = 1024

# The prime and factor of a multiplicative hash that Spark and numpy can both compute.
_PRIME, _FACTOR = 2**31 - 1, 742_938_285

_MAX_BUFFERED_PAIRS = 500_000
_NEIGHBOUR_LIST_SCHEMA = "node long, neighbours array<long>, scores array<float>"


class BlockLayout(NamedTuple):
    """The hash partitioning of nodes into blocks, and the padded length of their vectors."""

    count: int
    dimensions: int

    def of_column(self, name: str) -> Column:
        return (pmod(name, lit(_PRIME)) * _FACTOR % _PRIME % self.count).alias("block")

    def of_nodes(self, nodes: np.ndarray) -> np.ndarray:
        return nodes % _PRIME * _FACTOR % _PRIME % self.count


class Pairs(NamedTuple):
    """Scored edges of the graph."""

    nodes: np.ndarray
    neighbours: np.ndarray
    scores: np.ndarray

    @classmethod
    def of_lists(cls, table: pa.Table) -> "Pairs":
        neighbours, bounds = from_lists(table["neighbours"])
        nodes = np.repeat(np.asarray(table["node"]), np.diff(bounds))
        return cls(nodes, neighbours, from_lists(table["scores"])[0])

    @classmethod
    def best_of(cls, parts: list["Pairs"], degree: int) -> "Pairs":
        """Keep each node's top ``degree`` distinct neighbours, by node then descending score."""
        nodes, neighbours, scores = map(np.concatenate, zip(*parts))
        order = np.lexsort((-scores, neighbours, nodes))
        order = order[find_run_offsets(nodes[order], neighbours[order])[:-1]]
        order = order[np.lexsort((-scores[order], nodes[order]))]
        order = order[positions_in_row(find_run_offsets(nodes[order])) < degree]
        return cls(nodes[order], neighbours[order], scores[order])

    def as_lists(self, nodes: np.ndarray) -> dict:
        """Build adjacency lists for ``nodes``, which must be sorted and cover ``self.nodes``."""
        bounds = np.append(np.searchsorted(self.nodes, nodes), len(self.nodes))
        neighbours = to_list_array(self.neighbours, bounds)
        scores = to_list_array(self.scores, bounds)
        return {"node": nodes, "neighbours": neighbours, "scores": scores}


def normalize_vectors(
    column: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision, truncated or padded to ``dimensions``."""
    values, bounds = from_lists(column)
    matrix = np.zeros((len(column), max(dimensions, np.diff(bounds).max(initial=1))))
    matrix[row_indices(bounds), positions_in_row(bounds)] = values
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dimensions]


def build_neighbour_graph(
    nodes: DataFrame, n_nodes: int, blocks: BlockLayout, degree: int, tolerance: float
) -> DataFrame:
    """Find up to ``2 * degree`` forward and reverse ``links`` for each ``node`` with a ``vector``.

    Converges once an iteration replaces at most a ``tolerance`` fraction of the edges.
    """
    graph = materialize(_init_graph(nodes, blocks.dimensions))
    group_size = min(INITIAL_GROUP_NODES, max(n_nodes / MIN_BLOCKS, 2 * degree))
    n_groups = max(1, math.ceil(n_nodes / group_size))
    hubs = [
        pmod(xxhash64("node", lit(n)), lit(n_groups)) + n * n_groups for n in range(2)
    ]
    neighbourhoods = graph.select(explode(array(hubs)).alias("hub"), "node")
    while True:
        graph = materialize(_refine_graph(graph, neighbourhoods, blocks, degree))
        neighbourhoods = _build_neighbourhoods(graph, degree)
        n_changed, n_edges = graph.agg(
            F.sum("changed"), F.sum(size("neighbours"))
        ).first()
        if (n_changed or 0) <= tolerance * (n_edges or 0):
            links = neighbourhoods.groupBy("hub").agg(
                collect_set("node").alias("links")
            )
            return links.withColumnRenamed("hub", "node")


def _init_graph(nodes: DataFrame, dimensions: int) -> DataFrame:
    """Create a graph with no edges. ``code`` is the vector's direction quantized to int8."""

    def quantize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = normalize_vectors(batch["vector"], dimensions)
            codes = np.rint(
                127 * vectors / np.abs(vectors).max(axis=1, keepdims=True)
            ).astype(np.int8)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "code": pa.array(map(bytes, codes), pa.binary()),
                }
            )

    quantized = nodes.select("node", "vector").mapInArrow(
        quantize, "node long, code binary"
    )
    return quantized.selectExpr(
        "*",
        "CAST(array() AS array<long>) AS neighbours",
        "CAST(array() AS array<float>) AS scores",
    )


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Pair each ``hub`` node with its neighbours and its top ``degree`` reverse neighbours.

    Each task limits reverse neighbours before the shuffle, so a high in-degree node is not a hot key.
    """
    edges = graph.select("node", inline(arrays_zip("neighbours", "scores")))
    window = Window.partitionBy("neighbours").orderBy(desc("scores"), "node")
    reverse = edges.withColumn("place", row_number().over(window)).filter(
        f"place <= {degree}"
    )
    bidirectional = reverse.select("neighbours", "node").union(
        edges.select("node", "neighbours")
    )
    return bidirectional.toDF("hub", "node")


def _refine_graph(
    graph: DataFrame, neighbourhoods: DataFrame, blocks: BlockLayout, degree: int
) -> DataFrame:
    """Run one iteration: pair up nodes that share a hub and keep each node's top neighbours."""

    def generate_candidates(block: pa.Table) -> pa.Table:
        pairs = _local_joins(block.sort_by("node"), degree)
        return pa.table(pairs.as_lists(np.unique(pairs.nodes)))

    def merge(current: pa.Table, candidates: pa.Table) -> pa.Table:
        current = current.sort_by("node")
        nodes = np.asarray(current["node"])
        current_pairs = Pairs.of_lists(current)
        merged = Pairs.best_of(
            [current_pairs, Pairs.of_lists(candidates)], degree
        ).as_lists(nodes)
        new_and_old = zip(
            merged["neighbours"].to_numpy(False), current["neighbours"].to_numpy()
        )
        n_changed = [
            len(set(new.tolist()) - set(old.tolist())) for new, old in new_and_old
        ]
        return pa.table(merged | {"code": current["code"], "changed": n_changed})

    threshold = expr(f"coalesce(get(scores, {degree - 1}), -2F) AS to_beat")
    candidates = (
        neighbourhoods.groupBy("node", blocks.of_column("hub"))
        .agg(collect_set("hub").alias("hubs"))
        .join(graph.select("node", "code", threshold), "node")
        .groupBy("block")
        .applyInArrow(generate_candidates, _NEIGHBOUR_LIST_SCHEMA)
    )
    graph_blocks, candidate_blocks = (
        df.select("*", blocks.of_column("node")).groupBy("block")
        for df in (graph, candidates)
    )
    return graph_blocks.cogroup(candidate_blocks).applyInArrow(
        merge, f"{_NEIGHBOUR_LIST_SCHEMA}, code binary, changed long"
    )


def _local_joins(block: pa.Table, degree: int) -> Pairs:
    """Score the node pairs at each hub in a block and keep those that improve a neighbour list."""
    nodes = np.asarray(block["node"])
    thresholds = np.asarray(block["to_beat"])
    codes = np.frombuffer(b"".join(block["code"].to_pylist()), np.int8).reshape(
        len(nodes), -1
    )
    hubs, bounds = from_lists(block["hubs"])
    by_hub = np.argsort(hubs, kind="stable")
    rows = row_indices(bounds)[by_hub]

    candidates, n_buffered = [], 0
    for start, end in pairwise(find_run_offsets(hubs[by_hub])):
        hub_rows = rows[start:end]
        vectors = codes[hub_rows].astype(np.float32)
        dot_products = vectors @ vectors.T
        norms = np.sqrt(dot_products.diagonal())
        scores = dot_products / (norms[:, None] * norms)
        np.fill_diagonal(scores, -2)
        improves = scores > thresholds[hub_rows, None]
        if len(hub_rows) > 2 * degree:
            improves &= scores >= np.partition(scores, -degree)[:, -degree, None]
        src, dst = np.nonzero(improves)
        candidates.append(
            Pairs(nodes[hub_rows[src]], nodes[hub_rows[dst]], scores[src, dst])
        )
        n_buffered += len(src)
        if n_buffered > _MAX_BUFFERED_PAIRS:
            candidates = [Pairs.best_of(candidates, degree)]
            n_buffered = 0
    return Pairs.best_of(candidates, degree)
