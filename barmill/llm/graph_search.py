"""Approximate nearest neighbours by cosine similarity, using beam search on one global graph.

All queries traverse the graph together, with one Spark job per hop. Each query keeps a beam of its
best nodes so far and expands the newly added ones. Vectors are partitioned into blocks and queries
are routed to them, so neither the graph nor the queries are ever collected or broadcast. Skewed
blocks, such as those with an entry node that every query visits, are replicated across tasks.
"""

import logging
import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    dense_rank,
    explode,
    expr,
    flatten,
    lit,
    row_number,
    size,
    xxhash64,
)

from barmill.errors import SettingsError
from barmill.llm.arrays import lengths_to_offsets, find_run_offsets, to_list_array
from barmill.llm.nn_descent import (
    BLOCK_NODES,
    MIN_BLOCKS,
    BlockLayout,
    build_neighbour_graph,
    normalize_vectors,
)
from barmill.operators.joins import broadcast_if_small
from barmill.sources.tables import read_table
from barmill.workspace import materialize

DEGREE = 32
BEAM_WIDTH = 256
ENTRY_NODES = 32
RECALL_QUERIES = 200
QUERY_STRIDE = 50

# Approximate number of queries that one block replica handles per hop.
BLOCK_REQUESTS = 4096

_SCAN_QUERIES = 256
_SEARCH_RESULTS_TYPE = "array<struct<distance: double, node: long>>"

_log = logging.getLogger(__name__)


class GraphIndex(NamedTuple):
    """A nearest-neighbour graph index.

    ``nodes`` has one row per distinct ``vector``, with its adjacency list (``links``) and its
    smallest row ``ids``.
    """

    nodes: DataFrame
    n_nodes: int
    blocks: BlockLayout
    entries: list[int]
    k: int


def build_index(
    vectors: DataFrame,
    k: int = 5,
    degree: int = DEGREE,
    convergence_threshold: float = 0.3,
) -> GraphIndex:
    """Build a graph index over ``vec_id`` and ``embedding`` for top-``k`` search.

    Rows are skipped if the ID is null, or the vector is null, zero, or has a null or non-finite
    component. Shorter vectors are zero-padded. Identical vectors share a node, which stores only as
    many IDs as a search can return. Duplicate rows count once; other columns are ignored.
    """
    if k < 1 or degree < 2:
        raise SettingsError("A search needs k of at least 1 and a degree of at least 2")
    id_window = Window.partitionBy("vector").orderBy("id")
    nodes = materialize(
        _filter_valid_vectors(vectors)
        .withColumn("place", dense_rank().over(id_window))
        .filter(f"place <= {k + 1}")
        .groupBy("vector")
        .agg(F.min("id").alias("least"), collect_set("id").alias("ids"))
        .select(col("least").alias("node"), "vector", "ids")
    )
    n_nodes, dimensions = nodes.agg(count("*"), F.max(size("vector"))).first()
    blocks = BlockLayout(
        max(MIN_BLOCKS, math.ceil(n_nodes / BLOCK_NODES)), dimensions or 1
    )
    adjacency = build_neighbour_graph(
        nodes, n_nodes, blocks, degree, convergence_threshold
    )
    graph = nodes.join(adjacency, "node", "left").withColumn(
        "links", coalesce("links", array())
    )
    entry_nodes = nodes.select("node").orderBy(xxhash64("node")).take(ENTRY_NODES)
    return GraphIndex(
        materialize(graph), n_nodes, blocks, [row.node for row in entry_nodes], k
    )


def search(
    index: GraphIndex,
    queries: DataFrame,
    beam: int = BEAM_WIDTH,
    block_requests: int = BLOCK_REQUESTS,
) -> DataFrame:
    """Find the approximate nearest neighbours of each valid query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. ``queries`` has the same columns as
    the indexed table; a query never matches the row with its own ID. ``score`` is the cosine
    similarity of the original vectors in double precision, with ties broken by the smaller ID.

    Each search starts at the entry nodes and, if the query vector is indexed, at that node. It
    stops when a hop leaves the top ``k`` and seven eighths of a full beam unchanged.
    ``block_requests`` limits task memory usage and does not affect the result.
    """
    beam = max(beam, index.k + 1)
    entry_nodes = lit(index.entries).cast("array<long>")
    self_and_neighbours = coalesce(array_append("links", col("node")), array())
    states = materialize(
        _deduplicate_queries(queries)
        .join(index.nodes, "vector", "left")
        .select(
            "query_id",
            "vector",
            array().cast(_SEARCH_RESULTS_TYPE).alias("beam"),
            concat(entry_nodes, self_and_neighbours).alias("candidates"),
        )
    )
    converged, n_active = [], states.count()
    while True:
        request_limit = block_requests if n_active > block_requests else None
        states = materialize(_beam_search_step(index, states, beam, request_limit))
        converged.append(states.filter("size(frontier) = 0"))
        active = states.filter("size(frontier) > 0")
        n_active = active.count()
        if not n_active:
            break
        candidates = (
            active.select("query_id", explode("frontier").alias("node"))
            .join(index.nodes.select("node", "links"), "node")
            .groupBy("query_id")
            .agg(flatten(collect_list("links")).alias("candidates"))
        )
        states = active.drop("frontier").join(candidates, "query_id", "left")

    top_k_expr = f"filter(beam, one -> one.distance <= coalesce(get(beam, {index.k}).distance, 2))"
    return _rank_top_k(
        index,
        reduce(DataFrame.union, converged).selectExpr(
            "query_id", f"inline({top_k_expr})"
        ),
    )


def exact_search(index: GraphIndex, queries: DataFrame, max_queries: int) -> DataFrame:
    """Compute ground truth for ``search`` by brute force on a deterministic sample of queries."""
    sample = (
        _deduplicate_queries(queries)
        .orderBy(xxhash64("query_id"))
        .limit(max_queries)
        .toArrow()
    )
    dimensions = index.blocks.dimensions
    top_n = index.k + 1
    query_ids = np.asarray(sample["query_id"])
    query_vectors = normalize_vectors(sample["vector"], dimensions)

    def scan_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = (
                -query_vectors @ normalize_vectors(batch["vector"], dimensions).T
            )
            nearest = np.argsort(distances)[:, :top_n]
            yield pa.record_batch(
                {
                    "query_id": np.repeat(query_ids, nearest.shape[1]),
                    "distance": np.take_along_axis(distances, nearest, axis=1).ravel(),
                    "node": np.asarray(batch["node"])[nearest].ravel(),
                }
            )

    rank_window = Window.partitionBy("query_id").orderBy("distance", "node")
    candidates = (
        index.nodes.select("node", "vector")
        .mapInArrow(scan_nodes, "query_id long, distance double, node long")
        .withColumn("place", row_number().over(rank_window))
    )
    return _rank_top_k(index, candidates.filter(f"place <= {top_n}"))


def blocked_scan(
    index: GraphIndex, queries: DataFrame, block_requests: int = BLOCK_REQUESTS
) -> DataFrame:
    """Scan every block for every query and return exact neighbours in the schema of ``search``."""
    blocks, top_n = index.blocks, index.k + 1

    def scan_block(requests: pa.Table, nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("node")
        node_ids = np.asarray(nodes["node"])
        node_vectors = normalize_vectors(nodes["vector"], blocks.dimensions)
        results = [(node_ids[:0], np.zeros(0), node_ids[:0])]
        for batch in requests.to_batches(_SCAN_QUERIES):
            distances = (
                -normalize_vectors(batch["vector"], blocks.dimensions) @ node_vectors.T
            )
            nearest = np.argsort(distances, kind="stable")[:, :top_n]
            query_ids = np.repeat(np.asarray(batch["query_id"]), nearest.shape[1])
            nearest_distances = np.take_along_axis(distances, nearest, axis=1)
            results.append(
                (query_ids, nearest_distances.ravel(), node_ids[nearest].ravel())
            )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "distance", "node"]
        )

    all_blocks = expr(f"explode(sequence(0L, {blocks.count - 1}L))")
    requests = materialize(_deduplicate_queries(queries)).withColumn(
        "block", all_blocks
    )
    vectors = index.nodes.select("node", "vector", blocks.of_column("node"))
    requests, vectors = _split_skewed_blocks(requests, vectors, blocks, block_requests)
    rank_window = Window.partitionBy("query_id").orderBy("distance", "node")
    candidates = (
        requests.groupBy("block")
        .cogroup(vectors.groupBy("block"))
        .applyInArrow(scan_block, "query_id long, distance double, node long")
        .withColumn("place", row_number().over(rank_window))
    )
    return _rank_top_k(index, candidates.filter(f"place <= {top_n}"))


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of exact neighbours retrieved, counting equally close results as hits."""
    expected = ground_truth.groupBy("query_id").agg(
        F.min("score").alias("least"), count("*").alias("n")
    )
    hits, total = (
        expected.join(results, "query_id", "left")
        .groupBy("query_id", "n")
        .agg(expr("count_if(score >= least - 1e-12) AS hits"))
        .agg(F.sum("hits"), F.sum("n"))
        .first()
    )
    return hits / total if total else 1.0


def search_with_min_recall(
    index: GraphIndex,
    queries: DataFrame,
    min_recall: float = 0.93,
    beam: int = BEAM_WIDTH,
    recall_queries: int = RECALL_QUERIES,
) -> DataFrame:
    """Run ``search``, doubling the beam width until a query sample reaches ``min_recall``.

    Nodes without incoming edges, which are common in large clusters of near-identical vectors, are
    unreachable at any beam width. If widening the beam stops improving recall, all queries fall
    back to ``blocked_scan``.
    """
    ground_truth = materialize(exact_search(index, queries, recall_queries))
    previous_recall = -1.0
    while True:
        results = materialize(search(index, queries, beam))
        recall = compute_recall(results, ground_truth)
        _log.info("A beam of %d gives a recall of %.3f", beam, recall)
        if recall >= min_recall:
            return results
        if recall <= previous_recall or beam >= index.n_nodes:
            _log.warning("Recall stays at %.3f; all nodes are scanned instead", recall)
            return materialize(blocked_scan(index, queries))
        beam, previous_recall = 2 * beam, recall


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return vectors.selectExpr(
        "CAST(vec_id AS long) AS id", "CAST(embedding AS array<double>) AS vector"
    ).filter(f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    return (
        _filter_valid_vectors(queries)
        .groupBy("id")
        .agg(F.min("vector"))
        .toDF("query_id", "vector")
    )


def _beam_search_step(
    index: GraphIndex, states: DataFrame, beam: int, block_requests: int | None
) -> DataFrame:
    """Score each query's ``candidates`` by block, then update its ``beam`` and ``frontier``.

    ``block_requests`` is None when there are too few active queries to overload any block.
    """
    blocks = index.blocks

    def route_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                yield _build_block_requests(batch.slice(row_idx, 1), blocks)

    def score_block(requests: pa.Table, nodes: pa.Table) -> pa.Table:
        return _score_candidates(
            requests, nodes.sort_by("node"), blocks.dimensions, beam
        )

    requests = states.selectExpr(
        "query_id",
        "vector",
        f"coalesce(get(beam, {beam - 1}).distance, 2D) AS to_beat",
        "candidates",
        "beam.node AS known",
    ).mapInArrow(
        route_candidates,
        "query_id long, vector array<double>, to_beat double, block long, nodes array<long>",
    )
    vectors = index.nodes.select("node", "vector", blocks.of_column("node"))
    if block_requests:
        requests, vectors = _split_skewed_blocks(
            materialize(requests), vectors, blocks, block_requests
        )
    scored_candidates = (
        requests.groupBy("block")
        .cogroup(vectors.groupBy("block"))
        .applyInArrow(score_block, f"query_id long, found {_SEARCH_RESULTS_TYPE}")
        .groupBy("query_id")
        .agg(flatten(collect_list("found")).alias("found"))
    )
    is_active = f"""size(merged) < {beam} OR 8 * size(new) > {beam}
        OR arrays_overlap(new, slice(merged.node, 1, {index.k + 1}))"""
    return (
        states.join(scored_candidates, "query_id", "left")
        .withColumn(
            "merged", expr(f"slice(sort_array(beam || nvl(found, array())), 1, {beam})")
        )
        .withColumn("new", expr("array_except(merged.node, beam.node)"))
        .selectExpr(
            "query_id",
            "vector",
            "merged AS beam",
            f"IF({is_active}, new, array()) AS frontier",
        )
    )


def _split_skewed_blocks(
    requests: DataFrame, vectors: DataFrame, blocks: BlockLayout, block_requests: int
) -> tuple[DataFrame, DataFrame]:
    """Salt the block key to spread requests across replicas, each with its own block ID."""
    n_replicas = ceil(count("*") / block_requests).alias("copies")
    replica_counts = broadcast_if_small(requests.groupBy("block").agg(n_replicas))

    def salt_blocks(df: DataFrame, salt_expr: str) -> DataFrame:
        salted = df.join(replica_counts, "block").withColumn("copy", expr(salt_expr))
        block_id = col("block") + col("copy") * blocks.count
        return salted.withColumn("block", block_id).select(df.columns)

    return (
        salt_blocks(requests, "pmod(xxhash64(query_id), copies)"),
        salt_blocks(vectors, "explode(sequence(0L, copies - 1))"),
    )


def _build_block_requests(state: pa.RecordBatch, blocks: BlockLayout) -> pa.RecordBatch:
    """Group a query's candidates into one request per block, skipping nodes already in its beam."""
    nodes = np.sort(np.asarray(state["candidates"].flatten()))
    nodes = nodes[find_run_offsets(nodes)[:-1]]
    nodes = nodes[~np.isin(nodes, np.asarray(state["known"].flatten()))]
    nodes = nodes[np.argsort(blocks.of_nodes(nodes), kind="stable")]
    block_ids = blocks.of_nodes(nodes)
    offsets = find_run_offsets(block_ids)
    return (
        state.select(["query_id", "vector", "to_beat"])
        .take(np.zeros(len(offsets) - 1, int))
        .append_column("block", pa.array(block_ids[offsets[:-1]]))
        .append_column("nodes", to_list_array(nodes, offsets))
    )


def _score_candidates(
    requests: pa.Table, nodes: pa.Table, dimensions: int, beam: int
) -> pa.Table:
    """Return the nodes in a block that qualify for each request's beam.

    Distance is negative cosine similarity.
    """
    node_ids = np.asarray(nodes["node"])
    node_vectors = normalize_vectors(nodes["vector"], dimensions)
    query_vectors = normalize_vectors(requests["vector"], dimensions)
    results = [(np.zeros(0), node_ids[:0])]
    for query_vector, max_distance, candidates in zip(
        query_vectors, np.asarray(requests["to_beat"]), requests["nodes"]
    ):
        candidates = np.asarray(candidates.values)
        distances = -np.einsum(
            "ij,j", node_vectors[np.searchsorted(node_ids, candidates)], query_vector
        )
        selected = np.flatnonzero(distances <= max_distance)
        selected = selected[np.argsort(distances[selected], kind="stable")[:beam]]
        results.append((distances[selected], candidates[selected]))
    fields = [np.concatenate(field) for field in zip(*results)]
    entries = pa.StructArray.from_arrays(fields, ["distance", "node"])
    offsets = lengths_to_offsets([len(distances) for distances, _ in results[1:]])
    return pa.table(
        {"query_id": requests["query_id"], "found": to_list_array(entries, offsets)}
    )


def _rank_top_k(index: GraphIndex, candidates: DataFrame) -> DataFrame:
    """Expand nodes to vector IDs and keep the top ``k`` per query, excluding self-matches."""
    rank_window = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (
        candidates.join(
            index.nodes.select("node", explode("ids").alias("vec_id")), "node"
        )
        .filter("vec_id != query_id")
        .withColumn("rank", row_number().over(rank_window))
        .filter(f"rank <= {index.k}")
        .selectExpr("query_id", "rank", "vec_id", "0 - distance AS score")
    )


def nearest_neighbours_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each ID divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_with_min_recall(
        build_index(vectors), vectors.filter(f"vec_id % {QUERY_STRIDE} = 0")
    )
