"""Approximate nearest neighbours of unit vectors by cosine similarity.

Each vector is assigned to the cells with the highest-scoring centroids, and vectors in the same
cell are compared pairwise. There is one comparison pass and a fixed number of cells per vector, so
the shuffle grows linearly with the input. The cell size is tuned to the smallest that reaches the
target recall on a sample. Every vector is included, and similarities are always exact.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, row_number, size

from barmill.functions.matrices import to_array_column, stack_vectors

BLOCK_ROWS = 256
CELLS_PER_VECTOR = 32
TARGET_RECALL = 0.95
TILE_BYTES = 16 * 1024 * 1024

# Size of the sample that centroids are drawn from, and approximate probe count for measuring recall.
SAMPLE_BYTES = 16 * 1024 * 1024
NUM_PROBE_VECTORS = 512

# Cell sizes are estimated from a sample. Cells over the skew factor times the target size are split.
_CELL_SIZE_SAMPLE_ROWS = 2048
_CELL_SKEW_FACTOR = 4

_MIN_TASK_ROWS = 1000
_TASK_BYTES = 128 * 1024 * 1024
_SCORE_BATCH_SIZE = 500_000
_PAIR_SCHEMA = "id string, neighbour string, similarity double"

log = logging.getLogger(__name__)


def find_nearest_neighbours(
    vectors: DataFrame,
    count: int,
    *,
    block_rows: int = BLOCK_ROWS,
    recall: float = TARGET_RECALL,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Find up to ``count`` approximate nearest neighbours for each ``id`` with a unit ``vector``.

    Returns ``id``, ``place``, ``neighbour`` and ``similarity``. Cells start at about ``block_rows``
    vectors and double in size until a sample reaches the target ``recall``. Cells larger than
    ``tile_bytes`` are split into blocks that are compared pairwise, which adds replication but
    loses no candidate pairs. The input is read several times, so it should be materialized.
    """
    vectors = vectors.filter("id IS NOT NULL").selectExpr(
        "id", "CAST(vector AS array<double>) AS vector", "xxhash64(id) AS key"
    )
    num_vectors, dim = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    row_bytes = 8 * (dim or 1)
    cell_rows = max(block_rows, 4 * count)
    if num_vectors <= cell_rows:
        assignments = vectors.withColumn("meeting", lit(0))
    else:
        sample = _sample_vectors(
            vectors,
            num_vectors,
            max(NUM_PROBE_VECTORS, SAMPLE_BYTES // row_bytes),
            seed=1,
        )
        probes = _sample_vectors(vectors, num_vectors, NUM_PROBE_VECTORS, seed=2)
        ground_truth = _find_exact_neighbours(vectors, probes, count)
        cells = _fit_cells_for_recall(
            stack_vectors(sample["vector"]),
            probes,
            ground_truth,
            num_vectors,
            cell_rows,
            recall,
        )
        assignments = _assign_to_cells(vectors, cells)
        cell_rows = cells.rows

    num_blocks = math.ceil(cell_rows * row_bytes / tile_bytes)
    # Replicated vectors compress very well, so fix the partition count to stop AQE coalescing.
    shuffle_partitions = int(
        vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shuffle_rows = num_vectors * (CELLS_PER_VECTOR + 1) * num_blocks
    num_partitions = max(
        min(shuffle_partitions, shuffle_rows // _MIN_TASK_ROWS),
        shuffle_rows * row_bytes // _TASK_BYTES + 1,
    )
    pairs = (
        _generate_candidates(assignments, count, num_blocks, num_partitions)
        # One shuffle of the candidate pairs serves both the aggregation and the ranking.
        .repartition(num_partitions, "id")
        .groupBy("id", "neighbour")
        .agg(F.max("similarity").alias("similarity"))
    )
    return _rank_top_k(pairs, count).select("id", "place", "neighbour", "similarity")


@dataclass(frozen=True)
class _Cells:
    """Cells of about ``rows`` vectors each, plus a final catch-all cell split into random slices."""

    rows: int
    mean: np.ndarray
    centres: np.ndarray
    slices: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_vectors: int, cell_rows: int) -> "_Cells":
        mean = sample.mean(axis=0)
        centroids = (
            sample[: math.ceil(num_vectors * CELLS_PER_VECTOR / cell_rows)] - mean
        )
        subsample = sample[-_CELL_SIZE_SAMPLE_ROWS:] - mean
        # Equalize score variance so centroids along a common trend are not assigned more vectors.
        score_std = np.concatenate(
            [scores.std(axis=1) for _, scores in _scores(centroids, subsample)]
        )
        centroids /= np.maximum(score_std, 1e-30)[:, None]
        cell_counts = np.bincount(
            _find_nearest_centroids(subsample, centroids).ravel(),
            minlength=len(centroids),
        )
        slice_counts = np.ceil(
            cell_counts * num_vectors / len(subsample) / (_CELL_SKEW_FACTOR * cell_rows)
        )
        return cls(
            cell_rows,
            mean,
            centroids,
            np.append(slice_counts, num_vectors // cell_rows).clip(1).astype(np.uint64),
        )

    def meetings(self, vectors: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return one row of bucket IDs per vector. Each ID encodes a cell and a slice within it."""
        nearest = _find_nearest_centroids(
            stack_vectors(vectors["vector"]) - self.mean, self.centres
        )
        cell_ids = np.column_stack(
            [nearest, np.full(len(nearest), len(self.centres))]
        ).astype(np.uint64)
        # Salt the hash per cell, so vectors separated in one cell can share a slice in another.
        salts = np.random.default_rng(0).integers(
            2**64, size=len(self.slices), dtype=np.uint64
        )
        hashes = (
            np.asarray(vectors["key"]).view(np.uint64)[:, None] * salts[cell_ids] >> 32
        )
        return ((cell_ids << 32) + hashes % self.slices[cell_ids]).astype(np.int64)


def _fit_cells_for_recall(
    sample: np.ndarray,
    probes: pa.Table,
    ground_truth: pa.Table,
    num_vectors: int,
    cell_rows: int,
    target_recall: float,
) -> _Cells:
    # Duplicate vectors share the same cells and are interchangeable neighbours, so count as hits.
    is_duplicate = np.asarray(ground_truth["similarity"]) >= 1
    while True:
        cells = _Cells.fit(sample, num_vectors, cell_rows)
        probe_buckets = cells.meetings(probes)[np.asarray(ground_truth["id"])]
        neighbour_buckets = cells.meetings(ground_truth)
        recall = np.mean(
            is_duplicate
            | (probe_buckets[:, :, None] == neighbour_buckets[:, None, :]).any(
                axis=(1, 2)
            )
        )
        log.debug(
            "In cells of %d rows, the probes meet %.3f of their true neighbours",
            cell_rows,
            recall,
        )
        if recall >= target_recall or cell_rows >= num_vectors:
            return cells
        cell_rows *= 2


def _sample_vectors(
    vectors: DataFrame, num_vectors: int, sample_size: int, seed: int
) -> pa.Table:
    """Sample about ``sample_size`` vectors in hash order, independent of input partitioning."""
    return (
        vectors.filter(f"pmod(xxhash64(id, {seed}), {num_vectors}) < {sample_size}")
        .toArrow()
        .sort_by("key")
    )


def _find_exact_neighbours(
    vectors: DataFrame, probes: pa.Table, count: int
) -> pa.Table:
    """Find each probe's nearest neighbours by brute force, with the probe's row index as ``id``."""
    probe_vectors = stack_vectors(probes["vector"])
    probe_keys = np.asarray(probes["key"])

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = stack_vectors(batch["vector"]), np.asarray(batch["key"])
            probe_idx, neighbour_idx, similarity = _find_top_k_neighbours(
                probe_vectors, probe_keys, *candidates, count
            )
            columns = [
                pa.array(probe_idx),
                pa.array(similarity),
                *batch.take(neighbour_idx).columns,
            ]
            yield pa.record_batch(
                columns, ["id", "similarity", "neighbour", "vector", "key"]
            )

    schema = "id bigint, similarity double, neighbour string, vector array<double>, key bigint"
    return _rank_top_k(vectors.mapInArrow(search_batches, schema), count).toArrow()


def _assign_to_cells(vectors: DataFrame, cells: _Cells) -> DataFrame:
    """Replicate each vector once per assigned bucket, with the bucket ID in ``meeting``."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [*batch.columns, to_array_column(cells.meetings(batch))]
            yield pa.record_batch(columns, [*batch.schema.names, "meetings"])

    schema = "id string, vector array<double>, key bigint, meetings array<bigint>"
    assignments = vectors.mapInArrow(assign_buckets, schema)
    return assignments.selectExpr("id", "vector", "key", "explode(meetings) AS meeting")


def _generate_candidates(
    assignments: DataFrame, count: int, num_blocks: int, num_partitions: int
) -> DataFrame:
    """Return each vector's top ``count`` neighbours within each bucket and pair of blocks."""

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        id_codes = np.asarray(tile["id"].combine_chunks().dictionary_encode().indices)
        unique_idx = np.unique(id_codes, return_index=True)[1]
        ids = tile["id"].take(unique_idx)
        vectors = stack_vectors(tile["vector"])[unique_idx]
        query_idx, neighbour_idx, similarity = _find_top_k_neighbours(
            vectors, unique_idx, vectors, unique_idx, count
        )
        return pa.table(
            {
                "id": ids.take(query_idx),
                "neighbour": ids.take(neighbour_idx),
                "similarity": similarity,
            }
        )

    block_expr = f"pmod(key, {num_blocks})"
    return (
        assignments.withColumn("other", expr(f"explode(sequence(0, {num_blocks - 1}))"))
        .withColumn(
            "tile",
            expr(
                f"least({block_expr}, other) * {num_blocks} + greatest({block_expr}, other)"
            ),
        )
        .drop("other")
        .repartition(num_partitions, "meeting", "tile")
        .groupBy("meeting", "tile")
        .applyInArrow(search_tile, _PAIR_SCHEMA)
    )


def _scores(
    queries: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the dot products of all queries with all candidates, one batch of queries at a time."""
    batch_size = max(1, _SCORE_BATCH_SIZE // len(candidates))
    for start in range(0, len(queries), batch_size):
        rows = slice(start, start + batch_size)
        yield rows, queries[rows] @ candidates.T


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    k = min(CELLS_PER_VECTOR, len(centroids))
    nearest = np.empty((len(vectors), k), dtype=np.int64)
    for rows, scores in _scores(vectors, centroids):
        nearest[rows] = np.argpartition(scores, -k)[:, -k:]
    return nearest


def _find_top_k_neighbours(
    queries: np.ndarray,
    keys: np.ndarray,
    candidates: np.ndarray,
    candidate_keys: np.ndarray,
    count: int,
) -> tuple[np.ndarray, ...]:
    """Return row indices and similarities of each query's top candidates, excluding its own key."""
    nearest = np.empty((len(queries), count), dtype=np.int64)
    similarity = np.empty(nearest.shape)
    for rows, scores in _scores(queries, candidates):
        scores[keys[rows, None] == candidate_keys] = -np.inf
        row_idx = np.arange(len(scores))
        for rank in range(count):
            best_idx = scores.argmax(axis=1)
            nearest[rows, rank], similarity[rows, rank] = (
                best_idx,
                scores[row_idx, best_idx],
            )
            scores[row_idx, best_idx] = -np.inf
    query_idx, rank = np.nonzero(similarity > -np.inf)
    # Round so that a pair scores the same in every bucket and ties are preserved.
    return (
        query_idx,
        nearest[query_idx, rank],
        np.round(similarity[query_idx, rank], 12),
    )


def _rank_top_k(pairs: DataFrame, count: int) -> DataFrame:
    rank_window = Window.partitionBy("id").orderBy(desc("similarity"), "neighbour")
    return pairs.withColumn("place", row_number().over(rank_window)).filter(
        f"place <= {count}"
    )
