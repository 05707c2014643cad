"""Return correlations between instruments in the same peer group.

To avoid a self-join on daily rows, each instrument's returns are collected into one row and large
groups are split into blocks. Each pair of blocks (a tile) is correlated in one task using matrix
multiplication, so memory per task is bounded regardless of peer group size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql.functions import desc, expr, row_number

from barmill.analytics.returns import (
    DAILY_RETURNS_SQL,
    MIN_RETURNS,
    daily_returns,
    collect_return_series,
)
from barmill.functions.matrices import flatten_array_column, build_return_matrix
from barmill.operators.components import connected_components, find_component_roots
from barmill.operators.joins import join_lookup
from barmill.sources.tables import read_table

BLOCK_ROWS = 500
MIN_LINK_CORRELATION = 0.6

# Below this fraction of the sum of squares, a one-pass variance suffers catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def peer_correlations(
    bars: DataFrame, instruments: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute the Pearson correlation of each pair of peers over the days both have a return.

    Pairs are excluded if they have too few shared days or either series is constant on those days.
    """

    def correlate_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("isin")
        idx_a, idx_b, shared_days, correlation = _tile_correlations(tile)
        return pa.table(
            {
                "isin_a": tile["isin"].take(np.minimum(idx_a, idx_b)),
                "isin_b": tile["isin"].take(np.maximum(idx_a, idx_b)),
                "peer_group_id": tile["peer_group_id"].take(idx_a),
                "shared_days": shared_days,
                "correlation": correlation,
            }
        )

    return _group_into_tiles(bars, instruments, block_rows).applyInArrow(
        correlate_tile,
        "isin_a string, isin_b string, peer_group_id bigint, shared_days int, correlation double",
    )


def closest_peers(
    bars: DataFrame,
    instruments: DataFrame,
    count: int = 5,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each instrument's ``count`` most correlated peers, as defined by ``peer_correlations``.

    Correlations are rounded to nine decimals for ranking, with ties broken by ascending ISIN. Each
    tile emits only its top ``count`` peers per instrument, which avoids materializing all pairs of
    a large group.
    """

    def select_top_peers(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("isin")
        idx_a, idx_b, *metrics = _tile_correlations(tile)
        instrument_idx = np.append(idx_a, idx_b)
        peer_idx = np.append(idx_b, idx_a)
        shared_days, correlation = (np.tile(values, 2) for values in metrics)
        rounded = np.round(correlation, 9)
        order = np.lexsort((peer_idx, -rounded, instrument_idx))
        top_idx = order[
            np.arange(len(order))
            - np.searchsorted(instrument_idx[order], instrument_idx[order])
            < count
        ]
        return pa.table(
            {
                "isin": tile["isin"].take(instrument_idx[top_idx]),
                "peer_isin": tile["isin"].take(peer_idx[top_idx]),
                "peer_group_id": tile["peer_group_id"].take(instrument_idx[top_idx]),
                "shared_days": shared_days[top_idx],
                "correlation": correlation[top_idx],
                "rounded": rounded[top_idx],
            }
        )

    candidates = _group_into_tiles(bars, instruments, block_rows).applyInArrow(
        select_top_peers,
        """isin string, peer_isin string, peer_group_id bigint, shared_days int,
           correlation double, rounded double""",
    )
    rank_window = Window.partitionBy("isin").orderBy(desc("rounded"), "peer_isin")
    return (
        candidates.withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {count}")
        .select(
            "isin", "place", "peer_isin", "peer_group_id", "shared_days", "correlation"
        )
    )


def comovement_clusters(
    bars: DataFrame,
    instruments: DataFrame,
    threshold: float = MIN_LINK_CORRELATION,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster peers into connected components linked by correlations of at least ``threshold``.

    Each instrument is labelled with its cluster's size and smallest ISIN. Each tile emits at most
    one edge per instrument, regardless of how many pairs are correlated.
    """

    def build_spanning_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("isin")
        idx_a, idx_b, _, correlation = _tile_correlations(tile)
        is_edge = correlation >= threshold
        roots = find_component_roots(tile.num_rows, idx_a[is_edge], idx_b[is_edge])
        return pa.table({"isin": tile["isin"], "linked": tile["isin"].take(roots)})

    tiles = _group_into_tiles(bars, instruments, block_rows)
    roots = connected_components(
        tiles.applyInArrow(build_spanning_edges, "isin string, linked string")
    )
    members = instruments.join(roots, expr("isin = node"), "left").selectExpr(
        "isin", "coalesce(root, isin) AS cluster_isin"
    )
    cluster_sizes = members.groupBy("cluster_isin").agg(
        expr("count(*) AS cluster_size")
    )
    return join_lookup(members, cluster_sizes, ["cluster_isin"], "cluster_size").select(
        "isin", "cluster_isin", "cluster_size"
    )


def _group_into_tiles(
    bars: DataFrame, instruments: DataFrame, block_rows: int
) -> GroupedData:
    """Group the return series so that each pair of peers is compared in exactly one tile."""
    peers = instruments.filter("peer_group_id IS NOT NULL").select(
        "isin", "peer_group_id"
    )
    group_sizes = peers.groupBy("peer_group_id").agg(expr("count(*) AS members"))
    return (
        collect_return_series(daily_returns(bars))
        .join(join_lookup(peers, group_sizes, ["peer_group_id"], "members"), "isin")
        .withColumn("blocks", expr(f"ceil(members / {block_rows})"))
        .withColumn("block", expr("pmod(xxhash64(isin), blocks)"))
        .withColumn("partner", expr("explode(sequence(0, blocks - 1))"))
        .selectExpr(
            "peer_group_id",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
            "block <= partner AS is_left",
            "block >= partner AS is_right",
            "isin",
            "days",
            "returns",
        )
        .groupBy("peer_group_id", "low_block", "high_block")
    )


def _tile_correlations(tile: pa.Table) -> tuple[np.ndarray, ...]:
    """Return both row indices, the shared day count and the correlation per valid pair in a tile."""
    returns = build_return_matrix(
        tile, np.unique(flatten_array_column(tile, "days")), absent=np.nan
    )
    has_return = (~np.isnan(returns)).astype(float)
    values = np.nan_to_num(returns)
    left_rows, right_rows = (
        np.flatnonzero(np.asarray(tile[side])) for side in ("is_left", "is_right")
    )

    overlap_counts = has_return[left_rows] @ has_return[right_rows].T
    has_min_overlap = overlap_counts >= MIN_RETURNS
    i, j = np.nonzero(
        np.triu(has_min_overlap, 1)
        if np.array_equal(left_rows, right_rows)
        else has_min_overlap
    )

    def sum_products(left_matrix: np.ndarray, right_matrix: np.ndarray) -> np.ndarray:
        return (left_matrix[left_rows] @ right_matrix[right_rows].T)[i, j]

    shared_days = overlap_counts[i, j]
    squares = values * values
    sum_a = sum_products(values, has_return)
    sum_b = sum_products(has_return, values)
    sum_sq_a = sum_products(squares, has_return)
    sum_sq_b = sum_products(has_return, squares)
    sq_dev_a = sum_sq_a - sum_a**2 / shared_days
    sq_dev_b = sum_sq_b - sum_b**2 / shared_days
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (
            sum_products(values, values) - sum_a * sum_b / shared_days
        ) / np.sqrt(sq_dev_a * sq_dev_b)

    idx_a, idx_b = left_rows[i], right_rows[j]
    is_unstable = (sq_dev_a <= _CANCELLATION_THRESHOLD * sum_sq_a) | (
        sq_dev_b <= _CANCELLATION_THRESHOLD * sum_sq_b
    )
    for pair in np.flatnonzero(is_unstable & (sum_sq_a > 0) & (sum_sq_b > 0)):
        correlation[pair] = _centred_correlation(
            returns[idx_a[pair]], returns[idx_b[pair]]
        )
    is_valid = np.isfinite(correlation)
    return (
        idx_a[is_valid],
        idx_b[is_valid],
        shared_days[is_valid].astype(np.int32),
        np.clip(correlation[is_valid], -1, 1),
    )


def _centred_correlation(returns_a: np.ndarray, returns_b: np.ndarray) -> float:
    overlap_mask = ~np.isnan(returns_a + returns_b)
    returns_a = returns_a[overlap_mask]
    returns_b = returns_b[overlap_mask]
    return (
        np.corrcoef(returns_a, returns_b)[0, 1]
        if np.ptp(returns_a) and np.ptp(returns_b)
        else np.nan
    )


def peer_return_correlation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return correlations within each peer group in ``data_dir``."""
    instruments = read_table(spark, data_dir, "instruments")
    return peer_correlations(read_table(spark, data_dir, "bars"), instruments)


def closest_peers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each instrument's five most correlated peers within the wide groups in ``data_dir``."""
    wide_groups = read_table(spark, data_dir, "wide_peer_groups")
    peers = wide_groups.withColumnRenamed("wide_group_id", "peer_group_id")
    top_peers = closest_peers(read_table(spark, data_dir, "bars"), peers)
    return top_peers.withColumnRenamed("peer_group_id", "wide_group_id")


def comovement_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of highly correlated peers in ``data_dir``."""
    instruments = read_table(spark, data_dir, "instruments")
    return comovement_clusters(read_table(spark, data_dir, "bars"), instruments)


# Equivalent DuckDB SQL, used by the tests as a reference for the queries above.


def _correlations_sql(groups_table: str, group_id_col: str) -> str:
    return f"""
        WITH peers AS (
            SELECT isin, {group_id_col}, trade_date, daily_return
            FROM ({DAILY_RETURNS_SQL}) JOIN {groups_table} USING (isin)
        )
        SELECT a.isin AS isin_a, b.isin AS isin_b, {group_id_col}, count(*)::INT AS shared_days,
            corr(a.daily_return, b.daily_return) AS correlation
        FROM peers a JOIN peers b USING ({group_id_col}, trade_date)
        WHERE a.isin < b.isin
        GROUP BY a.isin, b.isin, {group_id_col}
        HAVING count(*) >= 20 AND min(a.daily_return) < max(a.daily_return)
            AND min(b.daily_return) < max(b.daily_return)
    """


PEER_RETURN_CORRELATION_SQL = _correlations_sql("instruments", "peer_group_id")

CLOSEST_PEERS_SQL = f"""
    SELECT isin,
        (row_number() OVER (PARTITION BY isin ORDER BY -round(correlation, 9), peer_isin))::INT
            AS place,
        peer_isin, wide_group_id, shared_days, correlation
    FROM (
        SELECT *, unnest([isin_a, isin_b]) AS isin, unnest([isin_b, isin_a]) AS peer_isin
        FROM ({_correlations_sql("wide_peer_groups", "wide_group_id")})
    )
    QUALIFY place <= 5
"""

COMOVEMENT_CLUSTERS_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT unnest([isin_a, isin_b]) AS here, unnest([isin_b, isin_a]) AS there
        FROM ({PEER_RETURN_CORRELATION_SQL})
        WHERE correlation >= 0.6
    ), reach AS (
        SELECT isin, isin AS reached FROM instruments
        UNION
        SELECT isin, there FROM reach JOIN links ON here = reached
    )
    SELECT isin, min(reached) AS cluster_isin, count(*) AS cluster_size FROM reach GROUP BY isin
"""
