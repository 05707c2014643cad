"""Tests for operators that split large groups, using small thresholds to trigger the splitting."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from barmill.analytics import peers, periods
from barmill.functions.matrices import to_array_column
from barmill.functions.sequences import scan_left
from barmill.operators.components import connected_components
from barmill.operators.copies import repeat_rows
from barmill.operators.joins import join_lookup, fits_broadcast
from barmill.operators.medians import compute_exact_medians
from barmill.operators.neighbours import find_nearest_neighbours
from barmill.sources.tables import read_table
from barmill.workspace import materialize
from tests.builders import make_bar, make_bars_df, make_df
from tests.comparison import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def without_adaptive_plans(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.usefixtures("without_adaptive_plans")
def test_join_spreads_hot_key_of_duplicate_rows_across_partitions(spark):
    skewed_df = spark.range(0, 6000, numPartitions=12).selectExpr(
        "IF(id % 2 = 0, -1, id % 101) AS key"
    )
    counts_df = skewed_df.groupBy("key").agg(count("*").alias("copies"))
    joined_df = join_lookup(
        skewed_df, counts_df, ["key"], "copies", broadcast_bytes=0, slice_rows=250
    )

    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(counts_df, "key")
    )
    hot_key_counts = (
        joined_df.groupBy(spark_partition_id())
        .agg(expr("count_if(key = -1)"))
        .collect()
    )
    assert max(row_count for _, row_count in hot_key_counts) <= 1000


def test_broadcast_check_accounts_for_row_width(spark):
    assert fits_broadcast(spark.range(3), limit=1000)
    assert not fits_broadcast(spark.range(3).selectExpr("repeat('x', 400)"), limit=1000)


def test_repeat_rows_in_chunks_produces_requested_count(spark):
    repeated_df = repeat_rows(
        make_df(spark, "key int, copies bigint", [(1, 1), (2, 95)]), "copies", 10
    )
    assert collect_sorted_rows(repeated_df) == [(1,)] + [(2,)] * 95


def test_scan_left_handles_arrays_of_any_length(spark):
    arrays_df = spark.range(200).selectExpr(
        "id", "slice(sequence(1L, 200L), 1, int(id)) AS items"
    )
    running_sums = scan_left(
        lit(0).cast("bigint"), col("items"), lambda acc, x: acc + x
    )
    assert collect_sorted_rows(arrays_df.select("id", running_sums)) == [
        (length, list(accumulate(range(length + 1)))) for length in range(200)
    ]


def test_medians_are_exact(spark):
    rng = random.Random(4)
    values = [0.0, -2.5, 1e-9, 100.0, 100.0001, 100.0002, 100.2, 1e12]
    groups = {key: rng.choices(values, k=rng.randrange(1, 12)) for key in range(200)}
    groups[-1] = [rng.gauss(100, 0.1) for _ in range(2000)]
    rows = [(key, value) for key, group in groups.items() for value in group]
    medians_df = compute_exact_medians(
        make_df(spark, "key int, value double", rows), ["key"], "value"
    )
    assert collect_sorted_rows(medians_df) == [
        (key, statistics.median(group), len(group))
        for key, group in sorted(groups.items())
    ]


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(5).sample(range(24), 24)
    star_edges = [(150, leaf) for leaf in range(100, 140)]
    edges = [*zip(chain, chain[1:]), *star_edges, (200, 201), (201, 200), (300, 300)]
    component_by_node = dict(
        collect_sorted_rows(connected_components(make_df(spark, "a int, b int", edges)))
    )
    assert component_by_node == {
        **dict.fromkeys(range(1, 24), 0),
        **dict.fromkeys([*range(101, 140), 150], 100),
        201: 200,
    }


@pytest.mark.parametrize(
    ("operator", "sql"),
    [
        (peers.peer_correlations, peers.PEER_RETURN_CORRELATION_SQL),
        (peers.comovement_clusters, peers.COMOVEMENT_CLUSTERS_SQL),
    ],
    ids=["correlations", "clusters"],
)
def test_splitting_peer_groups_into_blocks_preserves_results(
    spark, awkward_dir, operator, sql
):
    bars, instruments = (
        read_table(spark, awkward_dir, name) for name in ("bars", "instruments")
    )
    assert_matches_sql(operator(bars, instruments, block_rows=3), awkward_dir, sql)


def test_neighbour_search_handles_one_third_duplicates(spark):
    matrix = np.random.default_rng(6).normal(size=(1500, 12))
    matrix[:500] = matrix[0]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    table = pa.table(
        {"id": list(map(str, range(1500))), "vector": to_array_column(matrix)}
    )
    neighbours_df = find_nearest_neighbours(
        materialize(spark.createDataFrame(table)), 5, block_rows=100
    )

    exact_scores = matrix @ matrix.T
    np.fill_diagonal(exact_scores, -2)
    fifth_best = np.sort(exact_scores)[:, -5]
    neighbours, hits = defaultdict(set), 0
    for query_id, _, neighbour_id, similarity in collect_sorted_rows(neighbours_df):
        assert similarity == pytest.approx(
            exact_scores[int(query_id), int(neighbour_id)]
        )
        neighbours[query_id].add(neighbour_id)
        hits += similarity >= fifth_best[int(query_id)] - 1e-9
    assert [len(neighbour_ids) for neighbour_ids in neighbours.values()] == [5] * 1500
    assert hits >= 0.88 * 5 * 1500


def make_unit_vectors(spark, matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    table = pa.table(
        {
            "id": list(map(str, range(len(unit_vectors)))),
            "vector": to_array_column(unit_vectors),
        }
    )
    return unit_vectors, materialize(spark.createDataFrame(table))


def compute_recall(unit_vectors, rows):
    assert len({(row[0], row[2]) for row in rows if row[0] != row[2]}) == 5 * len(
        unit_vectors
    )
    fifth_best = np.partition(unit_vectors @ unit_vectors.T, -6)[:, -6]
    return np.mean([row[3] >= fifth_best[int(row[0])] - 1e-11 for row in rows])


def test_neighbour_search_job_count_does_not_grow_with_input_size(spark):
    context = spark.sparkContext

    def measure_jobs_and_recall(num_vectors):
        unit_vectors, vectors_df = make_unit_vectors(
            spark, np.random.default_rng(3).normal(size=(num_vectors, 60))
        )
        context.setLocalProperty("spark.jobGroup.id", f"neighbours-{num_vectors}")
        try:
            rows = collect_sorted_rows(find_nearest_neighbours(vectors_df, 5))
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        job_ids = context.statusTracker().getJobIdsForGroup(f"neighbours-{num_vectors}")
        return len(job_ids), compute_recall(unit_vectors, rows)

    (small_input_jobs, _), (large_input_jobs, recall) = measure_jobs_and_recall(
        400
    ), measure_jobs_and_recall(4000)
    assert 0 < large_input_jobs <= small_input_jobs
    assert recall >= 0.93


def test_cell_expansion_gives_high_recall_for_near_duplicates(spark):
    matrix = np.random.default_rng(4).normal(size=(3000, 30))
    matrix[:2400] = matrix[0] + 1e-3 * matrix[:2400]
    unit_vectors, vectors_df = make_unit_vectors(spark, matrix)
    rows = collect_sorted_rows(find_nearest_neighbours(vectors_df, 5, block_rows=20))
    assert compute_recall(unit_vectors, rows) >= 0.93


def test_tiled_neighbour_search_matches_untiled_search(spark):
    _, vectors_df = make_unit_vectors(
        spark, np.random.default_rng(5).normal(size=(400, 20))
    )
    tiled = collect_sorted_rows(
        find_nearest_neighbours(vectors_df.repartition(3), 5, tile_bytes=15_000)
    )
    untiled = collect_sorted_rows(find_nearest_neighbours(vectors_df, 5))
    assert [row[:3] for row in tiled] == [row[:3] for row in untiled]


@pytest.mark.parametrize("instruments", [300, 3000])
def test_candle_partition_size_stays_bounded_as_instrument_count_grows(
    spark, instruments
):
    base_df = make_bars_df(
        spark,
        [
            make_bar("A", "2022-05-02", time, 1.0)
            for time in ("09:00", "09:07", "10:30")
        ],
    )
    bars = base_df.withColumn("isin", expr(f"explode(sequence(1, {instruments}))"))
    bars = bars.withColumn("isin", col("isin").cast("string"))
    candles_df = periods.intraday_candles(bars, task_rows=600)
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            candles_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == (3 + 2 + 2) * instruments
    assert max(partition_sizes) <= 1.5 * 600
    assert collect_sorted_rows(candles_df) == collect_sorted_rows(
        periods.intraday_candles(bars)
    )
