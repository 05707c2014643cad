"""Market-wide similarity search over instruments' daily returns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barmill.analytics.returns import (
    get_distinct_days,
    clipped_returns,
    collect_return_series,
)
from barmill.functions.matrices import to_array_column, build_return_matrix
from barmill.operators.neighbours import BLOCK_ROWS, find_nearest_neighbours
from barmill.sources.tables import read_table
from barmill.workspace import materialize


def find_similar_instruments(
    bars: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find each instrument's ``k`` nearest neighbours by cosine similarity of clipped returns.

    Missing returns are treated as 0. Instruments with too few or all-zero returns are excluded. The
    search is approximate: it finds most true neighbours, with higher recall for correlated peers.
    """
    nonzero_series = collect_return_series(clipped_returns(bars)).filter(
        "exists(returns, value -> value != 0)"
    )
    series = materialize(nonzero_series)
    days = get_distinct_days(series)

    def build_unit_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = build_return_matrix(batch, days)
            matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
            yield pa.record_batch(
                {"id": batch["isin"], "vector": to_array_column(matrix)}
            )

    vectors = materialize(
        series.mapInArrow(build_unit_vectors, "id string, vector array<double>")
    )
    neighbours = find_nearest_neighbours(vectors, k, block_rows=block_rows)
    return neighbours.toDF("isin", "place", "similar_isin", "similarity")


def approx_similar_instruments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar instruments for each instrument in ``data_dir``."""
    return find_similar_instruments(read_table(spark, data_dir, "bars"))
