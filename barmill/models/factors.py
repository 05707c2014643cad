"""Statistical risk factors: the common daily factors that best explain instrument returns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.analytics.returns import (
    get_distinct_days,
    clipped_returns,
    collect_return_series,
)
from barmill.functions.columns import create_empty_dataframe
from barmill.functions.matrices import build_return_matrix
from barmill.sources.tables import read_table
from barmill.workspace import materialize

FACTOR_SCHEMA = "factor_no int, trade_date date, factor_value double"


def compute_risk_factors(bars: DataFrame, n_factors: int = 3) -> DataFrame:
    """Compute the top right singular vectors of the instruments-by-days matrix of clipped returns.

    Missing returns are treated as 0, and the data is not centered. Tasks reduce the tall matrix to
    its days-by-days Gram matrix, whose size is independent of the number of instruments. Each
    factor has unit norm, and its sign is chosen so that its largest-magnitude entry is positive.
    """
    series = materialize(collect_return_series(clipped_returns(bars)))
    days = get_distinct_days(series)
    if len(days) < n_factors:
        return create_empty_dataframe(bars.sparkSession, FACTOR_SCHEMA)

    _, eigenvectors = np.linalg.eigh(_compute_gram_matrix(series, days))
    factors = eigenvectors.T[::-1][:n_factors]
    factors *= np.sign(
        np.take_along_axis(factors, abs(factors).argmax(1, keepdims=True), 1)
    )
    columns = {
        "factor_no": np.repeat(np.arange(1, n_factors + 1, dtype=np.int32), len(days)),
        "trade_date": pa.array(np.tile(days, n_factors), pa.date32()),
        "factor_value": factors.ravel(),
    }
    return bars.sparkSession.createDataFrame(pa.table(columns))


def _compute_gram_matrix(series: DataFrame, days: np.ndarray) -> np.ndarray:
    """Compute the lower triangle of the days-by-days Gram matrix of returns."""
    n_days = len(days)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((n_days, n_days))
        for batch in batches:
            matrix = build_return_matrix(batch, days)
            partial_gram += matrix.T @ matrix
        flat_indices = np.flatnonzero(np.tril(partial_gram))
        yield pa.record_batch(
            {"entry": flat_indices, "total": partial_gram.ravel()[flat_indices]}
        )

    sums = (
        series.mapInArrow(compute_partial_sums, "entry bigint, total double")
        .groupBy("entry")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    gram = np.zeros(n_days * n_days)
    gram[np.asarray(sums["entry"])] = np.asarray(sums["total"])
    return gram.reshape(n_days, n_days)


def statistical_risk_factors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three risk factors from the bars in ``data_dir``."""
    return compute_risk_factors(read_table(spark, data_dir, "bars"))
