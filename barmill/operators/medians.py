"""Exact medians of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

# Buckets are log-scaled: values within about 0.1% of each other share a bucket.
_BUCKETS_PER_UNIT = 1000

# Whether a run of `copies` rows that ends at rank `through` covers one of the two middle ranks.
_CONTAINS_MEDIAN_SQL = (
    "through >= (row_count + 1) DIV 2 AND through - copies <= row_count DIV 2"
)


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_expr: str = "1"
) -> DataFrame:
    """Return each group's ``median`` and ``row_count``. Even counts average the two middle values.

    Spark's built-in ``median`` holds all of a group's values in one buffer. This uses a fine-grained
    histogram to find the buckets containing the median, and ranks only their distinct values. Each
    row counts ``weight_expr`` times. The input is read twice and must have no null keys or values.
    """
    bucket_expr = (
        f"floor(signum({value_col}) * log1p(abs({value_col})) * {_BUCKETS_PER_UNIT})"
    )
    bucketed = df.withColumn("band", expr(bucket_expr))
    weighted_count = expr(f"sum({weight_expr}) AS copies")

    group_window = Window.partitionBy(*keys)
    median_buckets = (
        bucketed.groupBy(*keys, "band")
        .agg(weighted_count)
        .withColumn("through", F.sum("copies").over(group_window.orderBy("band")))
        .withColumn("row_count", F.sum("copies").over(group_window))
        .filter(_CONTAINS_MEDIAN_SQL)
        .selectExpr(*keys, "band", "row_count", "through - copies AS below")
    )
    bucket_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    middle_values = (
        bucketed.groupBy(*keys, "band", value_col)
        .agg(weighted_count)
        .join(median_buckets, [*keys, "band"])
        .withColumn("through", col("below") + F.sum("copies").over(bucket_window))
        .filter(_CONTAINS_MEDIAN_SQL)
    )
    return middle_values.groupBy(*keys).agg(
        expr(f"avg({value_col}) AS median"), expr("max(row_count) AS row_count")
    )
