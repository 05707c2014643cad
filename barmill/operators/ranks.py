"""Distributed row numbering for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, spark_partition_id

from barmill.operators.joins import join_lookup
from barmill.workspace import materialize


def with_ranks(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, and the ``group_size``.

    Rows are range-partitioned and numbered within each partition; only the per-partition counts are
    combined in one task. Group columns must not be null. If none are given, all rows form one group.
    """
    partitioned = materialize(df.repartitionByRange(*group_cols, *order_by))
    partitioned = partitioned.withColumn("range_no", spark_partition_id())
    keys = [*group_cols, "range_no"]
    offset_window = Window.partitionBy(*group_cols).orderBy("range_no")
    group_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_counts = (
        partitioned.groupBy(*keys)
        .agg(count("*").alias("range_size"))
        .withColumn(
            "ranked_before", F.sum("range_size").over(offset_window) - col("range_size")
        )
        .withColumn("group_size", F.sum("range_size").over(group_window))
    )
    partition_window = Window.partitionBy(*keys).orderBy(*order_by)
    numbered = partitioned.withColumn("rank", row_number().over(partition_window))
    return (
        join_lookup(numbered, partition_counts, keys, "range_size")
        .withColumn("rank", col("ranked_before") + col("rank"))
        .drop("range_no", "range_size", "ranked_before")
    )
