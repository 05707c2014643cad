"""Row replication by a count column, with large counts distributed across tasks to avoid skew."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

CHUNK_ROWS = 500_000


def repeat_rows(
    df: DataFrame, count_col: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be positive."""
    # Chunks look tiny before they are exploded, so fix the partition count to stop AQE coalescing.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.withColumn(
            "done", expr(f"explode(sequence(0, {count_col} - 1, {chunk_rows}))")
        )
        .repartition(num_partitions, *df.columns, "done")
        .withColumn(
            "copy",
            expr(f"explode(sequence(1, least({count_col} - done, {chunk_rows})))"),
        )
        .drop(count_col, "done", "copy")
    )
