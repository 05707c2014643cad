"""A partitioned Parquet table, updated incrementally by rewriting only the affected partitions.

Writes use Spark's dynamic partition overwrite. Existing files are kept until the job succeeds, so
a merge can read the partitions it overwrites and tolerates executor loss. Only one writer may run
at a time, and it must not be killed while swapping partition folders during the job commit.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from barmill.functions.columns import create_empty_dataframe
from barmill.operators.joins import broadcast_if_small
from barmill.sources import storage
from barmill.workspace import materialize

PartitionValue = date | int | str
CombineFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PartitionedTable:
    """A table whose first partition column holds dates, bucket IDs or a few fixed categories.

    ``sort_by`` orders the rows within each file to enable data skipping on lookups. Tables without
    a date use a number of hash ``buckets``, which must not change for the lifetime of the table.
    """

    spark: SparkSession
    location: str
    schema: str
    partition_by: tuple[str, ...]
    sort_by: tuple[str, ...] = ()
    buckets: int = 1

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return StructType.fromDDL(self.schema).names

    def bucket_of(self, key: str) -> Column:
        """Return the hash bucket ID for a key."""
        return expr(f"pmod(hash({key}), {self.buckets})")

    def partitions(self) -> list[str]:
        """List the existing values of the first partition column as sorted strings."""
        return sorted(folder.rpartition("=")[2] for folder in self._folders("*"))

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Collect the distinct values of the first partition column in ``df``."""
        return [
            value for (value,) in df.select(self.partition_by[0]).distinct().collect()
        ]

    def read(self, partitions: Sequence[PartitionValue] | None = None) -> DataFrame:
        """Read the whole table, or list and read only ``partitions``. A new table is empty."""
        folders = self._folders(
            "*" if partitions is None else storage.build_name_glob(map(str, partitions))
        )
        if not folders:
            return create_empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.location)
        return reader.parquet(*map(storage.literal, folders)).select(*self.columns)

    def replace(self, df: DataFrame, gather: bool = True) -> None:
        """Overwrite the partitions present in ``df``, leaving other partitions unchanged.

        ``gather`` rebalances the rows so that a small partition gets one file, while a large one
        is still split across tasks. The shuffle is not worth the cost for only a few partitions.
        """
        self._write(self._gathered(df) if gather else df.select(*self.columns))

    def files_of(self, column: str, values: Sequence[PartitionValue]) -> set[str]:
        """Return the file paths in partitions where ``column`` is one of ``values``."""
        globs = dict.fromkeys(self.partition_by, "*") | {
            column: storage.build_name_glob(map(str, values))
        }
        glob = "/".join(f"{name}={value}" for name, value in globs.items())
        return set(storage.glob_paths(self.spark, self.location, f"{glob}/*"))

    def empty_others(
        self, old_files: set[str], column: str, values: Sequence[PartitionValue]
    ) -> None:
        """Truncate partitions with ``column`` in ``values`` that the last write did not overwrite.

        ``old_files`` is the result of ``files_of`` before ``replace(df)``. Call this after the
        write so that only the rows of ``df`` remain for those values. Spark generates new file
        names on each write, so a listing identifies the rewritten partitions without rereading
        the data.
        """
        if not old_files:
            return
        rewritten_folders = set(map(dirname, self.files_of(column, values) - old_files))
        empty_df = create_empty_dataframe(self.spark, self.schema).drop(
            *self.partition_by
        )
        for folder in sorted(set(map(dirname, old_files)) - rewritten_folders):
            empty_df.write.parquet(folder, mode="overwrite")

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows that match on ``keys``. This is idempotent."""
        affected_partitions = self.partitions_of(df)
        if affected_partitions:
            unchanged = self.read(affected_partitions).join(df, list(keys), "left_anti")
            self.replace(unchanged.unionByName(df.select(*self.columns)))

    def fold(
        self,
        batch_df: DataFrame,
        batch_id: int,
        combine: CombineFn,
        keys: Sequence[str] | None = None,
        thin: CombineFn | None = None,
    ) -> None:
        """Merge a batch with the existing rows that match on ``keys``, exactly once.

        ``keys`` defaults to the partition columns, and ``combine`` must process each key
        independently. It is first used to pre-aggregate the batch. Existing rows with other keys
        bypass it, and are copied without a shuffle if the batch's keys fit in a broadcast.

        If given, ``thin`` reduces the batch instead, and ``combine`` runs only once. ``thin``
        prunes rows that cannot affect the result, and need not co-locate all rows of a key.

        Each rewritten partition records the batch in its ``batch_id`` column. A batch retried
        after a failure skips partitions it has already updated, so ``combine`` can sum counts
        without double counting. Batch IDs must be strictly increasing.
        """
        keys = list(keys or self.partition_by)
        batch_id_col = lit(batch_id).cast("bigint")

        def apply_combine(df: DataFrame) -> DataFrame:
            return (
                combine(df).withColumn("batch_id", batch_id_col).select(*self.columns)
            )

        delta = materialize(thin(batch_df) if thin else apply_combine(batch_df))
        affected_partitions = self.partitions_of(delta)
        if not self._folders(storage.build_name_glob(map(str, affected_partitions))):
            self.replace(apply_combine(delta) if thin else delta)
            return
        target = self.read(affected_partitions)
        committed_partitions = self.partitions_of(
            target.filter(f"batch_id >= {batch_id}")
        )
        if len(committed_partitions) == len(affected_partitions):
            return
        if committed_partitions:
            is_pending = ~col(self.partition_by[0]).isin(committed_partitions)
            target = target.filter(is_pending)
            delta = delta.filter(is_pending)

        delta_keys = broadcast_if_small(delta.select(*keys).distinct())
        to_merge = (
            target.join(delta_keys, keys, "left_semi")
            .select(*delta.columns)
            .unionByName(delta)
        )
        merged = self._gathered(apply_combine(to_merge.select(*batch_df.columns)))
        unchanged = target.join(delta_keys, keys, "left_anti").withColumn(
            "batch_id", batch_id_col
        )
        self._write(merged.unionByName(unchanged))

    def _gathered(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns).hint("rebalance", *self.partition_by)

    def _write(self, df: DataFrame) -> None:
        writer = df.sortWithinPartitions(*self.partition_by, *self.sort_by).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.location, mode="overwrite", partitionBy=list(self.partition_by)
        )

    def _folders(self, value_glob: str) -> list[str]:
        return storage.glob_paths(
            self.spark, self.location, f"{self.partition_by[0]}={value_glob}"
        )
