"""Read bars as a stream and process micro-batches with ``foreachBatch``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barmill.errors import SettingsError
from barmill.schema import FEED_SCHEMA
from barmill.sources import storage
from barmill.sources.partitioned_table import CombineFn, PartitionedTable

BatchWriter = Callable[[DataFrame, int], object]


def read_bar_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream bars from the Parquet files in a landing directory.

    By default Spark ignores files more than a week older than the newest one, which can skip
    restored files. ``maxFileAge`` is raised so that every file is processed once.
    """
    options = {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "36500d"}
    return spark.readStream.schema(FEED_SCHEMA).options(**options).parquet(landing_dir)


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming job.

    Without an ``interval`` (e.g. ``"1 minute"``), the job processes all available input and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream: DataFrame, table: PartitionedTable, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Call ``write_batch`` with each batch and its ID. A restart may replay the last batch."""
        # A new checkpoint restarts batch IDs at zero, so new batches would be mistaken for replays.
        is_new_checkpoint = not storage.exists(
            table.spark, storage.join(self.checkpoint, "offsets")
        )
        if is_new_checkpoint and not table.read().filter("batch_id >= 0").isEmpty():
            raise SettingsError(
                f"{table.location} holds batches that {self.checkpoint} lacks"
            )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.option("checkpointLocation", self.checkpoint)
        return writer.trigger(**trigger).foreachBatch(write_batch).start()

    def fold(
        self,
        stream: DataFrame,
        table: PartitionedTable,
        combine: CombineFn,
        keys: Sequence[str],
        thin: CombineFn | None = None,
    ) -> StreamingQuery:
        """Merge each batch exactly once with the stored rows that match on ``keys``."""
        return self.start(
            stream, table, partial(table.fold, combine=combine, keys=keys, thin=thin)
        )
