"""Select source files by object key and list them as a DataFrame.

A file's *object key* is its path relative to the source location. Spark's built-in file index
skips names starting with ``_`` or ``.``, rejects some others, and holds every path on the driver.
Since any file may be a delivery, listing runs in tasks instead and the result stays distributed.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import batched
from typing import Self

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, startswith

from barmill.errors import SettingsError
from barmill.functions.columns import create_empty_dataframe
from barmill.functions.dates import DAY_PATTERN
from barmill.sources import storage
from barmill.workspace import materialize

LISTING_SCHEMA = "object_key string, size_bytes bigint, last_modified timestamp_ntz"

_ENTRY_SCHEMA = "object_key string, size_bytes bigint, modified_ns bigint"
_ENTRIES_PER_BATCH = 10_000


@dataclass(frozen=True)
class FileSet:
    """The files under ``root`` whose object key starts with a match for ``key_pattern``.

    Only top-level entries matching ``top_pattern`` are traversed, and no other file is ever
    opened. The set is empty if the patterns are None.
    """

    spark: SparkSession
    root: str
    top_pattern: str | None
    key_pattern: str | None

    def __post_init__(self) -> None:
        # Fail fast so that a mistyped source is not mistaken for a date range with no deliveries.
        if self.key_pattern is not None and not storage.exists(self.spark, self.root):
            raise SettingsError(f"The source location {self.root} does not exist")

    @classmethod
    def with_prefixes(
        cls, spark: SparkSession, source: str, prefixes: Sequence[str]
    ) -> Self:
        """Select files at any depth whose key starts with one of ``prefixes``."""
        if not prefixes:
            return cls(spark, source, None, None)
        top_prefixes = ["".join(prefix.partition("/")[:2]) for prefix in prefixes]
        return cls(
            spark,
            source,
            *("|".join(map(re.escape, p)) for p in (top_prefixes, prefixes)),
        )

    @classmethod
    def of_days(cls, spark: SparkSession, source: str, days: Iterable[date]) -> Self:
        """Select files whose key starts with one of ``days``. Days without files are ignored."""
        return cls.with_prefixes(spark, source, [day.isoformat() for day in days])

    @classmethod
    def of_all_days(cls, spark: SparkSession, source: str) -> Self:
        """Select files whose key starts with the date pattern, without validating the date."""
        return cls(spark, source, DAY_PATTERN, DAY_PATTERN)

    @classmethod
    def of_folder(cls, spark: SparkSession, source: str) -> Self:
        """Select all files under ``source``."""
        return cls.with_prefixes(spark, source, [""])

    @cached_property
    def listing(self) -> DataFrame:
        """The file listing, materialized on first access so every pass reads the same files."""
        return materialize(list_files(self))


@dataclass(frozen=True)
class ListedFiles:
    """A fixed set of files under ``root``, defined by an existing listing."""

    root: str
    listing: DataFrame


Files = FileSet | ListedFiles


def list_files(files: FileSet) -> DataFrame:
    """List each file's key, size and local modification time without reading its content.

    A single task lists the root folder, then matching subfolders are listed in parallel.
    """
    spark = files.spark
    top_pattern = files.top_pattern
    key_pattern = files.key_pattern
    if key_pattern is None:
        return create_empty_dataframe(spark, LISTING_SCHEMA)
    file_system, base = storage.for_tasks(spark, files.root)

    def filter_entries(
        file_infos: Iterable[FileInfo], pattern: str
    ) -> Iterator[pa.RecordBatch]:
        entries = (
            (
                info.path[len(base) + 1 :] + ("" if info.is_file else "/"),
                info.size,
                info.mtime_ns,
            )
            for info in file_infos
        )
        for rows in batched(
            (e for e in entries if re.match(pattern, e[0])), _ENTRIES_PER_BATCH
        ):
            columns = map(pa.array, zip(*rows), (pa.string(), pa.int64(), pa.int64()))
            yield pa.record_batch(
                list(columns), ["object_key", "size_bytes", "modified_ns"]
            )

    def list_root(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return filter_entries(
            file_system.get_file_info(FileSelector(base)), top_pattern
        )

    def list_subfolders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in batches:
            is_folder = entries["size_bytes"].is_null().to_numpy(False)
            yield entries.filter(~is_folder)
            for key in entries["object_key"].filter(is_folder).to_pylist():
                selector = FileSelector(f"{base}/{key[:-1]}", recursive=True)
                infos = file_system.get_file_info(selector)
                yield from filter_entries(
                    (info for info in infos if info.is_file), key_pattern
                )

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(list_root, _ENTRY_SCHEMA)
        .repartition(spark.sparkContext.defaultParallelism, "object_key")
        .mapInArrow(list_subfolders, _ENTRY_SCHEMA)
        .selectExpr(
            "object_key",
            "size_bytes",
            "CAST(timestamp_micros(modified_ns DIV 1000) AS timestamp_ntz) AS last_modified",
        )
    )


def build_source_manifest(
    spark: SparkSession, source: str, prefixes: Sequence[str]
) -> DataFrame:
    """List the files under the given key prefixes, with one row per file and matching prefix."""
    candidates = lit(sorted(set(prefixes))).cast("array<string>")
    matching_prefixes = F.filter(
        candidates, lambda prefix: startswith("object_key", prefix)
    )
    return list_files(FileSet.with_prefixes(spark, source, prefixes)).select(
        explode(matching_prefixes).alias("key_prefix"), "object_key", "size_bytes"
    )
