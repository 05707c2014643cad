"""Read and write WARC files (ISO 28500) as DataFrames with one ``record`` per row.

A record consists of a header, a blank line and a content block, without the two trailing CRLFs.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from barmill.sources import storage
from barmill.sources.listing import FileSet

_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,10})\s*$", re.IGNORECASE | re.MULTILINE
)
_TASK_BYTES = 128 * 1024 * 1024
_BATCH_BYTES = 4 * 1024 * 1024


def read_warc(spark: SparkSession, directory: str, prefix: str = "") -> DataFrame:
    """Read plain or gzipped WARC files into ``filename``, ``record_no`` and ``record`` columns.

    Reads every file whose path relative to ``directory`` starts with ``prefix``, regardless of
    extension. Each is streamed by one task, so memory use depends on the largest record rather than
    the file size. Bytes between records are skipped, and non-WARC files produce no rows. If a file
    is truncated or cannot be decompressed, its last row contains the partial record or null.
    """
    schema = pa.schema(
        {"filename": pa.string(), "record_no": pa.int64(), "record": pa.binary()}
    )
    files = FileSet.with_prefixes(spark, directory, [prefix]).listing
    file_system, base_path = storage.for_tasks(spark, directory)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for object_key in (
            key for batch in batches for key in batch["object_key"].to_pylist()
        ):
            raw_stream = file_system.open_input_stream(
                f"{base_path}/{object_key}", compression=None
            )
            with io.BufferedReader(raw_stream, _BATCH_BYTES) as stream:
                is_gzipped = stream.peek(2).startswith(b"\x1f\x8b")
                for rows in _iter_numbered_batches(
                    _iter_records(gzip.open(stream) if is_gzipped else stream)
                ):
                    yield pa.record_batch(
                        [[object_key] * len(rows), *zip(*rows)], schema=schema
                    )

    n_files, total_bytes = files.agg(count("*"), F.sum("size_bytes")).first()
    n_partitions = min(
        n_files,
        max(spark.sparkContext.defaultParallelism, (total_bytes or 0) // _TASK_BYTES),
    )
    partitioned_files = files.select("object_key").repartition(max(n_partitions, 1))
    return partitioned_files.mapInArrow(
        read_partition, "filename string, record_no long, record binary"
    )


def write_warc(records: DataFrame, path: str, compress: bool = True) -> None:
    """Write the non-null ``record`` values to a new directory, as one WARC file per task.

    Each compressed file is a single gzip stream, so it does not support seeking by record offset.
    """
    rows = records.filter("record IS NOT NULL").select(col("record").cast("string"))
    rows.write.text(
        path, compression="gzip" if compress else "none", lineSep="\r\n\r\n"
    )


def _iter_numbered_batches(records: Iterable[bytes | None]) -> Iterator[list[tuple]]:
    rows, batch_bytes = [], 0
    for record_no, record in enumerate(records):
        rows.append((record_no, record))
        batch_bytes += len(record or b"")
        if batch_bytes >= _BATCH_BYTES:
            yield rows
            rows, batch_bytes = [], 0
    if rows:
        yield rows


def _iter_records(stream: BinaryIO) -> Iterator[bytes | None]:
    try:
        for line in stream:
            if not line.startswith(b"WARC/"):
                continue
            header_lines = [line]
            while header_lines[-1].strip():
                header_lines.append(stream.readline())
            header = b"".join(header_lines)
            length_match = _CONTENT_LENGTH.search(header)
            yield header + (stream.read(int(length_match[1])) if length_match else b"")
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None
