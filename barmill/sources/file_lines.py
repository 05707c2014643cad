"""Read CSV lines along with the column layout from each file's header.

A file's first non-empty line is its header, and each subsequent non-empty line is one record. The
byte order mark and carriage returns at line ends are stripped.

All files are read in blocks of bounded size, and each block read also fetches the header. Only
block identifiers are shuffled. Tasks fetch and decode whole blocks, and all line and cell parsing
uses native Spark expressions.
"""

import codecs
import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    exists,
    explode,
    expr,
    lit,
    raise_error,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from barmill.errors import SettingsError
from barmill.functions import cells
from barmill.functions.columns import prevent_filter_pushdown
from barmill.sources import storage
from barmill.sources.listing import Files
from barmill.sources.records import locate_fields, split_header
from barmill.sources.text_blocks import TextFile
from barmill.workspace import materialize

WHOLE_FILE_BYTES = 32 * 1024 * 1024
TASK_BYTES = 128 * 1024 * 1024

# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_OPEN_COST_BYTES = 256 * 1024
_BATCH_CHARACTERS = 1024 * 1024
_MIN_BLOCK_BYTES = 100

_TEXT_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "block_no": pa.int64(),
        "header_line": pa.string(),
        "text": pa.string(),
        "is_whole": pa.bool_(),
    }
)


@dataclass(frozen=True)
class CsvOptions:
    """Options for reading a set of CSV files.

    ``encoding`` is any text codec supported by Python. A decoding error fails the job unless
    ``skip_undecodable`` is set. Files larger than ``whole_file_bytes`` are split across tasks in
    blocks of that size, which does not affect the result.
    """

    separator: str = ","
    encoding: str = "UTF-8"
    skip_undecodable: bool = False
    whole_file_bytes: int = WHOLE_FILE_BYTES

    def __post_init__(self) -> None:
        if len(self.separator) != 1:
            raise SettingsError(
                f"The separator {self.separator!r} is not one character"
            )
        try:
            codecs.lookup(self.encoding)
        except LookupError as error:
            raise SettingsError(
                f"The encoding {self.encoding!r} is not known"
            ) from error

    @property
    def codec(self) -> str:
        """Python's canonical name for the encoding."""
        return codecs.lookup(self.encoding).name

    @property
    def block_bytes(self) -> int:
        """The block size in bytes."""
        return max(self.whole_file_bytes, _MIN_BLOCK_BYTES)


STANDARD_CSV = CsvOptions()


def read_headers(files: Files, options: CsvOptions = STANDARD_CSV) -> DataFrame:
    """Return the ``object_key`` and ``header`` column names of each file that has a header."""
    first_blocks = read_blocks(files, options).where(
        "block_no = 0 AND header_line IS NOT NULL"
    )
    return split_header(first_blocks, options.separator).select("object_key", "header")


def read_lines(
    files: Files, schema: StructType, options: CsvOptions, *, blank_files: bool = True
) -> DataFrame:
    """Read the data lines of all files in the format expected by ``parse_records``."""
    blocks = locate_fields(
        read_blocks(files, options, blank_files), schema, options.separator
    )
    return blocks.select(
        "object_key", "positions", "width", explode("records").alias("line")
    )


def read_blocks(
    files: Files, options: CsvOptions, blank_files: bool = True
) -> DataFrame:
    """Return one row per ``object_key`` and ``block_no``, with ``header_line`` and ``records``.

    If ``blank_files`` is false, files that contain no values are skipped. Skipping blank or
    undecodable files requires reading multi-block files twice.
    """
    listing = files.listing
    is_split = col("size_bytes") > options.block_bytes
    cost_expr = F.sum(col("size_bytes") + _OPEN_COST_BYTES)
    cost, n_split = listing.agg(cost_expr, count_if(is_split)).first()
    cores = listing.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        math.ceil((cost or 1) / TASK_BYTES), min(cores, (cost or 0) // _OPEN_COST_BYTES)
    )
    has_value = lit(True) if blank_files else _has_value(options.separator)

    if n_split and (options.skip_undecodable or not blank_files):
        rejected_files = (
            _fetch_blocks(files.root, listing.where(is_split), options, n_tasks)
            .groupBy("object_key")
            .agg(
                (bool_and(col("records").isNotNull()) & bool_or(has_value)).alias(
                    "usable"
                )
            )
            .where("NOT usable")
        )
        listing = materialize(listing.join(rejected_files, "object_key", "left_anti"))
    blocks = _fetch_blocks(files.root, listing, options, n_tasks)
    return blocks.where(~col("is_whole") | has_value).drop("is_whole")


def _fetch_blocks(
    root: str, listing: DataFrame, options: CsvOptions, n_tasks: int
) -> DataFrame:
    """Fetch the blocks of the listed files. ``records`` is null for skipped undecodable blocks."""
    file_system, base = storage.for_tasks(listing.sparkSession, root)
    codec = options.codec
    block_bytes = options.block_bytes

    def read_block(key: str, size: int, block_no: int) -> tuple:
        with file_system.open_input_file(f"{base}/{key}") as file:
            is_whole = size <= block_bytes
            # Buffer small files in one request, so rereading the start needs no further I/O.
            source = TextFile(
                pa.BufferReader(file.read(size)) if is_whole else file, size, codec
            )
            try:
                header, text = source.block(
                    block_no * block_bytes, (block_no + 1) * block_bytes
                )
            except UnicodeError:
                header, text = None, None
        return key, block_no, header, text, is_whole

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_chars = [], 0
            for row_no, block in enumerate(zip(*batch.to_pydict().values()), start=1):
                rows.append(read_block(*block))
                buffered_chars += len(rows[-1][3] or "")
                if buffered_chars >= _BATCH_CHARACTERS or row_no == len(batch):
                    yield pa.record_batch(list(zip(*rows)), schema=_TEXT_SCHEMA)
                    rows, buffered_chars = [], 0

    return prevent_filter_pushdown(
        listing.where("size_bytes > 0")
        .selectExpr("object_key", "size_bytes")
        .withColumn(
            "block_no",
            expr(f"explode(sequence(0, (size_bytes - 1) DIV {block_bytes}))"),
        )
        .repartition(n_tasks)
        .mapInArrow(read_partition, from_arrow_schema(_TEXT_SCHEMA))
        .withColumn("text", coalesce("text", _handle_decode_error(options)))
        .withColumn(
            "records",
            expr(r"array_remove(split(replace(text || '\n', '\r\n', '\n'), '\n'), '')"),
        )
        .drop("text")
    )


def _handle_decode_error(options: CsvOptions) -> Column:
    """Return the fallback expression for undecodable text: null if skipping, else an error."""
    if options.skip_undecodable:
        return lit(None)
    return raise_error(concat("object_key", lit(f" is not valid {options.encoding}")))


def _has_value(separator: str) -> Column:
    """Check whether a block has any non-missing cell, ignoring cells beyond the header width."""
    width = F.size(cells.split_cells("header_line", separator))
    return exists(
        "records",
        lambda line: ~cells.all_missing(cells.split_cells(line, separator), width),
    )
