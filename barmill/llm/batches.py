"""Apply per-document functions to Arrow batches, sliced to limit task memory usage."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from barmill.llm.arrays import lengths_to_offsets, find_run_offsets

SLICE_BYTES = 256 * 1024

# Added to each row's size, which caps a slice of short texts at 1,024 rows.
_ROW_OVERHEAD_BYTES = 256

TextBatchFunction = Callable[[pa.Array], Mapping[str, object]]


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch by row into slices of about ``SLICE_BYTES`` of string and binary data."""
    row_sizes = np.full(len(batch), _ROW_OVERHEAD_BYTES)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += np.asarray(pc.binary_length(column).fill_null(0))
    for start, end in pairwise(
        find_run_offsets(lengths_to_offsets(row_sizes)[:-1] // SLICE_BYTES)
    ):
        yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    func: TextBatchFunction,
    result_ddl: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply ``func`` to the ``text`` column, returning one row per document.

    The output has the ``keep`` columns followed by the columns declared in ``result_ddl``.
    ``func`` receives a slice of complete, non-null texts. No other columns are read, so they cannot
    collide with the result columns. Does not shuffle.
    """
    keep = list(keep)
    schema = StructType([*docs.select(keep).schema, *StructType.fromDDL(result_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(batch):
                passthrough = {name: chunk[name] for name in keep}
                yield pa.RecordBatch.from_pydict(
                    passthrough | func(chunk["whole_text"]), arrow_schema
                )

    return docs.select(*keep, sanitize_text().alias("whole_text")).mapInArrow(
        map_batches, schema
    )


def compute_text_column(
    func: Callable[[pa.Array], Sequence], data_type: DataType
) -> Column:
    """Like ``map_texts``, but return a single column expression to use alongside other columns."""

    @arrow_udf(data_type)
    def run(texts: pa.Array) -> pa.Array:
        results = [
            func(chunk["text"]) for chunk in slices(pa.record_batch({"text": texts}))
        ]
        return pa.concat_arrays(
            [pa.array(result, to_arrow_type(data_type)) for result in results]
        )

    return run(sanitize_text())


def map_rows(
    df: DataFrame, func: Callable[..., tuple], result_ddl: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Like ``map_texts``, but for parsers: ``func`` takes one row's values and returns a tuple."""
    keep = list(keep)
    schema = StructType([*df.select(keep).schema, *StructType.fromDDL(result_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(batch):
                results = map(func, *(column.to_pylist() for column in chunk.columns))
                values = [*chunk.select(keep).columns, *zip(*results)]
                yield pa.RecordBatch.from_pydict(
                    dict(zip(schema.names, values)), arrow_schema
                )

    return df.mapInArrow(map_batches, schema)
