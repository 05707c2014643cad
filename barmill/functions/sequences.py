"""Recurrences over an instrument's daily values that window functions cannot express."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    expr,
    lit,
    sequence,
    size,
)

_CHUNK_SIZE = 64


def collect_in_date_order(*values: str) -> Column:
    """Collect ``trade_date`` and ``values`` into an array of structs, oldest first."""
    return expr(f"sort_array(collect_list(struct(trade_date, {', '.join(values)})))")


def scan_left(
    initial: Column, items: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``initial`` followed by each successive result of ``step(state, item)``.

    Spark copies an array on every append, so items are processed in small chunks and the full
    result array is extended only once per chunk.
    """

    def scan_item(states: Column, item: Column) -> Column:
        return concat(states, array(step(element_at(states, -1), item)))

    def scan_chunk(states: Column, start: Column) -> Column:
        chunk_states = aggregate(
            F.slice(items, start + 1, _CHUNK_SIZE), F.slice(states, -1, 1), scan_item
        )
        return concat(states, F.slice(chunk_states, 2, _CHUNK_SIZE))

    chunk_starts = sequence(lit(0), size(items), lit(_CHUNK_SIZE))
    return aggregate(chunk_starts, array(initial), scan_chunk)
