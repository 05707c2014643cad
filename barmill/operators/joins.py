"""Join helpers that check size before broadcasting and salt hot keys to handle skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from barmill.workspace import materialize

BROADCAST_THRESHOLD_BYTES = 64 * 1024 * 1024
SLICE_ROWS = 2_000_000

# At most this many keys are salted. Any key beyond the limit has under 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 20_000

_ROW_OVERHEAD_BYTES = 32


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_THRESHOLD_BYTES) -> bool:
    """Return whether ``df`` fits in ``limit`` bytes, estimating row size from its JSON length."""
    size_bytes = df.selectExpr(
        f"sum(octet_length(to_json(struct(*))) + {_ROW_OVERHEAD_BYTES})"
    ).first()[0]
    return (size_bytes or 0) <= limit


def broadcast_if_small(
    df: DataFrame, limit: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it fits; otherwise Spark shuffles it."""
    df = materialize(df)
    return broadcast(df) if fits_broadcast(df, limit) else df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_col: str,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Inner-join a large DataFrame to a lookup with one row per key, usually its own aggregate.

    The lookup's ``count_col`` column holds the number of rows in ``df`` per join key. A small lookup
    is broadcast to avoid shuffling ``df``. Otherwise hot keys are salted, because AQE cannot handle
    skew in a join that follows an aggregation on the same key. The salt is derived from the input
    partition ID, so exact duplicates are distributed too.

    Set ``broadcast_bytes`` to 0 to skip the size check for a lookup that is known to be large.
    """
    keys = list(keys)
    lookup = materialize(lookup)
    if broadcast_bytes and fits_broadcast(lookup, broadcast_bytes):
        return df.join(broadcast(lookup), keys)

    hot_keys = materialize(
        lookup.filter(f"{count_col} > {slice_rows}")
        .orderBy(desc(count_col), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, expr(f"CAST(ceil({count_col} / {slice_rows}) AS int) AS slices"))
    )

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        joined = input_df.join(broadcast(hot_keys), keys, "left")
        return joined.withColumn("slice_no", expr(salt_expr)).drop("slices")

    salted_df = add_salt(df, "pmod(spark_partition_id(), coalesce(slices, 1))")
    salted_lookup = add_salt(lookup, "explode(sequence(0, coalesce(slices, 1) - 1))")
    return salted_df.join(salted_lookup, [*keys, "slice_no"]).drop("slice_no")
