"""Mix sources according to target weights, with a cap on the epochs per source.

Targets are computed by capped water-filling. Each source is repeated for as many full epochs as fit
in its target, and the remainder is sampled in seeded hash order. The plan has one row per source
and stores the hash cutoff, so applying it does not require sorting the documents.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    expr,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from barmill.errors import SettingsError
from barmill.llm.batches import map_texts
from barmill.llm.words import split_words
from barmill.operators.joins import join_lookup, broadcast_if_small
from barmill.operators.ranks import with_ranks
from barmill.sources.tables import read_table
from barmill.workspace import materialize

WEIGHT_CYCLE = (5.0, 2.0, 1.0)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2.0

# Each source's sizes are summed in 2**HASH_BUCKET_BITS buckets; only the cutoff bucket is sorted.
HASH_BUCKET_BITS = 12


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` (the word count, or 0 for null text)."""

    def count_words(texts: pa.Array) -> dict:
        return {"size": np.diff(split_words(texts).bounds)}

    return materialize(map_texts(docs, count_words, "size long", ["doc_id", "source"]))


def assign_cyclic_weights(
    sizes: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = with_ranks(
        sizes.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    weight = lit([float(weight) for weight in cycle])[(col("rank") - 1) % len(cycle)]
    return sources.select("source", weight.alias("weight"))


def plan_mixture(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = BUDGET_SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Allocate ``budget_share`` times the total word count across sources by ``weight``.

    Each target is capped at ``max_epochs`` times the source's size. The excess is redistributed by
    weight and dropped only if all sources are capped. A source's sampled word count is within half
    a document of its target. Null is treated as a regular source. Sources without a positive
    weight get a target of zero. Rows with the same id are sampled together.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise SettingsError(
            "The budget must not be negative, and the epochs must be positive"
        )
    hashed = sizes.select(
        _source_join_key(), "size", _sampling_hash(lit(seed)).alias("draw")
    ).withColumn("stretch", shiftright("draw", 64 - HASH_BUCKET_BITS))
    buckets = materialize(
        hashed.groupBy("source_key", "stretch").agg(
            F.sum("size").alias("size"), count("*").alias("n_rows")
        )
    )
    valid_weights = weights.filter("weight > 0 AND NOT isnan(weight)").groupBy(
        _source_join_key()
    )
    sources = materialize(
        buckets.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"), F.sum("n_rows").alias("n_rows"))
        .join(
            valid_weights.agg(F.max("weight").cast("double").alias("weight")),
            "source_key",
            "left",
        )
        .withColumn("cap", col("source_size") * float(max_epochs))
    )
    words_per_weight = _solve_words_per_weight(sources, budget_share)
    targets = (
        sources.withColumn("level", lit(words_per_weight))
        .withColumn(
            "target", expr("IF(weight IS NULL, 0D, least(cap, level * weight))")
        )
        .withColumn(
            "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("rest", expr("target - epochs * source_size"))
    )
    cutoffs = _find_sampling_cutoffs(
        hashed, buckets, targets.select("source_key", "rest")
    )
    return targets.join(cutoffs, "source_key", "left").select(
        *("source_key", "n_rows", "source_size", "target", "epochs", "last_draw"),
        lit(seed).alias("seed"),
    )


def count_copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row's ``copies``, sampled words (``taken``) and source size and target."""
    return _with_copy_counts(sizes.select("doc_id", "source", "size"), plan).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row as many times as the plan specifies, leaving its columns unchanged."""
    rows = _with_copy_counts(
        docs.select("doc_id", "source", struct("*").alias("row")), plan
    )
    repeated = rows.select("row", expr("explode(array_repeat(0, CAST(copies AS int)))"))
    return repeated.select("row.*")


def _source_join_key() -> Column:
    """Build a null-safe join key from ``source``."""
    return expr("coalesce(concat('=', CAST(source AS string)), '') AS source_key")


def _sampling_hash(seed: Column) -> Column:
    return xxhash64(col("doc_id").cast("long"), seed)


def _with_copy_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    joined = join_lookup(
        df.select("*", _source_join_key()), plan, ["source_key"], "n_rows"
    )
    extra_copy = when(_sampling_hash(col("seed")) <= col("last_draw"), 1).otherwise(0)
    return joined.withColumn("copies", col("epochs") + extra_copy)


def _solve_words_per_weight(sources: DataFrame, budget_share: float) -> float:
    """Solve for the water-filling level: words per unit of weight for sources below their cap.

    Each iteration clamps the sources that reach their cap and redistributes the remaining budget.
    """
    level, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = col("weight") * level < col("cap")
        total, clamped, weight, n_uncapped = sources.agg(
            F.sum("source_size"),
            F.sum(when(~is_uncapped, col("cap"))),
            F.sum(when(is_uncapped, col("weight"))),
            count_if(is_uncapped),
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            return level
        level = max(level, (budget_share * total - (clamped or 0)) / weight)
        prev_n_uncapped = n_uncapped


def _find_sampling_cutoffs(
    hashed: DataFrame, buckets: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Find each source's hash cutoff, where the cumulative size is closest to its ``rest``."""

    def find_cutoff_rows(df: DataFrame, order_col: str) -> DataFrame:
        offset = expr(
            f"sum(size) OVER (PARTITION BY source_key ORDER BY {order_col}) - size"
        )
        return df.withColumn("rest", col("rest") - offset).filter(
            "0 < rest AND rest <= size"
        )

    cutoff_buckets = find_cutoff_rows(
        buckets.join(remainders, "source_key"), "stretch"
    ).drop("size", "n_rows")
    sizes_by_hash = (
        hashed.join(broadcast_if_small(cutoff_buckets), ["source_key", "stretch"])
        .groupBy("source_key", "rest", "draw")
        .agg(F.sum("size").alias("size"))
    )
    return find_cutoff_rows(sizes_by_hash, "draw").selectExpr(
        "source_key", "IF(2 * rest >= size, draw, try_subtract(draw, 1)) AS last_draw"
    )


def source_mixing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to 150% of their word count, at weights 5, 2, 1 and at most two epochs."""
    sizes = compute_document_sizes(read_table(spark, data_dir, "documents"))
    return count_copies(sizes, plan_mixture(sizes, assign_cyclic_weights(sizes)))
