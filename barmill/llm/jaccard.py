"""Exact Jaccard similarity self-join on word shingles, and near-duplicate removal based on it.

1. Deduplicate documents with identical shingle sets.
2. Prune sets that have too many unshared shingles to reach the threshold.
3. Partition the remaining sets into groups of similar sets, whose token unions bound every overlap.
4. Verify only the candidate groups, emitting spanning trees and counts instead of all pairs.

To limit skew, frequent shingles and large clusters are aggregated before the shuffle and joined to
their counts in slices. Many exact duplicates can join to a single row; adaptive query execution
splits that skewed join.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from barmill.errors import SettingsError
from barmill.llm.group_meetings import (
    find_connected_components,
    find_group_components,
    find_group_links,
)
from barmill.llm.shingle_sets import (
    compute_set_profiles,
    count_unshared_shingles,
    with_tokens,
)
from barmill.llm.token_groups import (
    TOKENS_PER_GROUP,
    assign_groups,
    build_groups,
    build_matrix,
    find_candidate_pairs,
)
from barmill.operators.joins import broadcast_if_small
from barmill.sources.tables import read_table
from barmill.workspace import materialize


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_tokens: int = TOKENS_PER_GROUP,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking those with shingle Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID
    in its connected component) and ``n_links`` (the number of matching rows, including exact
    duplicates). Shingles are compared by 64-bit hash; there is no other approximation, and the
    threshold is inclusive.

    Counting links compares every pair of distinct texts in a near-duplicate cluster. Disabling
    ``count_links`` omits ``n_links`` and finds the same components much faster for large clusters.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms one shingle.
    Rows with a null ID, null text or no words never match. Rows that share an ID must have the same
    text and count as duplicates. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise SettingsError(
            "Shingles need a word, and the threshold must be above 0 and at most 1"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
    docs = docs.select(col("doc_id").cast("long"), "text")

    profiles = materialize(
        compute_set_profiles(docs, shingle_words).withColumn(
            "set_check",
            expr("IF(size > 0 AND doc_id IS NOT NULL, xxhash64(sketch), NULL)"),
        )
    )
    set_key = ["fingerprint", "set_check", "size"]
    distinct_sets = materialize(
        profiles.filter("set_check IS NOT NULL")
        .groupBy(*set_key, "sketch")
        .agg(F.min("doc_id").alias("set_id"), count("*").alias("copies"))
    )
    groups = _build_candidate_groups(
        docs, distinct_sets, shingle_words, threshold_ratio, group_tokens
    )
    matrix = build_matrix(groups, threshold_ratio)
    columns = [
        "doc_id",
        "size AS n_shingles",
        "coalesce(root, set_id, doc_id) AS component_id",
    ]
    if count_links:
        links = find_group_links(
            groups, find_candidate_pairs(matrix, threshold_ratio), threshold_ratio
        )
        link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
        components = link_counts.join(
            find_connected_components(links), "set_id", "left"
        )
        columns.append("coalesce(copies - 1, 0) + coalesce(n_links, 0) AS n_links")
    else:
        components = find_group_components(groups, matrix, threshold_ratio)
    set_components = distinct_sets.drop("sketch").join(components, "set_id", "left")
    return profiles.join(set_components, set_key, "left").selectExpr(*columns)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest ID in each component, preserving all its columns.

    If that document has duplicate rows, only one is kept. Rows with no matches are always kept.
    """
    duplicates = (
        jaccard_components(docs, shingle_words, threshold, count_links=False)
        .filter("n_shingles > 0")
        .groupBy("doc_id")
        .agg(expr("min(component_id) = doc_id AS leads"), count("*").alias("n_rows"))
        .filter("NOT leads OR n_rows > 1")
    )
    duplicates = materialize(duplicates)
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    unique_rows = rows.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_canonical_rows = rows.join(
        broadcast_if_small(duplicates.filter("leads")), "doc_id", "left_semi"
    )
    return unique_rows.union(repeated_canonical_rows.dropDuplicates(["doc_id"])).select(
        "row.*"
    )


def _build_candidate_groups(
    docs: DataFrame,
    distinct_sets: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    group_tokens: int,
) -> DataFrame:
    """Prune sets that cannot reach the threshold, then group the rest and join only their texts."""
    numerator, denominator = threshold.as_integer_ratio()
    candidate_sets = materialize(
        distinct_sets.join(
            count_unshared_shingles(docs, shingle_words, threshold),
            "fingerprint",
            "left",
        )
        .filter(f"(size - coalesce(unshared, 0)) * {denominator} >= size * {numerator}")
        .select("set_id", "size", "copies", "sketch")
    )
    assignments = broadcast_if_small(assign_groups(candidate_sets, group_tokens))
    texts = (
        docs.withColumnRenamed("doc_id", "set_id")
        .join(assignments, "set_id")
        .distinct()
    )
    return build_groups(with_tokens(texts, shingle_words, assignments.columns))


def jaccard_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all documents using four-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_components(docs, shingle_words=4, threshold=0.85)
