"""Token-group matrix for finding candidate pairs among size-bounded groups of similar sets.

Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021). A set's
overlap with a group's token union is an upper bound on its overlap with any member, so most groups
can be pruned. The matrix is stored sparsely, with one row per (token, group) pair.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, expr, struct

from barmill.llm.arrays import find, from_lists
from barmill.operators.joins import join_lookup, broadcast_if_small
from barmill.workspace import materialize

# Target number of tokens per group. Each set counts as at least 1 / SETS_PER_GROUP of the target.
TOKENS_PER_GROUP = 200_000
SETS_PER_GROUP = 500


class Members(NamedTuple):
    """A group's sets. Each represents ``copies`` documents, with their minimum ID in ``ids``."""

    ids: np.ndarray
    copies: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, scalar: pa.ListScalar) -> "Members":
        ids, copies, tokens = scalar.values.flatten()
        return cls(np.asarray(ids), np.asarray(copies), *from_lists(tokens))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


class TokenGroupMatrix(NamedTuple):
    """A token-to-group inverted index (``cells``) and each group's lookup tokens (``probes``)."""

    cells: DataFrame
    probes: DataFrame


def assign_groups(sets: DataFrame, tokens_per_group: int) -> DataFrame:
    """Assign each ``set_id`` a ``group_id``. The assignment affects join cost but not the result.

    Sets of similar size are grouped by anchor token: the smallest hash in their sketch with a
    frequency near the sketch's median. This skips both document-specific edits and boilerplate.
    A ``family`` too large for one group is hash-partitioned across several.
    """
    sketch_tokens = sets.select(
        "set_id", "size", "copies", explode("sketch").alias("token")
    )
    token_counts = sketch_tokens.groupBy("token").agg(count("*").alias("n"))
    median_expr = "ranked[size(ranked) DIV 2].n"
    near_median_expr = f"filter(ranked, one -> one.n * 2 > {median_expr} AND one.n < {median_expr} * 2)"
    anchored_sets = materialize(
        join_lookup(sketch_tokens, token_counts, ["token"], "n", broadcast_bytes=0)
        .groupBy("set_id", "size", "copies")
        .agg(expr("sort_array(collect_list(struct(n, token))) AS ranked"))
        .selectExpr(
            "set_id",
            "copies",
            f"least(greatest(size / {tokens_per_group}, 1 / {SETS_PER_GROUP}), 1) AS load",
            f"xxhash64(array_min({near_median_expr}.token), floor(log2(size))) AS family",
        )
    )
    partition_counts = anchored_sets.groupBy("family").agg(
        ceil(F.sum("load")).alias("parts"), count("*").alias("n")
    )
    return join_lookup(
        anchored_sets, partition_counts, ["family"], "n", broadcast_bytes=0
    ).selectExpr(
        "set_id",
        "copies",
        "xxhash64(family, pmod(xxhash64(set_id), parts)) AS group_id",
    )


def build_groups(sets: DataFrame) -> DataFrame:
    """Materialize one row per group with its ``members``, token ``union`` and set size range."""
    n_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(
        sets.repartition(n_partitions, "group_id")
        .groupBy("group_id")
        .agg(
            expr("collect_list(struct(set_id, copies, tokens)) AS members"),
            expr("CAST(min(size(tokens)) AS long) AS least"),
            expr("CAST(max(size(tokens)) AS long) AS most"),
            expr("sum(size(tokens)) AS weight"),
        )
        .withColumn(
            "union", expr("sort_array(array_distinct(flatten(members.tokens)))")
        )
    )


def build_matrix(groups: DataFrame, threshold: Fraction) -> TokenGroupMatrix:
    """Index the tokens shared by multiple groups and select each group's probe tokens.

    Uses prefix filtering: each set probes with enough of its rarest tokens that a group containing
    none of them cannot reach the threshold, even with all the remaining tokens. Groups that share
    too few tokens with all other groups combined are excluded from both the index and the probes.
    """
    postings = groups.select("group_id", explode("union").alias("token"))
    shared_tokens = (
        postings.groupBy("token")
        .agg(count("*").alias("n_groups"))
        .filter("n_groups > 1")
    )
    matrix = materialize(
        join_lookup(postings, shared_tokens, ["token"], "n_groups", broadcast_bytes=0)
    )
    eligible_groups = broadcast_if_small(
        groups.select("group_id", "least", "most", "weight")
        .join(matrix.groupBy("group_id").agg(count("*").alias("n_shared")), "group_id")
        .filter(f"n_shared * {threshold.denominator} >= least * {threshold.numerator}")
        .drop("n_shared")
    )
    matrix = matrix.join(eligible_groups, "group_id")

    def select_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes = [
                _select_probe_tokens(
                    Members.of(members),
                    *map(np.asarray, shared.values.flatten()),
                    threshold,
                )
                for members, shared in zip(batch["members"], batch["shared"])
            ]
            yield pa.record_batch(
                {
                    "asker": batch["asker"],
                    "probes": pa.array(probes, pa.list_(pa.int64())),
                }
            )

    query_groups = (
        matrix.groupBy("group_id")
        .agg(expr("sort_array(collect_list(struct(token, n_groups))) AS shared"))
        .join(groups.join(eligible_groups, "group_id", "left_semi"), "group_id")
        .select(struct(*eligible_groups.columns).alias("asker"), "members", "shared")
    )
    query_group_type = query_groups.schema["asker"].dataType.simpleString()
    probes = query_groups.mapInArrow(
        select_probes, f"asker {query_group_type}, probes array<long>"
    )
    return TokenGroupMatrix(
        matrix, materialize(probes).select("asker", explode("probes").alias("token"))
    )


def find_likely_pairs(matrix: TokenGroupMatrix) -> DataFrame:
    """Pair each ``visitor`` with at most one ``host``: the largest group sharing a probe token."""
    probes = matrix.probes.selectExpr(
        "token", "struct(asker.weight, asker.group_id) AS own"
    )
    largest_by_token = probes.groupBy("token").agg(
        F.max("own").alias("heaviest"), count("*").alias("n")
    )
    return (
        join_lookup(
            probes, largest_by_token.filter("n > 1"), ["token"], "n", broadcast_bytes=0
        )
        .groupBy(col("own.group_id").alias("visitor"))
        .agg(expr("max(heaviest).group_id AS host"))
        .filter("visitor != host")
    )


def find_candidate_pairs(
    matrix: TokenGroupMatrix, threshold: Fraction, clusters: DataFrame | None = None
) -> DataFrame:
    """Return distinct candidate group pairs, with the smaller as ``visitor``, the larger as ``host``.

    ``clusters`` optionally maps every ``group_id`` to a cluster ID, ``circle``. Probes are then
    joined to other clusters containing their token before being expanded to groups, so
    intra-cluster pairs are never generated.
    """
    if clusters is None:
        matches = matrix.probes.join(matrix.cells, "token")
    else:
        probed_postings = matrix.cells.join(matrix.probes, "token", "left_semi")
        probed_postings = materialize(probed_postings.join(clusters, "group_id"))
        matches = (
            matrix.probes.withColumn("asker_id", col("asker.group_id"))
            .join(
                clusters.selectExpr("group_id AS asker_id", "circle AS own_circle"),
                "asker_id",
            )
            .join(probed_postings.select("token", "circle").distinct(), "token")
            .filter("circle != own_circle")
            .join(probed_postings, ["token", "circle"])
        )
    sort_keys = "struct(asker.weight, asker.group_id), struct(weight, group_id)"
    return (
        matches.filter("asker.group_id != group_id AND asker.least <= most")
        .filter(
            f"least * {threshold.numerator} <= asker.most * {threshold.denominator}"
        )
        .selectExpr(
            f"least({sort_keys}).group_id AS visitor",
            f"greatest({sort_keys}).group_id AS host",
        )
        .distinct()
    )


def _select_probe_tokens(
    members: Members,
    shared_tokens: np.ndarray,
    n_groups: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Select the prefix tokens a group's members use to find matches of equal or greater size."""
    indices, is_shared = find(shared_tokens, members.tokens)
    numerator, denominator = threshold.as_integer_ratio()
    probes = [shared_tokens[:0]]
    for start, end in pairwise(members.bounds):
        min_overlap = -(-2 * numerator * (end - start) // (numerator + denominator))
        shared_indices = indices[start:end][is_shared[start:end]]
        if len(shared_indices) >= min_overlap:
            rarest_first = shared_indices[
                np.argsort(n_groups[shared_indices], kind="stable")
            ]
            probes.append(
                shared_tokens[rarest_first[: len(shared_indices) - min_overlap + 1]]
            )
    return np.unique(np.concatenate(probes))
