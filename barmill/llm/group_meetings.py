"""Verify token-group matrix candidates by exact overlap, without emitting every matching pair."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    mode,
    row_number,
)

from barmill.llm.arrays import find, row_indices, row_sums
from barmill.llm.token_groups import (
    TokenGroupMatrix,
    Members,
    find_likely_pairs,
    find_candidate_pairs,
)
from barmill.operators.components import connected_components, find_component_roots
from barmill.operators.joins import fits_broadcast
from barmill.workspace import materialize

# Maximum number of probe groups compared against one replica of a build-side group.
PROBES_PER_TASK = 16

_PRODUCT_COLUMNS = 4096


def find_group_links(
    groups: DataFrame, pairs: DataFrame, threshold: Fraction, within: bool = True
) -> DataFrame:
    """Find similarity links between paired groups and, optionally, ``within`` each group.

    Each pair has a probe-side group (``visitor``) and a build-side group (``host``). The optional
    ``only`` column restricts the probe side to the listed members. Each comparison emits one row
    per linked ``set_id``, with the smallest set ID in its local component (``root``) and the number
    of documents it matched in that comparison (``n_links``).
    """
    probe_rank = row_number().over(Window.partitionBy("host").orderBy("visitor"))
    pairs = materialize(pairs.withColumn("copy", floor(probe_rank / PROBES_PER_TASK)))
    maybe_broadcast = broadcast if fits_broadcast(pairs) else lambda df: df
    probe_groups = groups.selectExpr("group_id AS visitor", "members").join(
        maybe_broadcast(pairs), "visitor"
    )
    if "only" in pairs.columns:
        member_filter = "filter(members, one -> `only` IS NULL OR array_contains(`only`, one.set_id))"
        probe_groups = probe_groups.withColumn("members", expr(member_filter))
    replicas = pairs.select("host", "copy").distinct()
    build_side_groups = (
        groups.selectExpr("group_id AS host", "members", "union")
        .join(maybe_broadcast(replicas), "host", "left" if within else "inner")
        .filter("copy IS NOT NULL OR size(members) > 1")
        .fillna({"copy": 0})
    )

    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [np.zeros((3, 0), np.int64)]
            for replica, members, token_union in zip(
                batch["copy"], batch["members"], batch["union"]
            ):
                if not token_union.is_valid:
                    results.append(group_index.links(Members.of(members)))
                    continue
                group_index = _GroupIndex(
                    Members.of(members), np.asarray(token_union.values), threshold
                )
                if within and replica.as_py() == 0:
                    results.append(group_index.links(group_index.members))
            yield pa.record_batch(
                list(np.hstack(results)), ["set_id", "root", "n_links"]
            )

    # Pin the partition count: near-duplicates compress so well that AQE would over-coalesce.
    n_partitions = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(
        build_side_groups.unionByName(
            probe_groups.select("host", "copy", "members"), allowMissingColumns=True
        )
        .repartition(n_partitions, "host", "copy")
        .sortWithinPartitions("host", "copy", col("union").isNull())
        .mapInArrow(compare_groups, "set_id long, root long, n_links long")
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each linked, non-root ``set_id`` to its ``root``, the smallest ID in its component."""
    return connected_components(links.select("set_id", "root")).toDF("set_id", "root")


def find_group_components(
    groups: DataFrame, matrix: TokenGroupMatrix, threshold: Fraction
) -> DataFrame:
    """Find the same connected components as verifying all candidate pairs, at much lower cost.

    A first pass with one comparison per group connects most of a large cluster. Groups that then
    fall entirely within the same component are never paired. When two groups have the same dominant
    component, only members outside it can add connections, so only those are used as probes.
    """
    initial_pairs = materialize(find_likely_pairs(matrix))
    roots = find_connected_components(
        find_group_links(groups, initial_pairs, threshold)
    )
    group_states = materialize(
        groups.select("group_id", explode("members.set_id").alias("set_id"))
        .join(roots, "set_id", "left")
        .withColumn("root", coalesce("root", "set_id"))
        .groupBy("group_id")
        .agg(
            mode("root", True).alias("main"),
            expr("collect_list(struct(set_id, root)) sets"),
        )
        .selectExpr(
            "group_id", "main", "filter(sets, one -> one.root != main).set_id AS others"
        )
    )
    component_labels = group_states.selectExpr(
        "group_id", "IF(size(others) = 0, xxhash64(main), group_id) circle"
    )
    candidate_pairs = find_candidate_pairs(matrix, threshold, component_labels)
    remaining_pairs = materialize(
        candidate_pairs.join(initial_pairs, ["visitor", "host"], "left_anti")
    )
    if not remaining_pairs.count():
        return roots

    bidirectional_expr = """inline(array(
        struct(visitor, host, IF(visitor_main = host_main, visitor_others, NULL) AS `only`),
        struct(host AS visitor, visitor AS host,
            IF(visitor_main = host_main, host_others, array()) AS `only`)
    ))"""
    probe_pairs = (
        remaining_pairs.join(
            group_states.toDF("visitor", "visitor_main", "visitor_others"), "visitor"
        )
        .join(group_states.toDF("host", "host_main", "host_others"), "host")
        .selectExpr(bidirectional_expr)
        .filter("`only` IS NULL OR size(`only`) > 0")
    )
    additional_links = find_group_links(groups, probe_pairs, threshold, within=False)
    return find_connected_components(
        additional_links.unionByName(roots, allowMissingColumns=True)
    )


class _GroupIndex:
    """A build-side group with its members' tokens encoded as indices into their token union."""

    def __init__(self, members: Members, token_union: np.ndarray, threshold: Fraction):
        self.members, self._union = members, token_union
        self._rows = row_indices(members.bounds)
        self._places = find(token_union, members.tokens)[0]
        self._part, self._whole = threshold.as_integer_ratio()

    def links(self, probes: Members) -> np.ndarray:
        """Match ``probes`` against this group and return the ``find_group_links`` columns."""
        members = self.members
        overlaps = self._intersections(probes)
        is_match = self._whole * overlaps >= self._part * (
            probes.sizes[:, None] + members.sizes - overlaps
        )
        probe_idx, member_idx = np.nonzero(
            np.triu(is_match, 1) if probes is members else is_match
        )

        ids, inverse = np.unique(
            np.concatenate((probes.ids, members.ids)), return_inverse=True
        )
        src = inverse[probe_idx]
        dst = inverse[len(probes.ids) + member_idx]
        n_links = np.zeros(len(ids), np.int64)
        np.add.at(n_links, src, members.copies[member_idx])
        np.add.at(n_links, dst, probes.copies[probe_idx])
        return np.stack((ids, ids[find_component_roots(len(ids), src, dst)], n_links))[
            :, n_links > 0
        ]

    def _intersections(self, probes: Members) -> np.ndarray:
        """Count shared tokens per (probe, member) pair. Probes pruned by the token union get 0."""
        rows = row_indices(probes.bounds)
        if probes is self.members:
            token_idx = self._places
            mask = np.bincount(self._places)[self._places] > 1
        else:
            token_idx, mask = find(self._union, probes.tokens)
        mask &= (
            self._whole * row_sums(mask, probes.bounds) >= self._part * probes.sizes
        )[rows]
        rows, token_idx = rows[mask], token_idx[mask]

        overlaps = np.zeros((len(probes.ids), len(self.members.ids)), np.int64)
        shared_token_idx = np.flatnonzero(np.bincount(token_idx))
        for start in range(0, len(shared_token_idx), _PRODUCT_COLUMNS):
            chunk = shared_token_idx[start : start + _PRODUCT_COLUMNS]
            # Tokens outside this chunk map to a trailing column that is excluded from the product.
            columns = np.full(len(self._union), len(chunk))
            columns[chunk] = np.arange(len(chunk))
            left, right = (
                np.zeros((n, len(chunk) + 1), np.float32) for n in overlaps.shape
            )
            left[rows, columns[token_idx]] = right[
                self._rows, columns[self._places]
            ] = 1
            overlaps += (left[:, :-1] @ right[:, :-1].T).astype(np.int64)
        return overlaps
