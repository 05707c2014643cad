import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from barmill.errors import SettingsError
from barmill.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_join_query,
)
from barmill.llm.token_groups import (
    build_groups,
    build_matrix,
    find_likely_pairs,
    find_candidate_pairs,
)
from barmill.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
    words,
)


def brute_force_pairs(texts, shingle_size, threshold_percent):
    """Compare all pairs and return (index, shingle count, component ID, degree) for each text."""
    shingle_sets = []
    for text in texts:
        tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else ()
        shingle_sets.append(
            {" ".join(tokens[start : start + shingle_size]) for start in starts}
        )
    roots, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return [
        (n, len(shingle_sets[n]), roots[n], degrees[n])
        for n in range(len(shingle_sets))
    ]


def generate_overlapping_texts(seed):
    """Generate duplicates, near-threshold clusters and edit chains, and texts sharing a passage."""
    rng = random.Random(seed)
    shared_passage = generate_text(rng, 60)
    texts = EDGE_CASE_TEXTS * 2 + ["ONE two three", "É", "é"]
    for length in (12, 40, 90, 90, 300):
        original = edited = generate_text(rng, length)
        texts += [original] * 3 + [
            apply_random_edits(rng, original, rng.randrange(4)) for _ in range(25)
        ]
        texts += [
            edited := apply_random_edits(rng, edited, 1 + length // 100)
            for _ in range(12)
        ]
    texts += [
        f"{shared_passage} {generate_text(rng, rng.choice([1, 3, 6, 12, 80]))}"
        for _ in range(60)
    ]
    long_text = generate_text(rng, 20_000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 200),
        long_text[: len(long_text) // 2],
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("size", "percent", "group_tokens"),
    [(4, 85, 200_000), (5, 80, 400), (2, 50, 1), (3, 100, 400)],
)
def test_similarity_join_matches_brute_force(spark, size, percent, group_tokens):
    texts = generate_overlapping_texts(seed=size)
    docs = add_conflicting_columns(documents(spark, texts))
    result_df = jaccard_components(docs, size, percent / 100, group_tokens)
    assert collect_sorted_rows(result_df) == brute_force_pairs(texts, size, percent)


@pytest.mark.parametrize(
    ("size", "percent", "group_tokens"), [(5, 80, 300), (4, 85, 1)]
)
def test_skipping_connected_pairs_preserves_components(
    spark, size, percent, group_tokens
):
    texts = generate_overlapping_texts(seed=percent)
    docs = documents(spark, texts)
    result_df = jaccard_components(
        docs, size, percent / 100, group_tokens, count_links=False
    )
    assert collect_sorted_rows(result_df) == [
        row[:3] for row in brute_force_pairs(texts, size, percent)
    ]


def test_similarity_threshold_is_inclusive(spark):
    texts = [" ".join(map(str, range(n))) for n in (20, 17, 14)]
    result_df = jaccard_components(documents(spark, texts), 1, 0.85, group_tokens=1)
    assert collect_sorted_rows(result_df) == [
        (0, 20, 0, 1),
        (1, 17, 0, 1),
        (2, 14, 2, 0),
    ]


def build_token_matrix(spark, token_sets):
    """Build a token matrix with one group per set and a similarity threshold of 0.8."""
    rows = [(set_id, 1, set_id, tokens) for set_id, tokens in enumerate(token_sets)]
    schema = "set_id long, copies long, group_id long, tokens array<long>"
    return build_matrix(
        build_groups(spark.createDataFrame(rows, schema)), Fraction(4, 5)
    )


def test_prunes_group_pairs_sharing_only_boilerplate(spark):
    boilerplate = list(range(70))
    token_sets = [
        boilerplate + [1000 * (n // 2 + 1) + t for t in range(30)] for n in range(5)
    ]
    assert collect_sorted_rows(
        find_candidate_pairs(build_token_matrix(spark, token_sets), Fraction(4, 5))
    ) == [(0, 1), (2, 3)]


def test_cluster_needs_one_pair_per_group_then_only_cross_component_pairs(spark):
    matrix = build_token_matrix(spark, [[*range(50), 100 + n] for n in range(200)])
    assert collect_sorted_rows(find_likely_pairs(matrix)) == [
        (n, 199) for n in range(199)
    ]
    components = spark.range(200).selectExpr("id AS group_id", "least(id, 1) AS circle")
    pairs = find_candidate_pairs(matrix, Fraction(4, 5), components)
    assert collect_sorted_rows(pairs) == [(0, n) for n in range(1, 200)]


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    rng = random.Random(6)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    texts = [apply_random_edits(rng, text, 1), text, text, other_text, None, None, ""]
    docs = add_conflicting_columns(documents(spark, texts))
    deduplicated_df = drop_near_duplicates(docs.union(docs.filter("doc_id IN (0, 3)")))
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        docs.filter("doc_id NOT IN (1, 2)")
    )


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_rejects_zero_threshold(spark):
    with pytest.raises(SettingsError):
        jaccard_components(documents(spark, []), threshold=0)


def test_query_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = brute_force_pairs([text for _, text in rows], 4, 85)
    assert collect_sorted_rows(jaccard_join_query(spark, sample_dir)) == [
        (rows[n][0], n_shingles, rows[root][0], degree)
        for n, n_shingles, root, degree in expected
    ]
