import random
from collections import Counter
from itertools import cycle

import pytest

from barmill.llm.mixing import (
    count_copies,
    assign_cyclic_weights,
    compute_document_sizes,
    mix_documents,
    plan_mixture,
    source_mixing_query,
)
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, add_conflicting_columns, words

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def reference_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets, remaining_budget = (
        dict(zip(sorted_sources, cycle((5, 2, 1)))),
        {},
        1.5 * sum(source_sizes.values()),
    )
    while True:
        allocations = {
            source: remaining_budget * weights[source] / sum(weights.values())
            for source in weights
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_standard_mix(rows):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for _, doc_size, _, _, sampled_words, copies, source in rows:
        assert sampled_words == copies * doc_size and 0 <= copies <= 2
        source_sizes[source] += doc_size
        sampled_sizes[source] += sampled_words
        max_doc_sizes[source] = max(max_doc_sizes[source], doc_size)
    targets = reference_targets(source_sizes)
    for _, _, source_size, target, _, _, source in rows:
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2 + 1e-6


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["a", "B", "", "é", "\U0001f600", "\uffee", None]
    texts = EDGE_CASE_TEXTS + ["word " * rng.randrange(60) for _ in range(3000)]
    rows = [(doc_id, text, rng.choice(sources)) for doc_id, text in enumerate(texts)]
    return add_conflicting_columns(
        make_df(spark, SOURCE_DOCUMENT_SCHEMA, [*rows, (-1, None, "wordless")])
    )


def test_each_source_is_within_half_a_document_of_target(docs):
    sizes = compute_document_sizes(docs)
    rows = collect_sorted_rows(
        count_copies(sizes, plan_mixture(sizes, assign_cyclic_weights(sizes)))
    )
    texts = collect_sorted_rows(docs.select("doc_id", "text"))
    assert [row[:2] for row in rows] == [
        (doc_id, len(words(text))) for doc_id, text in texts
    ]
    assert_standard_mix(rows)


def test_sampling_depends_on_seed_not_partitioning(docs):
    def collect_mixture(df, seed):
        sizes = compute_document_sizes(df)
        return collect_sorted_rows(
            mix_documents(
                df, plan_mixture(sizes, assign_cyclic_weights(sizes), seed=seed)
            )
        )

    baseline = collect_mixture(docs, seed=0)
    assert (
        baseline
        == collect_mixture(docs.repartition(5), seed=0)
        != collect_mixture(docs, seed=1)
    )
    assert (
        set(baseline) < set(collect_sorted_rows(docs)) and len(baseline) > docs.count()
    )


@pytest.mark.parametrize(
    ("share", "targets"), [(1, [30, 60, 110, 0]), (9, [30, 60, 300, 0])]
)
def test_redistributes_excess_budget_until_weighted_sources_are_capped(
    spark, share, targets
):
    rows = [
        (doc_id, "w " * size, "abcd"[doc_id])
        for doc_id, size in enumerate((10, 20, 100, 70))
    ]
    sizes = compute_document_sizes(make_df(spark, SOURCE_DOCUMENT_SCHEMA, rows))
    weights = make_df(
        spark, WEIGHT_SCHEMA, [("a", 8.0), ("b", 1.0), ("c", 1.0), ("absent", 5.0)]
    )
    result_df = count_copies(sizes, plan_mixture(sizes, weights, share, max_epochs=3))
    assert [row[3] for row in collect_sorted_rows(result_df)] == pytest.approx(targets)


def test_duplicate_rows_are_counted_separately_and_sampled_together(spark):
    docs = make_df(
        spark, SOURCE_DOCUMENT_SCHEMA, [(n // 2, "two words", "a") for n in range(8)]
    )
    sizes = compute_document_sizes(docs)
    mixed = collect_sorted_rows(
        mix_documents(docs, plan_mixture(sizes, assign_cyclic_weights(sizes)))
    )
    assert sorted(Counter(mixed).values()) == [2, 2, 4, 4]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_returns_empty_mixture(spark, rows):
    docs = make_df(spark, SOURCE_DOCUMENT_SCHEMA, rows)
    sizes = compute_document_sizes(docs)
    plan = plan_mixture(sizes, assign_cyclic_weights(sizes))
    assert mix_documents(docs, plan).isEmpty() and count_copies(
        sizes, plan
    ).count() == len(rows)


def test_query_matches_standard_mix(spark, sample_dir):
    assert_standard_mix(collect_sorted_rows(source_mixing_query(spark, sample_dir)))
