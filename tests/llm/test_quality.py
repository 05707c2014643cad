import random
from collections import Counter

import numpy as np
import pytest

from barmill.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    fit_platt_scaling,
    quality_rules_query,
    score_quality,
)
from barmill.sources.tables import read_table
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    uppercase_and_punctuate,
    add_conflicting_columns,
    words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        generate_text(rng, rng.randrange(20, 200), rng.choice(["aa", "bb"]))
        for _ in range(200)
    ]
    texts = [
        uppercase_and_punctuate(text) if n % 4 == 0 else text
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (3, 1),
        (7, None),
        (None, 1),
        (999, 0),
    ]
    return fit_quality_model(
        documents(spark, texts), make_df(spark, LABEL_SCHEMA, labels)
    )


def test_counts_match_reference(spark, model):
    rng = random.Random(2)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("ab é\n\n  \t#|", k=n)) for n in range(300)
    ]
    texts.append(generate_text(rng, 60_000))
    actual = collect_sorted_rows(
        score_quality(add_conflicting_columns(documents(spark, texts)), model)
    )
    assert [row[1:7] for row in actual] == [reference_counts(text) for text in texts]
    assert not any(base_failed and kept for *_, base_failed, kept, _, _ in actual)


def test_repetition_rule_fails_only_above_20_percent(spark, model):
    texts = [f"a b c d e {' '.join(map(str, range(n)))} a b c d e" for n in (40, 39)]
    scored_df = score_quality(documents(spark, texts), model)
    assert collect_sorted_rows(
        scored_df.select("doc_id", "n_repeat_words", "base_failed")
    ) == [
        (0, 10, False),
        (1, 10, True),
    ]


def test_filter_preserves_columns_and_duplicates_of_clean_rows(spark, model):
    clean_text = generate_text(random.Random(3), 80)
    docs = add_conflicting_columns(
        documents(
            spark, [clean_text, uppercase_and_punctuate(clean_text), None, "too short"]
        )
    )
    assert (
        collect_sorted_rows(filter_by_quality(docs.union(docs), model))
        == collect_sorted_rows(docs.filter("doc_id = 0")) * 2
    )


def test_holdout_predictions_are_accurate_and_calibrated(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    fitted_model = fit_quality_model(docs, labels.filter("doc_id % 3 > 0"))
    holdout_df = score_quality(docs, fitted_model).join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    rows = collect_sorted_rows(
        holdout_df.filter("NOT base_failed").select("probability", "quality")
    )
    y_prob, y_true = np.array(rows).T
    assert np.mean((y_prob >= 0.5) == y_true) >= 0.97
    assert np.mean((y_prob - y_true) ** 2) <= 0.02


def test_distinguishes_repeated_unseen_words_from_short_clean_text(spark):
    def generate_corpus():
        for doc_id in range(120):
            unique_words = dict.fromkeys(words(generate_text(rng, 300)))
            selected_words = list(unique_words)[: rng.choice([11, 15, 100])]
            yield "".join(
                f"{word} " * (1 if doc_id % 3 else 4) for word in selected_words
            )

    rng = random.Random(6)
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(120)]
    fitted_model = fit_quality_model(
        documents(spark, generate_corpus()), make_df(spark, LABEL_SCHEMA, labels)
    )
    scored_df = score_quality(documents(spark, generate_corpus()), fitted_model)
    assert collect_sorted_rows(scored_df.select("doc_id", "kept")) == labels


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(4)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-(0.5 * margins - 1)))
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.5, -1), abs=0.06)


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_falls_back_to_rules_when_a_class_is_missing(spark, labels):
    docs = documents(spark, [generate_text(random.Random(5), 50), "short"])
    fallback_model = fit_quality_model(docs, make_df(spark, LABEL_SCHEMA, labels))
    predictions = score_quality(docs, fallback_model).select("doc_id", "kept")
    assert collect_sorted_rows(predictions) == [(0, True), (1, False)]
    assert score_quality(docs.limit(0), fallback_model).isEmpty()


def test_query_is_deterministic_and_matches_reference(spark, sample_dir):
    first_run, second_run = (
        collect_sorted_rows(quality_rules_query(spark, sample_dir)) for _ in range(2)
    )
    texts = collect_sorted_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert first_run == second_run
    assert [row[:7] for row in first_run] == [
        (doc_id, *reference_counts(text)) for doc_id, text in texts
    ]
