"""All names, addresses, numbers and keys below are synthetic test data."""

import hashlib
import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barmill.errors import SettingsError
from barmill.llm import pii_search
from barmill.llm import pii_segments as segments
from barmill.llm.pii import (
    default_span_model,
    find_personal_data,
    fit_span_model,
    mask_personal_data,
    personal_data_query,
    detect_spans,
)
from barmill.llm.pii_examples import generate_synthetic_examples
from barmill.llm.pii_patterns import Span, find_pattern_spans
from barmill.llm.semi_crf import SegmentModel, fit_segment_model
from barmill.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    add_conflicting_columns,
)

PII_FRAGMENTS = [
    *"a_@@..-+ (é0",
    "1.2",
    "256",
    "a@b.c",
    "4111111111111111",
    "+49 30 1234",
]


def reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match):
        values = [
            digit * (1 + n % 2)
            for n, digit in enumerate(reversed(extract_digits(match)))
        ]
        return (
            13 <= len(values) <= 19 and sum(v - 9 * (v > 9) for v in values) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model():
    return default_span_model()


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_detection_takes_linear_time_on_repeated_characters(model):
    start_time, n = time.process_time(), 300_000
    for text in ("a" * n + "@", "7" * n, "0" * n + ".1.2.3", "+1" + " " * n):
        detect_spans(text, model)
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize("seed", range(20))
def test_decoding_matches_brute_force_search(seed):
    rng = np.random.default_rng(seed)
    spans = [
        (a, b)
        for b in range(1, 7)
        for a in range(max(b - 3, 0), b)
        if rng.random() < 0.7
    ]
    features = {str(span): row for row, span in enumerate(spans)}
    weights = rng.normal(size=(len(spans), 3))
    model = SegmentModel(("x", "y"), features, weights, rng.normal(size=(3, 3)))

    def enumerate_segmentations(start, prev_label):
        if start == 6:
            yield model.transitions[prev_label, 0], []
            return
        for score, rest in enumerate_segmentations(start + 1, 0):
            yield model.transitions[prev_label, 0] + score, rest
        for end, label in (
            (b, label) for a, b in spans if a == start for label in (1, 2)
        ):
            segment_score = (
                model.transitions[prev_label, label]
                + weights[features[str((start, end))], label]
            )
            for score, rest in enumerate_segmentations(end, label):
                yield segment_score + score, [
                    (start, end, model.kinds[label - 1]),
                    *rest,
                ]

    lattice = [
        [(a, [str((a, b))]) for a, b in spans if b == end] for end in range(1, 7)
    ]
    assert model.best_entities(lattice) == max(enumerate_segmentations(0, 0))[1]


def test_training_learns_label_transitions():
    def make_lattice(first_feature):
        return [[(0, [first_feature])], [(1, ["same"])]]

    examples = [
        (make_lattice("one"), [(0, 1, "a"), (1, 2, "b")]),
        (make_lattice("two"), [(0, 1, "c"), (1, 2, "d")]),
    ]
    fitted_model = fit_segment_model(examples, epochs=200, seed=0)
    assert all(
        fitted_model.best_entities(lattice) == entities
        for lattice, entities in examples
    )


def test_detects_exact_span_boundaries_on_held_out_sentences(model):
    expected, predicted = set(), set()
    for index, (text, spans) in enumerate(generate_synthetic_examples(600, seed=99)):
        expected |= {(index, *span[1:]) for span in spans}
        predicted |= {
            (index, *span[1:])
            for span in detect_spans(text, model)
            if span.kind != "ip"
        }
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_masking_replaces_only_pii(spark, model):
    masked_by_text = {
        "😀 write to jo.doe@example.com or 192.0.2.7.": "😀 write to [EMAIL] or [IP].",
        "or to zoë.müller@example.org today": "or to [MAILBOX] today",
        "paid 4111 1111 1111 1111 and 4111111111111112 too": "paid [CARD] and [ACCOUNT] too",
        "call +1 (202) 555-0143 or (202) 555-0144 now": "call [PHONE] or [TELEPHONE] now",
        "Dr. Alma Quist lives at 12 Fable Road, born 1980-02-03.": (
            "Dr. [PERSON] lives at [ADDRESS], born [BIRTH_DATE]."
        ),
        f'token = "{"0a1b2c3d" * 5}" here': 'token = "[SECRET]" here',
        f"use {'AKIA' + 'MADEUP' * 2 + 'KEYS'} and password={'9f' * 9} then": (
            "use [SECRET] and password=[SECRET] then"
        ),
    }
    rng = random.Random(1)
    clean_texts = EDGE_CASE_TEXTS + [
        generate_text(rng, 3000, lang) for lang in SYLLABLES
    ]
    clean_texts += [
        "Version 2.0 of 2019 had 1,250,000 users, up 12% since 2018-01-05 (see page 14)."
    ]
    clean_texts += [
        "Open data/exports/v2.1/table_0042.parquet or www.example.org/terms/edition-3.0 now."
    ]
    docs = add_conflicting_columns(documents(spark, [*masked_by_text, *clean_texts]))
    result = mask_personal_data(docs.union(docs), model)
    assert [row[1] for row in collect_sorted_rows(result)[::2]] == [
        *masked_by_text.values(),
        *clean_texts,
    ]
    assert collect_sorted_rows(result.drop("text")) == collect_sorted_rows(
        docs.union(docs).drop("text")
    )


def test_masks_names_and_passwords_without_nearby_digits(spark, model):
    padding = "and so on " * 40
    masked_by_text = {
        "Regards,\nAlma Quist": "Regards,\n[PERSON]",
        "dear Alma Quist": "dear [PERSON]",
        "DR. Alma Quist": "DR. [PERSON]",
        "name: \t Alma Quist": "name: \t [PERSON]",
        "Dr. Łukasz Nowak": "Dr. [PERSON]",
        "Alma Quist": "[PERSON]",
        f"{padding}we met Alma Quist there {padding}": f"{padding}we met [PERSON] there {padding}",
        "password=correcthorsebattery": "password=[SECRET]",
        "PASSWORD:\n  correcthorsebattery": "PASSWORD:\n  [SECRET]",
    }
    clean_texts = [
        "Licensed under the Apache License.",
        "my dear friend forgot the password again",
    ]
    result = mask_personal_data(
        documents(spark, [*masked_by_text, *clean_texts]), model
    )
    assert [row[1] for row in collect_sorted_rows(result)] == [
        *masked_by_text.values(),
        *clean_texts,
    ]


@pytest.mark.parametrize("noise", [0, 0.7])
def test_pruned_search_matches_exhaustive_decoding(model, noise, monkeypatch):
    monkeypatch.setattr(pii_search, "_BLOCK_TOKENS", 50)
    rng = np.random.default_rng(1)
    perturbed_params = (
        rng.normal(values, noise) for values in (model.weights, model.transitions)
    )
    model = SegmentModel(model.kinds, model.features, *perturbed_params)
    texts = [text for text, _ in generate_synthetic_examples(200, seed=5)]
    texts += [generate_text(random.Random(1), 300), *EDGE_CASE_TEXTS[3:]]
    vocabulary = set(segments.get_feature_symbols(model.features))
    for text, actual in zip(
        texts, pii_search.SpanSearch(model).spans(texts), strict=True
    ):
        pieces = segments.split_pieces(text)
        starts, ends = segments.get_token_offsets(pieces[segments.CONTEXT_TOKENS :])
        all_segments = segments.enumerate_segments(pieces, segments.MAX_TOKENS)
        entities = model.best_entities(
            segments.build_lattice(pieces, all_segments, vocabulary)
        )
        assert actual == [
            (kind, starts[start], ends[end - 1]) for start, end, kind in entities
        ]


def test_training_learns_long_spans_and_rejects_overlapping_spans():
    text = "the phrase is one two three four five six seven eight nine ten eleven twelve, he said"
    span = Span("recovery", text.index("one"), text.index(","))
    assert detect_spans(text, fit_span_model([(text, [span])] * 20)) == [span]
    with pytest.raises(SettingsError, match="no tokens of its own"):
        fit_span_model([(text, [span, span._replace(kind="other")])])


def test_edge_case_texts_and_empty_input_have_no_spans(spark, model):
    docs = add_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    assert collect_sorted_rows(find_personal_data(docs, model)) == [
        (n, []) for n in range(len(EDGE_CASE_TEXTS))
    ]
    assert find_personal_data(docs.limit(0), model).isEmpty()


def test_query_counts_and_hashes_pattern_spans(spark, sample_dir):
    texts = collect_sorted_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    actual = collect_sorted_rows(personal_data_query(spark, sample_dir))
    for (doc_id, text), row in zip(texts, actual, strict=True):
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            serialized_spans.count(f"{kind}:")
            for kind in ("email", "ip", "card", "phone")
        ]
        assert row[:6] == (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert row[6].startswith(serialized_spans)
    assert any("secret:" in row[6] for row in actual)
