import random
import re

import pyarrow as pa
import pytest

from barmill.errors import SettingsError
from barmill.llm.license_notices import Template, common_templates
from barmill.llm.licenses import (
    BAND_ROWS,
    TemplateIndex,
    required_band_count,
    license_scan_query,
    scan_licenses,
)
from barmill.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)


def shingles(text):
    tokens = re.findall(r"\w+", text.lower())
    return list(zip(tokens, tokens[1:], tokens[2:]))


def max_containment(text, template):
    template_shingles = set(shingles(template))
    text_shingles = shingles(text)
    overlaps = (
        template_shingles & set(text_shingles[i : i + 2 * len(template_shingles)])
        for i in range(len(text_shingles))
    )
    return max(map(len, overlaps), default=0) / len(template_shingles)


@pytest.mark.parametrize("least", [0.8, 0.6])
def test_index_scan_matches_brute_force(least):
    rng = random.Random(1)
    templates = [
        Template(f"L{n}", "any", generate_text(rng, n, "bb"))
        for n in (3, 5, 9, 17, 30, 80)
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(40))} {apply_random_edits(rng, text, rng.randrange(5))} {generate_text(rng, 9)}"
        for _, _, text in templates * 40
    ]
    results = TemplateIndex(templates, least, miss_rate=1e-6).scan(pa.array(texts))
    for text, notices in zip(texts, results, strict=True):
        expected = {
            name: max_containment(text, template_text)
            for name, _, template_text in templates
        }
        assert {notice["license"]: notice["containment"] for notice in notices} == {
            name: containment
            for name, containment in expected.items()
            if containment >= least
        }


@pytest.mark.parametrize("similarity", [0.2, 0.5, 0.9])
def test_band_count_is_minimal_for_target_miss_rate(similarity):
    n_bands = required_band_count(similarity, 1e-6)
    band_miss_rate = 1 - similarity**BAND_ROWS
    assert band_miss_rate**n_bands <= 1e-6 < band_miss_rate ** (n_bands - 1)


def test_each_builtin_template_matches_only_its_own_license(spark):
    templates = common_templates()
    result_df = scan_licenses(
        documents(spark, [f"Note: {template.text.upper()}." for template in templates])
    )
    assert [row[1] for row in collect_sorted_rows(result_df)] == [
        [template.license] for template in templates
    ]


def test_reports_code_point_offsets_for_notices_in_long_text(spark):
    body = generate_text(random.Random(2), 50_000, "cc")
    text = f"😀 All rights reserved. {body} “Released under the MIT\nLicense”"
    (result,) = scan_licenses(documents(spark, [text])).collect()
    assert [
        (notice.terms, text[notice.start : notice.end]) for notice in result.notices
    ] == [
        ("reserved", "All rights reserved"),
        ("permissive", "Released under the MIT\nLicense"),
    ]


def test_finds_no_notices_in_edge_case_texts_or_scattered_phrases(spark):
    filler = generate_text(random.Random(3), 30)
    texts = [
        *EDGE_CASE_TEXTS,
        f"released under the {filler} under the MIT {filler} the MIT license",
    ]
    docs = add_conflicting_columns(documents(spark, texts))
    results = collect_sorted_rows(scan_licenses(docs.union(docs)))
    assert [row[1:] for row in results] == [([], [])] * 2 * len(texts)
    assert scan_licenses(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("templates", [[], [Template("X", "any", "too short")]])
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(SettingsError):
        scan_licenses(documents(spark, []), templates)


def test_query_flags_only_documents_with_notices(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    expected_df = docs.selectExpr(
        "doc_id", "text RLIKE '(?i)licensed? |license[.]|rights reserved'"
    )
    result_df = license_scan_query(spark, sample_dir).selectExpr(
        "doc_id", "n_notices > 0"
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)
