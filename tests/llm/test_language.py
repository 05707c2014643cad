import random
import zlib

import pytest
from pyspark.sql.functions import when

from barmill.llm.language import (
    fit_language_model,
    identify_languages,
    is_held_out,
    language_id_query,
)
from barmill.sources.tables import read_table
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    languages = ["aa"] * 300 + ["bb"] * 40 + ["cc"] * 8
    rows = [
        (doc_id, generate_text(rng, rng.randrange(5, 80), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    rows += [(900, None, "zz"), (901, generate_text(rng, 30), None), rows[0]]
    return fit_language_model(
        add_conflicting_columns(make_df(spark, LABELLED_SCHEMA, rows)), per_language=50
    )


def test_identifies_common_and_rare_languages_in_unseen_texts(spark, model):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 20
    docs = documents(spark, [generate_text(rng, 30, lang) for lang in languages])
    predictions = collect_sorted_rows(identify_languages(docs, model))
    assert model.languages == ("aa", "bb", "cc")
    assert (
        [row[1] for row in predictions] == [row[3] for row in predictions] == languages
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    rng = random.Random(3)
    text = f"{generate_text(rng, 5_000, 'aa')} {generate_text(rng, 60_000, 'bb')}"
    assert identify_languages(documents(spark, [text]), model).first().lang_pred == "bb"


def test_prediction_for_unknown_script_is_not_accepted(spark, model):
    prediction = identify_languages(
        documents(spark, ["это совсем другой язык"]), model
    ).first()
    assert prediction.lang_pred in model.languages and prediction.lang_accepted == "und"


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 345 - ½ 😀"]
    docs = add_conflicting_columns(documents(spark, texts))
    predictions = collect_sorted_rows(identify_languages(docs.union(docs), model))
    assert predictions[::2] == predictions[1::2]
    for text, (_, language, score, _) in zip(texts, predictions[::2], strict=True):
        has_letter = any(character.isalpha() for character in text or "")
        assert (language != "und", score > 0) == (has_letter, has_letter) and score <= 1


@pytest.mark.parametrize(
    ("rows", "answer"), [([], "und"), ([(1, "tara mana", "aa")], "aa")]
)
def test_fits_on_empty_or_single_language_training_data(spark, rows, answer):
    fitted_model = fit_language_model(make_df(spark, LABELLED_SCHEMA, rows))
    docs = documents(spark, ["tara"])
    assert identify_languages(docs, fitted_model).first().lang_pred == answer
    assert identify_languages(docs.limit(0), fitted_model).isEmpty()


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_table(spark, sample_dir, "documents")
    labels = dict(collect_sorted_rows(docs.select("doc_id", "lang")))
    predictions = collect_sorted_rows(language_id_query(spark, sample_dir))
    assert [row[1] for row in predictions] == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    ]
    is_correct = [labels[row[0]] == row[2] for row in predictions if row[1]]
    assert sum(is_correct) >= 0.98 * len(is_correct)

    relabelled = docs.withColumn("lang", when(is_held_out(), "xx").otherwise(docs.lang))
    relabelled.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(language_id_query(spark, str(tmp_path))) == predictions
