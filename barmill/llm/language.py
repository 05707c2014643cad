"""Language identification using averaged subword embeddings and a linear softmax classifier.

Implements Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016), on hashed
character 2- to 4-grams. A calibration set determines the softmax temperature and the two rejection
thresholds. Prediction is one pass over the corpus without a shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64

from barmill.llm.batches import map_texts
from barmill.llm.features import (
    NUM_BUCKETS,
    Example,
    Features,
    hash_char_ngrams,
    compute_term_frequencies,
    sample_examples,
    split_for_calibration,
)
from barmill.operators.joins import join_lookup
from barmill.sources.tables import read_table

UNDETERMINED = "und"

# Small training sets need more epochs than large ones, so the training budget is set in steps.
TRAINING_STEPS = 6000


class LanguageModel(NamedTuple):
    """A trained language classifier. ``seen`` masks the hash buckets observed in training."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    seen: np.ndarray
    min_score: float = 0.0
    min_familiar: float = 0.0

    def logits(self, buckets: np.ndarray, freqs: np.ndarray) -> np.ndarray:
        """Project a text's mean embedding to one logit per language."""
        return freqs @ self.embeddings.take(buckets, axis=0) @ self.output

    def familiar(self, buckets: np.ndarray, freqs: np.ndarray) -> float:
        """Return a text's coverage: the fraction of its subwords seen in training."""
        return float(freqs @ self.seen.take(buckets))


def fit_language_model(
    docs: DataFrame,
    per_language: int = 500,
    max_examples: int = 20_000,
    dimensions: int = 16,
    precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on a seeded sample of the rows that have both ``text`` and ``lang``.

    The sample has about ``per_language`` documents per language and at most ``max_examples``.
    A quarter is held out to calibrate the thresholds, so that accepted predictions on that set
    reach the target ``precision``. With no examples, the model has no languages.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        "doc_id", col("lang").alias("label")
    )
    uniform_hash = xxhash64("doc_id", lit(seed)) / 2.0**64 + 0.5
    labels = (
        join_lookup(labelled, labelled.groupBy("label").count(), ["label"], "count")
        .withColumn("turn", uniform_hash * col("count"))
        .filter(col("turn") <= per_language)
    )
    examples = sample_examples(docs, labels, _featurize, max_examples)
    training_set, calibration_set = split_for_calibration(examples)
    model = _train_sgd(training_set, dimensions, seed)
    return _calibrate(model, calibration_set, precision) if calibration_set else model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row of ``docs`` from its full ``text``, ignoring other columns.

    - ``lang_pred``: the most probable trained language, with ties broken by name.
    - ``score``: its calibrated probability.
    - ``lang_accepted``: the same language, or ``und`` if the score or the subword coverage is too
      low, e.g. for a text in an unseen script.

    A text that is null or has no letters gets ``und`` and a score of 0, as do all texts if the
    model has no languages. Duplicate rows get identical results.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_batch(texts: pa.Array) -> dict:
        model = LanguageModel(*broadcast_model.value)
        features = _featurize(texts)
        predictions = [
            (
                _predict_language(model, *features.row(i))
                if has_letter and model.languages
                else (UNDETERMINED, 0.0, UNDETERMINED)
            )
            for i, has_letter in enumerate(
                pc.match_substring_regex(texts, r"\pL").to_pylist()
            )
        ]
        return dict(zip(("lang_pred", "score", "lang_accepted"), zip(*predictions)))

    return map_texts(
        docs, predict_batch, "lang_pred string, score double, lang_accepted string"
    )


def _predict_language(
    model: LanguageModel, buckets: np.ndarray, freqs: np.ndarray
) -> tuple:
    probs = _softmax(model.logits(buckets, freqs).astype(float))
    language = model.languages[probs.argmax()]
    score = float(probs.max())
    is_accepted = (
        score >= model.min_score
        and model.familiar(buckets, freqs) >= model.min_familiar
    )
    return language, score, language if is_accepted else UNDETERMINED


def _featurize(texts: pa.Array) -> Features:
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    return compute_term_frequencies(hash_char_ngrams(padded, range(2, 5)), len(texts))


def _train_sgd(
    examples: list[Example], dimensions: int, seed: int, initial_lr: float = 0.2
) -> LanguageModel:
    """Minimize cross-entropy with SGD, decaying the learning rate linearly to zero."""
    languages = tuple(sorted({example.label for example in examples}))
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((NUM_BUCKETS, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, len(languages))).astype(
        np.float32
    )
    seen = np.zeros(NUM_BUCKETS, bool)

    epochs = max(3, TRAINING_STEPS // max(len(examples), 1))
    indices = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for i, lr in zip(
        indices, np.linspace(initial_lr, 0, len(indices), dtype=np.float32)
    ):
        language, buckets, freqs = examples[i]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = freqs @ vectors
        error = _softmax(mean_embedding @ output)
        error[languages.index(language)] -= 1
        # Scale the update so that its effect on the mean embedding is independent of text length.
        embeddings[buckets] = vectors - np.outer(
            freqs / (freqs @ freqs), lr * output @ error
        )
        output -= np.outer(mean_embedding, lr / 10 * error)
        seen[buckets] = True
    return LanguageModel(languages, embeddings, output, seen)


def _calibrate(
    model: LanguageModel, examples: list[Example], precision: float
) -> LanguageModel:
    """Select the temperature that minimizes log loss, then set the rejection thresholds."""
    logits = np.array(
        [model.logits(buckets, freqs) for _, buckets, freqs in examples], float
    )
    labels = np.array([model.languages.index(example.label) for example in examples])
    # Label smoothing (one pseudo-error) keeps the temperature above zero at perfect accuracy.
    epsilon = 1 / (len(examples) + 2)
    targets = (1 - epsilon) * np.eye(len(model.languages))[labels] + epsilon / len(
        model.languages
    )
    temperature = min(
        np.geomspace(0.1, 10, 61).tolist(),
        key=lambda value: -(targets * np.log(_softmax(logits / value) + 1e-300)).sum(),
    )

    scores = _softmax(logits / temperature).max(axis=1)
    by_score_desc = np.argsort(-scores, kind="stable")
    correct = (logits.argmax(axis=1) == labels)[by_score_desc]
    cutoffs = np.flatnonzero(
        np.cumsum(correct) >= precision * np.arange(1, len(correct) + 1)
    )
    rejected_scores = scores[by_score_desc][cutoffs.max(initial=-1) + 1 :]
    coverages = [model.familiar(buckets, freqs) for _, buckets, freqs in examples]
    # Subwords of an unseen script still collide with seen buckets at about this rate.
    collision_rate = model.seen.mean()
    return model._replace(
        output=model.output / temperature,
        min_score=float(np.nextafter(rejected_scores.max(initial=0.5), 2)),
        min_familiar=float(np.quantile(coverages, 1 - precision) + collision_rate) / 2,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def is_held_out() -> Column:
    """Flag the deterministic 25% of documents, by id hash, held out to evaluate accuracy."""
    return expr("crc32(CAST(doc_id AS string)) % 4 = 2")


def language_id_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained without the held-out set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "lang_accepted"
    )
