"""Document quality scoring with length and repetition rules and a calibrated classifier.

The classifier is a logistic regression on hashed word 1- and 2-grams and character 3-grams. Its
margins are converted to probabilities following Platt, "Probabilistic Outputs for Support Vector
Machines" (1999). Scoring takes one pass over the corpus without a shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import BooleanType

from barmill.llm.arrays import row_sums, mix64
from barmill.llm.batches import TextBatchFunction, map_texts, compute_text_column
from barmill.llm.features import (
    NUM_BUCKETS,
    Example,
    Features,
    hash_char_ngrams,
    compute_term_frequencies,
    sample_examples,
    split_for_calibration,
    hash_word_ngrams,
)
from barmill.llm.words import (
    is_word_byte,
    split_lines,
    hash_ngrams,
    find_runs,
    encode_utf8,
    split_words,
)
from barmill.sources.tables import read_table

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

KEEP_THRESHOLD = 0.5
HIGH_QUALITY_THRESHOLD = 0.9

_SCORE_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, probability double, grade string
"""


class QualityModel(NamedTuple):
    """Calibrated linear model. The log-odds of good quality are ``weights @ features + bias``."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is of good quality."""
        buckets, values, offsets = _featurize(texts)
        return _sigmoid(
            row_sums(self.weights.take(buckets) * values, offsets) + self.bias
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    epochs: int = 6,
    seed: int = 0,
) -> QualityModel:
    """Train the classifier on a seeded sample of at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad; other values are ignored.
    A quarter of the sample is held out for calibration. If either class is missing from the
    sample, the model predicts 0.5 for every text.
    """
    valid_labels = (
        labels.select("doc_id", col("quality").cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("turn", xxhash64("doc_id", lit(seed)))
    )
    examples = sample_examples(docs, valid_labels, _featurize, max_examples)
    if len({example.label for example in examples}) < 2:
        return QualityModel(np.zeros(NUM_BUCKETS), 0.0)

    train, holdout = split_for_calibration(examples)
    weights, bias = _fit_logistic_regression(train, epochs, seed)
    if len({example.label for example in holdout}) < 2:
        return QualityModel(weights, bias)
    margins = np.array(
        [weights[buckets] @ values + bias for _, buckets, values in holdout]
    )
    slope, intercept = fit_platt_scaling(
        margins, np.array([example.label == 1 for example in holdout])
    )
    return QualityModel(slope * weights, slope * bias + intercept)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, rule counts, probability, grade and filter result for each input row.

    - ``word_chars``: code points in words. ``n_symbols``: characters in ``SYMBOLS``.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by a word 5-gram that occurs more than once in the text.
    - ``base_failed``: fewer than ten words, or more than 20% of them in repeated 5-grams.
    - ``kept``: the rules pass and ``probability`` is at least ``threshold``.

    Null or empty text has no words and fails. Duplicate rows get identical results, texts are
    never truncated, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    return map_texts(
        docs, _build_scorer(docs.sparkSession, model, threshold), _SCORE_SCHEMA
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with all columns unchanged."""
    scorer = _build_scorer(docs.sparkSession, model, threshold)
    return docs.filter(
        compute_text_column(lambda texts: scorer(texts)["kept"], BooleanType())
    )


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds, using Newton's method.

    The boolean labels are smoothed so the slope stays finite when the classes are separable.
    """
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    inputs = np.column_stack((margins, np.ones(len(margins))))
    coefs = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(inputs @ coefs)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-3 * np.eye(2)
        coefs -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
    return float(coefs[0]), float(coefs[1])


def _build_scorer(
    spark: SparkSession, model: QualityModel, threshold: float
) -> TextBatchFunction:
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> dict:
        counts = _compute_rule_counts(texts)
        n_words = counts["n_words"]
        n_repeat_words = counts["n_repeat_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        probs = QualityModel(*broadcast_model.value).probabilities(texts)
        return counts | {
            "base_failed": failed,
            "kept": ~failed & (probs >= threshold),
            "probability": probs,
            "grade": np.select(
                [probs < threshold, probs < HIGH_QUALITY_THRESHOLD],
                ["low", "medium"],
                "high",
            ),
        }

    return score_batch


def _compute_rule_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = encode_utf8(texts)
    in_word = is_word_byte(data)
    words = find_runs(data, offsets, in_word)
    lines = split_lines(data, offsets)

    has_word = np.diff(np.searchsorted(words.starts, lines.ends), prepend=0) > 0
    is_duplicate_line = np.zeros(len(has_word), bool)
    is_duplicate_line[_find_duplicate_hashes(lines.hashes(), lines.bounds)[1]] = True

    ngrams = hash_ngrams(words.hashes(), words.bounds, REPEAT_WINDOW)
    repeat_starts = ngrams.first_words[
        np.concatenate(_find_duplicate_hashes(ngrams.hashes, ngrams.bounds))
    ]
    is_repeated_word = np.zeros(len(words.starts), bool)
    is_repeated_word[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True

    is_char_start = data & 0xC0 != 0x80
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": row_sums(in_word & is_char_start, offsets),
        "n_symbols": row_sums(
            np.logical_or.reduce([data == byte for byte in SYMBOLS]), offsets
        ),
        "n_dup_lines": row_sums(is_duplicate_line & has_word, lines.bounds),
        "n_repeat_words": row_sums(is_repeated_word, words.bounds),
    }


def _find_duplicate_hashes(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of duplicates within a row: all but each group's last, and all but its first."""
    keys = hashes + np.repeat(mix64(np.arange(len(offsets) - 1)), np.diff(offsets))
    order = np.argsort(keys)
    matches = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[matches], order[matches + 1]


def _featurize(texts: pa.Array) -> Features:
    """Encode each text as the square roots of its n-gram frequencies, giving a unit L2 norm."""
    words = split_words(texts)
    hashed_ngrams = [
        *hash_word_ngrams(words.hashes(), words.bounds, range(1, 3)),
        *hash_char_ngrams(texts, range(3, 4)),
    ]
    buckets, frequencies, offsets = compute_term_frequencies(hashed_ngrams, len(texts))
    return Features(buckets, np.sqrt(frequencies), offsets)


def _fit_logistic_regression(
    examples: list[Example], epochs: int, seed: int, initial_lr: float = 2.0
) -> tuple[np.ndarray, float]:
    """Minimize log loss with SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    indices = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    weights, bias = np.zeros(NUM_BUCKETS), 0.0
    for idx, lr in zip(
        indices, np.linspace(initial_lr, 0, len(indices), endpoint=False)
    ):
        label, buckets, values = examples[idx]
        step = lr * (label - _sigmoid(weights[buckets] @ values + bias))
        weights[buckets] += step * values
        bias += step / 10
    return weights, float(bias)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def quality_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on the labels table."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
