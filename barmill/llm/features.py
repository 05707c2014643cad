"""N-gram feature hashing and bounded training-set sampling for the text classifiers."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from barmill.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    row_indices,
    find_run_offsets,
    to_list_array,
)
from barmill.llm.batches import map_texts
from barmill.llm.words import hash_ngrams

BUCKET_BITS = 18
NUM_BUCKETS = 1 << BUCKET_BITS

# The prime nearest to 2**32 divided by the golden ratio (Fibonacci hashing).
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Features(NamedTuple):
    """A sparse (CSR) matrix with one row per text and one column per hash bucket."""

    buckets: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the buckets and values of the text at ``index``."""
        row_slice = slice(self.bounds[index], self.bounds[index + 1])
        return self.buckets[row_slice], self.values[row_slice]


class Example(NamedTuple):
    """The label and sparse feature vector of one text."""

    label: object
    buckets: np.ndarray
    values: np.ndarray


def hash_char_ngrams(texts: pa.Array, sizes: range) -> Iterator[np.ndarray]:
    """For each size, yield the packed (row, bucket) keys of all code point n-grams."""
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
    )
    rows = row_indices(lengths_to_offsets(np.asarray(pc.utf8_length(texts)))).view(
        np.uint32
    )
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for size in range(1, sizes.stop):
        hashes = (hashes[:-1] ^ code_points[size - 1 :]) * _HASH_MULTIPLIER
        if size in sizes:
            start_rows = rows[: len(hashes)]
            yield (start_rows << BUCKET_BITS | hashes >> (32 - BUCKET_BITS))[
                start_rows == rows[size - 1 :]
            ]


def hash_word_ngrams(
    words: np.ndarray, offsets: np.ndarray, sizes: range
) -> Iterator[np.ndarray]:
    """For each size, yield the packed (row, bucket) keys of all n-grams of the word hashes.

    Multi-word n-grams that start and end with the same word all map to one bucket, so a classifier
    can learn repetition as a feature regardless of which word is repeated.
    """
    for size in sizes:
        ngrams = hash_ngrams(words, offsets, size)
        buckets = (ngrams.hashes >> (64 - BUCKET_BITS)).astype(np.uint32)
        if size > 1:
            buckets[
                words[ngrams.first_words] == words[ngrams.first_words + size - 1]
            ] = 0
        yield row_indices(ngrams.bounds).view(np.uint32) << BUCKET_BITS | buckets


def compute_term_frequencies(
    ngram_keys: Iterable[np.ndarray], n_texts: int
) -> Features:
    """Compute the fraction of each text's n-grams that falls into each bucket."""
    if n_texts > 1 << (32 - BUCKET_BITS):
        raise ValueError(f"{n_texts} texts are too many for one slice")
    sorted_keys = np.sort(np.concatenate(list(ngram_keys)))
    run_offsets = find_run_offsets(sorted_keys)
    unique_keys = sorted_keys[run_offsets[:-1]]
    row_start_keys = np.arange(n_texts, dtype=np.uint32) << BUCKET_BITS
    offsets = np.append(np.searchsorted(unique_keys, row_start_keys), len(unique_keys))
    totals = np.repeat(
        np.diff(run_offsets[offsets]).astype(np.float32), np.diff(offsets)
    )
    frequencies = np.diff(run_offsets).astype(np.float32) / totals
    return Features(
        (unique_keys & (NUM_BUCKETS - 1)).view(np.int32), frequencies, offsets
    )


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    featurize: Callable[[pa.Array], Features],
    max_examples: int,
) -> list[Example]:
    """Collect features for up to ``max_examples`` documents to the driver in deterministic order.

    ``labels`` has the columns ``doc_id``, ``label`` and ``turn``; rows with the lowest ``turn`` are
    sampled. Only the sampled texts are shuffled, and features are computed on the executors.
    Duplicate IDs count once.
    """
    sampled_labels = labels.orderBy("turn", "doc_id", "label").limit(max_examples)
    sampled_docs = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .filter("text != ''")
        .withColumn("order", xxhash64("label", "doc_id"))
    )

    def extract_features(texts: pa.Array) -> dict:
        buckets, values, offsets = featurize(texts)
        return {
            "buckets": to_list_array(buckets, offsets),
            "values": to_list_array(values, offsets),
        }

    features_df = map_texts(
        sampled_docs,
        extract_features,
        "buckets array<int>, values array<float>",
        ["order", "label"],
    )
    examples = {}
    for batch in features_df.toArrow().to_batches():
        features = Features(
            from_lists(batch["buckets"])[0], *from_lists(batch["values"])
        )
        for index, row in enumerate(batch.select(["order", "label"]).to_pylist()):
            examples[row["order"]] = Example(row["label"], *features.row(index))
    return [examples[sort_key] for sort_key in sorted(examples)]


def split_for_calibration(
    examples: list[Example],
) -> tuple[list[Example], list[Example]]:
    """Return a stratified (training, calibration) split, holding out every fourth of each label."""
    label_counts: dict[object, int] = {}
    training, calibration = [], []
    for example in examples:
        label_counts[example.label] = label_counts.get(example.label, 0) + 1
        (training if label_counts[example.label] % 4 else calibration).append(example)
    return training, calibration
