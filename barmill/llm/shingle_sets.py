"""Hashed word shingle sets, and a lossless prefilter for documents with no near-duplicates."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode

from barmill.llm.arrays import (
    lengths_to_offsets,
    positions_in_row,
    row_indices,
    row_sums,
    find_run_offsets,
    to_list_array,
)
from barmill.llm.batches import map_texts
from barmill.llm.words import hash_ngrams, split_words

SKETCH_SIZE = 7

# The prefilter samples this multiple of the allowed unshared fraction (1 - threshold) of shingles.
SCREEN_MARGIN = Fraction(7, 4)


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each ASCII-lowercased text, and row offsets."""
    words = split_words(pc.ascii_lower(texts))
    hashes, offsets, _ = hash_ngrams(
        words.hashes(), words.bounds, shingle_size, keep_short=True
    )
    tokens = hashes.view(np.int64)
    for start, end in pairwise(offsets):
        tokens[start:end].sort()
    unique_indices = find_run_offsets(tokens, row_indices(offsets))[:-1]
    return tokens[unique_indices], np.searchsorted(unique_indices, offsets)


def with_tokens(docs: DataFrame, shingle_size: int, keep_cols: list[str]) -> DataFrame:
    """Return ``keep_cols`` and each document's full shingle set as the sorted array ``tokens``."""

    def shingle_batch(texts: pa.Array) -> dict:
        return {"tokens": to_list_array(*compute_shingle_sets(texts, shingle_size))}

    return map_texts(docs, shingle_batch, "tokens array<long>", keep_cols)


def compute_set_profiles(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Compute the ``size``, ``fingerprint`` and bottom-k ``sketch`` of each document's set."""

    def profile_batch(texts: pa.Array) -> dict:
        tokens, offsets = compute_shingle_sets(texts, shingle_size)
        sizes = np.diff(offsets)
        min_hashes = tokens[positions_in_row(offsets) < SKETCH_SIZE]
        return {
            "size": sizes,
            "fingerprint": row_sums(tokens, offsets),
            "sketch": to_list_array(
                min_hashes, lengths_to_offsets(np.minimum(sizes, SKETCH_SIZE))
            ),
        }

    return map_texts(
        docs, profile_batch, "size long, fingerprint long, sketch array<long>"
    )


def count_unshared_shingles(
    docs: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Compute ``unshared``, a lower bound on the number of shingles unique to each ``fingerprint``.

    A set whose unshared fraction exceeds ``1 - threshold`` cannot match any other set. Checking
    this only requires counting the shingles in part of the hash range, across all documents. Sets
    that are not ruled out remain candidates, so there are no false negatives. Partial aggregation
    reduces a frequent shingle to one row per task.
    """
    sample_fraction = min(SCREEN_MARGIN * (1 - threshold), 1)
    max_hash = int(sample_fraction * (2**64 - 1)) - 2**63

    def sample_shingles(texts: pa.Array) -> dict:
        tokens, offsets = compute_shingle_sets(texts, shingle_size)
        in_sample = tokens <= max_hash
        return {
            "fingerprint": row_sums(tokens, offsets),
            "tokens": to_list_array(
                tokens[in_sample], lengths_to_offsets(row_sums(in_sample, offsets))
            ),
        }

    return (
        map_texts(
            docs, sample_shingles, "fingerprint long, tokens array<long>", keep=[]
        )
        .select("fingerprint", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(
            F.min("fingerprint").alias("fingerprint"),
            F.max("fingerprint").alias("other"),
        )
        .filter("fingerprint = other")
        .groupBy("fingerprint")
        .agg(count("*").alias("unshared"))
    )
