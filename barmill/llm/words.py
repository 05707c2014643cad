"""Vectorized 64-bit hashing of words, lines and n-grams, without per-item Python objects."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barmill.llm.arrays import (
    lengths_to_offsets,
    positions_in_row,
    row_indices,
    row_sums,
    mix64,
)

# 2**64 divided by the golden ratio: an odd multiplier that spreads small values across all bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Spans(NamedTuple):
    """Byte ranges in ``data``. The spans of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Hash the full contents of each span in 8-byte chunks."""
        lengths = self.ends - self.starts
        chunk_offsets = lengths_to_offsets((lengths + 7) // 8)
        span_indices = row_indices(chunk_offsets)
        byte_offsets = 8 * positions_in_row(chunk_offsets)
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        remaining = (lengths[span_indices] - byte_offsets).astype(np.uint64)
        chunks = uint64_view[self.starts[span_indices] + byte_offsets] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        return row_sums(mix64(chunks + remaining * GOLDEN_RATIO_64), chunk_offsets)


def encode_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of non-null texts, with a newline appended to each."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    offsets = lengths_to_offsets(np.asarray(pc.binary_length(terminated)))
    return np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets


def find_runs(data: np.ndarray, offsets: np.ndarray, mask: np.ndarray) -> Spans:
    """Find contiguous runs of bytes selected by ``mask``, which must be false at newlines."""
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    starts, ends = np.ascontiguousarray(edges.reshape(-1, 2).T)
    return Spans(data, starts, ends, np.searchsorted(starts, offsets))


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (0x09-0x0D or 0x20)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def split_words(texts: pa.Array) -> Spans:
    """Split each text into word spans on ASCII whitespace."""
    data, offsets = encode_utf8(texts)
    return find_runs(data, offsets, is_word_byte(data))


def split_lines(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Split the output of ``encode_utf8`` into line spans, excluding the newlines."""
    ends = np.flatnonzero(data == 0x0A)
    return Spans(
        data, np.append(0, ends[:-1] + 1), ends, np.searchsorted(ends, offsets)
    )


class Ngrams(NamedTuple):
    """Word n-gram hashes in text order, with the index of each n-gram's first word."""

    hashes: np.ndarray
    bounds: np.ndarray
    first_words: np.ndarray


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int, keep_short: bool = False
) -> Ngrams:
    """Hash all word n-grams. With ``keep_short``, a non-empty text under ``n`` words yields one."""
    lengths = np.diff(offsets)
    remaining = np.repeat(offsets[1:], lengths) - np.arange(len(word_hashes))
    padded = np.concatenate((word_hashes, np.zeros(n, np.uint64)))
    hashes = np.zeros(len(word_hashes), np.uint64)
    for shift in range(n):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[shift : shift + len(word_hashes)] * (remaining > shift)
    is_ngram_start = remaining >= n
    if keep_short:
        is_ngram_start[offsets[:-1][lengths > 0]] = True
    start_indices = np.flatnonzero(is_ngram_start)
    return Ngrams(
        mix64(hashes[is_ngram_start]),
        np.searchsorted(start_indices, offsets),
        start_indices,
    )
