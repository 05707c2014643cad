"""Encode text as token IDs using a ``tokenizers`` vocabulary file."""

import os
import string
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import Model

from barmill.errors import SettingsError
from barmill.llm.arrays import from_lists, to_list_array

TOKENIZER_SETTING = "TOKENIZER_DIR"

# Bound task memory by limiting the slices split into words per batch, the words converted to
# Python objects per batch, and the words whose token IDs are cached.
_SLICE_BATCH_SIZE = 16
_WORD_BATCH_SIZE = 5_000
_WORD_CACHE_SIZE = 500_000

_ID_LIST_TYPE = pa.list_(pa.uint32())

# Matches a stem of Latin-1 letters and an optional tail that starts with ASCII punctuation.
_STEM_TAIL_PATTERN = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>[[:punct:]].*|)$"

# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
]
_BYTE_TO_CODE_POINT = {
    byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}

# Edge cases used to check that word-by-word and full-text encoding produce the same token IDs.
_PROBE_TEXT = " It's  two\tWords,\r\n\n'll 12 3 . . e \u0301 ΟΔΟΣ\x0b\x0c" + " ".join(
    f"a{char}b {char}" for char in (*string.punctuation, *map(chr, range(0xC0, 0x100)))
)

RaggedArray = tuple[np.ndarray, np.ndarray]


def read_vocabulary(name: str, directory: str | None = None) -> str:
    """Read a tokenizer file from ``directory``, which defaults to ``TOKENIZER_DIR``.

    The file is read on the driver and sent to the executors, so they need no local copy.
    """
    directory = directory or os.environ.get(TOKENIZER_SETTING)
    if not directory:
        raise SettingsError(f"Name the folder of {name}, or set {TOKENIZER_SETTING}")
    return Path(directory, name).read_text(encoding="utf-8")


class Encoder:
    """Encodes full texts without special tokens, truncation or padding.

    For byte-level tokenizers that lowercase, drop whitespace and split before punctuation, each
    distinct word is encoded only once per task. This produces the same IDs several times faster.
    """

    def __init__(self, vocabulary: str):
        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._ids = partial(_encode_text, tokenizer)
        self._stems = _CachedWordEncoder(partial(_encode_stem, tokenizer.model))
        self._tails = _CachedWordEncoder(self._ids)
        ((probe_ids, _),) = self._encode_by_word([pa.array([_PROBE_TEXT])])
        self._allows_words = probe_ids.tolist() == self._ids(_PROBE_TEXT)

    def encode(self, slices: Iterable[pa.Array]) -> Iterator[RaggedArray]:
        """Yield flattened token IDs and per-text offsets for each slice of non-null texts."""
        if self._allows_words:
            return chain.from_iterable(
                map(self._encode_by_word, batched(slices, _SLICE_BATCH_SIZE))
            )
        id_lists = (
            pa.array(map(self._ids, texts.to_pylist()), _ID_LIST_TYPE)
            for texts in slices
        )
        return map(from_lists, id_lists)

    def _encode_by_word(self, slices: Iterable[pa.Array]) -> Iterator[RaggedArray]:
        split_slices = [pc.ascii_split_whitespace(texts) for texts in slices]
        words = pa.chunked_array(
            [word_lists.flatten() for word_lists in split_slices]
        ).dictionary_encode()
        ids_by_word = self._spell(words.chunk(0).dictionary)
        pa.default_memory_pool().release_unused()
        for word_lists, chunk in zip(split_slices, words.chunks, strict=True):
            ids, word_offsets = from_lists(ids_by_word.take(chunk.indices))
            yield ids, word_offsets[np.asarray(word_lists.offsets)]

    def _spell(self, words: pa.Array) -> pa.ListArray:
        """Encode each word by concatenating the token IDs of its stem, if any, and its tail."""
        stems, tails = pc.extract_regex(words, _STEM_TAIL_PATTERN).flatten()
        encoded_parts = [
            self._stems.spell(pc.utf8_lower(stems.fill_null(""))),
            self._tails.spell(pc.coalesce(tails, words)),
        ]
        interleaved_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        ids, offsets = from_lists(
            pa.concat_arrays(encoded_parts).take(interleaved_indices)
        )
        return to_list_array(ids, offsets[::2])


class _CachedWordEncoder:
    """Maps words to token IDs, encoding a word only on a cache miss."""

    def __init__(self, encode_word: Callable[[str], list[int]]):
        self._ids_of = encode_word
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def spell(self, words: pa.Array) -> pa.ListArray:
        n_cached = min(len(self._words), _WORD_CACHE_SIZE)
        dict_array = pa.concat_arrays(
            [self._words[:n_cached], words.cast(pa.string())]
        ).dictionary_encode()
        self._words, id_lists = dict_array.dictionary, [self._ids[:n_cached]]
        for start in range(n_cached, len(self._words), _WORD_BATCH_SIZE):
            new_words = self._words.slice(start, _WORD_BATCH_SIZE).to_numpy(
                zero_copy_only=False
            )
            id_lists.append(pa.array(list(map(self._ids_of, new_words)), _ID_LIST_TYPE))
        self._ids = pa.concat_arrays(id_lists)
        return self._ids.take(dict_array.indices[n_cached:])


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _encode_stem(model: Model, stem: str) -> list[int]:
    """Apply merges directly, since a lowercase stem needs no normalization or pre-tokenization."""
    if not stem.isascii():
        stem = stem.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
    return [token.id for token in model.tokenize(stem)]
