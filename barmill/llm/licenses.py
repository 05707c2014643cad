"""License notice detection: MinHash LSH finds candidate templates, exact containment verifies them.

A notice is a tiny part of a document, so signatures are computed over short sliding windows of both
the text and the templates. The index size depends only on the templates, and the scan is one pass
over the corpus without a shuffle.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from barmill.errors import SettingsError
from barmill.llm.arrays import find, mix64
from barmill.llm.batches import map_texts
from barmill.llm.license_notices import Template, common_templates
from barmill.llm.words import Ngrams, Spans, hash_ngrams, find_runs, encode_utf8
from barmill.sources.tables import read_table

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 8
BAND_ROWS = 2
MIN_CONTAINMENT = 0.8
MISS_RATE = 1e-6

# The index is sent to every executor and takes 16 bytes per band per template window.
MAX_INDEX_KEYS = 8_000_000

_WINDOW_BATCH_SIZE = 1024
_FILTER_BITS = 22

_OUTPUT_SCHEMA = """
    licenses array<string>,
    notices array<struct<license string, terms string, containment double, start long, end long>>
"""


def required_band_count(similarity: float, miss_rate: float) -> int:
    """Return the LSH bands needed to miss at most ``miss_rate`` at this Jaccard similarity."""
    if similarity >= 1:
        return 1
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**BAND_ROWS)))


def similarity_lower_bound(n_shingles: int, min_containment: float) -> float:
    """Return a lower bound on the best window's similarity in a match with ``min_containment``.

    The bound holds for word substitutions, insertions and deletions: at least one of the template's
    disjoint windows loses no more than the average number of shingles.
    """
    width = min(n_shingles, WINDOW_SHINGLES)
    n_missing = math.floor((1 - min_containment) * n_shingles + 1e-9) // (
        n_shingles // width
    )
    return max(width - n_missing, 1) / (width + n_missing)


class TemplateIndex:
    """An LSH index of all template windows, with enough bands for the worst-case template."""

    def __init__(
        self, templates: Sequence[Template], min_containment: float, miss_rate: float
    ):
        if not (templates and 0 < min_containment <= 1 and 0 < miss_rate < 1):
            raise SettingsError(
                "A scan needs templates, and a containment and miss rate in (0, 1)"
            )
        self.templates = list(templates)
        self.min_containment = min_containment
        _, shingles = _tokenize_and_shingle(
            pa.array([template.text for template in templates])
        )
        sizes = np.diff(shingles.bounds)
        if not sizes.all():
            raise SettingsError(f"A template needs at least {SHINGLE_WORDS} words")
        min_similarity = min(
            similarity_lower_bound(size, min_containment) for size in sizes
        )
        self.bands = required_band_count(min_similarity, miss_rate)
        if self.bands * sizes.sum() > MAX_INDEX_KEYS:
            raise SettingsError(
                "Too many templates for one index; scan for them in parts"
            )

        self._sets = [
            np.unique(part) for part in np.split(shingles.hashes, shingles.bounds[1:-1])
        ]
        self._known = np.zeros(1 << _FILTER_BITS, bool)
        self._known[shingles.hashes >> (64 - _FILTER_BITS)] = True
        self._seeds = mix64(np.arange(1, self.bands * BAND_ROWS + 1))
        self._widths = sorted(set(np.minimum(sizes, WINDOW_SHINGLES).tolist()))
        keys = np.concatenate(
            [
                self._band_keys(
                    shingles, start + np.arange(size), min(size, WINDOW_SHINGLES)
                )[1]
                for start, size in zip(shingles.bounds, sizes)
            ]
        ).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = np.repeat(np.arange(len(sizes)), sizes * self.bands)[order]

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """Return the verified notices in each text, ordered by position."""
        words, shingles = _tokenize_and_shingle(texts)
        text_starts = np.append(0, np.cumsum(np.asarray(pc.binary_length(texts)) + 1))
        matches_by_row = defaultdict(list)
        for row, idx in sorted(self._candidates(shingles)):
            span = slice(shingles.bounds[row], shingles.bounds[row + 1])
            for n_shared, first, last in self._passages(
                shingles.hashes[span], self._sets[idx]
            ):
                first_word, last_word = shingles.first_words[span][[first, last]]
                bounds = (
                    words.starts[first_word],
                    words.ends[last_word + SHINGLE_WORDS - 1],
                )
                matches_by_row[row].append(
                    (n_shared / len(self._sets[idx]), n_shared, idx, *bounds)
                )

        notices: list[list[dict]] = [[] for _ in range(len(texts))]
        for row, matches in matches_by_row.items():
            text_bytes = words.data[text_starts[row] : text_starts[row + 1]]
            character_starts = (
                np.flatnonzero(text_bytes & 0xC0 != 0x80) + text_starts[row]
            )
            for containment, _, idx, *bounds in _suppress_overlapping_matches(matches):
                start, end = np.searchsorted(character_starts, bounds)
                name, terms, _ = self.templates[idx]
                notices[row].append(
                    dict(
                        license=name,
                        terms=terms,
                        containment=containment,
                        start=start,
                        end=end,
                    )
                )
        return notices

    def _band_keys(
        self, shingles: Ngrams, starts: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's text index and band keys, truncating windows at the text's end."""
        rows = np.searchsorted(shingles.bounds, starts, "right") - 1
        indices = np.minimum(
            starts[:, None] + np.arange(width), shingles.bounds[rows + 1, None] - 1
        )
        signatures = mix64(shingles.hashes[indices, None] ^ self._seeds).min(axis=1)
        return rows, signatures.reshape(len(starts), self.bands, BAND_ROWS).sum(axis=2)

    def _candidates(self, shingles: Ngrams) -> set[tuple[int, int]]:
        """Return the (text index, template index) pairs whose windows share a band key.

        A match's best window can always be shifted to start at one of the template's shingles, so
        windows whose first shingle is not in any template do not need a signature.
        """
        starts = np.flatnonzero(self._known[shingles.hashes >> (64 - _FILTER_BITS)])
        pairs = set()
        for width in self._widths:
            for i in range(0, len(starts), _WINDOW_BATCH_SIZE):
                rows, keys = self._band_keys(
                    shingles, starts[i : i + _WINDOW_BATCH_SIZE], width
                )
                indices, collides = find(self._keys, keys)
                rows = rows[collides.nonzero()[0]]
                indices = indices[collides]
                keys = keys[collides]
                while len(indices):
                    pairs.update(zip(rows.tolist(), self._owners[indices].tolist()))
                    has_next = np.searchsorted(self._keys, keys, "right") > indices + 1
                    rows = rows[has_next]
                    indices = indices[has_next] + 1
                    keys = keys[has_next]
        return pairs

    def _passages(
        self, hashes: np.ndarray, template: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield spans of up to twice the template's length that meet ``min_containment``.

        Each result is (number of distinct shared shingles, first position, last position).
        """
        shingle_ids, is_member = find(template, hashes)
        positions = np.flatnonzero(is_member).tolist()
        shingle_ids = shingle_ids[is_member].tolist()
        counts, left = Counter(), 0
        for position, shingle_id in zip(positions, shingle_ids):
            counts[shingle_id] += 1
            while counts[shingle_ids[left]] > 1 or position - positions[
                left
            ] >= 2 * len(template):
                counts[shingle_ids[left]] -= 1
                if not counts[shingle_ids[left]]:
                    del counts[shingle_ids[left]]
                left += 1
            if len(counts) / len(template) >= self.min_containment:
                yield len(counts), positions[left], position


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_containment: float = MIN_CONTAINMENT,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return ``doc_id``, the sorted declared ``licenses`` and their ``notices`` for each row.

    A notice is a span containing at least ``min_containment`` of a template's three-word shingles,
    ignoring case and punctuation. The false negative probability per notice is at most
    ``miss_rate``. Overlapping notices are resolved by highest containment, then longest match,
    then template order. ``start`` and ``end`` are code point offsets.

    Null or empty texts have no notices. Duplicate rows get identical results, and other columns
    are ignored.
    """
    resolved_templates = common_templates() if templates is None else templates
    index = TemplateIndex(resolved_templates, min_containment, miss_rate)

    def scan_batch(texts: pa.Array) -> dict:
        notices = index.scan(texts)
        names = [
            sorted({notice["license"] for notice in doc_notices})
            for doc_notices in notices
        ]
        return {"licenses": names, "notices": notices}

    return map_texts(docs, scan_batch, _OUTPUT_SCHEMA)


def _tokenize_and_shingle(texts: pa.Array) -> tuple[Spans, Ngrams]:
    """Return the words (ASCII-lowercased runs of letters and digits) and their hashed shingles."""
    data, bounds = encode_utf8(pc.ascii_lower(texts))
    is_word_byte = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    # Exclude U+0080 to U+00BF and U+2000 to U+2FFF: typographic spaces, quotes and symbols.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        is_word_byte[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    words = find_runs(data, bounds, is_word_byte)
    return words, hash_ngrams(words.hashes(), words.bounds, SHINGLE_WORDS)


def _suppress_overlapping_matches(matches: list[tuple]) -> list[tuple]:
    """Greedily select the best non-overlapping matches and return them ordered by start.

    Each match is (containment, shared shingle count, template index, start, end).
    """
    min_start = min(match[3] for match in matches)
    covered = np.zeros(max(match[4] for match in matches) - min_start, bool)
    selected = []
    for match in sorted(matches, key=lambda m: (-m[0], -m[1], *m[2:])):
        span_mask = covered[match[3] - min_start : match[4] - min_start]
        if not span_mask.any():
            span_mask[:] = True
            selected.append(match)
    return sorted(selected, key=lambda m: m[3])


def license_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the common licenses declared in each document, with the spans of their notices."""
    spans = "transform(notices, one -> concat_ws(':', one.license, one.start, one.end))"
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "array_join(licenses, ',') AS licenses",
        "array_join(sort_array(array_distinct(notices.terms)), ',') AS terms",
        "CAST(size(notices) AS long) AS n_notices",
        "array_max(notices.containment) AS containment",
        f"array_join({spans}, ',') AS spans",
    )
