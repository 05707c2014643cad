"""Find the optimal segmentation of each text without extracting features for every segment.

Relabeling an entity's tokens as OUTSIDE yields another segmentation, so a segment that scores below
that alternative in every context can be pruned. Upper bounds on all scores are computed from the
model weights in a few vectorized operations, and only the remaining candidates are decoded.
"""

import struct
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby

import numpy as np

from barmill.llm import pii_segments as segments
from barmill.llm.pii_patterns import Span
from barmill.llm.pii_segments import CONTEXT_TOKENS, MAX_DIGITS, UNKNOWN
from barmill.llm.semi_crf import OUTSIDE, Entity, SegmentModel

_BLOCK_TOKENS = 32_768
_REMEMBERED = 200_000
_REMEMBERED_LENGTH = 40

# Avoids pruning a segment because of floating-point rounding error.
_TOLERANCE = 1e-6

# (start token, exclusive end token, whether the segment can be optimal between OUTSIDE tokens)
_Candidate = tuple[int, int, bool]


class SpanSearch:
    """Pruned search that returns the same spans as exhaustive decoding with ``model``."""

    def __init__(self, model: SegmentModel):
        self._model = model
        self._symbols = [UNKNOWN, *segments.get_feature_symbols(model.features)]
        self._codes = _EncodedPieces(self._symbols)
        self._ceilings = self._whole_span_ceilings()
        self._known_weight = lru_cache(_REMEMBERED)(self._weight)
        self._token_of = lru_cache(segments.token_of)
        self._scores: dict[tuple, np.ndarray] = {}

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted spans for each text, ordered by position."""
        pieces, offsets = [], [0]
        for text in texts:
            pieces += segments.split_pieces(text)
            offsets.append(len(pieces))
        results: list[list[Span]] = [[] for _ in texts]
        by_text = groupby(
            self._entities(pieces), lambda ent: bisect_right(offsets, ent[0]) - 1
        )
        for row, entities in by_text:
            base = offsets[row]
            starts, ends = segments.get_token_offsets(pieces[base : offsets[row + 1]])
            for start, end, kind in entities:
                results[row].append(
                    Span(kind, starts[start - base], ends[end - 1 - base])
                )
        return results

    def _entities(self, pieces: list[str]) -> Iterator[Entity]:
        """Decode each contiguous candidate group separately; tokens between groups are OUTSIDE."""
        group, group_end = [], 0
        for start, end, viable_alone in self._contenders(pieces):
            if group and start > group_end:
                yield from self._decoded(pieces, group)
                group = []
            group.append((start, end, viable_alone))
            group_end = max(group_end, end)
        if group:
            yield from self._decoded(pieces, group)

    def _decoded(self, pieces: list[str], candidates: list[_Candidate]) -> list[Entity]:
        starts, ends, viable_alone = zip(*candidates)
        if not any(viable_alone) and set(starts).isdisjoint(ends):
            return []
        lattice = segments.build_lattice(
            pieces, list(zip(starts, ends)), self._codes.numbers
        )
        base = candidates[0][0]
        entities = self._model.best_entities(lattice)
        return [(base + start, base + end, kind) for start, end, kind in entities]

    def _contenders(self, pieces: list[str]) -> Iterator[_Candidate]:
        """Yield the candidate segments that remain after upper-bound pruning, in order."""
        for base in range(0, len(pieces), _BLOCK_TOKENS):
            block = pieces[
                base : base + CONTEXT_TOKENS + _BLOCK_TOKENS + len(self._ceilings)
            ]
            for start, end, viable_alone in sorted(self._unrefuted(block)):
                if CONTEXT_TOKENS <= start < CONTEXT_TOKENS + _BLOCK_TOKENS and all(
                    block[start:end]
                ):
                    yield base + start, base + end, viable_alone

    def _unrefuted(self, pieces: list[str]) -> Iterator[_Candidate]:
        codes = np.frombuffer(b"".join(map(self._codes.__getitem__, pieces)), np.int32)
        gap, shape, word, digits = codes.reshape(-1, 4).T
        prev_shape = np.roll(shape, 1)
        empty_id = self._codes.numbers[""]
        cue = prev_cue = np.full_like(word, empty_id)
        for distance in range(CONTEXT_TOKENS, 0, -1):
            lagged_word = np.roll(word, distance)
            prev_cue, cue = np.where(
                lagged_word == empty_id, (prev_cue, cue), (cue, lagged_word)
            )

        # Compute a segment's additive token scores as the difference of two prefix sums.
        edge_fns = (
            segments.opening_features,
            segments.joint_features,
            segments.closing_features,
        )
        start_scores, pairwise, end_scores = self._weigh(
            edge_fns, prev_shape, gap, shape
        )
        unary, last = self._weigh(
            (segments.own_features, segments.last_features), word, shape
        )
        prefix_sums = np.cumsum(unary + pairwise, axis=0)
        start_scores += unary - prefix_sums
        start_scores += self._weigh((segments.cue_features,), cue, prev_shape, shape)[0]
        start_scores += self._weigh((segments.phrase_features,), prev_cue, cue)[0]
        end_scores[1:] += (prefix_sums + last)[:-1]

        # Upper bound on the gain from transitions into and out of an entity, relative to OUTSIDE.
        trans = self._model.transitions
        entry_gain = (trans - trans[:, [OUTSIDE]]).max(axis=0)
        exit_gain = (trans - trans[OUTSIDE]).max(axis=1)
        start_scores += (entry_gain + exit_gain)[1:]
        isolated_gain = trans[OUTSIDE] + trans[:, OUTSIDE] - 2 * trans[OUTSIDE, OUTSIDE]
        neighbor_gain = (entry_gain + exit_gain - isolated_gain)[1:]

        digits_before = np.cumsum(digits) - digits
        for size, max_scores in enumerate(self._ceilings, 1):
            threshold = (size - 1) * trans[OUTSIDE, OUTSIDE] - _TOLERANCE
            n_digits = np.minimum(
                digits_before[size:] - digits_before[:-size], MAX_DIGITS
            )
            bounds = max_scores.take(n_digits, axis=0)
            bounds += start_scores[:-size]
            bounds += end_scores[size:]
            for start in np.unique(
                np.flatnonzero(bounds >= threshold) // bounds.shape[1]
            ).tolist():
                context = pieces[max(start - 1, 0) : start + size + 1]
                end = start + size
                names = tuple(
                    segments.extract_segment_features(map(self._token_of, context))
                )
                bound = (
                    start_scores[start] + self._known_weight(names) + end_scores[end]
                )
                if max(bound.tolist()) >= threshold:
                    yield start, end, max((bound - neighbor_gain).tolist()) >= threshold

    def _weigh(
        self, feature_fns: tuple[Callable, ...], *columns: np.ndarray
    ) -> np.ndarray:
        """Score the symbol id columns. The result is indexed by feature function, token and kind."""
        dims = [len(self._symbols)] * len(columns)
        keys, inverse = np.unique(
            np.ravel_multi_index(columns, dims), return_inverse=True
        )
        if len(self._scores) > _REMEMBERED:
            self._scores.clear()
        rows = []
        for key in keys.tolist():
            if (row := self._scores.get((feature_fns, key))) is None:
                symbols = [
                    self._symbols[symbol_id]
                    for symbol_id in np.unravel_index(key, dims)
                ]
                row = np.array(
                    [self._weight(feature_fn(*symbols)) for feature_fn in feature_fns]
                )
                self._scores[feature_fns, key] = row
            rows.append(row)
        return np.array(rows).swapaxes(0, 1).take(inverse, axis=1)

    def _weight(self, names: Sequence[str]) -> np.ndarray:
        rows = [
            self._model.features[name] for name in names if name in self._model.features
        ]
        return self._model.weights[rows, 1:].sum(axis=0)

    def _whole_span_ceilings(self) -> np.ndarray:
        """Compute upper bounds on segment-level feature scores by length, digit count and kind."""
        weights = self._model.weights[:, 1:]
        sizes = np.array(
            [segments.count_shape_tokens(name) for name in self._model.features], int
        )
        upper_bounds = np.zeros(
            (sizes.max(initial=0), MAX_DIGITS + 1, weights.shape[1])
        )
        for size, by_digits in enumerate(upper_bounds, 1):
            by_digits += weights[sizes == size].max(axis=0, initial=0)
            for digits, upper_bound in enumerate(by_digits):
                scores = [
                    self._weight(
                        segments.extract_size_features(
                            size, digits, checksum_ok, repeats
                        )
                    )
                    for checksum_ok in (False, True)
                    for repeats in (False, True)
                ]
                upper_bound += np.max(scores, axis=0)
        return upper_bounds


class _EncodedPieces(dict):
    """Cache of each piece's gap, word shape and word ids and its digit count, packed as bytes."""

    def __init__(self, symbols: list[str]):
        super().__init__()
        self.numbers = {symbol: symbol_id for symbol_id, symbol in enumerate(symbols)}
        self._pack = lru_cache(_REMEMBERED)(struct.Struct("4i").pack)

    def __missing__(self, piece: str) -> bytes:
        (gap, shape, word, digits), get_id = segments.token_of(piece), self.numbers.get
        encoded = self._pack(
            get_id(gap, 0), get_id(shape, 0), get_id(word, 0), len(digits)
        )
        if len(self) >= _REMEMBERED:
            self.clear()
        if len(piece) <= _REMEMBERED_LENGTH:
            self[piece] = encoded
        return encoded
