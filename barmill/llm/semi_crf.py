"""A semi-Markov conditional random field over candidate segments.

Based on Sarawagi and Cohen, "Semi-Markov Conditional Random Fields for Information Extraction"
(2004). A sequence is split into labelled segments. Its score is the sum of each segment's feature
weights for its label, plus the transition weights between labels. Label 0 is reserved for single
tokens outside any entity.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from barmill.llm.arrays import lengths_to_offsets

OUTSIDE = 0

# For each token, the candidate entities ending at it, as (start index, feature names).
Lattice = Iterable[list[tuple[int, list[str]]]]

# (start token index, exclusive end token index, entity type)
Entity = tuple[int, int, str]


@dataclass(frozen=True, eq=False)
class SegmentModel:
    """A trained semi-CRF. ``weights`` has one row per feature and one column per label."""

    kinds: tuple[str, ...]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def best_entities(self, lattice: Lattice) -> list[Entity]:
        """Return the entities on the Viterbi path, decoding boundaries and types jointly."""
        labels = np.arange(len(self.transitions))
        prefix_scores = [self.transitions[OUTSIDE]]
        backpointers = [labels * OUTSIDE]
        best_starts = [labels]
        for pos, candidates in enumerate(lattice):
            starts = np.array([pos, *(start for start, _ in candidates)])
            scores = np.full((len(starts), len(labels)), -np.inf)
            scores[0, OUTSIDE] = prefix_scores[pos][OUTSIDE]
            for idx, (start, names) in enumerate(candidates, 1):
                feature_ids = [
                    self.features[name] for name in names if name in self.features
                ]
                scores[idx, 1:] = (
                    prefix_scores[start] + self.weights[feature_ids].sum(axis=0)
                )[1:]
            next_scores = scores.max(axis=0)[:, None] + self.transitions
            best_starts.append(starts[scores.argmax(axis=0)])
            prefix_scores.append(next_scores.max(axis=0))
            backpointers.append(next_scores.argmax(axis=0))

        entities = []
        end = len(best_starts) - 1
        next_label = OUTSIDE
        while end:
            label = backpointers[end][next_label]
            start = int(best_starts[end][label])
            if label != OUTSIDE:
                entities.append((start, end, self.kinds[label - 1]))
            end, next_label = start, label
        return entities[::-1]


def fit_segment_model(
    examples: Sequence[tuple[Lattice, list[Entity]]],
    epochs: int,
    seed: int,
    initial_lr: float = 0.4,
) -> SegmentModel:
    """Maximize the conditional likelihood of the gold entities by stochastic gradient ascent.

    Entities that are missing from the lattice or overlap a later entity are treated as ``OUTSIDE``.
    """
    kinds = tuple(sorted({kind for _, entities in examples for *_, kind in entities}))
    feature_index: dict[str, int] = {}
    train = [
        _TrainingExample(lattice, entities, kinds, feature_index)
        for lattice, entities in examples
    ]
    n_labels = len(kinds) + 1
    weights = np.zeros((len(feature_index), n_labels))
    transitions = np.zeros((n_labels, n_labels))

    rng = np.random.default_rng(seed)
    indices = np.concatenate([rng.permutation(len(train)) for _ in range(epochs)])
    for idx, lr in zip(indices, np.linspace(initial_lr, initial_lr / 10, len(indices))):
        example = train[idx]
        marginals, expected_transitions = example.expectations(weights, transitions)
        gradient = np.repeat(
            example.true_segments - marginals, np.diff(example.bounds), axis=0
        )
        flat_indices = example.feature_rows[:, None] * n_labels + np.arange(n_labels)
        np.add.at(weights.reshape(-1), flat_indices.ravel(), lr * gradient.ravel())
        transitions += lr / 10 * (example.true_moves - expected_transitions)
    return SegmentModel(kinds, feature_index, weights, transitions)


class _TrainingExample:
    """A training sequence: candidates grouped by end, with gold segment and transition counts."""

    def __init__(
        self,
        lattice: Lattice,
        entities: list[Entity],
        kinds: tuple,
        feature_index: dict[str, int],
    ):
        lattice = list(lattice)
        candidates = [
            (*seg, end) for end, segments in enumerate(lattice, 1) for seg in segments
        ]
        self.by_end = lengths_to_offsets([len(segments) for segments in lattice])
        self.starts = np.array([start for start, _, _ in candidates], int)
        self.ends = np.array([end for _, _, end in candidates], int)
        self.bounds = lengths_to_offsets([len(names) for _, names, _ in candidates])
        names = (
            name for _, segment_features, _ in candidates for name in segment_features
        )
        self.feature_rows = np.array(
            [feature_index.setdefault(n, len(feature_index)) for n in names], int
        )

        span_index = {
            (start, end): idx for idx, (start, _, end) in enumerate(candidates)
        }
        gold_by_end = {
            end: (start, kind)
            for start, end, kind in entities
            if (start, end) in span_index
        }
        self.true_segments = np.zeros((len(candidates), len(kinds) + 1))
        self.true_moves = np.zeros((len(kinds) + 1, len(kinds) + 1))
        end, next_label = len(lattice), OUTSIDE
        while end:
            start, kind = gold_by_end.get(end, (end - 1, None))
            label = OUTSIDE if kind is None else kinds.index(kind) + 1
            if label != OUTSIDE:
                self.true_segments[span_index[start, end], label] = 1
            self.true_moves[label, next_label] += 1
            end, next_label = start, label
        self.true_moves[OUTSIDE, next_label] += 1

    def expectations(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute segment marginals and expected transition counts using forward-backward."""
        n = len(self.by_end) - 1
        logsumexp = np.logaddexp.reduce
        scores = np.add.reduceat(weights[self.feature_rows], self.bounds[:-1])
        scores[:, OUTSIDE] = -np.inf

        # Forward (alpha) and backward (beta) log scores, by the label ending or starting at a position.
        alpha_end, alpha_start, beta_start, beta_end = np.full(
            (4, n + 1, len(transitions)), -np.inf
        )
        alpha_end[0, OUTSIDE] = beta_start[n, OUTSIDE] = 0
        for pos in range(n + 1):
            if pos:
                rows = slice(self.by_end[pos - 1], self.by_end[pos])
                alpha_end[pos] = logsumexp(
                    alpha_start[self.starts[rows]] + scores[rows]
                )
                alpha_end[pos, OUTSIDE] = alpha_start[pos - 1, OUTSIDE]
            alpha_start[pos] = logsumexp(alpha_end[pos][:, None] + transitions)
        for pos in range(n, 0, -1):
            rows = slice(self.by_end[pos - 1], self.by_end[pos])
            beta_end[pos] = logsumexp(transitions + beta_start[pos], axis=1)
            starts = self.starts[rows]
            beta_start[starts] = np.logaddexp(
                beta_start[starts], scores[rows] + beta_end[pos]
            )
            beta_start[pos - 1, OUTSIDE] = beta_end[pos, OUTSIDE]

        log_z = alpha_start[n, OUTSIDE]
        marginals = np.exp(
            alpha_start[self.starts] + scores + beta_end[self.ends] - log_z
        )
        expected_transitions = np.exp(
            alpha_end[:, :, None] + transitions + beta_start[:, None, :] - log_z
        ).sum(axis=0)
        return marginals, expected_transitions
