"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A token sequence is split into labelled segments. Label 0 is "outside" and covers one token; an
entity covers up to ``max_length`` tokens. The score of a segmentation is the sum of each segment's
feature weights for its label and the transition weights between labels.
"""

from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# One value for each feature of a span.
Features = tuple[Hashable, ...]

_LOG_ZERO = -1e9


class Candidates(NamedTuple):
    """Features of the spans ending at a token: the outside span, and entity spans by length."""

    outside: Features
    entities: dict[int, Features]


class Segment(NamedTuple):
    start: int
    end: int
    label: int


class LabelledSequence(NamedTuple):
    candidates: list[Candidates]
    entities: list[Segment]


@dataclass(frozen=True)
class SemiCrf:
    """``rows[f]`` maps values of feature ``f`` to rows of ``weights``; unknown values use row f."""

    max_length: int
    rows: list[dict[Hashable, int]]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, sequence: Iterable[Candidates]) -> list[Segment]:
        """Return the entities on the Viterbi path, decoding boundaries and labels jointly."""
        n_labels = len(self.transitions)
        # Row d holds the best score for starting each label d tokens before the current token.
        start_scores = np.full((self.max_length, n_labels), _LOG_ZERO)
        start_scores[0] = self.transitions[0]
        best_lengths = bytearray()
        backpointers = bytearray()
        for candidates in sequence:
            lengths = np.array([1, *candidates.entities])
            spans = [candidates.outside, *candidates.entities.values()]
            scores = self.weights[[self.rows_of(span) for span in spans]].sum(axis=1)
            scores[0, 1:] = scores[1:, 0] = _LOG_ZERO
            scores += start_scores[lengths - 1]
            next_scores = scores.max(axis=0)[:, None] + self.transitions
            start_scores[1:], start_scores[0] = start_scores[:-1], next_scores.max(
                axis=0
            )
            best_lengths.extend(lengths[scores.argmax(axis=0)].tolist())
            backpointers.extend(next_scores.argmax(axis=0).tolist())

        entities = []
        end = len(best_lengths) // n_labels
        label = 0
        while end:
            label = backpointers[(end - 1) * n_labels + label]
            start = end - best_lengths[(end - 1) * n_labels + label]
            if label:
                entities.append(Segment(start, end, label))
            end = start
        return entities[::-1]

    def rows_of(self, features: Features) -> list[int]:
        return list(map(dict.get, self.rows, features, range(len(features))))

    @classmethod
    def fit(
        cls,
        sequences: Sequence[LabelledSequence],
        n_labels: int,
        max_length: int,
        epochs: int = 4,
        batch_size: int = 32,
        min_support: int = 3,
    ) -> "SemiCrf":
        """Maximize the likelihood of the gold segmentations with AdaGrad.

        Only feature values seen in at least ``min_support`` gold segments get their own weights.
        """
        support = Counter(
            feature
            for seq in sequences
            for span in _gold_span_features(seq)
            for feature in enumerate(span)
        )
        rows = [{} for _ in sequences[0].candidates[0].outside]
        frequent_features = [
            feature for feature, count in support.items() if count >= min_support
        ]
        for row, (index, value) in enumerate(frequent_features, len(rows)):
            rows[index][value] = row
        weights = np.zeros((len(rows) + len(frequent_features), n_labels))
        transitions = np.zeros((n_labels, n_labels))
        model = cls(max_length, rows, weights, transitions)

        batch_starts = range(0, len(sequences), batch_size)
        batches = [
            _Batch(model, sequences[start : start + batch_size])
            for start in batch_starts
        ]
        accumulators = [np.full_like(weights, 0.1), np.full_like(transitions, 0.1)]
        for batch in batches * epochs:
            grads = batch.gradient(model)
            for params, accumulator, grad in zip(
                (weights, transitions), accumulators, grads
            ):
                accumulator += grad**2
                params += 0.5 * grad / np.sqrt(accumulator)
        return model


def _segmentation(sequence: LabelledSequence) -> list[Segment]:
    inside = {
        token
        for entity in sequence.entities
        for token in range(entity.start, entity.end)
    }
    outside = [
        Segment(i, i + 1, 0) for i in range(len(sequence.candidates)) if i not in inside
    ]
    return sorted([*outside, *sequence.entities])


def _gold_span_features(sequence: LabelledSequence) -> Iterable[Features]:
    for start, end, label in _segmentation(sequence):
        candidates = sequence.candidates[end - 1]
        yield candidates.entities[end - start] if label else candidates.outside


class _Batch:
    """A training batch as one lattice, indexed by (last token, length - 1, sequence, label)."""

    def __init__(self, model: SemiCrf, sequences: Sequence[LabelledSequence]):
        cells, rows = [], []
        self._true = np.zeros_like(model.weights), np.zeros_like(model.transitions)
        for index, sequence in enumerate(sequences):
            for last, (outside, entities) in enumerate(sequence.candidates):
                cells += [
                    (last, 0, index, 0),
                    *((last, size - 1, index, 1) for size in entities),
                ]
                rows += map(model.rows_of, [outside, *entities.values()])
            gold_labels = [segment.label for segment in _segmentation(sequence)]
            gold_rows = list(map(model.rows_of, _gold_span_features(sequence)))
            np.add.at(self._true[0], (gold_rows, np.array(gold_labels)[:, None]), 1)
            np.add.at(self._true[1], ([0, *gold_labels], [*gold_labels, 0]), 1)
        *self._cells, is_entity = np.array(cells).T
        self._rows = np.array(rows)
        self._allowed = is_entity[:, None] == (np.arange(len(model.transitions)) > 0)
        self._sizes = np.array([len(sequence.candidates) for sequence in sequences])

    def gradient(self, model: SemiCrf) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected feature and transition counts, using forward-backward."""
        last, length_idx, seq_idx = self._cells
        n_tokens = self._sizes.max()
        n_seqs = len(self._sizes)
        n_labels = len(model.transitions)
        scores = model.weights[self._rows].sum(axis=1)
        # Subtract the all-outside score to keep the exponentials numerically stable.
        outside = np.zeros((n_tokens + 1, n_seqs))
        np.add.at(outside, (last + 1, seq_idx), scores[:, 0] * self._allowed[:, 0])
        outside = outside.cumsum(axis=0)
        scores -= (outside[last + 1, seq_idx] - outside[last - length_idx, seq_idx])[
            :, None
        ]
        potentials = np.exp(scores) * self._allowed
        exp_trans = np.exp(model.transitions)
        lattice = np.zeros((n_tokens, model.max_length, n_seqs, n_labels))
        np.add.at(lattice, (last, length_idx, seq_idx), potentials)

        alpha, alpha_in, beta_out, beta = np.zeros((4, n_tokens + 1, n_seqs, n_labels))
        alpha[0, :, 0] = beta[self._sizes, np.arange(n_seqs), 0] = 1
        for end in range(1, n_tokens + 1):
            window = min(end, model.max_length)
            alpha_in[end - 1] = alpha[end - 1] @ exp_trans
            alpha[end] = (
                alpha_in[end - window : end][::-1] * lattice[end - 1, :window]
            ).sum(axis=0)
        for end in range(n_tokens, 0, -1):
            window = min(end, model.max_length)
            beta_out[end] = beta[end] @ exp_trans.T
            beta[end - window : end] += (lattice[end - 1, :window] * beta_out[end])[
                ::-1
            ]
        z = (beta[0] @ exp_trans[0])[:, None]

        marginals = (
            alpha_in[last - length_idx, seq_idx]
            * potentials
            * (beta_out / z)[last + 1, seq_idx]
        )
        n_features = self._rows.shape[1]
        n_rows = len(model.weights)
        expected = [
            np.bincount(self._rows.ravel(), p.repeat(n_features), n_rows)
            for p in marginals.T
        ]
        expected_trans = (
            (alpha / z).reshape(-1, n_labels).T @ beta.reshape(-1, n_labels) * exp_trans
        )
        return (
            self._true[0] - np.stack(expected, axis=1),
            self._true[1] - expected_trans,
        )
