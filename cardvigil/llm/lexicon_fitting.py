"""Fit a lexicon's terms and weights by greedy forward selection on term counts from labelled examples."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cardvigil.llm.lexicon import Lexicon

_WEIGHT_GRID = 2.0 ** np.arange(2, -5, -0.5)
_PADDING_GRID = (20, 100, 300, 1000)
_LABEL_NOISE_RATE = 0.01
_STEEPNESS = 4


class TrainingData(NamedTuple):
    """Per-example labels and word counts, plus a sparse count matrix in COO format (``example``, ``term``, ``times``)."""

    is_toxic: np.ndarray
    words: np.ndarray
    example: np.ndarray
    term: np.ndarray
    times: np.ndarray


def fit_lexicon(terms: list[str], data: TrainingData, term_penalty: float) -> Lexicon:
    """Return the lexicon with the lowest loss over the padding grid. Ties between terms go to the earlier one."""
    if not terms:
        return Lexicon({})
    return min(
        (
            _select_terms(terms, data, term_penalty, padding)
            for padding in _PADDING_GRID
        ),
        key=lambda fit: fit[0],
    )[1]


def _select_terms(
    terms: list[str], data: TrainingData, term_penalty: float, padding: int
) -> tuple[float, Lexicon]:
    """Greedily add the term and weight that reduce the loss most, as long as the reduction covers the penalty.

    Terms that also occur in clean texts get a weight low enough that only frequent use matters. Rare terms
    that toxic examples share by chance are skipped, since other terms explain those examples. Terms that are
    common in toxic examples and rare elsewhere have no penalty and are kept even if redundant.
    """
    is_toxic, word_counts, example_ids, term_ids, term_counts = data
    scaled_freqs = (
        term_counts / (word_counts[example_ids] + padding) / Lexicon.threshold
    )
    purity = np.bincount(term_ids, np.where(is_toxic[example_ids], 1, -9), len(terms))
    penalties = np.where(purity >= max(8, is_toxic.sum() / 10), 0.0, term_penalty)
    prefixes = [term[:-1] if term.endswith("*") else term + " " for term in terms]
    odds = np.zeros(len(word_counts))
    weights = {}
    total_penalty = 0.0
    while True:
        loss_reductions = _log_loss(odds, is_toxic)[example_ids] - _log_loss(
            odds[example_ids] + _WEIGHT_GRID[:, None] * scaled_freqs,
            is_toxic[example_ids],
        )
        gains = (
            np.column_stack(
                [np.bincount(term_ids, row, len(terms)) for row in loss_reductions]
            ).round(6)
            - penalties[:, None]
        )
        best_id, weight_idx = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best_id, weight_idx] < 0:
            return round(_log_loss(odds, is_toxic).sum() + total_penalty, 6), Lexicon(
                weights, padding_words=padding
            )
        weights[terms[best_id]], total_penalty = (
            float(_WEIGHT_GRID[weight_idx]),
            total_penalty + penalties[best_id],
        )
        odds[example_ids[term_ids == best_id]] += (
            _WEIGHT_GRID[weight_idx] * scaled_freqs[term_ids == best_id]
        )
        # A word matches at most one term, so exclude longer and shorter forms of the selected term.
        penalties[
            [
                prefix.startswith(prefixes[best_id])
                or prefixes[best_id].startswith(prefix)
                for prefix in prefixes
            ]
        ] = np.inf


def _log_loss(odds: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Compute the log loss, allowing for label noise. ``odds`` holds densities as multiples of the threshold."""
    p_clean = _LABEL_NOISE_RATE + (1 - 2 * _LABEL_NOISE_RATE) / (1 + odds**_STEEPNESS)
    return -np.log(np.where(is_toxic, 1 - p_clean, p_clean))
