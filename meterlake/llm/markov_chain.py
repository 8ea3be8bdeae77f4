"""Scaled forward-backward algorithm for hidden Markov models, vectorized across sequences.

See Rabiner, "A Tutorial on Hidden Markov Models" (1989). Sequences in a batch are ordered longest
first and processed together, so each time step is one matrix product over the active sequences.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np


class HmmParameters(NamedTuple):
    """Probabilities or expected counts, indexed by [state], [state, next state], [symbol, state]."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


def _to_time_major(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the symbols in time-major order, their sequence ids and each time step's offset."""
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
    steps = np.arange(len(symbols)) - (np.cumsum(lengths) - lengths)[sequence_ids]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(steps))])
    order = np.empty(len(symbols), np.int64)
    order[offsets[steps] + length_ranks[sequence_ids]] = np.arange(len(symbols))
    return symbols[order].astype(np.int64), sequence_ids[order], offsets


def _forward_pass(
    hmm: HmmParameters, symbols: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each step's slice, P(state | symbols so far) and P(symbol | preceding symbols)."""
    predicted = hmm.start[None]
    ones = np.ones((len(hmm.start), 1))
    for start, end in pairwise(offsets.tolist()):
        alpha = hmm.emission.take(symbols[start:end], axis=0)
        alpha *= predicted[: end - start]
        scale = alpha.dot(ones)
        alpha /= scale
        yield slice(start, end), alpha, scale
        predicted = alpha.dot(hmm.transition)


def log10_likelihoods(
    hmm: HmmParameters, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the exact log10 likelihood of each sequence concatenated in ``symbols``."""
    symbols, sequence_ids, offsets = _to_time_major(symbols, lengths)
    scales = np.empty((len(symbols), 1))
    for step, _, scale in _forward_pass(hmm, symbols, offsets):
        scales[step] = scale
    return np.bincount(sequence_ids, np.log10(scales[:, 0]), len(lengths))


def expected_counts(
    hmm: HmmParameters, symbols: np.ndarray, lengths: np.ndarray
) -> HmmParameters:
    """Compute the expected start, transition and emission counts (the Baum-Welch E-step)."""
    symbols, _, offsets = _to_time_major(symbols, lengths)
    num_states = len(hmm.start)
    transition_sums = np.zeros((num_states, num_states))
    posterior = np.empty((num_states, len(symbols)))
    next_weighted_beta = np.empty((0, num_states))
    for step, alpha, scale in reversed(list(_forward_pass(hmm, symbols, offsets))):
        beta = np.ones(alpha.shape)
        next_weighted_beta.dot(hmm.transition.T, out=beta[: len(next_weighted_beta)])
        transition_sums += alpha[: len(next_weighted_beta)].T.dot(next_weighted_beta)
        posterior[:, step] = (alpha * beta).T
        next_weighted_beta = hmm.emission.take(symbols[step], axis=0) * beta / scale
    emission_counts = [
        np.bincount(symbols, probs, len(hmm.emission)) for probs in posterior
    ]
    start_counts = posterior[:, : offsets[1]].sum(axis=1)
    return HmmParameters(
        start_counts,
        transition_sums * hmm.transition,
        np.stack(emission_counts, axis=1),
    )
