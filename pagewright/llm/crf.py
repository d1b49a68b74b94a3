"""Batched forward-backward inference for linear-chain conditional random fields."""

import numpy as np

from pagewright.llm.ragged import Ragged

# Lower bound on a log-potential relative to the best label's, so messages cannot underflow to zero.
_LOG_FLOOR = -30.0


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.einsum("ij->i", matrix)[:, None]


class Posterior:
    """Posterior distribution over the label sequences of each chain.

    ``scores`` holds, per chain, a row of label scores for each position. ``transitions[a, b]`` is
    the score of label ``b`` following ``a``. Each time step is vectorised across all chains.
    """

    def __init__(self, scores: Ragged, transitions: np.ndarray) -> None:
        shifted_scores = scores.values - scores.values.max(axis=1, keepdims=True)
        self._chains = scores
        self._potentials = potentials = np.exp(np.maximum(shifted_scores, _LOG_FLOOR))
        self._moves = transition_potentials = np.exp(
            transitions - transitions.max()
        ).astype(potentials.dtype)
        self._forward = _normalise_rows(potentials)
        self._backward = np.ones_like(potentials)

        longest_first = np.argsort(-scores.lengths)
        starts = scores.starts[longest_first]
        lengths = scores.lengths[longest_first]
        indices_by_step = [
            starts[: np.count_nonzero(lengths > position)] + position
            for position in range(1, lengths.max(initial=0))
        ]
        for indices in indices_by_step:
            forward_message = np.einsum(
                "ia,ab->ib", self._forward.take(indices - 1, 0), transition_potentials
            )
            self._forward[indices] = _normalise_rows(
                forward_message * potentials.take(indices, 0)
            )
        for indices in reversed(indices_by_step):
            weighted_backward = self._backward.take(indices, 0) * potentials.take(
                indices, 0
            )
            self._backward[indices - 1] = _normalise_rows(
                np.einsum("ib,ab->ia", weighted_backward, transition_potentials)
            )

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        return _normalise_rows(self._forward * self._backward)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each label pair, summed over all chains."""
        indices = np.flatnonzero(self._chains.positions())
        prev_forward = self._forward[indices - 1]
        weighted_backward = self._backward[indices] * self._potentials[indices]
        normalisers = np.einsum(
            "ia,ab,ib->i", prev_forward, self._moves, weighted_backward
        )
        return (
            np.einsum(
                "ia,ib->ab", prev_forward / normalisers[:, None], weighted_backward
            )
            * self._moves
        )
