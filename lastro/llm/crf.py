"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001).

Sequences are processed in batches: their items are consecutive rows, delimited by the offsets in
``bounds``. With two labels, each message is a single log-odds value, so the computation stays
numerically stable for sequences of any length.
"""

from typing import NamedTuple

import numpy as np

from lastro.llm.fitting import minimise, sigmoid


class LinearChainCRF(NamedTuple):
    """A CRF with weights for the standardised features of the previous, current and next item."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def potentials(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each item's unary potential for label 1, from its own and adjacent features."""
        standardised = (features - self.centre) / self.scale
        return _unary_potentials(
            standardised, _indices_with_successor(bounds), self.weights, self.bias
        )

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, computed by forward-backward."""
        unary = self.potentials(features, bounds)
        forward, backward = _forward_backward(unary, bounds, self.transitions)
        return sigmoid(forward + backward - unary)


def fit(
    features: np.ndarray, labels: np.ndarray, bounds: np.ndarray, ridge: float
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional likelihood. With no items, all marginals are 0.5."""
    n_items, n_features = features.shape
    centre = features.sum(axis=0) / max(n_items, 1)
    scale = np.sqrt(((features - centre) ** 2).sum(axis=0) / max(n_items, 1) + 1e-3)
    standardised = (features - centre) / scale
    non_final = _indices_with_successor(bounds)
    last_indices = bounds[1:][np.diff(bounds) > 0] - 1
    transition_counts = np.bincount(
        2 * labels[non_final] + labels[non_final + 1], minlength=4
    )

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
        return params[:-5].reshape(3, n_features), params[-5], params[-4:].reshape(2, 2)

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias, transitions = unpack_params(params)
        unary = _unary_potentials(standardised, non_final, weights, bias)
        forward, backward = _forward_backward(unary, bounds, transitions)
        alpha = forward[non_final]
        beta = backward[non_final + 1]
        log_partition = np.logaddexp(transitions[0, 0], alpha + transitions[1, 0]).sum()
        log_partition += np.logaddexp(0, forward[last_indices]).sum()
        nll = log_partition - unary @ labels - transition_counts @ transitions.ravel()

        pairwise_scores = np.stack([np.zeros_like(beta), beta, alpha, alpha + beta])
        pairwise_scores += transitions.reshape(4, 1)
        pairwise_scores = np.exp(pairwise_scores - pairwise_scores.max(axis=0))
        errors = np.zeros((3, n_items))
        errors[1] = sigmoid(forward + backward - unary) - labels
        errors[0, non_final], errors[2, non_final + 1] = (
            errors[1, non_final + 1],
            errors[1, non_final],
        )
        transition_grad = (pairwise_scores / pairwise_scores.sum(axis=0)).sum(
            axis=1
        ) - transition_counts
        gradient = np.concatenate(
            [(errors @ standardised).ravel(), [errors[1].sum()], transition_grad]
        )
        return nll + ridge * params @ params / 2, gradient + ridge * params

    return LinearChainCRF(
        centre, scale, *unpack_params(minimise(loss, np.zeros(3 * n_features + 5)))
    )


def _indices_with_successor(bounds: np.ndarray) -> np.ndarray:
    """Return the indices of items that are not the last in their sequence."""
    is_first = np.zeros(bounds[-1] + 1, bool)
    is_first[bounds] = True
    return np.flatnonzero(~is_first[1:])


def _unary_potentials(
    standardised: np.ndarray, non_final: np.ndarray, weights: np.ndarray, bias: float
) -> np.ndarray:
    previous_scores, unary, next_scores = weights @ standardised.T
    unary[non_final + 1] += previous_scores[non_final]
    unary[non_final] += next_scores[non_final + 1]
    return unary + bias


def _forward_backward(
    unary: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's forward and backward log-odds. Both include its own unary potential."""
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths)
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[1:-1]

    def pass_messages(
        indices: np.ndarray, direction: int, scores: np.ndarray
    ) -> np.ndarray:
        log_odds = unary.copy()
        for n_active in active_counts:
            indices = indices[:n_active] + direction
            messages = np.logaddexp(
                scores[0], log_odds[indices - direction, None] + scores[1]
            )
            log_odds[indices] += messages[:, 1] - messages[:, 0]
        return log_odds

    first_indices = bounds[longest_first]
    last_indices = bounds[longest_first + 1] - 1
    return pass_messages(first_indices, 1, transitions), pass_messages(
        last_indices, -1, transitions.T
    )
