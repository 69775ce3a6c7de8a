"""A gated recurrent language model (Cho et al., 2014), trained and applied inside a task.

The output is factored as in Goodman, "Classes for fast maximum entropy training" (2001): first a
class, which is a range of token ids, and then a token within it. Several sequences advance side by
side as *lanes*; states are laid out as (unit, lane), and a window of them as (step, unit, lane).
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from lastro.llm import ragged
from lastro.llm.fitting import sigmoid

_TOKENS_PER_SCORING_WINDOW = 16_384
_MAX_SCORING_STEPS = 256
_ADAM_BETAS = (0.9, 0.99)


class Weights(NamedTuple):
    """Views into a flat parameter vector. The last column of ``classes`` and ``tokens`` is a bias."""

    embeddings: np.ndarray
    inputs: np.ndarray
    biases: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    tokens: np.ndarray


class _StepCache(NamedTuple):
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray


class GRUNetwork(NamedTuple):
    """The model architecture. ``end`` is the end-of-text token, which resets the state when read."""

    n_units: int
    class_bounds: np.ndarray
    end: int

    @property
    def _shapes(self) -> list[tuple[int, int]]:
        n_units = self.n_units
        n_tokens = self.class_bounds[-1]
        n_classes = len(self.class_bounds) - 1
        gate_shapes = [(3 * n_units, n_units), (3 * n_units, 1), (3 * n_units, n_units)]
        return [
            (n_tokens, n_units),
            *gate_shapes,
            (n_classes, n_units + 1),
            (n_tokens, n_units + 1),
        ]

    def views(self, params: np.ndarray) -> Weights:
        parts = np.split(params, np.cumsum(np.prod(self._shapes, axis=1))[:-1])
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes))
        )

    def initial(self, frequencies: np.ndarray, seed: int) -> np.ndarray:
        """Return initial parameters that predict the unigram distribution regardless of context."""
        params = np.zeros(np.prod(self._shapes, axis=1).sum(), np.float32)
        weights = self.views(params)
        rng = np.random.default_rng(seed)
        weights.embeddings[:] = rng.normal(0, 0.1, weights.embeddings.shape)
        for matrix in (weights.inputs, weights.recurrent):
            matrix[:] = rng.normal(0, self.n_units**-0.5, matrix.shape)
        # Initialise the update gate biases for memory timescales from one token to about twenty.
        weights.biases[: self.n_units, 0] = np.linspace(-1, 3, self.n_units)
        weights.classes[:, -1] = np.log(
            ragged.segment_sums(frequencies, self.class_bounds)
        )
        weights.tokens[:, -1] = np.log(frequencies)
        return params

    def log_likelihoods(
        self, params: np.ndarray, ids: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return each text's natural log-likelihood. A text stays in one batch slot throughout."""
        weights = self.views(params)
        lengths = np.diff(bounds)
        active, offset = np.argsort(-lengths), 0
        state = np.zeros((self.n_units, len(active)), params.dtype)
        totals = np.zeros(len(active))
        while len(active := active[lengths[active] > offset]):
            n_steps = min(
                -(-_TOKENS_PER_SCORING_WINDOW // len(active)), _MAX_SCORING_STEPS
            )
            positions = bounds[active] + offset + np.arange(n_steps)[:, None]
            mask = positions < bounds[active + 1]
            inputs = ids.take(positions - 1, mode="wrap")
            states, _ = self._advance(weights, inputs, state[:, : len(active)])
            log_probs, _ = self._predict(weights, states, mask, ids[positions[mask]])
            totals[active] += np.bincount(np.nonzero(mask)[1], log_probs)
            state, offset = states[-1], offset + n_steps
        return totals

    def trained(
        self,
        params: np.ndarray,
        ids: np.ndarray,
        batch_size: int,
        n_steps: int,
        lr_range: tuple,
    ) -> np.ndarray:
        """Return the parameters after one epoch of Adam with a linear learning rate schedule.

        The token stream is split into ``batch_size`` sequences and trained with truncated
        backpropagation through time: each window of ``n_steps`` starts from the previous window's
        final state, but propagates no gradient back to it.
        """
        params, moment1, moment2 = (
            params.copy(),
            np.zeros_like(params),
            np.zeros_like(params),
        )
        n_windows = -(-len(ids) // (batch_size * n_steps))
        positions = (
            np.arange(batch_size) * n_windows * n_steps + np.arange(n_steps)[:, None]
        )
        state = np.zeros((self.n_units, batch_size), params.dtype)
        beta1, beta2 = _ADAM_BETAS
        for step, lr in enumerate(np.linspace(*lr_range, n_windows).tolist(), 1):
            mask = positions < len(ids)
            inputs = ids.take(positions - 1, mode="wrap")
            _, gradient, state = self.backpropagate(
                params, inputs, mask, ids[positions[mask]], state
            )
            # The epsilons keep the moments of unused weights from decaying into denormal numbers.
            moment1 += (1 - beta1) * (gradient + 1e-20 - moment1)
            moment2 += (1 - beta2) * (gradient * gradient + 1e-16 - moment2)
            params -= (
                lr
                * (1 - beta2**step) ** 0.5
                / (1 - beta1**step)
                * moment1
                / np.sqrt(moment2)
            )
            positions += n_steps
        return params

    def backpropagate(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        mask: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return a window's mean loss where ``mask`` is true, its gradient and the final state."""
        weights = self.views(params)
        gradient = np.zeros_like(params)
        n_units = self.n_units
        grads = self.views(gradient)
        states, caches = self._advance(weights, inputs, state)
        log_probs, d_states = self._predict(weights, states, mask, targets, grads)
        d_gates = np.empty((len(caches), 3 * n_units, inputs.shape[1]), params.dtype)
        d_hidden = np.zeros_like(state)
        for t, cache in reversed(list(enumerate(caches))):
            d_hidden += d_states[t]
            d_candidate = d_hidden * (1 - cache.update)
            d_preactivation = d_candidate * (1 - cache.proposal**2)
            d_gates_t = d_gates[t]
            d_gates_t[:n_units] = (
                d_candidate * cache.update * (cache.before - cache.proposal)
            )
            d_gates_t[2 * n_units :] = d_preactivation * cache.reset
            d_gates_t[n_units : 2 * n_units] = (
                d_gates_t[2 * n_units :] * cache.recalled * (1 - cache.reset)
            )
            grads.recurrent[:] += d_gates_t @ cache.before.T
            d_hidden = d_hidden * cache.update + weights.recurrent.T @ d_gates_t
            d_hidden[:, inputs[t] == self.end] = 0
            d_gates_t[2 * n_units :] = d_preactivation
        grads.biases[:, 0] = d_gates.sum(axis=(0, 2))
        grads.inputs[:] = (d_gates @ weights.embeddings.take(inputs, axis=0)).sum(
            axis=0
        )
        d_embedded = weights.inputs.T @ d_gates
        input_ids = inputs.ravel().astype(np.intp)
        for unit in range(n_units):
            d_unit = d_embedded[:, unit].ravel()
            grads.embeddings[:, unit] = np.bincount(
                input_ids, d_unit, len(grads.embeddings)
            )
        return -log_probs.mean(), gradient / len(targets), states[-1]

    def _advance(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, list[_StepCache]]:
        """Run the forward pass, returning each step's hidden state and cached activations."""
        n_units, caches = self.n_units, []
        embedded = weights.embeddings.take(inputs, axis=0).transpose(0, 2, 1)
        carry_mask = (inputs != self.end).astype(state.dtype)
        states = np.empty((len(inputs), *state.shape), state.dtype)
        for t, input_proj in enumerate(weights.inputs @ embedded + weights.biases):
            prev_state = state * carry_mask[t]
            hidden_proj = weights.recurrent @ prev_state
            gates = sigmoid(input_proj[: 2 * n_units] + hidden_proj[: 2 * n_units])
            update = gates[:n_units]
            reset = gates[n_units:]
            hidden_proj = hidden_proj[2 * n_units :]
            candidate = np.tanh(input_proj[2 * n_units :] + reset * hidden_proj)
            state = np.add(candidate, update * (prev_state - candidate), out=states[t])
            caches.append(_StepCache(prev_state, update, reset, hidden_proj, candidate))
        return states, caches

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        mask: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log-probability and, in training, the loss gradient for ``states``.

        Passing ``grads`` enables training mode and writes the output layer's gradients into it.
        """
        n_steps, n_units, batch_size = states.shape
        order = np.argsort(targets, kind="stable")
        targets = targets[order]
        positions = np.flatnonzero(mask)[order]
        padded = np.ones((n_steps, batch_size, n_units + 1), states.dtype)
        padded[..., :-1] = states.transpose(0, 2, 1)
        hidden = padded.reshape(-1, n_units + 1).take(positions, axis=0)
        target_bounds = np.searchsorted(targets, self.class_bounds)
        classes = ragged.parent_indices(np.diff(target_bounds))
        is_training = grads is not None

        log_probs, d_logits = _softmax(weights.classes, hidden, classes, is_training)
        if is_training:
            grads.classes[:], d_hidden = d_logits @ hidden, d_logits.T @ weights.classes
        for (low, high), (start, end) in zip(
            pairwise(self.class_bounds), pairwise(target_bounds)
        ):
            if start == end or high - low == 1:
                continue
            token_weights = weights.tokens[low:high]
            class_hidden = hidden[start:end]
            token_log_probs, d_logits = _softmax(
                token_weights, class_hidden, targets[start:end] - low, is_training
            )
            log_probs[start:end] += token_log_probs
            if is_training:
                grads.tokens[low:high] = d_logits @ class_hidden
                d_hidden[start:end] += d_logits.T @ token_weights

        unsorted_log_probs = np.empty_like(log_probs)
        unsorted_log_probs[order] = log_probs
        if not is_training:
            return unsorted_log_probs, None
        d_states = np.zeros_like(padded)
        d_states.reshape(-1, n_units + 1)[positions] = d_hidden
        return unsorted_log_probs, d_states[..., :-1].transpose(0, 2, 1)


def _softmax(
    output_weights: np.ndarray,
    hidden: np.ndarray,
    targets: np.ndarray,
    with_gradient: bool,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each target's log-probability and, optionally, the loss gradient for the logits."""
    scores = output_weights @ hidden.T
    scores -= scores.max(axis=0)
    target_indices = targets * len(targets) + np.arange(len(targets))
    target_logits = scores.take(target_indices)
    sum_exp = np.exp(scores, out=scores).sum(axis=0)
    if not with_gradient:
        return target_logits - np.log(sum_exp), None
    scores /= sum_exp
    scores.ravel()[target_indices] -= 1
    return target_logits - np.log(sum_exp), scores


def compute_frequency_classes(frequencies: np.ndarray, n_classes: int) -> np.ndarray:
    """Return class bounds with equal sums of sqrt(frequency), so common tokens get small classes."""
    cumulative_sqrt = np.cumsum(np.sqrt(frequencies))
    starts = np.searchsorted(
        cumulative_sqrt, np.linspace(0, cumulative_sqrt[-1], n_classes, endpoint=False)
    )
    return np.unique(np.append(starts, len(frequencies)))
