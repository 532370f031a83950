"""A bidirectional gated recurrent unit (GRU) network (Cho et al., 2014) that classifies each byte of a sequence.

Sequences are arrays of byte values with shape (time, batch), right-padded with `PAD`. The gate order is update, reset,
candidate. A byte's input to each gate is looked up in an embedding table, which includes the gate's bias.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

PAD = 256
_FORWARD, _BACKWARD = _DIRECTIONS = (0, 1)
# Saturates the update gate at exactly 1, so padding leaves the hidden state unchanged and receives no gradient.
_PAD_GATE_BIAS = 1e4


@dataclass(frozen=True)
class Network:
    """A bidirectional GRU. Weight shapes: `inputs` is (direction, gate, byte, unit), `recurrent` is
    (direction, gate, unit, unit) and `outputs` is (direction, class, unit)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, n_classes: int, n_units: int, rng: np.random.Generator, dtype=np.float32
    ) -> "Network":
        inputs = rng.normal(0, 0.3, (2, 3, PAD + 1, n_units))
        inputs[:, 0] += 1
        inputs[:, 0, PAD] = _PAD_GATE_BIAS
        recurrent = rng.normal(0, 0.5 / n_units**0.5, (2, 3, n_units, n_units))
        outputs = rng.normal(0, 0.5 / n_units**0.5, (2, n_classes, n_units))
        return cls(
            *(
                weights.astype(dtype)
                for weights in (inputs, recurrent, outputs, np.zeros((n_classes, 1)))
            )
        )

    def weights(self) -> tuple[np.ndarray, ...]:
        return self.inputs, self.recurrent, self.outputs, self.bias

    def label(self, sequences: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (time, class, batch). Padded positions are zero."""
        logits = np.tile(self.bias, (len(sequences), 1, sequences.shape[1]))
        for direction in _DIRECTIONS:
            for t, state, *_ in self._run(sequences, direction):
                logits[t] += self.outputs[direction] @ state.T
        return _softmax(logits, sequences != PAD)

    def gradients(self, sequences: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean cross-entropy over unpadded positions by backpropagation through time."""
        caches = [list(self._run(sequences, direction)) for direction in _DIRECTIONS]
        states = np.array(
            [
                [step[1] for step in cache]
                for cache in (caches[_FORWARD], caches[_BACKWARD][::-1])
            ]
        )
        valid_mask = sequences != PAD
        d_logits = _softmax(
            (self.outputs[:, None] @ states.swapaxes(2, 3)).sum(axis=0) + self.bias,
            valid_mask,
        )
        d_logits[:, labels, np.arange(len(labels))] -= valid_mask
        d_logits /= valid_mask.sum()

        grads = Network(*map(np.zeros_like, self.weights()))
        grads.outputs[:] = (d_logits @ states).sum(axis=1)
        grads.bias[:, 0] = d_logits.sum(axis=(0, 2))
        for direction, cache in enumerate(caches):
            self._unroll(
                sequences,
                direction,
                cache,
                d_logits.swapaxes(1, 2) @ self.outputs[direction],
                grads,
            )
        return grads

    def _run(self, sequences: np.ndarray, direction: int) -> Iterator[tuple]:
        """Yield each step's time index, new hidden state and the activations `_unroll` needs for backpropagation."""
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((sequences.shape[1], inputs.shape[2]), inputs.dtype)
        for t in range(len(sequences))[:: 1 if direction == _FORWARD else -1]:
            gates = inputs.take(sequences[t], axis=1)
            hidden_proj = state @ recurrent
            update, reset, candidate = gates
            gates[:2] += hidden_proj[:2]
            _sigmoid_in_place(gates[:2])
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, state - candidate
            state *= update
            state += candidate
            yield t, state, prev_state, gates, hidden_proj[2]

    def _unroll(
        self,
        sequences: np.ndarray,
        direction: int,
        cache: list,
        d_states: np.ndarray,
        grads: "Network",
    ) -> None:
        """Backpropagate one direction's hidden state gradients `d_states` through time, accumulating into `grads`."""
        recurrent_transposed = self.recurrent[direction].swapaxes(1, 2)
        d_inputs = np.empty((3, *d_states.shape), d_states.dtype)
        d_carry = 0
        for t, _, prev_state, (update, reset, candidate), candidate_proj in reversed(
            cache
        ):
            d_state = d_states[t] + d_carry
            d_gates = d_inputs[:, t]
            d_gates[0] = d_state * (prev_state - candidate) * update * (1 - update)
            d_gates[2] = d_state * (1 - update) * (1 - candidate**2)
            d_gates[1] = d_gates[2] * candidate_proj * reset * (1 - reset)
            d_hidden_proj = d_gates.copy()
            d_hidden_proj[2] *= reset
            grads.recurrent[direction] += prev_state.T @ d_hidden_proj
            d_carry = d_state * update + (d_hidden_proj @ recurrent_transposed).sum(
                axis=0
            )
        n_units = d_states.shape[2]
        flat_indices = (
            sequences[..., None].astype(np.intp) * n_units + np.arange(n_units)
        ).ravel()
        for d_embedding, d_gate in zip(grads.inputs[direction], d_inputs, strict=True):
            d_embedding += np.bincount(
                flat_indices, d_gate.ravel(), d_embedding.size
            ).reshape(d_embedding.shape)


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    n_steps: int,
    learning_rate: float,
) -> None:
    """Train `network` in place with Adam, clipping the gradient norm to 1 and decaying the learning rate to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network.weights()] for _ in range(2)
    )
    for step, batch in zip(range(1, n_steps + 1), batches, strict=False):
        grads = network.gradients(*batch).weights()
        clip_divisor = max(1.0, sum(float((grad**2).sum()) for grad in grads) ** 0.5)
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(
            network.weights(), grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad / clip_divisor - m)
            v += 0.01 * ((grad / clip_divisor) ** 2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _softmax(logits: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits *= valid_mask[:, None] / logits.sum(axis=1, keepdims=True)
    return logits
