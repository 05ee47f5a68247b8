"""A bidirectional GRU for per-byte classification, with backpropagation through time in numpy.

Inputs are token ID matrices of shape (time, batch), with one text window per column. A token is either a byte or
``PADDING_ID``, which follows the end of a text and leaves the hidden state unchanged. Activations have shape
(direction, hidden, batch), so one time step of both directions (forward, backward) takes a few large array operations.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fitloom.llm.adam import Parameters

PADDING_ID = 256


class _StepActivations(NamedTuple):
    """Activations for one time step, each of shape (direction, hidden, batch)."""

    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


@dataclass(frozen=True)
class ByteGru:
    """A byte-level bidirectional GRU classifier.

    ``embedding`` maps each byte to a vector. ``inputs`` and ``recurrent`` project that vector and the hidden state
    to the update gate, reset gate and candidate state. ``outputs`` and ``bias`` map both hidden states to logits.
    """

    parameters: Parameters

    @classmethod
    def untrained(
        cls, num_classes: int, hidden_size: int, rng: np.random.Generator
    ) -> "ByteGru":
        shapes = {
            "embedding": (PADDING_ID + 1, hidden_size),
            "inputs": (2, 3 * hidden_size, hidden_size),
            "recurrent": (2, 3 * hidden_size, hidden_size),
            "outputs": (2, num_classes, hidden_size),
            "bias": (num_classes, 1),
        }
        return cls(
            {
                name: rng.normal(0, hidden_size**-0.5, shape).astype(np.float32)
                for name, shape in shapes.items()
            }
        )

    def label(self, token_ids: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (time, class, batch), with zeros at padding positions."""
        return self._probabilities(
            token_ids, (step.state for step in self._run(token_ids))
        )

    def gradients(self, token_ids: np.ndarray, labels: np.ndarray) -> Parameters:
        """Compute gradients of the mean per-byte cross-entropy, using each window's label for all of its bytes."""
        weights = self.parameters
        steps = list(self._run(token_ids))
        is_byte = token_ids != PADDING_ID
        grad_logits = self._probabilities(token_ids, (step.state for step in steps))
        grad_logits[:, labels, np.arange(len(labels))] -= is_byte
        grad_logits /= is_byte.sum()

        grads = {name: np.zeros_like(values) for name, values in weights.items()}
        grads["bias"] += grad_logits.sum(axis=(0, 2))[:, None]
        grad_state = np.zeros_like(steps[0].state)
        grad_embedded = np.zeros((len(steps), *grad_state.shape), grad_state.dtype)
        for t in reversed(range(len(steps))):
            update, reset, recurrent_candidate, candidate, state = steps[t]
            prev_state = steps[t - 1].state if t else np.zeros_like(state)
            grad_step_logits = grad_logits[[t, -1 - t]]
            grad_state = grad_state + weights["outputs"].mT @ grad_step_logits
            grad_candidate = grad_state * update * (1 - candidate * candidate)
            grad_update = grad_state * (candidate - prev_state) * update * (1 - update)
            grad_gates = [
                grad_update,
                grad_candidate * recurrent_candidate * reset * (1 - reset),
            ]
            grad_input = np.concatenate([*grad_gates, grad_candidate], axis=1)
            grad_recurrent = np.concatenate(
                [*grad_gates, grad_candidate * reset], axis=1
            )
            grads["outputs"] += grad_step_logits @ state.mT
            grads["inputs"] += grad_input @ weights["embedding"][token_ids[[t, -1 - t]]]
            grads["recurrent"] += grad_recurrent @ prev_state.mT
            grad_embedded[t] = weights["inputs"].mT @ grad_input
            grad_state = (
                grad_state * (1 - update) + weights["recurrent"].mT @ grad_recurrent
            )

        flat_ids = np.stack([token_ids, token_ids[::-1]], axis=1).ravel()
        for unit in range(grad_state.shape[1]):
            grads["embedding"][:, unit] = np.bincount(
                flat_ids, grad_embedded[:, :, unit].ravel(), PADDING_ID + 1
            )
        return grads

    def _run(self, token_ids: np.ndarray) -> Iterator[_StepActivations]:
        embedding = self.parameters["embedding"]
        hidden_size = embedding.shape[1]
        # sigmoid(x) = (1 + tanh(x / 2)) / 2, and the tanh form is faster in numpy.
        gate_scales = np.repeat(np.array([0.5, 0.5, 1], embedding.dtype), hidden_size)[
            :, None
        ]
        w_input = self.parameters["inputs"] * gate_scales
        w_recurrent = self.parameters["recurrent"] * gate_scales
        state = np.zeros((2, hidden_size, token_ids.shape[1]), embedding.dtype)
        for t in range(len(token_ids)):
            step_ids = token_ids[[t, -1 - t]]
            input_proj = w_input @ embedding.take(step_ids, axis=0).mT
            recurrent_proj = w_recurrent @ state
            gates = (
                input_proj[:, : 2 * hidden_size] + recurrent_proj[:, : 2 * hidden_size]
            )
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            recurrent_candidate = recurrent_proj[:, 2 * hidden_size :]
            update *= (step_ids != PADDING_ID).astype(update.dtype)[:, None]
            candidate = reset * recurrent_candidate
            candidate += input_proj[:, 2 * hidden_size :]
            np.tanh(candidate, out=candidate)
            delta = candidate - state
            delta *= update
            state = np.add(state, delta, out=delta)
            yield _StepActivations(update, reset, recurrent_candidate, candidate, state)

    def _probabilities(
        self, token_ids: np.ndarray, states: Iterator[np.ndarray]
    ) -> np.ndarray:
        logits = np.tile(
            self.parameters["bias"], (len(token_ids), 1, token_ids.shape[1])
        )
        for t, state in enumerate(states):
            forward, backward = self.parameters["outputs"] @ state
            logits[t] += forward
            logits[-1 - t] += backward
        logits -= logits.max(axis=1, keepdims=True)
        probs = np.exp(logits, out=logits)
        probs *= ((token_ids != PADDING_ID) / probs.sum(axis=1))[:, None]
        return probs
