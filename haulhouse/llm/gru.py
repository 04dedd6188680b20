"""A NumPy implementation of a bidirectional GRU (Cho et al., 2014) for per-byte classification."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

# Pads a window to full length. Its weights stay zero, so the reverse direction's initial state stays zero over padding.
PADDING_SYMBOL = 256

_VOCAB_SIZE = 257
_MAX_GRADIENT_NORM = 1.0


@dataclass(frozen=True)
class ByteGru:
    """Model weights. Gates are ordered reset, update, candidate, and both directions are computed together.

    ``inputs`` has shape (gate, direction * symbol, unit), ``recurrent`` has shape
    (gate, direction, unit, unit) and ``output`` has shape (direction, label, unit). Input *windows*
    are symbol arrays of shape (position, batch).
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        num_units: int,
        num_labels: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> Self:
        """Initialize small random weights, with update gates biased towards retaining the hidden state."""
        inputs = rng.normal(0, 0.1, (3, 2, _VOCAB_SIZE, num_units))
        inputs[1] += np.linspace(0, 3, num_units)
        inputs[:, :, PADDING_SYMBOL] = 0
        recurrent = rng.normal(0, 0.5 * num_units**-0.5, (3, 2, num_units, num_units))
        output = rng.normal(0, num_units**-0.5, (2, num_labels, num_units))
        weights = (
            inputs.reshape(3, -1, num_units),
            recurrent,
            output,
            np.zeros((num_labels, 1)),
        )
        return cls(*(array.astype(dtype) for array in weights))

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        """The four weight arrays, in the same order as their gradients."""
        return self.inputs, self.recurrent, self.output, self.bias

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (position, label, batch)."""
        return self._label(self._states(_bidirectional_indices(windows)))

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, tuple[np.ndarray, ...]]:
        """Return the mean per-byte cross-entropy against each window's label, and its gradients via BPTT."""
        symbols = _bidirectional_indices(windows)
        tape = []
        states = self._states(symbols, tape)
        errors = self._label(states)
        batch_indices = np.arange(len(labels))
        loss_weights = (
            (windows != PADDING_SYMBOL) / np.count_nonzero(windows != PADDING_SYMBOL)
        ).astype(errors.dtype)
        loss = -(np.log(errors[:, labels, batch_indices] + 1e-30) * loss_weights).sum()
        errors[:, labels, batch_indices] -= 1
        errors *= loss_weights[:, None]
        grad_logits = np.stack([errors, errors[::-1]], axis=1)

        grad_states = grad_logits.swapaxes(2, 3) @ self.output
        grad_inputs = np.empty((len(windows), 3, *states.shape[1:]), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_carry = 0
        for step in reversed(range(len(windows))):
            prev_state, reset, update, hidden_proj, candidate = tape[step]
            grad_hidden = grad_states[step] + grad_carry
            grad_candidate = grad_hidden * (1 - update) * (1 - candidate * candidate)
            grad_update = grad_hidden * (prev_state - candidate) * update * (1 - update)
            grad_gates = np.stack(
                [
                    grad_candidate * hidden_proj * reset * (1 - reset),
                    grad_update,
                    grad_candidate,
                ]
            )
            grad_inputs[step] = grad_gates
            grad_gates[2] *= reset
            grad_recurrent += prev_state.swapaxes(1, 2) @ grad_gates
            grad_carry = grad_hidden * update + (
                grad_gates @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        grad_embeddings = np.zeros_like(self.inputs)
        for gate, unit in np.ndindex(3, states.shape[-1]):
            grad_embeddings[gate, :, unit] = np.bincount(
                symbols.ravel(),
                grad_inputs[:, gate, ..., unit].ravel(),
                2 * _VOCAB_SIZE,
            )
        grad_embeddings[:, PADDING_SYMBOL::_VOCAB_SIZE] = 0
        grad_output = (grad_logits @ states).sum(axis=0)
        grad_bias = errors.sum(axis=(0, 2))[:, None]
        return float(loss), (grad_embeddings, grad_recurrent, grad_output, grad_bias)

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Train with Adam (Kingma and Ba, 2015) and gradient clipping, one step per (learning rate, batch) pair."""
        moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in self.weights
        ]
        for step, (learning_rate, batch) in enumerate(
            zip(learning_rates, batches), start=1
        ):
            _, gradients = self.gradients(*batch)
            norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients))
            for param, gradient, (exp_avg, exp_avg_sq) in zip(
                self.weights, gradients, moments
            ):
                gradient = gradient / max(norm / _MAX_GRADIENT_NORM, 1)
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
                param -= (
                    learning_rate
                    * exp_avg
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
                )

    def _states(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        states = np.empty((*symbols.shape, self.inputs.shape[-1]), self.inputs.dtype)
        state = np.zeros_like(states[0])
        for step, step_symbols in enumerate(symbols):
            gates = self.inputs.take(step_symbols, axis=1)
            hidden_proj = state @ self.recurrent
            gates[:2] += hidden_proj[:2]
            reset, update = _scaled_sigmoid_inplace(gates[:2], 1)
            gates[2] += reset * hidden_proj[2]
            candidate = _scaled_sigmoid_inplace(gates[2], 2)
            candidate -= 1
            if tape is not None:
                tape.append((state, reset, update, hidden_proj[2], candidate))
            state = np.subtract(state, candidate, out=states[step])
            state *= update
            state += candidate
        return states

    def _label(self, states: np.ndarray) -> np.ndarray:
        logits = self.output @ states.swapaxes(2, 3)
        logits = logits[:, 0] + logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into ``inputs`` with shape (step, direction, batch)."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)


def _scaled_sigmoid_inplace(values: np.ndarray, scale: int) -> np.ndarray:
    """Compute ``scale * sigmoid(scale * values)`` in place. Scale 2 gives ``tanh + 1`` twice as fast as ``np.tanh``."""
    values *= -scale
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    return np.divide(scale, values, out=values)
