"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a window.

Arrays have shape (position, direction, feature, window), so one matrix multiplication per position
advances both directions for a batch of windows, and each gate is a contiguous block of the result.
"""

from collections.abc import Iterable

import numpy as np

# Padding symbol, following the 256 byte values. Padded positions contribute no loss or label.
PADDING = 256

Weights = dict[str, np.ndarray]


def init_weights(
    n_labels: int, hidden_size: int, embedding_dim: int, rng: np.random.Generator
) -> Weights:
    """Return randomly initialized weights.

    The columns of `cell` correspond to the hidden state, the byte embedding and a bias term. Its
    rows produce the reset gate, the update gate, and the recurrent and input terms of the
    candidate state.
    """
    cell = rng.normal(
        0,
        (hidden_size + embedding_dim) ** -0.5,
        (2, 4 * hidden_size, hidden_size + embedding_dim + 1),
    )
    cell[:, hidden_size : 2 * hidden_size, -1] = np.linspace(0, 1.5, hidden_size)
    weights = {
        "embedding": rng.normal(0, 0.5, (PADDING + 1, embedding_dim)),
        "cell": cell * _connection_mask(cell),
        "output": rng.normal(0, hidden_size**-0.5, (2, n_labels, hidden_size)),
        "bias": np.zeros((n_labels, 1)),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def label_probabilities(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return probabilities shaped (position, label, window) for symbols (position, window)."""
    return _output_layer(weights, _unroll(weights, symbols, keep_gates=False)[0])


def loss_and_gradients(
    weights: Weights, symbols: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean per-position cross-entropy against the window labels, and its gradients."""
    inputs, gates = _unroll(weights, symbols, keep_gates=True)
    hidden_size = weights["output"].shape[2]
    loss_weights = ((symbols != PADDING) / np.count_nonzero(symbols != PADDING)).astype(
        inputs.dtype
    )
    d_logits = _output_layer(weights, inputs)
    window_indices = np.arange(len(labels))
    loss = -np.sum(loss_weights * np.log(d_logits[:, labels, window_indices] + 1e-30))
    d_logits[:, labels, window_indices] -= 1
    d_logits *= loss_weights[:, None]
    d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_states = weights["output"].mT @ d_direction_logits

    d_gates = np.empty_like(gates)
    d_inputs = np.zeros_like(inputs)
    for step in reversed(range(len(symbols))):
        reset, update, recurrent, candidate = _split_gates(gates[step])
        d_reset, d_update, d_recurrent, d_candidate = _split_gates(d_gates[step])
        d_state = d_states[step] + d_inputs[step + 1, :, :hidden_size]
        d_carry = d_state * update
        d_candidate[:] = (d_state - d_carry) * (1 - candidate**2)
        d_recurrent[:] = d_candidate * reset
        d_reset[:] = 2 * d_recurrent * recurrent * (1 - reset)
        d_update[:] = (
            2 * d_carry * (inputs[step, :, :hidden_size] - candidate) * (1 - update)
        )
        np.matmul(weights["cell"].mT, d_gates[step], out=d_inputs[step])
        d_inputs[step, :, :hidden_size] += d_carry

    d_embedded = d_inputs[:-1, 0, hidden_size:-1] + d_inputs[-2::-1, 1, hidden_size:-1]
    d_embedding_columns = [
        np.bincount(symbols.ravel(), feature.ravel(), PADDING + 1)
        for feature in d_embedded.swapaxes(0, 1)
    ]
    return float(loss), {
        "embedding": np.stack(d_embedding_columns, axis=1),
        "cell": (d_gates @ inputs[:-1].mT).sum(axis=0)
        * _connection_mask(weights["cell"]),
        "output": (d_direction_logits @ inputs[1:, :, :hidden_size].mT).sum(axis=0),
        "bias": d_logits.sum(axis=(0, 2))[:, None],
    }


def fit(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> Weights:
    """Run one Adam step per (symbols, labels) batch and return the updated weights as a copy."""
    weights = {name: value.copy() for name, value in weights.items()}
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step, (learning_rate, batch) in enumerate(zip(learning_rates, batches), 1):
        for name, gradient in loss_and_gradients(weights, *batch)[1].items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            denominator = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
            weights[name] -= (
                learning_rate * first_moments[name] / (1 - 0.9**step) / denominator
            )
    return weights


def _unroll(
    weights: Weights, symbols: np.ndarray, keep_gates: bool
) -> tuple[np.ndarray, ...]:
    """Run the forward pass and return the cell inputs (including hidden states) and the gates."""
    cell, (length, n_windows) = weights["cell"], symbols.shape
    hidden_size = cell.shape[1] // 4
    inputs = np.empty((length + 1, 2, cell.shape[2], n_windows), cell.dtype)
    inputs[0, :, :hidden_size], inputs[:, :, -1] = 0, 1
    inputs[:-1, 0, hidden_size:-1] = weights["embedding"].take(symbols, axis=0).mT
    inputs[:-1, 1, hidden_size:-1] = inputs[-2::-1, 0, hidden_size:-1]
    all_gates = np.empty(
        (length if keep_gates else 1, 2, 4 * hidden_size, n_windows), cell.dtype
    )
    for step in range(length):
        gates = all_gates[step if keep_gates else 0]
        reset, update, recurrent, candidate = _split_gates(gates)
        np.matmul(cell, inputs[step], out=gates)
        # Compute sigmoid(2x) as (tanh(x) + 1) / 2, the fastest form in NumPy.
        sigmoid_gates = gates[:, : 2 * hidden_size]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += reset * recurrent
        np.tanh(candidate, out=candidate)
        delta = inputs[step, :, :hidden_size] - candidate
        delta *= update
        np.add(candidate, delta, out=inputs[step + 1, :, :hidden_size])
    return inputs, all_gates


def _output_layer(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    direction_logits = weights["output"] @ inputs[1:, :, : weights["output"].shape[2]]
    logits = direction_logits[:, 0] + direction_logits[::-1, 1]
    logits += weights["bias"]
    logits -= logits.max(axis=1, keepdims=True)
    probabilities = np.exp(logits, out=logits)
    probabilities /= probabilities.sum(axis=1, keepdims=True)
    return probabilities


def _split_gates(gates: np.ndarray) -> np.ndarray:
    """Return views of the reset, update, recurrent and candidate row blocks."""
    return gates.reshape(2, 4, -1, gates.shape[-1]).swapaxes(0, 1)


def _connection_mask(cell: np.ndarray) -> np.ndarray:
    """Return the mask of active cell weights; the reset gate must scale only the recurrent term."""
    hidden_size = cell.shape[1] // 4
    mask = np.ones(cell.shape[1:], bool)
    mask[2 * hidden_size : 3 * hidden_size, hidden_size:-1] = mask[
        3 * hidden_size :, :hidden_size
    ] = False
    return mask
