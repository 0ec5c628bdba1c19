"""A bidirectional LSTM in NumPy that outputs one logit per sequence element.

Sequences are concatenated in one array and processed as a packed batch, longest first, so no padding is needed.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from coverbook.llm.arrays import sizes_to_offsets, offsets_to_segment_ids, sigmoid

_MAX_GRADIENT_NORM = 5.0


class Network(NamedTuple):
    """Weights for the embedding, the gates (stacked by direction) and a logistic output over both hidden states."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class _ForwardCache(NamedTuple):
    """Forward pass activations, per direction and in packed order. ``rows`` maps packed positions to input rows."""

    logits: np.ndarray
    rows: np.ndarray
    steps: list[slice]
    inputs: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray


def init_network(
    num_features: int, hidden_size: int, rng: np.random.Generator
) -> Network:
    """Initialize a network with small random weights and a forget gate bias of 1."""
    weights = (
        rng.normal(0, 0.05, (num_features, hidden_size)),
        rng.normal(0, hidden_size**-0.5, (2, hidden_size, 4 * hidden_size)),
        rng.normal(0, hidden_size**-0.5 / 2, (2, hidden_size, 4 * hidden_size)),
        np.tile(np.repeat([0, 1, 0, 0], hidden_size), (2, 1, 1)),
        rng.normal(0, hidden_size**-0.5, (2, hidden_size, 1)),
        np.zeros(1),
    )
    return Network(*(weight.astype(np.float32) for weight in weights))


def logits(network: Network, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the logit of each element, conditioned on its full sequence."""
    return _forward(network, features, offsets).logits


def compute_gradients(
    network: Network, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the summed logistic loss by backpropagation through time, masking NaN labels in the loss."""
    cache = _forward(network, features, offsets)
    d_logits = np.nan_to_num(sigmoid(cache.logits) - labels).astype(features.dtype)
    d_packed_logits = d_logits[cache.rows][..., None]
    d_states = d_packed_logits * network.output.mT
    d_cells = np.zeros_like(cache.cells)
    d_gates = np.empty_like(cache.gates)
    prev_states = np.zeros_like(cache.states)

    for t, step in reversed(list(enumerate(cache.steps))):
        input_gate, forget_gate, output_gate, candidate = _split_gates(
            cache.gates[:, step]
        )
        tanh_cell = np.tanh(cache.cells[:, step])
        d_cell = d_cells[:, step] + d_states[:, step] * output_gate * (1 - tanh_cell**2)
        prev_start = cache.steps[t - 1].start
        prev_step = slice(prev_start, prev_start + step.stop - step.start)
        gate_grads = (
            d_cell * candidate * input_gate * (1 - input_gate),
            d_cell
            * (cache.cells[:, prev_step] if t else 0)
            * forget_gate
            * (1 - forget_gate),
            d_states[:, step] * tanh_cell * output_gate * (1 - output_gate),
            d_cell * input_gate * (1 - candidate**2),
        )
        d_gates[:, step] = np.concatenate(gate_grads, axis=2)
        if t:
            d_states[:, prev_step] += d_gates[:, step] @ network.from_state.mT
            d_cells[:, prev_step] = d_cell * forget_gate
            prev_states[:, step] = cache.states[:, prev_step]

    d_embedded = _sum_directions(
        d_gates @ network.from_input.mT * (1 - cache.inputs**2), cache.rows
    )
    return Network(
        features.T @ d_embedded,
        cache.inputs.mT @ d_gates,
        prev_states.mT @ d_gates,
        d_gates.sum(axis=1, keepdims=True),
        cache.states.mT @ d_packed_logits,
        d_logits.sum(keepdims=True),
    )


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, ...]],
    learning_rates: Iterable[float],
) -> Network:
    """Run one Adam step per (features, offsets, labels) batch, using the corresponding learning rate."""
    weights = [weight.copy() for weight in network]
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step, (lr, (features, offsets, labels)) in enumerate(
        zip(learning_rates, batches), 1
    ):
        grads = compute_gradients(Network(*weights), features, offsets, labels)
        grad_norm = float(np.sqrt(sum(np.sum(grad**2) for grad in grads)))
        scale = 1 / max(len(labels), grad_norm / _MAX_GRADIENT_NORM)
        for weight, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += 0.1 * (grad * scale - m)
            v += 0.01 * ((grad * scale) ** 2 - v)
            weight -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return Network(*weights)


def _forward(
    network: Network, features: np.ndarray, offsets: np.ndarray
) -> _ForwardCache:
    row_indices, steps = _pack_sequences(offsets)
    inputs = np.tanh(features @ network.embedding)[row_indices]
    gates = inputs @ network.from_input + network.gate_bias
    cells = np.empty_like(inputs)
    states = np.empty_like(inputs)
    dim = inputs.shape[2]
    cell = state = np.zeros((2, len(offsets) - 1, dim), inputs.dtype)
    for step in steps:
        batch_size = step.stop - step.start
        pre_act = gates[:, step] + state[:, :batch_size] @ network.from_state
        gates[:, step, :-dim], gates[:, step, -dim:] = sigmoid(
            pre_act[..., :-dim]
        ), np.tanh(pre_act[..., -dim:])
        input_gate, forget_gate, output_gate, candidate = _split_gates(gates[:, step])
        cells[:, step] = cell = (
            forget_gate * cell[:, :batch_size] + input_gate * candidate
        )
        states[:, step] = state = output_gate * np.tanh(cell)
    scores = (
        _sum_directions(states @ network.output, row_indices)[:, 0]
        + network.output_bias
    )
    return _ForwardCache(scores, row_indices, steps, inputs, gates, cells, states)


def _pack_sequences(offsets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the row indices in packed order for each direction, and the slice that each time step covers."""
    lengths = np.diff(offsets)
    batch_sizes = np.bincount(lengths, minlength=1)[:0:-1].cumsum()[::-1]
    step_offsets = sizes_to_offsets(batch_sizes)
    step_ids = offsets_to_segment_ids(step_offsets)
    sequence_ids = np.argsort(-lengths, kind="stable")[
        np.arange(len(step_ids)) - step_offsets[step_ids]
    ]
    row_indices = np.stack(
        [offsets[sequence_ids] + step_ids, offsets[sequence_ids + 1] - 1 - step_ids]
    )
    return row_indices, list(
        map(slice, step_offsets.tolist(), step_offsets[1:].tolist())
    )


def _sum_directions(values: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Sum both directions' values for each element, restoring input order."""
    summed = np.zeros_like(values[0])
    for direction in range(2):
        summed[row_indices[direction]] += values[direction]
    return summed


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    hidden_size = gates.shape[2] // 4
    return [
        gates[..., start : start + hidden_size]
        for start in range(0, 4 * hidden_size, hidden_size)
    ]
