"""NumPy forward and backward passes that each task runs per batch for the LSTM forecaster.

The network is a single LSTM layer over a univariate series, followed by one linear output unit.
Its weights are stored in a flat vector, laid out by ``tensor_shapes``. The columns of the gate
tensors are ordered as input gate, forget gate, output gate, cell candidate.

Sales series are mostly zeros and small counts, so many share a prefix. A state depends only on its
prefix, so each distinct prefix in a batch is computed once. This does not affect the results.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np

_CACHE_LINE_BYTES = 64
# Number of series per inference batch, chosen so that a time step's states fit in the CPU cache.
_FORECAST_BATCH_SIZE = 192


def tensor_shapes(units: int) -> dict[str, tuple[int, int]]:
    """Return the shape of each tensor, in the order used by the flat weight vector."""
    return {
        "input_kernel": (1, 4 * units),
        "recurrent_kernel": (units, 4 * units),
        "gate_bias": (1, 4 * units),
        "output_kernel": (units, 1),
        "output_bias": (1, 1),
    }


def unflatten_weights(weights: np.ndarray, units: int) -> dict[str, np.ndarray]:
    """Return views into the flat weight vector, keyed by tensor name."""
    shapes = tensor_shapes(units)
    parts = np.split(
        weights, np.cumsum([math.prod(shape) for shape in shapes.values()])
    )
    return {
        name: part.reshape(shape) for (name, shape), part in zip(shapes.items(), parts)
    }


def initial_weights(units: int, seed: int) -> np.ndarray:
    """Initialize Glorot-uniform kernels, an orthogonal recurrent kernel and a forget bias of 1."""
    rng = np.random.default_rng(seed)
    weights = np.zeros(sum(map(math.prod, tensor_shapes(units).values())), np.float32)
    params = unflatten_weights(weights, units)
    for kernel in (params["input_kernel"], params["output_kernel"]):
        limit = math.sqrt(6 / sum(kernel.shape))
        kernel[:] = rng.uniform(-limit, limit, kernel.shape)
    params["recurrent_kernel"][:] = np.linalg.qr(
        rng.standard_normal((4 * units, units))
    ).Q.T
    params["gate_bias"][:, units : 2 * units] = 1
    return weights


def forecast(weights: np.ndarray, units: int, series: np.ndarray) -> np.ndarray:
    """Return the network's prediction for each row of ``series``."""
    params = unflatten_weights(weights, units)
    distinct, inverse_idx = _distinct_rows(series)
    batches = np.split(
        distinct, range(_FORECAST_BATCH_SIZE, len(distinct), _FORECAST_BATCH_SIZE)
    )
    outputs = [
        _forward_pass(params, batch) @ params["output_kernel"] for batch in batches
    ]
    return (np.concatenate(outputs) + params["output_bias"])[inverse_idx, 0]


def loss_and_gradient(
    weights: np.ndarray,
    units: int,
    series: np.ndarray,
    labels: np.ndarray,
    mask: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the batch's MSE and its gradient. ``mask`` is the scaled dropout mask."""
    gradient = np.zeros_like(weights)
    params = unflatten_weights(weights, units)
    grads = unflatten_weights(gradient, units)
    distinct, inverse_idx = _distinct_rows(series)
    tape: list[tuple] = []
    outputs = _forward_pass(params, distinct, tape)[inverse_idx] * mask
    errors = outputs @ params["output_kernel"] + params["output_bias"] - labels[:, None]

    d_forecast = errors * (2 / len(labels))
    grads["output_kernel"] += outputs.T @ d_forecast
    grads["output_bias"] += d_forecast.sum()
    d_hidden = np.zeros((len(distinct), units), weights.dtype)
    # NumPy's scatter-add is several times faster on a flat array than on rows.
    flat_idx = (inverse_idx[:, None] * units + np.arange(units)).ravel()
    np.add.at(
        d_hidden.ravel(),
        flat_idx,
        (d_forecast * params["output_kernel"].T * mask).ravel(),
    )
    _backward_pass(params, tape, d_hidden, grads)
    return float(np.mean(errors * errors)), gradient


def _distinct_rows(series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows and inverse indices. Much faster than ``np.unique``."""
    order = np.lexsort(series.T[::-1])
    sorted_rows = series[order]
    is_first = np.ones(len(series), bool)
    is_first[1:] = (sorted_rows[1:] != sorted_rows[:-1]).any(axis=1)
    inverse_idx = np.empty_like(order)
    inverse_idx[order] = np.cumsum(is_first) - 1
    return sorted_rows[is_first], inverse_idx


def _forward_pass(
    params: dict[str, np.ndarray], distinct: np.ndarray, tape: list[tuple] | None = None
) -> np.ndarray:
    """Return the final hidden state of each series. The series must be sorted and distinct.

    Each time step stores the gates and the candidate in separate blocks and updates them in place,
    because copies, allocations and column slices cost more than the arithmetic.
    """
    units = len(params["recurrent_kernel"])
    # sigmoid(x) = (1 + tanh(x / 2)) / 2, so halving the gate weights lets one tanh cover all four.
    scale = np.float32([0.5, 0.5, 0.5, 1])[:, None, None]
    # Hidden states have a trailing 1, so multiplying by the kernel also adds the bias.
    kernel = _empty_aligned(
        (4, units + 1, units), np.result_type(distinct, params["gate_bias"])
    )
    kernel[:] = (
        _split_by_gate(np.vstack([params["recurrent_kernel"], params["gate_bias"]]))
        * scale
    )
    is_new_prefix = np.ones(distinct.shape, bool)
    is_new_prefix[1:] = np.logical_or.accumulate(distinct[1:] != distinct[:-1], axis=1)
    parents = np.zeros(distinct.shape, int)
    parents[:, 1:] = np.cumsum(is_new_prefix[:, :-1], axis=0) - 1
    values = distinct.T[is_new_prefix.T]
    parents = parents.T[is_new_prefix.T]
    # Pad with a column of zeros: NumPy's matmul is much faster with two columns than with one.
    inputs = np.column_stack([values, np.zeros_like(values)])
    input_kernel = np.repeat(_split_by_gate(params["input_kernel"]) * scale, 2, axis=1)

    # The tape keeps every step's activations for backprop. Without it, steps reuse the buffer.
    capacity = len(distinct if tape is None else values)
    buffer = _empty_aligned((6 * capacity + 5 * len(distinct), units), kernel.dtype)
    cells, scratch = np.split(buffer[6 * capacity :], [len(distinct)])
    states = np.empty((capacity + 1, units + 1), kernel.dtype)
    hidden = states[-1:]
    cells[0], hidden[:], states[:, -1] = 0, 0, 1
    for start, end in pairwise([0, *np.cumsum(is_new_prefix.sum(axis=0)).tolist()]):
        n = end - start
        parent_idx = parents[start:end]
        offset = 0 if tape is None else start
        blocks = buffer[6 * offset : 6 * (offset + n)].reshape(6, n, units)
        if tape is not None:
            tape.append((values[start:end], parent_idx, hidden[:, :-1], blocks))
        input_gate, forget_gate, output_gate, candidate, prev_cell, tanh_cell = blocks
        preact = blocks[:4]
        gates = blocks[:3]
        input_proj = scratch[: 4 * n].reshape(4, n, units)
        if len(hidden) == 1:
            preact[:] = hidden[:, :-1] @ kernel[:, :-1] + kernel[:, -1:]
        else:
            np.matmul(hidden.take(parent_idx, axis=0), kernel, out=preact)
        preact += np.matmul(inputs[start:end], input_kernel, out=input_proj)
        np.tanh(preact, out=preact)
        gates *= 0.5
        gates += 0.5
        # In its default mode, ``take`` would buffer ``out``, which costs an extra copy.
        cells.take(parent_idx, axis=0, out=prev_cell, mode="clip")
        cell = np.multiply(forget_gate, prev_cell, out=cells[:n])
        hidden = states[offset : offset + n]
        cell += np.multiply(input_gate, candidate, out=tanh_cell)
        hidden[:, :-1] = np.multiply(
            output_gate, np.tanh(cell, out=tanh_cell), out=input_proj[0]
        )
    return hidden[:, :-1]


def _backward_pass(
    params: dict[str, np.ndarray],
    tape: list,
    d_hidden: np.ndarray,
    grads: dict[str, np.ndarray],
) -> None:
    """Backpropagate from the final hidden states into ``grads``. Overwrites the tape's buffers."""
    n, units = d_hidden.shape
    d_kernel, d_step = _empty_aligned((2, 4, units, units), d_hidden.dtype)
    scratch, sum_buffer, carry_buffer = _empty_aligned(
        (3, 5 * n, units), d_hidden.dtype
    )
    d_input_kernel = grads["input_kernel"].reshape(4, units)
    d_cell_carry = carry_buffer[n:]
    d_kernel[:] = d_cell_carry[:n] = 0
    for values, parent_idx, prev_hidden, blocks in reversed(tape):
        input_gate, forget_gate, output_gate, candidate, prev_cell, tanh_cell = blocks
        n, num_parents = len(parent_idx), len(prev_hidden)
        d_blocks = scratch[: 5 * n].reshape(5, n, units)
        gates = blocks[:3]
        d_gates = d_blocks[:3]
        d_cell = d_blocks[4]
        np.multiply(d_hidden, tanh_cell, out=d_blocks[2])
        _tanh_backward(np.multiply(d_hidden, output_gate, out=d_cell), tanh_cell)
        d_cell += d_cell_carry[:n]
        np.multiply(d_cell, candidate, out=d_blocks[0])
        np.multiply(d_cell, prev_cell, out=d_blocks[1])
        _tanh_backward(np.multiply(d_cell, input_gate, out=d_blocks[3]), candidate)
        d_cell *= forget_gate
        d_gates *= gates
        d_gates *= np.subtract(1, gates, out=gates)
        d_input_kernel += values @ d_blocks[:4]

        totals = sum_buffer[: 5 * num_parents].reshape(num_parents, 5, units)
        _sum_by_parent(parent_idx, d_blocks.swapaxes(0, 1), totals)
        d_preact, d_cell_carry[:num_parents] = (
            totals[:, :4].reshape(num_parents, -1),
            totals[:, 4],
        )
        grads["gate_bias"] += np.add.reduce(d_preact)
        d_kernel += np.matmul(prev_hidden.T, _split_by_gate(d_preact), out=d_step)
        d_hidden = np.matmul(
            d_preact, params["recurrent_kernel"].T, out=carry_buffer[:num_parents]
        )
    _split_by_gate(grads["recurrent_kernel"])[:] = d_kernel


def _tanh_backward(grads: np.ndarray, output: np.ndarray) -> np.ndarray:
    """Backpropagate ``grads`` through a tanh, given its ``output``. Overwrites both arrays."""
    output *= output
    grads *= np.subtract(1, output, out=output)
    return grads


def _sum_by_parent(parent_idx: np.ndarray, grads: np.ndarray, out: np.ndarray) -> None:
    """Sum ``grads`` by parent state into ``out``. Parents are sorted, and most have one row."""
    [duplicate_idx], start = (parent_idx[1:] == parent_idx[:-1]).nonzero(), 0
    for num_merged, row in enumerate((duplicate_idx + 1).tolist()):
        out[start - num_merged : row - num_merged] = grads[start:row]
        out[row - num_merged - 1] += grads[row]
        start = row + 1
    out[start - len(duplicate_idx) :] = grads[start:]


def _split_by_gate(matrix: np.ndarray) -> np.ndarray:
    """Return a view of the matrix with one block of columns for each gate and the candidate."""
    return matrix.reshape(len(matrix), 4, -1).swapaxes(0, 1)


def _empty_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized array, aligned to a cache line for faster SIMD operations."""
    num_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.empty(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)
