"""Maximum-likelihood training of the tagger on labelled spans, by backpropagation through time."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from scorelake.llm.pii.network import (
    OUTSIDE_TAG,
    PADDING_SYMBOL,
    NUM_TAGS,
    Weights,
    encode,
    lstm_steps,
)
from scorelake.llm.pii.patterns import KINDS, Span

HIDDEN_SIZE = 10
EMBEDDING_SIZE = 6
STEPS = 400
BATCH_SIZE = 64
SEQUENCE_LENGTH = 80
LEARNING_RATE = 0.03

Example = tuple[str, Sequence[Span]]


def train(
    examples: Sequence[Example],
    num_steps: int = STEPS,
    hidden_size: int = HIDDEN_SIZE,
    seed: int = 0,
) -> Weights:
    """Train the tagger with Adam and return its weights. Deterministic for a given input and seed.

    Each step samples `BATCH_SIZE` sequences of `SEQUENCE_LENGTH` characters from random offsets in
    the examples.
    """
    rng = np.random.default_rng(seed)
    symbols, tags = _encode_examples(examples)
    weights = Weights.random(rng, hidden_size, EMBEDDING_SIZE)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        positions = np.arange(SEQUENCE_LENGTH)[:, None] + rng.integers(
            len(symbols) - SEQUENCE_LENGTH + 1, size=BATCH_SIZE
        )
        _, gradients = loss_and_gradients(weights, symbols[positions], tags[positions])
        gradient_norm = np.sqrt(
            sum(np.square(gradient).sum() for gradient in gradients)
        )
        learning_rate = LEARNING_RATE * min(1.0, 2.5 * (1 - step / (num_steps + 1)))
        for param, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            gradient /= max(1.0, gradient_norm / 5)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.02 * (gradient**2 - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (np.sqrt(second_moment / (1 - 0.98**step)) + 1e-6)
            )
    return weights


def _encode_examples(examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Encode the newline-joined examples as symbols and tags, at least `SEQUENCE_LENGTH` long."""
    lines = [text + chr(PADDING_SYMBOL) for text, _ in examples] + [
        chr(PADDING_SYMBOL) * SEQUENCE_LENGTH
    ]
    symbols, offsets = encode(pa.array(lines, pa.string()))
    tags = np.full(len(symbols), OUTSIDE_TAG)
    for offset, (_, spans) in zip(offsets, examples):
        for kind, start, end in spans:
            tags[offset + start : offset + end] = KINDS.index(kind) + 1
    return symbols, tags


def loss_and_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean negative log-likelihood of the tagged sequences, and its gradient."""
    caches = [_lstm_forward(weights, direction, symbols) for direction in (0, 1)]
    scores = weights.biases[:, None] + sum(
        w @ cache[2] for w, cache in zip(weights.outputs, caches)
    )
    loss, d_scores, d_transitions = _crf_loss_and_gradients(
        scores, weights.transitions, tags
    )

    embedded = weights.embeddings[:, symbols].transpose(1, 0, 2)
    d_embedded, d_gates = np.zeros_like(embedded), []
    for direction, cache in enumerate(caches):
        time_order = slice(None, None, -1 if direction else 1)
        d_outputs = weights.outputs[direction].T @ d_scores
        arrays = (array[time_order] for array in (*cache, embedded, d_outputs))
        d_gate_weights, d_inputs = _lstm_backward(weights.gates[direction], *arrays)
        d_gates.append(d_gate_weights)
        d_embedded += d_inputs[time_order]

    vocab_size = weights.embeddings.shape[1]
    gradients = (
        [
            np.bincount(symbols.ravel(), d.ravel(), vocab_size)
            for d in d_embedded.swapaxes(0, 1)
        ],
        d_gates,
        [_sum_outer_products(d_scores, outputs) for _, _, outputs in caches],
        d_scores.sum(axis=(0, 2)),
        d_transitions,
    )
    batch_size = symbols.shape[1]
    return loss / batch_size, Weights(
        *(np.array(gradient, scores.dtype) / batch_size for gradient in gradients)
    )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left @ right.swapaxes(1, 2)).sum(axis=0)


def _lstm_forward(
    weights: Weights, direction: int, symbols: np.ndarray
) -> list[np.ndarray]:
    """Return the gates, cell states and outputs of one direction at every time step."""
    (seq_len, batch_size), hidden_size = symbols.shape, weights.outputs.shape[2]
    cache = [
        np.empty((seq_len, n * hidden_size, batch_size), weights.gates.dtype)
        for n in (4, 1, 1)
    ]
    for t, *activations in lstm_steps(weights, direction, symbols):
        for buffer, activation in zip(cache, activations):
            buffer[t] = activation
    return cache


def _lstm_backward(
    gate_weights: np.ndarray,
    gates: np.ndarray,
    cells: np.ndarray,
    outputs: np.ndarray,
    embedded: np.ndarray,
    d_outputs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one direction's weight and input gradients. Arrays must be in its processing order."""
    seq_len, hidden_size, batch_size = cells.shape
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
    tanh_cells = np.tanh(cells)
    prev_cells, prev_outputs = (
        np.insert(a[:-1], 0, 0, axis=0) for a in (cells, outputs)
    )
    d_output_d_cell = output_gate * (1 - tanh_cells**2)
    d_gates = np.stack(
        [
            2 * input_gate * (1 - input_gate) * candidate,
            2 * forget_gate * (1 - forget_gate) * prev_cells,
            2 * output_gate * (1 - output_gate) * tanh_cells,
            input_gate * (1 - candidate**2),
        ],
        axis=1,
    )

    recurrent_weights = np.ascontiguousarray(gate_weights[:, :hidden_size].T)
    d_output, d_cell = np.zeros((2, hidden_size, batch_size), cells.dtype)
    for t in reversed(range(seq_len)):
        d_output += d_outputs[t]
        d_cell += d_output * d_output_d_cell[t]
        d_gates[t, :2] *= d_cell
        d_gates[t, 2] *= d_output
        d_gates[t, 3] *= d_cell
        d_cell *= forget_gate[t]
        d_output = recurrent_weights @ d_gates[t].reshape(-1, batch_size)

    d_gates = d_gates.reshape(gates.shape)
    states = np.concatenate(
        [prev_outputs, embedded, np.ones_like(cells[:, :1])], axis=1
    )
    return (
        _sum_outer_products(d_gates, states),
        gate_weights[:, hidden_size:-1].T @ d_gates,
    )


def _crf_loss_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed CRF loss and its score and transition gradients, using forward-backward."""
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty((len(exp_scores), 1, exp_scores.shape[2]), exp_scores.dtype)
    for t in range(len(exp_scores)):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scales[t] = forward[t].sum(axis=0)
        forward[t] /= scales[t]
    exp_scores /= scales
    for t in reversed(range(len(exp_scores) - 1)):
        backward[t] = exp_transitions @ (exp_scores[t + 1] * backward[t + 1])

    one_hot_tags = (tags[:, None] == np.arange(NUM_TAGS)[:, None]).astype(
        exp_scores.dtype
    )
    observed_counts = _sum_outer_products(one_hot_tags[:-1], one_hot_tags[1:])
    expected_counts = exp_transitions * _sum_outer_products(
        forward[:-1], (exp_scores * backward)[1:]
    )
    loss = (
        np.log(scales).sum()
        - (scores * one_hot_tags).sum()
        - (transitions * observed_counts).sum()
    )
    return (
        float(loss),
        forward * backward - one_hot_tags,
        expected_counts - observed_counts,
    )
