"""A character-level BiLSTM-CRF (Huang et al., 2015), implemented in NumPy.

Arrays have shape (time, feature, sequence), so each time step is vectorized across sequences.
Tag 0 means outside any span, and tag ``k`` means inside a span of the ``k``-th kind.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from scorelake.llm.arrays import to_utf8_buffers
from scorelake.llm.pii.patterns import KINDS

NUM_TAGS = len(KINDS) + 1
OUTSIDE_TAG = 0
NON_ASCII_SYMBOL = 128
PADDING_SYMBOL = ord("\n")


class Weights(NamedTuple):
    """Model parameters. The first axis of the LSTM weights is the direction (forward, backward).

    A direction's ``gates`` map its state (previous output, character embedding, 1) to the input,
    forget and output gates and the cell candidate, in that order.
    """

    embeddings: np.ndarray
    gates: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray
    transitions: np.ndarray

    @classmethod
    def random(
        cls, rng: np.random.Generator, hidden_size: int, embedding_size: int
    ) -> "Weights":
        """Return randomly initialized weights with a positive forget gate bias."""
        gates = rng.normal(
            0,
            (hidden_size + embedding_size) ** -0.5,
            (2, 4 * hidden_size, hidden_size + embedding_size + 1),
        )
        gates[:, : 3 * hidden_size] /= 2
        gates[:, hidden_size : 2 * hidden_size, -1] = 0.75
        params = (
            rng.normal(0, 0.5, (embedding_size, NON_ASCII_SYMBOL + 1)),
            gates,
            rng.normal(0, hidden_size**-0.5, (2, NUM_TAGS, hidden_size)),
            np.zeros(NUM_TAGS),
            np.zeros((NUM_TAGS, NUM_TAGS)),
        )
        return cls(*(param.astype(np.float32) for param in params))


def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as a flat array with one symbol per code point, plus the text offsets.

    All digits map to the same symbol, so that the tagger relies on a number's format. Otherwise it
    would associate ones and twos with IP addresses and miss card numbers that contain many of them.
    """
    data, offsets = to_utf8_buffers(texts)
    is_continuation = data & 0xC0 == 0x80
    skipped_bytes = np.searchsorted(np.flatnonzero(is_continuation), offsets)
    symbols = np.minimum(data[~is_continuation], NON_ASCII_SYMBOL)
    symbols[(symbols > ord("0")) & (symbols <= ord("9"))] = ord("0")
    return symbols, offsets - skipped_bytes


def lstm_steps(
    weights: Weights, direction: int, symbols: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (time step, gates, cell, output) for one direction. Each step overwrites the arrays."""
    (seq_len, batch_size), hidden_size = symbols.shape, weights.outputs.shape[2]
    dtype = weights.gates.dtype
    state = np.zeros((weights.gates.shape[2], batch_size), dtype)
    state[-1] = 1
    output = state[:hidden_size]
    embedded = state[hidden_size:-1]
    gates = np.empty((4 * hidden_size, batch_size), dtype)
    cell = np.zeros((hidden_size, batch_size), dtype)
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4)
    sigmoid_gates = gates[: 3 * hidden_size]
    for t in reversed(range(seq_len)) if direction else range(seq_len):
        weights.embeddings.take(symbols[t], axis=1, out=embedded, mode="clip")
        np.matmul(weights.gates[direction], state, out=gates)
        # (1 + tanh(x)) / 2 equals sigmoid(2x), so one tanh call covers the gates and the candidate.
        np.tanh(gates, out=gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        cell *= forget_gate
        cell += np.multiply(input_gate, candidate, out=output)
        np.tanh(cell, out=output)
        output *= output_gate
        yield t, gates, cell, output


def emission_scores(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return the score of each tag at each symbol."""
    scores = np.empty((len(symbols), NUM_TAGS, symbols.shape[1]), weights.gates.dtype)
    scores[:] = weights.biases[:, None]
    for direction in (0, 1):
        for t, _, _, output in lstm_steps(weights, direction, symbols):
            scores[t] += weights.outputs[direction] @ output
    return scores


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode each sequence's best tag path, with `OUTSIDE_TAG` as the start and end state."""
    # Scores are relative to the all-outside path, which then scores exactly 0 and needs no backtracking.
    rel_transitions = transitions - transitions[OUTSIDE_TAG, OUTSIDE_TAG]
    path_scores = scores - scores[:, OUTSIDE_TAG, None]
    path_scores[0] += rel_transitions[OUTSIDE_TAG, :, None]
    for t in range(1, len(path_scores)):
        path_scores[t] += (
            path_scores[t - 1, :, None] + rel_transitions[:, :, None]
        ).max(axis=0)

    tags = np.zeros((len(path_scores), path_scores.shape[2]), np.int8)
    tagged_idx = np.flatnonzero(
        (path_scores[-1] + rel_transitions[:, OUTSIDE_TAG, None]).max(axis=0) > 0
    )
    if len(tagged_idx):
        path_scores = path_scores[:, :, tagged_idx]
        next_tags = np.full(len(tagged_idx), OUTSIDE_TAG)
        for t in reversed(range(len(path_scores))):
            tags[t, tagged_idx] = next_tags = (
                path_scores[t] + rel_transitions[:, next_tags]
            ).argmax(axis=0)
    return tags
