"""A NumPy implementation of a bidirectional GRU (Cho et al., 2014) for per-byte classification.

A batch is an array of byte values with shape (positions, sequences), right-padded with ``PAD``. Both
directions are computed together, stacked on the first axis of the weights and states. Sequences are
on the last axis so that each gate is a contiguous block.
"""

from collections.abc import Iterator

import numpy as np

PAD = 256

Weights = dict[str, np.ndarray]


def init_weights(
    num_labels: int, hidden_size: int, embedding_dim: int, rng: np.random.Generator
) -> Weights:
    """Initialise small random weights. Gate rows are reset, update, candidate; the last input column is the bias."""

    def scaled_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "embedding": rng.normal(0, 1, (PAD + 1, embedding_dim)).astype(np.float32),
        "input": scaled_normal(2, 3 * hidden_size, embedding_dim + 1),
        "recurrent": scaled_normal(2, 3 * hidden_size, hidden_size),
        "output": scaled_normal(2, num_labels, hidden_size),
        "bias": np.zeros((num_labels, 1), np.float32),
    }


def predict_probabilities(weights: Weights, batch: np.ndarray) -> np.ndarray:
    """Return label probabilities with shape (positions, labels, sequences), set to 0 at padded positions."""
    logits = np.zeros(
        (len(batch), len(weights["bias"]), batch.shape[1]), weights["bias"].dtype
    )
    for position, (state, *_) in enumerate(_unroll(weights, batch)):
        forward, backward = weights["output"] @ state
        logits[position] += forward
        logits[-1 - position] += backward
    return _softmax(logits, weights["bias"], batch)


def compute_loss_and_gradients(
    weights: Weights, batch: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Compute the mean per-byte cross-entropy against each sequence's label and backpropagate it through time."""
    steps = list(_unroll(weights, batch))
    states = np.stack([state for state, *_ in steps])
    direction_logits = weights["output"] @ states
    probabilities = _softmax(
        direction_logits[:, 0] + direction_logits[::-1, 1], weights["bias"], batch
    )
    valid_mask = batch != PAD
    sequence_indices = np.arange(batch.shape[1])
    loss = -np.log(
        probabilities[:, labels, sequence_indices][valid_mask] + 1e-30
    ).mean()

    d_logits = probabilities
    d_logits[:, labels, sequence_indices] -= valid_mask
    d_logits /= np.count_nonzero(valid_mask)
    d_direction_logits = np.stack([d_logits, d_logits[::-1]], 1)
    d_states = weights["output"].mT @ d_direction_logits
    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])

    d_input_proj = []
    d_recurrent_proj = []
    d_prev_state = 0
    for position in reversed(range(len(batch))):
        _, _, reset, update, candidate, recurrent_candidate = steps[position]
        d_state = d_states[position] + d_prev_state
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_states[position]) * update * (1 - update)
        d_reset = d_candidate * recurrent_candidate * reset * (1 - reset)
        d_input_proj.append(np.concatenate([d_reset, d_update, d_candidate], 1))
        d_recurrent_proj.append(
            np.concatenate([d_reset, d_update, d_candidate * reset], 1)
        )
        d_prev_state = (
            d_state * (1 - update) + weights["recurrent"].mT @ d_recurrent_proj[-1]
        )
    d_input_proj = np.stack(d_input_proj[::-1])
    d_recurrent_proj = np.stack(d_recurrent_proj[::-1])

    d_embedding = np.zeros_like(weights["embedding"])
    np.add.at(
        d_embedding,
        np.stack([batch, batch[::-1]], 1),
        (d_input_proj.mT @ weights["input"])[..., :-1],
    )
    return float(loss), {
        "embedding": d_embedding,
        "input": (d_input_proj @ np.stack([inputs for _, inputs, *_ in steps])).sum(0),
        "recurrent": (d_recurrent_proj @ prev_states.mT).sum(0),
        "output": (d_direction_logits @ states.mT).sum(0),
        "bias": d_logits.sum((0, 2))[:, None],
    }


def _unroll(weights: Weights, batch: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield both directions' hidden states at each time step, with the activations needed for backpropagation."""
    hidden_size = weights["recurrent"].shape[-1]
    dtype = weights["recurrent"].dtype
    embedding = np.column_stack([weights["embedding"], np.ones(PAD + 1, dtype)])
    state = np.zeros((2, hidden_size, batch.shape[1]), dtype)
    for input_ids in np.stack([batch, batch[::-1]], 1):
        inputs = embedding.take(input_ids, 0)
        input_proj = weights["input"] @ inputs.mT
        recurrent_proj = weights["recurrent"] @ state
        # Compute the sigmoid via tanh to avoid overflow and division.
        gates = input_proj[:, : 2 * hidden_size]
        gates += recurrent_proj[:, : 2 * hidden_size]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        recurrent_candidate = recurrent_proj[:, 2 * hidden_size :]
        if input_ids.max() == PAD:
            update *= (input_ids != PAD).astype(dtype)[:, None]
        candidate = reset * recurrent_candidate
        candidate += input_proj[:, 2 * hidden_size :]
        np.tanh(candidate, out=candidate)
        delta = candidate - state
        delta *= update
        state = np.add(delta, state, out=delta)
        yield state, inputs, reset, update, candidate, recurrent_candidate


def _softmax(logits: np.ndarray, bias: np.ndarray, batch: np.ndarray) -> np.ndarray:
    logits += bias
    logits -= logits.max(1, keepdims=True)
    np.exp(logits, out=logits)
    logits *= (batch != PAD)[:, None] / logits.sum(1, keepdims=True)
    return logits
