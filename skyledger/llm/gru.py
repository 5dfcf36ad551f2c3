"""A gated recurrent unit (GRU) network (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

Symbol IDs are assigned so that ``symbol // n_classes`` is the class and ``symbol % n_classes`` the index within it.
Predicting the class and then the member takes two softmaxes of size ``n_classes`` instead of one of size
``n_classes`` squared. Arrays are laid out as (features, tokens), so each step is a few NumPy calls over many texts.
"""

from collections.abc import Iterator

import numpy as np

Weights = dict[str, np.ndarray]

WINDOW_STEPS = 16
# Deliberately not a power of two: that row stride would cause CPU cache conflict misses.
WINDOW_TOKENS = 8000
MIN_BATCH_SIZE = 16
UPDATES_PER_STREAM = 128
ADAM_BETAS = 0.9, 0.99


def init_weights(symbol_counts: np.ndarray, hidden_size: int, seed: int = 0) -> Weights:
    """Initialize weights that predict each symbol in proportion to its entry in the square ``symbol_counts`` matrix."""
    normal = np.random.default_rng(seed).normal
    n_classes = len(symbol_counts)
    weights = {
        "embedding": normal(0, 0.1, (n_classes * n_classes, hidden_size)),
        "input": normal(0, hidden_size**-0.5, (3 * hidden_size, hidden_size)),
        "recurrent": normal(0, 0.5 * hidden_size**-0.5, (3 * hidden_size, hidden_size)),
        # Start with the update gate mostly closed, so the hidden state is retained from the first step.
        "gate_bias": np.repeat([0.0, -1.5, 0.0], hidden_size)[:, None],
        "classes": normal(0, 0.01, (n_classes, hidden_size)),
        "class_bias": np.log(symbol_counts.sum(axis=1) / symbol_counts.sum())[:, None],
        "members": normal(0, 0.01, (n_classes, n_classes, hidden_size)),
        "member_bias": np.log(symbol_counts / symbol_counts.sum(axis=1, keepdims=True))[
            :, :, None
        ],
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def log_likelihoods(
    weights: Weights, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the natural log-likelihood of each text.

    ``symbols`` holds the concatenated texts, each terminated by the same end symbol. Each text is processed in
    windows, starting from a zero hidden state that is carried across all of its windows.
    """
    starts = np.cumsum(lengths) - lengths
    inputs = np.roll(symbols, 1)
    totals = np.zeros(len(lengths))
    active = np.arange(len(lengths))
    offset = 0
    state = _zero_state(weights, len(lengths))
    while len(active):
        remaining = lengths[active] - offset
        steps = np.arange(min(WINDOW_TOKENS // len(active) + 1, remaining.max()))[
            :, None
        ]
        indices = starts[active] + offset + np.minimum(steps, remaining - 1)
        states = np.stack(
            [
                state
                for state, *_ in _forward_steps(
                    weights, weights["embedding"][inputs[indices]], state
                )
            ],
            1,
        )
        log_probs, _ = _predict(
            weights, states.reshape(len(state), -1), symbols[indices].ravel()
        )
        totals[active] += log_probs.reshape(indices.shape).sum(
            axis=0, where=steps < remaining, dtype=np.float64
        )
        has_more = remaining > len(steps)
        active, state, offset = (
            active[has_more],
            np.ascontiguousarray(states[:, -1, has_more]),
            offset + len(steps),
        )
    return totals


def compute_window_gradients(
    weights: Weights,
    inputs: np.ndarray,
    targets: np.ndarray,
    state_mask: np.ndarray,
    state: np.ndarray,
) -> tuple[float, Weights, np.ndarray]:
    """Return the loss, gradients and final hidden state for one window of shape (steps, batch size).

    Gradients do not flow into the initial ``state``, or past a step where ``state_mask`` resets the state.
    """
    hidden_size = len(state)
    embeddings = weights["embedding"][inputs]
    activations = list(_forward_steps(weights, embeddings, state, state_mask))
    gradients = {name: np.zeros_like(values) for name, values in weights.items()}
    states = np.stack([step[0] for step in activations], 1)
    log_probs, d_outputs = _predict(
        weights, states.reshape(hidden_size, -1), targets.ravel(), gradients
    )
    d_outputs = d_outputs.reshape(states.shape)

    d_embeddings, d_carry = np.empty_like(states), 0
    for step in reversed(range(len(activations))):
        _, prev_state, reset, update, candidate_proj, candidate = activations[step]
        d_state = d_outputs[:, step] + d_carry
        d_candidate = d_state * update
        d_preactivation = d_candidate * (1 - candidate * candidate)
        d_candidate_proj = d_preactivation * reset
        d_gates = [
            d_candidate_proj * candidate_proj * (1 - reset),
            d_candidate * (candidate - prev_state) * (1 - update),
        ]
        d_input = np.concatenate([*d_gates, d_preactivation])
        d_recurrent = np.concatenate([*d_gates, d_candidate_proj])
        gradients["input"] += d_input @ embeddings[step]
        gradients["gate_bias"] += d_input.sum(axis=1, keepdims=True)
        gradients["recurrent"] += d_recurrent @ prev_state.T
        d_embeddings[:, step] = weights["input"].T @ d_input
        d_carry = (
            d_state - d_candidate + weights["recurrent"].T @ d_recurrent
        ) * state_mask[step]
    for feature, values in enumerate(d_embeddings):
        gradients["embedding"][:, feature] = np.bincount(
            inputs.ravel(), values.ravel(), len(weights["embedding"])
        )
    return -float(log_probs.sum()), gradients, activations[-1][0]


class Trainer:
    """Trains a copy of the weights using truncated backpropagation through time and Adam."""

    def __init__(self, weights: Weights, learning_rate: float):
        self.weights = {name: values.copy() for name, values in weights.items()}
        self.moments = {
            name: (np.zeros_like(values), np.zeros_like(values))
            for name, values in weights.items()
        }
        self.learning_rate = learning_rate
        self.updates = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Run one batched training pass over concatenated texts, each terminated by the same end symbol."""
        batch_size = len(symbols) // (WINDOW_STEPS * UPDATES_PER_STREAM)
        batch_size = min(
            max(batch_size, MIN_BATCH_SIZE), WINDOW_TOKENS // WINDOW_STEPS, len(symbols)
        )
        # Pad the last sequence by wrapping around to the start of the stream.
        shape = batch_size, -(-len(symbols) // batch_size)
        inputs = np.resize(np.roll(symbols, 1), shape).T
        targets = np.resize(symbols, shape).T
        state = _zero_state(self.weights, batch_size)
        for start in range(0, len(inputs), WINDOW_STEPS):
            window = slice(start, start + WINDOW_STEPS)
            input_ids = np.ascontiguousarray(inputs[window])
            state_mask = (input_ids != symbols[-1]).astype(state.dtype)
            _, gradients, state = compute_window_gradients(
                self.weights, input_ids, targets[window], state_mask, state
            )
            self._update(gradients)

    def _update(self, gradients: Weights) -> None:
        self.updates += 1
        beta1, beta2 = ADAM_BETAS
        step_size = (
            self.learning_rate
            * (1 - beta2**self.updates) ** 0.5
            / (1 - beta1**self.updates)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            # The 1e-20 terms keep the moments of unused symbols from decaying into slow subnormal floats.
            first_moment += (1 - beta1) * (gradient - first_moment + 1e-20)
            second_moment += (1 - beta2) * (gradient * gradient - second_moment + 1e-20)
            self.weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 0.01)
            )


def _zero_state(weights: Weights, batch_size: int) -> np.ndarray:
    return np.zeros(
        (weights["embedding"].shape[1], batch_size), weights["embedding"].dtype
    )


def _forward_steps(
    weights: Weights,
    embeddings: np.ndarray,
    state: np.ndarray,
    state_mask: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each step's hidden state and the intermediate activations needed for backpropagation."""
    hidden_size = len(state)
    for step, input_proj in enumerate(
        weights["input"] @ embeddings.transpose(0, 2, 1) + weights["gate_bias"]
    ):
        prev_state = state if state_mask is None else state * state_mask[step]
        recurrent_proj = weights["recurrent"] @ prev_state
        gates = 0.5 + 0.5 * np.tanh(
            0.5 * (input_proj[:-hidden_size] + recurrent_proj[:-hidden_size])
        )
        reset = gates[:hidden_size]
        update = gates[hidden_size:]
        candidate_proj = recurrent_proj[-hidden_size:]
        candidate = np.tanh(input_proj[-hidden_size:] + reset * candidate_proj)
        state = prev_state + update * (candidate - prev_state)
        yield state, prev_state, reset, update, candidate_proj, candidate


def _predict(
    weights: Weights,
    states: np.ndarray,
    targets: np.ndarray,
    gradients: Weights | None = None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the log probability of each target.

    If ``gradients`` is given, fill in its output layer entries and also return the loss gradient for ``states``.
    """
    n_classes = len(weights["classes"])
    order = np.argsort((targets // n_classes).astype(np.uint16), kind="stable")
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    states, (classes, members) = states.take(order, axis=1), np.divmod(
        targets[order], n_classes
    )
    bounds = np.searchsorted(classes, np.arange(n_classes + 1)).tolist()
    spans = [
        (class_id, slice(start, end))
        for class_id, (start, end) in enumerate(zip(bounds, bounds[1:]))
        if start < end
    ]

    class_logits = weights["classes"] @ states + weights["class_bias"]
    member_logits = np.empty_like(class_logits)
    for class_id, span in spans:
        np.matmul(
            weights["members"][class_id], states[:, span], out=member_logits[:, span]
        )
    member_logits += np.repeat(
        weights["member_bias"][:, :, 0].T, np.diff(bounds), axis=1
    )
    compute_grad = gradients is not None
    log_probs = _log_softmax(class_logits, classes, compute_grad) + _log_softmax(
        member_logits, members, compute_grad
    )
    if not compute_grad:
        return log_probs[inverse_order], None

    gradients["classes"], gradients["class_bias"] = (
        class_logits @ states.T,
        class_logits.sum(axis=1, keepdims=True),
    )
    d_states = np.empty_like(states)
    for class_id, span in spans:
        np.matmul(
            member_logits[:, span],
            states[:, span].T,
            out=gradients["members"][class_id],
        )
        np.matmul(
            weights["members"][class_id].T,
            member_logits[:, span],
            out=d_states[:, span],
        )
    d_member_bias = np.add.reduceat(
        member_logits, [span.start for _, span in spans], axis=1
    )
    gradients["member_bias"][
        [class_id for class_id, _ in spans], :, 0
    ] = d_member_bias.T
    return log_probs[inverse_order], (
        d_states + weights["classes"].T @ class_logits
    ).take(inverse_order, axis=1)


def _log_softmax(
    logits: np.ndarray, targets: np.ndarray, compute_grad: bool
) -> np.ndarray:
    """Return the log softmax of each column at its target row.

    Overwrites ``logits`` in place. If ``compute_grad`` is set, ``logits`` holds the loss gradient afterwards.
    """
    columns = np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits[targets, columns]
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits *= 1 / sum_exp
        logits[targets, columns] -= 1
    return target_logits - np.log(sum_exp)
