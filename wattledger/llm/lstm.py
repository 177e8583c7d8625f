"""A small bidirectional LSTM in NumPy for binary sequence labelling.

A batch is a ragged array: the concatenated rows of all its sequences, plus their offsets.
Each time step processes only the active sequences, so no padding or truncation is needed.
"""

from collections.abc import Iterable, Iterator

import numpy as np

# Features, offsets and labels.
Batch = tuple[np.ndarray, np.ndarray, np.ndarray]

_DIRECTIONS = ("forward", "backward")


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _time_steps(offsets: np.ndarray, direction: str) -> Iterator[np.ndarray]:
    """Yield the row indices for each time step, longest sequence first."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    starts, stride = (
        (offsets[order], 1) if direction == "forward" else (offsets[order + 1] - 1, -1)
    )
    return (starts[:size] + stride * step for step, size in enumerate(batch_sizes))


class BiLstm:
    """A dense layer, a bidirectional LSTM and a logistic output layer over both hidden states."""

    def __init__(
        self, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> None:
        def init_weights(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_in, fan_out))

        self._width = hidden_size
        weights = {
            "dense": init_weights(input_size, hidden_size),
            "dense_bias": np.full(hidden_size, 0.1),
            "bias": np.zeros(1),
        }
        for direction in _DIRECTIONS:
            # Gate order: input, forget, output, candidate. Forget bias starts at 1 to retain state.
            weights[f"{direction}_input"] = init_weights(hidden_size, 4 * hidden_size)
            weights[f"{direction}_state"] = init_weights(hidden_size, 4 * hidden_size)
            weights[f"{direction}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden_size)
            weights[f"{direction}_output"] = init_weights(hidden_size, 1)[:, 0]
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def embed(self, features: np.ndarray) -> np.ndarray:
        """Apply the dense ReLU layer to each row independently."""
        return np.maximum(
            features @ self.weights["dense"] + self.weights["dense_bias"], 0
        )

    def _states(
        self, embedded: np.ndarray, offsets: np.ndarray, direction: str, tape=None
    ) -> np.ndarray:
        w_input, w_recurrent, bias = (
            self.weights[f"{direction}_{part}"] for part in ("input", "state", "bias")
        )
        hidden_size = self._width
        states = np.empty_like(embedded)
        state = cell = np.zeros((len(offsets) - 1, hidden_size), embedded.dtype)
        for rows in _time_steps(offsets, direction):
            prev_state = state[: len(rows)]
            prev_cell = cell[: len(rows)]
            preact = embedded[rows] @ w_input + prev_state @ w_recurrent + bias
            i_gate, f_gate, o_gate = (
                _sigmoid(preact[:, :-hidden_size])
                .reshape(-1, 3, hidden_size)
                .transpose(1, 0, 2)
            )
            candidate = np.tanh(preact[:, -hidden_size:])
            cell = f_gate * prev_cell + i_gate * candidate
            tanh_cell = np.tanh(cell)
            states[rows] = state = o_gate * tanh_cell
            if tape is not None:
                tape.append(
                    (
                        rows,
                        prev_state,
                        prev_cell,
                        i_gate,
                        f_gate,
                        o_gate,
                        candidate,
                        tanh_cell,
                    )
                )
        return states

    def _output(self, states: dict[str, np.ndarray]) -> np.ndarray:
        projections = (
            states[direction] @ self.weights[f"{direction}_output"]
            for direction in _DIRECTIONS
        )
        return sum(projections) + self.weights["bias"]

    def logits(self, embedded: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the positive-class logit for each embedded row, given its full sequence."""
        return self._output(
            {
                direction: self._states(embedded, offsets, direction)
                for direction in _DIRECTIONS
            }
        )

    def _through_time(
        self, direction: str, tape: list, d_states: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Backpropagate through time to get gate pre-activation and recurrent weight gradients."""
        w_recurrent = self.weights[f"{direction}_state"]
        d_preact = np.zeros((len(d_states), 4 * self._width), d_states.dtype)
        d_w_recurrent = np.zeros_like(w_recurrent)
        d_state_next, d_cell_next = np.zeros(
            (2, len(d_states), self._width), d_states.dtype
        )
        for (
            rows,
            prev_state,
            prev_cell,
            i_gate,
            f_gate,
            o_gate,
            candidate,
            tanh_cell,
        ) in reversed(tape):
            active = slice(len(rows))
            d_state = d_states[rows] + d_state_next[active]
            d_cell = d_state * o_gate * (1 - tanh_cell**2) + d_cell_next[active]
            d_gates = [
                d_cell * candidate * i_gate * (1 - i_gate),
                d_cell * prev_cell * f_gate * (1 - f_gate),
                d_state * tanh_cell * o_gate * (1 - o_gate),
                d_cell * i_gate * (1 - candidate**2),
            ]
            d_preact[rows] = d_step = np.hstack(d_gates)
            d_w_recurrent += prev_state.T @ d_step
            d_state_next[active], d_cell_next[active] = (
                d_step @ w_recurrent.T,
                d_cell * f_gate,
            )
        return d_preact, d_w_recurrent

    def gradients(self, batch: Batch) -> dict[str, np.ndarray]:
        """Compute gradients of the mean log loss over the batch rows labelled 0 or 1."""
        features, offsets, labels = batch
        embedded = self.embed(features)
        tapes = {direction: [] for direction in _DIRECTIONS}
        states = {
            direction: self._states(embedded, offsets, direction, tapes[direction])
            for direction in _DIRECTIONS
        }
        errors = (_sigmoid(self._output(states)) - labels) * (labels >= 0)
        d_logits = (errors / max((labels >= 0).sum(), 1)).astype(embedded.dtype)

        grads = {"bias": d_logits.sum(keepdims=True)}
        d_embedded = 0
        for direction in _DIRECTIONS:
            d_states = np.outer(d_logits, self.weights[f"{direction}_output"])
            d_preact, grads[f"{direction}_state"] = self._through_time(
                direction, tapes[direction], d_states
            )
            grads[f"{direction}_output"] = d_logits @ states[direction]
            grads[f"{direction}_input"], grads[f"{direction}_bias"] = (
                embedded.T @ d_preact,
                d_preact.sum(axis=0),
            )
            d_embedded += d_preact @ self.weights[f"{direction}_input"].T
        d_dense = d_embedded * (embedded > 0)
        return grads | {
            "dense": features.T @ d_dense,
            "dense_bias": d_dense.sum(axis=0),
        }

    def fit(self, batches: Iterable[Batch], num_steps: int, lr: float = 0.02) -> None:
        """Train with Adam on `num_steps` batches, decaying the learning rate linearly toward zero."""
        first_moments = dict.fromkeys(self.weights, 0)
        second_moments = dict.fromkeys(self.weights, 0)
        for step, batch in enumerate(batches, start=1):
            step_size = (
                lr
                * (1 - step / (num_steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(batch).items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-6)
                )
