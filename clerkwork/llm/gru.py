"""A NumPy gated recurrent unit (GRU) network (Cho et al., 2014) for next-symbol prediction.

The output layer is a class-factored softmax: it predicts the symbol's class, then the symbol within
that class (Goodman, 2001). Texts are batched into parallel lanes and processed one window of time
steps at a time. The hidden state carries over between windows and is reset only at the end of a
text; backpropagation is truncated at the start of each window.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heapreplace
from itertools import pairwise
from math import ceil, isqrt

import numpy as np

from clerkwork.llm.batches import counts_to_bounds, ranges

END = 0
WINDOW = 16
MAX_LANES = 512
MIN_UPDATES = 64
# Gradients are summed over symbols; this damps updates to parameters that few symbols affect.
DAMPING = 0.01


@dataclass(frozen=True)
class GruNetwork:
    hidden: int
    class_bounds: np.ndarray
    """Class ``c`` covers the symbols in ``[class_bounds[c], class_bounds[c + 1])``."""
    parameters: np.ndarray

    @classmethod
    def initial(cls, symbol_counts: np.ndarray, hidden: int) -> GruNetwork:
        """Initialize a network whose predictions approximate the symbols' unigram distribution."""
        cum_sqrt = np.cumsum(np.sqrt(symbol_counts))
        splits = cum_sqrt.searchsorted(
            np.linspace(0, cum_sqrt[-1], isqrt(len(symbol_counts)), endpoint=False)
        )
        bounds = np.unique(np.append(splits, len(symbol_counts)))
        n_outputs = len(symbol_counts) + len(bounds) - 1
        n_params = 3 * hidden * (len(symbol_counts) + hidden) + n_outputs * (hidden + 1)
        network = cls(
            hidden,
            bounds,
            np.random.default_rng(0).normal(0, 0.05, n_params).astype("f4"),
        )
        embedding, _, _, bias = network._parts(network.parameters)
        # Stagger the update gate biases so that hidden units retain state over different time scales.
        embedding[0] += np.linspace(0, 3, hidden)
        # Scale up the candidate embeddings so that symbols yield distinct states from the first update.
        embedding[2] *= 10
        bias[:] = np.log(
            np.append(symbol_counts, np.add.reduceat(symbol_counts, bounds[:-1]))
            / symbol_counts.sum()
        )
        return network

    @property
    def symbols(self) -> int:
        return int(self.class_bounds[-1])

    def _parts(self, flat: np.ndarray) -> list[np.ndarray]:
        """Return views of the embeddings, recurrent weights, output weights and output bias."""
        width = self.hidden
        n_outputs = self.symbols + len(self.class_bounds) - 1
        shapes = [
            (3, self.symbols, width),
            (3, width, width),
            (n_outputs, width),
            (n_outputs,),
        ]
        bounds = pairwise(counts_to_bounds([np.prod(shape) for shape in shapes]))
        return [
            flat[start:stop].reshape(shape)
            for (start, stop), shape in zip(bounds, shapes)
        ]

    def log_likelihoods(self, stream: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each END-terminated text in the stream."""
        n_lanes = int(np.clip(len(stream) // lengths.max(), 1, MAX_LANES))
        lane_heap = [(0, lane) for lane in range(n_lanes)]
        placements = np.empty((len(lengths), 2), np.int64)
        for text_idx in np.argsort(-lengths):
            placements[text_idx] = offset, lane = lane_heap[0]
            heapreplace(lane_heap, (offset + lengths[text_idx], lane))
        positions = ranges(placements[:, 0], lengths) * n_lanes + np.repeat(
            placements[:, 1], lengths
        )
        batch = np.full((max(lane_heap)[0] + 1, n_lanes), END, stream.dtype)
        batch[1:].ravel()[positions] = stream
        state = np.zeros((n_lanes, self.hidden), self.parameters.dtype)
        log_probs = []
        window_size = WINDOW * MAX_LANES // n_lanes
        for start in range(0, len(batch) - 1, window_size):
            window_log_probs, state = self.run(
                batch[start : start + window_size + 1], state
            )
            log_probs.append(window_log_probs)
        return np.add.reduceat(
            np.concatenate(log_probs)[positions],
            counts_to_bounds(lengths)[:-1],
            dtype=float,
        )

    def train(self, stream: np.ndarray, learning_rate: float) -> None:
        """Train in place for one epoch with Adam, decaying the learning rate linearly to zero."""
        n_lanes = int(np.clip(len(stream) // (WINDOW * MIN_UPDATES), 1, MAX_LANES))
        n_steps = ceil(len(stream) / n_lanes)
        batch = stream.take(
            np.arange(-1, n_steps)[:, None] + n_steps * np.arange(n_lanes), mode="wrap"
        )
        state = np.zeros((n_lanes, self.hidden), self.parameters.dtype)
        first_moment, second_moment = np.zeros(
            (2, len(self.parameters)), self.parameters.dtype
        )
        for iteration, start in enumerate(range(0, n_steps, WINDOW), 1):
            gradient = np.zeros_like(self.parameters)
            _, state = self.run(batch[start : start + WINDOW + 1], state, gradient)
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            rms = np.sqrt(second_moment / (1 - 0.99**iteration) + DAMPING)
            self.parameters[:] -= (
                learning_rate * (1 - start / n_steps) * first_moment / rms
            )

    def run(
        self, window: np.ndarray, state: np.ndarray, gradient: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log probabilities of ``window[1:]`` (steps x lanes) and the final hidden state.

        If ``gradient`` is given, fill it with the gradient of the total negative log-likelihood.
        """
        embedding, recurrent, _, _ = self._parts(self.parameters)
        inputs, activations = window[:-1], []
        input_proj = embedding.take(inputs, axis=1)
        states = np.empty_like(input_proj[0])
        for step, is_text_start in enumerate(inputs == END):
            prev_state = state.copy()
            prev_state[is_text_start] = 0
            hidden_proj = prev_state @ recurrent
            update_gate, reset_gate = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[:2, step] + hidden_proj[:2])
            )
            candidate = np.tanh(input_proj[2, step] + reset_gate * hidden_proj[2])
            state = np.add(
                candidate, update_gate * (prev_state - candidate), out=states[step]
            )
            activations.append(
                (prev_state, update_gate, reset_gate, candidate, hidden_proj[2])
            )
        log_probs, d_states = self._output(
            states.reshape(-1, self.hidden), window[1:].ravel(), gradient
        )
        if gradient is not None:
            self._backpropagate(
                inputs, activations, d_states.reshape(states.shape), gradient
            )
        return log_probs, state

    def _output(
        self, states: np.ndarray, targets: np.ndarray, gradient: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the target log probabilities and, if ``gradient`` is given, the state gradients."""
        weights, bias = self._parts(self.parameters)[2:]
        output_grads = None if gradient is None else self._parts(gradient)[2:]
        order = np.argsort(targets, kind="stable")
        states, targets = states.take(order, axis=0), targets[order].astype(np.int64)
        row_bounds = targets.searchsorted(self.class_bounds)
        log_probs = np.zeros(len(targets), states.dtype)
        d_states = np.zeros_like(states)

        def apply_softmax(outputs: slice, rows: slice, labels: np.ndarray) -> None:
            logits = weights[outputs] @ states[rows].T
            logits += bias[outputs, None]
            logits -= logits.max(0)
            label_indices = labels * len(labels) + np.arange(len(labels))
            log_probs[rows] += logits.take(label_indices)
            sum_exp = np.exp(logits, out=logits).sum(0)
            log_probs[rows] -= np.log(sum_exp)
            if output_grads is not None:
                logits /= sum_exp
                logits.ravel()[label_indices] -= 1
                output_grads[0][outputs], output_grads[1][outputs] = logits @ states[
                    rows
                ], logits.sum(1)
                d_states[rows] += logits.T @ weights[outputs]

        classes = np.repeat(np.arange(len(row_bounds) - 1), np.diff(row_bounds))
        apply_softmax(slice(self.symbols, None), slice(None), classes)
        for (low, high), (start, stop) in zip(
            pairwise(self.class_bounds), pairwise(row_bounds)
        ):
            if start < stop and high - low > 1:
                apply_softmax(
                    slice(low, high), slice(start, stop), targets[start:stop] - low
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], d_states.take(inverse_order, axis=0)

    def _backpropagate(
        self,
        inputs: np.ndarray,
        activations: list[tuple],
        d_states: np.ndarray,
        gradient: np.ndarray,
    ) -> None:
        recurrent_t = self._parts(self.parameters)[1].transpose(0, 2, 1).copy()
        d_embedding, d_recurrent, _, _ = self._parts(gradient)
        d_input_proj = np.empty((3, *d_states.shape), d_states.dtype)
        d_carry = 0
        for step, (prev_state, update, reset, candidate, hidden_proj) in reversed(
            list(enumerate(activations))
        ):
            d_state = d_states[step] + d_carry
            d_candidate = d_state * (1 - update)
            d_input_proj[2, step] = d_candidate * (1 - candidate * candidate)
            d_gated = d_input_proj[2, step] * reset
            d_update = d_candidate * update * (prev_state - candidate)
            d_reset = d_gated * hidden_proj * (1 - reset)
            d_hidden_proj = np.stack([d_update, d_reset, d_gated])
            d_input_proj[:2, step] = d_hidden_proj[:2]
            d_recurrent += prev_state.T @ d_hidden_proj
            d_carry = d_state * update + (d_hidden_proj @ recurrent_t).sum(0)
            d_carry[inputs[step] == END] = 0
        flat_indices = ranges(
            inputs.ravel() * np.int64(self.hidden), np.full(inputs.size, self.hidden)
        )
        for gate_grad, values in zip(d_embedding, d_input_proj):
            np.add.at(gate_grad.ravel(), flat_indices, values.ravel())
