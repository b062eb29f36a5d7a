"""A character-level bidirectional LSTM for sequence tagging, with backpropagation, in NumPy.

Arrays have shape (step, feature, direction, sequence), so both directions are computed in the same
operations. Gates use 1 + tanh, a sigmoid scaled by two, so a single tanh call activates both the
gates and the cell candidate.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class ForwardCache:
    """Activations saved during the forward pass for backpropagation."""

    feed: np.ndarray | None = None
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)


@dataclass(frozen=True)
class BiLstm:
    """A single-layer bidirectional LSTM with a linear output layer.

    ``gates`` maps each direction's previous hidden state, the character embedding and a constant 1
    to the input, forget and output gates and the cell candidate. ``readout`` projects hidden states
    to tag scores.
    """

    embedding: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls,
        n_symbols: int,
        embed_dim: int,
        hidden_dim: int,
        n_tags: int,
        rng: np.random.Generator,
    ) -> BiLstm:
        def init_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        gates = init_normal(0.15, 2, 4 * hidden_dim, hidden_dim + embed_dim + 1)
        gates[:, hidden_dim : 2 * hidden_dim, -1] = np.linspace(0, 1.5, hidden_dim)
        return cls(
            init_normal(0.5, embed_dim, n_symbols),
            gates,
            init_normal(0.2, 2, n_tags, hidden_dim),
            init_normal(0, n_tags, 1),
        )

    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.gates, self.readout, self.bias]

    def scores(
        self, symbols: np.ndarray, cache: ForwardCache | None = None, margin: int = 0
    ) -> np.ndarray:
        """Compute scores of shape (step, tag, sequence) from symbols of shape (step, sequence).

        The ``margin`` symbols at each end provide context and are not scored, so each direction
        skips its trailing margin. ``cache`` is only supported without a margin. With no ``cache``,
        only the current step's state is stored, which is small enough to stay in the CPU cache.
        """
        (n_steps, batch_size), hidden_dim = symbols.shape, self.readout.shape[2]
        bidirectional_symbols = np.stack([symbols, symbols[::-1]], axis=1)[
            : n_steps - margin
        ]
        inputs = np.zeros((self.gates.shape[2], 2, batch_size), self.gates.dtype)
        inputs[-1] = 1
        hidden = inputs[:hidden_dim]
        embedded = inputs[hidden_dim:-1]
        if cache:
            cache.feed = np.empty((n_steps + 1, *inputs.shape), inputs.dtype)

        activations = np.empty((4 * hidden_dim, 2, batch_size), inputs.dtype)
        gate_values = activations[: 3 * hidden_dim]
        by_direction = activations.swapaxes(0, 1)
        input_gate, forget_gate, output_gate, candidate = activations.reshape(
            4, hidden_dim, 2, batch_size
        )
        cell = np.zeros_like(forget_gate)
        cell_tanh = hidden
        scores = np.zeros(
            (n_steps - 2 * margin, len(self.bias), batch_size), inputs.dtype
        )
        for step, step_symbols in enumerate(bidirectional_symbols, -margin):
            self.embedding.take(step_symbols, axis=1, out=embedded, mode="clip")
            np.matmul(self.gates, inputs.swapaxes(0, 1), out=by_direction)
            np.tanh(activations, out=activations)
            gate_values += 1
            if cache:
                cache.feed[step] = inputs
                cache.steps.append(
                    (activations.copy(), cell.copy(), cell_tanh := np.empty_like(cell))
                )
            cell *= forget_gate
            candidate *= input_gate
            cell += candidate
            cell *= 0.5
            np.multiply(np.tanh(cell, out=cell_tanh), output_gate, out=hidden)
            if step >= 0:
                forward, backward = self.readout @ hidden.swapaxes(0, 1)
                scores[step] += forward
                scores[-1 - step] += backward
        if cache:
            cache.feed[-1] = inputs
        scores += self.bias
        return scores

    def gradients(
        self, symbols: np.ndarray, cache: ForwardCache, d_scores: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate ``d_scores`` and return the gradient for each array in ``weights``."""
        (n_steps, batch_size), hidden_dim = symbols.shape, self.readout.shape[2]
        d_direction_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_outputs = (
            (self.readout.swapaxes(1, 2) @ d_direction_scores).swapaxes(1, 2).copy()
        )
        d_preactivations = np.empty(
            (n_steps, 4 * hidden_dim, 2, batch_size), d_scores.dtype
        )
        d_inputs = np.zeros_like(cache.feed)
        d_cell = 0
        gates_transposed = self.gates.swapaxes(1, 2)
        for step in reversed(range(n_steps)):
            activations, prev_cell, cell_tanh = cache.steps[step]
            input_gate, forget_gate, output_gate, candidate = activations.reshape(
                4, hidden_dim, 2, batch_size
            )
            d_hidden = d_outputs[step] + d_inputs[step + 1, :hidden_dim]
            d_cell = 0.5 * (d_cell + d_hidden * output_gate * (1 - cell_tanh**2))
            d_activations = [
                d_cell * candidate,
                d_cell * prev_cell,
                d_hidden * cell_tanh,
                d_cell * input_gate,
            ]
            tanh_values = np.concatenate([activations[: 3 * hidden_dim] - 1, candidate])
            np.multiply(
                np.concatenate(d_activations),
                1 - tanh_values**2,
                out=d_preactivations[step],
            )
            np.matmul(
                gates_transposed,
                d_preactivations[step].swapaxes(0, 1),
                out=d_inputs[step].swapaxes(0, 1),
            )
            d_cell *= forget_gate

        d_embedded = (
            d_inputs[:-1, hidden_dim:-1, 0] + d_inputs[-2::-1, hidden_dim:-1, 1]
        )
        d_embedding = [
            np.bincount(symbols.ravel(), d_row.ravel(), self.embedding.shape[1])
            for d_row in d_embedded.swapaxes(0, 1)
        ]
        inputs = cache.feed.transpose(0, 2, 3, 1)
        return [
            np.array(d_embedding),
            (d_preactivations.swapaxes(1, 2) @ inputs[:-1]).sum(axis=0),
            (d_direction_scores @ inputs[1:, ..., :hidden_dim]).sum(axis=0),
            d_scores.sum(axis=(0, 2))[:, None],
        ]
