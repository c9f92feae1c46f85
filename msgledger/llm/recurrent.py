"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

HIDDEN = 8                 # states of each direction


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """Reads windows of words forward and backward and pools the states by attention into one logit.

    A window is a column of ``index``, the rows of ``words`` it reads, as far as ``live`` is true.
    ``weights`` has for either direction those of the inputs, of the states and the constants
    (each for the update gate, the reset gate and the candidate state), then those of the
    attention, of the pooled state and the constant.
    """

    inputs: int
    hidden: int = HIDDEN
    seed: int = 0
    weights: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self):
        if not self.weights:
            rng = np.random.default_rng(self.seed)
            for rows in (self.inputs, self.hidden) * 2:
                self.weights.append(rng.normal(0, rows ** -0.5, (rows, 3 * self.hidden)))
                if rows == self.hidden and len(self.weights) % 3 == 2:
                    self.weights.append(np.zeros(3 * self.hidden))
            self.weights += [rng.normal(0, 0.3, 2 * self.hidden), rng.normal(0, 0.3, 2 * self.hidden), np.zeros(1)]
            self.weights = [w.astype(np.float32) for w in self.weights]

    def sweep(self, side: int, words: np.ndarray, index: np.ndarray, live: np.ndarray, tape: list | None) -> np.ndarray:
        """The states of one direction at every word."""
        given, own, constant = self.weights[3 * side:3 * side + 3]
        m, two = self.hidden, 2 * self.hidden
        fed = words @ given + constant
        state = np.zeros((index.shape[1], m), fed.dtype)
        states = np.empty((*index.shape, m), fed.dtype)
        for t in range(len(index))[::-1 if side else 1]:
            now, back = fed[index[t]], state @ own
            gates = sigmoid(now[:, :two] + back[:, :two])
            update, reset = gates[:, :m], gates[:, m:]
            candidate = np.tanh(now[:, two:] + reset * back[:, two:])
            if tape is not None:
                tape.append((t, state, update, reset, candidate, back[:, two:]))
            state = np.where(live[t, :, None], candidate + update * (state - candidate), state)
            states[t] = state
        return states

    def unroll(self, side: int, words: np.ndarray, index: np.ndarray, live: np.ndarray, tape: list,
               slope: np.ndarray) -> list[np.ndarray]:
        """Gradients of one direction's weights, from those of its states."""
        given, own, constant = self.weights[3 * side:3 * side + 3]
        d_given, d_own, d_constant = np.zeros_like(given), np.zeros_like(own), np.zeros_like(constant)
        carried = np.zeros_like(slope[0])
        for t, before, update, reset, candidate, back in reversed(tape):
            total = slope[t] + carried
            moved = np.where(live[t, :, None], total, 0)
            d_candidate = moved * (1 - update) * (1 - candidate * candidate)
            d_update = moved * (before - candidate) * update * (1 - update)
            d_reset = d_candidate * back * reset * (1 - reset)
            d_back = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            d_fed = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_given += words[index[t]].T @ d_fed
            d_own += before.T @ d_back
            d_constant += d_fed.sum(axis=0)
            carried = total - moved + moved * update + d_back @ own.T
        return [d_given, d_own, d_constant]

    def logits(self, words: np.ndarray, index: np.ndarray, live: np.ndarray) -> np.ndarray:
        """One logit for each window."""
        return self._pooled(np.concatenate([self.sweep(s, words, index, live, None) for s in (0, 1)], axis=2), live)[0]

    def _pooled(self, states: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        attention, out, constant = self.weights[6:]
        weight = np.where(live, states @ attention, -np.inf)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        return pooled @ out + constant[0], weight, pooled

    def gradients(self, words: np.ndarray, index: np.ndarray, live: np.ndarray, truth: np.ndarray,
                  share: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Logistic loss over windows, each weighted by its ``share``, and its gradient by every weight."""
        tapes: list[list] = [[], []]
        states = np.concatenate([self.sweep(s, words, index, live, tapes[s]) for s in (0, 1)], axis=2)
        logit, weight, pooled = self._pooled(states, live)
        attention, out, _ = self.weights[6:]
        loss = float((share * (np.logaddexp(0, logit) - truth * logit)).sum())
        slope = (share * (sigmoid(logit) - truth)).astype(states.dtype)
        d_pooled = slope[:, None] * out
        d_weight = np.einsum("tbh,bh->tb", states, d_pooled)
        d_weight = weight * (d_weight - (weight * d_weight).sum(axis=0))
        d_states = weight[:, :, None] * d_pooled + d_weight[:, :, None] * attention
        sides = np.split(d_states, 2, axis=2)
        found = [g for s in (0, 1) for g in self.unroll(s, words, index, live, tapes[s], sides[s])]
        return loss, [*found, np.einsum("tb,tbh->h", d_weight, states), pooled.T @ slope, slope.sum(keepdims=True)]


class Adam:
    """Gradient steps scaled by running moments of each weight's gradient."""

    def __init__(self, weights: list[np.ndarray], rate: float, decay: float):
        self.weights, self.rate, self.decay, self.steps = weights, rate, decay, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        for w, g, mean, square in zip(self.weights, gradients, self.mean, self.square):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w -= self.rate * (mean / (1 - 0.9 ** self.steps) / (np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-8) + self.decay * w)
