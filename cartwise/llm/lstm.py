"""A small bidirectional LSTM in numpy that labels every element of a sequence."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _reverse(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each sequence backwards, its padding still at the end."""
    at = lengths[:, None] - 1 - np.arange(x.shape[1])
    return np.take_along_axis(x, np.where(at < 0, np.arange(x.shape[1]), at)[..., None], axis=1)


class SequenceLabeller:
    """Scores (0 to 1) for padded batches (sequences x steps x features)."""

    def __init__(self, features: int, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)

        def weights(rows: int, columns: int) -> np.ndarray:
            return (rng.standard_normal((rows, columns)) / np.sqrt(rows)).astype(np.float32)

        self.hidden = hidden
        self.parameters = {"out": weights(2 * hidden, 1), "out_bias": np.zeros(1, np.float32)}
        for way in ("forward", "backward"):
            self.parameters |= {f"{way}_in": weights(features, 4 * hidden), f"{way}_state": weights(hidden, 4 * hidden),
                                f"{way}_bias": np.zeros(4 * hidden, np.float32)}

    def _run(self, way: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        p, h = self.parameters, self.hidden
        entered = x @ p[f"{way}_in"] + p[f"{way}_bias"]
        state, memory = np.zeros((len(x), h), np.float32), np.zeros((len(x), h), np.float32)
        states, trace = [], []
        for t in range(x.shape[1]):
            gates = entered[:, t] + state @ p[f"{way}_state"]
            take, keep, show = (_sigmoid(gates[:, k * h:(k + 1) * h]) for k in range(3))
            new = np.tanh(gates[:, 3 * h:])
            before, old = state, memory
            memory = keep * memory + take * new
            state = show * np.tanh(memory)
            states.append(state)
            trace.append((take, keep, show, new, before, old, memory))
        return np.stack(states, axis=1), trace

    def _back(self, way: str, x: np.ndarray, trace: list, gradient: np.ndarray) -> dict[str, np.ndarray]:
        p = self.parameters
        on_gates = np.zeros((*x.shape[:2], 4 * self.hidden), np.float32)
        on_weights = np.zeros_like(p[f"{way}_state"])
        later, on_memory = np.zeros_like(gradient[:, 0]), np.zeros_like(gradient[:, 0])
        for t in reversed(range(x.shape[1])):
            take, keep, show, new, before, old, memory = trace[t]
            on_state = gradient[:, t] + later
            bent = np.tanh(memory)
            on_memory = on_memory + on_state * show * (1 - bent ** 2)
            on_gates[:, t] = np.concatenate([
                on_memory * new * take * (1 - take), on_memory * old * keep * (1 - keep),
                on_state * bent * show * (1 - show), on_memory * take * (1 - new ** 2)], axis=1)
            on_weights += before.T @ on_gates[:, t]
            later, on_memory = on_gates[:, t] @ p[f"{way}_state"].T, on_memory * keep
        return {f"{way}_in": np.tensordot(x, on_gates, ([0, 1], [0, 1])), f"{way}_state": on_weights,
                f"{way}_bias": on_gates.sum(axis=(0, 1))}

    def scores(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        context = np.concatenate([self._run("forward", x)[0],
                                  _reverse(self._run("backward", _reverse(x, lengths))[0], lengths)], axis=2)
        return _sigmoid(context @ self.parameters["out"] + self.parameters["out_bias"])[..., 0]

    def gradients(self, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all real steps."""
        back = _reverse(x, lengths)
        ahead_states, ahead = self._run("forward", x)
        back_states, behind = self._run("backward", back)
        context = np.concatenate([ahead_states, _reverse(back_states, lengths)], axis=2)
        scores = _sigmoid(context @ self.parameters["out"] + self.parameters["out_bias"])[..., 0]
        real = np.arange(x.shape[1]) < lengths[:, None]
        error = ((scores - labels) * real / real.sum()).astype(np.float32)[..., None]
        on_context = error @ self.parameters["out"].T
        return ({"out": np.tensordot(context, error, ([0, 1], [0, 1])), "out_bias": error.sum(axis=(0, 1))}
                | self._back("forward", x, ahead, on_context[..., :self.hidden])
                | self._back("backward", back, behind, _reverse(on_context[..., self.hidden:], lengths)))

    def fit(self, sequences: list[np.ndarray], labels: list[np.ndarray], epochs: int = 10, rate: float = 0.02,
            batch: int = 32, seed: int = 0) -> SequenceLabeller:
        """Adam on shuffled batches of sequences of similar length."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        second = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        order, step = np.argsort([len(s) for s in sequences], kind="stable"), 0
        batches = [order[i:i + batch] for i in range(0, len(order), batch)]
        for _ in range(epochs):
            for k in rng.permutation(len(batches)):
                x, lengths = pad([sequences[i] for i in batches[k]])
                y, _ = pad([labels[i][:, None] for i in batches[k]])
                step += 1
                for name, g in self.gradients(x, lengths, y[..., 0]).items():
                    first[name] = 0.9 * first[name] + 0.1 * g
                    second[name] = 0.999 * second[name] + 0.001 * g * g
                    self.parameters[name] -= (rate * (first[name] / (1 - 0.9 ** step))
                                              / (np.sqrt(second[name] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
        return self


def pad(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(s) for s in sequences])
    out = np.zeros((len(sequences), lengths.max(), sequences[0].shape[1]), np.float32)
    for i, s in enumerate(sequences):
        out[i, :len(s)] = s
    return out, lengths
