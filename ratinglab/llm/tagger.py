"""Character-level bidirectional LSTM with CRF transitions, in NumPy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Characters: 0 pads, printable ASCII counts singly, then other letters, other white space, and the rest.
CHARACTERS = 99
HIDDEN = 20


def encode(text: str) -> np.ndarray:
    """The number of each character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    out = np.where((codes >= 32) & (codes < 127), codes - 31, 96)
    out[(codes < 32) | (codes == 0xA0)] = 97
    out[codes > 0x2000] = 98
    return out


class Tagger(NamedTuple):
    """Weights: per direction of the input (characters x 4 hidden) and the state, then output and transitions."""

    into: np.ndarray  # 2 x characters x 4 hidden
    state: np.ndarray  # 2 x hidden x 4 hidden
    out: np.ndarray  # (2 hidden + 1) x tags
    steps: np.ndarray  # tags x tags, from row to column

    def emissions(self, chars: np.ndarray) -> np.ndarray:
        """Score of each tag at each place of the windows (windows x length)."""
        return _outputs(self, chars, learning=False)[0]


def _new(tags: int, seed: int) -> Tagger:
    rng = np.random.default_rng(seed)
    into = rng.normal(0, 0.3, (2, CHARACTERS, 4 * HIDDEN))
    into[:, :, HIDDEN:2 * HIDDEN] += 1  # remember at first
    return Tagger(into, rng.normal(0, HIDDEN ** -0.5, (2, HIDDEN, 4 * HIDDEN)),
                  rng.normal(0, 0.1, (2 * HIDDEN + 1, tags)), np.zeros((tags, tags)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _run(into: np.ndarray, state: np.ndarray, chars: np.ndarray, learning: bool) -> tuple[np.ndarray, list]:
    """States of one direction (length x windows x hidden), and what the way back needs when learning."""
    h = c = np.zeros((len(chars), HIDDEN), into.dtype)
    states, kept = [], []
    for t in range(chars.shape[1]):
        z = into[chars[:, t]] + h @ state
        gates, g = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
        i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
        new = f * c + i * g
        squashed = np.tanh(new)
        if learning:
            kept.append((h, c, i, f, o, g, squashed))
        h, c = o * squashed, new
        states.append(h)
    return np.array(states), kept


def _outputs(model: Tagger, chars: np.ndarray, learning: bool = True) -> tuple[np.ndarray, np.ndarray, list]:
    ahead, kept = _run(model.into[0], model.state[0], chars, learning)
    back, kept_back = _run(model.into[1], model.state[1], chars[:, ::-1], learning)
    states = np.concatenate([ahead, back[::-1], np.ones((*ahead.shape[:2], 1), ahead.dtype)], axis=2)
    return (states @ model.out).transpose(1, 0, 2), states, [kept, kept_back]


def _back(state: np.ndarray, chars: np.ndarray, kept: list, dh_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of one direction's weights from those of its states."""
    d_into, d_state = np.zeros((CHARACTERS, 4 * HIDDEN)), np.zeros_like(state)
    dh = dc = np.zeros((len(chars), HIDDEN))
    for t in range(chars.shape[1] - 1, -1, -1):
        before, c, i, f, o, g, squashed = kept[t]
        dh = dh + dh_out[t]
        dc = dc + dh * o * (1 - squashed ** 2)
        dz = np.hstack([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)])
        np.add.at(d_into, chars[:, t], dz)
        d_state += before.T @ dz
        dh, dc = dz @ state.T, dc * f
    return d_into, d_state


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


def _crf_gradients(scores: np.ndarray, steps: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the negative log-likelihood of ``tags`` by tag scores and transitions."""
    n, length, k = scores.shape
    ahead, after = np.empty_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0]
    for t in range(1, length):
        ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + steps, 1)
    for t in range(length - 2, -1, -1):
        after[:, t] = _log_sum(steps + (scores[:, t + 1] + after[:, t + 1])[:, None, :], 2)
    total = _log_sum(ahead[:, -1], 1)
    d_scores = np.exp(ahead + after - total[:, None, None])
    pairs = np.exp(ahead[:, :-1, :, None] + steps + (scores + after)[:, 1:, None, :] - total[:, None, None, None])
    d_steps = pairs.sum(axis=(0, 1))
    np.subtract.at(d_scores, (np.arange(n)[:, None], np.arange(length), tags), 1)
    np.subtract.at(d_steps, (tags[:, :-1], tags[:, 1:]), 1)
    return d_scores, d_steps


def train(chars: np.ndarray, tags: np.ndarray, kinds: int, rounds: int = 12, batch: int = 96, seed: int = 5) -> Tagger:
    """Fit to windows (windows x length) of characters and tags by Adam."""
    model = _new(kinds, seed)
    rng = np.random.default_rng(seed)
    first = [np.zeros_like(w) for w in model]
    second = [np.zeros_like(w) for w in model]
    step = 0
    for done in range(rounds if len(chars) else 0):
        order = rng.permutation(len(chars))
        for start in range(0, len(order), batch):
            x, y = chars[order[start:start + batch]], tags[order[start:start + batch]]
            scores, states, (kept, kept_back) = _outputs(model, x)
            d_scores, d_steps = _crf_gradients(scores, model.steps, y)
            d_scores = d_scores.transpose(1, 0, 2) / len(x)
            d_states = d_scores @ model.out.T
            sides = [_back(model.state[0], x, kept, d_states[:, :, :HIDDEN]),
                     _back(model.state[1], x[:, ::-1], kept_back, d_states[::-1, :, HIDDEN:2 * HIDDEN])]
            grads = [np.array([s[0] for s in sides]), np.array([s[1] for s in sides]),
                     np.einsum("tns,tnk->sk", states, d_scores), d_steps / len(x)]
            size = np.sqrt(sum((g ** 2).sum() for g in grads))
            step += 1
            rate = 0.02 * (1 - done / rounds)
            for w, g, m, v in zip(model, grads, first, second):
                g = g / max(size / 5, 1)
                m += 0.1 * (g - m)
                v += 0.01 * (g ** 2 - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return Tagger(*(w.astype(np.float32) for w in model))


def _forward(best: np.ndarray, scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best score of each last tag, from ``best`` at the first place, and the tag before each."""
    came = np.zeros(scores.shape, np.int8)
    for t in range(1, scores.shape[1]):
        ways = best[:, :, None] + steps
        came[:, t] = ways.argmax(axis=1)
        best = ways.max(axis=1) + scores[:, t]
    return best, came


def _trace(came: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The tags of each row that lead to its last one."""
    n, length, _ = came.shape
    tags = np.empty((n, length), np.int8)
    tags[:, -1] = last
    for t in range(length - 1, 0, -1):
        tags[:, t - 1] = came[np.arange(n), t, tags[:, t]]
    return tags


def decode(scores: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The best tags for each row of ``scores`` (rows x length x tags)."""
    best, came = _forward(scores[:, 0], scores, steps)
    return _trace(came, best.argmax(axis=1))


def decode_long(scores: np.ndarray, steps: np.ndarray, block: int = 512) -> np.ndarray:
    """The best tags of one long row (length x tags), as ``decode`` finds them.

    Blocks are followed side by side, from every tag that may come before
    them; then the best way through all blocks is chosen.
    """
    length, k = scores.shape
    blocks = (length - 1) // block
    front = length - blocks * block
    best, came = _forward(scores[None, 0], scores[None, :front], steps)
    inner = np.repeat(scores[front:].reshape(blocks, block, k), k, axis=0)
    through, ways = _forward(np.tile(steps, (blocks, 1)) + inner[:, 0], inner, steps)
    best, before = best[0], np.empty((blocks, k), np.int64)
    for b, reach in enumerate(through.reshape(blocks, k, k)):
        both = best[:, None] + reach
        before[b], best = both.argmax(axis=0), both.max(axis=0)
    edges = [int(best.argmax())]
    for b in range(blocks - 1, -1, -1):
        edges.append(int(before[b, edges[-1]]))
    edges = np.array(edges[::-1])
    tags = _trace(ways[np.arange(blocks) * k + edges[:-1]], edges[1:])
    return np.concatenate([_trace(came, edges[:1])[0], tags.reshape(-1)])
