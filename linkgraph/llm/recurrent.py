"""A small bidirectional gated recurrent network with attention, in numpy.

The network reads windows of words.  A word enters as its own vector, if it is
common enough to have one, beside the mean vector of its character trigrams, so
that rare and altered spellings carry meaning too.  Attention weighs the words
of a window and a logistic unit gives its score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORD_SIZE, CHAR_SIZE, STATE_SIZE = 12, 8, 12
CHAR_BUCKETS = 1 << 12
#: Words in a window, and from the start of one to the next, so that what one cuts stands whole in the next.
WINDOW, STRIDE = 40, 30
LEARNING_RATE, BATCH = 0.005, 128


def trigram_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the byte trigrams around every byte of each word, and their number per word."""
    data = np.frombuffer(f" {' '.join(words)} ".encode(), dtype=np.uint8).astype(np.uint32)
    at = np.flatnonzero(data != 32)
    grams = data[at - 1] << 16 | data[at] << 8 | data[at + 1]
    return (grams * np.uint32(0x9E3779B1)) >> 20, np.array([len(word.encode()) for word in words])


def windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts of ``sizes`` words that stand one after the other.

    Returns the place of each word of each window, whether the window reaches
    that far, and the first window of each text.  The last window ends with the text.
    """
    starts, counts = [], []
    for begin, size in zip((np.cumsum(sizes) - sizes).tolist(), sizes.tolist(), strict=True):
        last = max(size - WINDOW, 0)
        own = [*range(begin, begin + last, STRIDE), begin + last]
        starts += own
        counts.append(len(own))
    starts, counts = np.array(starts), np.array(counts)
    inside = np.arange(WINDOW) < np.repeat(np.minimum(sizes, WINDOW), counts)[:, None]
    return np.where(inside, starts[:, None] + np.arange(WINDOW), 0), inside, np.cumsum(counts) - counts


def _summed(rows: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows with each key, for keys from 0 to ``size``."""
    total = np.zeros((size, rows.shape[1]), dtype=np.float32)
    if len(keys):
        order = np.argsort(keys, kind="stable")
        found, first = np.unique(keys[order], return_index=True)
        total[found] = np.add.reduceat(rows[order], first)
    return total


def _forward(inputs: np.ndarray, inside: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each step (steps x rows x size); steps outside the window keep the state."""
    size = recurrent.shape[0]
    state, states, kept = np.zeros((inputs.shape[1], size), dtype=np.float32), [], []
    for step, live in zip(inputs, inside, strict=True):
        own = state @ recurrent
        gates = 0.5 + 0.5 * np.tanh(0.5 * (step[:, : 2 * size] + own[:, : 2 * size]))
        keep, reset = gates[:, :size], gates[:, size:]
        new = np.tanh(step[:, 2 * size :] + reset * own[:, 2 * size :])
        kept.append((state, keep, reset, new, own[:, 2 * size :]))
        state = np.where(live[:, None], new + keep * (state - new), state)
        states.append(state)
    return np.stack(states), kept


def _backward(slopes: np.ndarray, inside: np.ndarray, recurrent: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the inputs and of the recurrent weights, from those of the states."""
    ahead, inner, weights = np.zeros_like(slopes[0]), [], np.zeros_like(recurrent)
    for slope, live, (before, keep, reset, new, own) in reversed(list(zip(slopes, inside, kept, strict=True))):
        total = slope + ahead
        moved = np.where(live[:, None], total, 0)
        d_new = moved * (1 - keep) * (1 - new * new)
        d_keep = moved * (before - new) * keep * (1 - keep)
        d_reset = d_new * own * reset * (1 - reset)
        d_own = np.hstack([d_keep, d_reset, d_new * reset])
        weights += before.T @ d_own
        ahead = total - moved + moved * keep + d_own @ recurrent.T
        inner.append(np.hstack([d_keep, d_reset, d_new]))
    return np.stack(inner[::-1]), weights


@dataclass
class Network:
    """Weights by name, and the words that have a vector of their own (0 is any other word)."""

    weights: dict[str, np.ndarray]
    vocabulary: dict[str, int]

    @classmethod
    def untrained(cls, vocabulary: list[str], seed: int = 1) -> Network:
        draw = np.random.default_rng(seed)
        size, state = WORD_SIZE + CHAR_SIZE, STATE_SIZE
        shapes = {
            "words": (len(vocabulary) + 1, WORD_SIZE), "chars": (CHAR_BUCKETS, CHAR_SIZE),
            "in_ahead": (size, 3 * state), "in_back": (size, 3 * state),
            "ahead": (state, 3 * state), "back": (state, 3 * state),
            "look": (2 * state, state), "weigh": (state, 1), "judge": (2 * state, 1),
        }
        made = {name: draw.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}
        made |= {"bias_ahead": np.zeros((1, 3 * state), np.float32), "bias_back": np.zeros((1, 3 * state), np.float32)}
        made["bias"] = np.zeros((1, 1), np.float32)
        return cls(made, {word: i for i, word in enumerate(vocabulary, 1)})

    def word_vectors(self, words: list[str]) -> tuple[np.ndarray, tuple]:
        own = np.array([self.vocabulary.get(word, 0) for word in words])
        buckets, sizes = trigram_buckets(words)
        chars = np.add.reduceat(self.weights["chars"][buckets], np.cumsum(sizes) - sizes) / sizes[:, None]
        return np.hstack([self.weights["words"][own], chars]).astype(np.float32), (own, buckets, sizes)

    def word_inputs(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each word adds to the gates of both directions."""
        w = self.weights
        return vectors @ w["in_ahead"] + w["bias_ahead"], vectors @ w["in_back"] + w["bias_back"]

    def read(self, ahead: np.ndarray, back: np.ndarray, words: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Score of each window of word numbers, between 0 and 1."""
        w, words, inside = self.weights, words.T, inside.T
        there, kept_there = _forward(ahead[words], inside, w["ahead"])
        again, kept_again = _forward(back[words[::-1]], inside[::-1], w["back"])
        states = np.concatenate([there, again[::-1]], axis=2)
        seen = np.tanh(states @ w["look"])
        weight = np.where(inside, (seen @ w["weigh"])[:, :, 0], -np.inf)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbs->bs", weight, states)
        score = 0.5 + 0.5 * np.tanh(0.5 * (pooled @ w["judge"] + w["bias"])[:, 0])
        return score, (words, inside, states, seen, weight, pooled, kept_there, kept_again)

    def slopes(self, words: list[str], chosen: np.ndarray, inside: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean logistic loss of some windows for all weights."""
        w = self.weights
        used, numbers = np.unique(chosen, return_inverse=True)
        vectors, (own, buckets, sizes) = self.word_vectors([words[i] for i in used.tolist()])
        score, (at, live, states, seen, weight, pooled, there, again) = self.read(
            *self.word_inputs(vectors), numbers.reshape(chosen.shape), inside
        )
        d_out = ((score - labels) / len(labels)).astype(np.float32)[:, None]
        d_pooled = d_out @ w["judge"].T
        d_weight = np.einsum("bs,tbs->tb", d_pooled, states)
        d_weight = weight * (d_weight - (weight * d_weight).sum(axis=0))
        d_seen = d_weight[:, :, None] * w["weigh"][:, 0] * (1 - seen * seen)
        d_states = weight[:, :, None] * d_pooled + d_seen @ w["look"].T
        found = {
            "judge": pooled.T @ d_out, "bias": d_out.sum(axis=0, keepdims=True),
            "weigh": np.einsum("tbs,tb->s", seen, d_weight)[:, None],
            "look": np.einsum("tbi,tbj->ij", states, d_seen),
        }
        half, d_vectors = w["ahead"].shape[0], 0
        for name, kept, part, order in (("ahead", there, d_states[:, :, :half], 1), ("back", again, d_states[:, :, half:], -1)):
            d_inputs, found[name] = _backward(part[::order], live[::order], w[name], kept)
            flat, keys = d_inputs.reshape(-1, 3 * half), at[::order].reshape(-1)
            by_word = _summed(flat, keys, len(used))
            found[f"in_{name}"], found[f"bias_{name}"] = vectors.T @ by_word, by_word.sum(axis=0, keepdims=True)
            d_vectors = d_vectors + by_word @ w[f"in_{name}"].T
        found["words"] = _summed(d_vectors[:, :WORD_SIZE], own, len(w["words"]))
        d_chars = np.repeat(d_vectors[:, WORD_SIZE:] / sizes[:, None], sizes, axis=0)
        found["chars"] = _summed(d_chars, buckets, CHAR_BUCKETS)
        return found


class Adam:
    """Adaptive steps along the slopes of a loss."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights, self.count = weights, 0
        self.mean = {name: np.zeros_like(value) for name, value in weights.items()}
        self.square = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, slopes: dict[str, np.ndarray]) -> None:
        self.count += 1
        rate = LEARNING_RATE * np.sqrt(1 - 0.999**self.count) / (1 - 0.9**self.count)
        for name, slope in slopes.items():
            self.mean[name] += 0.1 * (slope - self.mean[name])
            self.square[name] += 0.001 * (slope * slope - self.square[name])
            self.weights[name] -= (rate * self.mean[name] / (np.sqrt(self.square[name]) + 1e-7)).astype(np.float32)
