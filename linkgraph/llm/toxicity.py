"""Scoring texts for toxicity with a recurrent network over overlapping windows.

A text is as toxic as its worst window.  Labels say that a text is toxic but
not where, so training first looks at windows drawn at random and then at the
worst window of each text, as the network of the moment sees it.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.recurrent import BATCH, Adam, Network, windows
from linkgraph.llm.texts import map_texts

#: Labelled texts of each kind that the network learns from at most, and their length at most.
SAMPLE_TEXTS = 2000
SAMPLE_CHARS = 20_000
#: A word has its own vector if this many sampled texts hold it.
COMMON_WORD = 8
#: Steps of the training, at least; the first third sees windows drawn at random.
STEPS = 300
#: Words whose inputs a task remembers at most, and windows that it reads together.
MAX_REMEMBERED = 100_000
WINDOWS_TOGETHER = 1024

_words = re.compile(r"[^\W\d_]+").findall


def split_words(text: str) -> list[str]:
    """The lower-case words of a text; one that has none counts as a single unknown word."""
    return _words(text.lower()) or ["?"]


def _worst(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.maximum.reduceat(scores, first)


def train(texts: list[str], labels: list[int]) -> Network:
    """Fit a network to texts labelled 1 (toxic) or 0."""
    split = [split_words(text) for text in texts]
    seen = Counter(chain.from_iterable(map(set, split)))
    network = Network.untrained(sorted(word for word, n in seen.items() if n >= COMMON_WORD))
    if not texts:
        return network
    number = {word: i for i, word in enumerate(seen)}
    flat = np.fromiter((number[word] for own in split for word in own), dtype=np.int64)
    places, inside, first = windows(np.array([len(own) for own in split]))
    chosen, words, labels = flat[places], list(seen), np.array(labels, dtype=np.float32)
    last, draw, steps = np.append(first[1:], len(chosen)), np.random.default_rng(2), Adam(network.weights)
    rounds = -(-STEPS // -(-len(texts) // BATCH))
    for turn in range(rounds):
        picked = draw.integers(first, last)
        if turn >= rounds / 3:
            scores = _read_all(network, *network.word_inputs(network.word_vectors(words)[0]), chosen, inside)
            order = np.lexsort((scores, np.repeat(np.arange(len(first)), last - first)))
            picked = order[last - 1]
        mixed = draw.permutation(len(picked))
        for start in range(0, len(mixed), BATCH):
            some = mixed[start : start + BATCH]
            steps.step(network.slopes(words, chosen[picked[some]], inside[picked[some]], labels[some]))
    return network


def _read_all(network: Network, ahead: np.ndarray, back: np.ndarray, chosen: np.ndarray, inside: np.ndarray) -> np.ndarray:
    parts = range(0, len(chosen), WINDOWS_TOGETHER)
    return np.concatenate([network.read(ahead, back, chosen[i : i + WINDOWS_TOGETHER], inside[i : i + WINDOWS_TOGETHER])[0] for i in parts])


class Scorer:
    """Scores texts and remembers what the words met so far add to the network."""

    def __init__(self, network: Network):
        self.network = network
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.inputs = self.network.word_inputs(np.empty((0, len(self.network.weights["in_ahead"])), np.float32))

    def __call__(self, texts: list[str]) -> np.ndarray:
        if len(self.number) > MAX_REMEMBERED:
            self._forget()
        split = [split_words(text) for text in texts]
        new = list(dict.fromkeys(word for own in split for word in own if word not in self.number))
        if new:
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new)), strict=True))
            added = self.network.word_inputs(self.network.word_vectors(new)[0])
            self.inputs = tuple(np.concatenate(pair) for pair in zip(self.inputs, added, strict=True))
        flat = np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), dtype=np.int64)
        places, inside, first = windows(np.array([len(own) for own in split]))
        return _worst(_read_all(self.network, *self.inputs, flat[places], inside), first)


def learn(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Network:
    """Learn from the documents that ``labels`` (``doc_id, toxic``) marks 0 or 1.

    At most ``sample_texts`` of each kind are used, drawn by a hash of their
    id; null texts and those over :data:`SAMPLE_CHARS` are left out of the
    training, not of the scoring.
    """
    drawn = [labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_texts) for kind in (0, 1)]
    chosen = drawn[0].unionByName(drawn[1]).select("doc_id", F.col("toxic").cast("int").alias("__toxic"))
    texts = docs.where(F.length("text") <= SAMPLE_CHARS).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "__toxic")
    # Repeated ids could give more rows than were drawn.
    sample = texts.orderBy(F.xxhash64("doc_id", "text"), "text", "__toxic").limit(2 * sample_texts).collect()
    return train([row.text for row in sample], [row["__toxic"] for row in sample])


def score_toxicity(docs: DataFrame, network: Network) -> DataFrame:
    """Toxicity of every whole text: ``doc_id, score``, one row per input row.

    ``score`` is between 0 and 1, that of the worst window.  Every word lies in
    a window, however long the text.  Null and empty texts and those without
    letters count as one unknown word.  An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def prepare():
        score = Scorer(shared.value)
        return lambda texts: [pa.array(score(texts).astype(float))]

    return map_texts(docs, "score double", prepare)
