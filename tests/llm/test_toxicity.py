"""The recurrent network against numerical slopes, and its accuracy on texts it has not seen."""

import numpy as np

from linkgraph.llm import toxicity
from linkgraph.llm.recurrent import STRIDE, WINDOW, Network, windows


def loss(network, words, chosen, inside, labels):
    score, _ = network.read(*network.word_inputs(network.word_vectors(words)[0]), chosen, inside)
    return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))


def test_slopes_equal_the_change_of_the_loss():
    words = ["the", "quick", "naïve", "fox", "unseen"]
    network, draw = Network.untrained(words[:3]), np.random.default_rng(5)
    network.weights = {name: value.astype(np.float64) for name, value in network.weights.items()}
    chosen = draw.integers(0, len(words), (6, WINDOW))
    inside = np.arange(WINDOW) < np.array([WINDOW, 1, 7, WINDOW, 20, 3])[:, None]
    labels = np.array([1.0, 0, 1, 0, 0, 1])
    for name, slope in network.slopes(words, chosen, inside, labels).items():
        weight = network.weights[name]
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        kept, changes = weight[at], []
        for step in (1e-3, -1e-3):
            weight[at] = kept + step
            changes.append(loss(network, words, chosen, inside, labels))
        weight[at] = kept
        assert np.isclose(slope[at], (changes[0] - changes[1]) / 2e-3, rtol=0.02, atol=1e-5), name


def test_windows_overlap_and_reach_every_word():
    sizes = np.array([1, WINDOW, WINDOW + 1, 5 * WINDOW + 3])
    places, inside, first = windows(sizes)
    begins = np.cumsum(sizes) - sizes
    for text, (begin, size) in enumerate(zip(begins, sizes, strict=True)):
        own = slice(first[text], first[text + 1] if text + 1 < len(first) else None)
        assert set(places[own][inside[own]]) == set(range(begin, begin + size))
        assert (np.diff(places[own][:, 0]) <= STRIDE).all()


def made_texts(count, seed):
    """Invented texts of which every other one holds an insult somewhere."""
    draw = np.random.default_rng(seed)
    letters = np.array(list("aeiounrst"))
    for i in range(count):
        words = ["".join(draw.choice(letters, draw.integers(2, 7))) for _ in range(draw.integers(5, 150))]
        if i % 2:
            words[draw.integers(len(words))] = draw.choice(["blockhead", "nitwit"])
        yield i, " ".join(words), i % 2


def test_finds_insults_in_texts_it_has_not_seen(spark):
    known = spark.createDataFrame(made_texts(600, 1), "doc_id bigint, text string, toxic int")
    network = toxicity.learn(known.drop("toxic"), known.drop("text"), sample_texts=250)
    rows = [(i, text, float(toxic)) for i, text, toxic in made_texts(200, 2)]
    rows += [(900, "una " * 60_000 + "nitwit " + "tora " * 60_000, 1.0), (901, None, 0.0), (902, "", 0.0), (902, "", 0.0), (None, "123 !?", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score double")
    found = toxicity.score_toxicity(docs, network).collect()
    expected = {i: label for i, _, label in rows}
    assert len(found) == len(rows)
    right = [(row.score >= 0.5) == (expected[row.doc_id] == 1) for row in found]
    assert np.mean(right) > 0.95
    assert {row.doc_id: row.score for row in found}[900] >= 0.5
    assert all(0 <= row.score <= 1 for row in found)
    assert toxicity.score_toxicity(docs.limit(0), network).collect() == []


def test_without_labels_every_text_has_a_score(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.score_toxicity(docs, toxicity.learn(docs, labels)).count() == 1
