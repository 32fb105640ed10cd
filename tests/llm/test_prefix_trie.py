"""The conversation trie against one that plain Python builds from lists of turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from linkgraph.llm import prefix_trie
from linkgraph.llm.prefix_trie import conversation_trie, roll_up

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string, node string"


def expected(conversations):
    """``conversations`` maps ids to their (role, text) turns in order."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    found = []
    for opening, own in members.items():
        below = [o for o in members if o[: len(opening)] == opening]
        children = [o for o in below if len(o) == len(opening) + 1]
        leaves = [o for o in below if not any(p[:-1] == o for p in below if p)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1].split()) for o in below if o)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(opening))
        parent = min(members[opening[:-1]]) if opening else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found.append((min(own), len(opening), parent, len(own), len(children), len(leaves), saved, digest))
    return sorted(found, key=repr)


@pytest.mark.parametrize("task_nodes", [3, 50_000])
def test_trie_equals_a_plain_one(spark, monkeypatch, task_nodes):
    """Invented turns: shared openings, copies, one long conversation, nulls and repeated turns."""
    monkeypatch.setattr(prefix_trie, "TASK_NODES", task_nodes)
    draw = random.Random(4)
    talks = {c: [(draw.choice("ua"), draw.choice(["hi", "two words", ""])) for _ in range(draw.randrange(5))] for c in range(-5, 20)}
    talks |= {c: [("u", "hi"), ("a", "the same answer")] for c in range(30, 36)}
    talks[40] = [("u", f"turn {i}") for i in range(30)]
    rows = [(c, i, role, text or None, "x", "y") for c, own in talks.items() for i, (role, text) in enumerate(own)]
    rows += [(50, None, None, "first", "x", "y"), (50, 3, "u", "again", "x", "y"), (50, 3, "u", "again", "x", "y"), (None, 1, "u", "nobody's", "x", "y")]
    talks[50] = [("", "first"), ("u", "again"), ("u", "again")]
    draw.shuffle(rows)
    silent = spark.createDataFrame([(c,) for c, own in talks.items() if not own] + [(60,)], "conv_id bigint")
    talks[60] = []
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA), silent).collect()
    assert sorted(map(tuple, found), key=repr) == expected(talks)


def test_roll_up_of_a_deep_chain():
    size = 20_000
    totals = roll_up([i - 1 for i in range(size)], list(range(size, 0, -1)), [(1, 2)] * size, list(range(size)))
    assert totals == [[size - i, 2 * (size - i)] for i in range(size)]


def test_empty_table(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
