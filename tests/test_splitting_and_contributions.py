"""Split clusters and rated rules against doing it step by step in plain Python."""

import math
import random

from linkgraph.operators.contributions import group_contributions
from linkgraph.operators.splitting import split_oversized
from tests.helpers import union_find_labels
from tests.test_merge_forest import random_graphs


def clusters(nodes, rows):
    found = {}
    for node, label in union_find_labels([*((a, b) for a, b, _ in rows), *((v, v) for v in nodes)]).items():
        found.setdefault(label, set()).add(node)
    return found.values()


def split(nodes, rows, limit):
    """Take out the weakest rows of a cluster until its parts are small enough."""
    for cluster in clusters(nodes, rows):
        if len(cluster) <= limit:
            yield from ((node, min(cluster), len(cluster)) for node in cluster)
            continue
        inside = [row for row in rows if row[0] in cluster]
        scores = [row[2] for row in inside]
        weakest = None if None in scores else min(scores)
        yield from split(cluster, [row for row in inside if row[2] != weakest], limit)


def test_oversized_clusters_lose_their_weakest_links(spark):
    # Made-up scores with many ties, some missing, some not a number.
    draw = random.Random(7)
    rows = [(a, b, draw.choice([0.0, -0.0, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0, None, math.nan])) for a, b in random_graphs(11, count=80)]
    rows += [(None, 900_000, 1.0), (900_001, None, None), (None, None, 0.5), *rows[::9]]
    plain = [(a, b, None if s is None or math.isnan(s) else s) for a, b, s in rows if a is not None and b is not None]
    nodes = {end for a, b, _ in rows for end in (a, b)} - {None}
    frame = spark.createDataFrame(rows, "src long, dst long, score double")
    assert sorted(map(tuple, split_oversized(frame, 8).collect())) == sorted(split(nodes, plain, 8))


def test_splitting_no_rows(spark):
    assert split_oversized(spark.createDataFrame([], "src long, dst long, score double")).collect() == []


def test_contributions_equal_leaving_out_each_rule(spark):
    draw = random.Random(5)
    rules = ["a", "b", "B", "c ", "c", None, "only"]
    rows = [(a, b, draw.choice(rules[:6])) for a, b in random_graphs(12)]
    rows += [(b, a, draw.choice(rules)) for a, b, _ in rows[::4]] + rows[::5] + [(None, 3, "ends"), (4, 4, "loop"), (10**6, 10**6 + 1, "only")]
    links = [(min(a, b), max(a, b), rule) for a, b, rule in rows if a is not None and a != b]
    nodes = {end for a, b, _ in links for end in (a, b)}
    count = lambda kept: len(clusters(nodes, kept))
    expected = []
    for rule in {rule for *_, rule in links} - {None}:
        pairs = {link[:2] for link in links if link[2] == rule}
        others = [link for link in links if link[2] != rule]
        expected.append((rule, len(pairs), len(pairs - {link[:2] for link in others}), count(others) - count(links)))
    assert sorted(map(tuple, group_contributions(spark.createDataFrame(rows, "src long, dst long, rule string"), "rule").collect())) == sorted(expected)


def test_contributions_of_one_rule_and_of_none(spark):
    rows = spark.createDataFrame([(1, 2, "r"), (2, 3, "r"), (3, 1, "r"), (2, 1, "r")], "src long, dst long, rule string")
    assert [tuple(row) for row in group_contributions(rows, "rule").collect()] == [("r", 3, 3, 2)]
    assert group_contributions(rows.limit(0), "rule").collect() == []
