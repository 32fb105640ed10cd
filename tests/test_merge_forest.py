"""Merges, strongest links and link strengths against plain sequential union-find."""

import math
import random

import pytest
from linkgraph.plans.evidence import link_strengths, score_thresholds, strongest_links
from tests.sequential import Components

#: Ids of one random graph, so that many graphs are worked on in a single run.
SPAN = 100


def random_graphs(seed, count=60):
    """Invented edge rows of many small graphs: trees, hubs, chains in and against the order of ranks, dense ones."""
    draw, rows = random.Random(seed), []
    for graph in range(count):
        low, size = graph * SPAN - 1000, draw.randrange(2, 30)
        shape = graph % 4
        pairs = [(i, i + 1) for i in range(size)] if shape == 0 else [(0, i) for i in range(size)] if shape == 1 else []
        pairs += [(draw.randrange(size), draw.randrange(size)) for _ in range(draw.randrange(2 * size) if shape else 0)]
        if draw.random() < 0.5:
            draw.shuffle(pairs)
        rows += [(low + a, low + b) if draw.random() < 0.5 else (low + b, low + a) for a, b in pairs]
    return rows


def sequential_merges(links):
    """(src, dst, rank) in rank order: what each merge joined."""
    parts, found = Components(), []
    for src, dst, rank in sorted(links, key=lambda link: link[2]):
        parts.add(src)
        parts.add(dst)
        left, right = parts.find(src), parts.find(dst)
        if left != right:
            found.append((rank, parts.low[left], parts.low[right], parts.size[left], parts.size[right]))
            parts.union(src, dst)
    return found


@pytest.fixture(scope="module")
def scored():
    """Edge rows with ties, missing and NaN scores, copies, loops and null ends; all invented."""
    draw = random.Random(3)
    scores = [0.5, 0.5, 0.75, 0.9, 1.0, None, math.nan]
    rows = [(i, a, b, draw.choice(scores)) for i, (a, b) in enumerate(random_graphs(2))]
    return [*rows, *rows[::7], (5000, None, 3, 1.0), (5001, 4, 4, 1.0), (5002, 8, None, 1.0)]


SCORED = "edge_id long, src long, dst long, score double"


def known(score):
    return score is not None and not math.isnan(score)


def test_strongest_links_are_those_that_join_from_the_best_down(spark, scored):
    links = {i: (a, b, s) for i, a, b, s in scored if a is not None and b is not None}
    ranked = sorted(links, key=lambda i: (not known(links[i][2]), -links[i][2] if known(links[i][2]) else 0, i))
    parts = Components()
    expected = [(i, *links[i]) for i in ranked if parts.link(*links[i][:2])]
    got = strongest_links(spark.createDataFrame(scored, SCORED)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_link_strength_holds_for_every_threshold(spark, scored):
    asked = [(i, i % 60 * SPAN - 1000 + i % 5, i % 60 * SPAN - 1000 + i % 8) for i in range(300)] + [(900, None, 1), (901, 2, 2), (902, 10**6, 1)]
    requests = spark.createDataFrame(asked, "query_id long, left_id long, right_id long")
    got = {row.query_id: row for row in link_strengths(spark.createDataFrame(scored, SCORED), requests).collect()}
    assert len(got) == len(asked)
    for threshold in (0.5, 0.75, 0.9, 1.0):
        parts = Components()
        for _, a, b, score in scored:
            if a is not None and b is not None and known(score) and score >= threshold:
                parts.link(a, b)
        for i, a, b in asked:
            together = None not in (a, b) and a != b and a in parts.parent and b in parts.parent and parts.find(a) == parts.find(b)
            assert together == (got[i].strength is not None and got[i].strength >= threshold)


def test_score_thresholds_equal_a_labelling_at_each(spark, scored):
    # 0.57 and 0.58 are no exact products of their percentages; 42 stands for the unknown customer.
    rows = [*scored, (6000, 9001, 9002, 0.57), (6001, 9002, 9003, 0.58), (6002, 9004, 9005, 0.29), (6003, 9003, 9004, 7.0)]
    rows += [(7000 + i, 42, i, 1.0) for i in range(0, 5000, 50)]
    got = score_thresholds(spark.createDataFrame(rows, SCORED), placeholder=42).collect()
    nodes = {end for _, a, b, _ in rows for end in (a, b)} - {None, 42}
    expected = []
    for pct in range(50, 101):
        parts = Components()
        for node in nodes:
            parts.add(node)
        for _, a, b, score in rows:
            if a in nodes and b in nodes and known(score) and score >= pct / 100:
                parts.link(a, b)
        sizes = [parts.size[root] for root in {parts.find(node) for node in nodes}]
        expected.append((pct, len(sizes), max(sizes), sum(n * (n - 1) // 2 for n in sizes)))
    assert sorted(map(tuple, got)) == expected


def test_thresholds_without_links(spark):
    assert {tuple(row)[1:] for row in score_thresholds(spark.createDataFrame([], SCORED)).collect()} == {(0, 0, 0)}


def test_no_links_give_no_merges(spark):
    assert strongest_links(spark.createDataFrame([], SCORED)).collect() == []
