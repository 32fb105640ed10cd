"""Bridges against taking out each link in turn."""

from linkgraph.operators import bridges as module
from linkgraph.operators.bridges import bridges
from tests.helpers import union_find_labels
from tests.test_merge_forest import SPAN, random_graphs


def test_bridges_equal_taking_out_each_link(spark):
    rows = random_graphs(5, count=80)
    graphs = {}
    for a, b in rows:
        if a != b:
            graphs.setdefault((a + 1000) // SPAN, set()).add((min(a, b), max(a, b)))
    expected = []
    for links in graphs.values():
        for link in links:
            labels = union_find_labels([*(links - {link}), *((v, v) for v in link)])
            if labels[link[0]] != labels[link[1]]:
                sides = [sum(label == labels[v] for label in labels.values()) for v in link]
                expected.append((*link, min(sides)))
    edges = spark.createDataFrame([*rows, *rows[::3], (None, 5), (6, None)], "src long, dst long")
    assert sorted(map(tuple, bridges(edges).collect())) == sorted(expected)
    assert bridges(edges.limit(0)).collect() == []


def test_leaves_are_stripped_before_a_forest_is_looked_for(spark, monkeypatch):
    searched = []

    def counted(links):
        searched.append(links.count())
        return found(links)

    found = module.merge_order
    monkeypatch.setattr(module, "merge_order", counted)
    triangle = [(1, 2), (2, 3), (3, 1)]
    branches = [(3, 10), *((10, leaf) for leaf in range(20, 40))]
    edges = spark.createDataFrame(triangle + branches, "src long, dst long")
    expected = [(3, 10, 3), *((10, leaf, 1) for leaf in range(20, 40))]
    assert sorted(map(tuple, bridges(edges).collect())) == expected
    assert searched == [3]
