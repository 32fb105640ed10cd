"""Extending labels by contracting the new links alone."""

import datetime as dt
import random

from linkgraph import connected_components
from linkgraph.operators import incremental
from linkgraph.plans import comparisons
from linkgraph.streaming.labels import relabel_touched
from tests.helpers import union_find_labels


def _random_links(seed):
    rng = random.Random(seed)
    links = [(rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(130)]
    return links + [(rng.randrange(300, 320), None), (None, 0), (None, None)]


def test_extended_labels_equal_labels_of_all_links(edges):
    for seed in (1, 2):
        old, new = _random_links(seed), _random_links(seed + 10)
        labels = connected_components(edges(old))
        extended = incremental.extend_labels(labels, edges(new)).collect()
        assert sorted(map(tuple, extended)) == sorted(union_find_labels(old + new).items())
        before, after = union_find_labels(old), union_find_labels(old + new)
        changed = relabel_touched(labels, edges(new)).collect()
        assert sorted(map(tuple, changed)) == sorted((n, c) for n, c in after.items() if before.get(n) != c)


def test_no_new_links_and_no_old_labels(edges):
    labels = connected_components(edges([(1, 2)]))
    assert sorted(map(tuple, incremental.extend_labels(labels, edges([])).collect())) == [(1, 1), (2, 1)]
    nothing = connected_components(edges([]))
    assert sorted(map(tuple, incremental.extend_labels(nothing, edges([(4, 3)])).collect())) == [(3, 3), (4, 3)]


def test_contracted_graph_is_bounded_by_the_new_links(edges, monkeypatch):
    contracted = []

    def counted(links, **options):
        ids = {value for row in links.collect() for value in row}
        contracted.append(len(ids))
        return connected_components(links, **options)

    monkeypatch.setattr(incremental, "connected_components", counted)
    labels = connected_components(edges([(0, i) for i in range(1, 500)] + [(1000, 1001)]))
    extended = dict(map(tuple, incremental.extend_labels(labels, edges([(77, 1001), (5, 2000)])).collect()))
    assert contracted == [3]
    assert len(extended) == 503 and set(extended.values()) == {0}


def test_changes_since_a_date_extend_the_earlier_labels(spark, tmp_path, monkeypatch):
    before, after = dt.datetime(2026, 3, 1), dt.datetime(2026, 5, 1)
    rows = [(1, 2, before), (3, 4, before), (5, None, before), (2, 3, after), (6, 5, None), (7, None, None), (1, 2, after)]
    spark.createDataFrame(rows, "src long, dst long, linked_at timestamp").write.parquet(f"{tmp_path}/link_edges.parquet")
    whole = []
    monkeypatch.setattr(comparisons, "connected_components", lambda edges: whole.append(edges.count()) or connected_components(edges))
    found = comparisons.component_changes_since_job(spark, str(tmp_path)).collect()
    assert list(map(tuple, found)) == [(3, 3, 1), (4, 3, 1), (6, None, 5), (7, None, 7)]
    assert whole == [3]
