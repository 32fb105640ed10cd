"""Edge-list text, random graphs, legacy exports and label files."""

import os

import pytest
from pyspark.sql import functions as F

from linkgraph.operators.compare import diff_components, validate_components
from linkgraph.sources.legacy import legacy_labels
from linkgraph.sources.random_graph import edge_count, random_graph

# Edge-list lines made up for the test, malformed ones on purpose.
GOOD_LINES = [
    ("1 2", (1, 2)),
    ("2,3", (2, 3)),
    ("\t4 ,, 5 ", (4, 5)),
    ("6 7 0.5 x", (6, 7)),
    ("-8,+9,", (-8, 9)),
    ("10\r", (10, None)),
]
BAD_LINES = [
    ("1", "too_few_fields"),
    ("1,", "too_few_fields"),
    (",1,2", "not_a_number"),
    ("src,dst", "not_a_number"),
    ("# a comment", "not_a_number"),
    ("1.0 2", "not_a_number"),
    ("1 9223372036854775808", "not_a_number"),
    ("1\u00a02", "too_few_fields"),  # a no-break space is not a separator
]


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


@pytest.mark.parametrize("n,f", [(0, 1.0), (1, 3.0), (20, 10.0), (500, 0.2), (3000, 1.0), (400, 30.0)])
def test_random_graph_laws(spark, n, f):
    rows = [tuple(r) for r in random_graph(spark, n, f, seed=42).collect()]
    loops = [r for r in rows if r[0] == r[1]]
    links = [r for r in rows if r[0] != r[1]]
    m = edge_count(n, f) if n > 1 else 0
    assert sorted(loops) == [(v, v) for v in range(n)]
    assert len(links) == m
    assert len({(min(a, b), max(a, b)) for a, b in links}) == m
    assert all(0 <= a < n and 0 <= b < n for a, b in links)


def test_random_graph_depends_on_seed_only(spark):
    a = sorted(random_graph(spark, 2000, 0.5, 7).collect())
    b = sorted(random_graph(spark, 2000, 0.5, 7).repartition(3).collect())
    c = sorted(random_graph(spark, 2000, 0.5, 8).collect())
    assert a == b and a != c


def test_edge_count_rule():
    assert edge_count(1000, 0.2) == 200
    assert edge_count(20, 10.0) == 190
    assert edge_count(5, 0.01) == 1
    assert edge_count(1, 3.0) == 0


def test_legacy_refs(spark):
    export = spark.createDataFrame(
        [
            ("+12", " 7 ", "2026-07-01 00:00:00"),
            (" 12 ", "5", "2026-07-01 00:00:00"),
            ("0012", "9", "2026-06-01 00:00:00"),
            ("n/a", "1", "2026-07-01 00:00:00"),
            ("13", None, "2026-07-01 00:00:00"),
            ("-14", "-14", "2026-07-01 00:00:00"),
            ("15", "99999999999999999999", "2026-07-01 00:00:00"),
        ],
        "record_ref string, cluster_ref string, exported_at string",
    ).withColumn("exported_at", F.to_timestamp("exported_at"))
    got = {r["node"]: r["component_id"] for r in legacy_labels(export).collect()}
    assert got == {12: 5, -14: -14}


def test_diff_and_validate(spark):
    left = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "node long, component_id long")
    right = spark.createDataFrame([(1, 1), (2, 2), (4, 4)], "node long, component_id long")
    rows = sorted(tuple(r) for r in diff_components(left, right).collect())
    assert rows == [(2, 1, 2), (3, 3, None), (4, None, 4)]
    report = {r["check_name"]: (r["mismatches"], r["ok"]) for r in
              validate_components({"lr": (left, right), "ll": (left, left)}).collect()}
    assert report == {"lr": (3, False), "ll": (0, True)}


@pytest.mark.parametrize("n,f", [(300, 0.5), (60, 20.0)])
def test_random_graph_selection_across_buckets(spark, monkeypatch, n, f):
    from linkgraph.sources import random_graph as rg

    whole = sorted(rg.random_graph(spark, n, f, seed=3).collect())
    monkeypatch.setattr(rg, "BUCKET_ROWS", 16)
    split = sorted(rg.random_graph(spark, n, f, seed=3).collect())
    assert split == whole
    assert len([r for r in split if r[0] != r[1]]) == rg.edge_count(n, f)
