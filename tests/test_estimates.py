"""The sketch estimates against exact values, within their stated error bounds."""

import math
import os

import duckdb
import pytest

from linkgraph.plans import profile
from linkgraph.plans.sql_parts import labels_cte


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW link_edges AS SELECT * FROM read_parquet('{folder}/link_edges.parquet')")
    return folder, con


def within(estimate, exact, rel=0.05):
    return abs(estimate - exact) <= rel * exact if exact else estimate == 0


def test_counts(spark, tables):
    folder, con = tables
    vertices = con.execute(
        "SELECT count(*) FROM (SELECT src FROM link_edges WHERE src IS NOT NULL "
        "UNION SELECT dst FROM link_edges WHERE dst IS NOT NULL)").fetchone()[0]
    pairs = con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT least(src, dst), greatest(src, dst) FROM link_edges "
        "WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)").fetchone()[0]
    components = con.execute(
        f"WITH RECURSIVE {labels_cte('link_edges')} SELECT count(DISTINCT component_id) FROM labels"
    ).fetchone()[0]
    assert within(profile.approx_vertex_count_job(spark, folder).first()["vertices"], vertices)
    assert within(profile.approx_distinct_pairs_job(spark, folder).first()["pairs"], pairs)
    assert within(profile.approx_component_count_job(spark, folder).first()["components"], components)


def _rank_ok(values, q, v):
    n = len(values)
    r = math.ceil(q * n)
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    return below <= r + 0.01 * n and upto >= r - 0.01 * n


def test_quantiles(spark, tables):
    folder, con = tables
    degrees = [row[0] for row in con.execute(
        "WITH ends AS (SELECT src AS node, CASE WHEN src <> dst THEN dst END AS other FROM link_edges "
        "WHERE src IS NOT NULL UNION ALL SELECT dst, CASE WHEN src <> dst THEN src END FROM link_edges "
        "WHERE dst IS NOT NULL AND src IS DISTINCT FROM dst) "
        "SELECT count(DISTINCT other) FROM ends GROUP BY node").fetchall()]
    sizes = [row[0] for row in con.execute(
        f"WITH RECURSIVE {labels_cte('link_edges')} SELECT count(*) FROM labels GROUP BY component_id"
    ).fetchall()]
    for row in profile.approx_degree_quantiles_job(spark, folder).collect():
        assert _rank_ok(degrees, row["quantile"], row["degree"])
    for row in profile.approx_component_size_quantiles_job(spark, folder).collect():
        assert _rank_ok(sizes, row["quantile"], row["num_nodes"])


def test_heavy_endpoints(spark, tables):
    folder, con = tables
    total = con.execute("SELECT count(*) FROM link_edges").fetchone()[0]
    counts = dict(con.execute(
        "SELECT node, count(*) FROM (SELECT src AS node FROM link_edges WHERE src IS NOT NULL "
        "UNION ALL SELECT dst FROM link_edges WHERE dst IS NOT NULL AND src IS DISTINCT FROM dst) "
        "GROUP BY node").fetchall())
    got = {r["node"]: r["est_rows"] for r in profile.approx_heavy_endpoints_job(spark, folder).collect()}
    for node, n in counts.items():
        if n >= 0.05 * total:
            assert node in got
    for node, est in got.items():
        assert counts[node] >= 0.04 * total
        assert abs(est - counts[node]) <= 0.001 * total
