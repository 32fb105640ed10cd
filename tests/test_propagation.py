"""The propagation steps and loop on small graphs worked out by hand."""

import pytest

from linkgraph import (
    adjacency,
    connected_components,
    converge,
    dedup_pairs,
    extract_components,
    pair_delta,
    propagate,
    symmetrize,
    vertices,
)
from linkgraph.operators.components import NotConverged

GOLDEN = [(1, 2), (2, 3), (4, 5), (6, 7), (7, 8), (8, 6), (9, 9), (10, 10), (2, 1), (5, 4)]
GOLDEN_LABELS = {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 6, 8: 6, 9: 9, 10: 10}
DEMO = [(1, 2), (2, 3), (4, 5), (6, 6)]


def labels_of(df):
    return {r["node"]: r["component_id"] for r in df.collect()}


@pytest.mark.parametrize("method", ["star", "propagate"])
def test_golden_labels(edges, method):
    assert labels_of(connected_components(edges(GOLDEN), method=method)) == GOLDEN_LABELS


def test_golden_sizes_and_history(edges):
    g = edges(GOLDEN)
    assert symmetrize(g).count() == 14
    start = adjacency(g)
    assert start.count() == 22
    assert propagate(start).count() == 44
    result = converge(start)
    assert result.rounds == [(1, 2, 2, False), (2, 0, 2, False), (3, 0, 0, True)]
    assert result.state.count() == 20


def test_demo_history(edges):
    result = converge(adjacency(edges(DEMO)))
    assert [tuple(r) for r in result.history().collect()] == [
        (1, 2, 0, False), (2, 0, 2, False), (3, 0, 0, True)]
    assert labels_of(extract_components(result.state)) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6}


def test_round_laws(edges):
    start = adjacency(edges(GOLDEN + [(3, 11), (11, 12), (12, 13)]))
    bag = propagate(start)
    assert bag.count() == 2 * start.count()
    nxt = dedup_pairs(bag)
    row = pair_delta(start, nxt).first()
    assert row["added_edges"] % 2 == 0 and row["removed_edges"] % 2 == 0
    assert row["added_edges"] - row["removed_edges"] == nxt.count() - start.count()
    pairs = {tuple(r) for r in nxt.collect()}
    assert all((b, a) in pairs for a, b in pairs)


def test_fixed_point_is_one_star_per_component(edges):
    g = edges(GOLDEN)
    state = converge(adjacency(g)).state
    v, c = 10, 5
    assert state.count() == 3 * v - 2 * c


def test_empty_input(spark, edges):
    g = edges([])
    assert connected_components(g).count() == 0
    result = converge(adjacency(g))
    assert result.rounds == [(1, 0, 0, True)]


def test_single_loop(edges):
    assert labels_of(connected_components(edges([(7, 7)]))) == {7: 7}
    assert converge(adjacency(edges([(7, 7)]))).iterations == 1


def test_extreme_ids(edges):
    g = edges([(-5, 0), (0, 9223372036854775807)])
    assert labels_of(connected_components(g)) == {-5: -5, 0: -5, 9223372036854775807: -5}


def test_null_ends_declare_vertices_only(edges):
    g = edges([(1, None), (2, None), (None, None)])
    assert labels_of(connected_components(g)) == {1: 1, 2: 2}
    assert converge(adjacency(g)).converged
    assert sorted(r["node"] for r in vertices(g).collect()) == [1, 2]


def test_string_ids_compare_as_numbers(edges):
    g = edges([("10", "9")], "src string, dst string")
    assert labels_of(connected_components(g)) == {10: 9, 9: 9}


def test_non_integer_text_fails(edges):
    g = edges([("a", "1")], "src string, dst string")
    with pytest.raises(Exception, match="cannot be cast to bigint"):
        connected_components(g).collect()


def test_fractions_truncate(edges):
    g = edges([(1.7, -2.9)], "src double, dst double")
    assert labels_of(connected_components(g)) == {1: -2, -2: -2}


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([(1, 2)], "src long, other long")
    with pytest.raises(ValueError, match="dst"):
        connected_components(df)


def test_cap_zero_reads_direct_neighbours(edges):
    result = converge(adjacency(edges(DEMO)), max_iterations=0)
    assert result.rounds == []
    assert labels_of(extract_components(result.state)) == {1: 1, 2: 1, 3: 2, 4: 4, 5: 4, 6: 6}


def test_cap_one_is_not_converged(edges):
    result = converge(adjacency(edges(DEMO)), max_iterations=1)
    assert not result.converged


def test_round_limit_fails_unless_partial(edges):
    path = edges([(i, i + 1) for i in range(40)])
    with pytest.raises(NotConverged):
        connected_components(path, method="propagate", max_iterations=2)
    with pytest.raises(NotConverged):
        connected_components(path, max_iterations=1)
    partial = connected_components(path, max_iterations=1, allow_partial=True)
    assert partial.count() == 41


def test_extra_columns_and_orientation_change_nothing(spark, edges):
    base = labels_of(connected_components(edges(GOLDEN)))
    flipped = spark.createDataFrame(
        [(b, a, "x") for a, b in GOLDEN] + [(a, b, "y") for a, b in GOLDEN],
        "src long, dst long, note string",
    ).repartition(5)
    assert labels_of(connected_components(flipped)) == base
