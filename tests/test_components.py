"""Star contraction against a union-find, on many graphs at once, and its scale guards."""

import random

from pyspark.sql import functions as F

from linkgraph import connected_components
from linkgraph.operators.components import _small_star, star_forest
from linkgraph.operators.graph import canonical_links
from linkgraph.operators.skew import find_hot_keys, lookup_join
from tests.helpers import union_find_labels


def random_union(seed, graphs=150):
    """Many small random graphs with disjoint, shuffled, partly negative ids."""
    rng = random.Random(seed)
    pairs, offset = [], 0
    for _ in range(graphs):
        n = rng.randint(1, 30)
        ids = [offset + i for i in range(n)]
        rng.shuffle(ids)
        ids = [-x if rng.random() < 0.3 else x for x in ids]
        shape = rng.choice(["random", "path", "star", "dense"])
        if shape == "path":
            pairs += [(ids[i], ids[i + 1]) for i in range(n - 1)]
        elif shape == "star":
            pairs += [(ids[0], x) for x in ids[1:]]
        else:
            m = rng.randint(0, n * (2 if shape == "random" else 6))
            pairs += [(rng.choice(ids), rng.choice(ids)) for _ in range(m)]
        pairs += [(ids[0], None)] if rng.random() < 0.2 else []
        pairs += [(x, x) for x in ids if rng.random() < 0.1]
        offset += 1000
    rng.shuffle(pairs)
    return pairs


def test_matches_union_find_on_many_graphs(edges):
    pairs = random_union(7)
    got = {r["node"]: r["component_id"] for r in connected_components(edges(pairs)).collect()}
    assert got == union_find_labels(pairs)


def test_both_methods_agree(edges):
    pairs = random_union(11, graphs=60)
    a = connected_components(edges(pairs)).collect()
    b = connected_components(edges(pairs), method="propagate").collect()
    assert sorted(a) == sorted(b)


def test_partitioning_and_repeats_change_nothing(spark, edges):
    pairs = random_union(3, graphs=80)
    base = sorted(connected_components(edges(pairs)).collect())
    noisy = edges(pairs + [(b, a) for a, b in pairs[::3]]).repartition(13)
    assert sorted(connected_components(noisy).collect()) == base


def test_hot_keys_split_gives_same_labels(edges):
    hub = [(0, i) for i in range(1, 400)] + [(i, i + 1) for i in range(400, 700)] + [(5, 450)]
    plain = sorted(connected_components(edges(hub)).collect())
    propagated = sorted(connected_components(edges(hub), method="propagate").collect())
    assert plain == propagated
    assert {r[1] for r in plain} == {0}


def test_lookup_join_with_hot_keys_equals_plain_join(spark):
    big = spark.createDataFrame([(i % 4 if i % 4 < 3 else None, i) for i in range(400)], "k long, v long")
    lookup = spark.createDataFrame([(0, "a"), (1, "b")], "key long, name string")
    for how in ("inner", "left"):
        plain = sorted(lookup_join(big, "k", lookup, "key", how=how).collect(), key=repr)
        for hot in ([0, 2], [0, None], [None]):
            assert plain == sorted(lookup_join(big, "k", lookup, "key", how=how, hot_keys=hot).collect(), key=repr)


def test_hot_keys_are_found_at_any_size(spark):
    rows = spark.createDataFrame([(7 if i % 5 else i,) for i in range(50)], "k long")
    assert find_hot_keys(rows, "k", 50) == [7]
    assert find_hot_keys(rows.select(F.nullif("k", F.lit(7)).alias("k")), "k", 50) == [None]


def test_ordered_path_state_never_grows(edges):
    path = edges([(i, i + 1) for i in range(1023)])
    sizes = []
    state, passes, done, _ = star_forest(
        canonical_links(path), on_round=lambda step, changed, rows: sizes.append(rows)
    )
    assert done and max(sizes) <= 1023
    assert state.count() == 1023


def test_restart_resumes_from_saved_state(spark, edges, tmp_path):
    path = edges([(i, i + 1) for i in range(200)])
    work = f"file://{tmp_path}/rounds"
    first, passes, done, _ = star_forest(canonical_links(path), max_iterations=2, work_dir=work, durable_every=1)
    assert not done
    steps = []
    state, passes, done, _ = star_forest(
        canonical_links(path), work_dir=work, durable_every=1,
        on_round=lambda step, changed, rows: steps.append(step),
    )
    assert done and steps[0] == 5
    assert {tuple(r) for r in state.collect()} == {(i, 0) for i in range(1, 201)}


def test_small_star_gives_one_link_for_each(spark):
    # 9 is linked to 1, 2 and 3, and 7 to 2.
    links = spark.createDataFrame([(9, 1), (9, 2), (9, 3), (7, 2)], "hi long, lo long")
    got = sorted((r["hi"], r["lo"]) for r in _small_star(links, []).collect())
    assert got == [(2, 1), (3, 1), (7, 2), (9, 1)]


def test_labels_are_read_off_the_forest_without_joining_the_edges(edges):
    pairs = [(1, 2), (2, 3), (5, 5), (None, 6), (7, None), (3, None), (None, None), (2, 2)]
    labels = connected_components(edges(pairs))
    assert "Join" not in labels._jdf.queryExecution().analyzed().toString()
    assert sorted(map(tuple, labels.collect())) == [(1, 1), (2, 1), (3, 1), (5, 5), (6, 6), (7, 7)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune_columns(spark, tmp_path):
    folder = f"{tmp_path}/edges"
    spark.createDataFrame(
        [(1, 2, "r", 0.5), (2, 3, "r", 0.9)], "src long, dst long, rule string, score double"
    ).write.parquet(folder)
    labels = connected_components(spark.read.parquet(folder))
    plan = _plan(labels)
    assert "Python" not in plan
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan


def test_pruning_finished_stars_keeps_labels(edges):
    pairs = random_union(5, graphs=120) + [(i, i + 1) for i in range(100_000, 100_300)]
    expected = union_find_labels(pairs)
    links = canonical_links(edges(pairs))
    sizes = []
    state, passes, done, work = star_forest(
        links, prune_every=1,
        on_round=lambda step, changed, rows: sizes.append(rows),
    )
    assert done
    centre = {r["hi"]: r["lo"] for r in state.groupBy("hi").min("lo").withColumnRenamed("min(lo)", "lo").collect()}
    got = {v: centre.get(v, v) for v in expected}
    assert got == expected
    # The long path is still contracting when the small graphs are done, so
    # the later working states are much smaller than the full link set.
    assert min(sizes[4:]) < state.count() / 2


def test_leaves_leave_the_working_state_while_their_component_contracts(edges):
    path = [(i, i + 1) for i in range(10)]
    leaves = [(i, 1000 + 20 * i + k) for i in range(10) for k in range(20)]
    sizes = []
    state, _, done, _ = star_forest(
        canonical_links(edges(path + leaves)), prune_every=1, on_round=lambda step, changed, rows: sizes.append(rows)
    )
    assert done and sizes[1] < 20
    assert {tuple(r) for r in state.collect()} == {(v, 0) for pair in path + leaves for v in pair if v}


def test_pruned_run_resumes(spark, edges, tmp_path):
    pairs = random_union(9, graphs=40) + [(i, i + 1) for i in range(50_000, 50_200)]
    links = canonical_links(edges(pairs))
    work = f"file://{tmp_path}/rounds"
    star_forest(links, max_iterations=3, work_dir=work, prune_every=1)
    state, _, done, _ = star_forest(links, work_dir=work, prune_every=1)
    assert done
    centre = {r[0]: r[1] for r in state.groupBy("hi").min("lo").collect()}
    expected = union_find_labels(pairs)
    assert {v: centre.get(v, v) for v in expected} == expected


def test_round_state_plans_do_not_grow(edges):
    from linkgraph import adjacency, converge

    path = edges([(i, i + 1) for i in range(300)])
    for state in (star_forest(canonical_links(path))[0], converge(adjacency(path)).state):
        plan = state._jdf.queryExecution().analyzed().toString()
        assert "Join" not in plan and "Aggregate" not in plan
