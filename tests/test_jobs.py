"""Job-level behaviour: the command-line labeller, filters reaching the scan, outputs."""

import os

from linkgraph.plans import components


def test_score_filter_reaches_the_scan(spark, tmp_path):
    folder = tmp_path / "tables"
    spark.createDataFrame(
        [(1, 1, 2, "r", 0.95, None, None), (2, 2, 3, "r", 0.5, None, None)],
        "edge_id long, src long, dst long, rule string, score double, linked_at timestamp, evidence string",
    ).write.parquet(f"{folder}/link_edges.parquet")
    labels = components.high_score_components_job(spark, str(folder))
    plan = labels._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(score,0.9)" in plan
    assert sorted(tuple(r) for r in labels.collect()) == [(1, 1), (2, 1)]


def test_member_chunks_are_bounded_and_ordered(spark):
    from linkgraph.plans.components import component_member_chunks

    labels = spark.createDataFrame(
        [(n, 0 if n < 700 else 700) for n in range(1000)] + [(-5, -5)], "node long, component_id long"
    )
    found = component_member_chunks(labels, chunk_rows=128)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan  # the lists stay where they are
    chunks = found.collect()
    by_component = {}
    for row in sorted(chunks, key=lambda r: (r["component_id"], r["chunk"])):
        assert 0 < len(row["members"]) <= 2 * 128
        by_component.setdefault(row["component_id"], []).extend(row["members"])
    assert by_component == {-5: [-5], 0: list(range(700)), 700: list(range(700, 1000))}
    assert max(r["chunk"] for r in chunks if r["component_id"] == 0) >= 2


def _rounds_by_recurrence(pairs):
    """Rounds of the propagation recurrence until one changes nothing, in plain Python."""
    state = set()
    for a, b in pairs:
        state |= {(a, b), (b, a), (a, a), (b, b)}
    rounds = 0
    while True:
        rounds += 1
        low = {}
        for l, x in state:
            low[l] = min(low.get(l, l), x)
        nxt = set()
        for l, x in state:
            m = low[l]
            nxt.add((m, x))
            nxt.add((x, m) if x != m else (l, l))
        if nxt == state:
            return rounds
        state = nxt


def test_benchmark_summary_laws(spark, tmp_path):
    from linkgraph.plans import benchmark
    from linkgraph.sources.random_graph import edge_count, random_graph

    # A small specification table made up for the test.
    specs = [(1, 0, 1.0, 1), (2, 1, 3.0, 2), (3, 20, 10.0, 3), (4, 300, 0.5, 4)]
    spark.createDataFrame(specs, "spec_id long, num_nodes long, edge_factor double, seed long") \
        .write.parquet(f"{tmp_path}/graph_specs.parquet")
    rows = {r["spec_id"]: r for r in benchmark.benchmark_summary_job(spark, str(tmp_path)).collect()}
    for spec_id, n, f, seed in specs:
        row = rows[spec_id]
        m = edge_count(n, f) if n > 1 else 0
        assert row["num_nodes"] == n and row["num_edges"] == m + n
        assert n - m <= row["components"] <= n
        pairs = [tuple(r) for r in random_graph(spark, n, f, seed).collect()]
        assert row["iterations"] == (_rounds_by_recurrence(pairs) if pairs else 1)
    assert rows[1]["components"] == 0 and rows[1]["iterations"] == 1


def test_incremental_merge_leaves_the_new_labels(spark, data_dir, tmp_path):
    from linkgraph import connected_components
    from linkgraph.plans import incremental
    from linkgraph.plans.tables import read_table

    folder = os.path.join(data_dir, "sf0.001")
    out = f"{tmp_path}/labels"
    changes = incremental.incremental_label_merge_job(spark, folder, output=out)
    merged = sorted(tuple(r) for r in spark.read.parquet(f"{out}/v2").select("node", "component_id").collect())
    edges = read_table(spark, folder, "link_edges").select("src", "dst").unionByName(
        read_table(spark, folder, "link_events").select("src", "dst")
    )
    assert merged == sorted(tuple(r) for r in connected_components(edges).collect())
    old = {r[0]: r[1] for r in spark.read.parquet(f"{out}/v1").collect()}
    for node, label, previous in changes.collect():
        assert previous == old.get(node) and previous != label


def test_resumable_job_writes_its_labels_once(spark, data_dir, tmp_path):
    from linkgraph.plans import incremental

    folder = os.path.join(data_dir, "sf0.001")
    work = f"file://{tmp_path}/resume"
    first = sorted(tuple(r) for r in incremental.resume_components_job(spark, folder, work_dir=work).collect())
    stamp = os.path.getmtime(f"{tmp_path}/resume/labels")
    again = sorted(tuple(r) for r in incremental.resume_components_job(spark, folder, work_dir=work).collect())
    assert again == first
    assert os.path.getmtime(f"{tmp_path}/resume/labels") == stamp
    assert not [n for n in os.listdir(f"{tmp_path}/resume") if "inprogress" in n]
