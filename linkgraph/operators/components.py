"""Connected components by alternating large-star and small-star steps.

Links are kept once, oriented ``(hi, lo)`` with ``hi > lo``.  With ``m(u)``
the smallest id among ``u`` and its smaller neighbours:

* large-star re-points every link ``(hi, lo)`` to ``(hi, m(lo))``;
* small-star replaces the links of every ``hi`` by ``(hi, m(hi))`` and
  ``(lo, m(hi))`` for its other smaller neighbours ``lo``.

Both steps keep the components and never add links, and alternating them
ends in a star forest in O(log^2 n) passes (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014), whatever the id order;
propagating labels along ordered chains would instead grow the state
quadratically.  Each step is one Spark job: an aggregation of ``m`` (combined
map-side), a join attaching it to the links (hot keys broadcast, see
``linkgraph.operators.skew``) and a ``distinct``.  The step's output is
written as the next state, which cuts the lineage and lets a stopped job
resume; change counts arrive through ``DataFrame.observe``.

The state is a star forest exactly when no ``lo`` has a smaller neighbour
and every ``hi`` has a single smaller neighbour, that is when a large-star
step moves no link and the following small-star step finds no ``hi`` with
two smaller neighbours.  The large-star job also counts the ``hi`` with two
or more smaller neighbours, so the loop stops as soon as a large-star step
finds the state final.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkgraph import storage
from linkgraph.operators.fixpoint import converge
from linkgraph.operators.graph import adjacency, canonical_links, extract_components
from linkgraph.operators.rounds import RoundStore
from linkgraph.operators.skew import find_hot_keys, lookup_join, may_be_hot
from linkgraph.sources.edges import edge_table

LINK_SCHEMA = "hi bigint, lo bigint"
# Links after a small-star step, which tells the leaves.
STATE_SCHEMA = f"{LINK_SCHEMA}, leaf boolean"
# With so few links a single task takes less time than a job that prunes them.
SMALL_STATE = 50_000
# One task joins so many rows in about the time that looking for hot keys takes.
BALANCED_ROWS = 1_000_000


class NotConverged(RuntimeError):
    """Raised when the round limit is reached before the labels are final."""


def _large_star(links: DataFrame, hot: list, wide: Observation) -> DataFrame:
    """Re-point (hi, lo) to (hi, m(lo)); ``changed`` marks links that moved.

    ``wide`` observes how many ``hi`` have two or more smaller neighbours;
    with no moved link and no such ``hi`` the state is already final.  It also
    observes the most links that one ``hi`` has, before and after this step.
    """
    smaller = links.groupBy("hi").agg(F.min("lo").alias("m"), F.count(F.lit(1)).alias("c"))
    smaller = smaller.observe(wide, F.count_if(F.col("c") > 1).alias("wide"), F.max("c").alias("most"))
    joined = lookup_join(
        links, "lo", smaller.select(F.col("hi").alias("node"), "m"), "node", how="left",
        hot_keys=hot,
    )
    return joined.select(
        "hi", F.coalesce("m", "lo").alias("lo"), F.col("m").isNotNull().alias("changed")
    )


def _small_star(links: DataFrame, hot: list) -> DataFrame:
    """Link every hi and its other smaller neighbours to m(hi).

    Each link gives one: that of a hi to m(hi) stays, and any other turns into
    the link of its lo to m(hi).  A hi with a single smaller neighbour thus
    keeps its link, so ``changed`` marks the rows of hi with two or more.
    ``leaf`` marks the link of a hi without larger neighbours: it is now the
    only one that the hi has.
    """
    ends = links.select(
        F.inline(
            F.array(
                F.struct(F.col("hi").alias("node"), F.col("lo"), F.lit(False).alias("inner")),
                F.struct(F.col("lo").alias("node"), F.lit(None).cast("bigint").alias("lo"), F.lit(True).alias("inner")),
            )
        )
    )
    smaller = ends.groupBy("node").agg(F.min("lo").alias("m"), F.count("lo").alias("c"), F.bool_or("inner").alias("inner"))
    joined = lookup_join(links, "hi", smaller.where("c > 0"), "node", hot_keys=hot)
    stays = F.col("lo") == F.col("m")
    return joined.select(
        F.when(stays, F.col("hi")).otherwise(F.col("lo")).alias("hi"), F.col("m").alias("lo"),
        (stays & ~F.col("inner")).alias("leaf"), (F.col("c") > 1).alias("changed"),
    )


def _with_leaves(state: DataFrame, levels: list, done: bool, folder: str) -> DataFrame:
    """Add the leaves moved out of the working state, each pointed at the centre of its neighbour.

    The neighbour of a leaf may have been moved out later, so the last leaves come first.
    """
    if not levels:
        return state
    spark = state.sparkSession
    centres = state if done else state.groupBy("hi").agg(F.min("lo").alias("lo"))
    found = None
    for number, (path, rows) in enumerate(reversed(levels)):
        leaves = spark.read.schema(LINK_SCHEMA).parquet(path)
        known = centres if found is None else centres.unionByName(found)
        joined = lookup_join(
            leaves, "lo", known.select(F.col("hi").alias("node"), F.col("lo").alias("centre")), "node",
            how="left", hot_keys=find_hot_keys(leaves, "lo", rows) if rows > BALANCED_ROWS else [],
        )
        joined.select("hi", F.coalesce("centre", "lo").alias("lo")).write.parquet(f"{folder}/{number:05d}")
        found = spark.read.schema(LINK_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)
    return state.unionByName(found)


def star_forest(
    links: DataFrame,
    *,
    max_iterations: int = 100,
    work_dir: str | None = None,
    durable_every: int = 1,
    on_round: Callable[[int, int, int], None] | None = None,
    prune_every: int | None = None,
) -> tuple[DataFrame, int, bool, str]:
    """Contract canonical links (hi, lo) into stars: each hi points at its centre.

    Steps alternate large-star (even steps) and small-star (odd steps).  The
    loop ends after a large-star step that moved no link while every ``hi``
    had a single smaller neighbour (a star forest), or after a whole pass
    without change.  ``max_iterations`` bounds the passes.  The state is
    written durably every ``durable_every`` steps (every step by default)
    and at the end, cached in between; a restart with the same ``work_dir``
    resumes after the last written step.  The links are written once before
    the first step, which reads them several times.  After every
    ``prune_every`` passes leaves are moved out of the working state if they
    hold at least half of its links: a node with a single link to a smaller one
    only follows that neighbour, so later steps do without it.  It gets its
    centre at the end.  Returns (state, passes, converged, work_dir); the state
    includes the leaves.  Without ``prune_every`` this happens after every pass
    that is left with more than ``SMALL_STATE`` links.
    """
    spark = links.sparkSession
    store = RoundStore(
        spark, work_dir or storage.new_work_dir(spark, "stars"), STATE_SCHEMA, durable_every
    )
    progress = store.load_progress()
    if progress is None:
        start = store.save(
            links.select("hi", "lo"), 0, F.count(F.lit(1)).alias("rows"), force_durable=True
        )
        progress = {"step": 0, "rows": int(start["rows"]), "changed": 0, "converged": False}
    step, rows = int(progress["step"]), int(progress["rows"])
    pass_changes, done = int(progress["changed"]), bool(progress["converged"])
    levels = list(progress.get("levels", []))  # where the leaves moved out are, and how many
    pruned = bool(progress.get("pruned", False))  # whether those of the current step are among them
    most = None  # links of the largest hi, if the step before counted them

    def working() -> DataFrame:
        current = store.read(step)
        return (current.where("not leaf") if pruned else current).select("hi", "lo")

    def save_progress() -> None:
        store.save_progress(
            {"step": step, "rows": rows, "changed": pass_changes, "converged": done,
             "levels": levels, "pruned": pruned}
        )

    while not done and step < 2 * max_iterations:
        current = working()
        wide = None
        if step % 2 == 0:
            hot = find_hot_keys(current, "lo", rows) if rows > BALANCED_ROWS else []
            wide = Observation(f"star-wide-{uuid.uuid4().hex}")
            # No distinct here: repeats cannot change the small-star step
            # that follows, whose own output is deduplicated.
            out = _large_star(current, hot, wide)
        else:
            skewed = rows > BALANCED_ROWS and (most is None or may_be_hot(current, most, rows))
            hot = find_hot_keys(current, "hi", rows) if skewed else []
            out = _small_star(current, hot)
        obs = Observation(f"star-step-{uuid.uuid4().hex}")
        out = out.observe(obs, F.count_if("changed").alias("changed")).drop("changed")
        counts = [F.count(F.lit(1)).alias("rows")]
        if step % 2 == 1:
            out = out.distinct()
            counts.append(F.count_if("leaf").alias("leaves"))
        metrics = store.save(out, step + 1, *counts)
        changed = int(store.observed(obs, step + 1)["changed"])
        rows = int(metrics["rows"])
        step += 1
        pruned = False
        if step % 2 == 1:
            pass_changes = changed
            counts = store.observed(wide, step)
            done, most = changed == 0 and int(counts["wide"]) == 0, int(counts["most"] or 0)
        else:
            pass_changes += changed
            done = pass_changes == 0
            leaves = int(metrics["leaves"])
            due = rows > SMALL_STATE if prune_every is None else step // 2 % prune_every == 0
            if due and not done and leaves and 2 * leaves >= rows:
                path = f"{store.work_dir}/leaves/after-{step:05d}"
                store.read(step).where("leaf").select("hi", "lo").write.mode("overwrite").parquet(path)
                levels.append((path, leaves))
                pruned, rows = True, rows - leaves
                done = rows == 0
        if store.is_durable(step):
            save_progress()
        store.discard(step - 1)
        if on_round is not None:
            on_round(step, changed, rows)
    if not store.is_durable(step):
        final = store.read(step)
        store.save(final, step, force_durable=True)
        save_progress()
        store._cached.pop(step).unpersist()
    state = _with_leaves(working(), levels, done, f"{store.work_dir}/centres-{uuid.uuid4().hex[:12]}")
    return state, (step + 1) // 2, done, store.work_dir


def connected_components(
    edges: DataFrame,
    *,
    src: str = "src",
    dst: str = "dst",
    method: str = "star",
    max_iterations: int = 100,
    allow_partial: bool = False,
    work_dir: str | None = None,
    durable_every: int = 1,
    sort: bool = False,
) -> DataFrame:
    """Label every vertex with the smallest id of its connected component.

    ``edges`` needs ``src`` and ``dst``; other columns are ignored, values
    are cast strictly to bigint, and a row with one NULL end only declares
    the other end.  ``method="star"`` (default) contracts stars;
    ``method="propagate"`` runs the propagation rounds of
    ``linkgraph.operators.graph`` to their fixed point.  Raises
    ``NotConverged`` at the round limit unless ``allow_partial``.  The
    working state is written under ``work_dir`` (a fresh folder in the
    session's checkpoint folder by default) every ``durable_every`` steps;
    rerunning with the same ``work_dir`` resumes from there.  ``src`` and
    ``dst`` name the end columns; ``sort=True`` orders the labels by node.
    """
    edges = edge_table(edges, src, dst)
    labels = _labels(edges, method, max_iterations, allow_partial, work_dir, durable_every)
    return labels.orderBy("node") if sort else labels


def _labels(edges, method, max_iterations, allow_partial, work_dir, durable_every):
    if method == "propagate":
        result = converge(
            adjacency(edges), max_iterations=max_iterations, work_dir=work_dir
        )
        if not result.converged and not allow_partial:
            raise NotConverged(f"labels not final after {max_iterations} rounds")
        return extract_components(result.state)
    if method != "star":
        raise ValueError(f"unknown method {method!r}")
    state, passes, done, _ = star_forest(
        canonical_links(edges), max_iterations=max_iterations, work_dir=work_dir,
        durable_every=durable_every,
    )
    if not done and not allow_partial:
        raise NotConverged(f"labels not final after {max_iterations} passes")
    # Every node with a link is still an end of one, so only rows that join nothing are read again.
    centre = F.col("lo").alias("component_id")
    ends = F.array(F.struct(F.col("hi").alias("node"), centre), F.struct(F.col("lo").alias("node"), centre))
    alone = edges.where("src is null or dst is null or src = dst").select(F.coalesce("src", "dst").alias("node"))
    alone = alone.where("node is not null").select("node", F.col("node").alias("component_id"))
    return state.select(F.inline(ends)).unionByName(alone).groupBy("node").agg(F.min("component_id").alias("component_id"))
