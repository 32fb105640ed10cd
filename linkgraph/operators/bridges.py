"""Bridges: links without which their component falls apart.

A spanning forest is walked around once (an Euler tour: every tree link is
passed in both directions), which lays the nodes beyond a link out as one
stretch of the tour.  Each link outside the forest gets a random mark that is
written at both of its ends.  The exclusive or of all marks in a stretch is 0 if
every such link has both ends on the same side, and then the tree link is a
bridge; otherwise it is 0 with a chance of 2^-128.

The tour is only needed for what is left when leaves are stripped again and
again.  A leaf hands its marks and its number of nodes on to its neighbour, so
what it holds when its turn comes is all that lies beyond its link.  Leaves of the
graph itself go before the forest is looked for, those of the forest after.

Places on the tour are found by doubling: every arc knows the one that follows,
then the second, the fourth and so on, so even a chain of millions of nodes
takes some twenty joins on unique keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph import storage
from linkgraph.operators.components import connected_components
from linkgraph.operators.graph import canonical_links
from linkgraph.operators.merge_forest import merge_order
from linkgraph.operators.tagging import attach
from linkgraph.plans.tables import write_table

MARKS = ("mark0", "mark1")
# What nodes hold besides themselves: the number of nodes stripped so far, and marks.
HELD_SCHEMA = "node bigint, more bigint, mark0 bigint, mark1 bigint"


def _save(df: DataFrame, name: str) -> DataFrame:
    return write_table(df, storage.new_work_dir(df.sparkSession, f"bridges-{name}"))


def _stretches(rows: DataFrame, *order: str) -> DataFrame:
    """The rows in order over range partitions: ``at`` counts up, ``stretch`` fits in a task."""
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    return _save(rows, "ordered").withColumn("stretch", F.shiftright("at", 33))


def _tour(arcs: DataFrame) -> DataFrame:
    """What follows each arc (``u, v``): the arc from v to its next neighbour after u, and to its first after the last.

    ``turns`` marks arcs that follow a node's last neighbour.
    """
    rows = _stretches(arcs, "v", "u")
    firsts = rows.groupBy("v", "stretch").agg(F.min("u").alias("first"))
    of_node = Window.partitionBy("v")
    firsts = firsts.select("v", "stretch", F.lead("first").over(of_node.orderBy("stretch")).alias("later"), F.min("first").over(of_node).alias("lowest"))
    following = F.lead("u").over(Window.partitionBy("v", "stretch").orderBy("at"))
    rows = rows.withColumn("following", following).join(firsts, ["v", "stretch"])
    after = F.coalesce("following", "later")
    return rows.select("u", "v", F.coalesce(after, "lowest").alias("w"), after.isNull().alias("turns"))


def _places(tour: DataFrame, roots: DataFrame) -> DataFrame:
    """Number of arcs from each arc to the end of its tour, which ends where its root has no more neighbours."""
    ends = tour.join(roots.select(F.col("node").alias("v"), F.lit(True).alias("root")), "v", "left")
    last = F.coalesce(F.col("root") & F.col("turns"), F.lit(False))
    # The arc that follows (u, v) is (v, w); an arc at the end has none.
    state = ends.select("u", "v", F.when(~last, F.col("v")).alias("next_u"), F.when(~last, F.col("w")).alias("next_v"), F.when(last, 0).otherwise(1).cast("bigint").alias("left"))
    state = _save(state, "arcs")
    while not state.where("next_u is not null").isEmpty():
        ahead = state.select(F.col("u").alias("next_u"), F.col("v").alias("next_v"), F.col("next_u").alias("far_u"), F.col("next_v").alias("far_v"), F.col("left").alias("more"))
        state = _save(state.join(ahead, ["next_u", "next_v"], "left").select(
            "u", "v", F.col("far_u").alias("next_u"), F.col("far_v").alias("next_v"), (F.col("left") + F.coalesce("more", F.lit(0))).alias("left")
        ), "arcs")
    return state.select("u", "v", "left")


def _strip_leaves(links: DataFrame, held: DataFrame) -> tuple[DataFrame, DataFrame, list, list]:
    """Take leaves off ``links`` (``hi, lo``) for as long as each time removes an eighth of them.

    Returns the links left, what their nodes hold, the leaves of each time
    (``node, other`` and what the node held), and nodes left without links with
    the ``total`` of nodes in their component.
    """
    levels, alone = [], []
    total = links.count()
    while total:
        ends = F.array(F.struct(F.col("hi").alias("node"), F.col("lo").alias("other")), F.struct(F.col("lo").alias("node"), F.col("hi").alias("other")))
        nodes = links.select(F.inline(ends)).unionByName(held, allowMissingColumns=True).groupBy("node").agg(
            F.count("other").alias("links"), F.min("other").alias("other"), F.coalesce(F.sum("more"), F.lit(0)).alias("more"),
            *(F.coalesce(F.bit_xor(m), F.lit(0)).alias(m) for m in MARKS),
        )
        nodes = _save(nodes, "nodes")
        alone.append(nodes.where("links = 0").select("node", (F.col("more") + 1).alias("total")))
        # Of two leaves that only have each other, the smaller one stays.
        leaves = nodes.where("links = 1").groupBy(F.greatest("node", "other").alias("hi"), F.least("node", "other").alias("lo"))
        leaves = _save(leaves.agg(F.max(F.struct("node", "other", "more", *MARKS)).alias("leaf")).select("hi", "lo", "leaf.*"), "leaves")
        levels.append(leaves)
        links = _save(links.join(leaves, ["hi", "lo"], "left_anti"), "links")
        kept = nodes.where("links > 0 and (more > 0 or mark0 <> 0 or mark1 <> 0)").join(leaves, "node", "left_anti")
        held = kept.select("node", "more", *MARKS).unionByName(leaves.select(F.col("other").alias("node"), F.col("more") + 1, *MARKS).toDF("node", "more", *MARKS))
        before, total = total, links.count()
        if 8 * (before - total) < before:
            break
    held = held.groupBy("node").agg(F.sum("more").alias("more"), *(F.bit_xor(m).alias(m) for m in MARKS))
    return links, _save(held, "held"), levels, alone


def _beyond(forest: DataFrame, held: DataFrame, trees: DataFrame) -> DataFrame:
    """``u, v`` for every link of the forest, with all that lies beyond it on the side of ``v``: ``size`` and marks."""
    arcs = forest.select(F.inline(F.array(F.struct(F.col("hi").alias("u"), F.col("lo").alias("v")), F.struct(F.col("lo").alias("u"), F.col("hi").alias("v")))))
    places = _places(_tour(arcs), trees.where("node = component_id"))
    back = places.select(F.col("u").alias("v"), F.col("v").alias("u"), F.col("left").alias("return"))
    places = places.join(back, ["u", "v"]).withColumn("down", F.col("left") > F.col("return"))

    # Every node but the root is entered once by an arc that leads down; what it holds counts there.
    rows = attach(places, "v", trees.select(F.col("node").alias("__node"), F.col("component_id").alias("tree")), "__node")
    rows = attach(rows, "v", held.withColumnRenamed("node", "__node"), "__node").withColumn("size", F.coalesce("more", F.lit(0)) + 1)
    values = {"size": F.sum, **dict.fromkeys(MARKS, F.bit_xor)}
    rows = rows.withColumns({c: F.when(F.col("down"), F.coalesce(c, F.lit(0))).otherwise(0) for c in values}).withColumn("place", -F.col("left"))
    rows = _stretches(rows.select("u", "v", "tree", "place", "down", *values), "tree", "place")
    inner = Window.partitionBy("tree", "stretch").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    outer = Window.partitionBy("tree").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("tree", "stretch").agg(*(add(c).alias(f"all_{c}") for c, add in values.items()))
    before = before.select("tree", "stretch", *(F.coalesce(add(f"all_{c}").over(outer), F.lit(0)).alias(f"all_{c}") for c, add in values.items()))
    rows = rows.withColumns({f"run_{c}": add(c).over(inner) for c, add in values.items()}).join(before, ["tree", "stretch"])
    so_far = {"size": F.col("run_size") + F.col("all_size"), **{m: F.col(f"run_{m}").bitwiseXOR(F.col(f"all_{m}")) for m in MARKS}}
    rows = _save(rows.select("u", "v", "down", *values, *(sums.alias(f"sum_{c}") for c, sums in so_far.items())), "sums")

    # From an arc down to the arc back up lies all that the nodes beyond the link hold.
    back = rows.where("not down").select(F.col("u").alias("v"), F.col("v").alias("u"), *(F.col(f"sum_{c}").alias(f"end_{c}") for c in values))
    rows = rows.where("down").join(back, ["u", "v"])
    return rows.select(
        "u", "v", (F.col("end_size") - F.col("sum_size") + F.col("size")).alias("size"),
        *(F.col(f"sum_{m}").bitwiseXOR(F.col(m)).bitwiseXOR(F.col(f"end_{m}")).alias(m) for m in MARKS),
    )


def bridges(edges: DataFrame) -> DataFrame:
    """Links that no chain of other links replaces: ``node_a, node_b, smaller_side``.

    ``edges`` needs ``src`` and ``dst``; all rows between the same two ids are
    one link, loops and rows with a null end join nothing.  ``node_a`` is the
    smaller id and ``smaller_side`` the number of nodes in the smaller of the two
    parts that would be left.
    """
    links = _save(canonical_links(edges), "links")
    links, held, levels, alone = _strip_leaves(links, links.sparkSession.createDataFrame([], HELD_SCHEMA))
    forest = merge_order(links.select(F.col("hi").alias("src"), F.col("lo").alias("dst"), F.struct("hi", "lo").alias("rank"))).links
    forest = _save(forest.select("rank.hi", "rank.lo"), "forest")
    marks = {m: F.xxhash64(F.rand(i + 1), "hi", "lo") for i, m in enumerate(MARKS)}
    others = _save(links.join(forest, ["hi", "lo"], "left_anti").withColumns(marks), "marks")
    marked = others.select(F.explode(F.array("hi", "lo")).alias("node"), F.lit(0).cast("bigint").alias("more"), *MARKS)
    forest, held, later, finished = _strip_leaves(forest, held.unionByName(marked))

    trees = _save(connected_components(forest.select(F.col("hi").alias("src"), F.col("lo").alias("dst"))), "trees")
    sizes = trees.join(held, "node", "left").groupBy(F.col("component_id").alias("__tree")).agg(F.sum(F.coalesce("more", F.lit(0)) + 1).alias("total"))
    totals = _save(attach(trees, "component_id", sizes, "__tree").select("node", "total"), "totals")
    nothing_beyond = " and ".join(f"{m} = 0" for m in MARKS)
    inside = attach(_beyond(forest, held, trees).where(nothing_beyond), "v", totals.withColumnRenamed("node", "__node"), "__node")
    found = [inside.select("u", "v", "size", "total")]
    # Leaves learn the size of their component from their neighbours, which were stripped later or not at all.
    known = [totals, *alone, *finished, held.join(totals, "node", "left_anti").select("node", (F.col("more") + 1).alias("total"))]
    for leaves in reversed(levels + later):
        # A single node is never the larger side.
        found.append(leaves.where(f"more = 0 and {nothing_beyond}").select(F.col("node").alias("u"), F.col("other").alias("v"), F.lit(1).alias("size"), F.lit(2).alias("total")))
        wide = attach(leaves.where("more > 0"), "other", reduce(DataFrame.unionByName, known).withColumnRenamed("node", "__node"), "__node")
        wide = _save(wide.select("node", "other", (F.col("more") + 1).alias("size"), *MARKS, "total"), "sides")
        known.append(wide.select("node", "total"))
        found.append(wide.where(nothing_beyond).select(F.col("node").alias("u"), F.col("other").alias("v"), "size", "total"))
    return reduce(DataFrame.unionByName, found).select(
        F.least("u", "v").alias("node_a"), F.greatest("u", "v").alias("node_b"), F.least("size", F.col("total") - F.col("size")).alias("smaller_side")
    )
