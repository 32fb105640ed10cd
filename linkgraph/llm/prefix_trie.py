"""A trie over conversations: what many of them share from the start.

A node is a distinct sequence of first turns.  It is named by the smallest
conversation that begins with it and by its depth, so the way from any node to
the root can be looked up turn by turn in one table.

Totals over subtrees are rolled up by centroid decomposition, which takes a
number of steps that grows with the logarithm of the trie however deep it is.
A component's centroid is the deepest node that holds more than half of its
weight.  The total at and below the centroid is added to every node on the way
from it to the component's top; then the centroid goes and the component falls
into parts of at most half the weight.  Large components are split like this
by joins, those that fit in a task are finished there.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph import storage
from linkgraph.llm.ordered import number_rows
from linkgraph.operators.tagging import attach
from linkgraph.plans.tables import write_table

#: Components of more nodes are split by joins.  Their number is that of all nodes
#: divided by this at most, so a row for each can be broadcast.
TASK_NODES = 50_000

_WORD = r"[^\x20\x09-\x0D]+"
_STATE = "conv_id bigint, depth bigint, parent bigint, n_convs bigint, n_children bigint"
_VALUES = ("leaves", "saved")


def _save(df: DataFrame, name: str) -> DataFrame:
    return write_table(df, storage.new_work_dir(df.sparkSession, f"trie-{name}"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id, depth, size, prefix, words``, where equal openings share ``prefix``."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    light = turns.select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.regexp_count(text, F.lit(_WORD)).cast("bigint").alias("words"),
    )
    rows = number_rows(light, "conv_id", F.col("turn").asc_nulls_first(), "a", "b")
    # Each turn is mixed with its place; the exclusive or of all up to a turn then names the opening.
    rows = rows.withColumns({c: F.xxhash64("position", "a", "b", F.lit(c)) for c in ("a", "b")})
    inner = Window.partitionBy("conv_id", "stretch").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    outer = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("conv_id", "stretch").agg(F.bit_xor("a").alias("x"), F.bit_xor("b").alias("y"))
    before = before.select("conv_id", "stretch", *(F.coalesce(F.bit_xor(c).over(outer), F.lit(0)).alias(c) for c in ("x", "y")))
    rows = rows.withColumns({c: F.bit_xor(c).over(inner) for c in ("a", "b")}).join(before, ["conv_id", "stretch"])
    depth = F.col("position") + 1
    name = F.concat_ws(":", depth, F.col("a").bitwiseXOR(F.col("x")), F.col("b").bitwiseXOR(F.col("y")))
    return rows.select("conv_id", depth.alias("depth"), "size", name.alias("prefix"), "words")


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation's way from the root: the node at each depth, its parent and its figures."""
    steps = _save(_prefixes(turns), "turns")
    sizes = conversations.select("conv_id", F.lit(0).cast("bigint").alias("size")).unionByName(steps.where("depth = 1").select("conv_id", "size"))
    root = sizes.groupBy("conv_id").agg(F.max("size").alias("size"))
    root = root.select("conv_id", F.lit(0).cast("bigint").alias("depth"), "size", F.lit("0").alias("prefix"), F.lit(0).cast("bigint").alias("words"))
    steps = steps.unionByName(root)
    nodes = steps.groupBy(F.col("prefix").alias("__prefix")).agg(
        F.min("conv_id").alias("node"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
        F.sum(F.col("size") - F.col("depth") + 1).alias("weight"),
    )
    steps = steps.select("conv_id", "depth", "prefix", (F.col("size") == F.col("depth")).alias("ends"))
    found = _save(attach(steps, "prefix", nodes, "__prefix").drop("prefix"), "steps")
    above = found.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    return _save(found.join(above, ["conv_id", "depth"], "left"), "paths")


def _hash_ends(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at a node, in ascending order.

    Ids pass a task one after the other, so a node may have any number of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, state, names = None, None, ["conv_id", "depth", "ends_sha256"]
        for batch in batches:
            done = []
            for node, depth, conversation in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (node, depth) != held:
                    if held:
                        done.append((*held, state.hexdigest()))
                    held, state = (node, depth), hashlib.sha256(str(conversation).encode())
                else:
                    state.update(f",{conversation}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names) if done else _none(names)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*held, state.hexdigest())], names)

    ends = paths.where("ends").select("node", "depth", "conv_id")
    ends = ends.repartition("node", "depth").sortWithinPartitions("node", "depth", "conv_id")
    return ends.mapInArrow(run, "conv_id bigint, depth bigint, ends_sha256 string")


def _none(names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.string())], names)


def roll_up(parent: list[int], weight: list[int], values: list[tuple[int, ...]], order: list[int]) -> list[list[int]]:
    """Totals of ``values`` over every subtree of a forest, by centroid decomposition.

    ``parent`` is -1 for tops, ``weight`` sums positive numbers over each
    node's subtree, and ``order`` lists parents before their children.
    """
    totals, weight = [[0] * len(own) for own in values], list(weight)
    parts, top = defaultdict(list), [0] * len(parent)
    for i in order:
        top[i] = i if parent[i] < 0 else top[parent[i]]
        parts[top[i]].append(i)
    waiting = list(parts.values())
    while waiting:
        part = waiting.pop()
        first, half = part[0], weight[part[0]] / 2
        centre = next(i for i in reversed(part) if weight[i] > half)
        below, rest, total = {centre: None}, [], list(values[centre])
        pieces = defaultdict(list)
        for i in part:
            if i != centre and parent[i] in below and i != first:
                below[i] = i if parent[i] == centre else below[parent[i]]
                pieces[below[i]].append(i)
                total = [a + b for a, b in zip(total, values[i], strict=True)]
            elif i != centre:
                rest.append(i)
        i = centre
        while True:
            totals[i] = [a + b for a, b in zip(totals[i], total, strict=True)]
            if i == first:
                break
            i = parent[i]
            weight[i] -= weight[centre]
        waiting += [*pieces.values(), rest] if rest else pieces.values()
    return totals


def _finish(nodes: DataFrame, count: int) -> DataFrame:
    """Roll up the components that fit in a task, many at a time."""

    def work(table: pa.Table) -> pa.Table:
        data = table.to_pydict()
        at = {key: i for i, key in enumerate(zip(data["conv_id"], data["depth"], strict=True))}
        # The parent of a component's top was a centroid and is not here.
        parent = [at.get((p, d - 1), -1) for p, d in zip(data["parent"], data["depth"], strict=True)]
        order = sorted(range(len(parent)), key=data["depth"].__getitem__)
        totals = roll_up(parent, data["weight"], list(zip(*(data[v] for v in _VALUES), strict=True)), order)
        for j, value in enumerate(_VALUES):
            data[f"sum_{value}"] = [a + b[j] for a, b in zip(data[f"sum_{value}"], totals, strict=True)]
        kept = [*(field.split()[0] for field in _STATE.split(", ")), *(f"sum_{v}" for v in _VALUES)]
        return pa.table({name: pa.array(data[name], pa.int64()) for name in kept})

    share = F.pmod(F.xxhash64("part"), F.lit(-(-count // TASK_NODES) or 1))
    return nodes.groupBy(share).applyInArrow(work, f"{_STATE}, sum_leaves bigint, sum_saved bigint")


def _split(nodes: DataFrame, ways: DataFrame) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """Take the centroid out of every large component: (small components, centroids, the parts left)."""
    sizes = nodes.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.max("weight").alias("whole"))
    large = _save(sizes.where(F.col("n") > TASK_NODES).select("part", "whole"), "large")
    if large.isEmpty():
        return nodes, None, None
    small = nodes.join(F.broadcast(large), "part", "left_anti")
    nodes = nodes.join(F.broadcast(large), "part")
    centres = nodes.where(2 * F.col("weight") > F.col("whole")).groupBy("part").agg(F.max(F.struct("depth", "conv_id", "weight")).alias("centre"))
    nodes = nodes.drop("whole").join(F.broadcast(centres), "part")
    depth, centre = F.col("depth"), F.col("centre")
    # A node below the centroid has the centroid's child on its way; one above it is on the centroid's way.
    way = F.when(depth > centre["depth"], F.concat_ws(":", "conv_id", centre["depth"] + 1)).when(
        depth < centre["depth"], F.concat_ws(":", centre["conv_id"], depth)
    )
    nodes = attach(nodes, way, ways, "way")
    itself = (depth == centre["depth"]) & (F.col("conv_id") == centre["conv_id"])
    below = F.coalesce((depth > centre["depth"]) & (F.col("way_parent") == centre["conv_id"]), F.lit(False))
    above = F.coalesce((depth < centre["depth"]) & (F.col("way_node") == F.col("conv_id")), F.lit(False))
    nodes = _save(nodes.withColumns({"itself": itself, "below": below, "above": above}), "level")
    totals = nodes.where("itself or below").groupBy("part").agg(*(F.sum(v).alias(f"all_{v}") for v in _VALUES))
    nodes = nodes.join(F.broadcast(totals), "part")
    gains = F.col("itself") | F.col("above")
    nodes = nodes.withColumns({
        **{f"sum_{v}": F.col(f"sum_{v}") + F.when(gains, F.col(f"all_{v}")).otherwise(0) for v in _VALUES},
        "weight": F.col("weight") - F.when(F.col("above"), centre["weight"]).otherwise(0),
        "part": F.when(F.col("below"), F.concat_ws(":", "way_node", centre["depth"] + 1)).otherwise(F.col("part")),
    })
    columns = small.columns
    return small, nodes.where("itself").select(columns), nodes.where("not itself").select(columns)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations, one row per distinct opening.

    ``turns`` needs ``conv_id, turn, role, text``; ``conversations`` may name
    more ``conv_id`` that have no turns.  Turns are ordered by ``turn``, null
    first, and by a hash of their content where it repeats.  Null roles and
    texts are empty; rows without ``conv_id`` belong to no conversation.

    A node has the smallest conversation with this opening as ``conv_id``, its
    number of turns as ``depth`` (0 for the root) and its parent's name as
    ``parent_conv_id``.  ``n_convs`` conversations begin with it, ``n_children``
    openings are one turn longer, ``n_leaves`` openings at or below it go no
    further, and storing it once saves ``saved_tokens`` words at and below it.
    ``ends_sha256`` is a digest of the conversations that end there.  An empty
    table gives no rows.
    """
    named = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    paths = _paths(turns, named.where("conv_id is not null").distinct())
    ways = paths.select(F.concat_ws(":", "conv_id", "depth").alias("way"), F.col("node").alias("way_node"), F.col("parent").alias("way_parent"))
    nodes = paths.where("conv_id = node")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"]).select(
        "conv_id", "depth", "parent", "n_convs", "n_children", "weight",
        (F.col("n_children") == 0).cast("bigint").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
        *(F.lit(0).cast("bigint").alias(f"sum_{v}") for v in _VALUES), F.lit("all").alias("part"),
    )
    rest, small, done = _save(nodes, "nodes"), [], []
    count = rest.count()
    while rest is not None:
        fitting, centres, rest = _split(rest, ways)
        small.append(fitting)
        if centres is not None:
            done.append(centres)
            rest = _save(rest, "parts")
    found = _finish(_union(small), count)
    found = _union([found, *(d.select(found.columns) for d in done)])
    found = found.join(_hash_ends(paths), ["conv_id", "depth"], "left")
    return found.select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        F.col("sum_leaves").alias("n_leaves"), F.col("sum_saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _union(tables: list[DataFrame]) -> DataFrame:
    first, *others = tables
    for other in others:
        first = first.unionByName(other)
    return first
