"""The building blocks of label propagation.

A *state* is a DataFrame of ``(node, neighbor)`` pairs.  The starting state
holds both orientations of every link plus a loop on every vertex; one
propagation round maps a state ``A`` to

    R(A) = distinct( {(m(l), x) : (l, x) in A}
                   + {(x, m(l)) : (l, x) in A, x != m(l)}
                   + {(l, l)    : l a node of A} )

where ``m(l)`` is the smallest ``x`` with ``(l, x)`` in ``A``.  Repeating it
ends in one star per component, centred on the component's smallest id.
Every function here is lazy and builds one plan; the loop lives in
``linkgraph.operators.fixpoint``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.operators.skew import lookup_join
from linkgraph.sources.edges import edge_table


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct non-NULL ends of the edge rows: ``node``."""
    rows = edge_table(edges)
    return (
        rows.select(F.explode(F.array("src", "dst")).alias("node"))
        .where(F.col("node").isNotNull())
        .distinct()
    )


def symmetrize(edges: DataFrame) -> DataFrame:
    """Both orientations of every row with two non-NULL ends, without repeats."""
    rows = edge_table(edges).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    both = rows.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
                F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
            )
        )
    )
    return both.distinct()


def adjacency(edges: DataFrame) -> DataFrame:
    """Starting state: (s, d), (d, s), (s, s), (d, d) per row, NULL ends left out.

    A row with one NULL end contributes the loop of its other end, so every
    vertex has its loop.  One shuffle: the final ``distinct``.
    """
    rows = edge_table(edges)
    s, d = F.col("src"), F.col("dst")
    pairs = rows.select(
        F.inline(
            F.array(
                F.struct(s.alias("node"), d.alias("neighbor")),
                F.struct(d.alias("node"), s.alias("neighbor")),
                F.struct(s.alias("node"), s.alias("neighbor")),
                F.struct(d.alias("node"), d.alias("neighbor")),
            )
        )
    )
    return pairs.where(F.col("node").isNotNull() & F.col("neighbor").isNotNull()).distinct()


def min_neighbor(state: DataFrame) -> DataFrame:
    """Smallest neighbour of every node of a state (its loop included)."""
    return state.groupBy("node").agg(F.min("neighbor").alias("min_neighbor"))


def propagate(state: DataFrame, hot_keys: Sequence = ()) -> DataFrame:
    """One round before deduplication: a bag of exactly two rows per state pair.

    For a pair (l, x) with m = m(l) it emits (m, x), then (x, m) when x != m
    and (l, l) otherwise.  The minimum is aggregated map-side and attached by
    a join on ``node``; ``hot_keys`` names nodes with huge neighbourhoods
    whose minimum is broadcast instead of shuffled.
    """
    mins = min_neighbor(state)
    joined = lookup_join(state, "node", mins, "node", hot_keys=hot_keys)
    node, nb, m = F.col("node"), F.col("neighbor"), F.col("min_neighbor")
    differs = nb != m
    return joined.select(
        F.inline(
            F.array(
                F.struct(m.alias("node"), nb.alias("neighbor")),
                F.struct(
                    F.when(differs, nb).otherwise(node).alias("node"),
                    F.when(differs, m).otherwise(node).alias("neighbor"),
                ),
            )
        )
    )


def dedup_pairs(candidates: DataFrame) -> DataFrame:
    """The next state: the candidate bag without repeats."""
    return candidates.select("node", "neighbor").distinct()


def flag_changes(previous: DataFrame, following: DataFrame) -> DataFrame:
    """Every pair of either state with flags ``in_old`` and ``in_new``.

    One aggregation over the tagged union both removes repeats from
    ``following`` and tells which pairs were added or removed.
    """
    old = previous.select("node", "neighbor", F.lit(True).alias("o"), F.lit(False).alias("n"))
    new = following.select("node", "neighbor", F.lit(False).alias("o"), F.lit(True).alias("n"))
    return (
        old.unionByName(new)
        .groupBy("node", "neighbor")
        .agg(F.bool_or("o").alias("in_old"), F.bool_or("n").alias("in_new"))
    )


def added_expr():
    return F.count_if(F.col("in_new") & ~F.col("in_old"))


def removed_expr():
    return F.count_if(F.col("in_old") & ~F.col("in_new"))


def pair_delta(previous: DataFrame, following: DataFrame, iteration: int = 1) -> DataFrame:
    """One row: pairs added and removed between two states, and whether none were."""
    flags = flag_changes(previous, following)
    counts = flags.agg(added_expr().alias("added_edges"), removed_expr().alias("removed_edges"))
    return counts.select(
        F.lit(iteration).cast("bigint").alias("iteration"),
        F.col("added_edges").cast("bigint").alias("added_edges"),
        F.col("removed_edges").cast("bigint").alias("removed_edges"),
        ((F.col("added_edges") + F.col("removed_edges")) == 0).alias("converged"),
    )


def extract_components(state: DataFrame) -> DataFrame:
    """Label every node of a state with its smallest neighbour."""
    return state.groupBy("node").agg(F.min("neighbor").alias("component_id"))


def canonical_links(edges: DataFrame) -> DataFrame:
    """Distinct links between different nodes, oriented (hi, lo) with hi > lo."""
    rows = edge_table(edges).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    )
    return rows.select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    ).distinct()
