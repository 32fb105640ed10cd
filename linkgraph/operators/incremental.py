"""Extending a labelling with new edges without starting over.

Only the new rows are contracted: each of their ends is replaced by the label
it has already, so an old component is a single node of a small graph whose
size is bounded by the number of new rows.  The smallest id of every merged
component is the smallest of the old labels and new ids it gathers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph import storage
from linkgraph.operators.components import connected_components
from linkgraph.operators.graph import canonical_links
from linkgraph.operators.tagging import attach, label_of, replace_ends
from linkgraph.plans.tables import write_table
from linkgraph.sources.edges import edge_table


def label_moves(labels: DataFrame, new_edges: DataFrame, **options) -> tuple[DataFrame, DataFrame]:
    """What ``new_edges`` change: (moves, added).

    ``moves`` has ``previous_id, component_id`` for every component that gets a
    smaller id, ``added`` has ``node, component_id`` for every id without a
    label so far.  ``options`` go to ``connected_components``.
    """
    spark = labels.sparkSession
    rows = edge_table(new_edges)
    ends = rows.select(F.explode(F.array("src", "dst")).alias("node")).where("node is not null").distinct()
    known = write_table(
        labels.join(ends, "node").select("node", "component_id"), storage.new_work_dir(spark, "known-ends")
    )
    rows = replace_ends(rows, ("src", "dst"), label_of(known, "__label"), "__label")
    merged = connected_components(rows, **options)
    merged = write_table(merged, storage.new_work_dir(spark, "merged-labels"))
    old = known.select(F.col("component_id").alias("node")).distinct()
    moves = merged.join(old, "node", "left_semi").where(F.col("node") != F.col("component_id"))
    return moves.withColumnRenamed("node", "previous_id"), merged.join(old, "node", "left_anti")


def withdrawn_changes(labels: DataFrame, edges: DataFrame, withdrawn: Column) -> DataFrame:
    """What changes when the rows of ``edges`` marked by ``withdrawn`` stop joining their ends.

    ``labels`` are those of all ``edges``.  Ids stay vertices, and a pair that
    another row reports stays joined.  Only components that lose a link are
    labelled again.  Returns ``node, component_id, previous_id`` of the nodes
    with a new label.
    """
    spark = labels.sparkSession
    gone = F.coalesce(withdrawn, F.lit(False))
    left = edge_table(edges.where(~gone))
    lost = canonical_links(edges.where(gone)).join(canonical_links(left), ["hi", "lo"], "left_anti")
    hurt = lost.select(F.col("lo").alias("node")).distinct().join(labels, "node")
    hurt = hurt.select(F.col("component_id").alias("__hurt"), F.lit(True).alias("__loses")).distinct()
    nodes = attach(labels, "component_id", hurt, "__hurt").where("__loses").select("node", "component_id")
    nodes = write_table(nodes, storage.new_work_dir(spark, "split-nodes"))
    # Both ends of a link are in one component, so either tells whether it is concerned.
    kept = attach(left, "src", nodes.select(F.col("node").alias("__node"), F.lit(True).alias("__in")), "__node").where("__in")
    alone = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"))
    return label_changes(nodes, connected_components(kept.select("src", "dst").unionByName(alone)))


def keep_largest_ids(labels: DataFrame, new_edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cluster ids that outlive new links: (clusters, retired).

    A cluster that forms from older ones keeps the id of the largest, the
    smallest id on a tie; one without older ones is named by its smallest id.
    ``clusters`` has ``node, cluster_id`` for all ids, ``retired`` has
    ``cluster_id, replaced_by`` for every id that is no longer used.
    """
    moves, added = label_moves(labels, new_edges)
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"))
    old = sizes.join(moves.select(F.col("previous_id"), F.col("component_id").alias("moved")), F.col("component_id") == F.col("previous_id"), "left")
    old = old.select(F.col("component_id").alias("old_id"), F.coalesce("moved", "component_id").alias("new_id"), "size")
    heirs = old.groupBy("new_id").agg(F.min(F.struct(-F.col("size"), "old_id"))["old_id"].alias("cluster_id"))
    named = write_table(old.join(heirs, "new_id"), storage.new_work_dir(labels.sparkSession, "heirs"))
    kept = attach(labels, "component_id", named.select("old_id", "cluster_id"), "old_id").select("node", "cluster_id")
    heir = named.select("new_id", "cluster_id").distinct()
    joined = attach(added, "component_id", heir, "new_id").select("node", F.coalesce("cluster_id", "component_id").alias("cluster_id"))
    retired = named.where("old_id <> cluster_id").select(F.col("old_id").alias("cluster_id"), F.col("cluster_id").alias("replaced_by"))
    return kept.unionByName(joined), retired


def extend_labels(labels: DataFrame, new_edges: DataFrame, **options) -> DataFrame:
    """Labels of the graph behind ``labels`` plus the rows of ``new_edges``."""
    moves, added = label_moves(labels, new_edges, **options)
    moves = moves.select("previous_id", F.col("component_id").alias("__moved"))
    moved = attach(labels.select("node", "component_id"), "component_id", moves, "previous_id")
    return moved.select("node", F.coalesce("__moved", "component_id").alias("component_id")).unionByName(added)


def label_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Nodes whose label is new or different: node, component_id, previous_id."""
    before = old.select("node", F.col("component_id").alias("previous_id"))
    return (
        new.join(before, "node", "left")
        .where(~F.col("component_id").eqNullSafe(F.col("previous_id")))
        .select("node", "component_id", "previous_id")
    )


def apply_changes(labels: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert: labels of changed nodes replaced, new nodes added."""
    kept = labels.join(changes.select("node"), "node", "left_anti")
    return kept.unionByName(changes.select("node", "component_id"))
