"""What each group of links alone contributes to a graph.

To tell how many components fall apart without a group, all *other* links are
contracted and the group's own links counted that still join something.  Doing
so for one group after another would read the graph once for each.  Instead the
groups are halved again and again: each half is contracted by the links of the
other one and goes on by itself, all halves in the same run.  Every link lies in
one half at a time, so a graph with a hundred groups is labelled eight times, not
a hundred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph import storage
from linkgraph.operators.components import connected_components
from linkgraph.operators.tagging import attach, label_of, replace_ends
from linkgraph.plans.tables import write_table


def _save(df: DataFrame, name: str) -> DataFrame:
    return write_table(df, storage.new_work_dir(df.sparkSession, f"contributions-{name}"))


def _contracted(links: DataFrame, by: DataFrame) -> DataFrame:
    """``links`` between the components of ``by`` (``src, dst``), without repeats and loops."""
    labels = _save(label_of(connected_components(by)), "labels")
    links = replace_ends(links, ("a", "b"), labels, "component_id").where("a <> b")
    return _save(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "number").distinct(), "links")


def _numbered(links: DataFrame) -> DataFrame:
    """The same links between nodes numbered from 0, so that numbers can be doubled."""
    nodes = links.select(F.explode(F.array("a", "b")).alias("__node")).distinct()
    return replace_ends(links, ("a", "b"), _save(nodes.withColumn("id", F.monotonically_increasing_id()), "nodes"), "id")


def group_contributions(links: DataFrame, group: Column | str) -> DataFrame:
    """Rate every group of links: ``group, pairs, sole_pairs, extra_components``.

    ``links`` needs ``src`` and ``dst``; rows with a null end and loops are left
    out, and all rows between the same two ids are one pair.  ``pairs`` counts
    those that the group reports and ``sole_pairs`` those that no other row
    does, rows without a group included.  ``extra_components`` tells by how
    many the number of components grows without the group.
    """
    group = F.col(group) if isinstance(group, str) else group
    reports = links.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), group.alias("group")).distinct()
    reports = _save(reports, "reports")
    pairs = reports.groupBy("a", "b").agg(F.count(F.lit(1)).alias("groups"), F.min("group").alias("group"))
    pairs = _save(pairs.withColumn("sole", (F.col("groups") == 1) & F.col("group").isNotNull()), "pairs")
    sole = pairs.where("sole").groupBy("group").agg(F.count(F.lit(1)).alias("sole_pairs"))
    # One row per group from here on.
    sole = _save(sole.withColumn("number", F.row_number().over(Window.orderBy("group")) - 1), "groups")

    rest = attach(pairs.where("sole").select("a", "b", "group"), "group", sole.select(F.col("group").alias("__group"), "number"), "__group")
    rest = _contracted(rest, pairs.where("not sole").select(F.col("a").alias("src"), F.col("b").alias("dst")))
    for bit in reversed(range(max(sole.count() - 1, 0).bit_length())):
        # Every node has a copy for each half. A link stays in its own half and contracts the other.
        half = F.shiftright("number", bit).bitwiseAND(1)
        rest = _save(_numbered(rest), "numbered")
        by = rest.select((F.col("a") * 2 + 1 - half).alias("src"), (F.col("b") * 2 + 1 - half).alias("dst"))
        rest = _contracted(rest.withColumns({end: F.col(end) * 2 + half for end in ("a", "b")}), by)

    # Now no two groups share a node, and each link that joins two components is one that only its group joins.
    labels = label_of(connected_components(rest.select(F.col("a").alias("src"), F.col("b").alias("dst")))).where("__node <> component_id")
    joined = rest.select(F.explode(F.array("a", "b")).alias("__node"), "number").distinct().join(labels, "__node")
    extra = joined.groupBy("number").agg(F.count(F.lit(1)).alias("extra_components"))
    counts = reports.where("group is not null").groupBy("group").agg(F.count(F.lit(1)).alias("pairs"))
    return counts.join(sole, "group", "left").join(extra, "number", "left").select(
        "group", "pairs", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("sole_pairs", "extra_components"))
    )
