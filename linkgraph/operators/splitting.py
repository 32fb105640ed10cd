"""Breaking up clusters that are too large to be true.

A cluster above the limit loses its weakest links, all of one score at a time,
until its parts are small enough.  Seen from the other end, links are added from
the strongest down and a cluster stops growing before the score at which it
would become too large.  The merges of that one pass tell where each cluster
stops, so the number of different scores doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph import storage
from linkgraph.operators.components import connected_components
from linkgraph.operators.graph import vertices
from linkgraph.operators.merge_forest import merge_order
from linkgraph.operators.tagging import attach
from linkgraph.plans.tables import write_table


def split_oversized(edges: DataFrame, limit: int = 50) -> DataFrame:
    """Clusters of at most ``limit`` nodes: ``node, cluster_id, cluster_size``.

    ``edges`` needs ``src``, ``dst`` and ``score``.  Links without a score
    (null or NaN) are the weakest.  Clusters that are small enough with all their
    links stay whole.  A row with one null end only declares the other end.
    """
    spark = edges.sparkSession
    unscored = F.col("score").isNull() | F.isnan("score")
    # Subtracting from 0.0 makes -0.0 and 0.0 one score.
    level = F.struct(unscored.alias("unscored"), (F.lit(0.0) - F.when(unscored, 0.0).otherwise(F.col("score"))).alias("order"))
    links = edges.where("src <> dst").groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).agg(F.min(level).alias("level"))
    merges = merge_order(links.select("src", "dst", F.struct("level", "src", "dst").alias("rank"))).links
    merges = merges.select(F.col("rank.level").alias("level"), "left_id", "right_id", "left_size", "right_size")
    merges = write_table(merges, storage.new_work_dir(spark, "split-merges"))

    size = F.col("left_size") + F.col("right_size")
    within = merges.where(size <= limit).select("level", F.col("left_id").alias("src"), F.col("right_id").alias("dst"))
    grown = connected_components(within).select(F.col("node").alias("__node"), F.col("component_id").alias("grown"))
    sides = F.array(*(F.struct(F.col(f"{s}_id").alias("grown"), F.col(f"{s}_size").alias("size"), F.col("level").alias("stop")) for s in ("left", "right")))
    # Each cluster within the limit is one side of a single merge that goes beyond it, or of none.
    stops = merges.where(size > limit).select(F.inline(sides)).where(F.col("size") <= limit).select("grown", "stop")
    # Links of the score at which it stops are taken out together, those inside the cluster too.
    kept = attach(within, "src", grown, "__node").join(stops, "grown", "left").where("stop is null or level < stop")
    alone = vertices(edges).select(F.col("node").alias("src"), F.col("node").alias("dst"))
    clusters = connected_components(kept.select("src", "dst").unionByName(alone)).withColumnRenamed("component_id", "cluster_id")
    return clusters.withColumn("cluster_size", F.count(F.lit(1)).over(Window.partitionBy("cluster_id")))
