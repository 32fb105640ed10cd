"""Cluster exports of older matching systems.

An export lists ``record_ref`` and ``cluster_ref`` as text.  Both are read
as optionally signed decimal integers (surrounding white space and leading
zeros allowed, bigint range); rows where either side is missing or
unreadable are dropped.  A record listed with several clusters keeps the
cluster of its latest row by ``exported_at``, and the smallest of those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions.ids import parse_integer_text


def legacy_labels(
    export: DataFrame,
    record_ref: str = "record_ref",
    cluster_ref: str = "cluster_ref",
    exported_at: str = "exported_at",
) -> DataFrame:
    """A clean labelling ``(node, component_id)`` from a legacy cluster export."""
    parsed = export.select(
        parse_integer_text(F.col(record_ref)).alias("node"),
        parse_integer_text(F.col(cluster_ref)).alias("cluster"),
        F.col(exported_at).alias("exported_at"),
    ).where(F.col("node").isNotNull() & F.col("cluster").isNotNull())
    # Latest export first, then the smallest cluster id: the minimum of
    # (-exported_at, cluster) per record.
    ranked = parsed.select(
        "node",
        F.struct(
            (-F.unix_micros(F.col("exported_at"))).alias("age"), F.col("cluster").alias("cluster")
        ).alias("pick"),
    )
    return ranked.groupBy("node").agg(F.min("pick")["cluster"].alias("component_id"))
