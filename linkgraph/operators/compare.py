"""Comparing labellings.

A labelling is a DataFrame ``(node, component_id)`` with one row per node.
Two labellings agree only when the ids are equal, not merely the grouping.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_components(left: DataFrame, right: DataFrame) -> DataFrame:
    """Nodes labelled on one side only or with different ids: node, left_id, right_id."""
    lhs = left.select(F.col("node").cast("bigint").alias("node"),
                      F.col("component_id").cast("bigint").alias("left_id"))
    rhs = right.select(F.col("node").cast("bigint").alias("node"),
                       F.col("component_id").cast("bigint").alias("right_id"))
    return (
        lhs.join(rhs, "node", "full_outer")
        .where(~F.col("left_id").eqNullSafe(F.col("right_id")))
        .select("node", "left_id", "right_id")
    )


def validate_components(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """One row per named pair of labellings: check_name, mismatches, ok."""
    rows = None
    for name, (left, right) in pairs.items():
        counted = diff_components(left, right).agg(F.count(F.lit(1)).alias("mismatches"))
        row = counted.select(
            F.lit(name).alias("check_name"),
            F.col("mismatches").cast("bigint").alias("mismatches"),
            (F.col("mismatches") == 0).alias("ok"),
        )
        rows = row if rows is None else rows.unionByName(row)
    if rows is None:
        raise ValueError("no labellings to compare")
    return rows
