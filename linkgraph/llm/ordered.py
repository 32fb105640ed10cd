"""Numbering the rows of ordered groups without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph import storage
from linkgraph.plans.tables import write_table


def number_rows(rows: DataFrame, group: str, *order) -> DataFrame:
    """Add ``position`` (from 0, by ``order``) and ``size`` of every row's group.

    The rows are sorted over range partitions, which may cut a group anywhere,
    and written; each partition then only needs to know how many rows of its
    groups came before it.  Rows without a group are left out.  Rows that are
    equal in ``order`` follow each other in any order.  The result also has
    ``stretch``: the rows of a group that share it are consecutive and fit in
    one task.
    """
    key = F.col(group)
    ordered = rows.where(key.isNotNull()).repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    # The id counts the rows of a partition from a multiple of 2^33.
    table = ordered.withColumn("position", F.monotonically_increasing_id())
    table = write_table(table, storage.new_work_dir(rows.sparkSession, "ordered"))
    table = table.withColumn("stretch", F.shiftright("position", 33))
    runs = table.groupBy(group, "stretch").agg(F.min("position").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        group, "stretch",
        (F.coalesce(F.sum("__rows").over(earlier), F.lit(0)) - F.col("__first")).alias("__shift"),
        F.sum("__rows").over(whole).alias("size"),
    )
    numbered = table.join(runs, [group, "stretch"])
    return numbered.withColumn("position", F.col("position") + F.col("__shift")).drop("__shift")
