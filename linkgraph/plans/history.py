"""The link graph at successive month ends.

The graph at a month end holds the rows with a non-NULL ``linked_at`` before
the next midnight UTC.  Month-end labels are computed in order, each one
extended from the previous month's labels with only that month's new rows
(``linkgraph.operators.incremental``), so no month re-contracts the whole
history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph import storage
from linkgraph.operators.components import connected_components
from linkgraph.operators.incremental import extend_labels
from linkgraph.plans.sql_parts import labels_cte
from linkgraph.plans.tables import link_edges, write_table

# Month ends of the first half of 2026, reported by the monthly jobs.
MONTH_ENDS = [
    dt.date(2026, 1, 31),
    dt.date(2026, 2, 28),
    dt.date(2026, 3, 31),
    dt.date(2026, 4, 30),
    dt.date(2026, 5, 31),
    dt.date(2026, 6, 30),
]


def _cutoff(day: dt.date) -> dt.datetime:
    """The first instant after ``day``: the next midnight UTC."""
    nxt = day + dt.timedelta(days=1)
    return dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=dt.timezone.utc)


def month_end_labels(edges: DataFrame, month_ends=MONTH_ENDS):
    """Yield (as_of, labels) for every month end, oldest first."""
    stamp = F.col("linked_at")
    labels = None
    previous = None
    for day in month_ends:
        cutoff = F.lit(_cutoff(day))
        if labels is None:
            labels = connected_components(edges.where(stamp < cutoff))
        else:
            fresh = edges.where((stamp >= previous) & (stamp < cutoff)).select("src", "dst")
            labels = extend_labels(labels, fresh)
        # The next month and the caller both read them.
        labels = write_table(labels, storage.new_work_dir(edges.sparkSession, "month-labels"))
        previous = cutoff
        yield day, labels


def component_growth_by_month_job(spark: SparkSession, tables: str) -> DataFrame:
    """Vertices, components and largest component size at every month end."""
    rows = []
    for day, labels in month_end_labels(link_edges(spark, tables)):
        sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("n"))
        stats = sizes.agg(
            F.sum("n").alias("num_nodes"), F.count(F.lit(1)).alias("components"), F.max("n").alias("largest")
        ).first()
        rows.append((day, stats["num_nodes"] or 0, stats["components"], stats["largest"] or 0))
    return spark.createDataFrame(
        rows, "as_of date, num_nodes bigint, components bigint, largest bigint"
    )


def label_history_by_month_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stretches of consecutive month ends over which a vertex keeps one label."""
    snapshots = None
    for day, labels in month_end_labels(link_edges(spark, tables)):
        tagged = labels.select("node", "component_id", F.lit(day).alias("as_of"))
        snapshots = tagged if snapshots is None else snapshots.unionByName(tagged)
    # Each node has at most one row per month end, so these windows stay small.
    by_node = Window.partitionBy("node").orderBy("as_of")
    index = F.months_between(F.col("as_of"), F.lit(MONTH_ENDS[0])).cast("int")
    marked = snapshots.select(
        "node", "component_id", "as_of", index.alias("month"),
        F.lag("component_id").over(by_node).alias("prev_label"),
        F.lag(index).over(by_node).alias("prev_month"),
    )
    starts = (
        ~F.col("prev_label").eqNullSafe(F.col("component_id"))
        | (F.col("prev_month") != F.col("month") - 1)
    )
    runs = marked.withColumn(
        "run", F.sum(F.when(starts, 1).otherwise(0)).over(by_node.rowsBetween(Window.unboundedPreceding, 0))
    )
    return runs.groupBy("node", "run").agg(
        F.first("component_id").alias("component_id"),
        F.min("as_of").alias("valid_from"),
        F.max("as_of").alias("valid_to"),
    ).select("node", "component_id", "valid_from", "valid_to")


# Expected-result SQL (DuckDB, over views named like the tables), used by the tests.
def _month_labels_sql() -> str:
    ctes = []
    selects = []
    for i, day in enumerate(MONTH_ENDS):
        cutoff = _cutoff(day).strftime("%Y-%m-%d %H:%M:%S+00")
        ctes.append(labels_cte(
            f"(SELECT src, dst FROM link_edges WHERE linked_at < TIMESTAMPTZ '{cutoff}')", f"m{i}"
        ))
        selects.append(f"SELECT DATE '{day.isoformat()}' AS as_of, node, component_id FROM m{i}")
    return ",".join(ctes) + ",\nsnap AS (" + "\nUNION ALL ".join(selects) + ")"


COMPONENT_GROWTH_BY_MONTH_SQL = f"""
WITH RECURSIVE {_month_labels_sql()},
sizes AS (SELECT as_of, component_id, count(*) AS n FROM snap GROUP BY 1, 2)
SELECT as_of, sum(n)::BIGINT AS num_nodes, count(*)::BIGINT AS components, max(n)::BIGINT AS largest
FROM sizes GROUP BY as_of"""

LABEL_HISTORY_BY_MONTH_SQL = f"""
WITH RECURSIVE {_month_labels_sql()},
idx AS (SELECT *, (year(as_of) * 12 + month(as_of)) AS mi FROM snap),
marked AS (SELECT *, CASE WHEN lag(component_id) OVER w IS DISTINCT FROM component_id
                            OR lag(mi) OVER w <> mi - 1 OR lag(mi) OVER w IS NULL THEN 1 ELSE 0 END AS st
           FROM idx WINDOW w AS (PARTITION BY node ORDER BY as_of)),
runs AS (SELECT *, sum(st) OVER (PARTITION BY node ORDER BY as_of) AS run FROM marked)
SELECT node, min(component_id) AS component_id, min(as_of) AS valid_from, max(as_of) AS valid_to
FROM runs GROUP BY node, run"""
