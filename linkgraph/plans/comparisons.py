"""Comparing the link graph's labels with other labellings.

Other labellings are the graph updated with the week of streamed link events,
the graph as of an earlier date, and a legacy system's cluster export.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph import storage
from linkgraph.operators.compare import diff_components, validate_components
from linkgraph.operators.components import connected_components
from linkgraph.operators.incremental import extend_labels
from linkgraph.plans.sql_parts import LEGACY_CTE, labels_cte
from linkgraph.plans.tables import link_edges, read_table, write_table
from linkgraph.sources.legacy import legacy_labels

# The cut-off of the "as of" snapshot compared with the whole edge table.
SNAPSHOT_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def event_edges(spark: SparkSession, tables: str) -> DataFrame:
    """The streamed link events as edge rows (a repeated delivery adds nothing)."""
    return read_table(spark, tables, "link_events").select("src", "dst")


def updated_labels(spark: SparkSession, tables: str, base: DataFrame) -> DataFrame:
    """Labels of link_edges plus all link events, extended from the base labels."""
    return extend_labels(base, event_edges(spark, tables))


def legacy_job(spark: SparkSession, tables: str) -> DataFrame:
    """The legacy export coerced to one integer cluster per record."""
    return legacy_labels(read_table(spark, tables, "legacy_clusters"))


def _written_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Labels of link_edges, written because several steps read them."""
    return write_table(connected_components(link_edges(spark, tables)), storage.new_work_dir(spark, "base-labels"))


def diff_components_job(spark: SparkSession, tables: str) -> DataFrame:
    """Nodes whose label changes when the streamed links are added (node order)."""
    base = _written_labels(spark, tables)
    return diff_components(base, updated_labels(spark, tables, base)).orderBy("node")


def validate_components_job(spark: SparkSession, tables: str) -> DataFrame:
    """Pass/fail of the snapshot against the updated graph and the legacy export."""
    base = _written_labels(spark, tables)
    return validate_components(
        {
            "snapshot_vs_updated": (base, updated_labels(spark, tables, base)),
            "snapshot_vs_legacy": (base, legacy_job(spark, tables)),
        }
    )


def component_changes_since_job(spark: SparkSession, tables: str) -> DataFrame:
    """Nodes labelled differently as of 2026-04-01 than on the whole edge table.

    The later labels extend the earlier ones by the other rows, undated ones included.
    """
    edges = link_edges(spark, tables)
    known = F.coalesce(F.col("linked_at") < F.lit(SNAPSHOT_CUTOFF), F.lit(False))
    earlier = write_table(connected_components(edges.where(known)), storage.new_work_dir(spark, "earlier-labels"))
    return diff_components(earlier, extend_labels(earlier, edges.where(~known).select("src", "dst"))).orderBy("node")


def legacy_label_diff_job(spark: SparkSession, tables: str) -> DataFrame:
    """Records whose legacy cluster differs from their link-graph component."""
    ours = connected_components(link_edges(spark, tables))
    return diff_components(ours, legacy_job(spark, tables)).orderBy("node")


def _both_sides(spark: SparkSession, tables: str) -> DataFrame:
    ours = connected_components(link_edges(spark, tables))
    legacy = legacy_job(spark, tables).withColumnRenamed("component_id", "legacy_id")
    return ours.join(legacy, "node", "inner")


def cluster_overlap_job(spark: SparkSession, tables: str) -> DataFrame:
    """Shared nodes of every (component, legacy cluster) pair."""
    return (
        _both_sides(spark, tables)
        .groupBy("component_id", "legacy_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("nodes"))
    )


def clustering_agreement_job(spark: SparkSession, tables: str) -> DataFrame:
    """Pair counts, precision and recall of our components against the legacy clusters."""
    both = _both_sides(spark, tables)

    def pairs(n):
        n = n.cast("decimal(19,0)")
        return (n * (n - 1)).cast("decimal(38,0)")

    cells = both.groupBy("component_id", "legacy_id").agg(F.count(F.lit(1)).alias("n"))
    ours = cells.groupBy("component_id").agg(F.sum("n").alias("n"))
    theirs = cells.groupBy("legacy_id").agg(F.sum("n").alias("n"))
    nodes, pairs_ours = ours.agg(F.sum("n"), F.sum(pairs(F.col("n")))).first()
    pairs_legacy, pairs_both = (side.agg(F.sum(pairs(F.col("n")))).first()[0] for side in (theirs, cells))
    # Both orders of a pair were counted, in whole numbers.
    nodes = nodes or 0
    pairs_ours, pairs_legacy, pairs_both = (int(n or 0) // 2 for n in (pairs_ours, pairs_legacy, pairs_both))
    row = (
        int(nodes), int(pairs_ours), int(pairs_legacy), int(pairs_both),
        pairs_both / pairs_ours if pairs_ours else None,
        pairs_both / pairs_legacy if pairs_legacy else None,
    )
    return spark.createDataFrame(
        [row],
        "nodes bigint, pairs_ours bigint, pairs_legacy bigint, pairs_both bigint, "
        "precision double, recall double",
    )


# Expected-result SQL (DuckDB, over views named like the tables), used by the tests.
_UPDATED = "(SELECT src, dst FROM link_edges UNION ALL SELECT src, dst FROM link_events)"


def _diff_sql(left: str, right: str) -> str:
    return f"""
SELECT coalesce(l.node, r.node)::BIGINT AS node, l.component_id::BIGINT AS left_id,
       r.component_id::BIGINT AS right_id
FROM {left} l FULL JOIN {right} r ON l.node = r.node
WHERE l.component_id IS DISTINCT FROM r.component_id OR l.node IS NULL OR r.node IS NULL"""


DIFF_COMPONENTS_SQL = f"""
WITH RECURSIVE {labels_cte("link_edges", "lbl")}, {labels_cte(_UPDATED, "upd")}
{_diff_sql("lbl", "upd")} ORDER BY node"""

COMPONENT_CHANGES_SINCE_SQL = f"""
WITH RECURSIVE
{labels_cte("(SELECT src, dst FROM link_edges WHERE linked_at < TIMESTAMPTZ '2026-04-01 00:00:00+00')", "old")},
{labels_cte("link_edges", "lbl")}
{_diff_sql("old", "lbl")} ORDER BY node"""

LEGACY_LABELS_SQL = f"WITH {LEGACY_CTE} SELECT node, component_id FROM legacy"

LEGACY_LABEL_DIFF_SQL = f"""
WITH RECURSIVE {labels_cte("link_edges", "lbl")}, {LEGACY_CTE}
{_diff_sql("lbl", "legacy")} ORDER BY node"""

VALIDATE_COMPONENTS_SQL = f"""
WITH RECURSIVE {labels_cte("link_edges", "lbl")}, {labels_cte(_UPDATED, "upd")}, {LEGACY_CTE},
d1 AS ({_diff_sql("lbl", "upd")}), d2 AS ({_diff_sql("lbl", "legacy")})
SELECT 'snapshot_vs_updated' AS check_name, count(*)::BIGINT AS mismatches, count(*) = 0 AS ok FROM d1
UNION ALL
SELECT 'snapshot_vs_legacy', count(*)::BIGINT, count(*) = 0 FROM d2"""

_BOTH_SIDES = f"""
{labels_cte("link_edges", "lbl")}, {LEGACY_CTE},
both_sides AS (SELECT l.node, l.component_id, g.component_id AS legacy_id
               FROM lbl l JOIN legacy g USING (node))"""

CLUSTER_OVERLAP_SQL = f"""
WITH RECURSIVE {_BOTH_SIDES}
SELECT component_id, legacy_id, count(*)::BIGINT AS nodes FROM both_sides GROUP BY 1, 2"""

CLUSTERING_AGREEMENT_SQL = f"""
WITH RECURSIVE {_BOTH_SIDES},
cells AS (SELECT component_id, legacy_id, count(*) AS n FROM both_sides GROUP BY 1, 2),
ours AS (SELECT sum(n) AS n FROM cells GROUP BY component_id),
theirs AS (SELECT sum(n) AS n FROM cells GROUP BY legacy_id),
t AS (SELECT (SELECT coalesce(sum(n), 0) FROM cells) AS nodes,
             (SELECT coalesce(sum(n * (n - 1) / 2), 0) FROM ours) AS po,
             (SELECT coalesce(sum(n * (n - 1) / 2), 0) FROM theirs) AS pl,
             (SELECT coalesce(sum(n * (n - 1) / 2), 0) FROM cells) AS pb)
SELECT nodes::BIGINT AS nodes, po::BIGINT AS pairs_ours, pl::BIGINT AS pairs_legacy,
       pb::BIGINT AS pairs_both, CASE WHEN po > 0 THEN pb / po END::DOUBLE AS precision,
       CASE WHEN pl > 0 THEN pb / pl END::DOUBLE AS recall FROM t"""
