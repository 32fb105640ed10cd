"""Keeping a labels table current: incremental merges and resumable runs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph import storage
from linkgraph.operators.components import connected_components
from linkgraph.operators.incremental import (
    apply_changes,
    extend_labels,
    keep_largest_ids,
    label_changes,
    withdrawn_changes,
)
from linkgraph.plans.comparisons import event_edges
from linkgraph.plans.sql_parts import labels_cte
from linkgraph.plans.tables import link_edges, output_folder, write_table


def incremental_label_merge_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fold the link events into the link graph's labels table.

    Writes the labels table of link_edges (version 1), computes the new
    labels by extending it with the events, and writes the merged table
    (version 2: changed nodes updated, new nodes inserted).  Returns the
    changed and new rows: node, component_id, previous_id.
    """
    folder = output_folder(spark, "labels", output)
    old = write_table(connected_components(link_edges(spark, tables)), f"{folder}/v1")
    new = extend_labels(old, event_edges(spark, tables))
    changes = write_table(label_changes(old, new), f"{folder}/changes")
    write_table(apply_changes(old, changes), f"{folder}/v2")
    return changes


def withdraw_match_rule_job(
    spark: SparkSession, tables: str, output: str | None = None, rule: str = "phone_exact"
) -> DataFrame:
    """Take the links of a faulty match rule out of the graph and relabel what falls apart.

    Writes the labels table before (version 1) and after (version 2) and
    returns the changed rows: node, component_id, previous_id.
    """
    folder = output_folder(spark, "labels", output)
    edges = link_edges(spark, tables)
    old = write_table(connected_components(edges), f"{folder}/v1")
    changes = write_table(withdrawn_changes(old, edges, F.col("rule") == rule), f"{folder}/changes")
    write_table(apply_changes(old, changes), f"{folder}/v2")
    return changes


def persistent_cluster_ids_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Cluster ids after the link events, kept from before wherever possible: node, cluster_id.

    Also writes ``retired``: every id no longer used and the one that replaces it.
    """
    folder = output_folder(spark, "clusters", output)
    old = write_table(connected_components(link_edges(spark, tables)), f"{folder}/before")
    clusters, retired = keep_largest_ids(old, event_edges(spark, tables))
    write_table(retired, f"{folder}/retired")
    return write_table(clusters, f"{folder}/clusters")


def _fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of a table's file names, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(hpath, True)
    parts = []
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def resume_components_job(
    spark: SparkSession, tables: str, work_dir: str | None = None
) -> DataFrame:
    """Label the link graph so that a stopped run resumes where it stopped.

    The working folder is derived from the input's files unless given, so a
    rerun after a lost driver finds the rounds already completed and goes on
    from the last one.  The labels table is written once, complete, under
    ``<work_dir>/labels``.
    """
    source = f"{tables.rstrip('/')}/link_edges.parquet"
    work = work_dir or f"{storage.checkpoint_root(spark)}/linkgraph/resume-{_fingerprint(spark, source)}"
    target = f"{work}/labels"
    if storage.exists(spark, target):
        return spark.read.parquet(target)
    labels = connected_components(
        link_edges(spark, tables), work_dir=f"{work}/rounds", durable_every=1
    )
    return write_table(labels, target)


# Expected-result SQL (DuckDB, over views named like the tables), used by the tests.
INCREMENTAL_LABEL_MERGE_SQL = f"""
WITH RECURSIVE {labels_cte("link_edges", "old")},
{labels_cte("(SELECT src, dst FROM link_edges UNION ALL SELECT src, dst FROM link_events)", "new")}
SELECT n.node, n.component_id, o.component_id AS previous_id
FROM new n LEFT JOIN old o USING (node)
WHERE o.component_id IS DISTINCT FROM n.component_id"""

RESUME_COMPONENTS_SQL = f"WITH RECURSIVE {labels_cte('link_edges')} SELECT node, component_id FROM labels"

WITHDRAW_MATCH_RULE_SQL = f"""
WITH RECURSIVE {labels_cte("link_edges", "old")},
{labels_cte("""(SELECT src, dst FROM link_edges WHERE rule IS DISTINCT FROM 'phone_exact'
  UNION ALL SELECT src, src FROM link_edges UNION ALL SELECT dst, dst FROM link_edges)""", "new")}
SELECT n.node, n.component_id, o.component_id AS previous_id
FROM new n JOIN old o USING (node) WHERE o.component_id <> n.component_id"""

PERSISTENT_CLUSTER_IDS_SQL = f"""
WITH RECURSIVE {labels_cte("link_edges", "old")},
{labels_cte("(SELECT src, dst FROM link_edges UNION ALL SELECT src, dst FROM link_events)", "new")},
sizes AS (SELECT component_id, count(*) AS n FROM old GROUP BY 1),
heirs AS (SELECT n.component_id, arg_min(s.component_id, (-s.n, s.component_id)) AS heir
          FROM sizes s JOIN new n ON n.node = s.component_id GROUP BY 1)
SELECT n.node, coalesce(h.heir, n.component_id)::BIGINT AS cluster_id FROM new n LEFT JOIN heirs h USING (component_id)"""
