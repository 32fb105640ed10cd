"""Record-level jobs: clusters of records, isolated records, shared contact keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions.keys import email_key, phone_key
from linkgraph.operators.components import connected_components
from linkgraph.operators.tagging import attach
from linkgraph.plans.propagation import link_labels
from linkgraph.plans.sql_parts import labels_cte
from linkgraph.plans.tables import link_edges, output_folder, read_table, write_table
from linkgraph.sources.edges import with_vertices


def records_table(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "records")


def with_vertices_job(spark: SparkSession, tables: str) -> DataFrame:
    """Edge rows plus a loop for every record."""
    return with_vertices(link_edges(spark, tables), records_table(spark, tables))


#: The "unknown customer" record: links to it say nothing about who two records are.
UNKNOWN_CUSTOMER = 1099511627776


def golden_records(records: DataFrame, edges: DataFrame, placeholder: int = UNKNOWN_CUSTOMER) -> DataFrame:
    """One record per entity with the best known contact data.

    Records joined by links, other than through ``placeholder``, are one entity,
    named by the smallest id in it.  Email and phone come from the latest record
    that has a usable one.  Every field is aggregated on its own before the
    shuffle, so an entity may have any number of records.
    """
    labels = connected_components(edges.where((F.col("src") != placeholder) & (F.col("dst") != placeholder)))
    merged = records.join(labels.withColumnRenamed("node", "record_id"), "record_id", "left")
    newest = [(-F.unix_micros("created_at")).alias("age"), F.col("record_id")]

    def latest(value):
        return F.min(F.when(value.isNotNull(), F.struct(*newest, value.alias("value"))))["value"]

    source = F.lower(F.regexp_replace("source_system", r"(?U)^\s+|\s+$", ""))
    return merged.groupBy(F.coalesce("component_id", "record_id").alias("entity_id")).agg(
        F.count(F.lit(1)).alias("num_records"),
        F.array_sort(F.collect_set(source)).alias("sources"),
        F.min("created_at").alias("first_created_at"),
        latest(email_key(F.col("email"))).alias("email"),
        latest(phone_key(F.col("phone"))).alias("phone"),
    )


def golden_records_job(spark: SparkSession, tables: str) -> DataFrame:
    """The linked records of each customer merged into one."""
    return golden_records(records_table(spark, tables), link_edges(spark, tables))


def cluster_sizes(record_labels: DataFrame) -> DataFrame:
    """record_id, cluster_id, cluster_size = records sharing the cluster."""
    sizes = record_labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return attach(
        record_labels, "cluster_id", sizes.withColumnRenamed("cluster_id", "__cid"), "__cid",
        how="inner",
    ).select("record_id", "cluster_id", F.col("cluster_size").cast("bigint").alias("cluster_size"))


def record_labels(spark: SparkSession, tables: str) -> DataFrame:
    """record_id, cluster_id for every record (unlinked records alone)."""
    records = records_table(spark, tables)
    labels = connected_components(with_vertices(link_edges(spark, tables), records))
    ids = records.select(F.col("record_id").cast("bigint").alias("node"))
    return ids.join(labels, "node", "inner").select(
        F.col("node").alias("record_id"), F.col("component_id").alias("cluster_id")
    )


def record_clusters_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the record-to-cluster table: record_id, cluster_id, cluster_size."""
    clusters = cluster_sizes(record_labels(spark, tables))
    return write_table(clusters, output_folder(spark, "record_clusters", output))


def cross_source_clusters_job(spark: SparkSession, tables: str) -> DataFrame:
    """Clusters whose records come from two or more (normalised) source systems."""
    records = records_table(spark, tables).select(
        "record_id",
        F.lower(F.regexp_replace("source_system", r"^\s+|\s+$", "")).alias("source"),
    )
    clusters = record_labels(spark, tables)
    tagged = clusters.join(records, "record_id", "inner")
    return (
        tagged.groupBy("cluster_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("num_records"),
            F.count_distinct("source").cast("bigint").alias("num_sources"),
        )
        .where(F.col("num_sources") >= 2)
    )


def isolated_records_job(spark: SparkSession, tables: str) -> DataFrame:
    """Records no row links to a different id; in_graph tells if they are still a vertex."""
    edges = link_edges(spark, tables)
    linked = F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    ends = (
        edges.select(F.explode(F.array("src", "dst")).alias("node"), linked.alias("linked"))
        .where(F.col("node").isNotNull())
        .groupBy("node")
        .agg(F.bool_or("linked").alias("linked"))
    )
    records = records_table(spark, tables).select(F.col("record_id").cast("bigint").alias("node"))
    return (
        records.join(ends, "node", "left")
        .where(~F.coalesce(F.col("linked"), F.lit(False)))
        .select(F.col("node").alias("record_id"), F.col("linked").isNotNull().alias("in_graph"))
    )


def contact_keys(records: DataFrame) -> DataFrame:
    """record_id, key_kind ('email' or 'phone'), key for every usable contact value."""
    return (
        records.select(
            "record_id",
            F.inline(
                F.array(
                    F.struct(F.lit("email").alias("key_kind"), email_key(F.col("email")).alias("key")),
                    F.struct(F.lit("phone").alias("key_kind"), phone_key(F.col("phone")).alias("key")),
                )
            ),
        )
        .where(F.col("key").isNotNull())
        .distinct()
    )


def shared_value_links_job(spark: SparkSession, tables: str) -> DataFrame:
    """One row per record and key kind whose key another record also holds.

    anchor_id is the smallest record holding the key; the (record, anchor)
    rows form stars, so they are the links that cluster records by shared
    values without emitting every pair of holders.
    """
    keys = contact_keys(records_table(spark, tables))
    per_key = keys.groupBy("key_kind", "key").agg(
        F.min("record_id").alias("anchor_id"), F.count(F.lit(1)).alias("holders")
    ).where(F.col("holders") >= 2)
    # A shared value (a family email, a switchboard phone) can be held by very
    # many records, so the per-key rows are attached with hot keys split off.
    keyed = per_key.select(
        F.concat_ws("\u0001", "key_kind", "key").alias("__kk"), "anchor_id", "holders"
    )
    joined = attach(keys, F.concat_ws("\u0001", "key_kind", "key"), keyed, "__kk", how="inner")
    return joined.select(
        F.col("record_id").cast("bigint").alias("record_id"),
        "key_kind",
        F.col("anchor_id").cast("bigint").alias("anchor_id"),
        F.col("holders").cast("bigint").alias("holders"),
    )


def shared_value_clusters_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Cluster records through chains of shared emails or phones; write the table."""
    records = records_table(spark, tables)
    anchors = shared_value_links_job(spark, tables)
    edges = anchors.select(F.col("record_id").alias("src"), F.col("anchor_id").alias("dst"))
    labels = connected_components(with_vertices(edges, records))
    clusters = records.select(F.col("record_id").cast("bigint").alias("node")).join(
        labels, "node", "inner"
    ).select(F.col("node").alias("record_id"), F.col("component_id").alias("cluster_id"))
    return write_table(cluster_sizes(clusters), output_folder(spark, "shared_value_clusters", output))


def same_component_lookup_job(spark: SparkSession, tables: str) -> DataFrame:
    """Answer every request: are left_id and right_id linked in the link graph?"""
    queries = read_table(spark, tables, "link_queries")
    labels = link_labels(spark, tables)
    return answer_lookups(queries, labels)


def answer_lookups(queries: DataFrame, labels: DataFrame) -> DataFrame:
    left = labels.select(F.col("node").alias("__l"), F.col("component_id").alias("left_label"))
    right = labels.select(F.col("node").alias("__r"), F.col("component_id").alias("right_label"))
    tagged = attach(queries, "left_id", left, "__l")
    tagged = attach(tagged, "right_id", right, "__r")
    l, r = F.col("left_id"), F.col("right_id")
    linked = (
        F.when(l.isNull() | r.isNull(), F.lit(None).cast("boolean"))
        .when(l == r, F.lit(True))
        .otherwise(F.coalesce(F.col("left_label") == F.col("right_label"), F.lit(False)))
    )
    return tagged.select("query_id", "left_id", "right_id", linked.alias("linked"))


# Expected-result SQL (DuckDB, over views named like the tables), used by the tests.
WITH_VERTICES_SQL = """
SELECT src, dst FROM link_edges UNION ALL SELECT record_id, record_id FROM records"""

_RECORD_LABELS = labels_cte(f"({WITH_VERTICES_SQL})")

_RECORD_CLUSTERS = f"""
rc AS (SELECT r.record_id, l.component_id AS cluster_id FROM records r JOIN labels l ON l.node = r.record_id),
rc_sizes AS (SELECT cluster_id, count(*) AS n FROM rc GROUP BY cluster_id)"""

RECORD_CLUSTERS_SQL = f"""
WITH RECURSIVE {_RECORD_LABELS}, {_RECORD_CLUSTERS}
SELECT rc.record_id, rc.cluster_id, s.n::BIGINT AS cluster_size FROM rc JOIN rc_sizes s USING (cluster_id)"""

CROSS_SOURCE_CLUSTERS_SQL = f"""
WITH RECURSIVE {_RECORD_LABELS}, {_RECORD_CLUSTERS}
SELECT rc.cluster_id, count(*)::BIGINT AS num_records,
       count(DISTINCT lower(trim(r.source_system)))::BIGINT AS num_sources
FROM rc JOIN records r USING (record_id) GROUP BY rc.cluster_id
HAVING count(DISTINCT lower(trim(r.source_system))) >= 2"""

ISOLATED_RECORDS_SQL = """
SELECT r.record_id,
       EXISTS (SELECT 1 FROM link_edges e WHERE e.src = r.record_id OR e.dst = r.record_id) AS in_graph
FROM records r
WHERE NOT EXISTS (SELECT 1 FROM link_edges e WHERE e.src <> e.dst
                  AND (e.src = r.record_id OR e.dst = r.record_id))"""

CONTACT_KEYS_CTE = """
keys AS (
  SELECT DISTINCT record_id, kind AS key_kind, k AS key FROM (
    SELECT record_id, 'email' AS kind,
           CASE WHEN lower(trim(email)) NOT IN ('', 'unknown@mail.invalid') THEN lower(trim(email)) END AS k
    FROM records
    UNION ALL
    SELECT record_id, 'phone',
           CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10
                 AND right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) <> '0000000000'
                THEN right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) END
    FROM records) WHERE k IS NOT NULL),
per_key AS (SELECT key_kind, key, min(record_id) AS anchor_id, count(*) AS holders
            FROM keys GROUP BY 1, 2 HAVING count(*) >= 2),
shared AS (SELECT k.record_id::BIGINT AS record_id, k.key_kind, p.anchor_id::BIGINT AS anchor_id,
                  p.holders::BIGINT AS holders FROM keys k JOIN per_key p USING (key_kind, key))"""

SHARED_VALUE_LINKS_SQL = f"WITH {CONTACT_KEYS_CTE} SELECT record_id, key_kind, anchor_id, holders FROM shared"

SHARED_VALUE_CLUSTERS_SQL = f"""
WITH RECURSIVE {CONTACT_KEYS_CTE},
{labels_cte("(SELECT record_id AS src, anchor_id AS dst FROM shared UNION ALL SELECT record_id, record_id FROM records)")},
{_RECORD_CLUSTERS}
SELECT rc.record_id, rc.cluster_id, s.n::BIGINT AS cluster_size FROM rc JOIN rc_sizes s USING (cluster_id)"""

SAME_COMPONENT_LOOKUP_SQL = f"""
WITH RECURSIVE {labels_cte("link_edges")}
SELECT q.query_id, q.left_id, q.right_id,
       CASE WHEN q.left_id IS NULL OR q.right_id IS NULL THEN NULL
            WHEN q.left_id = q.right_id THEN true
            ELSE coalesce(a.component_id = b.component_id, false) END AS linked
FROM link_queries q LEFT JOIN labels a ON a.node = q.left_id LEFT JOIN labels b ON b.node = q.right_id"""

GOLDEN_RECORDS_SQL = f"""
WITH RECURSIVE {labels_cte("(SELECT src, dst FROM link_edges WHERE src <> 1099511627776 AND dst <> 1099511627776)")},
r AS (SELECT coalesce(l.component_id, r.record_id)::BIGINT AS entity_id, r.record_id, r.created_at,
             lower(trim(r.source_system)) AS source,
             nullif(nullif(lower(trim(r.email)), ''), 'unknown@mail.invalid') AS email,
             regexp_replace(r.phone, '[^0-9]', '', 'g') AS digits
      FROM records r LEFT JOIN labels l ON l.node = r.record_id),
p AS (SELECT *, CASE WHEN length(digits) >= 10 THEN nullif(right(digits, 10), '0000000000') END AS phone FROM r)
SELECT entity_id, count(*)::BIGINT AS num_records, list_sort(list(DISTINCT source)) AS sources,
       min(created_at) AS first_created_at,
       arg_min(email, (-epoch_us(created_at), record_id, email)) FILTER (WHERE email IS NOT NULL) AS email,
       arg_min(phone, (-epoch_us(created_at), record_id, phone)) FILTER (WHERE phone IS NOT NULL) AS phone
FROM p GROUP BY entity_id"""
