"""Entities across all sources of links, and the matches that the linking missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators.components import connected_components
from linkgraph.plans.records import CONTACT_KEYS_CTE, UNKNOWN_CUSTOMER, cluster_sizes, contact_keys, records_table
from linkgraph.plans.sql_parts import labels_cte
from linkgraph.plans.streams import link_events
from linkgraph.plans.tables import link_edges, output_folder, write_table
from linkgraph.plans.text import PARSED_LINES_CTE, edge_text
from linkgraph.sources.edge_text import parse_edge_lines


def entity_of_records(records: DataFrame, links: DataFrame, placeholder: int = UNKNOWN_CUSTOMER) -> DataFrame:
    """``record_id, cluster_id``: the smallest id that links join to each record, its own if none does.

    Links to ``placeholder`` say nothing about who two records are and join nothing.
    """
    telling = links.where((F.col("src") != placeholder) & (F.col("dst") != placeholder)).select("src", "dst")
    labels = connected_components(telling).withColumnRenamed("node", "record_id")
    ids = records.select(F.col("record_id").cast("bigint").alias("record_id"))
    return ids.join(labels, "record_id", "left").select("record_id", F.coalesce("component_id", "record_id").alias("cluster_id"))


def resolve_entities_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Build the entity table from the edge table, the link events and the edge-list text at once.

    Writes ``entities`` (``record_id, entity_id, entity_size``) and, for the text
    lines that are no edge, ``quarantine`` (``file_name, line_no, error``).
    """
    folder = output_folder(spark, "resolve_entities", output)
    lines = parse_edge_lines(edge_text(spark, tables))
    write_table(lines.where("error is not null").select("file_name", "line_no", "error"), f"{folder}/quarantine")
    links = link_edges(spark, tables).select("src", "dst")
    links = links.unionByName(link_events(spark, tables).select("src", "dst"))
    links = links.unionByName(lines.where("error is null").select("src", "dst"))
    entities = cluster_sizes(entity_of_records(records_table(spark, tables), links))
    entities = entities.withColumnsRenamed({"cluster_id": "entity_id", "cluster_size": "entity_size"})
    return write_table(entities, f"{folder}/entities")


def missed_matches(records: DataFrame, links: DataFrame) -> DataFrame:
    """Emails and phone numbers that records of different clusters share.

    ``key_kind, key_value, num_records, num_clusters``.  Holders are counted per key and
    cluster first, so a number that a third of all records share burdens no task.
    """
    held = contact_keys(records).join(entity_of_records(records, links).distinct(), "record_id")
    per_cluster = held.groupBy("key_kind", "key", "cluster_id").agg(F.count(F.lit(1)).alias("holders"))
    return per_cluster.groupBy("key_kind", F.col("key").alias("key_value")).agg(
        F.sum("holders").alias("num_records"), F.count(F.lit(1)).alias("num_clusters")
    ).where("num_clusters >= 2")


def missed_matches_job(spark: SparkSession, tables: str) -> DataFrame:
    """Contact data shared across the clusters of the edge table."""
    return missed_matches(records_table(spark, tables), link_edges(spark, tables))


# Expected-result SQL (DuckDB, over views named like the tables), used by the tests.
def _entities_cte(links: str) -> str:
    telling = f"(SELECT src, dst FROM {links} AS x WHERE src <> {UNKNOWN_CUSTOMER} AND dst <> {UNKNOWN_CUSTOMER})"
    return f"""
{labels_cte(telling)},
entities AS (SELECT r.record_id, coalesce(l.component_id, r.record_id)::BIGINT AS entity_id
             FROM records r LEFT JOIN labels l ON l.node = r.record_id)"""


_ALL_LINKS = """(SELECT src, dst FROM link_edges UNION ALL SELECT src, dst FROM link_events
                 UNION ALL SELECT src, dst FROM lines WHERE error IS NULL)"""

RESOLVE_ENTITIES_SQL = f"""
WITH RECURSIVE {PARSED_LINES_CTE}, {_entities_cte(_ALL_LINKS)}
SELECT record_id, entity_id, count(*) OVER (PARTITION BY entity_id)::BIGINT AS entity_size FROM entities"""

MISSED_MATCHES_SQL = f"""
WITH RECURSIVE {CONTACT_KEYS_CTE}, {_entities_cte("link_edges")}
SELECT k.key_kind, k.key AS key_value, count(DISTINCT k.record_id)::BIGINT AS num_records,
       count(DISTINCT e.entity_id)::BIGINT AS num_clusters
FROM keys k JOIN entities e USING (record_id) GROUP BY 1, 2 HAVING count(DISTINCT e.entity_id) >= 2"""
