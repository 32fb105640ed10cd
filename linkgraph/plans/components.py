"""Reports over the components of the link graph.

All of them start from the labels of ``link_edges`` (star contraction) and
stay distributed: sizes are grouped aggregations combined map-side, and rows
are tagged with their component by a join whose hot keys are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph import storage
from linkgraph.operators.components import connected_components
from linkgraph.operators.tagging import attach, label_of
from linkgraph.plans.propagation import link_labels
from linkgraph.plans.sql_parts import labels_cte
from linkgraph.plans.tables import link_edges, write_table
from linkgraph.sources.edges import as_node_id


def component_sizes(labels: DataFrame) -> DataFrame:
    """component_id, num_nodes for every component of a labelling."""
    return labels.groupBy("component_id").agg(F.count(F.lit(1)).cast("bigint").alias("num_nodes"))


def component_sizes_job(spark: SparkSession, tables: str) -> DataFrame:
    return component_sizes(link_labels(spark, tables))


def component_size_histogram_job(spark: SparkSession, tables: str) -> DataFrame:
    sizes = component_sizes(link_labels(spark, tables))
    return sizes.groupBy("num_nodes").agg(F.count(F.lit(1)).cast("bigint").alias("components"))


def largest_components(labels: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` largest components: rank, component_id, num_nodes (ties by id)."""
    best = (
        component_sizes(labels)
        .orderBy(F.desc("num_nodes"), F.asc("component_id"))
        .limit(top)
    )
    # At most ``top`` rows remain, so a global window is cheap here.
    order = Window.orderBy(F.desc("num_nodes"), F.asc("component_id"))
    return best.select(
        F.row_number().over(order).cast("bigint").alias("rank"), "component_id", "num_nodes"
    )


def largest_components_job(spark: SparkSession, tables: str) -> DataFrame:
    return largest_components(link_labels(spark, tables), top=10)


def giant_component_share_job(spark: SparkSession, tables: str) -> DataFrame:
    """The largest component, its size and its share of all vertices."""
    labels = link_labels(spark, tables)
    total = labels.count()
    top = largest_components(labels, top=1)
    return top.select(
        "component_id",
        "num_nodes",
        F.lit(total).cast("bigint").alias("total_nodes"),
        (F.col("num_nodes") / F.lit(total)).cast("double").alias("share"),
    )


def tag_rows(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Every edge row with the component of its non-NULL end(s) (NULL if none)."""
    return attach(edges, F.coalesce(F.col("src"), F.col("dst")), label_of(labels), "__node")


def edges_by_component_job(spark: SparkSession, tables: str) -> DataFrame:
    edges = link_edges(spark, tables)
    rows = edges.select(
        "edge_id", as_node_id(edges, "src").alias("src"), as_node_id(edges, "dst").alias("dst")
    )
    labels = connected_components(edges)
    return tag_rows(rows, labels).select("edge_id", "src", "dst", "component_id")


def component_edge_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Vertices, distinct links, raw rows and density of every component."""
    edges = link_edges(spark, tables)
    labels = connected_components(edges)
    sizes = component_sizes(labels)
    rows = (
        tag_rows(edges.select("src", "dst"), labels)
        .where(F.col("component_id").isNotNull())
        .groupBy("component_id")
        .agg(F.count(F.lit(1)).alias("num_rows"))
    )
    links = (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .distinct()
    )
    pairs = (
        attach(links, "a", label_of(labels), "__node")
        .groupBy("component_id")
        .agg(F.count(F.lit(1)).alias("num_pairs"))
    )
    n = F.col("num_nodes")
    return (
        sizes.join(pairs, "component_id", "left")
        .join(rows, "component_id", "left")
        .select(
            "component_id",
            "num_nodes",
            F.coalesce("num_pairs", F.lit(0)).cast("bigint").alias("num_pairs"),
            F.coalesce("num_rows", F.lit(0)).cast("bigint").alias("num_rows"),
            F.when(n > 1, F.coalesce("num_pairs", F.lit(0)) / (n.cast("double") * (n - 1) / 2))
            .cast("double")
            .alias("density"),
        )
    )


def component_time_span_job(spark: SparkSession, tables: str) -> DataFrame:
    """First and last linked_at and the row count of every component."""
    edges = link_edges(spark, tables)
    labels = connected_components(edges)
    tagged = tag_rows(edges.select("src", "dst", "linked_at"), labels)
    return (
        tagged.where(F.col("component_id").isNotNull())
        .groupBy("component_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("num_rows"),
            F.min("linked_at").alias("first_linked_at"),
            F.max("linked_at").alias("last_linked_at"),
        )
    )


def high_score_components_job(spark: SparkSession, tables: str, min_score: float = 0.9) -> DataFrame:
    """Components using only rows with score >= 0.9."""
    edges = link_edges(spark, tables).where(F.col("score") >= F.lit(min_score))
    return connected_components(edges)


# Members per chunk of a component's member list.
CHUNK_ROWS = 100_000


def component_member_chunks(labels: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Every component's member ids, ascending, in chunks of about ``chunk_rows``.

    The (component_id, node) pairs are range-partitioned (on sampled
    bounds) into slices of about ``chunk_rows`` rows, so a chunk is one contiguous slice of one
    component and no task ever holds a whole large component.  The pieces are
    written once and numbered from a small table of the components that span
    several slices, so the lists never move again.  Rows: component_id,
    chunk (0, 1, ... in node order), members.
    """
    total = labels.count()
    slices = max(1, -(-total // chunk_rows))
    ranged = labels.repartitionByRange(slices, "component_id", "node")
    pieces = ranged.groupBy(F.spark_partition_id().alias("slice"), "component_id").agg(
        F.sort_array(F.collect_list("node")).alias("members")
    )
    pieces = write_table(pieces, storage.new_work_dir(labels.sparkSession, "member-chunks"))
    # Only a component that crosses a border of slices is in here, so there are fewer than slices.
    spanning = (
        pieces.groupBy("component_id")
        .agg(F.min("slice").alias("first"), F.max("slice").alias("last"))
        .where("first < last")
    )
    # Slices follow each other without gaps inside a component.
    chunk = F.coalesce(F.col("slice") - F.col("first"), F.lit(0)).cast("bigint")
    return pieces.join(F.broadcast(spanning), "component_id", "left").select(
        "component_id", chunk.alias("chunk"), "members"
    )


def component_member_chunks_job(spark: SparkSession, tables: str) -> DataFrame:
    return component_member_chunks(link_labels(spark, tables))


# Expected-result SQL (DuckDB, over views named like the tables), used by the tests.
_LABELS = labels_cte("link_edges")

COMPONENT_SIZES_SQL = f"""
WITH RECURSIVE {_LABELS}
SELECT component_id, count(*)::BIGINT AS num_nodes FROM labels GROUP BY component_id"""

COMPONENT_SIZE_HISTOGRAM_SQL = f"""
WITH RECURSIVE {_LABELS},
sizes AS (SELECT component_id, count(*) AS n FROM labels GROUP BY component_id)
SELECT n::BIGINT AS num_nodes, count(*)::BIGINT AS components FROM sizes GROUP BY n"""

LARGEST_COMPONENTS_SQL = f"""
WITH RECURSIVE {_LABELS},
sizes AS (SELECT component_id, count(*)::BIGINT AS num_nodes FROM labels GROUP BY component_id)
SELECT row_number() OVER (ORDER BY num_nodes DESC, component_id)::BIGINT AS rank,
       component_id, num_nodes
FROM sizes ORDER BY num_nodes DESC, component_id LIMIT 10"""

GIANT_COMPONENT_SHARE_SQL = f"""
WITH RECURSIVE {_LABELS},
sizes AS (SELECT component_id, count(*)::BIGINT AS num_nodes FROM labels GROUP BY component_id),
top AS (SELECT * FROM sizes ORDER BY num_nodes DESC, component_id LIMIT 1)
SELECT component_id, num_nodes, (SELECT count(*) FROM labels)::BIGINT AS total_nodes,
       num_nodes / (SELECT count(*) FROM labels)::DOUBLE AS share FROM top"""

EDGES_BY_COMPONENT_SQL = f"""
WITH RECURSIVE {_LABELS}
SELECT e.edge_id, e.src, e.dst, l.component_id
FROM link_edges e LEFT JOIN labels l ON l.node = coalesce(e.src, e.dst)"""

COMPONENT_EDGE_COUNTS_SQL = f"""
WITH RECURSIVE {_LABELS},
sizes AS (SELECT component_id, count(*) AS n FROM labels GROUP BY component_id),
pairs AS (SELECT l.component_id, count(*) AS p FROM (
            SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM link_edges
            WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst) q
          JOIN labels l ON l.node = q.a GROUP BY 1),
rws AS (SELECT l.component_id, count(*) AS r FROM link_edges e
        JOIN labels l ON l.node = coalesce(e.src, e.dst) GROUP BY 1)
SELECT s.component_id, s.n::BIGINT AS num_nodes, coalesce(p.p, 0)::BIGINT AS num_pairs,
       coalesce(r.r, 0)::BIGINT AS num_rows,
       CASE WHEN s.n > 1 THEN coalesce(p.p, 0) / (s.n * (s.n - 1) / 2.0) END::DOUBLE AS density
FROM sizes s LEFT JOIN pairs p USING (component_id) LEFT JOIN rws r USING (component_id)"""

COMPONENT_TIME_SPAN_SQL = f"""
WITH RECURSIVE {_LABELS}
SELECT l.component_id, count(*)::BIGINT AS num_rows, min(e.linked_at) AS first_linked_at,
       max(e.linked_at) AS last_linked_at
FROM link_edges e JOIN labels l ON l.node = coalesce(e.src, e.dst) GROUP BY 1"""

HIGH_SCORE_COMPONENTS_SQL = f"""
WITH RECURSIVE {labels_cte("(SELECT src, dst FROM link_edges WHERE score >= 0.9)")}
SELECT node, component_id FROM labels"""
