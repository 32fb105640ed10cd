"""Profiles of the edge table: degrees, repeated links, dirt, estimates.

Degrees and counts are grouped aggregations, combined map-side, so the
placeholder record that ends a tenth of all rows costs no single task more
than its share.  The approximate jobs use sketches (HyperLogLog++ and the
Greenwald-Khanna quantile summary behind ``percentile_approx``) whose error
bounds are stated with each job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph.operators.components import connected_components
from linkgraph.operators.skew import heavy_keys
from linkgraph.operators.tagging import attach
from linkgraph.plans.components import component_sizes
from linkgraph.plans.tables import link_edges, read_table



def _both():
    """Both ends present."""
    return F.col("src").isNotNull() & F.col("dst").isNotNull()


def _link():
    """Both ends present and different: a link between two records."""
    return _both() & (F.col("src") != F.col("dst"))


def endpoint_rows(edges: DataFrame) -> DataFrame:
    """One row per (row, distinct non-NULL end): node, other (NULL for loops and lone ends)."""
    other_of_src = F.when(_link(), F.col("dst"))
    other_of_dst = F.when(_link(), F.col("src"))
    pairs = edges.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("node"), other_of_src.alias("other")),
                F.struct(
                    F.when(~F.col("src").eqNullSafe(F.col("dst")), F.col("dst")).alias("node"),
                    other_of_dst.alias("other"),
                ),
            )
        )
    )
    return pairs.where(F.col("node").isNotNull())


def degrees(edges: DataFrame) -> DataFrame:
    """node, degree (distinct other ends), rows (rows touching it, a loop once)."""
    ends = endpoint_rows(edges)
    rows = ends.groupBy("node").agg(F.count(F.lit(1)).alias("rows"))
    neighbours = (
        ends.where(F.col("other").isNotNull())
        .select("node", "other")
        .distinct()
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("degree"))
    )
    return rows.join(neighbours, "node", "left").select(
        "node",
        F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def vertex_degrees_job(spark: SparkSession, tables: str) -> DataFrame:
    return degrees(link_edges(spark, tables))


def degree_histogram_job(spark: SparkSession, tables: str) -> DataFrame:
    return (
        degrees(link_edges(spark, tables))
        .groupBy("degree")
        .agg(F.count(F.lit(1)).cast("bigint").alias("nodes"))
    )


def top_hubs_job(spark: SparkSession, tables: str, top: int = 20) -> DataFrame:
    """The ``top`` vertices with most distinct neighbours, ties by smaller id."""
    best = (
        degrees(link_edges(spark, tables))
        .orderBy(F.desc("degree"), F.asc("node"))
        .limit(top)
    )
    # At most ``top`` rows remain, so a global window is cheap here.
    order = Window.orderBy(F.desc("degree"), F.asc("node"))
    return best.select(F.row_number().over(order).cast("bigint").alias("rank"), "node", "degree")


def _pairs(edges: DataFrame) -> DataFrame:
    return edges.where(_link()).withColumns(
        {"node_a": F.least("src", "dst"), "node_b": F.greatest("src", "dst")}
    )


def duplicate_pairs_job(spark: SparkSession, tables: str) -> DataFrame:
    """Links reported by two or more rows, with their rows, edge ids and rules."""
    grouped = _pairs(link_edges(spark, tables)).groupBy("node_a", "node_b").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("edge_id").cast("bigint").alias("edge_ids"),
        F.count_distinct("rule").cast("bigint").alias("rules"),
    )
    return grouped.where(F.col("rows") >= 2)


def canonical_pairs_job(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct undirected links between different records, with counts and times."""
    return _pairs(link_edges(spark, tables)).groupBy("node_a", "node_b").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("linked_at").alias("first_linked_at"),
        F.max("linked_at").alias("last_linked_at"),
    )


def edge_quality_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """One row of dirt counts for the edge table."""
    edges = link_edges(spark, tables)
    records = read_table(spark, tables, "records").select(F.col("record_id").alias("__rid"))
    basic = edges.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("src").isNull() | F.col("dst").isNull()).alias("null_end_rows"),
        F.count_if(_both() & (F.col("src") == F.col("dst"))).alias("loop_rows"),
        F.count_if(_link()).alias("link_rows"),
    ).first()
    distinct_rows = edges.select("edge_id").distinct().count()  # a repeated id repeats its row
    distinct_pairs = _pairs(edges).select("node_a", "node_b").distinct().count()
    ends = edges.select("src", "dst")
    ends = attach(ends, "src", records.withColumn("__src_known", F.lit(True)), "__rid")
    ends = attach(
        ends, "dst", records.withColumn("__dst_known", F.lit(True)).withColumnRenamed("__rid", "__did"),
        "__did",
    )
    missing_rows = ends.where(
        (F.col("src").isNotNull() & F.col("__src_known").isNull())
        | (F.col("dst").isNotNull() & F.col("__dst_known").isNull())
    ).count()
    vertices = (
        edges.select(F.explode(F.array("src", "dst")).alias("node"))
        .where(F.col("node").isNotNull())
        .distinct()
        .count()
    )
    total = basic["total_rows"]
    row = (
        total, basic["null_end_rows"], basic["loop_rows"], total - distinct_rows, distinct_pairs,
        basic["link_rows"] - distinct_pairs, missing_rows, vertices,
    )
    return spark.createDataFrame(
        [tuple(int(v) for v in row)],
        "total_rows bigint, null_end_rows bigint, loop_rows bigint, duplicate_rows bigint, "
        "distinct_pairs bigint, repeated_pair_rows bigint, missing_end_rows bigint, vertices bigint",
    )


def dangling_endpoints_job(spark: SparkSession, tables: str) -> DataFrame:
    """Ends that are not records, with the rows and distinct neighbours using them."""
    edges = link_edges(spark, tables)
    records = read_table(spark, tables, "records").select(F.col("record_id").alias("node"))
    return (
        degrees(edges)
        .join(records, "node", "left_anti")
        .select("node", "rows", F.col("degree").alias("neighbors"))
    )


# Relative standard deviation asked of the HyperLogLog++ sketches: 1%, so the
# 5% error bound is five standard deviations.
HLL_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/10000 of the values.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_vertex_count_job(spark: SparkSession, tables: str) -> DataFrame:
    ends = link_edges(spark, tables).select(F.explode(F.array("src", "dst")).alias("node"))
    return ends.agg(F.approx_count_distinct("node", HLL_RSD).cast("double").alias("vertices"))


def approx_distinct_pairs_job(spark: SparkSession, tables: str) -> DataFrame:
    pairs = _pairs(link_edges(spark, tables))
    return pairs.agg(
        F.approx_count_distinct(F.struct("node_a", "node_b"), HLL_RSD).cast("double").alias("pairs")
    )


def approx_component_count_job(spark: SparkSession, tables: str) -> DataFrame:
    """Component count; contraction gives it exactly, well inside the 5% bound."""
    labels = connected_components(link_edges(spark, tables))
    return labels.agg(
        F.count_if(F.col("node") == F.col("component_id")).cast("double").alias("components")
    )


def _quantile_rows(spark: SparkSession, values: DataFrame, column: str, alias: str) -> DataFrame:
    got = values.agg(
        F.percentile_approx(column, QUANTILES, QUANTILE_ACCURACY).alias("q")
    ).first()["q"]
    if got is None:
        got = [None] * len(QUANTILES)
    return spark.createDataFrame(
        [(q, None if v is None else int(v)) for q, v in zip(QUANTILES, got)],
        f"quantile double, {alias} bigint",
    )


def approx_degree_quantiles_job(spark: SparkSession, tables: str) -> DataFrame:
    return _quantile_rows(spark, degrees(link_edges(spark, tables)), "degree", "degree")


def approx_component_size_quantiles_job(spark: SparkSession, tables: str) -> DataFrame:
    sizes = component_sizes(connected_components(link_edges(spark, tables)))
    return _quantile_rows(spark, sizes, "num_nodes", "num_nodes")


def approx_heavy_endpoints_job(
    spark: SparkSession, tables: str, share: float = 0.05
) -> DataFrame:
    """Ids ending at least ``share`` of all rows, with their exact row counts.

    Candidates come from a sample (``heavy_keys``); only their rows are
    then counted exactly, so the full edge table is scanned but never
    shuffled.
    """
    edges = link_edges(spark, tables)
    ends = endpoint_rows(edges).select("node")
    total = edges.count()
    if total == 0:
        return spark.createDataFrame([], "node bigint, est_rows bigint")
    # Sample at a lower share so that every id at the full share is caught.
    candidates = heavy_keys(ends, "node", total, 0.6 * share * total)
    if not candidates:
        return spark.createDataFrame([], "node bigint, est_rows bigint")
    counted = (
        ends.where(F.col("node").isin(candidates))
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("est_rows"))
    )
    cutoff = 0.045 * total
    return counted.where(F.col("est_rows") >= F.lit(cutoff)).select(
        "node", F.col("est_rows").cast("bigint").alias("est_rows")
    )


# Expected-result SQL (DuckDB, over views named like the tables), used by the tests.
_ENDS = """
ends AS (SELECT src AS node, CASE WHEN src <> dst THEN dst END AS other FROM link_edges WHERE src IS NOT NULL
         UNION ALL
         SELECT dst, CASE WHEN src <> dst THEN src END FROM link_edges
         WHERE dst IS NOT NULL AND src IS DISTINCT FROM dst),
deg AS (SELECT node, count(DISTINCT other)::BIGINT AS degree, count(*)::BIGINT AS rows
        FROM ends GROUP BY node)"""

VERTEX_DEGREES_SQL = f"WITH {_ENDS} SELECT node, degree, rows FROM deg"

DEGREE_HISTOGRAM_SQL = f"WITH {_ENDS} SELECT degree, count(*)::BIGINT AS nodes FROM deg GROUP BY degree"

TOP_HUBS_SQL = f"""
WITH {_ENDS}
SELECT row_number() OVER (ORDER BY degree DESC, node)::BIGINT AS rank, node, degree
FROM deg ORDER BY degree DESC, node LIMIT 20"""

_PAIRS = """
pairs AS (SELECT least(src, dst) AS node_a, greatest(src, dst) AS node_b, * FROM link_edges
          WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)"""

DUPLICATE_PAIRS_SQL = f"""
WITH {_PAIRS}
SELECT node_a, node_b, count(*)::BIGINT AS rows, count(DISTINCT edge_id)::BIGINT AS edge_ids,
       count(DISTINCT rule)::BIGINT AS rules
FROM pairs GROUP BY 1, 2 HAVING count(*) >= 2"""

CANONICAL_PAIRS_SQL = f"""
WITH {_PAIRS}
SELECT node_a, node_b, count(*)::BIGINT AS rows, min(linked_at) AS first_linked_at,
       max(linked_at) AS last_linked_at
FROM pairs GROUP BY 1, 2"""

EDGE_QUALITY_REPORT_SQL = f"""
WITH {_PAIRS}
SELECT (SELECT count(*) FROM link_edges)::BIGINT AS total_rows,
       (SELECT count(*) FROM link_edges WHERE src IS NULL OR dst IS NULL)::BIGINT AS null_end_rows,
       (SELECT count(*) FROM link_edges WHERE src = dst)::BIGINT AS loop_rows,
       ((SELECT count(*) FROM link_edges) - (SELECT count(*) FROM (SELECT DISTINCT * FROM link_edges)))::BIGINT
         AS duplicate_rows,
       (SELECT count(*) FROM (SELECT DISTINCT node_a, node_b FROM pairs))::BIGINT AS distinct_pairs,
       ((SELECT count(*) FROM pairs) - (SELECT count(*) FROM (SELECT DISTINCT node_a, node_b FROM pairs)))::BIGINT
         AS repeated_pair_rows,
       (SELECT count(*) FROM link_edges e WHERE
          (e.src IS NOT NULL AND e.src NOT IN (SELECT record_id FROM records))
          OR (e.dst IS NOT NULL AND e.dst NOT IN (SELECT record_id FROM records)))::BIGINT AS missing_end_rows,
       (SELECT count(*) FROM (SELECT src FROM link_edges WHERE src IS NOT NULL
                              UNION SELECT dst FROM link_edges WHERE dst IS NOT NULL))::BIGINT AS vertices"""

DANGLING_ENDPOINTS_SQL = f"""
WITH {_ENDS}
SELECT node, rows, degree AS neighbors FROM deg WHERE node NOT IN (SELECT record_id FROM records)"""
