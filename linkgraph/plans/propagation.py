"""Jobs exposing the propagation steps on the link graph.

The link graph's vertices are all non-NULL ``src``/``dst`` values of
``link_edges``; a row with both ends joins them.  These jobs show the state
after each step of the exact propagation recurrence, its per-round history,
and the final labels.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph import storage
from linkgraph.operators import graph
from linkgraph.operators.components import NotConverged, connected_components
from linkgraph.operators.fixpoint import HISTORY_SCHEMA, converge
from linkgraph.operators.skew import find_hot_keys
from linkgraph.plans.sql_parts import ADJACENCY_CTE, labels_cte
from linkgraph.plans.tables import link_edges, output_folder, write_table
from linkgraph.sources.edges import edge_table

MAX_ROUNDS = 100

logger = logging.getLogger(__name__)


def edge_table_job(spark: SparkSession, tables: str) -> DataFrame:
    """link_edges reduced to strict bigint (src, dst), every row kept."""
    return edge_table(link_edges(spark, tables))


def vertices_job(spark: SparkSession, tables: str) -> DataFrame:
    return graph.vertices(link_edges(spark, tables))


def symmetrize_job(spark: SparkSession, tables: str) -> DataFrame:
    return graph.symmetrize(link_edges(spark, tables))


def adjacency_job(spark: SparkSession, tables: str) -> DataFrame:
    return graph.adjacency(link_edges(spark, tables))


def min_neighbor_job(spark: SparkSession, tables: str) -> DataFrame:
    return graph.min_neighbor(graph.adjacency(link_edges(spark, tables)))


def _first_round(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """The starting state, written once, and the first round's candidates, hot nodes split off."""
    start = write_table(graph.adjacency(link_edges(spark, tables)), storage.new_work_dir(spark, "adjacency"))
    return start, graph.propagate(start, hot_keys=find_hot_keys(start, "node", start.count()))


def propagate_job(spark: SparkSession, tables: str) -> DataFrame:
    """The first round's candidate bag, repeats kept."""
    return _first_round(spark, tables)[1]


def dedup_pairs_job(spark: SparkSession, tables: str) -> DataFrame:
    """The state after one round."""
    return graph.dedup_pairs(_first_round(spark, tables)[1])


def pair_delta_job(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs added and removed by the first round."""
    start, candidates = _first_round(spark, tables)
    return graph.pair_delta(start, graph.dedup_pairs(candidates), iteration=1)


def converge_job(spark: SparkSession, tables: str) -> DataFrame:
    """The final propagation state; fails if 100 rounds do not reach it."""
    result = converge(graph.adjacency(link_edges(spark, tables)), max_iterations=MAX_ROUNDS)
    if not result.converged:
        raise NotConverged(f"propagation not finished after {MAX_ROUNDS} rounds")
    return result.state


def iteration_history_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per-round added, removed and converged, up to the first unchanged round."""
    return converge(graph.adjacency(link_edges(spark, tables)), max_iterations=MAX_ROUNDS).history()


def components_with_history_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Labels of the link graph and the history of the rounds that led to them, from one run.

    A round's row is logged and added to the ``history`` table as soon as the
    round ends, so a long run can be followed.  Fails if 100 rounds do not
    reach the final labels; the history written so far stays.
    """
    folder = output_folder(spark, "components", output)

    def report(*row) -> None:
        logger.info("round %d: %d pairs added, %d removed, converged: %s", *row)
        spark.createDataFrame([row], HISTORY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/history")

    result = converge(graph.adjacency(link_edges(spark, tables)), max_iterations=MAX_ROUNDS, on_round=report)
    if not result.converged:
        raise NotConverged(f"propagation not finished after {MAX_ROUNDS} rounds")
    return write_table(graph.extract_components(result.state), f"{folder}/labels")


def extract_components_job(spark: SparkSession, tables: str, rounds: int = 2) -> DataFrame:
    """Labels read off the state after ``rounds`` rounds (not necessarily final)."""
    result = converge(graph.adjacency(link_edges(spark, tables)), max_iterations=rounds)
    return graph.extract_components(result.state)


def link_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Component labels of the link graph (lazy; computed by star contraction)."""
    return connected_components(link_edges(spark, tables))


def connected_components_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Label every vertex of the link graph and write the labels table."""
    labels = link_labels(spark, tables)
    return write_table(labels, output_folder(spark, "labels", output))


def component_count_job(spark: SparkSession, tables: str) -> DataFrame:
    """Number of connected components (0 for an empty graph)."""
    labels = link_labels(spark, tables)
    return labels.agg(
        F.count_if(F.col("node") == F.col("component_id")).cast("bigint").alias("components")
    )


def graph_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """One row: vertices, input rows, propagation rounds (capped at 100), components."""
    edges = link_edges(spark, tables)
    result = converge(graph.adjacency(edges), max_iterations=MAX_ROUNDS)
    # The fixed point is one star per component, so its labels are exact;
    # short of it, star contraction supplies the labels.
    labels = graph.extract_components(result.state) if result.converged else connected_components(edges)
    counts = labels.agg(
        F.count(F.lit(1)).alias("num_nodes"),
        F.count_if(F.col("node") == F.col("component_id")).alias("components"),
    ).first()
    num_edges = edges.count()
    return spark.createDataFrame(
        [(counts["num_nodes"], num_edges, result.iterations, counts["components"])],
        "num_nodes bigint, num_edges bigint, iterations bigint, components bigint",
    )


# Expected-result SQL (DuckDB, over views named like the tables), used by the tests.
EDGE_TABLE_SQL = "SELECT src::BIGINT AS src, dst::BIGINT AS dst FROM link_edges"

VERTICES_SQL = """
SELECT src AS node FROM link_edges WHERE src IS NOT NULL
UNION SELECT dst FROM link_edges WHERE dst IS NOT NULL"""

SYMMETRIZE_SQL = """
SELECT src, dst FROM link_edges WHERE src IS NOT NULL AND dst IS NOT NULL
UNION SELECT dst, src FROM link_edges WHERE src IS NOT NULL AND dst IS NOT NULL"""

ADJACENCY_SQL = f"WITH {ADJACENCY_CTE} SELECT node, neighbor FROM a0"

MIN_NEIGHBOR_SQL = f"""
WITH {ADJACENCY_CTE}
SELECT node, min(neighbor) AS min_neighbor FROM a0 GROUP BY node"""

PROPAGATE_SQL = f"""
WITH {ADJACENCY_CTE},
m AS (SELECT node, neighbor, min(neighbor) OVER (PARTITION BY node) AS mn FROM a0)
SELECT mn AS node, neighbor FROM m
UNION ALL
SELECT CASE WHEN neighbor <> mn THEN neighbor ELSE node END,
       CASE WHEN neighbor <> mn THEN mn ELSE node END FROM m"""

DEDUP_PAIRS_SQL = f"""
WITH {ADJACENCY_CTE},
m AS (SELECT node, neighbor, min(neighbor) OVER (PARTITION BY node) AS mn FROM a0)
SELECT DISTINCT x AS node, y AS neighbor FROM (
  SELECT unnest([mn, neighbor, node]) AS x, unnest([neighbor, mn, node]) AS y FROM m)"""

PAIR_DELTA_SQL = f"""
WITH a1 AS ({DEDUP_PAIRS_SQL}), {ADJACENCY_CTE},
added AS (SELECT count(*) AS n FROM (SELECT * FROM a1 EXCEPT SELECT * FROM a0)),
removed AS (SELECT count(*) AS n FROM (SELECT * FROM a0 EXCEPT SELECT * FROM a1))
SELECT 1::BIGINT AS iteration, added.n::BIGINT AS added_edges, removed.n::BIGINT AS removed_edges,
       added.n + removed.n = 0 AS converged FROM added, removed"""

CONNECTED_COMPONENTS_SQL = f"WITH RECURSIVE {labels_cte('link_edges')} SELECT node, component_id FROM labels"

COMPONENT_COUNT_SQL = f"""
WITH RECURSIVE {labels_cte('link_edges')}
SELECT count(DISTINCT component_id)::BIGINT AS components FROM labels"""

# Every state A_k of the recurrence for k = 0 .. 100, as CTE text
# ``adj(k, node, neighbor)``, and the per-round deltas ``delta``.  Emitting
# (x, m) also when x = m adds only (m, m), which the first term emits anyway.
ROUNDS_CTE = f"""
{ADJACENCY_CTE},
adj(k, node, neighbor) AS (
  SELECT 0, node, neighbor FROM a0
  UNION ALL
  SELECT DISTINCT k + 1, x, y FROM (
    SELECT k, unnest([mn, neighbor, node]) AS x, unnest([neighbor, mn, node]) AS y
    FROM (SELECT *, min(neighbor) OVER (PARTITION BY node) AS mn FROM adj WHERE k < {MAX_ROUNDS}))),
delta AS (
  SELECT coalesce(n.k, p.k + 1)::BIGINT AS iteration,
         count(*) FILTER (p.k IS NULL)::BIGINT AS added_edges,
         count(*) FILTER (n.k IS NULL)::BIGINT AS removed_edges
  FROM (FROM adj WHERE k > 0) n
  FULL JOIN (FROM adj WHERE k < {MAX_ROUNDS}) p
    ON n.k = p.k + 1 AND n.node = p.node AND n.neighbor = p.neighbor
  GROUP BY 1),
last_round AS (
  SELECT coalesce(min(iteration) FILTER (added_edges + removed_edges = 0), {MAX_ROUNDS}) AS k
  FROM delta)"""

ITERATION_HISTORY_SQL = f"""
WITH RECURSIVE {ROUNDS_CTE}
SELECT iteration, added_edges, removed_edges, added_edges + removed_edges = 0 AS converged
FROM delta WHERE iteration <= (SELECT k FROM last_round)"""

CONVERGE_SQL = f"""
WITH RECURSIVE {ROUNDS_CTE}
SELECT node::BIGINT AS node, neighbor::BIGINT AS neighbor FROM adj
WHERE k = (SELECT k FROM last_round)"""

EXTRACT_COMPONENTS_SQL = f"""
WITH RECURSIVE {ROUNDS_CTE}
SELECT node::BIGINT AS node, min(neighbor)::BIGINT AS component_id FROM adj WHERE k = 2 GROUP BY node"""

GRAPH_SUMMARY_SQL = f"""
WITH RECURSIVE {ROUNDS_CTE}, {labels_cte('link_edges')}
SELECT (SELECT count(*) FROM labels)::BIGINT AS num_nodes,
       (SELECT count(*) FROM link_edges)::BIGINT AS num_edges,
       (SELECT k FROM last_round)::BIGINT AS iterations,
       (SELECT count(DISTINCT component_id) FROM labels)::BIGINT AS components"""
