"""Shared pieces of the expected-result SQL that states what the jobs return.

The SQL is written for DuckDB over views named like the input tables and is
used only to test the jobs: it computes labels by plain reachability, which
is independent of how the jobs contract the graph.
"""

from __future__ import annotations


def labels_cte(edges: str, name: str = "labels") -> str:
    """CTE text defining ``name(node, component_id)`` for the rows of ``edges``.

    ``edges`` is a relation or parenthesised query with ``src`` and ``dst``.
    A node's label is the smallest id that reaches it through a path of
    larger ids, which is the smallest id of its component.
    """
    return f"""
{name}_e AS (SELECT src, dst FROM {edges} AS t WHERE src IS NOT NULL AND dst IS NOT NULL),
{name}_sym AS (SELECT src, dst FROM {name}_e UNION SELECT dst, src FROM {name}_e),
{name}_v AS (SELECT src AS node FROM {edges} AS t WHERE src IS NOT NULL
             UNION SELECT dst FROM {edges} AS t WHERE dst IS NOT NULL),
{name}_reach(node, label) AS (
  SELECT node, node FROM {name}_v
  UNION
  SELECT s.dst, r.label FROM {name}_reach r JOIN {name}_sym s ON s.src = r.node
  WHERE r.label < s.dst),
{name} AS (SELECT node::BIGINT AS node, min(label)::BIGINT AS component_id
           FROM {name}_reach GROUP BY node)"""


# Starting propagation state of the link graph, as CTE text ``a0(node, neighbor)``.
ADJACENCY_CTE = """
a0 AS (SELECT DISTINCT x::BIGINT AS node, y::BIGINT AS neighbor FROM (
  SELECT unnest([src, dst, src, dst]) AS x, unnest([dst, src, src, dst]) AS y FROM link_edges)
  WHERE x IS NOT NULL AND y IS NOT NULL)"""

# Legacy export read as integers, one cluster per record: ``legacy(node, component_id)``.
LEGACY_CTE = r"""
legacy_parsed AS (
  SELECT CASE WHEN regexp_full_match(trim(record_ref, E' \t\n\r\x0B\f'), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(record_ref, E' \t\n\r\x0B\f') AS BIGINT) END AS node,
         CASE WHEN regexp_full_match(trim(cluster_ref, E' \t\n\r\x0B\f'), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(cluster_ref, E' \t\n\r\x0B\f') AS BIGINT) END AS cluster,
         exported_at
  FROM legacy_clusters),
legacy AS (
  SELECT node, arg_min(cluster, (-epoch_us(exported_at), cluster))::BIGINT AS component_id
  FROM legacy_parsed WHERE node IS NOT NULL AND cluster IS NOT NULL GROUP BY node)"""
