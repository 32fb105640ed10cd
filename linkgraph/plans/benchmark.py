"""Benchmarks on seeded random graphs described by a specification table."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph import storage
from linkgraph.operators.components import connected_components
from linkgraph.operators.fixpoint import converge
from linkgraph.operators.graph import adjacency, extract_components
from linkgraph.plans.tables import read_table
from linkgraph.sources.random_graph import edge_count, random_graph, random_graphs

MAX_ROUNDS = 100


def graph_specs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "graph_specs")


def random_graph_job(spark: SparkSession, tables: str) -> DataFrame:
    """spec_id, src, dst of every specified random graph, loops included."""
    return random_graphs(graph_specs(spark, tables))


def _materialized_graph(spark: SparkSession, spec) -> tuple[DataFrame, str]:
    folder = storage.new_work_dir(spark, f"graph-{spec['spec_id']}")
    random_graph(spark, spec["num_nodes"], spec["edge_factor"], spec["seed"]).write.parquet(folder)
    return spark.read.schema("src bigint, dst bigint").parquet(folder), folder


def benchmark_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per spec: nodes, edge rows (loops included), propagation rounds, components."""
    rows = []
    for spec in graph_specs(spark, tables).orderBy("spec_id").collect():
        edges = random_graph(spark, spec["num_nodes"], spec["edge_factor"], spec["seed"])
        result = converge(adjacency(edges), max_iterations=MAX_ROUNDS)
        components = extract_components(result.state).where(
            F.col("node") == F.col("component_id")
        ).count()
        n = int(spec["num_nodes"])
        m = edge_count(n, spec["edge_factor"]) if n > 1 else 0
        rows.append((spec["spec_id"], n, m + n, result.iterations, components))
    return spark.createDataFrame(
        rows, "spec_id bigint, num_nodes bigint, num_edges bigint, iterations bigint, components bigint"
    )


def benchmark_timings_job(spark: SparkSession, tables: str) -> DataFrame:
    """Seconds to label each spec's graph, by method; generation is not timed."""
    rows = []
    for spec in graph_specs(spark, tables).orderBy("spec_id").collect():
        edges, folder = _materialized_graph(spark, spec)
        num_edges = edges.count()
        for method in ("star", "propagate"):
            start = time.perf_counter()
            labels = connected_components(edges, method=method)
            components = labels.where(F.col("node") == F.col("component_id")).count()
            seconds = time.perf_counter() - start
            rows.append((spec["spec_id"], spec["num_nodes"], num_edges, method, components, seconds))
        storage.delete(spark, folder)
    return spark.createDataFrame(
        rows,
        "spec_id bigint, num_nodes bigint, num_edges bigint, method string, components bigint, "
        "seconds double",
    )
