"""Seeded random graphs G(n, m), generated on the executors.

Nodes are ``0 .. n-1``; ``m = min(max(1, floor(f * n)), n(n-1)/2)`` distinct
unordered pairs of different nodes are chosen uniformly at random, and a
loop ``(v, v)`` is added for every node so isolated nodes are kept.

Randomness comes from ``xxhash64`` of the seed and a draw index, so the
edges depend on the seed alone, never on partitioning or the cluster.

* Sparse requests draw pair ``i`` from two hashes of ``(seed, i)``, reject
  loops, and keep the first ``m`` distinct pairs in draw order.  Each new
  distinct pair is uniform among the pairs not yet drawn, so the set is a
  uniform m-subset.  More draws are taken only when too few were distinct.
* Dense requests (``m`` at least a quarter of all pairs) rank every pair by
  a hash of ``(seed, pair index)`` and keep the ``m`` smallest: a uniformly
  random permutation, cut after ``m``.

Keeping the ``m`` smallest needs no global sort: rows are bucketed by their
rank key, bucket sizes (a few thousand numbers) are added up on the driver,
and only the one bucket holding the cut is ordered.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rows per bucket when selecting the m smallest rank keys.
BUCKET_ROWS = 1 << 20
# Requests with m >= all pairs / DENSE_RATIO are generated by ranking all pairs.
DENSE_RATIO = 4


def edge_count(num_nodes: int, edge_factor: float) -> int:
    """m = min(max(1, floor(f * n)), n(n-1)/2), with f * n in double precision."""
    pairs = num_nodes * (num_nodes - 1) // 2
    return min(max(1, math.floor(edge_factor * num_nodes)), pairs)


def _keep_smallest(rows: DataFrame, rank: str, bucket: Column, count: int) -> DataFrame:
    """The ``count`` rows with the smallest (distinct) ``rank`` values."""
    tagged = rows.withColumn("__bucket", bucket)
    sizes = sorted(
        (r[0], r[1]) for r in tagged.groupBy("__bucket").count().collect()
    )
    kept, cut_bucket, need = 0, None, 0
    for b, size in sizes:
        if kept + size >= count:
            cut_bucket, need = b, count - kept
            break
        kept += size
    if cut_bucket is None:
        raise ValueError("fewer rows than requested")
    whole = tagged.where(F.col("__bucket") < F.lit(cut_bucket))
    # Only the cut bucket (about BUCKET_ROWS rows) is ordered.
    order = Window.partitionBy("__bucket").orderBy(rank)
    part = (
        tagged.where(F.col("__bucket") == F.lit(cut_bucket))
        .withColumn("__pos", F.row_number().over(order))
        .where(F.col("__pos") <= need)
        .drop("__pos")
    )
    return whole.unionByName(part).drop("__bucket")


def _sparse_pairs(spark: SparkSession, n: int, m: int, seed: int) -> DataFrame:
    pairs = n * (n - 1) // 2
    expected = -pairs * math.log1p(-m / pairs) * n / (n - 1)
    draws = int(expected * 1.05) + 100
    while True:
        idx = spark.range(0, draws)
        a = F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(0)), F.lit(n))
        b = F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(1)), F.lit(n))
        drawn = idx.select(F.col("id").alias("i"), a.alias("a"), b.alias("b")).where(F.col("a") != F.col("b"))
        first = drawn.groupBy(
            F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")
        ).agg(F.min("i").alias("first_draw"))
        found = first.count()
        if found >= m:
            return _keep_smallest(
                first, "first_draw", F.floor(F.col("first_draw") / BUCKET_ROWS), m
            ).select("src", "dst")
        draws = int(draws * 1.5) + 100


def _pair_of_index(k: Column) -> tuple[Column, Column]:
    """Decode k in [0, n(n-1)/2) into (a, b), a < b, with k = b(b-1)/2 + a."""
    guess = F.floor((F.lit(1.0) + F.sqrt(F.lit(1.0) + F.lit(8.0) * k)) / 2).cast("bigint")
    b = (
        F.when(guess * (guess - 1) / 2 > k, guess - 1)
        .when((guess + 1) * guess / 2 <= k, guess + 1)
        .otherwise(guess)
    )
    a = k - b * (b - 1) / 2
    return a.cast("bigint"), b.cast("bigint")


def _dense_pairs(spark: SparkSession, n: int, m: int, seed: int) -> DataFrame:
    pairs = n * (n - 1) // 2
    buckets = max(1, math.ceil(pairs / BUCKET_ROWS))
    shift = max(0, 64 - max(1, math.ceil(math.log2(buckets))))
    k = F.col("id")
    a, b = _pair_of_index(k)
    ranked = spark.range(0, pairs).select(
        a.alias("src"), b.alias("dst"),
        F.struct(F.xxhash64(F.lit(seed), k, F.lit(2)).alias("h"), k.alias("k")).alias("rank"),
    )
    bucket = F.shiftright(F.col("rank.h"), shift) if shift < 64 else F.lit(0)
    return _keep_smallest(ranked, "rank", bucket, m).select("src", "dst")


def random_graph(spark: SparkSession, num_nodes: int, edge_factor: float, seed: int) -> DataFrame:
    """Edges ``(src, dst)`` of G(n, m) plus a loop on every node (no rows for n = 0)."""
    n = int(num_nodes)
    loops = spark.range(0, n).select(F.col("id").alias("src"), F.col("id").alias("dst"))
    m = edge_count(n, edge_factor) if n > 1 else 0
    if m == 0:
        return loops
    pairs = n * (n - 1) // 2
    if m * DENSE_RATIO >= pairs:
        chosen = _dense_pairs(spark, n, m, seed)
    else:
        chosen = _sparse_pairs(spark, n, m, seed)
    return chosen.unionByName(loops)


def random_graphs(specs: DataFrame) -> DataFrame:
    """``(spec_id, src, dst)`` for every row of a specification table.

    The table (spec_id, num_nodes, edge_factor, seed) is a short parameter
    list; each graph is generated by its own Spark plan.
    """
    spark = specs.sparkSession
    out = None
    for spec in specs.select("spec_id", "num_nodes", "edge_factor", "seed").collect():
        edges = random_graph(spark, spec["num_nodes"], spec["edge_factor"], spec["seed"])
        tagged = edges.select(F.lit(spec["spec_id"]).cast("bigint").alias("spec_id"), "src", "dst")
        out = tagged if out is None else out.unionByName(tagged)
    if out is None:
        return spark.createDataFrame([], "spec_id bigint, src bigint, dst bigint")
    return out
