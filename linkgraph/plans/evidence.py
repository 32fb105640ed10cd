"""How firmly the links of the edge table hold its components together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph.operators.bridges import bridges
from linkgraph.operators.contributions import group_contributions
from linkgraph.operators.merge_forest import merge_order
from linkgraph.operators.splitting import split_oversized
from linkgraph.plans.records import UNKNOWN_CUSTOMER
from linkgraph.plans.tables import link_edges, output_folder, read_table, write_table


def strongest_links(edges: DataFrame) -> DataFrame:
    """The best links that still hold every component together: ``edge_id, src, dst, score``.

    Links rank by score, those without one last, then by ``edge_id``.  A link is
    kept unless better ones already join its ends, so what is left has no cycle.
    """
    unknown = F.col("score").isNull() | F.isnan("score")
    score = -F.when(unknown, 0.0).otherwise(F.col("score"))
    rank = F.struct(unknown.alias("unknown"), score.alias("order"), "edge_id", "src", "dst", "score")
    links = edges.select("edge_id", "src", "dst", "score").dropDuplicates(["edge_id"])
    return merge_order(links.select("src", "dst", rank.alias("rank"))).links.select("rank.edge_id", "rank.src", "rank.dst", "rank.score")


def link_strengths(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """The weakest score on the best chain between the ids of each request; null if there is none.

    Two ids come together, when links are added from the best down, at just that score.
    """
    usable = edges.where("src <> dst and score is not null and not isnan(score)")
    best = usable.groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).agg(F.max("score").alias("score"))
    links = best.select("src", "dst", F.struct((-F.col("score")).alias("order"), "src", "dst", "score").alias("rank"))
    asked = requests.select("query_id", F.col("left_id").alias("left"), F.col("right_id").alias("right"))
    met = merge_order(links, pairs=asked).pairs.select("query_id", F.col("joined.score").alias("strength"))
    return requests.select("query_id", "left_id", "right_id").join(met, "query_id", "left")


def score_thresholds(edges: DataFrame, lowest: int = 50, placeholder: int = UNKNOWN_CUSTOMER) -> DataFrame:
    """How the clusters change with the lowest score accepted, for every whole percent from ``lowest`` to 100.

    ``threshold_pct, num_components, largest_component, joined_pairs``.  Links are added
    from the best score down, once for all thresholds: each merge of two components takes
    one away and joins every node of one side with every node of the other.
    """
    edges = edges.select(*(F.when(F.col(end) != placeholder, F.col(end)).alias(end) for end in ("src", "dst")), "score")
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).where("node is not null").distinct().count()
    usable = edges.where(f"src <> dst and not isnan(score) and score >= {lowest} / 100")
    # The highest percentage that the score reaches, by the same division as the threshold itself.
    near = F.floor(F.least("score", F.lit(1.0)) * 100).cast("int")
    reached = F.array_max(F.filter(F.array(near - 1, near, near + 1), lambda pct: (pct <= 100) & (pct / 100 <= F.col("score"))))
    best = usable.groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).agg(F.max(reached).alias("pct"))
    merges = merge_order(best.select("src", "dst", F.struct((-F.col("pct")).alias("order"), "src", "dst").alias("rank"))).links
    steps = merges.groupBy((-F.col("rank.order")).cast("bigint").alias("threshold_pct")).agg(
        F.count(F.lit(1)).alias("merges"),
        F.max(F.col("left_size") + F.col("right_size")).alias("largest"),
        F.sum(F.col("left_size") * F.col("right_size")).alias("pairs"),
    )
    # One row per threshold from here on.
    accepted = Window.orderBy(F.desc("threshold_pct")).rowsBetween(Window.unboundedPreceding, 0)
    steps = edges.sparkSession.range(lowest, 101).withColumnRenamed("id", "threshold_pct").join(steps, "threshold_pct", "left")
    return steps.select(
        "threshold_pct",
        (F.lit(nodes) - F.coalesce(F.sum("merges").over(accepted), F.lit(0))).cast("bigint").alias("num_components"),
        F.coalesce(F.max("largest").over(accepted), F.lit(min(nodes, 1))).cast("bigint").alias("largest_component"),
        F.coalesce(F.sum("pairs").over(accepted), F.lit(0)).cast("bigint").alias("joined_pairs"),
    )


def score_thresholds_job(spark: SparkSession, tables: str) -> DataFrame:
    """Components of the link graph at every lowest score from 0.5 to 1."""
    return score_thresholds(link_edges(spark, tables))


def strongest_links_job(spark: SparkSession, tables: str) -> DataFrame:
    """The evidence for each component of the link graph, at one link fewer than it has records."""
    return strongest_links(link_edges(spark, tables))


def link_strength_lookup_job(spark: SparkSession, tables: str) -> DataFrame:
    """How firmly the two records of each lookup request are linked."""
    return link_strengths(link_edges(spark, tables), read_table(spark, tables, "link_queries"))


def bridge_links_job(spark: SparkSession, tables: str) -> DataFrame:
    """Single links that alone hold a component together, where one false match merges two customers."""
    return bridges(link_edges(spark, tables))


def rate_match_rules_job(spark: SparkSession, tables: str) -> DataFrame:
    """What each match rule alone contributes: pairs no other rule reports, clusters that fall apart without it."""
    return group_contributions(link_edges(spark, tables), "rule").withColumnRenamed("group", "rule")


def split_oversized_clusters_job(
    spark: SparkSession, tables: str, output: str | None = None, limit: int = 50, placeholder: int = UNKNOWN_CUSTOMER
) -> DataFrame:
    """Break up clusters too large to be one customer and write the clusters that remain.

    Links to the 'unknown customer' placeholder join nothing.
    """
    ends = (F.when(F.col(end) != placeholder, F.col(end)).alias(end) for end in ("src", "dst"))
    clusters = split_oversized(link_edges(spark, tables).select(*ends, "score"), limit)
    return write_table(clusters, f"{output_folder(spark, 'split', output)}/clusters")
