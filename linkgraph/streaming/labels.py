"""A labels table kept current while link events stream in.

The table starts as the labels of the edge table.  Each micro-batch
contracts only its own links, with every end replaced by its current label,
which tells the components that get a smaller id and the labels of new ids
(``linkgraph.operators.incremental``).  The largest component is rewritten
only when a smaller id joins it.  Changed rows are written as ``changes/epoch=<n>``; the current table is the base
labels overlaid with the latest change of every node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph import storage
from linkgraph.operators.components import connected_components
from linkgraph.operators.incremental import apply_changes, label_moves
from linkgraph.operators.tagging import attach
from linkgraph.plans.tables import link_edges, write_table
from linkgraph.streaming.source import event_stream, run_to_end


def current_labels(spark: SparkSession, table: str, before_epoch: int | None = None) -> DataFrame:
    """Base labels overlaid with the latest change of every node.

    With ``before_epoch`` only changes of earlier epochs count, which is the
    state a replayed epoch must start from.
    """
    base = spark.read.parquet(f"{table}/base").select("node", "component_id")
    if not storage.exists(spark, f"{table}/changes"):
        return base
    # A stopped first write leaves a folder without files, which has no schema of its own.
    changes = spark.read.schema("node bigint, component_id bigint, epoch int").parquet(f"{table}/changes")
    if before_epoch is not None:
        changes = changes.where(F.col("epoch") < before_epoch)
    # Only the changed nodes are grouped; the base labels are many more.
    latest = changes.groupBy("node").agg(F.max(F.struct("epoch", "component_id"))["component_id"].alias("component_id"))
    return apply_changes(base, latest)


def relabel_touched(labels: DataFrame, batch_edges: DataFrame) -> DataFrame:
    """``node, component_id`` of every id whose label the batch's links change, and of new ids."""
    moves, added = label_moves(labels, batch_edges)
    moves = moves.withColumnRenamed("component_id", "__moved")
    changed = attach(labels, "component_id", moves, "previous_id", how="inner")
    return changed.select("node", F.col("__moved").alias("component_id")).unionByName(added)


def labels_sink(table: str):
    def sink(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        labels = current_labels(spark, table, before_epoch=epoch_id)
        changes = relabel_touched(labels, batch.select("src", "dst"))
        changes.select("node", "component_id").write.mode("overwrite").parquet(
            f"{table}/changes/epoch={epoch_id}"
        )

    return sink


def maintain_labels(stream: DataFrame, base: DataFrame, table: str, checkpoint: str) -> None:
    """Initialise ``table`` from ``base`` labels (once) and fold in the stream."""
    spark = stream.sparkSession
    if not storage.exists(spark, f"{table}/base"):
        write_table(base, f"{table}/base")
    run_to_end(stream, labels_sink(table), checkpoint)


def stream_component_labels_job(
    spark: SparkSession, tables: str, work_dir: str | None = None
) -> DataFrame:
    """Labels of link_edges kept current over the streamed link events."""
    work = work_dir or storage.new_work_dir(spark, "stream-labels")
    base = connected_components(link_edges(spark, tables))
    maintain_labels(event_stream(spark, tables), base, f"{work}/labels", f"{work}/checkpoint")
    return current_labels(spark, f"{work}/labels")
