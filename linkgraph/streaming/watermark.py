"""Event-time windows under a two-hour watermark, and the deliveries it drops.

The stream comes in batches of rising ``batch_id``.  The watermark of a batch is
the largest event time delivered in earlier batches minus two hours (none for
the first one); a delivery is kept when its event time is later than that.

One stream fills two tables under the same folder.  Late deliveries go to a
quarantine table.  Kept ones are held as distinct pairs of window and event until
the watermark has passed the end of their window; then the window is counted and
emitted once.  So what is carried from one micro-batch to the next is the open
windows, about three hours of events, and three numbers.

A micro-batch may hold many batches, and a batch may go on in the next one.  Every
micro-batch writes folders of its own, from what the one before left behind, and
its progress file last: after a stop it is repeated with the same outcome.
Should deliveries of an older batch come after a later batch, they are held against the
watermark reached before the latest batch.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph import storage
from linkgraph.streaming.source import run_to_end

DELAY_MICROS = 2 * 3600 * 10**6
WINDOW = "1 hour"

_MARKS = "batch_id bigint, latest bigint, before bigint"
_LATE = "event_id bigint, batch_id bigint, event_time timestamp, arrival_time timestamp, watermark timestamp"
_STATE = "window_start timestamp, window_end timestamp, event_id bigint, closed boolean"
_COUNTS = "window_start timestamp, window_end timestamp, links bigint"

#: Progress of a stream that has not begun: the last batch, the largest event time in it, and the largest before it.
_START = {"batch": None, "latest": None, "before": None}


def _progress(spark: SparkSession, table: str, epoch: int) -> dict:
    text = storage.read_text(spark, f"{table}/progress/{epoch}")
    return json.loads(text) if text else _START


def _marks(batch: DataFrame, known: dict) -> DataFrame:
    """Each batch's largest event time, and the largest of all batches before it, in microseconds."""
    latest = batch.groupBy("batch_id").agg(F.max(F.unix_micros("event_time")).alias("latest"))
    number = {name: F.lit(value).cast("bigint") for name, value in known.items()}
    carried = F.when(F.col("batch_id") > number["batch"], F.greatest(number["latest"], number["before"])).otherwise(number["before"])
    # One row per batch of this micro-batch.
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    return latest.withColumn("before", F.greatest(F.max("latest").over(earlier), carried))


def _advance(marks: DataFrame, known: dict) -> dict:
    top = marks.agg(F.max(F.struct("batch_id", "latest", "before")).alias("top")).first().top
    if top is None:
        return known
    if known["batch"] is None or top.batch_id > known["batch"]:
        return {"batch": top.batch_id, "latest": top.latest, "before": top.before}
    return {"batch": known["batch"], "latest": max(top.latest, known["latest"]), "before": top.before}


def _rewrite(df: DataFrame, path: str, schema: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def watermark_sink(table: str):
    def sink(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        known = _progress(spark, table, epoch_id - 1)
        marks = _rewrite(_marks(batch, known), f"{table}/marks/epoch={epoch_id}", _MARKS)
        reached = _advance(marks, known)

        judged = batch.join(marks, "batch_id").withColumn("watermark", F.timestamp_micros(F.col("before") - DELAY_MICROS))
        late = F.coalesce(F.col("event_time") <= F.col("watermark"), F.lit(False))
        _rewrite(judged.where(late).select("event_id", "batch_id", "event_time", "arrival_time", "watermark"), f"{table}/late/epoch={epoch_id}", _LATE)

        kept = judged.where(~late).select(F.window("event_time", WINDOW).alias("w"), "event_id").select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_id")
        if epoch_id > 0:
            held = spark.read.schema(_STATE).parquet(f"{table}/state/epoch={epoch_id - 1}")
            kept = kept.unionByName(held.where("not closed").drop("closed"))
        # Later deliveries face at least the last batch's own watermark, so they cannot fall into these windows.
        passed = F.unix_micros("window_end") <= F.lit(reached["before"]).cast("bigint") - DELAY_MICROS
        state = kept.distinct().withColumn("closed", F.coalesce(passed, F.lit(False)))
        state = _rewrite(state, f"{table}/state/epoch={epoch_id}", _STATE)
        _rewrite(_counted(state.where("closed")), f"{table}/windows/epoch={epoch_id}", _COUNTS)
        storage.write_text(spark, f"{table}/progress/{epoch_id}", json.dumps(reached))

    return sink


def _counted(state: DataFrame) -> DataFrame:
    return state.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("links"))


def _finished(spark: SparkSession, table: str) -> int:
    """The last micro-batch that was written to its end, -1 if there is none."""
    names = storage.list_names(spark, f"{table}/progress")
    return max((int(name) for name in names if name.isdecimal()), default=-1)


def follow_windows(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Fold everything that has arrived into the tables under ``table``; run again to go on."""
    run_to_end(stream, watermark_sink(table), checkpoint)


def _epochs(spark: SparkSession, path: str, schema: str, last: int) -> DataFrame:
    if last < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, epoch int").parquet(path).where(F.col("epoch") <= last).drop("epoch")


def window_link_counts(spark: SparkSession, table: str) -> DataFrame:
    """Distinct kept events per hour: the windows emitted so far, and those still open as they stand."""
    last = _finished(spark, table)
    emitted = _epochs(spark, f"{table}/windows", _COUNTS, last)
    if last < 0:
        return emitted
    state = spark.read.schema(_STATE).parquet(f"{table}/state/epoch={last}")
    return emitted.unionByName(_counted(state.where("not closed")))


def late_deliveries(spark: SparkSession, table: str) -> DataFrame:
    """The quarantined deliveries, each with the watermark that it missed."""
    return _epochs(spark, f"{table}/late", _LATE, _finished(spark, table))
