"""Reading the link event table as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgraph import storage

EVENT_SCHEMA = (
    "event_id bigint, src bigint, dst bigint, rule string, event_time timestamp, "
    "arrival_time timestamp, batch_id bigint"
)


def event_stream(
    spark: SparkSession, folder: str, name: str = "link_events", bytes_at_once: int | None = 1 << 30
) -> DataFrame:
    """The table ``<name>.parquet`` of ``folder``, one file or a folder of them, as a stream.

    ``bytes_at_once`` limits the size of a micro-batch, not its number of files, so that many
    small files that have gathered cost no more than a large one.  None takes all that have
    arrived, which makes the order of the files of a stored table irrelevant.
    """
    table = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.format("parquet").schema(EVENT_SCHEMA)
    if bytes_at_once is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_at_once)
    if storage.is_folder(spark, table):
        return reader.load(table)
    # A stream reads folders only, so a single file is picked out of its folder.
    return reader.option("pathGlobFilter", f"{name}.parquet").load(folder)


def run_to_end(stream: DataFrame, sink, checkpoint: str) -> None:
    """Run ``sink(batch_df, epoch_id)`` over everything available, then stop."""
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
