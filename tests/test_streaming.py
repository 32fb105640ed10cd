"""Streaming jobs on small event files written by the test."""

import datetime as dt

import pytest
from linkgraph.streaming.labels import current_labels, maintain_labels
from linkgraph.streaming.source import EVENT_SCHEMA, event_stream, run_to_end
from linkgraph.streaming.watermark import follow_windows, late_deliveries, window_link_counts

T0 = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


# Every event below is made up for the test.
def write_events(spark, folder, rows, name):
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_labels_follow_the_stream(spark, tmp_path):
    src = f"{tmp_path}/in"
    base = spark.createDataFrame([(5, 5), (6, 5), (9, 9)], "node long, component_id long")
    write_events(spark, src, [(1, 6, 9, "r", at(0), at(1), 0)], "part-a")
    write_events(spark, src, [(2, 9, 2, "r", at(1), at(2), 1), (3, 7, 7, "r", at(1), at(2), 1)], "part-b")
    table, ckpt = f"{tmp_path}/labels", f"{tmp_path}/ckpt"
    stream = (spark.readStream.format("parquet").schema(EVENT_SCHEMA)
              .option("maxFilesPerTrigger", 1).load(f"{src}/*"))
    maintain_labels(stream, base, table, ckpt)
    got = {r["node"]: r["component_id"] for r in current_labels(spark, table).collect()}
    assert got == {5: 2, 6: 2, 9: 2, 2: 2, 7: 7}


HOUR = 60
WATERMARK_ROWS = [
    (1, 1, 2, "r", at(10), at(11), 0),
    (2, 1, 2, "r", at(5 * HOUR), at(5 * HOUR), 1),
    (3, 1, 2, "r", at(2 * HOUR), at(5 * HOUR + 5), 2),   # older than 5h - 2h: dropped
    (4, 1, 2, "r", at(3 * HOUR + 30), at(5 * HOUR + 6), 2),
    (2, 1, 2, "r", at(5 * HOUR), at(5 * HOUR + 7), 2),   # repeated delivery counts once
    (5, 1, 2, "r", at(8 * HOUR), at(8 * HOUR), 2),       # its own batch does not count yet
    (6, 1, 2, "r", at(3 * HOUR + 40), at(8 * HOUR), 2),
    (7, 1, 2, "r", at(3 * HOUR + 50), at(9 * HOUR), 3),  # older than 8h - 2h: dropped
]


def stream_of(spark, src, files_at_once="1"):
    return (spark.readStream.format("parquet").schema(EVENT_SCHEMA)
            .option("maxFilesPerTrigger", files_at_once).load(f"{src}/*"))


# One file; a batch that goes on in the next file; a file for every delivery.
@pytest.mark.parametrize("cuts", [[], [5], [1, 2, 3, 4, 5, 6, 7]])
def test_watermark_drops_late_deliveries_wherever_the_stream_is_cut(spark, tmp_path, cuts):
    src, table = f"{tmp_path}/in", f"{tmp_path}/windows"
    for low, high in zip([0, *cuts], [*cuts, len(WATERMARK_ROWS)]):
        write_events(spark, src, WATERMARK_ROWS[low:high], f"part-{low}")
        follow_windows(stream_of(spark, src), table, f"{tmp_path}/ckpt")   # a restart before every file
    late = sorted((r["event_id"], r["batch_id"], r["watermark"]) for r in late_deliveries(spark, table).collect())
    assert late == [(3, 2, at(3 * HOUR).replace(tzinfo=None)), (7, 3, at(6 * HOUR).replace(tzinfo=None))]
    counts = sorted((r["window_start"].hour, r["links"]) for r in window_link_counts(spark, table).collect())
    assert counts == [(0, 1), (3, 2), (5, 1), (8, 1)]


def test_a_window_is_emitted_once_the_watermark_has_passed_it(spark, tmp_path):
    src, table = f"{tmp_path}/in", f"{tmp_path}/windows"
    write_events(spark, src, WATERMARK_ROWS, "part-0")
    follow_windows(stream_of(spark, src), table, f"{tmp_path}/ckpt")
    emitted = spark.read.parquet(f"{table}/windows").collect()
    assert sorted(r["window_start"].hour for r in emitted) == [0, 3, 5]   # up to 8h - 2h


def test_a_stopped_micro_batch_is_repeated_with_the_same_outcome(spark, tmp_path):
    from linkgraph.streaming.watermark import watermark_sink

    table, sink = f"{tmp_path}/windows", watermark_sink(f"{tmp_path}/windows")
    first, second = (spark.createDataFrame(rows, EVENT_SCHEMA) for rows in (WATERMARK_ROWS[:5], WATERMARK_ROWS[5:]))
    for epoch, batch in [(0, first), (0, first), (1, second), (1, second)]:
        sink(batch, epoch)
    assert sorted(r["links"] for r in window_link_counts(spark, table).collect()) == [1, 1, 1, 2]
    assert late_deliveries(spark, table).count() == 2


def test_no_events_give_no_windows(spark, tmp_path):
    assert window_link_counts(spark, f"{tmp_path}/none").collect() == []
    assert late_deliveries(spark, f"{tmp_path}/none").collect() == []


def test_many_small_files_make_one_micro_batch(spark, tmp_path):
    for number in range(5):
        rows = spark.range(number, number + 1).selectExpr(
            "id event_id", "id src", "id + 1 dst", "'email' rule", "timestamp'2026-07-01' event_time",
            "timestamp'2026-07-01' arrival_time", "id batch_id",
        )
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/link_events.parquet")
    batches = []
    run_to_end(event_stream(spark, str(tmp_path)), lambda batch, epoch: batches.append(batch.count()), f"{tmp_path}/checkpoint")
    assert batches == [5]
