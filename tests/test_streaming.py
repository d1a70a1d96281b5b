"""Streaming jobs equal their batch counterparts after records land in
several files, in two phases, with a stop and restart in between."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

import fixtures
from helpers import assert_same_rows
from parcelscope.streaming import jobs as SJ
from parcelscope.streaming.sinks import KeyedLogSink, compact_keyed_log, read_keyed_log


def land(source, table, landing, parts, start, stop, sort_by):
    """Copy rows of ``table`` into ``parts`` files, in ``sort_by`` order, and
    write files ``start`` .. ``stop - 1`` to the landing folder."""
    t = pq.read_table(os.path.join(source, f"{table}.parquet"))
    t = t.take(pc.sort_indices(t, sort_keys=[(sort_by, "ascending")]))
    size = -(-t.num_rows // parts)
    for i in range(start, stop):
        pq.write_table(t.slice(i * size, size), os.path.join(landing, f"part-{i:03d}.parquet"))


def test_replayed_epoch_does_not_double_count(spark, scratch):
    schema = "k string, n bigint"
    sink = KeyedLogSink(os.path.join(scratch, "t"))
    sink(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    sink(spark.createDataFrame([("a", 5)], schema), 1)
    sink(spark.createDataFrame([("a", 5)], schema), 1)
    t = read_keyed_log(spark, os.path.join(scratch, "t"), ["k"],
                       StructType([StructField("k", StringType()), StructField("n", LongType())]))
    assert sorted(map(tuple, t.collect())) == [("a", 5), ("b", 2)]


def test_alerts_are_not_repeated_when_copies_land_later(spark, data_root, scratch):
    source = os.path.join(data_root, "odd")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    work = os.path.join(scratch, "work")
    t = pq.read_table(os.path.join(source, "order_reviews.parquet"))
    low = t.filter(pc.is_in(t["review_score"], value_set=pa.array(["1", "2"])))
    pq.write_table(low, os.path.join(landing, "part-000.parquet"))
    first = SJ.stream_low_review_alerts(spark, source, work=work, landing=landing, glob="*.parquet")
    n = first.count()
    pq.write_table(low, os.path.join(landing, "part-001.parquet"))
    again = SJ.stream_low_review_alerts(spark, source, work=work, landing=landing, glob="*.parquet")
    assert again.count() == n
    assert_same_rows(again.collect(), first.collect())


def test_streams_read_a_table_of_part_files(spark, scratch):
    source = fixtures.write_tables(spark, fixtures.SIX_ORDERS, os.path.join(scratch, "a b"))
    days = SJ.stream_daily_deliveries(spark, source, work=os.path.join(scratch, "daily")).collect()
    assert sorted((str(r.delivery_date), r.delivered_eligible, r.late) for r in days) == [
        ("2022-03-14", 1, 0), ("2022-03-21", 1, 1), ("2022-04-03", 1, 0)]
    alerts = SJ.stream_low_review_alerts(spark, source, work=os.path.join(scratch, "alerts")).collect()
    assert sorted((r.review_id, r.order_id, r.review_score, r.customer_state) for r in alerts) == [
        ("w2", "a2", 1, "MG"), ("w3", "a2", 2, "MG")]
    totals = SJ.stream_review_totals(spark, source, work=os.path.join(scratch, "totals")).collect()
    assert sorted((r.order_id, r.review_score, r.review_records) for r in totals) == [
        ("a1", 4.0, 1), ("a2", 1.5, 2), ("a4", 5.0, 1)]


def test_table_is_empty_before_the_first_batch(spark, scratch):
    schema = StructType([StructField("k", StringType()), StructField("n", LongType())])
    assert read_keyed_log(spark, os.path.join(scratch, "none"), ["k"], schema).collect() == []


def test_a_compacted_log_reads_the_same(spark, scratch):
    schema = StructType([StructField("k", StringType()), StructField("n", LongType())])
    path, table = os.path.join(scratch, "t"), {}
    sink = KeyedLogSink(path)
    rows = lambda: dict(map(tuple, read_keyed_log(spark, path, ["k"], schema).collect()))
    compact = lambda: compact_keyed_log(spark, path, ["k"], schema)
    assert compact() is None
    folded = []
    for epoch, batch in enumerate([{"a": 1, "b": 2}, {"a": 3, None: 4}, {}, {"b": None, "c": 6}, {"a": 7}, {"c": 8}]):
        for attempt in range(2):  # the newest batch may be repeated after a stop, also once the log was compacted
            sink(spark.createDataFrame(list(batch.items()), schema), epoch)
            table |= batch
            assert rows() == table
            folded.append(compact())
            assert rows() == table
    assert folded == [None, None, 0, None, None, None, 2, None, 3, None, 4, None]


def test_readers_of_a_compacted_log_skip_what_is_folded(spark, scratch):
    schema = StructType([StructField("k", StringType()), StructField("n", LongType())])
    path = os.path.join(scratch, "t")
    sink = KeyedLogSink(path)
    for epoch in range(4):
        sink(spark.createDataFrame([("a", epoch), (f"only {epoch}", epoch)], schema), epoch)
    assert compact_keyed_log(spark, path, ["k"], schema) == 2
    for epoch in range(3):  # made unreadable by this test: whoever opens these files fails
        for folder, _, files in os.walk(os.path.join(path, f"epoch={epoch}")):
            for file in files:
                if file.endswith(".parquet"):
                    with open(os.path.join(folder, file), "wb") as out:
                        out.write(b"not parquet")
    got = read_keyed_log(spark, path, ["k"], schema)
    assert sorted(map(tuple, got.collect())) == [("a", 3), ("only 0", 0), ("only 1", 1), ("only 2", 2), ("only 3", 3)]
