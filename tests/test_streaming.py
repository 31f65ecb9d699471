"""The feed ingest: stream equals batch for any batching, restarts and replays change nothing."""

import os
import shutil
import time
from functools import reduce

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from roadlens.plans import stream as S
from roadlens.schemas import LAYOUTS, TABLE_BY_KIND
from roadlens.session import WRITERS_CONF
from roadlens.sources.tables import extract_lines
from roadlens.streaming.feed import decode_messages, read_feed_files
from roadlens.streaming.ingest import FeedStore, Source
from roadlens.streaming.sinks import StreamCounter, archive_routes

TABLES = ("extract_lines", "feed_lines")


def batch_result(small_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{small_dir}/{t}.parquet'")
    return sorted(con.sql(sql).fetchall(), key=repr)


def land_parts(small_dir, folder, order, n_parts=3):
    """Write the feed as ``n_parts`` files by line_id range, landing them in ``order``."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(f"{small_dir}/feed_lines.parquet").sort_by("line_id")
    size = -(-table.num_rows // n_parts)
    now = time.time()
    for rank, part in enumerate(order):
        path = os.path.join(folder, f"part-{part}.parquet")
        pq.write_table(table.slice(part * size, size), path)
        os.utime(path, (now + rank, now + rank))


def run(spark, store_root, feed_dir, small_dir, checkpoint):
    store = FeedStore(spark, store_root)
    store.bootstrap_once(extract_lines(spark, small_dir))
    store.start(read_feed_files(spark, feed_dir, max_files_per_trigger=1), checkpoint=checkpoint)
    return store


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_stream_equals_batch_in_any_order(spark, small_dir, scratch, order):
    land_parts(small_dir, f"{scratch}/feed", order)
    store = run(spark, f"{scratch}/tables", f"{scratch}/feed", small_dir, f"{scratch}/ckpt")
    assert rows(store.table_sizes()) == batch_result(small_dir, S.INGEST_TABLE_SIZES_SQL)
    assert rows(store.joined()) == batch_result(small_dir, S.STREAM_JOIN_SQL)
    assert rows(store.sizes()) == batch_result(small_dir, S.STREAM_SIZES_SQL)
    assert rows(store.training_counts()) == batch_result(small_dir, S.TRAINING_COUNTS_SQL)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_routes_need_only_the_feed_and_survive_a_restart(spark, small_dir, scratch, order):
    for part in order[:2], order[2:]:
        land_parts(small_dir, f"{scratch}/feed", part)
        archive_routes(read_feed_files(spark, f"{scratch}/feed", max_files_per_trigger=1), f"{scratch}/routes", f"{scratch}/ckpt")
    assert rows(spark.read.parquet(f"{scratch}/routes")) == batch_result(small_dir, S.FEED_ROUTES_SQL)
    assert rows(S.stream_route_feed(spark, small_dir)) == batch_result(small_dir, S.FEED_ROUTES_SQL)


def test_a_table_stored_as_a_folder_is_streamed(spark, small_dir, scratch):
    land_parts(small_dir, f"{scratch}/feed_lines.parquet", (0, 1, 2))
    delivered = S.stream_lines(spark, scratch).selectExpr("line_id", "unix_micros(received_at)", "value")
    assert rows(delivered) == batch_result(small_dir, "SELECT line_id, epoch_us(received_at), value FROM feed_lines")


@pytest.mark.parametrize("job", [S.stream_lines, S.stream_route_feed, S.stream_console_preview])
def test_a_feed_without_files_gives_no_rows(spark, scratch, job):
    os.mkdir(f"{scratch}/feed_lines.parquet")
    assert rows(job(spark, scratch)) == []


def test_stored_batches_keep_a_file_open_per_outcome(spark, small_dir, scratch, monkeypatch):
    save, seen = DataFrameWriter.parquet, {}
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda w, path, *a: (
        seen.update({os.path.basename(path): int(spark.conf.get(WRITERS_CONF))}), save(w, path, *a)))
    FeedStore(spark, scratch).bootstrap_once(extract_lines(spark, small_dir))
    assert seen["records"] == 5 > seen["sizes"]


def test_restart_resumes_from_checkpoint(spark, small_dir, scratch):
    feed = f"{scratch}/feed"
    land_parts(small_dir, feed, (0, 1))
    run(spark, f"{scratch}/tables", feed, small_dir, f"{scratch}/ckpt")
    # The query stopped; a new file lands and the job is started again.
    land_parts(small_dir, feed, (2,))
    store = run(spark, f"{scratch}/tables", feed, small_dir, f"{scratch}/ckpt")
    assert rows(store.table_sizes()) == batch_result(small_dir, S.INGEST_TABLE_SIZES_SQL)
    # Starting once more with nothing new changes nothing.
    store = run(spark, f"{scratch}/tables", feed, small_dir, f"{scratch}/ckpt")
    assert rows(store.joined()) == batch_result(small_dir, S.STREAM_JOIN_SQL)


def test_the_join_keeps_one_state_entry_per_accident(spark, small_dir, scratch):
    land_parts(small_dir, f"{scratch}/feed", (0, 1, 2))
    store = run(spark, f"{scratch}/tables", f"{scratch}/feed", small_dir, f"{scratch}/ckpt")
    entries = sum(o.numRowsTotal for o in store.query.lastProgress.stateOperators if o.operatorName != "dedupe")
    keys = reduce(DataFrame.union, [store.read(table).select("accident_index") for table in TABLE_BY_KIND.values()])
    assert entries == keys.distinct().count()


def test_replayed_batch_changes_nothing(spark, small_dir, scratch):
    store = FeedStore(spark, f"{scratch}/tables")
    store.bootstrap(extract_lines(spark, small_dir))
    feed = Source(spark.read.parquet(f"{small_dir}/feed_lines.parquet")).delivered()
    extract = {lay.kind: store.read(TABLE_BY_KIND[lay.kind]) for lay in LAYOUTS}
    store.process_batch(store.new_rows(feed, extract), 0)
    before = rows(store.table_sizes())
    extract = {lay.kind: store.read(TABLE_BY_KIND[lay.kind]).where("batch_id = -1") for lay in LAYOUTS}
    store.process_batch(store.new_rows(feed, extract), 0)
    store.bootstrap(extract_lines(spark, small_dir))
    assert rows(store.table_sizes()) == before == batch_result(small_dir, S.INGEST_TABLE_SIZES_SQL)


def test_stream_counter_survives_restart(spark, small_dir, scratch):
    feed = f"{scratch}/feed"
    land_parts(small_dir, feed, (1,))
    counter = StreamCounter(spark, f"{scratch}/counter")
    counter.start(read_feed_files(spark, feed, max_files_per_trigger=1), f"{scratch}/ckpt")
    land_parts(small_dir, feed, (2, 0))
    counter = StreamCounter(spark, f"{scratch}/counter")
    counter.start(read_feed_files(spark, feed, max_files_per_trigger=1), f"{scratch}/ckpt")
    assert rows(counter.totals()) == batch_result(small_dir, S.STREAM_COUNTER_SQL)


def test_message_values_decode_byte_for_byte(spark):
    # Made-up messages, one with non-ASCII text and a carriage return.
    texts = ["a,b,c", "Zürich,–,x\r", ""]
    msgs = spark.createDataFrame([(t, bytearray(v.encode("utf-8"))) for t, v in
                                  zip(["t1", "t2", "t3"], texts)], "topic string, value binary")
    got = decode_messages(msgs, "t1, t2").collect()
    assert sorted(r.value for r in got) == sorted(texts[:2])


def test_archived_lines_equal_the_feed(spark, small_dir):
    got = rows(S.stream_lines(spark, small_dir))
    want = rows(spark.read.parquet(f"{small_dir}/feed_lines.parquet").select("line_id", "received_at", "value"))
    assert got == want


def test_continuous_trigger_processes_the_feed(spark, small_dir, scratch):
    land_parts(small_dir, f"{scratch}/feed", (0, 1, 2))
    store = FeedStore(spark, f"{scratch}/tables")
    store.bootstrap_once(extract_lines(spark, small_dir))
    store.start(read_feed_files(spark, f"{scratch}/feed", max_files_per_trigger=1), checkpoint=f"{scratch}/ckpt",
                available_now=False)
    try:
        store.query.processAllAvailable()
    finally:
        store.query.stop()
    assert rows(store.table_sizes()) == batch_result(small_dir, S.INGEST_TABLE_SIZES_SQL)


def test_console_preview_keeps_first_rows_of_each_batch(spark, small_dir):
    shown = S.stream_console_preview(spark, small_dir).collect()
    assert shown
    per_batch = {}
    for r in shown:
        per_batch.setdefault(r.batch_id, []).append(r)
    assert all(len(v) <= 5 for v in per_batch.values())
    routes = {r[0]: (r[1], r[2]) for r in batch_result(small_dir, S.FEED_ROUTES_SQL)}
    for r in shown:
        kind, reason = routes[r.line_id]
        assert r.reason == reason
        assert r.record_kind == (kind if reason is None else r.record_kind)


def test_each_source_has_its_own_delivery_key(spark, scratch):
    """Lines made up for the test: one casualty and one broken line, repeated in every way."""
    good, bad = ",".join(["x", "1", "1", "1", "1", "30", "6", "2"] + ["0"] * 8), "too,short"
    shapes = {"file": "line_id bigint, value string", "topics": "topic string, partition int, offset bigint, value binary",
              "socket": "value string"}
    first = {"file": [(1, good), (1, good), (2, good), (None, good), (None, good)],
             "topics": [("a", 0, 1, good.encode()), ("a", 0, 1, good.encode()), ("a", 1, 1, bad.encode()), ("b", 0, 1, good.encode())],
             "socket": [(good,), (good,), (bad,)]}
    again = {"file": [(2, good), (3, good)], "topics": [("a", 0, 1, good.encode()), ("b", 0, 2, bad.encode())], "socket": [(good,)]}
    for rows_ in first, again:  # the second delivery arrives after a stop
        for name, shape in shapes.items():
            spark.createDataFrame(rows_[name], shape).write.mode("append").parquet(f"{scratch}/{name}")
        store = FeedStore(spark, f"{scratch}/tables")
        store.bootstrap_once(spark.createDataFrame([(1, good)], "line_id bigint, value string"))
        streams = {n: spark.readStream.schema(s).parquet(f"{scratch}/{n}") for n, s in shapes.items()}
        store.start(Source(streams["file"], "file"), Source(streams["topics"], F.col("topic"), ("topic", "partition", "offset")),
                    Source(streams["socket"], "socket", ()), checkpoint=f"{scratch}/ckpt")
    report = {r.source: (r.n_casualties, r.n_rejected) for r in store.source_report(["extract", "file", "a", "b", "socket", "none"]).collect()}
    assert report == {"extract": (1, 0), "file": (5, 0), "a": (1, 1), "b": (1, 1), "socket": (3, 1), "none": (0, 0)}


def test_a_batch_reads_no_stored_records_but_its_own(spark, small_dir, scratch):
    land_parts(small_dir, f"{scratch}/feed", (0, 1))
    store = run(spark, f"{scratch}/tables", f"{scratch}/feed", small_dir, f"{scratch}/ckpt")
    sources = [s.description for s in store.query.lastProgress.sources]
    # The extract is read once, as a stream; the last batch found nothing new there.
    assert sum("batch_id=-1" in s for s in sources) == 3
    assert all(s.numInputRows == 0 for s in store.query.lastProgress.sources if "batch_id=-1" in s.description)


def test_a_changed_extract_is_loaded_again(spark, small_dir, scratch):
    shutil.copy(f"{small_dir}/feed_lines.parquet", scratch)
    extract = pq.read_table(f"{small_dir}/extract_lines.parquet")
    counts = []
    for size in (200, 500):
        pq.write_table(extract.slice(0, size), f"{scratch}/extract_lines.parquet")
        spark.catalog.refreshByPath(scratch)
        counts.append({(r.record_kind, r.origin): r.n_rows for r in S.stream_append_tables(spark, scratch).collect()})
    assert sum(n for (_, o), n in counts[1].items() if o == "extract") > sum(n for (_, o), n in counts[0].items() if o == "extract")
    assert all(counts[0][k] == n for k, n in counts[1].items() if k[1] == "feed")
