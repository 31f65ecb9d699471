"""Record versions, statistics, predictions and compaction: any order of arrival, restarts and replays give the same."""

import os

import pytest

from roadlens.plans import upkeep as U
from roadlens.plans.stream import INGEST_TABLE_SIZES_SQL
from roadlens.schemas import CASUALTY_COLUMNS, TABLE_BY_KIND
from roadlens.sources.lines import routed_records
from roadlens.sources.tables import extract_lines
from roadlens.streaming.feed import read_feed_files
from roadlens.streaming.ingest import FeedStore, Source, once
from roadlens.streaming.statistics import COLUMNS, TableStatistics
from roadlens.streaming.versions import CurrentRecords
from test_streaming import batch_result, land_parts, rows


def casualty(key: str, severity: str = "3") -> str:
    """A casualty line made up for the test."""
    return ",".join([key, " 1", "2", "1", "1", "30", "6", severity] + ["0"] * (len(CASUALTY_COLUMNS) - 8))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_current_records_match_sql(spark, data_root, folder):
    for _ in range(2):  # the second run finds nothing new
        assert rows(U.current_records(spark, f"{data_root}/{folder}")) == batch_result(f"{data_root}/{folder}", U.CURRENT_RECORDS_SQL)


def test_an_older_line_read_later_replaces_nothing(spark, scratch):
    records = CurrentRecords(spark, f"{scratch}/changes")
    newest = casualty("a1 ", "1")
    deliveries = [[(5, casualty("A1"))], [(9, newest), (9, newest)], [(7, casualty("\ufeffa1", "2")), (8, "too,short")]]
    for lines in deliveries:
        spark.createDataFrame(lines, "line_id bigint, value string").write.mode("append").parquet(f"{scratch}/feed")
        feed = spark.readStream.schema("line_id bigint, value string").parquet(f"{scratch}/feed")
        records.start(once(Source(feed).delivered()), f"{scratch}/ckpt")
    assert rows(records.read()) == [("casualty", "A1", "1", "2", 3, newest)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_statistics_of_growing_tables(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {(r.table_name, r.column_name): r for r in U.stream_describe_tables(spark, data_dir).collect()}
    exact = {r[:2]: r[2:] for r in batch_result(data_dir, U.EXACT_STATISTICS_SQL)}
    assert set(got) == set(exact) == set(COLUMNS)
    store = U.ingest(spark, data_dir)
    for key, (n, mean, std, low, high) in exact.items():
        r = got[key]
        assert (r.n, r.min, r.max) == (n, low, high)
        assert (r.mean, r["std"]) == pytest.approx((mean, std), rel=1e-9)
        values = sorted(v for (v,) in store.read(key[0]).select(key[1]).collect())
        for share, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            first = values.index(int(value))
            last = first + values.count(int(value))
            assert first - max(1, 0.01 * n) <= share * n <= last + max(1, 0.01 * n)


def test_statistics_by_batches_restarted_and_replayed(spark, small_dir, scratch):
    whole = TableStatistics(spark, f"{scratch}/whole")
    parts = TableStatistics(spark, f"{scratch}/parts")
    assert {(r.n, r.mean, r.p50) for r in parts.read().collect()} == {(0, None, None)}
    for order in ((2, 0), (1,)):
        land_parts(small_dir, f"{scratch}/feed", order)
        feed = read_feed_files(spark, f"{scratch}/feed", max_files_per_trigger=1)
        parts.start(once(Source(feed).delivered()), f"{scratch}/ckpt")
    lines = spark.read.parquet(f"{small_dir}/feed_lines.parquet").dropDuplicates(["line_id"])
    for _ in range(2):  # a batch that is replayed counts once
        whole.add(routed_records(lines, keep=()), 0)
    for a, b in zip(rows(parts.read()), rows(whole.read()), strict=True):
        assert a[:3] == b[:3]
        assert a[3:5] == pytest.approx(b[3:5], rel=1e-9)
        assert (a[5], a[9]) == (b[5], b[9])


def test_predictions_are_leaf_means_and_survive_a_restart(spark, small_dir):
    first = rows(U.score_feed_severity(spark, small_dir))
    assert first == rows(U.score_feed_severity(spark, small_dir))
    accidents = batch_result(small_dir, U.FEED_ACCIDENTS_SQL)
    assert sorted(r[:3] for r in first) == sorted(r[:3] for r in accidents)
    codes, by_line, seen = {r[0]: r[3:] for r in accidents}, {r[0]: r[3] for r in first}, {}
    for line, features in codes.items():
        assert (by_line[line] is None) == any(f is None for f in features)
        assert seen.setdefault(features, by_line[line]) == by_line[line]
    assert len({p for p in by_line.values() if p is not None}) > 1


def stored_lines(store):
    return {t: rows(store.read(t)) for t in TABLE_BY_KIND.values()}


def test_compaction_keeps_every_record_for_every_reader(spark, small_dir, scratch):
    store = FeedStore(spark, f"{scratch}/tables")
    store.compact()  # nothing is stored yet
    store.bootstrap_once(extract_lines(spark, small_dir))

    def grow(part):
        land_parts(small_dir, f"{scratch}/feed", part)
        store.start(read_feed_files(spark, f"{scratch}/feed", max_files_per_trigger=1), checkpoint=f"{scratch}/ckpt")

    grow((0, 1))
    before, files = stored_lines(store), store.record_files()
    readers = {t: store.read(t) for t in before}  # they start before the job and read after it
    store.compact()
    assert all(n > 1 for n, _ in files.values())
    assert {n for n, _ in store.record_files().values()} == {1}
    assert before == stored_lines(store) == {t: rows(r) for t, r in readers.items()}
    assert [r.schema for r in readers.values()] == [store.read(t).schema for t in readers]
    version = store.compacted_version()
    store.compact()  # there is nothing left to merge
    assert store.compacted_version() == version
    grow((2,))
    assert rows(store.table_sizes()) == batch_result(small_dir, INGEST_TABLE_SIZES_SQL)
    store.compact()
    assert rows(store.table_sizes()) == batch_result(small_dir, INGEST_TABLE_SIZES_SQL)
    assert {n for n, _ in store.record_files().values()} == {1}


def test_compaction_report(spark, small_dir):
    report = {r.table_name: r for r in U.compact_stored_tables(spark, small_dir).collect()}
    assert set(report) == set(TABLE_BY_KIND.values())
    assert all(r.n_files_after <= min(r.n_files_before, 1 + r.n_bytes / 2**26) for r in report.values())


def test_predictions_of_a_feed_stored_as_a_folder(spark, small_dir, scratch):
    os.symlink(f"{small_dir}/accident_records.parquet", f"{scratch}/accident_records.parquet")
    os.mkdir(f"{scratch}/feed_lines.parquet")
    assert rows(U.score_feed_severity(spark, scratch)) == []
    land_parts(small_dir, f"{scratch}/feed_lines.parquet", (0, 1, 2))
    scored = U.score_feed_severity(spark, scratch).select("line_id", "accident_index", "accident_severity")
    assert rows(scored) == batch_result(small_dir, f"SELECT line_id, accident_index, accident_severity FROM ({U.FEED_ACCIDENTS_SQL})")
