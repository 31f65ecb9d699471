"""The durable road-type/speed-limit counter."""

from roadlens.operators.counters import CounterStore, lookup, totals_of

SCHEMA = "increment_id long, batch_id long, counter_key string, amount int, sent_at timestamp"


def incs(spark, rows):
    return spark.createDataFrame([(i, b, k, a, None) for i, b, k, a in rows], SCHEMA)


def test_replayed_batch_counts_once(spark, scratch):
    store = CounterStore(spark, scratch)
    first = incs(spark, [(1, 10, "6_30", 2)])
    second = incs(spark, [(2, 11, "6_30", 3)])
    store.apply(first)
    store.apply(second)
    store.apply(second)
    assert {r.counter_key: r.total for r in store.totals().collect()} == {"6_30": 5}
    keys = spark.createDataFrame([("6_30",), ("9_99",)], "counter_key string")
    got = {r.counter_key: r.total for r in lookup(keys, store.totals()).collect()}
    assert got == {"6_30": 5, "9_99": 0}


def test_copies_in_one_log_count_once_and_corrections_count(spark):
    log = incs(spark, [(1, 1, "6_30", 1), (1, 1, "6_30", 1), (2, 1, "6_", 0), (3, 2, "6_30", -1)])
    got = {r.counter_key: r.total for r in totals_of(log).collect()}
    assert got == {"6_30": 0, "6_": 0}


def test_a_batch_in_two_parts_adds_up(spark, scratch):
    store = CounterStore(spark, f"{scratch}/counter")
    store.apply(incs(spark, [(1, 10, "6_30", 2)]))
    store.apply(incs(spark, [(1, 10, "6_30", 2), (2, 10, "6_30", 3)]))
    assert [r.total for r in store.totals().collect()] == [5]
