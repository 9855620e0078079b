"""The exactly-once upsert sink: replays, newest row per key, snapshots."""

from __future__ import annotations

from lakewatch.streaming.sinks import UpsertLog


def _rows(spark, pairs):
    return spark.createDataFrame(pairs, "k string, v long")


def test_replayed_batch_overwrites_its_own_rows(spark, scratch):
    log = UpsertLog(f"{scratch}/log", ["k"])
    log.write(_rows(spark, [("a", 1), ("b", 1)]), 0)
    log.write(_rows(spark, [("a", 2)]), 1)
    log.write(_rows(spark, [("a", 2)]), 1)  # the same batch again after a restart
    got = {r.k: r.v for r in log.read_latest(spark).collect()}
    assert got == {"a": 2, "b": 1}
    assert log.read_all(spark).count() == 3


def test_snapshots_keep_reads_equal(spark, scratch):
    plain = UpsertLog(f"{scratch}/plain", ["k"], snapshot_every=0)
    snap = UpsertLog(f"{scratch}/snap", ["k"], snapshot_every=3)
    for batch in range(8):
        rows = _rows(spark, [(f"k{batch % 4}", batch), (f"x{batch}", batch)])
        plain.write(rows, batch)
        snap.write(rows, batch)
        snap.write(rows, batch)  # replays rewrite the batch and its snapshot
    expected = sorted(map(tuple, plain.read_latest(spark).collect()))
    assert sorted(map(tuple, snap.read_latest(spark).collect())) == expected
    snapshots = spark.read.parquet(f"{scratch}/snap_snapshots")
    assert sorted(r[0] for r in snapshots.select("snapshot_id").distinct().collect()) == [3, 6]
