"""The hourly stream: late rows, repeated deliveries and restarts.  The times are made up."""

from __future__ import annotations

from datetime import datetime, timezone

from colloquy import schema as S
from colloquy.sources import store
from colloquy.streaming import activity


def at(day, hour, minute=0):
    return datetime(2026, 5, day, hour, minute, tzinfo=timezone.utc)


def land(spark, folder, table, name, rows):
    spark.createDataFrame(rows, S.TIME_SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/{table}.parquet/batch={name}")


def hours(df):
    return sorted(map(tuple, df.selectExpr("cast(hour as string)", "likes", "follows", "replies").collect()))


def run(spark, source, root, checkpoint):
    activity.start_hourly_activity(spark, source, root, checkpoint).awaitTermination()
    return hours(store.read_side(spark, root, activity.TABLE))


def test_late_rows_correct_published_hours(spark, tmp_path):
    source, root, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))
    land(spark, source, "like_times", 1, [(1, at(4, 9)), (2, at(4, 9, 59)), (2, at(4, 9, 59)), (3, None)])
    land(spark, source, "follow_times", 1, [(1, at(4, 10))])
    land(spark, source, "reply_times", 1, [(1, at(4, 9, 30))])
    first = [("2026-05-04 09:00:00", 2, 0, 1), ("2026-05-04 10:00:00", 0, 1, 0)]
    assert run(spark, source, root, checkpoint) == first
    assert run(spark, source, root, checkpoint) == first  # nothing new
    land(spark, source, "like_times", 2, [(4, at(9, 0)), (1, at(4, 9)), (5, at(4, 9, 1))])  # days late, and one again
    assert run(spark, source, root, checkpoint) == [("2026-05-04 09:00:00", 3, 0, 1), first[1], ("2026-05-09 00:00:00", 1, 0, 0)]


def test_a_stop_while_publishing_loses_nothing(spark, tmp_path, monkeypatch):
    source, root, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))
    for table in S.TIME_SCHEMAS:
        land(spark, source, table, 1, [(1, at(4, 9)), (2, at(4, 11))])
    real, calls = store.versions, []

    def stop_once(*args):
        calls.append(args)
        if len(calls) == 1:
            raise RuntimeError("stopped")
        return real(*args)

    monkeypatch.setattr(activity.store, "versions", stop_once)
    try:
        activity.start_hourly_activity(spark, source, root, checkpoint).awaitTermination()
    except Exception as error:  # the stream reports the stop
        assert "stopped" in str(error)
    assert run(spark, source, root, checkpoint) == [("2026-05-04 09:00:00", 1, 1, 1), ("2026-05-04 11:00:00", 1, 1, 1)]


def test_small_files_make_one_version(spark, tmp_path):
    source, root, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))
    for table in S.TIME_SCHEMAS:
        for name in range(3):
            land(spark, source, table, name, [(name, at(4, 9)), (9, at(4, 9))])
    assert run(spark, source, root, checkpoint) == [("2026-05-04 09:00:00", 4, 4, 4)]
    assert store.versions(spark, root, activity.TABLE) == [1]
