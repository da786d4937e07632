"""Operators on hand-built rows, checked against brute-force versions written in plain Python."""

import datetime as dt
import random

from pyspark.sql import functions as F
from vidpulse.operators.changes import mark_changes, with_previous
from vidpulse.operators.latest import latest_per_key
from vidpulse.plans.ingest import changed_polls


def test_latest_per_key_null_loses_unless_alone(spark):
    rows = [("a", None, "e1"), ("a", dt.datetime(2026, 1, 3), "e2"), ("a", dt.datetime(2026, 1, 5), "e3"),
            ("b", None, "e4"), ("c", dt.datetime(2026, 1, 5), "e5"), ("c", dt.datetime(2026, 1, 5), "e6")]
    df = spark.createDataFrame(rows, "k string, t timestamp, e string")
    got = {r.k: r.e for r in latest_per_key(df, ["k"], ["t", "e"]).collect()}
    assert got == {"a": "e3", "b": "e4", "c": "e6"}


def _brute_previous(rows):
    """(key, ts, id, value) rows -> {id: previous value of the same key in (ts, id) order}."""
    out, last = {}, {}
    for key, ts, rid, value in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        out[rid] = last.get(key)
        last[key] = value
    return out


def test_with_previous_matches_brute_force_across_chunks(spark):
    rng = random.Random(7)
    rows = []
    for rid in range(400):
        key = "hot" if rng.random() < 0.5 else f"k{rng.randint(0, 5)}"
        at = dt.datetime(2026, 1, 1) + dt.timedelta(hours=rng.randint(0, 24 * 20))
        rows.append((key, at, rid, rng.randint(0, 3)))
    df = spark.createDataFrame(rows, "k string, ts timestamp, id bigint, v bigint")
    got = with_previous(df, "k", ["ts", "id"], ["v"], F.date_trunc("day", F.col("ts")))
    expected = _brute_previous(rows)
    assert {r.id: r.prev_v for r in got.collect()} == expected


def test_mark_changes_keeps_a_b_a(spark):
    rows = [("m", dt.datetime(2026, 1, d), d, v) for d, v in [(1, "A"), (2, "A"), (3, "B"), (4, "A")]]
    df = spark.createDataFrame(rows, "k string, ts timestamp, id bigint, v string")
    got = mark_changes(df, "k", ["ts", "id"], "v", F.date_trunc("month", F.col("ts")))
    assert sorted(r.id for r in got.where("changed").collect()) == [1, 3, 4]
    seed = spark.createDataFrame([("m", "A")], "k string, v string")
    got = mark_changes(df, "k", ["ts", "id"], "v", F.date_trunc("month", F.col("ts")), seed)
    assert sorted(r.id for r in got.where("changed").collect()) == [3, 4]


def test_changed_polls_compare_json_values(spark):
    # Polls, including the failed and garbled ones, are made up for the test.
    t = dt.datetime(2026, 1, 1)
    polls = [
        (1, 1, "m", t, 200, '{"load_count": 1, "play_count": 2}'),
        (2, 1, "m", t + dt.timedelta(hours=1), 200, '{"play_count": 2.0, "load_count": 1}'),   # same value
        (3, 2, "m", t + dt.timedelta(hours=2), 503, None),                                      # failed: ignored
        (4, 2, "m", t + dt.timedelta(hours=3), 200, "<html>bad gateway</html>"),                # not usable
        (5, 3, "m", t + dt.timedelta(hours=4), 200, '{"load_count": 1, "play_count": 3}'),
        (6, 3, "m", t + dt.timedelta(hours=4), 200, '{"load_count": 1, "play_count": 3}'),      # repeated delivery
        (7, 4, "m", t + dt.timedelta(hours=5), 200, '{"load_count": 1, "play_count": 2}'),
        (8, 4, "m", t + dt.timedelta(hours=6), 200, '{"load_count": 1, "play_count": 2, "x": null}'),
        (9, 1, "n", t, 200, '{"load_count": 1, "play_count": 2}'),
    ]
    df = spark.createDataFrame(
        polls, "poll_id bigint, run_id bigint, media_id string, polled_at timestamp, http_status int, payload string"
    )
    assert sorted(r.poll_id for r in changed_polls(df).collect()) == [1, 5, 7, 8, 9]


def test_counter_regressions_on_built_snapshots(spark):
    from vidpulse.plans.quality import regressions

    t = dt.datetime(2026, 1, 1)
    rows = [
        ("k1", "m", t, 10, 5, 8),
        ("k2", "m", t + dt.timedelta(days=1), 9, 6, 8),          # loads went down by 1
        ("k3", "m", t + dt.timedelta(days=1, hours=1), 12, 4, None),  # plays down by 2, visitors unknown
        ("k4", "n", t, 1, 1, 1),
    ]
    df = spark.createDataFrame(rows, "object_key string, media_id string, snapshot_ts timestamp, "
                                     "load_count bigint, play_count bigint, visitors bigint")
    got = sorted((r.object_key, r.metric, r.previous, r.current, r.dropped_by) for r in regressions(df).collect())
    assert got == [("k2", "load_count", 10, 9, 1), ("k3", "play_count", 6, 4, 2)]


def test_top_by_frequency_ranks_nulls_last_and_ties_by_key(spark):
    from vidpulse.plans.reports import top_by_frequency

    rows = [("b", 5, 1), ("a", 5, 2), ("c", None, 3), ("d", 9, None), ("e", 1, 0)]
    df = spark.createDataFrame(rows, "visitor_key string, frequency bigint, recency_days int")
    got = [(r["rank"], r.visitor_key) for r in top_by_frequency(df, 4).collect()]
    assert got == [(1, "d"), (2, "a"), (3, "b"), (4, "e")]
    got = [(r["rank"], r.visitor_key) for r in top_by_frequency(df, 10).collect()]
    assert got == [(1, "d"), (2, "a"), (3, "b"), (4, "e"), (5, "c")]
