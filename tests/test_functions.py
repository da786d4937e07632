"""Column rules on hand-built values: JSON numbers, names, times, tiers and classes."""

import datetime as dt

from pyspark.sql import functions as F

from vidpulse.functions import json_values as J
from vidpulse.functions.names import declared_batch_size, snapshot_name_parts
from vidpulse.functions.tiers import engagement_class, hours_class, play_rate_class, rf_segment, visitor_segment
from vidpulse.functions.times import parse_iso_utc, wall_clock_to_utc


def test_whole_number_and_number_rules(spark):
    # Payload values made up for the test.
    rows = [
        ('{"a": 6000}', 6000, 6000.0),
        ('{"a": 6000.0}', 6000, 6000.0),
        ('{"a": 6e3}', 6000, 6000.0),
        ('{"a": 2.5}', None, 2.5),
        ('{"a": "6000"}', None, None),
        ('{"a": true}', None, None),
        ('{"a": null}', None, None),
        ('{"b": 1}', None, None),
        ('{"a": 99999999999999999999}', None, 1e20),
        ('{"a": -3}', -3, -3.0),
    ]
    df = spark.createDataFrame(rows, "body string, whole bigint, num double")
    obj = J.parse_object(F.col("body"))
    got = df.select(
        "whole", "num", J.whole_number(J.field(obj, "a")).alias("w"), J.number(J.field(obj, "a")).alias("n")
    )
    for r in got.collect():
        assert r.w == r.whole and r.n == r.num, r


def test_parse_object_rejects_non_objects(spark):
    # Truncated, HTML and repeated-key bodies below are made up for the test.
    texts = ['{"a": 1}', "  \n{\"a\": 1}", "[1, 2]", '{"a": 1', "", None, "<html></html>", '"text"', '{"a": 1, "a": 2}']
    df = spark.createDataFrame([(t,) for t in texts], "body string")
    got = [r.ok for r in df.select(J.parse_object(F.col("body")).isNotNull().alias("ok")).collect()]
    assert got == [True, True, False, False, False, False, False, False, False]


def test_has_any_field_counts_null_values_as_present(spark):
    df = spark.createDataFrame([('{"engagement": null}',), ('{"error": "x"}',), ("{}",)], "body string")
    obj = J.parse_object(F.col("body"))
    got = [r.h for r in df.select(J.has_any_field(obj, ["engagement", "engagement_data"]).alias("h")).collect()]
    assert got == [True, False, False]


def test_equal_numbers_have_one_form(spark):
    # Bodies made up for the test; each line holds equal ones.
    same = [
        ['{"a": 6000}', '{"a": 6e3}', '{"a": 6000.0}', '{"a": 0.6E+4}'], ['{"a": 0.00001}', '{"a": 1e-05}'],
        ['{"a": [1, 0, 2.5]}', '{"a": [1e0, 0e0, 25e-1]}'], ['{"a": 1e300}', '{"a": 10e299}'], ['{"a": -1e-40}'], ['{"a": 0}', '{"a": 0.0e5}'],
        ['{"a": "6e3, 1.0]", "b": 7}', '{"b": 7e0, "a": "6e3, 1.0]"}'], ['{"a": "6000, 1]", "b": 7}'], ['{"a": "x\\"1.0E5}", "b": 1e1}'],
    ]
    df = spark.createDataFrame([(row, body) for row, bodies in enumerate(same) for body in bodies], "row int, body string")
    forms = df.select("row", J.canonical_text(J.parse_object(F.col("body"))).alias("form")).distinct().collect()
    assert sorted(row.row for row in forms) == list(range(len(same)))
    assert len({row.form for row in forms}) == len(same)
    assert '{"a":6000}' in {row.form for row in forms}


def test_canonical_digest_ignores_key_order_space_and_zero_fractions(spark):
    a = '{"load_count": 6000, "play_rate": 0.5}'
    same = ['{ "play_rate": 0.50,\n  "load_count": 6000.0 }', '{"play_rate":0.5,"load_count":6000}']
    different = ['{"load_count": 6000, "play_rate": 0.5, "x": null}', '{"load_count": 6001, "play_rate": 0.5}',
                 '{"load_count": [1, 2]}', '{"load_count": [2, 1]}']
    df = spark.createDataFrame([(t,) for t in [a, *same, *different]], "body string")
    digests = [r.d for r in df.select(J.canonical_digest(J.parse_object(F.col("body"))).alias("d")).collect()]
    assert digests[1] == digests[0] and digests[2] == digests[0]
    assert len(set(digests[3:])) == 4 and digests[0] not in digests[3:]


def test_snapshot_names(spark):
    keys = [
        ("raw-data/media/media_a_b_20240105_101500.json", True, "a_b", dt.datetime(2024, 1, 5, 10, 15)),
        ("raw-data/media/backfill_media_2026/media_x1_20260301_000000.json", True, "x1", dt.datetime(2026, 3, 1)),
        ("raw-data/media/media_x1_20260230_000000.json", False, None, None),
        ("raw-data/media/media__20260301_000000.json", False, None, None),
        ("raw-data/media/Media_x1_20260301_000000.json", False, None, None),
        ("raw-data/media/media_x1_latest.json", False, None, None),
        ("raw-data/media/_SUCCESS", False, None, None),
        ("raw-data/media/media-x1-3.json", False, None, None),
    ]
    df = spark.createDataFrame([(k,) for k, *_ in keys], "object_key string")
    ok, media_id, ts = snapshot_name_parts(F.col("object_key"), "media")
    got = df.select(ok.alias("ok"), media_id.alias("m"), ts.alias("t")).collect()
    for (key, e_ok, e_id, e_ts), r in zip(keys, got):
        assert (r.ok, r.m, r.t) == (e_ok, e_id, e_ts), key


def test_iso_times_and_batch_sizes(spark):
    texts = [
        ("2026-01-02T09:00:00.123Z", dt.datetime(2026, 1, 2, 9, 0, 0, 123000)),
        ("2026-01-02T09:00:00Z", dt.datetime(2026, 1, 2, 9)),
        ("2026-01-02 09:00:00", dt.datetime(2026, 1, 2, 9)),
        ("2026-01-02T09:00:00.5+00:00", dt.datetime(2026, 1, 2, 9, 0, 0, 500000)),
        ("2026-02-30T09:00:00Z", None),
        ("2026-01-02T09:00:00+01:00", None),
        ("unknown", None), ("N/A", None), ("", None), (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "s string")
    got = [r.t for r in df.select(parse_iso_utc(F.col("s")).alias("t")).collect()]
    assert got == [e for _, e in texts]
    keys = spark.createDataFrame([("v/visitors_20260101_000000_batch_12.json",), ("v/other.json",)], "k string")
    assert [r.n for r in keys.select(declared_batch_size(F.col("k")).alias("n")).collect()] == [12, None]


def test_los_angeles_stamps(spark):
    walls = [
        (dt.datetime(2026, 1, 15, 12, 0), dt.datetime(2026, 1, 15, 20, 0)),
        (dt.datetime(2026, 11, 1, 1, 30), dt.datetime(2026, 11, 1, 8, 30)),   # repeated hour: earlier instant
        (dt.datetime(2026, 3, 8, 2, 30), dt.datetime(2026, 3, 8, 10, 30)),    # skipped hour: offset before
    ]
    df = spark.createDataFrame([(w,) for w, _ in walls], "w timestamp")
    assert [r.u for r in df.select(wall_clock_to_utc(F.col("w")).alias("u")).collect()] == [u for _, u in walls]


def test_tiers_and_classes(spark):
    rates = [(0.2, "High"), (0.1999, "Medium"), (0.1, "Medium"), (0.0999, "Low"), (None, "Low"), (float("nan"), "Low")]
    df = spark.createDataFrame(rates, "v double, e string")
    assert all(r.c == r.e for r in df.select("e", play_rate_class(F.col("v")).alias("c")).collect())
    hours = [(500.0, "High"), (499.9, "Medium"), (100.0, "Medium"), (99.9, "Low"), (None, "Low")]
    df = spark.createDataFrame(hours, "v double, e string")
    assert all(r.c == r.e for r in df.select("e", hours_class(F.col("v")).alias("c")).collect())
    freq = [(1, "Rare"), (2, "Occasional"), (4, "Occasional"), (5, "Frequent"), (None, "Rare")]
    df = spark.createDataFrame(freq, "v bigint, e string")
    assert all(r.c == r.e for r in df.select("e", visitor_segment(F.col("v")).alias("c")).collect())
    plays = [
        (1001, 0.21, "High Engagement"), (1001, 0.2, "Low Engagement"), (1001, float("nan"), "Low Engagement"),
        (1000, 0.9, "Medium Engagement"), (500, None, "Medium Engagement"), (499, 0.9, "Low Engagement"),
        (None, 0.9, "Low Engagement"),
    ]
    df = spark.createDataFrame(plays, "p bigint, r double, e string")
    assert all(r.c == r.e for r in df.select("e", engagement_class(F.col("p"), F.col("r")).alias("c")).collect())
    rf = [(7, 0, "Active"), (-1, 0, "Active"), (8, 3, "Infrequent"), (None, 3, "Infrequent"),
          (8, 2, "Dormant"), (None, None, "Dormant")]
    df = spark.createDataFrame(rf, "r int, f bigint, e string")
    assert all(r.c == r.e for r in df.select("e", rf_segment(F.col("r"), F.col("f")).alias("c")).collect())
