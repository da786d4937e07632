"""Hand-built edge cases for the gold table, the reports and the checks."""

import datetime as dt

from pyspark.sql import functions as F

from vidpulse.operators.distribution import value_counts, with_share
from vidpulse.plans import gold, reports, silver, validation

OBJECTS = "object_key string, landed_at timestamp, body string"


def test_recency_counts_calendar_days(spark):
    rows = [("a", dt.datetime(2024, 1, 31, 23, 59, 59)), ("b", dt.datetime(2024, 2, 2)), ("c", None)]
    visitors = spark.createDataFrame(rows, "visitor_key string, last_active_at timestamp").select(
        "visitor_key", F.lit(None).cast("timestamp").alias("created_at"), "last_active_at",
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("last_event_key", "string"), ("load_count", "bigint"), ("play_count", "bigint"),
            ("identifying_event_key", "string"), ("name", "string"), ("email", "string"), ("org_name", "string"),
            ("org_title", "string"), ("browser", "string"), ("browser_version", "string"), ("platform", "string"),
            ("mobile", "boolean"), ("ingested_at", "timestamp")]],
    )
    got = {r.visitor_key: r.recency_days
           for r in gold.audience_insights(visitors, F.lit("2024-02-01").cast("date")).collect()}
    assert got == {"a": 1, "b": -1, "c": None}


def test_media_without_curves_keeps_nulls_and_orphan_curves_vanish(spark):
    # Objects made up for the test.
    t = dt.datetime(2026, 1, 2)
    stats = spark.createDataFrame([
        ("raw/media/media_m1_20260101_100000.json", t, '{"load_count": 6000, "play_count": 1200, '
         '"play_rate": 0.2, "hours_watched": 150.0, "engagement": 0.5, "visitors": 4000}'),
        ("raw/media/media_m2_20260101_100000.json", t, '{"play_count": 0, "hours_watched": null}'),
    ], OBJECTS)
    curves = spark.createDataFrame([
        ("raw/e/media_engagement_m1_20260101_100000.json", t,
         '{"engagement": 0.5, "engagement_data": [10, 8, 6], "rewatch_data": [2, 0, 1]}'),
        ("raw/e/media_engagement_m9_20260101_100000.json", t, '{"engagement_data": [1]}'),
    ], OBJECTS)
    perf = {r.media_id: r for r in gold.media_performance(
        silver.fact_media(stats), silver.fact_media_engagement(curves)).collect()}
    assert set(perf) == {"m1", "m2"}
    m1, m2 = perf["m1"], perf["m2"]
    assert (m1.engagement_points, m1.total_engagement_count, m1.total_rewatch_count) == (3, 24, 3)
    assert m1.avg_engagement_per_second == 8.0
    assert (m1.play_rate_class, m1.hours_class) == ("High", "Medium")
    assert (m2.engagement_points, m2.total_engagement_count, m2.total_rewatch_count,
            m2.avg_engagement_per_second) == (None, None, None, None)
    summary = {r.media_id: r for r in reports.summarize_media(
        gold.media_performance(silver.fact_media(stats), silver.fact_media_engagement(curves))).collect()}
    assert summary["m1"].avg_watch_time_per_play == 0.125
    assert summary["m2"].total_plays == 0 and summary["m2"].total_watch_time == 0.0
    assert summary["m2"].avg_watch_time_per_play is None
    classes = {r.media_id: r.engagement_class for r in reports.classify_media(
        gold.media_performance(silver.fact_media(stats), silver.fact_media_engagement(curves))).collect()}
    assert classes == {"m1": "Low Engagement", "m2": "Low Engagement"}  # rate 0.2 is not above 0.2


def test_corrupt_newest_object_loses_to_older_valid_one(spark):
    # Objects made up for the test, the newest one truncated on purpose.
    t = dt.datetime(2026, 1, 5)
    stats = spark.createDataFrame([
        ("raw/media/media_m1_20260101_100000.json", t, '{"play_count": 10}'),
        ("raw/media/media_m1_20260102_100000.json", t, '{"play_count": 11'),
        ("raw/media/media_m1_20260103_100000.json", t, '{"error": "rate limited"}'),
    ], OBJECTS)
    rows = silver.fact_media(stats).collect()
    assert [(r.media_id, r.play_count, r.snapshot_ts) for r in rows] == [("m1", 10, dt.datetime(2026, 1, 1, 10))]
    reasons = {r.object_key[-20:]: r.reason for r in silver.quarantined(stats, "media").collect()}
    assert sorted(reasons.values()) == ["bad_body", "bad_body"]


def test_shares_leave_out_null_values(spark):
    df = spark.createDataFrame([("mac",), ("mac",), ("ios",), (None,)], "platform string")
    got = {r.platform: (r["count"], round(r.share, 6)) for r in with_share(value_counts(df, "platform"), "count").collect()}
    assert got == {"mac": (2, round(2 / 3, 6)), "ios": (1, round(1 / 3, 6))}


def test_curve_alignment_reports_unequal_or_missing_arrays(spark):
    # Curve bodies made up for the test.
    t = dt.datetime(2026, 1, 2)
    curves = spark.createDataFrame([
        ("e/media_engagement_a_20260101_100000.json", t, '{"engagement_data": [1, 2], "rewatch_data": [1]}'),
        ("e/media_engagement_b_20260101_100000.json", t, '{"engagement_data": [1, 2]}'),
        ("e/media_engagement_c_20260101_100000.json", t, '{"engagement_data": [1, 2], "rewatch_data": [0, 0]}'),
        ("e/media_engagement_d_20260101_100000.json", t, '{"error": "x"}'),
        ("e/not_a_curve.json", t, '{"engagement_data": []}'),
    ], OBJECTS)
    got = {r.media_id: (r.engagement_len, r.rewatch_len, r.is_valid)
           for r in validation.curve_alignment(curves).collect()}
    assert got == {"a": (2, 1, False), "b": (2, None, False), "c": (2, 2, True), "d": (None, None, False)}
