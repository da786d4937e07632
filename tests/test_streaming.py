"""Streaming jobs fed slice by slice, with a restart, end equal to the batch jobs."""

import datetime as dt

from pyspark.sql import functions as F

from vidpulse.operators.feed import taken_records
from vidpulse.plans import gold, ingest, silver
from vidpulse.sources.tables import read_table
from vidpulse.streaming import changes, feed, media, visitors


def _land_slices(df, order, path, slices):
    lo, hi = df.select(F.min(order), F.max(order)).first()
    step = (hi - lo) / slices
    out = []
    for i in range(slices):
        a, b = lo + i * step, (hi + 1 if i == slices - 1 else lo + (i + 1) * step)
        out.append(df.where((order >= a) & (order < b)))
    return out


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_visitor_stream_equals_batch(spark, data_dir, work_dir):
    records = read_table(spark, f"{data_dir}/odd", "visitor_records")
    order = F.unix_micros("landed_at").cast("double")
    landing, table, ckpt = f"{work_dir}/landing", f"{work_dir}/table", f"{work_dir}/ckpt"
    for i, part in enumerate(_land_slices(records, order, landing, 3)):
        part.coalesce(1).write.mode("append").parquet(landing)
        if i != 1:
            visitors.run_visitor_stream(spark, landing, table, ckpt, max_files_per_trigger=1)
        if i == 0:
            visitors.compact_visitor_tables(spark, table)
    cols = [c for c in silver.fact_visitors(records).columns if c != "ingested_at"]
    assert _rows(visitors.read_current_visitors(spark, table), cols) == _rows(silver.fact_visitors(records), cols)
    for as_of in ("2027-01-01", "2027-03-01"):
        audience = gold.audience_from_raw(spark, f"{data_dir}/odd", as_of)
        cols = [c for c in audience.columns if c != "ingested_at"]
        assert _rows(visitors.read_audience(spark, table, as_of), cols) == _rows(audience, cols)
    counts = {r.platform: r["count"] for r in visitors.read_platform_counts(spark, table).collect()}
    expected = {r.platform: r["count"] for r in silver.fact_visitors(records).where("platform is not null")
                .groupBy("platform").count().collect()}
    assert counts == expected


def test_change_stream_with_late_polls_equals_batch(spark, data_dir, work_dir):
    polls = read_table(spark, f"{data_dir}/odd", "stat_polls")
    landing, table, ckpt = f"{work_dir}/landing", f"{work_dir}/table", f"{work_dir}/ckpt"
    for i, part in enumerate(_land_slices(polls, F.col("poll_id").cast("double"), landing, 4)):
        part.coalesce(1).write.mode("append").parquet(landing)
        if i in (0, 3):
            changes.run_change_stream(spark, landing, table, ckpt, max_files_per_trigger=1)
        if i == 0:
            changes.compact_decisions(spark, table)
    cols = ["poll_id", "media_id", "snapshot_ts", "payload"]
    assert _rows(changes.read_changes(spark, table), cols) == _rows(ingest.changed_polls(polls), cols)


def test_polls_late_by_months_revise_earlier_decisions(spark, work_dir):
    # Made-up polls: (poll_id, day, value), one list per run of the stream.
    runs = [[(1, 0, "A"), (2, 10, "B"), (3, 60, "B")], [(4, 5, "B")], [(5, 200, "C"), (6, 7, "A")]]
    standing = [[1, 2], [1, 4], [1, 2, 4, 5, 6]]
    schema = "poll_id long, run_id long, media_id string, polled_at timestamp, http_status int, payload string"
    landing, table, ckpt = f"{work_dir}/landing", f"{work_dir}/table", f"{work_dir}/ckpt"
    start = dt.datetime(2026, 1, 1)
    for rows, expected in zip(runs, standing):
        polls = [(n, 1, "m", start + dt.timedelta(days=day), 200, f'{{"v": "{value}"}}') for n, day, value in rows]
        spark.createDataFrame(polls, schema).write.mode("append").parquet(landing)
        changes.run_change_stream(spark, landing, table, ckpt)
        assert _rows(changes.read_changes(spark, table), ["poll_id"]) == [(n,) for n in expected]
        changes.compact_decisions(spark, table)


def test_feed_stream_with_split_passes_equals_batch(spark, data_dir, work_dir):
    pages = read_table(spark, f"{data_dir}/sf0.01", "feed_pages")
    landing, bronze, ckpt = f"{work_dir}/landing", f"{work_dir}/bronze", f"{work_dir}/ckpt"
    for i, part in enumerate(_land_slices(pages, F.unix_micros("fetched_at").cast("double"), landing, 5)):
        part.coalesce(1).write.mode("append").parquet(landing)
        if i in (1, 4):
            feed.run_feed_stream(spark, landing, bronze, f"{work_dir}/state", ckpt, max_files_per_trigger=1)
    cols = ["fetch_id", "page", "pos", "account_id", "visitor_key"]
    taken, _ = taken_records(pages)
    taken = taken.select("fetch_id", "page", "pos", "account_id", F.col("record.visitor_key").alias("visitor_key"))
    expected = _rows(taken, cols)
    assert _rows(ingest.committed_feed(spark, bronze, f"{work_dir}/state"), cols) == expected


def test_media_stream_equals_batch(spark, data_dir, work_dir):
    folder = f"{data_dir}/odd"
    stats, curves = read_table(spark, folder, "stat_files"), read_table(spark, folder, "curve_files")
    s_land, c_land, table, ckpt = f"{work_dir}/s", f"{work_dir}/c", f"{work_dir}/t", f"{work_dir}/ckpt"
    order = F.unix_micros("landed_at").cast("double")
    for i, (s, c) in enumerate(zip(_land_slices(stats, order, s_land, 3), _land_slices(curves, order, c_land, 3))):
        s.coalesce(1).write.mode("append").parquet(s_land)
        c.coalesce(1).write.mode("append").parquet(c_land)
        if i != 1:
            media.run_media_stream(spark, s_land, c_land, table, ckpt, max_files_per_trigger=1)
        if i == 0:
            media.compact_media_table(spark, table)
    expected = gold.performance_from_raw(spark, folder)
    got = media.read_media_performance(spark, table)
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)
    aside = silver.quarantine_all(spark, f"{data_dir}/odd")
    assert _rows(media.read_set_aside(spark, table), aside.columns) == _rows(aside, aside.columns)
