"""Incremental runs: time splits equal one run, reruns land nothing, merges equal rebuilds."""

import datetime as dt

from pyspark.sql import functions as F

from vidpulse.operators.feed import taken_records
from vidpulse.plans import ingest, silver
from vidpulse.sources.bronze import land
from vidpulse.sources.tables import read_table


def _keys(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_split_runs_equal_one_run(spark, data_dir, work_dir):
    polls = read_table(spark, f"{data_dir}/odd", "stat_polls")
    whole = _keys(ingest.changed_polls(polls), "poll_id")
    cuts = [dt.datetime(2026, 3, 1), dt.datetime(2026, 7, 1), dt.datetime(2026, 10, 15)]
    bounds = [dt.datetime(2000, 1, 1), *cuts, dt.datetime(2100, 1, 1)]
    landed = []
    for run, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:]), start=1):
        part = polls.where((F.col("polled_at") >= lo) & (F.col("polled_at") < hi))
        run_rows = ingest.ingest_snapshots_run(spark, part, "media", f"{work_dir}/bronze", f"{work_dir}/state", run)
        landed += _keys(run_rows, "poll_id")
    assert sorted(landed) == whole
    again = ingest.ingest_snapshots_run(spark, polls, "media", f"{work_dir}/bronze", f"{work_dir}/state", 9)
    assert again.count() == 0
    committed_before = ingest.committed_snapshots(spark, f"{work_dir}/bronze", f"{work_dir}/state", "media").count()
    ingest.ingest_snapshots_run(spark, polls, "media", f"{work_dir}/bronze", f"{work_dir}/state", 2)
    after = ingest.committed_snapshots(spark, f"{work_dir}/bronze", f"{work_dir}/state", "media").count()
    assert after == committed_before
    committed = ingest.committed_snapshots(spark, f"{work_dir}/bronze", f"{work_dir}/state", "media")
    assert _keys(committed, "poll_id") == whole


def test_late_polls_change_earlier_decisions(spark, work_dir):
    # Made-up polls: (poll_id, day, value), in runs that arrive out of time order by months.
    runs = [[(1, 1, "A"), (2, 100, "B"), (3, 150, "B")], [(4, 50, "B"), (5, 120, "C")], [(6, 0, "A"), (4, 50, "B")]]
    start = dt.datetime(2026, 1, 1)
    schema = "poll_id long, media_id string, polled_at timestamp, http_status int, payload string"
    expected = [[1, 2], [1, 3, 4, 5], [3, 4, 5, 6]]
    arrived = []
    for run, rows in enumerate(runs, start=1):
        polls = [(n, "m", start + dt.timedelta(days=day), 200, f'{{"v": "{value}"}}') for n, day, value in rows]
        arrived += [poll for poll in polls if poll not in arrived]
        part = spark.createDataFrame(polls, schema)
        ingest.ingest_snapshots_run(spark, part, "media", f"{work_dir}/bronze", f"{work_dir}/state", run)
        standing = _keys(ingest.committed_snapshots(spark, f"{work_dir}/bronze", f"{work_dir}/state", "media"), "poll_id")
        assert standing == [(n,) for n in expected[run - 1]]
        assert standing == _keys(ingest.changed_polls(spark.createDataFrame(arrived, schema)), "poll_id")


def test_failed_run_is_repeated_without_duplicates(spark, data_dir, work_dir):
    polls = read_table(spark, f"{data_dir}/odd", "curve_polls")
    first = polls.where(F.col("polled_at") < dt.datetime(2026, 6, 1))
    ingest.ingest_snapshots_run(spark, first, "media_engagement", f"{work_dir}/bronze", f"{work_dir}/state", 1)
    # A run that crashed after landing but before saving state: land batch 2 by hand, no state.
    rest = polls.where(F.col("polled_at") >= dt.datetime(2026, 6, 1))
    partial = ingest.changed_polls(rest).limit(3).select(
        "*", F.lit(True).alias("kept"), F.lit("media_engagement").alias("entity"),
        F.lit(2).cast("bigint").alias("batch_id"))
    land(partial, f"{work_dir}/bronze")
    ingest.ingest_snapshots_run(spark, rest, "media_engagement", f"{work_dir}/bronze", f"{work_dir}/state", 2)
    committed = ingest.committed_snapshots(spark, f"{work_dir}/bronze", f"{work_dir}/state", "media_engagement")
    assert _keys(committed, "poll_id") == _keys(ingest.changed_polls(polls), "poll_id")


def test_feed_runs_by_pass_equal_one_run(spark, data_dir, work_dir):
    pages = read_table(spark, f"{data_dir}/sf0.01", "feed_pages")
    whole = _keys(taken_records(pages)[0], "fetch_id", "page", "pos")
    fetches = sorted(r.fetch_id for r in pages.select("fetch_id").distinct().collect())
    half = fetches[len(fetches) // 2]
    a = ingest.ingest_feed_run(spark, pages.where(F.col("fetch_id") < half), f"{work_dir}/b", f"{work_dir}/s", 1)
    b = ingest.ingest_feed_run(spark, pages, f"{work_dir}/b", f"{work_dir}/s", 2)
    c = ingest.ingest_feed_run(spark, pages, f"{work_dir}/b", f"{work_dir}/s", 3)
    assert sorted(_keys(a, "fetch_id", "page", "pos") + _keys(b, "fetch_id", "page", "pos")) == whole
    assert c.count() == 0


def test_own_landings_feed_the_silver_jobs(spark, data_dir, work_dir):
    from vidpulse.plans import gold
    from vidpulse.sources.bronze import landed_snapshots_as_objects

    folder = f"{data_dir}/odd"
    for table, entity in (("stat_polls", "media"), ("curve_polls", "media_engagement")):
        ingest.ingest_snapshots_run(spark, read_table(spark, folder, table), entity, f"{work_dir}/bronze",
                                    f"{work_dir}/state/{entity}", 1)
    landed = ingest.read_landed(spark, f"{work_dir}/bronze", ingest.SNAPSHOT_LANDING)
    stats = landed_snapshots_as_objects(landed, "media")
    curves = landed_snapshots_as_objects(landed, "media_engagement")
    from_landing = gold.media_performance_from_curves(silver.fact_media(stats), silver.newest_curves(curves))
    from_polls = ingest.performance_from_polls(read_table(spark, folder, "stat_polls"),
                                               read_table(spark, folder, "curve_polls"))
    cols = [c for c in from_polls.columns if c != "snapshot_ts"]
    assert _keys(from_landing, *cols) == _keys(from_polls, *cols)
