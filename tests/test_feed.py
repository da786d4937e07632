"""Feed cutting against a brute-force sequential reading, on hand-built and on landed pages."""

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from vidpulse.operators.feed import taken_records
from vidpulse.plans.ingest import committed_feed, ingest_feed_run, pass_index
from vidpulse.schemas import FEED_PAGES
from vidpulse.sources.tables import read_table
from tests.feed_brute import brute_feed


def _record(key):
    """A visitor record made up for the test."""
    return (key, "2026-01-01T00:00:00Z", "2026-01-01T00:00:00Z", "e", 1, 1, None, None, None)


def _pages_df(spark, pages):
    rows = [(p["fetch_id"], p["account_id"], p["fetched_at"], p["page"], p["per_page"], [_record(k) for k in p["keys"]])
            for p in pages]
    return spark.createDataFrame(rows, FEED_PAGES)


def _spark_feed(spark, pages, folder, runs=1):
    """What ``runs`` ingest runs leave behind, the pages dealt out to them one by one in turn or in parts."""
    parts = [pages[number::runs] for number in range(runs)]
    for batch_id, part in enumerate(parts):
        ingest_feed_run(spark, _pages_df(spark, part), f"{folder}/bronze", f"{folder}/state", batch_id)
    landed = committed_feed(spark, f"{folder}/bronze", f"{folder}/state")
    rows = sorted((r.fetch_id, r.page, r.pos, r.account_id, r.visitor_key) for r in landed.collect())
    report = {r.fetch_id: (r.checkpoint_before, r.checkpoint_after, r.new_records)
              for r in pass_index(spark, f"{folder}/state").collect()}
    return rows, report


def _pass(fetch_id, day, pages, per_page=2, account="acct"):
    t = dt.datetime(2026, 1, day)
    return [{"fetch_id": fetch_id, "account_id": account, "fetched_at": t + dt.timedelta(seconds=i),
             "page": i + 1, "per_page": per_page, "keys": keys} for i, keys in enumerate(pages)]


@pytest.mark.parametrize("runs", [1, 3])
def test_hand_built_passes(spark, work_dir, runs):
    pages = (
        _pass(1, 1, [["e", "d"], ["c", "b"], ["a"]])          # no checkpoint: all five
        + _pass(2, 2, [["e", "d"], ["c", "b"], ["a"]])        # checkpoint e first: nothing
        + _pass(3, 3, [["g", "f"], ["e", "d"]])               # stops at e: g, f
        + _pass(4, 4, [["c"], ["b", "a"]])                    # short first page ends the feed: c
        + _pass(5, 5, [[]])                                   # empty page: nothing, checkpoint stays
        + _pass(6, 6, [["x", "y"], ["z", "c"], ["w"]])        # stops at c on page 2
        + _pass(7, 7, [["x", "y"]])                           # a repeated page copy below
    )
    pages.append(dict(pages[-1], fetched_at=pages[-1]["fetched_at"] + dt.timedelta(seconds=5)))
    rows, report = _spark_feed(spark, pages, work_dir, runs)
    expected_rows, expected_passes = brute_feed(pages)
    assert rows == sorted(expected_rows)
    assert report == expected_passes
    assert report[2] == ("e", "e", 0) and report[4] == ("g", "c", 1) and report[5] == ("c", "c", 0)


@pytest.mark.parametrize("runs", [1, 4])
def test_random_feeds_match_brute_force(spark, work_dir, runs):
    rng = random.Random(11)
    pages, fetch_id = [], 0
    for account in ("a1", "a2", "a3"):
        feed = []
        for day in range(1, 9):
            feed = [f"{account}-v{day}-{i}" for i in range(rng.randint(0, 4))] + feed
            if rng.random() < 0.2 and feed:
                feed = feed[1:]  # the first visitor was deleted
            fetch_id += 1
            per_page = 3
            chunks = [feed[i:i + per_page] for i in range(0, len(feed), per_page)] or [[]]
            if len(chunks[-1]) == per_page:
                chunks.append([])
            pages += _pass(fetch_id, day, chunks, per_page, account)
    rows, report = _spark_feed(spark, pages, work_dir, runs)
    expected_rows, expected_passes = brute_feed(pages)
    assert rows == sorted(expected_rows)
    assert report == expected_passes


def test_landed_feed_matches_brute_force(spark, data_dir):
    for folder in ("odd", "sf0.01"):
        df = read_table(spark, f"{data_dir}/{folder}", "feed_pages")
        pages = [{"fetch_id": r.fetch_id, "account_id": r.account_id, "fetched_at": r.fetched_at, "page": r.page,
                  "per_page": r.per_page, "keys": [v.visitor_key for v in r.visitors]}
                 for r in df.collect()]
        taken, _ = taken_records(df)
        got = sorted((r.fetch_id, r.page, r.pos, r.account_id, r.record.visitor_key) for r in taken.collect())
        expected, _ = brute_feed(pages)
        assert got == sorted(expected), folder


def test_a_cut_anywhere_lands_the_same(spark, data_dir, work_dir):
    """Two accounts interleaved, and runs that end within a pass."""
    pages = read_table(spark, f"{data_dir}/sf0.01", "feed_pages")
    second = pages.withColumn("account_id", F.lit("second")).withColumn("fetch_id", F.col("fetch_id") + 1000)
    both = pages.unionByName(second.withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 1 SECOND"))).persist()
    taken, _ = taken_records(both)
    whole = sorted(tuple(r) for r in taken.select("fetch_id", "page", "pos", "record.visitor_key").collect())
    third = [r.fetched_at for r in both.where("fetch_id = 3").orderBy("page").collect()]
    bounds = [dt.datetime(2000, 1, 1), third[len(third) // 2], dt.datetime(2026, 9, 1, 12),
              dt.datetime(2100, 1, 1)]
    for batch_id, (low, high) in enumerate(zip(bounds, bounds[1:])):
        part = both.where((F.col("fetched_at") >= low) & (F.col("fetched_at") < high))
        ingest_feed_run(spark, part, f"{work_dir}/bronze", f"{work_dir}/state", batch_id)
    landed = committed_feed(spark, f"{work_dir}/bronze", f"{work_dir}/state")
    assert sorted(tuple(r) for r in landed.select("fetch_id", "page", "pos", "visitor_key").collect()) == whole
    assert ingest_feed_run(spark, both, f"{work_dir}/bronze", f"{work_dir}/state", 9).isEmpty()
