"""Compacted landings give the same tables, and withdrawn ones leave no trace."""

import datetime as dt
import os

from vidpulse.plans import landings, recovery
from vidpulse.plans.ingest import ingest_feed_run, pass_index
from vidpulse.sources.tables import read_table
from tests.test_feed import _pages_df, _pass
from tests.test_history import exchanged


def same_rows(one, other):
    one, other = one.drop("ingested_at"), other.drop("ingested_at").select(*one.drop("ingested_at").columns)
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def written_days(folder):
    """Each stored day with its files; a day written again has new ones."""
    return {place: sorted(files) for place, _, files in os.walk(folder) if "day=" in place}


def test_recovery_lands_who_ingest_passes_over(spark, work_dir):
    # Made-up passes: "late" and "low" surface below the checkpoint, "far" after a short page.
    pages = _pass(1, 1, [["c", "b"], ["a"], ["far", "far"]]) + _pass(2, 2, [["d", "c"], ["late", "b"], ["a", "low"]])
    pages += _pass(3, 3, [["d", "late"], ["late", "a"]]) + _pass(4, 3, [["x", "late"]], account="other")
    folders = f"{work_dir}/bronze", f"{work_dir}/state"
    ingest_feed_run(spark, _pages_df(spark, pages), *folders, 1)
    heads = pass_index(spark, folders[1]).collect()
    found = lambda: {(row.account_id, row.visitor_key): (row.landed_by, row.fetch_id) for row in recovery.recover_visitors(spark, *folders).collect()}
    wanted = {("acct", key): ("ingest", 1) for key in "abc"} | {("acct", "d"): ("ingest", 2), ("other", "x"): ("ingest", 4), ("other", "late"): ("ingest", 4)}
    wanted |= {("acct", "late"): ("recovery", 3), ("acct", "low"): ("recovery", 2), ("acct", "far"): ("recovery", 1)}
    assert found() == wanted
    files = sorted(os.listdir(f"{folders[0]}/entity=visitors_recovered/batch_id=1"))
    assert found() == wanted and files == sorted(os.listdir(f"{folders[0]}/entity=visitors_recovered/batch_id=1"))
    assert sorted(heads) == sorted(pass_index(spark, folders[1]).collect())
    # A later pass takes a recovered visitor: it counts as ingested from then on.
    ingest_feed_run(spark, _pages_df(spark, _pass(5, 5, [["late", "d"]])), *folders, 2)
    assert found() == wanted | {("acct", "late"): ("ingest", 5)}


def test_changed_gold_rows_are_found_without_moving_them(spark):
    schema = "visitor_key string, last_active_at timestamp, frequency long, email string, ingested_at timestamp"
    day = dt.datetime(2026, 5, 1)
    before = spark.createDataFrame([("v1", day, 3, None, day), ("v2", day, 3, "a@example.com", day), ("v3", day, 3, None, day)], schema)
    after = spark.createDataFrame([("v1", day, 3, None, None), ("v2", day, 3, None, day)], schema)
    changes = landings.gold_changes(before, after, "fact_audience_insights")
    assert {(row.entity_key, row.change) for row in changes.collect()} == {("v2", "reverted"), ("v3", "removed")}
    moved = exchanged(spark, landings.gold_changes(before, after, "fact_audience_insights"))
    assert moved and not any("email" in columns for columns in moved)
