"""Visitor history and segment migration against what a rebuild gives at each point in time."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vidpulse.plans import gold, history, reports, silver
from vidpulse.schemas import VISITOR_ROWS
from vidpulse.sources.tables import read_table

COLUMNS = ["visitor_key", *history.VALUES]


@pytest.fixture(scope="module")
def records(spark, data_dir):
    return read_table(spark, f"{data_dir}/odd", "visitor_records").persist()


def _rows(df, columns):
    return Counter(tuple(row) for row in df.select(*columns).collect())


def test_history_gives_past_audiences(spark, records, work_dir):
    found = history.add_to_history(spark, records, work_dir).persist()
    busiest = records.groupBy("visitor_key").count().orderBy(F.desc("count")).first().visitor_key
    busy = found.where(F.col("visitor_key") == busiest).orderBy("valid_from").collect()
    assert len(busy) > 100
    assert [row.valid_to for row in busy] == [*(row.valid_from for row in busy[1:]), None]
    moments = [dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 31, 23), busy[40].valid_from, busy[41].valid_from, dt.datetime(2027, 1, 1)]
    for moment in moments:
        standing = found.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
        rebuilt = silver.fact_visitors(records.where(F.col("landed_at") <= moment))
        assert _rows(standing, COLUMNS) == _rows(rebuilt, COLUMNS)
    repeated = found.alias("a").join(found.alias("b"), F.expr("a.visitor_key = b.visitor_key AND a.valid_to = b.valid_from"))
    assert repeated.where(" AND ".join(f"a.{name} <=> b.{name}" for name in history.VALUES)).isEmpty()


def test_batches_added_in_any_order_give_the_same_history(spark, records, work_dir):
    whole = history.add_to_history(spark, records, f"{work_dir}/whole")
    parts = [records.where(F.month("landed_at") % 3 == part) for part in (2, 0, 1, 0)]
    for part in parts:
        added = history.add_to_history(spark, part, f"{work_dir}/parts")
    assert _rows(added, history.HISTORY_COLUMNS) == _rows(whole, history.HISTORY_COLUMNS)


def test_migration_matches_the_audience_at_each_close(spark, records):
    expected, before = Counter(), {}
    for month in range(1, 13):
        close = dt.date(2026 + month // 12, month % 12 + 1, 1)
        landed = records.where(F.col("landed_at") < dt.datetime(close.year, close.month, 1))
        audience = gold.audience_insights(silver.fact_visitors(landed), F.lit(close))
        now = {row.visitor_key: row.rf_segment for row in reports.rf_segments(audience).collect()}
        expected.update((dt.date(2026, month, 1), before.get(key, "New"), segment) for key, segment in now.items())
        before = now
    found = {tuple(row)[:3]: row.visitors for row in history.segment_migration(records).collect()}
    assert found == dict(expected)


def exchanged(spark, df):
    """Columns of each exchange in a plan; one that serves several branches counts once."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # reuse then shows before the plan runs
    try:
        stack, found = [df._jdf.queryExecution().executedPlan()], []
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    while stack:
        node = stack.pop()
        if node.nodeName() in ("Exchange", "BroadcastExchange"):
            found.append(node.schema().simpleString())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_whole_records_move_once_for_each_stored_table(spark, work_dir):
    landed = dt.datetime(2026, 5, 1)
    row = ("b1", landed, "v1", "2026-04-01T00:00:00Z", "2026-04-30T00:00:00Z", "e1", 1, 1, None, None, None)
    spark.createDataFrame([row], VISITOR_ROWS).write.parquet(f"{work_dir}/visitor_records.parquet")
    flat = silver.flatten_visitors(read_table(spark, work_dir, "visitor_records"))
    history.current_steps(flat).write.parquet(f"{work_dir}/steps")
    for table in (history.current_steps(flat), history.periods(spark.read.parquet(f"{work_dir}/steps"))):
        assert sum("email" in columns for columns in exchanged(spark, table)) == 1
