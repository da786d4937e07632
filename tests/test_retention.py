"""Retention of videos and of visitor cohorts, against plain versions; all rows are made up for the tests."""

import random
import statistics

import pytest

from vidpulse.operators.medians import exact_medians
from vidpulse.plans import retention, silver
from vidpulse.sources.tables import read_table


def test_medians_equal_plain_ones(spark):
    rng = random.Random(5)
    rows = [("wide", rng.random()) for _ in range(30_001)] + [("even", float(n)) for n in (4, 1, 3, 2)]
    rows += [("ties", float(rng.choice([1, 2, 2, 3]))) for _ in range(5000)] + [("one", 7.0), ("one", None), ("none", None)]
    found = exact_medians(spark.createDataFrame(rows, "key string, x double"), ["key"], "x", "median").collect()
    wanted = {key: statistics.median(x for k, x in rows if k == key and x is not None) for key in ("wide", "even", "ties", "one")}
    assert {row.key: row["median"] for row in found} == wanted


def brute_tenths(curves):
    found = {}
    for media_id, views, replays in curves:
        if not views or not views[0] or views[0] <= 0:
            continue
        for tenth in range(10):
            places = [i for i in range(len(views)) if 10 * i // len(views) == tenth]
            known = [views[i] for i in places if views[i] is not None]
            both = [i for i in places if views[i] is not None and replays and i < len(replays) and replays[i] is not None]
            seen = sum(views[i] for i in both)
            if places:
                found[media_id, tenth] = (
                    sum(known) / len(known) / views[0] if known else None, sum(replays[i] for i in both) / seen if seen else None,
                )
    return found


def test_tenths_of_curves(spark):
    rng = random.Random(2)
    count = lambda: rng.choice([None, 0, *range(1, 90)])
    curves = [(f"m{n}", [rng.choice([0, 5, 50, None]), *[count() for _ in range(n)]], [count() for _ in range(n - 3)]) for n in range(60)]
    curves += [("short", [3], [1]), ("empty", [], []), ("missing", None, None), ("no replays", [4, 2], None), ("below", [-1, 2], [1, 1])]
    table = spark.createDataFrame(curves, "media_id string, engagement_data array<long>, rewatch_data array<long>")
    found = {(row.media_id, row.tenth): (row.retention, row.rewatch_rate) for row in retention.retention_by_tenth(table).collect()}
    wanted = brute_tenths(curves)
    assert found.keys() == wanted.keys()
    for key, values in wanted.items():
        assert found[key] == pytest.approx(values)


def test_benchmark_uses_every_media_once(spark, data_dir):
    rows = retention.media_retention_benchmark(spark, f"{data_dir}/odd").collect()
    for tenth in range(10):
        mine = [row for row in rows if row.tenth == tenth]
        assert {row.typical_retention for row in mine} == {statistics.median(row.retention for row in mine if row.retention is not None)}


def test_cohorts_equal_a_plain_count(spark, data_dir):
    records = read_table(spark, f"{data_dir}/odd", "visitor_records")
    first = {row.visitor_key: row.created_at for row in silver.current_visitors(records).collect() if row.created_at}
    months = lambda time: time.year * 12 + time.month
    active, sizes = set(), {}
    for key, seen in first.items():
        sizes[months(seen)] = sizes.get(months(seen), 0) + 1
    for row in silver.flatten_visitors(records).collect():
        if row.visitor_key in first and row.last_active_at and months(row.last_active_at) >= months(first[row.visitor_key]):
            active.add((months(first[row.visitor_key]), months(row.last_active_at), row.visitor_key))
    wanted = {}
    for cohort, month, _ in active:
        wanted[cohort, month - cohort] = wanted.get((cohort, month - cohort), 0) + 1
    found = retention.cohort_retention(records).collect()
    assert {(months(row.cohort_month), row.months_since): row.active_visitors for row in found} == wanted
    assert all(row.cohort_visitors == sizes[months(row.cohort_month)] and row.share <= 1 for row in found)
