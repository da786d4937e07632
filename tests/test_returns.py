"""Predicted returns of visitors; all records are made up for the tests."""

import math
import random
from datetime import datetime, timedelta, timezone

import pytest

from vidpulse.plans import returns
from vidpulse.schemas import VISITOR_ROWS

CUTOFF = datetime(2026, 12, 1, tzinfo=timezone.utc)


def record(visitor, created, active, landed=None):
    text = lambda time: time if time is None or isinstance(time, str) else time.strftime("%Y-%m-%dT%H:%M:%SZ")
    row = dict.fromkeys(VISITOR_ROWS.names)
    return row | {
        "batch_key": "b", "landed_at": landed or active, "visitor_key": visitor,
        "created_at": text(created), "last_active_at": text(active),
    }


def write(spark, rows, folder):
    spark.createDataFrame(rows, VISITOR_ROWS).write.parquet(f"{folder}/visitor_records.parquet")


def test_what_was_known_at_a_start(spark):
    day = lambda number: CUTOFF + timedelta(days=number)
    rows = [
        record("back", day(-20), day(-10)), record("back", day(-20), day(3)),
        record("gone", day(-200), day(-190)), record("gone", day(-200), day(30)),  # the period has just ended
        record("late", day(-9), day(-8), landed=day(1)),  # not known yet
        record("junk", "unknown", None, landed=day(-4)),
        record("after", day(-5), day(-4)), record("after", day(-5), day(2), landed=day(40)),  # landed too late to count
    ]
    found = returns.visitors_at(spark.createDataFrame(rows, VISITOR_ROWS), [CUTOFF], day(35)).collect()
    assert {row.visitor_key: tuple(row)[2:] for row in found} == {
        "back": (10, 20, 1, True), "gone": (80, 80, 0, False), "junk": (4, 4, 0, False), "after": (4, 5, 1, False),
    }


def test_learns_who_returns_and_stores_what_it_learned(spark, work_dir):
    rng, rows, came_back = random.Random(3), [], set()
    for number in range(4000):  # a third of the visitors come back, and only within days of their last visit
        visitor, time = f"v{number}", CUTOFF - timedelta(days=rng.uniform(-20, 300))
        created = time
        while True:
            rows.append(record(visitor, created, time))
            if rng.random() > 1 / 3:
                break
            time += timedelta(days=rng.uniform(1, 12))
            if CUTOFF <= time < CUTOFF + timedelta(days=30) and created < CUTOFF:
                came_back.add(visitor)
    write(spark, rows, work_dir)
    scores = returns.visitor_return_prediction(spark, work_dir, out_dir=f"{work_dir}/out").collect()
    chances = {row.visitor_key: row.return_probability for row in scores}
    known = {row["visitor_key"] for row in rows if row["landed_at"] < CUTOFF}
    assert len(scores) == len(chances) and set(chances) == known
    assert all(0 < chance < 1 for chance in chances.values())
    assert sum(chances.values()) == pytest.approx(len(came_back), rel=0.4)
    share = len(came_back) / len(known)
    loss = lambda chance: -sum(math.log(chance(v) if v in came_back else 1 - chance(v)) for v in known) / len(known)
    assert loss(chances.get) < 0.7 * loss(lambda v: share)
    measured = spark.read.parquet(f"{work_dir}/out/measured").first()
    assert measured.period_start.date().isoformat() == "2026-11-01" and measured.log_loss < measured.base_log_loss
    again = returns.predict_returns(spark.createDataFrame(rows, VISITOR_ROWS), CUTOFF, f"{work_dir}/out")
    assert {row.visitor_key: row.return_probability for row in again.collect()} == pytest.approx(chances)


def test_records_without_history(spark, work_dir):
    write(spark, [], f"{work_dir}/empty")
    assert returns.visitor_return_prediction(spark, f"{work_dir}/empty").count() == 0
    write(spark, [record("new", CUTOFF - timedelta(days=2), CUTOFF - timedelta(days=1))], f"{work_dir}/one")
    assert 0 < returns.visitor_return_prediction(spark, f"{work_dir}/one").first().return_probability < 1
