"""Approximate queries against exact answers computed from the same tables."""

import math

from pyspark.sql import functions as F

from vidpulse.functions.times import parse_iso_utc
from vidpulse.plans import activity, gold
from vidpulse.sources.tables import read_table


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    for folder in (f"{data_dir}/odd", f"{data_dir}/sf0.01"):
        exact_daily = {r.day: r.active_visitors for r in activity.daily_active_visitors(spark, folder).collect()}
        approx_daily = {
            r.day: r.active_visitors for r in activity.approx_daily_active_visitors(spark, folder).collect()
        }
        assert set(approx_daily) == set(exact_daily)
        assert all(abs(approx_daily[d] - n) <= 0.05 * n for d, n in exact_daily.items())

        records = read_table(spark, folder, "visitor_records")
        exact = {
            r.platform: r.n
            for r in records.where(F.col("user_agent_details.platform").isNotNull())
            .groupBy(F.col("user_agent_details.platform").alias("platform"))
            .agg(F.count_distinct("visitor_key").alias("n")).collect()
        }
        approx = {
            r.platform: r.visitors for r in activity.approx_distinct_visitors_by_platform(spark, folder).collect()
        }
        assert set(approx) == set(exact)
        assert all(abs(approx[p] - n) <= 0.05 * n for p, n in exact.items())


def test_approx_quantiles_are_values_within_one_percent_of_rank(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    freqs = sorted(
        r.frequency for r in gold.audience_from_raw(spark, folder, "2027-01-01").collect() if r.frequency is not None
    )
    n = len(freqs)
    got = activity.approx_frequency_quantiles(spark, folder, "2027-01-01").first()
    for q, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, f in enumerate(freqs) if f == value]
        assert ranks, value
        nearest = min(max(target, ranks[0]), ranks[-1])  # closest rank the value holds
        assert abs(nearest - target) <= 0.01 * n


def test_daily_active_visitors_counts_each_visitor_once_per_day(spark, data_dir):
    records = read_table(spark, f"{data_dir}/odd", "visitor_records")
    pairs = {
        (r.visitor_key, r.day)
        for r in records.select("visitor_key", F.to_date(parse_iso_utc(F.col("last_active_at"))).alias("day")).collect()
        if r.day is not None
    }
    expected = {}
    for _, day in pairs:
        expected[day] = expected.get(day, 0) + 1
    got = {r.day: r.active_visitors for r in activity.daily_active_visitors(spark, f"{data_dir}/odd").collect()}
    assert got == expected
