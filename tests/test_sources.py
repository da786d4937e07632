"""Readers of landed JSON folders and bronze landings, checked by exact round trips."""

import json
import os

from pyspark.sql import functions as F
from vidpulse.sources.bronze import land, read_landed
from vidpulse.sources.tables import read_table


def test_bronze_landing_round_trip_keeps_text_and_microseconds(spark, data_dir, work_dir):
    polls = read_table(spark, f"{data_dir}/odd", "stat_polls").select(
        "poll_id", "media_id", F.col("polled_at").alias("snapshot_ts"), "payload",
        F.lit("media").alias("entity"), (F.col("poll_id") % 3).alias("batch_id"),
    )
    land(polls, f"{work_dir}/bronze")
    schema = "poll_id bigint, media_id string, snapshot_ts timestamp, payload string, entity string, batch_id bigint"
    back = read_landed(spark, f"{work_dir}/bronze", schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, polls.collect()), key=repr)
    land(polls.where("batch_id = 1"), f"{work_dir}/bronze")
    again = read_landed(spark, f"{work_dir}/bronze", schema)
    assert again.count() == polls.count()


def test_parquet_parts_with_different_columns_merge_by_name(spark, data_dir, work_dir):
    from vidpulse.plans.validation import union_parquet_parts, union_parts

    polls = read_table(spark, f"{data_dir}/sf0.001", "stat_polls")
    even = polls.where(F.col("poll_id") % 2 == 0).drop("http_status")
    odd = polls.where(F.col("poll_id") % 2 == 1).select(*reversed(polls.columns))
    even.write.parquet(f"{work_dir}/a")
    odd.write.parquet(f"{work_dir}/b")
    merged = union_parquet_parts(spark, [f"{work_dir}/a", f"{work_dir}/b"]).select(*polls.columns)
    expected = union_parts([even, odd]).select(*polls.columns)
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    assert merged.where(F.col("http_status").isNull()).count() == even.count()
    import pytest
    with pytest.raises(ValueError):
        union_parts([])
