"""The command line runs a query and a refresh against a folder of raw tables."""

import os

from vidpulse.__main__ import QUERIES, main


def test_cli_query_and_refresh(spark, data_dir, work_dir):
    folder = f"{data_dir}/sf0.001"
    assert "curve_history_long" in QUERIES and "fact_media" not in QUERIES
    assert main(["query", "media_summary", folder, os.path.join(work_dir, "summary")]) == 0
    written = spark.read.parquet(os.path.join(work_dir, "summary"))
    assert written.columns == [
        "media_id", "total_plays", "total_watch_time", "avg_play_rate", "avg_watch_time_per_play",
    ]
    assert main(["refresh", "all", folder, os.path.join(work_dir, "warehouse"), "--as-of", "2027-01-01"]) == 0
    gold = spark.read.parquet(os.path.join(work_dir, "warehouse", "gold", "fact_audience_insights"))
    assert gold.count() == spark.read.parquet(os.path.join(work_dir, "warehouse", "silver", "fact_visitors")).count()
