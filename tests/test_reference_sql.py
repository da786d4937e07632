"""Every query with reference SQL returns exactly what the SQL states, on the odd tables."""

import pytest

from vidpulse.plans import activity, gold, ingest, quality, reports, silver, timeline, validation
from vidpulse.plans.reference_sql import REFERENCE_SQL
from tests.reference import differences

QUERIES = {
    "snapshot_file_metadata": silver.query_snapshot_file_metadata,
    "media_stat_snapshots": silver.query_media_stat_snapshots,
    "quarantine_bronze_files": silver.query_quarantine_bronze_files,
    "curve_history_long": silver.query_curve_history_long,
    "curve_snapshot_totals": silver.query_curve_snapshot_totals,
    "flatten_visitor_records": silver.query_flatten_visitor_records,
    "build_fact_media": silver.build_fact_media,
    "build_fact_media_engagement": silver.build_fact_media_engagement,
    "build_fact_visitors": silver.build_fact_visitors,
    "build_fact_media_performance": gold.build_fact_media_performance,
    "build_fact_audience_insights": gold.build_fact_audience_insights,
    "media_summary": reports.media_summary,
    "media_engagement_class": reports.media_engagement_class,
    "play_rate_class_distribution": reports.play_rate_class_distribution,
    "hours_class_distribution": reports.hours_class_distribution,
    "visitor_segment_distribution": reports.visitor_segment_distribution,
    "platform_distribution": reports.platform_distribution,
    "browser_distribution": reports.browser_distribution,
    "visitor_rf_segments": reports.visitor_rf_segments,
    "rf_segment_distribution": reports.rf_segment_distribution,
    "top_visitors_by_frequency": reports.top_visitors_by_frequency,
    "rf_preview": reports.rf_preview,
    "segment_by_platform": reports.segment_by_platform,
    "mobile_share": reports.mobile_share,
    "org_audience_summary": reports.org_audience_summary,
    "new_visitors_by_week": reports.new_visitors_by_week,
    "daily_active_visitors": activity.daily_active_visitors,
    "visitor_record_conflicts": activity.visitor_record_conflicts,
    "visitor_batch_summary": activity.visitor_batch_summary,
    "media_stat_timeline": timeline.media_stat_timeline,
    "media_daily_latest": timeline.media_daily_latest,
    "daily_media_performance": timeline.daily_media_performance,
    "late_landed_files": timeline.late_landed_files,
    "stat_metric_pairs": validation.stat_metric_pairs,
    "curve_alignment_check": validation.curve_alignment_check,
    "bronze_file_inventory": validation.bronze_file_inventory,
    "table_preview": validation.table_preview,
    "poll_failures": ingest.poll_failures,
    "table_profile": validation.table_profile,
    "ingest_visitor_feed": ingest.ingest_visitor_feed,
    "feed_checkpoints": ingest.feed_checkpoints,
    "ingest_media_stats": ingest.ingest_media_stats,
    "ingest_media_engagement": ingest.ingest_media_engagement,
    "media_performance_from_polls": ingest.media_performance_from_polls,
    "media_counter_regressions": quality.media_counter_regressions,
    "quarantine_summary": quality.quarantine_summary,
    "curve_retention_points": reports.curve_retention_points,
    "media_weekly_gains": timeline.media_weekly_gains,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    ours, theirs, only_ours, only_theirs = differences(QUERIES[name](spark, folder), REFERENCE_SQL[name], folder)
    assert (only_ours, only_theirs) == (0, 0), (ours, theirs)
    assert ours == theirs
