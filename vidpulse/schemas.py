"""Field names, entity names and declared schemas shared by all jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Entity names used in object keys and in landed bronze rows.
ENTITY_STATS = "media"
ENTITY_CURVES = "media_engagement"
ENTITY_VISITORS = "visitors"

# Metrics of a statistics object: whole-number counters and decimal measures.
STAT_COUNTER_FIELDS = ("load_count", "play_count", "visitors")
STAT_MEASURE_FIELDS = ("play_rate", "hours_watched", "engagement")
# All six metrics, in the order the silver statistics table stores them.
STAT_FIELDS = ("load_count", "play_count", "play_rate", "hours_watched", "engagement", "visitors")

# Fields of an engagement-curve object.
CURVE_FIELDS = ("engagement", "engagement_data", "rewatch_data")

# Column order of the silver and gold tables.
FACT_MEDIA_COLUMNS = (*STAT_FIELDS, "media_id", "snapshot_ts")
FACT_MEDIA_ENGAGEMENT_COLUMNS = (
    "media_id", "snapshot_ts", "engagement_idx", "engagement_count", "rewatch_count", "engagement",
)
VISITOR_COLUMNS = (
    "visitor_key", "created_at", "last_active_at", "last_event_key", "load_count", "play_count",
    "identifying_event_key", "name", "email", "org_name", "org_title", "browser",
    "browser_version", "platform", "mobile",
)
FACT_VISITORS_COLUMNS = (*VISITOR_COLUMNS, "ingested_at")
CURVE_MEASURES = (
    "engagement_points", "total_engagement_count", "total_rewatch_count", "avg_engagement_per_second",
)
FACT_MEDIA_PERFORMANCE_COLUMNS = (
    "media_id", "load_count", "play_count", "play_rate", "hours_watched", "engagement", "visitors",
    "snapshot_ts", *CURVE_MEASURES, "play_rate_class", "hours_class",
)
FACT_AUDIENCE_COLUMNS = (*FACT_VISITORS_COLUMNS, "recency_days", "frequency", "visitor_segment")

VISITOR_IDENTITY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("org", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("title", T.StringType()),
    ])),
])
USER_AGENT = T.StructType([
    T.StructField("browser", T.StringType()),
    T.StructField("browser_version", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("mobile", T.BooleanType()),
])
VISITOR_RECORD = T.StructType([
    T.StructField("visitor_key", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("last_active_at", T.StringType()),
    T.StructField("last_event_key", T.StringType()),
    T.StructField("load_count", T.LongType()),
    T.StructField("play_count", T.LongType()),
    T.StructField("identifying_event_key", T.StringType()),
    T.StructField("visitor_identity", VISITOR_IDENTITY),
    T.StructField("user_agent_details", USER_AGENT),
])

# Raw tables as they land.
POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("media_id", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])
OBJECTS = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
VISITOR_ROWS = T.StructType([
    T.StructField("batch_key", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    *VISITOR_RECORD.fields,
])
FEED_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("per_page", T.IntegerType()),
    T.StructField("visitors", T.ArrayType(VISITOR_RECORD)),
])

RAW_TABLES = {
    "stat_polls": POLLS,
    "curve_polls": POLLS,
    "stat_files": OBJECTS,
    "curve_files": OBJECTS,
    "visitor_records": VISITOR_ROWS,
    "feed_pages": FEED_PAGES,
}
