"""Reference SQL (DuckDB dialect) stating what each query returns, for testing the Spark jobs.

Each constant is one query over the raw tables registered as views under
their own names (stat_polls, curve_polls, stat_files, curve_files,
visitor_records, feed_pages), with the session time zone set to UTC.  The
SQL is written independently of the Spark code, row-at-a-time and with plain
windows, so that agreement between the two is evidence both are right.
Queries whose results are approximate, stateful across runs or
order-dependent in ways SQL states poorly (the feed cut) have no entry;
their tests use brute-force checks instead.
"""

from __future__ import annotations

AS_OF_DATE = "DATE '2027-01-01'"

_ISO = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|\+00:00)?$"


def _iso(col: str) -> str:
    """DuckDB: ISO-8601 UTC text to TIMESTAMP, anything else null."""
    return (
        f"CASE WHEN regexp_full_match({col}, '{_ISO}') THEN TRY_CAST("
        f"regexp_extract({col}, '{_ISO}', 1) || ' ' || regexp_extract({col}, '{_ISO}', 2) AS TIMESTAMP) END"
    )


def _valid_json(table: str, col: str) -> str:
    """The table with invalid JSON text in ``col`` replaced by null, so JSON functions never see it."""
    return f"(SELECT * REPLACE (CASE WHEN json_valid({col}) THEN {col} END AS {col}) FROM {table})"


def _is_object(col: str) -> str:
    return f"(CASE WHEN json_valid({col}) THEN json_type({col}) = 'OBJECT' ELSE false END)"


def _whole(col: str, path: str) -> str:
    t = f"json_type({col}, '{path}')"
    s = f"json_extract_string({col}, '{path}')"
    return (
        f"(CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({s} AS BIGINT) "
        f"WHEN {t} = 'DOUBLE' AND CAST({s} AS DOUBLE) = floor(CAST({s} AS DOUBLE)) "
        f"THEN TRY_CAST(CAST({s} AS DOUBLE) AS BIGINT) END)"
    )


def _num(col: str, path: str) -> str:
    return (
        f"(CASE WHEN json_type({col}, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
        f"THEN CAST(json_extract_string({col}, '{path}') AS DOUBLE) END)"
    )


def _elem_whole(j: str) -> str:
    """Whole-number rule for one JSON array element (a JSON value)."""
    t = f"json_type({j})"
    s = f"CAST({j} AS VARCHAR)"
    return (
        f"(CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({s} AS BIGINT) "
        f"WHEN {t} = 'DOUBLE' AND CAST({s} AS DOUBLE) = floor(CAST({s} AS DOUBLE)) "
        f"THEN TRY_CAST(CAST({s} AS DOUBLE) AS BIGINT) END)"
    )


def _named(table: str, entity: str) -> str:
    pattern = rf"^{entity}_(.+)_(\d{{8}}_\d{{6}})\.json$"
    base = "regexp_extract(object_key, '[^/]*$')"
    ts = (
        f"CASE WHEN regexp_full_match({base}, '{pattern}') THEN "
        f"try_strptime(regexp_extract({base}, '{pattern}', 2), '%Y%m%d_%H%M%S') END"
    )
    return f"""
    SELECT '{entity}' AS entity, object_key, landed_at, CASE WHEN json_valid(body) THEN body END AS body,
           ({ts}) IS NOT NULL AS name_ok,
           CASE WHEN ({ts}) IS NOT NULL THEN regexp_extract({base}, '{pattern}', 1) END AS media_id,
           {ts} AS snapshot_ts
    FROM {table}"""


STAT_FIELDS = ("load_count", "play_count", "play_rate", "hours_watched", "engagement", "visitors")
CURVE_FIELDS = ("engagement", "engagement_data", "rewatch_data")


def _has_any(col: str, fields) -> str:
    return "(" + " OR ".join(f"json_exists({col}, '$.{f}')" for f in fields) + ")"


def _with_reason(table: str, entity: str, fields) -> str:
    return f"""
    SELECT *, CASE WHEN NOT name_ok THEN 'bad_name'
                   WHEN NOT ({_is_object('body')} AND {_has_any('body', fields)}) THEN 'bad_body' END AS reason
    FROM ({_named(table, entity)})"""


STAT_SNAPSHOTS = f"""
    SELECT object_key,
           {_whole('body', '$.load_count')} AS load_count,
           {_whole('body', '$.play_count')} AS play_count,
           {_num('body', '$.play_rate')} AS play_rate,
           {_num('body', '$.hours_watched')} AS hours_watched,
           {_num('body', '$.engagement')} AS engagement,
           {_whole('body', '$.visitors')} AS visitors,
           media_id, snapshot_ts, landed_at
    FROM ({_with_reason('stat_files', 'media', STAT_FIELDS)}) WHERE reason IS NULL"""

CURVE_SNAPSHOTS = f"""
    SELECT object_key, media_id, snapshot_ts, landed_at,
           {_num('body', '$.engagement')} AS engagement,
           CASE WHEN json_type(body, '$.engagement_data') = 'ARRAY' THEN json_extract(body, '$.engagement_data[*]') END AS eng,
           CASE WHEN json_type(body, '$.rewatch_data') = 'ARRAY' THEN json_extract(body, '$.rewatch_data[*]') END AS rew
    FROM ({_with_reason('curve_files', 'media_engagement', CURVE_FIELDS)}) WHERE reason IS NULL"""


def _curve_long(snapshots: str) -> str:
    return f"""
    SELECT object_key, media_id, snapshot_ts, CAST(i - 1 AS INTEGER) AS engagement_idx,
           {_elem_whole('eng[i]')} AS engagement_count,
           {_elem_whole('rew[i]')} AS rewatch_count,
           engagement
    FROM (SELECT *, generate_subscripts(eng, 1) AS i FROM ({snapshots}) WHERE eng IS NOT NULL AND len(eng) > 0)"""


CURVE_LONG = _curve_long(CURVE_SNAPSHOTS)

FACT_MEDIA = f"""
    SELECT load_count, play_count, play_rate, hours_watched, engagement, visitors, media_id, snapshot_ts
    FROM ({STAT_SNAPSHOTS})
    QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY snapshot_ts DESC, object_key DESC) = 1"""

NEWEST_CURVES = f"""
    SELECT * FROM ({CURVE_SNAPSHOTS})
    QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY snapshot_ts DESC, object_key DESC) = 1"""

FACT_MEDIA_ENGAGEMENT = f"""
    SELECT media_id, snapshot_ts, engagement_idx, engagement_count, rewatch_count, engagement
    FROM ({_curve_long(NEWEST_CURVES)})"""

FLAT_VISITORS = f"""
    SELECT batch_key, landed_at, visitor_key,
           {_iso('created_at')} AS created_at, {_iso('last_active_at')} AS last_active_at,
           last_event_key, load_count, play_count, identifying_event_key,
           visitor_identity.name AS name, visitor_identity.email AS email,
           visitor_identity.org.name AS org_name, visitor_identity.org.title AS org_title,
           user_agent_details.browser AS browser, user_agent_details.browser_version AS browser_version,
           user_agent_details.platform AS platform, user_agent_details.mobile AS mobile
    FROM visitor_records"""

FACT_VISITORS = f"""
    SELECT visitor_key, created_at, last_active_at, last_event_key, load_count, play_count,
           identifying_event_key, name, email, org_name, org_title, browser, browser_version, platform, mobile
    FROM ({FLAT_VISITORS})
    QUALIFY row_number() OVER (PARTITION BY visitor_key ORDER BY
        last_active_at DESC NULLS LAST, last_event_key DESC NULLS LAST, landed_at DESC, batch_key DESC,
        created_at DESC NULLS LAST, load_count DESC NULLS LAST, play_count DESC NULLS LAST,
        identifying_event_key DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST,
        org_name DESC NULLS LAST, org_title DESC NULLS LAST, browser DESC NULLS LAST,
        browser_version DESC NULLS LAST, platform DESC NULLS LAST, mobile DESC NULLS LAST) = 1"""


def _tier(col: str, high, medium) -> str:
    return f"CASE WHEN {col} >= {high} THEN 'High' WHEN {col} >= {medium} THEN 'Medium' ELSE 'Low' END"


def _performance(media: str, long_rows: str) -> str:
    return f"""
    SELECT m.media_id, m.load_count, m.play_count, m.play_rate, m.hours_watched, m.engagement, m.visitors,
           m.snapshot_ts, t.engagement_points, t.total_engagement_count, t.total_rewatch_count,
           t.avg_engagement_per_second,
           {_tier('m.play_rate', 0.2, 0.1)} AS play_rate_class,
           {_tier('m.hours_watched', 500, 100)} AS hours_class
    FROM ({media}) m LEFT JOIN (
        SELECT media_id, count(*) AS engagement_points,
               CAST(sum(engagement_count) AS BIGINT) AS total_engagement_count,
               CAST(sum(rewatch_count) AS BIGINT) AS total_rewatch_count,
               avg(engagement_count) AS avg_engagement_per_second
        FROM ({long_rows}) GROUP BY media_id) t ON m.media_id = t.media_id"""


PERFORMANCE = _performance(FACT_MEDIA, FACT_MEDIA_ENGAGEMENT)

AUDIENCE = f"""
    SELECT *, CAST({AS_OF_DATE} - CAST(last_active_at AS DATE) AS INTEGER) AS recency_days,
           load_count + play_count AS frequency,
           CASE WHEN load_count + play_count >= 5 THEN 'Frequent'
                WHEN load_count + play_count >= 2 THEN 'Occasional' ELSE 'Rare' END AS visitor_segment
    FROM ({FACT_VISITORS})"""

RF = f"""
    SELECT visitor_key, recency_days, frequency,
           CASE WHEN recency_days <= 7 THEN 'Active' WHEN frequency >= 3 THEN 'Infrequent' ELSE 'Dormant' END AS rf_segment
    FROM ({AUDIENCE})"""


def _canonical(col: str) -> str:
    """A comparable text form of a flat JSON object: sorted key=value pairs, numbers as doubles,
    arrays element by element."""
    def value(j: str) -> str:
        return (
            f"CASE WHEN json_type({j}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN CAST(CAST(CAST({j} AS VARCHAR) AS DOUBLE) AS VARCHAR) ELSE CAST({j} AS VARCHAR) END"
        )
    member = f"json_extract({col}, '$.\"' || k || '\"')"
    arr = f"json_extract({member}, '$[*]')"
    return (
        f"array_to_string(list_sort(list_transform(json_keys({col}), lambda k: k || '=' || "
        f"CASE WHEN json_type({member}) = 'ARRAY' THEN '[' || array_to_string(list_transform({arr}, lambda e: {value('e')}), ',') || ']' "
        f"ELSE {value(member)} END)), ';')"
    )


def _changes(table: str) -> str:
    return f"""
    SELECT poll_id, media_id, polled_at AS snapshot_ts, payload FROM (
        SELECT *, lag(c) OVER (PARTITION BY media_id ORDER BY polled_at, poll_id) AS prev FROM (
            SELECT poll_id, media_id, polled_at, payload, {_canonical('payload')} AS c
            FROM {_valid_json(table, 'payload')} WHERE http_status = 200 AND {_is_object('payload')}))
    WHERE prev IS NULL OR c <> prev"""


def _newest_change_values(table: str) -> str:
    return f"""
    SELECT * FROM ({_changes(table)})
    QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY snapshot_ts DESC, poll_id DESC) = 1"""


PERFORMANCE_FROM_POLLS = _performance(
    f"""SELECT media_id, snapshot_ts,
           {_whole('payload', '$.load_count')} AS load_count, {_whole('payload', '$.play_count')} AS play_count,
           {_num('payload', '$.play_rate')} AS play_rate, {_num('payload', '$.hours_watched')} AS hours_watched,
           {_num('payload', '$.engagement')} AS engagement, {_whole('payload', '$.visitors')} AS visitors
        FROM ({_newest_change_values('stat_polls')})""",
    _curve_long(
        f"""SELECT poll_id AS object_key, media_id, snapshot_ts, NULL AS engagement,
               CASE WHEN json_type(payload, '$.engagement_data') = 'ARRAY' THEN json_extract(payload, '$.engagement_data[*]') END AS eng,
               CASE WHEN json_type(payload, '$.rewatch_data') = 'ARRAY' THEN json_extract(payload, '$.rewatch_data[*]') END AS rew
            FROM ({_newest_change_values('curve_polls')})"""
    ),
)


def _distribution(source: str, col: str, count_name: str) -> str:
    return f"SELECT {col}, count(*) AS {count_name} FROM ({source}) WHERE {col} IS NOT NULL GROUP BY {col}"


def _shares(source: str, col: str) -> str:
    return f"""
    SELECT {col}, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
    FROM ({source}) WHERE {col} IS NOT NULL GROUP BY {col}"""


DAILY_MEDIA_PERFORMANCE = f"""
    WITH snaps AS (SELECT *, CAST(snapshot_ts AS DATE) AS day FROM ({STAT_SNAPSHOTS})),
    daily_stats AS (
        SELECT * FROM snaps
        QUALIFY row_number() OVER (PARTITION BY media_id, day ORDER BY snapshot_ts DESC, object_key DESC) = 1),
    curve_objects AS (
        SELECT c.object_key, c.media_id, c.snapshot_ts, CAST(c.snapshot_ts AS DATE) AS day,
               t.engagement_points, t.total_engagement_count
        FROM ({CURVE_SNAPSHOTS}) c LEFT JOIN (
            SELECT object_key, count(*) AS engagement_points,
                   CAST(sum(engagement_count) AS BIGINT) AS total_engagement_count
            FROM ({CURVE_LONG}) GROUP BY object_key) t ON c.object_key = t.object_key),
    daily_curves AS (
        SELECT * FROM curve_objects
        QUALIFY row_number() OVER (PARTITION BY media_id, day ORDER BY snapshot_ts DESC, object_key DESC) = 1),
    grid AS (
        SELECT media_id, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM snaps), INTERVAL 1 DAY)) AS DATE) AS day
        FROM snaps GROUP BY media_id)
    SELECT g.media_id, g.day, s.snapshot_ts, s.play_count, s.play_rate, s.hours_watched,
           {_tier('s.play_rate', 0.2, 0.1)} AS play_rate_class,
           {_tier('s.hours_watched', 500, 100)} AS hours_class,
           c.engagement_points, c.total_engagement_count
    FROM grid g
    ASOF LEFT JOIN daily_stats s ON g.media_id = s.media_id AND g.day >= s.day
    ASOF LEFT JOIN daily_curves c ON g.media_id = c.media_id AND g.day >= c.day"""


COUNTER_REGRESSIONS = " UNION ALL ".join(
    f"""SELECT object_key, media_id, snapshot_ts, '{m}' AS metric, previous, current, previous - current AS dropped_by
        FROM (SELECT object_key, media_id, snapshot_ts, {m} AS current,
                     lag({m}) OVER (PARTITION BY media_id ORDER BY snapshot_ts, object_key) AS previous
              FROM ({STAT_SNAPSHOTS}))
        WHERE current < previous"""
    for m in ("load_count", "play_count", "visitors")
)

RETENTION_POINTS = f"""
    WITH rows AS ({FACT_MEDIA_ENGAGEMENT}),
    starts AS (
        SELECT media_id, snapshot_ts, max(CASE WHEN engagement_idx = 0 THEN engagement_count END) AS start_count,
               count(*) AS positions
        FROM rows GROUP BY media_id, snapshot_ts)
    SELECT s.media_id, s.snapshot_ts, s.start_count, s.positions,
           (SELECT CAST(min(r.engagement_idx) AS INTEGER) FROM rows r
            WHERE r.media_id = s.media_id AND r.engagement_count < s.start_count / 2) AS half_point_idx
    FROM starts s"""


_FEED_PASSES = """
    pages AS (
        SELECT * FROM feed_pages
        QUALIFY row_number() OVER (PARTITION BY fetch_id, page ORDER BY fetched_at) = 1),
    passes AS (
        SELECT fetch_id, any_value(account_id) AS account_id, min(fetched_at) AS fetched_at
        FROM feed_pages GROUP BY fetch_id),
    ordered AS (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY fetched_at, fetch_id) AS n FROM passes),
    firsts AS (
        SELECT p.fetch_id, len(p.visitors) > 0 AS has_first,
               CASE WHEN len(p.visitors) > 0 THEN p.visitors[1].visitor_key END AS first_key
        FROM pages p JOIN (SELECT fetch_id, min(page) AS page FROM pages GROUP BY fetch_id) m
          ON p.fetch_id = m.fetch_id AND p.page = m.page),
    chain AS (
        SELECT o.account_id, o.n, o.fetch_id, o.fetched_at, CAST(NULL AS VARCHAR) AS before,
               CASE WHEN f.has_first THEN f.first_key END AS after
        FROM ordered o JOIN firsts f ON f.fetch_id = o.fetch_id WHERE o.n = 1
        UNION ALL
        SELECT o.account_id, o.n, o.fetch_id, o.fetched_at, c.after,
               CASE WHEN f.has_first THEN f.first_key ELSE c.after END
        FROM chain c JOIN ordered o ON o.account_id = c.account_id AND o.n = c.n + 1
        JOIN firsts f ON f.fetch_id = o.fetch_id),
    records AS (
        SELECT fetch_id, page, per_page, len(visitors) AS size,
               CAST(generate_subscripts(visitors, 1) - 1 AS INTEGER) AS pos, unnest(visitors) AS v
        FROM pages),
    limits AS (
        SELECT c.fetch_id, c.before,
               (SELECT min(page) FROM pages p WHERE p.fetch_id = c.fetch_id AND len(p.visitors) < p.per_page) AS last_page,
               (SELECT min(r.page * 1000000 + r.pos) FROM records r
                 WHERE r.fetch_id = c.fetch_id AND r.v.visitor_key = c.before) AS cut
        FROM chain c),
    taken AS (
        SELECT r.fetch_id, CAST(r.page AS INTEGER) AS page, r.pos, c.account_id, r.v.visitor_key AS visitor_key,
               r.v.created_at AS created_at
        FROM records r JOIN limits l ON l.fetch_id = r.fetch_id JOIN chain c ON c.fetch_id = r.fetch_id
        WHERE (l.last_page IS NULL OR r.page <= l.last_page)
          AND (l.cut IS NULL OR r.page * 1000000 + r.pos < l.cut))"""

def _profile() -> str:
    from vidpulse.schemas import RAW_TABLES

    parts = []
    for table, schema in RAW_TABLES.items():
        for field in schema.fields:
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, "
                f"'{field.dataType.simpleString()}' AS data_type, count(*) AS row_count, "
                f"count({field.name}) AS non_null_count FROM {table}"
            )
    return " UNION ALL ".join(parts)


WEEKLY_GAINS = f"""
    SELECT media_id, CAST(date_trunc('week', snapshot_ts) AS DATE) AS week_start, count(*) AS snapshots,
           CAST(sum(plays_gained) AS BIGINT) AS plays_gained, CAST(sum(loads_gained) AS BIGINT) AS loads_gained,
           sum(hours_gained) AS hours_gained
    FROM (SELECT media_id, snapshot_ts,
                 play_count - lag(play_count) OVER w AS plays_gained,
                 load_count - lag(load_count) OVER w AS loads_gained,
                 hours_watched - lag(hours_watched) OVER w AS hours_gained
          FROM ({STAT_SNAPSHOTS})
          WINDOW w AS (PARTITION BY media_id ORDER BY snapshot_ts, object_key))
    GROUP BY 1, 2"""


REFERENCE_SQL: dict[str, str] = {
    "media_weekly_gains": WEEKLY_GAINS,
    "table_profile": _profile(),
    "incremental_ingest_run": f"""
        WITH RECURSIVE {_FEED_PASSES}
        SELECT 'media' AS entity, (SELECT count(*) FROM ({_changes('stat_polls')})) AS landed
        UNION ALL SELECT 'media_engagement', (SELECT count(*) FROM ({_changes('curve_polls')}))
        UNION ALL SELECT 'visitors', (SELECT count(*) FROM taken)""",
    "ingest_visitor_feed": f"""
        WITH RECURSIVE {_FEED_PASSES}
        SELECT fetch_id, page, pos, account_id, visitor_key FROM taken""",
    "stream_visitor_feed": f"""
        WITH RECURSIVE {_FEED_PASSES}
        SELECT fetch_id, page, pos, account_id, visitor_key FROM taken""",
    "feed_checkpoints": f"""
        WITH RECURSIVE {_FEED_PASSES}
        SELECT c.fetch_id, c.account_id, c.fetched_at, c.before AS checkpoint_before, c.after AS checkpoint_after,
               count(t.fetch_id) AS new_records, max({_iso('t.created_at')}) AS last_created_at
        FROM chain c LEFT JOIN taken t ON t.fetch_id = c.fetch_id
        GROUP BY c.fetch_id, c.account_id, c.fetched_at, c.before, c.after""",
    "media_counter_regressions": COUNTER_REGRESSIONS,
    "curve_retention_points": RETENTION_POINTS,
    "quarantine_summary": f"""
        SELECT entity, reason, CAST(date_trunc('month', timezone('UTC', landed_at)) AS DATE) AS landed_month,
               count(*) AS objects FROM (
            SELECT entity, landed_at, reason FROM ({_with_reason('stat_files', 'media', STAT_FIELDS)})
            UNION ALL
            SELECT entity, landed_at, reason FROM ({_with_reason('curve_files', 'media_engagement', CURVE_FIELDS)}))
        WHERE reason IS NOT NULL GROUP BY 1, 2, 3""",
    "daily_media_performance": DAILY_MEDIA_PERFORMANCE,
    "snapshot_file_metadata": f"""
        SELECT entity, object_key, name_ok, media_id, snapshot_ts FROM ({_named('stat_files', 'media')})
        UNION ALL
        SELECT entity, object_key, name_ok, media_id, snapshot_ts FROM ({_named('curve_files', 'media_engagement')})""",
    "media_stat_snapshots": f"""
        SELECT object_key, load_count, play_count, play_rate, hours_watched, engagement, visitors, media_id, snapshot_ts
        FROM ({STAT_SNAPSHOTS})""",
    "quarantine_bronze_files": f"""
        SELECT entity, object_key, landed_at, reason FROM ({_with_reason('stat_files', 'media', STAT_FIELDS)}) WHERE reason IS NOT NULL
        UNION ALL
        SELECT entity, object_key, landed_at, reason FROM ({_with_reason('curve_files', 'media_engagement', CURVE_FIELDS)}) WHERE reason IS NOT NULL""",
    "curve_history_long": CURVE_LONG,
    "curve_snapshot_totals": f"""
        SELECT object_key, media_id, snapshot_ts, count(*) AS engagement_points,
               CAST(sum(engagement_count) AS BIGINT) AS total_engagement_count,
               CAST(sum(rewatch_count) AS BIGINT) AS total_rewatch_count,
               avg(engagement_count) AS avg_engagement_per_second
        FROM ({CURVE_LONG}) GROUP BY object_key, media_id, snapshot_ts""",
    "build_fact_media": FACT_MEDIA,
    "build_fact_media_engagement": FACT_MEDIA_ENGAGEMENT,
    "flatten_visitor_records": FLAT_VISITORS,
    "build_fact_visitors": FACT_VISITORS,
    "stream_fact_visitors": FACT_VISITORS,
    "build_fact_media_performance": PERFORMANCE,
    "stream_media_performance": PERFORMANCE,
    "build_fact_audience_insights": AUDIENCE,
    "stream_audience_insights": AUDIENCE,
    "media_summary": f"""
        SELECT media_id, CAST(coalesce(sum(play_count), 0) AS BIGINT) AS total_plays,
               coalesce(sum(hours_watched), 0.0) AS total_watch_time, avg(play_rate) AS avg_play_rate,
               CASE WHEN coalesce(sum(play_count), 0) <> 0
                    THEN coalesce(sum(hours_watched), 0.0) / sum(play_count) END AS avg_watch_time_per_play
        FROM ({PERFORMANCE}) WHERE media_id IS NOT NULL GROUP BY media_id""",
    "media_engagement_class": f"""
        SELECT media_id, play_count, play_rate, hours_watched,
               CASE WHEN play_count > 1000 AND play_rate > 0.2 THEN 'High Engagement'
                    WHEN play_count BETWEEN 500 AND 1000 THEN 'Medium Engagement'
                    ELSE 'Low Engagement' END AS engagement_class
        FROM ({PERFORMANCE})""",
    "play_rate_class_distribution": _distribution(PERFORMANCE, "play_rate_class", "media"),
    "hours_class_distribution": _distribution(PERFORMANCE, "hours_class", "media"),
    "visitor_segment_distribution": _distribution(AUDIENCE, "visitor_segment", "visitors"),
    "platform_distribution": _shares(FACT_VISITORS, "platform"),
    "stream_platform_counts": _shares(FACT_VISITORS, "platform"),
    "browser_distribution": _shares(FACT_VISITORS, "browser"),
    "visitor_rf_segments": RF,
    "rf_segment_distribution": f"SELECT rf_segment, count(*) AS count FROM ({RF}) GROUP BY rf_segment",
    "top_visitors_by_frequency": f"""
        SELECT CAST(row_number() OVER (ORDER BY frequency DESC NULLS LAST, visitor_key) AS INTEGER) AS rank,
               visitor_key, frequency, recency_days
        FROM ({AUDIENCE}) ORDER BY frequency DESC NULLS LAST, visitor_key LIMIT 10""",
    "rf_preview": f"SELECT * FROM ({RF}) ORDER BY visitor_key LIMIT 100",
    "segment_by_platform": f"""
        SELECT platform, visitor_segment, count(*) AS visitors FROM ({AUDIENCE}) GROUP BY platform, visitor_segment""",
    "mobile_share": f"""
        SELECT mobile, count(*) AS visitors, count(*) / sum(count(*)) OVER () AS share
        FROM ({FACT_VISITORS}) GROUP BY mobile""",
    "org_audience_summary": f"""
        SELECT org_name, count(*) AS visitors, count(email) AS with_email, CAST(sum(frequency) AS BIGINT) AS total_frequency
        FROM ({AUDIENCE}) WHERE org_name IS NOT NULL GROUP BY org_name""",
    "new_visitors_by_week": f"""
        SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start, count(*) AS new_visitors
        FROM ({FACT_VISITORS}) WHERE created_at IS NOT NULL GROUP BY 1""",
    "daily_active_visitors": f"""
        SELECT CAST(last_active_at AS DATE) AS day, count(DISTINCT visitor_key) AS active_visitors
        FROM ({FLAT_VISITORS}) WHERE last_active_at IS NOT NULL GROUP BY 1""",
    "visitor_record_conflicts": """
        SELECT visitor_key, count(*) AS records,
               count(DISTINCT (visitor_key, created_at, last_active_at, last_event_key, load_count, play_count,
                               identifying_event_key, visitor_identity, user_agent_details)) AS versions,
               count(DISTINCT batch_key) AS batches, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
        FROM visitor_records GROUP BY visitor_key HAVING count(*) > 1""",
    "visitor_batch_summary": f"""
        SELECT batch_key, max(landed_at) AS landed_at, count(*) AS records, count(DISTINCT visitor_key) AS distinct_visitors,
               CASE WHEN regexp_matches(batch_key, '_batch_(\\d+)\\.json$')
                    THEN TRY_CAST(regexp_extract(batch_key, '_batch_(\\d+)\\.json$', 1) AS BIGINT) END AS declared_records,
               max({_iso('created_at')}) AS last_created_at
        FROM visitor_records GROUP BY batch_key""",
    "media_stat_timeline": f"""
        SELECT object_key, media_id, snapshot_ts, play_count,
               play_count - lag(play_count) OVER w AS plays_gained,
               load_count - lag(load_count) OVER w AS loads_gained,
               hours_watched - lag(hours_watched) OVER w AS hours_gained
        FROM ({STAT_SNAPSHOTS})
        WINDOW w AS (PARTITION BY media_id ORDER BY snapshot_ts, object_key)""",
    "media_daily_latest": f"""
        SELECT media_id, CAST(timezone('UTC', polled_at) AS DATE) AS day, polled_at,
               {_whole('payload', '$.load_count')} AS load_count, {_whole('payload', '$.play_count')} AS play_count,
               {_num('payload', '$.hours_watched')} AS hours_watched
        FROM {_valid_json('stat_polls', 'payload')} WHERE http_status = 200 AND {_is_object('payload')}
        QUALIFY row_number() OVER (PARTITION BY media_id, CAST(timezone('UTC', polled_at) AS DATE) ORDER BY polled_at DESC, poll_id DESC) = 1""",
    "stat_metric_pairs": " UNION ALL ".join(
        f"SELECT object_key, media_id, snapshot_ts, '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM ({STAT_SNAPSHOTS})"
        for m in STAT_FIELDS
    ),
    "curve_alignment_check": f"""
        SELECT object_key, media_id, snapshot_ts, engagement_len, rewatch_len,
               coalesce(engagement_len = rewatch_len, false) AS is_valid FROM (
            SELECT object_key, media_id, snapshot_ts,
                   CASE WHEN json_type(body, '$.engagement_data') = 'ARRAY' THEN CAST(json_array_length(body, '$.engagement_data') AS INTEGER) END AS engagement_len,
                   CASE WHEN json_type(body, '$.rewatch_data') = 'ARRAY' THEN CAST(json_array_length(body, '$.rewatch_data') AS INTEGER) END AS rewatch_len
            FROM ({_named('curve_files', 'media_engagement')}) WHERE name_ok AND {_is_object('body')})""",
    "bronze_file_inventory": f"""
        SELECT entity, object_key, CAST(CASE WHEN reason IS NULL THEN 1 ELSE 0 END AS BIGINT) AS row_count
        FROM ({_with_reason('stat_files', 'media', STAT_FIELDS)})
        UNION ALL
        SELECT entity, object_key, CAST(CASE WHEN reason IS NULL THEN 1 ELSE 0 END AS BIGINT)
        FROM ({_with_reason('curve_files', 'media_engagement', CURVE_FIELDS)})
        UNION ALL
        SELECT 'visitors', batch_key, count(*) FROM visitor_records GROUP BY batch_key""",
    "table_preview": """
        (SELECT 'first' AS position, CAST(row_number() OVER (ORDER BY poll_id) AS INTEGER) AS n,
                poll_id, media_id, polled_at, http_status FROM stat_polls ORDER BY poll_id LIMIT 5)
        UNION ALL
        (SELECT 'last', CAST(row_number() OVER (ORDER BY poll_id DESC) AS INTEGER),
                poll_id, media_id, polled_at, http_status FROM stat_polls ORDER BY poll_id DESC LIMIT 5)""",
    "union_table_parts": """
        SELECT poll_id, run_id, media_id, polled_at,
               CASE WHEN poll_id % 2 = 1 THEN http_status END AS http_status, payload FROM stat_polls""",
    "poll_failures": f"""
        SELECT endpoint, media_id, count(*) AS polls, count(*) FILTER (WHERE failed) AS failed,
               max(polled_at) FILTER (WHERE failed) AS last_failed_at FROM (
            SELECT 'stats' AS endpoint, media_id, polled_at,
                   http_status <> 200 OR payload IS NULL OR NOT {_is_object('payload')} AS failed FROM stat_polls
            UNION ALL
            SELECT 'engagement', media_id, polled_at,
                   http_status <> 200 OR payload IS NULL OR NOT {_is_object('payload')} FROM curve_polls)
        GROUP BY endpoint, media_id""",
    "ingest_media_stats": _changes("stat_polls"),
    "stream_media_stats_changes": _changes("stat_polls"),
    "ingest_media_engagement": _changes("curve_polls"),
    "stream_curve_changes": _changes("curve_polls"),
    "media_performance_from_polls": PERFORMANCE_FROM_POLLS,
    "late_landed_files": f"""
        SELECT entity, object_key, media_id, stamped_at, landed_at,
               (epoch_us(landed_at) - epoch_us(stamped_at)) / 3600000000.0 AS delay_hours FROM (
            SELECT *, timezone('America/Los_Angeles', snapshot_ts) AS stamped_at FROM (
                {_named('stat_files', 'media')} UNION ALL {_named('curve_files', 'media_engagement')})
            WHERE name_ok)
        WHERE (epoch_us(landed_at) - epoch_us(stamped_at)) > 24 * 3600000000""",
}
