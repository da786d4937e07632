"""Ingest: land only what is new or changed, carrying state between runs.

Statistics and curve polls are compared with the last payload kept for the
same media; only changes land in bronze.  The visitor feed is read down to
the checkpoint left by the previous pass; only new records land.  The pages of a
pass may arrive in different runs, and in any order.  Each run
writes its landing into its own batch partition first and its state after,
so a run that fails between the two is simply repeated: the landing is
rewritten in place and the state is then committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions import json_values as J
from vidpulse.functions.json_values import canonical_digest, parse_object
from vidpulse.functions.times import parse_iso_utc
from vidpulse.operators.changes import mark_changes
from vidpulse.operators.curves import inline_curve_totals
from vidpulse.operators.feed import cut_pages, newest_heads, pass_heads, with_checkpoints
from vidpulse.operators.latest import latest_per_key
from vidpulse.plans import gold, silver
from vidpulse.schemas import CURVE_MEASURES, ENTITY_CURVES, ENTITY_STATS, ENTITY_VISITORS, FEED_PAGES, VISITOR_RECORD
from vidpulse.session import new_work_dir, use_utc
from vidpulse.sources.bronze import (
    SNAPSHOT_LANDING,
    committed_batch,
    land,
    read_landed,
    read_state_log,
    standing_snapshots,
    write_state,
)
from vidpulse.sources.sinks import read_or_empty, write_partitions
from vidpulse.sources.tables import read_table

SNAPSHOT_STATE = "poll_id bigint, media_id string, polled_at timestamp, payload string, digest string, kept boolean"


# ---------------------------------------------------------------- change detection on polls

def usable_polls(polls: DataFrame) -> DataFrame:
    """Successful polls (HTTP 200) whose payload is a JSON object, with its canonical ``digest``."""
    obj = parse_object(F.col("payload"))
    return (
        polls.where((F.col("http_status") == 200) & obj.isNotNull())
        .select("poll_id", "media_id", "polled_at", "payload", canonical_digest(obj).alias("digest"))
    )


def changed_polls(polls: DataFrame) -> DataFrame:
    """Polls whose payload differs from the last kept one of the same media.

    Polls are taken in polled_at order (ties by poll_id); the first usable
    poll of a media is kept.  Payloads compare as JSON values (see
    ``canonical_digest``).  Columns: poll_id, media_id, snapshot_ts, payload,
    digest.
    """
    return poll_decisions(usable_polls(polls)).where("kept").select(
        "poll_id", "media_id", F.col("polled_at").alias("snapshot_ts"), "payload", "digest"
    )


def poll_decisions(usable: DataFrame, log: DataFrame | None = None) -> DataFrame:
    """New and changed decisions on usable polls: their columns, ``before`` (null if new) and ``kept``.

    ``log`` holds the decisions of earlier runs.  A poll is compared with the
    one before it in time, so a new poll, however late, decides on itself and
    on the poll after it.  Of the log only polls from the last one before a
    media's incoming polls onwards take part, and only their payloads are moved.
    Polls already in the log are skipped.  With a log, ``usable`` is read
    twice, so callers persist it.
    """
    rows = usable.withColumn("before", F.lit(None).cast("boolean")).withColumn("settled", F.lit(False))
    if log is not None:
        poll = ["media_id", "polled_at", "poll_id", "digest"]
        since = usable.groupBy(F.col("media_id").alias("incoming")).agg(F.min("polled_at").alias("first_at"))
        of_media = F.col("media_id").eqNullSafe(F.col("incoming"))
        earlier = log.select("media_id", "polled_at").join(F.broadcast(since), of_media).where("polled_at < first_at")
        anchors = earlier.groupBy("incoming").agg(F.max("polled_at").alias("anchor_at"))
        reach = since.alias("s").join(anchors.alias("a"), F.expr("s.incoming <=> a.incoming"), "left").select("s.*", "anchor_at")
        near = log.join(F.broadcast(reach), of_media).where("anchor_at IS NULL OR polled_at >= anchor_at")
        known = near.groupBy(*poll, "first_at").agg(
            F.max_by(F.struct("payload", F.col("kept").alias("before")), F.struct("batch_id", "kept")).alias("newest")
        ).select(*poll, "newest.*", (F.col("polled_at") < F.col("first_at")).alias("settled"))
        seen = known.select(*[F.col(name).alias(f"seen_{name}") for name in poll])
        same = [F.col(name).eqNullSafe(F.col(f"seen_{name}")) for name in poll]
        rows = rows.join(seen, same, "left_anti").unionByName(known.select(*rows.columns))
    marked = mark_changes(
        rows, "media_id", ["polled_at", "poll_id"], "digest", F.date_trunc("day", F.col("polled_at"))
    )
    decided = marked.withColumn("kept", F.when(F.col("settled"), F.col("before")).otherwise(F.col("changed")))
    return decided.where("before IS NULL OR before <> kept").drop("settled", "changed")


def ingest_snapshots_run(
    spark: SparkSession, polls: DataFrame, entity: str, bronze_dir: str, state_dir: str, batch_id: int
) -> DataFrame:
    """One resumable ingest run for one endpoint; returns the snapshots this run landed.

    Lands changed polls under ``bronze_dir`` in partition (entity, batch_id),
    then commits the run's decisions as version ``batch_id`` under
    ``state_dir``.  Polls may arrive in any order: where a late one changes an
    earlier decision, the poll concerned lands again as kept or withdrawn.
    A batch id that is already committed is not run again, so replaying a
    batch (as a restarted stream does) lands nothing twice; a batch that
    failed before its state was written is run again and rewrites its
    partition.
    """
    use_utc(spark)
    done, log = read_state_log(spark, state_dir, SNAPSHOT_STATE)
    if done is None or batch_id > done:
        usable = usable_polls(polls).persist()
        decisions = poll_decisions(usable, log).persist()
        try:
            changes = decisions.where("kept OR before").select(
                "poll_id", "media_id", F.col("polled_at").alias("snapshot_ts"), "payload", "digest", "kept",
                F.lit(entity).alias("entity"), F.lit(batch_id).cast("bigint").alias("batch_id"),
            )
            land(changes, bronze_dir)
            write_state(decisions.drop("before"), state_dir, batch_id)
        finally:
            decisions.unpersist()
            usable.unpersist()
    landed = read_landed(spark, bronze_dir, SNAPSHOT_LANDING, entity)
    return landed.where((F.col("batch_id") == batch_id) & F.col("kept"))


def committed_snapshots(spark: SparkSession, bronze_dir: str, state_dir: str, entity: str) -> DataFrame:
    """Standing snapshots of committed batches only (a failed run's leftovers are ignored)."""
    done = committed_batch(spark, state_dir)
    landed = read_landed(spark, bronze_dir, SNAPSHOT_LANDING, entity)
    return standing_snapshots(landed.limit(0) if done is None else landed.where(F.col("batch_id") <= done))


def _ingest_endpoint(spark: SparkSession, base_dir: str, table: str, entity: str) -> DataFrame:
    use_utc(spark)
    work = new_work_dir(spark, f"ingest-{entity}")
    polls = read_table(spark, base_dir, table)
    ingest_snapshots_run(spark, polls, entity, f"{work}/bronze", f"{work}/state/{entity}", 1)
    landed = committed_snapshots(spark, f"{work}/bronze", f"{work}/state/{entity}", entity)
    return landed.select("poll_id", "media_id", "snapshot_ts", "payload")


def ingest_media_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land each media's statistics polls whose payload changed; return the landed rows."""
    return _ingest_endpoint(spark, base_dir, "stat_polls", ENTITY_STATS)


def ingest_media_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land each media's curve polls whose payload changed; return the landed rows."""
    return _ingest_endpoint(spark, base_dir, "curve_polls", ENTITY_CURVES)


# ---------------------------------------------------------------- visitor feed

PASS_INDEX = (
    "fetch_id bigint, account_id string, fetched_at timestamp, first_page int, head struct<k: string>, "
    "checkpoint_before string, checkpoint_after string, new_records bigint, last_created_at timestamp"
)
PAGE_LOG = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in FEED_PAGES.fields)
FEED_LANDING = (
    "fetch_id bigint, page int, pos int, account_id string, "
    + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in VISITOR_RECORD.fields)
    + ", entity string, batch_id bigint"
)


def pass_index(spark: SparkSession, state_dir: str) -> DataFrame:
    """What was last decided on each feed pass, with the run (batch_id) that landed its records."""
    _, log = read_state_log(spark, f"{state_dir}/passes", PASS_INDEX)
    if log is None:
        return spark.createDataFrame([], f"{PASS_INDEX}, batch_id bigint")
    return latest_per_key(log, ["fetch_id"], ["batch_id"])


def ingest_feed_run(
    spark: SparkSession, pages: DataFrame, bronze_dir: str, state_dir: str, batch_id: int
) -> DataFrame:
    """One resumable feed run: land the new records of each pass, then save what was decided on it.

    Pages are stored as they come, with an index of one row per pass: its first record
    and checkpoints.  A run decides on the passes that its pages belong to, and on those
    whose checkpoint changes because of them; it reads only the stored pages of these.
    So it makes no difference how passes are split between runs.  A pass that is decided
    again lands again as a whole, and its earlier landing no longer counts (see
    ``committed_feed``).  Pages already stored change nothing.  Returns the rows that
    this run landed.
    """
    use_utc(spark)
    done = committed_batch(spark, f"{state_dir}/passes")
    if done is None or batch_id > done:
        known = pass_index(spark, state_dir)
        seen = read_or_empty(spark, f"{state_dir}/pages", f"{PAGE_LOG}, batch_id bigint")
        seen = seen.where(F.col("batch_id") <= (-1 if done is None else done))
        new = pages.dropDuplicates(["fetch_id", "page"]).join(seen.select("fetch_id", "page"), ["fetch_id", "page"], "left_anti")
        write_partitions(new.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{state_dir}/pages", ["batch_id"])
        stored = read_or_empty(spark, f"{state_dir}/pages", f"{PAGE_LOG}, batch_id bigint")
        new = stored.where(F.col("batch_id") == batch_id)
        fresh = pass_heads(new)
        heads = newest_heads(fresh.unionByName(known.select(*fresh.columns)))
        before = known.select("fetch_id", F.struct("checkpoint_before").alias("old")).join(
            fresh.select("fetch_id", F.lit(True).alias("is_new")), "fetch_id", "full"
        )
        passes = with_checkpoints(heads).join(before, "fetch_id").where(
            F.col("is_new") | ~F.col("old.checkpoint_before").eqNullSafe(F.col("checkpoint_before"))
        ).drop("old", "is_new").persist()
        try:
            since = passes.agg(F.min("fetched_at")).first()[0]
            whole = stored.where((F.col("batch_id") <= (-1 if done is None else done)) | (F.col("batch_id") == batch_id))
            rows = cut_pages(whole.where(F.col("fetched_at") >= F.lit(since)), passes).select(
                "fetch_id", "page", "pos", "account_id", "record.*",
                F.lit(ENTITY_VISITORS).alias("entity"), F.lit(batch_id).cast("bigint").alias("batch_id"),
            )
            land(rows, bronze_dir)
            counts = read_landed(spark, bronze_dir, FEED_LANDING, ENTITY_VISITORS).where(F.col("batch_id") == batch_id)
            counts = counts.groupBy("fetch_id").agg(
                F.count("*").alias("new_records"), F.max(parse_iso_utc(F.col("created_at"))).alias("last_created_at")
            )
            write_state(passes.join(counts, "fetch_id", "left").na.fill(0, ["new_records"]), f"{state_dir}/passes", batch_id)
        finally:
            passes.unpersist()
    landed = read_landed(spark, bronze_dir, FEED_LANDING, ENTITY_VISITORS)
    return landed.where(F.col("batch_id") == batch_id)


def committed_feed(spark: SparkSession, bronze_dir: str, state_dir: str) -> DataFrame:
    """Every landed feed record that counts: of each pass, what was landed when it was last decided on."""
    passes = pass_index(spark, state_dir).select("fetch_id", "batch_id", "fetched_at")
    return read_landed(spark, bronze_dir, FEED_LANDING, ENTITY_VISITORS).join(passes, ["fetch_id", "batch_id"])


def _ingest_feed(spark: SparkSession, base_dir: str) -> tuple[str, str]:
    work = new_work_dir(spark, "ingest-visitors")
    ingest_feed_run(spark, read_table(spark, base_dir, "feed_pages"), f"{work}/bronze", f"{work}/state", 1)
    return f"{work}/bronze", f"{work}/state"


def ingest_visitor_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land every pass's new feed records; return fetch_id, page, pos, account_id, visitor_key."""
    use_utc(spark)
    landed = committed_feed(spark, *_ingest_feed(spark, base_dir))
    return landed.select("fetch_id", "page", "pos", "account_id", "visitor_key")


def feed_checkpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed pass, as the ingest run stores it: checkpoint before and after, new records and their newest creation time."""
    use_utc(spark)
    return pass_index(spark, _ingest_feed(spark, base_dir)[1]).select(
        "fetch_id", "account_id", "fetched_at", "checkpoint_before", "checkpoint_after", "new_records", "last_created_at"
    )


def feed_pass_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed pass, the hours from the newest creation time among its new records to the fetch.

    A growing lag shows that visitors reach the feed late; it is negative when the
    newest record was created while the pass was being read.
    """
    hours = (F.unix_micros("fetched_at") - F.unix_micros("last_created_at")) / F.lit(3_600_000_000)
    return feed_checkpoints(spark, base_dir).select(
        "fetch_id", "account_id", "fetched_at", "new_records", "last_created_at", hours.alias("lag_hours")
    )


# ---------------------------------------------------------------- poll health and KPIs from polls

def failures(polls: DataFrame, endpoint: str) -> DataFrame:
    """Per media of one endpoint: polls, failed polls and the last failure time."""
    failed = (F.col("http_status") != 200) | parse_object(F.col("payload")).isNull()
    return polls.select("media_id", "polled_at", failed.alias("_failed")).groupBy("media_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(F.col("_failed"), F.lit(1))).alias("failed"),
        F.max(F.when(F.col("_failed"), F.col("polled_at"))).alias("last_failed_at"),
    ).select(F.lit(endpoint).alias("endpoint"), "media_id", "polls", "failed", "last_failed_at")


def poll_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per endpoint and media: polls made, polls failed, and the last failure time."""
    use_utc(spark)
    stats = failures(read_table(spark, base_dir, "stat_polls"), "stats")
    curves = failures(read_table(spark, base_dir, "curve_polls"), "engagement")
    return stats.unionByName(curves)


def newest_values(usable: DataFrame) -> DataFrame:
    """media_id, snapshot_ts and the struct ``values`` of each media's last changed poll."""
    changed = poll_decisions(usable).where("kept")
    rows = changed.select("media_id", F.col("polled_at").alias("snapshot_ts"), "poll_id", "values")
    return latest_per_key(rows, ["media_id"], ["snapshot_ts", "poll_id"]).drop("poll_id")


def performance_from_polls(stat_polls: DataFrame, curve_polls: DataFrame) -> DataFrame:
    """Gold-style media KPIs from each media's last changed statistics and curve polls.

    Payloads are reduced to the values needed before polls are compared, so they never
    move between executors.
    """
    poll = ["poll_id", "media_id", "polled_at", "digest"]
    obj = parse_object(F.col("payload"))
    stats = usable_polls(stat_polls).select(*poll, F.struct(*silver.stat_values(obj)).alias("values"))
    arrays = usable_polls(curve_polls).select(
        *poll, *[J.whole_number_array(obj, name).alias(name) for name in ("engagement_data", "rewatch_data")]
    )
    curves = arrays.select(*poll, inline_curve_totals(F.col("engagement_data"), F.col("rewatch_data")).alias("values"))
    totals = newest_values(curves).select("media_id", *[F.col(f"values.{name}").alias(name) for name in CURVE_MEASURES])
    return gold.with_curve_totals(newest_values(stats).select("media_id", "snapshot_ts", "values.*"), totals)


def media_performance_from_polls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Media KPIs straight from the polled responses: each media's last changed statistics and curve."""
    use_utc(spark)
    return performance_from_polls(read_table(spark, base_dir, "stat_polls"), read_table(spark, base_dir, "curve_polls"))
