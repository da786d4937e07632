"""Session settings and the shared folder that jobs write tables under."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

AS_OF_CONF = "spark.vidpulse.asOf"
"""Session setting holding the as-of date (yyyy-MM-dd) for recency figures."""

_default_as_of: str | None = None


def set_default_as_of(as_of: str | None) -> None:
    """Set the as-of date an application uses when neither the call nor the session names one."""
    global _default_as_of
    _default_as_of = as_of


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Every time the engine stores is a UTC instant, and day boundaries are UTC
    days, so parsing and date truncation must not depend on the zone of
    whichever machine submits the job.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the whole cluster, for written tables and checkpoints.

    It is the folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint folder).  Only a local session without one (a laptop run or a
    test) gets a fresh local folder, which is then set as the checkpoint
    folder so later calls agree; on a cluster a missing setting is an error,
    since executors cannot share a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:  # sessions without a local context (remote clients)
        context = None
    current = context.getCheckpointDir() if context is not None else None
    if current:
        return current.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="vidpulse-")
    spark.conf.set("spark.checkpoint.dir", local)
    if context is not None:
        context.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def as_of_date(spark: SparkSession, as_of=None) -> Column:
    """The as-of date as a column: the argument, else the session setting, else the
    application default, else today."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None)
    if as_of is None:
        as_of = _default_as_of
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def run_timestamp(ingested_at=None) -> Column:
    """One timestamp for the whole run: the argument, else the query start time."""
    if ingested_at is None:
        return F.current_timestamp()
    return F.lit(ingested_at).cast("timestamp")
