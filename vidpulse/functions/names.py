"""Recovering keys from the names of landed objects."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from vidpulse.functions.times import parse_stamp


def base_name(key: Column) -> Column:
    """Text after the last '/' of an object key."""
    return F.regexp_extract(key, r"([^/]*)\z", 1)


def snapshot_name_pattern(entity: str) -> str:
    """Pattern of a snapshot object's base name: <entity>_<id>_<yyyyMMdd_HHmmss>.json."""
    return rf"^{re.escape(entity)}_(.+)_(\d{{8}}_\d{{6}})\.json\z"


def snapshot_name_parts(key: Column, entity: str) -> tuple[Column, Column, Column]:
    """(name_ok, media_id, snapshot_ts) from an object key.

    The base name must be exactly <entity>_<id>_<stamp>.json, with a non-empty
    id that may itself contain '_', and a stamp that is a real date-time.
    Folders before the base name do not matter.  When the name breaks the
    layout, media_id and snapshot_ts are null.
    """
    name = base_name(key)
    pattern = snapshot_name_pattern(entity)
    stamp_ts = F.when(name.rlike(pattern), parse_stamp(F.regexp_extract(name, pattern, 2)))
    name_ok = stamp_ts.isNotNull()
    media_id = F.when(name_ok, F.regexp_extract(name, pattern, 1))
    return name_ok, media_id, stamp_ts


def declared_batch_size(batch_key: Column) -> Column:
    """The record count n a visitor batch name declares in its _batch_<n>.json suffix."""
    pattern = r"_batch_(\d+)\.json\z"
    return F.when(batch_key.rlike(pattern), F.regexp_extract(batch_key, pattern, 1).try_cast("bigint"))
