"""Business classifications: KPI tiers, frequency segments and report classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Play-rate tiers: rate >= 0.2 is High, >= 0.1 Medium, anything else Low.
PLAY_RATE_TIERS = ((0.2, "High"), (0.1, "Medium"))
# Watch-hours tiers: hours >= 500 is High, >= 100 Medium, anything else Low.
HOURS_TIERS = ((500, "High"), (100, "Medium"))
# Frequency segments: loads + plays >= 5 is Frequent, >= 2 Occasional, else Rare.
FREQUENCY_SEGMENTS = ((5, "Frequent"), (2, "Occasional"))


def _comparable(value: Column) -> Column:
    """NaN compares as null, so that it fails every comparison as in IEEE arithmetic."""
    return F.when(~F.isnan(value), value)


def tier(value: Column, levels, default: str) -> Column:
    """First level whose lower bound the value reaches (>=); null and NaN fall to the default."""
    v = _comparable(value.cast("double"))
    out = None
    for bound, label in levels:
        out = F.when(v >= bound, F.lit(label)) if out is None else out.when(v >= bound, F.lit(label))
    return out.otherwise(F.lit(default))


def play_rate_class(play_rate: Column) -> Column:
    """Play-rate tier: High, Medium or Low."""
    return tier(play_rate, PLAY_RATE_TIERS, "Low")


def hours_class(hours_watched: Column) -> Column:
    """Watch-hours tier: High, Medium or Low."""
    return tier(hours_watched, HOURS_TIERS, "Low")


def visitor_segment(frequency: Column) -> Column:
    """Frequency segment: Frequent, Occasional or Rare."""
    return tier(frequency, FREQUENCY_SEGMENTS, "Rare")


def engagement_class(play_count: Column, play_rate: Column) -> Column:
    """High: plays > 1000 and rate > 0.2; Medium: 500 <= plays <= 1000; else Low.

    So 1001 plays at a rate of exactly 0.2 is Low while 500 plays is Medium.
    """
    plays = play_count
    rate = _comparable(play_rate)
    return (
        F.when((plays > 1000) & (rate > 0.2), F.lit("High Engagement"))
        .when(plays.between(500, 1000), F.lit("Medium Engagement"))
        .otherwise(F.lit("Low Engagement"))
    )


def rf_segment(recency_days: Column, frequency: Column) -> Column:
    """Active when seen within 7 days; else Infrequent when frequency >= 3; else Dormant."""
    return (
        F.when(recency_days <= 7, F.lit("Active"))
        .when(frequency >= 3, F.lit("Infrequent"))
        .otherwise(F.lit("Dormant"))
    )
