"""How likely visitors are to come back, learned from earlier periods of the same records.

A period starts at some time and lasts ``PERIOD_DAYS``.  What was known of a visitor when it
started (records landed by then) predicts whether the visitor was active during it.  The
model learns from all but the newest complete period before the cutoff, and is measured on
that one.  The stored model can score visitors at any later time.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.plans.silver import flatten_visitors
from vidpulse.session import new_work_dir, use_utc
from vidpulse.sources.sinks import overwrite_parquet
from vidpulse.sources.tables import read_table

PERIOD_DAYS = 30
PERIODS = 6
"""Complete periods before the cutoff: the newest measures the model, the others train it."""
BENDS = (2, 5, 10, 20, 40, 80)
"""Days at which the effect of recency and age may change its slope; beyond the last it is flat."""
BUSY = 5
"""More recent records than this count as this many."""
LEAST = 1e-6
"""Probabilities stay at least this far from 0 and 1."""

KNOWN = ("recency_days", "age_days", "recent_records")
FEATURES = [f"{name}_{bend}" for name in ("recency", "age") for bend in BENDS] + ["recent_records"]


def visitors_at(records: DataFrame, starts: list[datetime], until: datetime) -> DataFrame:
    """What was known of each visitor at each of ``starts``, and whether it returned in the period after.

    Columns: visitor_key, period_start, recency_days, age_days, recent_records, returned.
    A visitor has a row for each start by which a record of it had landed.  Only records
    landed before ``until`` count at all.  Days are capped at the last bend.  One aggregate
    serves all starts, so records move once, reduced to a row per visitor and task.
    """
    flat = flatten_visitors(records).where(F.col("landed_at") < F.lit(until))
    active, created, landed = F.col("last_active_at"), F.col("created_at"), F.col("landed_at")
    length = timedelta(days=PERIOD_DAYS)
    periods = []
    for start in starts:
        known, begins = landed < F.lit(start), F.lit(start)
        recent = known & (active >= F.lit(start - length)) & (active < begins)
        periods.append(F.struct(
            begins.alias("period_start"),
            F.max(F.when(known, F.coalesce(active, created, landed))).alias("last_seen"),
            F.min(F.when(known, F.coalesce(created, active, landed))).alias("first_seen"),
            F.count_if(recent).alias("records"),
            F.coalesce(F.max((active >= begins) & (active < F.lit(start + length))), F.lit(False)).alias("returned"),
        ))
    rows = flat.groupBy("visitor_key").agg(F.array(*periods).alias("periods")).select("visitor_key", F.inline("periods"))

    def days_since(time: str) -> Column:
        return F.least(F.greatest(F.datediff("period_start", time), F.lit(0)), F.lit(BENDS[-1]))

    return rows.where("last_seen IS NOT NULL").select(
        "visitor_key", "period_start", days_since("last_seen").alias("recency_days"), days_since("first_seen").alias("age_days"),
        F.least("records", F.lit(BUSY)).cast("int").alias("recent_records"), "returned",
    )


def with_features(visitors: DataFrame) -> DataFrame:
    """``visitors`` with the model's inputs as a vector; all are 0 for visitors not seen for long."""
    rises = [
        (F.greatest(F.lit(bend) - F.col(f"{name}_days"), F.lit(0)) / bend).alias(f"{name}_{bend}")
        for name in ("recency", "age") for bend in BENDS
    ]
    wide = visitors.select("*", *rises)
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(wide).select(*visitors.columns, "features")


def fit_returns(visitors: DataFrame) -> LogisticRegressionModel:
    """A logistic regression of ``returned`` on what was known.

    Visitors are first counted by what was known of them, in whole days with caps, so the
    number of training rows has a bound that doesn't depend on the number of visitors.
    Half a return and half an absence are added, so that tables without either can be learned from.
    """
    counts = visitors.groupBy(*KNOWN, "returned").agg(F.count("*").cast("double").alias("weight"))
    prior = visitors.sparkSession.createDataFrame(
        [(BENDS[-1], BENDS[-1], 0, returned, 0.5) for returned in (True, False)], counts.schema
    )
    examples = with_features(counts.unionByName(prior)).withColumn("label", F.col("returned").cast("double"))
    # So few rows need no more than one task a step.
    return LogisticRegression(weightCol="weight", regParam=1e-6, maxIter=30).fit(examples.coalesce(1))


def score_returns(visitors: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """``visitors`` with return_probability, strictly between 0 and 1."""
    chance = F.least(F.greatest(vector_to_array("probability")[1], F.lit(LEAST)), F.lit(1 - LEAST))
    return model.transform(with_features(visitors)).select(*visitors.columns, chance.alias("return_probability"))


def measure_returns(scored: DataFrame) -> DataFrame:
    """Per period: visitors, how many returned and were expected to, and the mean log loss.

    base_log_loss is that of giving every visitor the share that really returned.
    """
    chance, share = F.col("return_probability"), F.col("returned_visitors") / F.col("visitors")
    loss = -F.log(F.when(F.col("returned"), chance).otherwise(1 - chance))
    entropy = -(share * F.log(share) + (1 - share) * F.log(1 - share))
    return scored.groupBy("period_start").agg(
        F.count("*").alias("visitors"), F.count_if("returned").alias("returned_visitors"),
        F.sum(chance).alias("expected_visitors"), F.avg(loss).alias("log_loss"),
    ).withColumn("base_log_loss", F.when((share > 0) & (share < 1), entropy).otherwise(0.0))


def train_returns(records: DataFrame, cutoff: datetime, out_dir: str) -> None:
    """Learn from the periods before ``cutoff``; store the model, and how it did on the newest of them."""
    starts = [cutoff - timedelta(days=PERIOD_DAYS * back) for back in range(1, PERIODS + 1)]
    visitors = overwrite_parquet(visitors_at(records, starts, cutoff), f"{out_dir}/examples")
    newest = F.col("period_start") == F.lit(starts[0])
    model = fit_returns(visitors.where(~newest))
    model.write().overwrite().save(f"{out_dir}/model")
    overwrite_parquet(measure_returns(score_returns(visitors.where(newest), model)), f"{out_dir}/measured")


def predict_returns(records: DataFrame, at: datetime, out_dir: str) -> DataFrame:
    """Score every visitor known at a time with the model stored under ``out_dir``."""
    model = LogisticRegressionModel.load(f"{out_dir}/model")
    return score_returns(visitors_at(records, [at], at), model).select("visitor_key", "return_probability")


def visitor_return_prediction(spark: SparkSession, base_dir: str, cutoff: str = "2026-12-01", out_dir: str | None = None) -> DataFrame:
    """For every visitor known at the cutoff (a UTC date), how likely it is to be active in the 30 days after."""
    use_utc(spark)
    out_dir = out_dir or new_work_dir(spark, "returns")
    records, at = read_table(spark, base_dir, "visitor_records"), datetime.fromisoformat(f"{cutoff}T00:00:00+00:00")
    train_returns(records, at, out_dir)
    return overwrite_parquet(predict_returns(records, at, out_dir), f"{out_dir}/scores")
