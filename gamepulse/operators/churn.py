"""Which active players are about to stop playing.

What a player did in the ``HISTORY`` days before a moment tells how likely they are
to stay away for the ``AHEAD`` days after it. The model learns this at earlier
moments, ``AHEAD`` days and one day more before the cut-off and so on, as long as
there is a whole history, and is then applied at the cut-off. Nothing after the
cut-off is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.events import KNOWN_KINDS, MATCH, PURCHASE, acting_user

HISTORY = 14
AHEAD = 7
MOMENTS = 3
FEATURES = ("idle_days", "active_days", "active_days_7", "active_days_3", "known_days", "events", "events_7", "purchases", "matches")


def daily_activity(events: DataFrame, cut_off: dt.datetime) -> DataFrame:
    """What each player did on each day before the cut-off; days count back from it, from 1."""
    rows = events.where(F.col("event_type").isin(*KNOWN_KINDS) & (F.col("event_time") < F.lit(cut_off)))
    age = (F.unix_timestamp(F.lit(cut_off)) - F.unix_timestamp("event_time")).cast("double") / 86400
    day = F.greatest(F.ceil(age), F.lit(1)).cast("int")
    return rows.select(acting_user().alias("user_id"), day.alias("day"), age.alias("age"), "event_type").where(
        "user_id IS NOT NULL"
    ).groupBy("user_id", "day").agg(
        F.min("age").alias("age"), F.count("*").alias("events"),
        F.count_if(F.col("event_type") == PURCHASE).alias("purchases"), F.count_if(F.col("event_type") == MATCH).alias("matches"),
    )


def _described(days: DataFrame, before: int) -> DataFrame:
    """The players active in the history of the moment ``before`` days before the cut-off, and whether they left."""
    since = F.col("day") - before
    past, recent = since.between(1, HISTORY), since.between(1, 7)
    total = lambda column, when: F.log1p(F.sum(F.when(when, F.col(column)).otherwise(0)))
    return days.groupBy("user_id").agg(
        F.min(F.when(past, F.col("age") - before)).alias("idle_days"),
        F.count_if(past).alias("active_days"), F.count_if(recent).alias("active_days_7"),
        F.count_if(since.between(1, 3)).alias("active_days_3"), F.max(F.when(past, since)).alias("known_days"),
        total("events", past).alias("events"), total("events", recent).alias("events_7"),
        total("purchases", past).alias("purchases"), total("matches", past).alias("matches"),
        (F.count_if(since.between(1 - AHEAD, 0)) == 0).cast("double").alias("left"),
    ).where("active_days > 0")


def churn_scores(events: DataFrame, cut_off: dt.datetime) -> DataFrame:
    """(user_id, churn_probability) of the players active in the days before the cut-off.

    Without earlier players to learn from, every probability is a half.
    """
    days = daily_activity(events, cut_off)
    learned = _described(days, AHEAD)
    for moment in range(1, MOMENTS):
        learned = learned.unionByName(_described(days, AHEAD + moment))
    scored = _described(days, 0)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    cases = vectors.transform(learned).select("features", "left").persist()
    try:
        if cases.isEmpty():
            return scored.select("user_id", F.lit(0.5).alias("churn_probability"))
        model = LogisticRegression(labelCol="left", regParam=0.01, maxIter=50).fit(cases)
    finally:
        cases.unpersist()
    odds = F.lit(model.intercept)
    for name, weight in zip(FEATURES, model.coefficients):
        odds += F.col(name) * float(weight)
    return scored.select("user_id", (1 / (1 + F.exp(-odds))).alias("churn_probability"))
