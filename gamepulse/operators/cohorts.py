"""What each day's new users spend, day by day since they joined."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.events import INIT, PURCHASE, money, money_out, utc_date


def cohort_revenue(events: DataFrame) -> DataFrame:
    """Revenue per day of the first init and days since then, with its running total, also for each new user.

    Purchases before the first init have negative days. Events without a time or user and
    users without an init take no part. Events are first reduced to a row for each user and day.
    """
    bought = (F.col("event_type") == PURCHASE) & F.col("purchase_value").isNotNull()
    days = events.where("event_time IS NOT NULL AND user_id IS NOT NULL").groupBy("user_id", utc_date(F.col("event_time")).alias("date")).agg(
        F.max(F.col("event_type") == INIT).alias("opened"), F.count_if(bought).alias("purchases"),
        F.sum(F.when(bought, money(F.col("purchase_value")))).alias("spent"),
    )
    joined = F.min(F.when(F.col("opened"), F.col("date"))).over(Window.partitionBy("user_id"))
    per_day = days.withColumn("cohort_date", joined).where("cohort_date IS NOT NULL").groupBy(
        "cohort_date", F.date_diff("date", "cohort_date").alias("day_number")
    ).agg(
        F.count_if(F.col("date") == F.col("cohort_date")).alias("joined"), F.sum("purchases").alias("purchases"), F.sum("spent").alias("spent")
    )
    cohort = Window.partitionBy("cohort_date")
    totals = per_day.withColumns({
        "new_users": F.sum("joined").over(cohort), "total": money_out(F.sum("spent").over(cohort.orderBy("day_number"))),
    })
    return totals.where("purchases > 0").select(
        "cohort_date", "day_number", "new_users", money_out(F.col("spent")).alias("revenue"),
        F.col("total").alias("cumulative_revenue"), (F.col("total") / F.col("new_users")).alias("revenue_per_user"),
    )
