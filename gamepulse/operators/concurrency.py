"""How many matches run at the same time.

Every match adds one at its start and takes one away at its end. The number running
at an instant is the sum of all changes up to it. That sum is put together from whole
hours, whole minutes of the hour and the instants of the minute, so that no task has
to go through the changes of all time; only the totals of hours, one row each, are
added up in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.events import MATCH
from gamepulse.session import written

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
# In seconds, more than all the years that a timestamp can have: such a match ran from the beginning.
ALL_TIME = 400_000_000_000


def _start(at: str, unit: int):
    return F.col(at) - F.pmod(F.col(at), F.lit(unit))


def changes(events: DataFrame) -> DataFrame:
    """(at, change, reported) for each instant, in microseconds, at which matches start or end.

    The start of each hour in which a match ends is there too, as ``reported``.
    """
    ran = (F.col("event_type") == MATCH) & F.col("event_time").isNotNull() & (F.col("duration") > 0)
    matches = events.where(ran).select(F.unix_micros("event_time").alias("end"), F.least("duration", F.lit(ALL_TIME)).alias("seconds"))
    entry = lambda at, change, reported: F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(reported).alias("reported"))
    return matches.select(F.inline(F.array(
        entry(F.col("end") - F.col("seconds") * SECOND, 1, False), entry(F.col("end"), -1, False), entry(_start("end", HOUR), 0, True),
    ))).groupBy("at").agg(F.sum("change").alias("change"), F.max("reported").alias("reported"))


def peak_concurrent_matches(events: DataFrame, folder: str) -> DataFrame:
    """(hour_start, peak_matches, peak_time) of each hour in which a match ended; the earliest peak counts.

    The changes are written below ``folder``, which must be new.
    """
    at = written(changes(events), f"{folder}/changes").withColumns({"minute": _start("at", MINUTE), "hour": _start("at", HOUR)})
    minutes = at.groupBy("hour", "minute").agg(F.sum("change").alias("change"))
    hours = at.groupBy("hour").agg(F.sum("change").alias("change"), F.max("reported").alias("reported"))
    before = lambda window: F.coalesce(F.sum("change").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = hours.select("hour", "reported", before(Window.orderBy("hour")).alias("hour_before")).where("reported").drop("reported")
    minutes = minutes.select("hour", "minute", before(Window.partitionBy("hour").orderBy("minute")).alias("minute_before"))
    within = F.sum("change").over(Window.partitionBy("hour", "minute").orderBy("at"))
    running = at.select("hour", "minute", "at", within.alias("within")).join(minutes, ["hour", "minute"]).join(hours, "hour")
    peak = F.max(F.struct((F.col("hour_before") + F.col("minute_before") + F.col("within")).alias("matches"), (-F.col("at")).alias("earliest")))
    return running.groupBy("hour").agg(peak.alias("peak")).select(
        F.timestamp_micros("hour").alias("hour_start"), F.col("peak.matches").alias("peak_matches"),
        F.timestamp_micros(-F.col("peak.earliest")).alias("peak_time"),
    )
