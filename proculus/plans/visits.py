"""User visits: runs of a user's events without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def visits(events: DataFrame, *, pause_hours: int = 24) -> DataFrame:
    """One row per visit: a user's events of which none comes more than ``pause_hours`` (24 or more) after the one before.

    Events without a user or time are left out, and copies of an event count
    once.  Events of one day always belong to one visit, so each user's events
    are first added up by day; however many events a user has, only their days
    are put in order.
    """
    if pause_hours < 24:
        raise ValueError("events of one day must belong to one visit, so pause_hours can't be less than 24")
    once = events.where("user_id IS NOT NULL AND ts IS NOT NULL").select("event_id", "user_id", "ts", "event_type").distinct()
    days = once.groupBy("user_id", F.expr("CAST(ts AS DATE) AS _day")).agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("_events"), F.expr("count_if(event_type = 'error') AS _errors"))
    in_order = Window.partitionBy("user_id").orderBy("_day")
    opens = F.expr(f"CAST(coalesce(_first > _previous + INTERVAL {pause_hours} HOURS, true) AS INT)")
    numbered = days.withColumn("_previous", F.lag("_last").over(in_order)).withColumn("_visit", F.sum(opens).over(in_order))
    return numbered.groupBy("user_id", "_visit").agg(
        F.min("_first").alias("visit_start"), F.max("_last").alias("visit_end"), F.sum("_events").alias("event_count"),
        F.sum("_errors").alias("error_count")).drop("_visit")
