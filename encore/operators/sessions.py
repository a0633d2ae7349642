"""Sittings: runs of plays with short pauses, and the time really listened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.clock import utc_date

PAUSE_MINUTES = 30


def listening_sessions(plays: DataFrame, tracks: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row per session with ``started_at``, ``ended_at``, ``plays`` and ``listened_seconds``.

    A play ends after its track's duration or when the listener's next play
    starts, if that is sooner; an unknown or negative duration counts as 0.  A
    play that starts more than ``pause_minutes`` after the end of the one before
    opens a session.

    Plays are put in order per listener and day.  What a day needs from the days
    around it (the next start, the last end, the sessions so far) comes from a
    table of days, so an active listener's history never meets in one task.
    """
    length = 1000 * F.greatest(F.coalesce("duration_ms", F.lit(0)), F.lit(0))
    rows = (plays.join(tracks.select("track_id", "duration_ms"), "track_id", "left")
            .select("listener_id", utc_date("played_at").alias("day"), F.unix_micros("played_at").alias("start"), length.alias("length")))
    in_day, by_day = (Window.partitionBy("listener_id", *x).orderBy(y) for x, y in ((["day"], "start"), ([], "day")))

    days = rows.groupBy("listener_id", "day").agg(F.min("start").alias("first"), F.max("start").alias("last"),
                                                  F.max_by("length", "start").alias("last_length"))
    following = F.lead("first").over(by_day)
    days = days.withColumn("following", following).withColumn("end", F.least(F.col("last") + F.col("last_length"), "following"))
    days = days.select("listener_id", "day", "following", F.lag("end").over(by_day).alias("end_before"))

    rows = rows.join(days, ["listener_id", "day"])
    rows = rows.withColumn("end", F.least(F.col("start") + F.col("length"), F.coalesce(F.lead("start").over(in_day), "following")))
    before = F.coalesce(F.lag("end").over(in_day), "end_before")
    opens = F.coalesce(F.col("start") - before > pause_minutes * 60_000_000, F.lit(True)).cast("long")
    rows = rows.withColumn("opened", F.sum(opens).over(in_day))

    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    opened = rows.groupBy("listener_id", "day").agg(F.max("opened").alias("opened_in_day"))
    opened = opened.select("listener_id", "day", F.coalesce(F.sum("opened_in_day").over(earlier), F.lit(0)).alias("opened_before"))
    return (rows.join(opened, ["listener_id", "day"])
            .groupBy("listener_id", (F.col("opened_before") + F.col("opened")).alias("session"))
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.count("*").alias("plays"),
                 F.sum(F.col("end") - F.col("start")).alias("listened"))
            .select("listener_id", F.timestamp_micros("start").alias("started_at"), F.timestamp_micros("end").alias("ended_at"),
                    "plays", (F.col("listened") / 1_000_000).alias("listened_seconds")))
