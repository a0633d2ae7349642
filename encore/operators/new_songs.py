"""How much of a period's listening was new to the listener."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import LOCAL_OFFSET_HOURS, local_date_bounds_utc, ms_to_minutes


def first_heard(plays: DataFrame) -> DataFrame:
    """When each listener first played each track: ``listener_id``, ``track_id``, ``first_played_at``."""
    return plays.where("track_id is not null").groupBy("listener_id", "track_id").agg(F.min("played_at").alias("first_played_at"))


def new_songs(plays: DataFrame, tracks: DataFrame, heard: DataFrame, start: dt.date, end: dt.date,
              offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Per listener with a play in the period (local dates, both included):
    ``tracks``, ``new_tracks`` (never played before the period), ``minutes`` and
    ``time_share``, the part of the period that those minutes fill.

    ``heard`` has the first play per listener and track, in one row or several,
    as ``TableStore`` keeps it.  So only the period's plays are read, and of the
    history one row for each track that a listener knows.  Each play counts its
    full track; tracks that aren't stored count as plays only.
    """
    since, until = local_date_bounds_utc(start, end, offset_hours)
    counted = (plays.where((F.col("played_at") >= F.lit(since)) & (F.col("played_at") < F.lit(until)))
               .groupBy("listener_id", "track_id").agg(F.count("*").alias("n")))
    known = counted.join(tracks.select("track_id", "duration_ms", F.lit(True).alias("stored")), "track_id", "left")
    before = heard.where(F.col("first_played_at") < F.lit(since)).select("listener_id", "track_id").distinct()
    known = known.join(before.withColumn("old", F.lit(True)), ["listener_id", "track_id"], "left")
    period_minutes = ((end - start).days + 1) * 24 * 60
    return (known.groupBy("listener_id").agg(
        F.count("stored").alias("tracks"), F.count_if(F.col("stored") & F.col("old").isNull()).alias("new_tracks"),
        ms_to_minutes(F.coalesce(F.sum(F.col("n") * F.col("duration_ms")), F.lit(0))).alias("minutes"))
        .withColumn("time_share", F.col("minutes") / period_minutes))
