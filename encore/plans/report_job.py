"""The period report job: everything a listener's report shows, as one table.

Each row is one item of a listener's report, and ``part`` says of which kind:

``measure``
    ``name`` (minutes, tracks or artists) with its ``value``, the ``previous``
    period's, the relative ``change`` and its ``label``
``track``, ``artist``
    the most played ones by ``position``, with ``plays``; ``leads`` marks all
    that share the highest count, however many there are
``hour``
    ``plays`` per local ``weekday`` (Sunday 0) and ``hour``
``play``
    the listings: every play of both periods, with ``period``

Nothing is gathered per listener, so an active one is spread over many rows
and tasks.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import LOCAL_OFFSET_HOURS, default_period, percent_label, previous_period_start
from encore.operators import report as ops


def stored_fact(spark: SparkSession, path: str, start: dt.date, end: dt.date) -> DataFrame:
    """Rows of the stored fact for a period and the one before it.  Only the
    folders of their days are read."""
    first = previous_period_start(start, end)
    return spark.read.parquet(path).where(F.col("played_date").between(F.lit(first), F.lit(end))).drop("played_date")


def _measures(tagged: DataFrame) -> DataFrame:
    rows = [F.struct(F.lit(name).alias("name"), F.col(name).cast("double").alias("value"),
                     F.col(f"prev_{name}").cast("double").alias("previous"), F.col(f"{name}_change").alias("change"),
                     percent_label(f"{name}_change").alias("label")) for name in ("minutes", "tracks", "artists")]
    return ops.period_kpis(tagged).select("listener_id", F.explode(F.array(*rows)).alias("row")).select("listener_id", "row.*")


def _leaders(counts: DataFrame, key: str, name: str, k: int) -> DataFrame:
    """The first ``k`` rows by plays, then key, and all that tie for the lead."""
    by_plays = Window.partitionBy("listener_id").orderBy(F.col("plays").desc(), F.col(key).asc())
    top = F.first("plays").over(by_plays)
    return (counts.select("*", F.row_number().over(by_plays).alias("position"), (F.col("plays") == top).alias("leads"))
            .where((F.col("position") <= k) | F.col("leads"))
            .select("listener_id", "position", "leads", key, F.col(name).alias("name"), "plays"))


def period_report(fact: DataFrame, start: dt.date | None = None, end: dt.date | None = None, k: int = 5) -> DataFrame:
    """The report of every listener for a period of local dates, both included.

    ``fact`` must hold that period and the one before it.  Without dates, the
    period is the current month through today, in the listeners' local time.
    """
    if start is None or end is None:
        local = dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=LOCAL_OFFSET_HOURS)
        start, end = default_period(local.date())
    tagged = ops.tag_periods(fact, start, end)
    current = tagged.where(F.col("period") == ops.CURRENT)
    parts = {
        "measure": _measures(tagged),
        "track": _leaders(ops.plays_by_track(current), "track_id", "track_name", k),
        "artist": _leaders(ops.plays_by_artist(current), "artist_id", "artist_name", k),
        "hour": ops.activity_heatmap(current).withColumnsRenamed({"played_dayofweek": "weekday", "played_hour": "hour"}),
        "play": tagged.select("listener_id", "period", "played_at", "track_id", F.col("track_name").alias("name"),
                              "duration_ms", "album_name", "artist_id", "artist_name"),
    }
    named = [rows.withColumn("part", F.lit(part)) for part, rows in parts.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
