"""Period report operators over the play fact, per listener.

A period is an inclusive pair of local dates.  The previous period is the
adjacent earlier span with the same number of days.  Everything here works on
fact rows (local ``played_at``); builders that start from stored plays should
restrict plays by the UTC bounds of the dates first (``fact_for_dates``) so
the predicate reaches the parquet scan.

Rankings group by listener and key; the groups are pre-aggregated map-side,
so a listener or a track holding a large share of all plays is reduced before
any shuffle.  Top-k uses a ``row_number`` filter, which Spark turns into a
partial per-partition limit ahead of the exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import (
    LOCAL_OFFSET_HOURS,
    local_date_bounds_utc,
    ms_to_minutes,
    percent_label,
    previous_period_start,
    relative_change,
)
from encore.operators.fact import play_fact

CURRENT = "current"
PREVIOUS = "previous"


def _local_date():
    return F.to_date(F.col("played_at"))


# ------------------------------------------------------------------ slicing
def fact_for_dates(plays: DataFrame, tracks: DataFrame, albums: DataFrame, artists: DataFrame,
                   first: dt.date, last: dt.date,
                   offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Fact rows whose local date is in ``[first, last]``, with the play filter
    expressed on stored UTC instants so it is pushed into the scan."""
    lo, hi = local_date_bounds_utc(first, last, offset_hours)
    sliced = plays.filter((F.col("played_at") >= F.lit(lo)) & (F.col("played_at") < F.lit(hi)))
    return play_fact(sliced, tracks, albums, artists, offset_hours)


def filter_period(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Fact rows whose local date is in ``[start, end]``, both ends included."""
    return fact.filter(_local_date().between(F.lit(start), F.lit(end)))


def filter_previous_period(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Fact rows of the adjacent earlier period of equal length."""
    prev = previous_period_start(start, end)
    return fact.filter((_local_date() >= F.lit(prev)) & (_local_date() < F.lit(start)))


def tag_periods(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows of both periods with ``period`` = 'current' or 'previous'."""
    prev = previous_period_start(start, end)
    d = _local_date()
    return (fact.filter(d.between(F.lit(prev), F.lit(end)))
            .withColumn("period", F.when(d >= F.lit(start), F.lit(CURRENT)).otherwise(F.lit(PREVIOUS))))


def period_detail(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Full fact listings of both periods, current first, each newest first,
    with the previous period's start date on every row."""
    prev = previous_period_start(start, end)
    return (tag_periods(fact, start, end)
            .withColumn("previous_start", F.lit(prev))
            .orderBy(F.col("period").asc(), F.col("played_at").desc()))


def scan_fact(fact: DataFrame) -> DataFrame:
    """All fact rows, newest play first."""
    return fact.orderBy(F.col("played_at").desc())


# -------------------------------------------------------- activity, bounds
def period_has_activity(plays: DataFrame, start: dt.date, end: dt.date,
                        offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Every listener of the stored plays, and whether it played in the period."""
    lo, hi = local_date_bounds_utc(start, end, offset_hours)
    inside = (F.col("played_at") >= F.lit(lo)) & (F.col("played_at") < F.lit(hi))
    return plays.groupBy("listener_id").agg(F.max(inside).alias("has_activity"))


def period_bounds(plays: DataFrame, today: dt.date,
                  offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Earliest local play date per listener, through ``today``."""
    from encore.functions import to_local_time
    first = plays.groupBy("listener_id").agg(F.min("played_at").alias("first_played_at"))
    return first.select("listener_id",
                        F.to_date(to_local_time("first_played_at", offset_hours)).alias("min_date"),
                        F.lit(today).alias("max_date"))


# ---------------------------------------------------------------- measures
def period_totals(tagged: DataFrame) -> DataFrame:
    """Per listener and period: plays, summed duration, distinct tracks and
    distinct artists.  A first aggregation per (listener, period, track,
    artist) shrinks the rows map-side; the distinct counts then run on that."""
    per_track = (tagged.groupBy("listener_id", "period", "track_id", "artist_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("duration_ms").alias("ms")))
    return per_track.groupBy("listener_id", "period").agg(
        F.sum("n").alias("plays"),
        F.sum("ms").alias("ms"),
        F.count_distinct("track_id").alias("tracks"),
        F.count_distinct("artist_id").alias("artists"))


def period_kpis(tagged: DataFrame) -> DataFrame:
    """Per listener with a play in the current period: minutes, distinct
    tracks and distinct artists for both periods, each with its relative
    change (0.0 when the previous value is 0).  Minutes change uses the
    rounded minutes."""
    totals = period_totals(tagged)

    def pick(col, period):
        return F.max(F.when(F.col("period") == period, F.col(col)))

    wide = totals.groupBy("listener_id").agg(
        pick("plays", CURRENT).alias("cur_plays"),
        pick("ms", CURRENT).alias("cur_ms"), pick("ms", PREVIOUS).alias("prev_ms"),
        pick("tracks", CURRENT).alias("cur_tracks"), pick("tracks", PREVIOUS).alias("prev_tracks_raw"),
        pick("artists", CURRENT).alias("cur_artists"), pick("artists", PREVIOUS).alias("prev_artists_raw"))
    wide = wide.filter(F.col("cur_plays") > 0)
    minutes = ms_to_minutes(F.coalesce(F.col("cur_ms"), F.lit(0)))
    prev_minutes = ms_to_minutes(F.coalesce(F.col("prev_ms"), F.lit(0)))
    out = wide.select(
        "listener_id",
        minutes.alias("minutes"), prev_minutes.alias("prev_minutes"),
        F.coalesce("cur_tracks", F.lit(0)).cast("long").alias("tracks"),
        F.coalesce("prev_tracks_raw", F.lit(0)).cast("long").alias("prev_tracks"),
        F.coalesce("cur_artists", F.lit(0)).cast("long").alias("artists"),
        F.coalesce("prev_artists_raw", F.lit(0)).cast("long").alias("prev_artists"))
    return out.select(
        "listener_id", "minutes", "prev_minutes",
        relative_change("minutes", "prev_minutes").alias("minutes_change"),
        "tracks", "prev_tracks", relative_change("tracks", "prev_tracks").alias("tracks_change"),
        "artists", "prev_artists", relative_change("artists", "prev_artists").alias("artists_change"))


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """Display labels of the three changes, e.g. '150.0%'."""
    return kpis.select("listener_id",
                       percent_label("minutes_change").alias("minutes_label"),
                       percent_label("tracks_change").alias("tracks_label"),
                       percent_label("artists_change").alias("artists_label"))


def minutes_listened(current: DataFrame) -> DataFrame:
    """Minutes per listener: full track duration per play, half-to-even."""
    return current.groupBy("listener_id").agg(
        ms_to_minutes(F.coalesce(F.sum("duration_ms"), F.lit(0))).alias("minutes"))


def distinct_tracks(current: DataFrame) -> DataFrame:
    return current.groupBy("listener_id").agg(F.count_distinct("track_id").alias("tracks"))


def distinct_artists(current: DataFrame) -> DataFrame:
    return current.groupBy("listener_id").agg(F.count_distinct("artist_id").alias("artists"))


def approx_distinct_counts(current: DataFrame, lg_k: int = 14) -> DataFrame:
    """Sketch estimates of distinct tracks and artists per listener.

    A sketch of 2**14 buckets has a standard error below 1%, and small counts
    are exact.  A listener with only NULL values has 0.
    """
    def estimate(column: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")

    return current.groupBy("listener_id").agg(
        estimate("track_id").alias("approx_tracks"),
        estimate("artist_id").alias("approx_artists"))


def activity_heatmap(current: DataFrame) -> DataFrame:
    """Plays per listener, local weekday and hour; empty cells have no row."""
    return (current.groupBy("listener_id", "played_dayofweek", "played_hour")
            .agg(F.count(F.lit(1)).alias("plays")))


# ---------------------------------------------------------------- rankings
def plays_by_track(current: DataFrame) -> DataFrame:
    """Play count per (listener, track id, track name); NULL ids or names drop."""
    return (current.filter(F.col("track_id").isNotNull() & F.col("track_name").isNotNull())
            .groupBy("listener_id", "track_id", "track_name")
            .agg(F.count(F.lit(1)).alias("plays")))


def plays_by_artist(current: DataFrame) -> DataFrame:
    """Play count per (listener, artist id, artist name); NULL ids or names drop."""
    return (current.filter(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
            .groupBy("listener_id", "artist_id", "artist_name")
            .agg(F.count(F.lit(1)).alias("plays")))


def max_plays(current: DataFrame) -> DataFrame:
    """Highest track and artist play count per listener with a period play;
    NULL when the listener has no such group (all plays orphaned)."""
    listeners = current.select("listener_id").distinct()
    mt = plays_by_track(current).groupBy("listener_id").agg(F.max("plays").alias("max_track_plays"))
    ma = plays_by_artist(current).groupBy("listener_id").agg(F.max("plays").alias("max_artist_plays"))
    return (listeners.join(mt, "listener_id", "left").join(ma, "listener_id", "left")
            .select("listener_id", "max_track_plays", "max_artist_plays"))


def tied_leaders(counts: DataFrame) -> DataFrame:
    """Rows whose ``plays`` equals their listener's maximum; all ties kept."""
    w = Window.partitionBy("listener_id")
    return (counts.withColumn("_max", F.max("plays").over(w))
            .filter(F.col("plays") == F.col("_max")).drop("_max"))


def top_one(counts: DataFrame, key: str, name: str) -> DataFrame:
    """Per listener the most played row, the lowest key (binary order) on a
    tie.  A ``min_by`` over ``(-plays, key)`` needs no sort and combines
    map-side."""
    best = F.min_by(F.struct(key, name, "plays"), F.struct((-F.col("plays")).alias("neg"), F.col(key)))
    return (counts.groupBy("listener_id").agg(best.alias("_b"))
            .select("listener_id", F.col(f"_b.{key}").alias(key),
                    F.col(f"_b.{name}").alias(name), F.col("_b.plays").alias("plays")))


def top_k(counts: DataFrame, key: str, name: str, k: int = 5) -> DataFrame:
    """Per listener the first ``k`` rows by plays descending, key ascending,
    with their 1-based rank."""
    w = Window.partitionBy("listener_id").orderBy(F.col("plays").desc(), F.col(key).asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("listener_id", F.col("rank").cast("int").alias("rank"), key, name, "plays"))
