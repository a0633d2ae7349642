"""The denormalized play fact.

The tables form a chain, ``plays -> tracks -> albums -> artists``: a play
reaches its artist only through its track's album.  Every join is a left
join that selects the right-hand table's own key, so a missing link shows as
NULL instead of repeating the play's id.

The three dimensions are joined to each other first (they are small and their
joins reference only their own columns), and the result is joined to plays
once.  Left joins whose predicates are null-rejecting equalities on the inner
table associate, so this equals joining plays to each table in turn, but it
moves the large plays table through one join instead of three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import (
    LOCAL_OFFSET_HOURS,
    calendar_parts,
    day_type,
    played_date,
    to_local_time,
)
from encore.operators.sizing import broadcast_if_bounded
from encore.schemas import FACT_COLUMNS


def join_tracks(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Plays with the columns of their track; ``track_id`` is the track table's."""
    p = plays.alias("p")
    t = tracks.alias("t")
    return p.join(t, F.col("p.track_id") == F.col("t.track_id"), "left").select(
        F.col("p.listener_id"), F.col("p.played_at"),
        F.col("p.track_id").alias("play_track_id"),
        F.col("t.track_id"), F.col("t.track_name"), F.col("t.album_id"),
        F.col("t.duration_ms"), F.col("t.popularity"))


def join_albums(plays: DataFrame, tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Plays with the album of their track; ``album_id`` is the album table's."""
    a = albums.alias("a")
    joined = join_tracks(plays, tracks).alias("pt")
    return joined.join(a, F.col("pt.album_id") == F.col("a.album_id"), "left").select(
        F.col("pt.listener_id"), F.col("pt.played_at"), F.col("pt.track_id"),
        F.col("a.album_id"), F.col("a.album_name"), F.col("a.album_type"),
        F.col("a.album_release_date"), F.col("a.artist_id").alias("album_artist_id"))


def join_artists(plays: DataFrame, tracks: DataFrame, albums: DataFrame,
                 artists: DataFrame) -> DataFrame:
    """Plays with the artist of their album; never the track's own artists."""
    r = artists.alias("r")
    joined = join_albums(plays, tracks, albums).alias("pa")
    return joined.join(r, F.col("pa.album_artist_id") == F.col("r.artist_id"), "left").select(
        F.col("pa.listener_id"), F.col("pa.played_at"), F.col("pa.album_id"),
        F.col("r.artist_id"), F.col("r.artist_name"))


def track_details(tracks: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Each stored track with its album and the album's artist (left joins)."""
    t = tracks.alias("t")
    a = albums.alias("a")
    r = artists.alias("r")
    return (t.join(a, F.col("t.album_id") == F.col("a.album_id"), "left")
            .join(r, F.col("a.artist_id") == F.col("r.artist_id"), "left")
            .select(F.col("t.track_id"), F.col("t.track_name"), F.col("t.duration_ms"),
                    F.col("t.popularity"), F.col("a.album_id"), F.col("a.album_name"),
                    F.col("a.album_type"), F.col("a.album_release_date"),
                    F.col("r.artist_id"), F.col("r.artist_name")))


def play_fact(plays: DataFrame, tracks: DataFrame, albums: DataFrame, artists: DataFrame,
              offset_hours: int = LOCAL_OFFSET_HOURS, with_date: bool = False) -> DataFrame:
    """One row per play: local ``played_at``, track, album and artist columns,
    and local calendar parts.  ``with_date`` adds ``played_date`` for
    partitioned storage.

    The joined dimensions are broadcast when their files prove them small
    (``broadcast_if_bounded``), so plays are joined where they are read,
    without a shuffle; otherwise a shuffle join with skew splitting runs.
    """
    p = plays.select("listener_id", "played_at", "track_id").alias("p")
    d = broadcast_if_bounded(track_details(tracks, albums, artists), tracks, albums, artists).alias("d")
    joined = p.join(d, F.col("p.track_id") == F.col("d.track_id"), "left")
    local = to_local_time(F.col("p.played_at"), offset_hours)
    base = joined.select(
        F.col("p.listener_id").alias("listener_id"),
        local.alias("played_at"),
        F.col("d.track_id"), F.col("d.track_name"), F.col("d.duration_ms"),
        F.col("d.popularity"), F.col("d.album_id"), F.col("d.album_name"),
        F.col("d.album_type"), F.col("d.album_release_date"),
        F.col("d.artist_id"), F.col("d.artist_name"))
    parts = calendar_parts("played_at")
    out = base.select(
        "*",
        parts["played_hour"].alias("played_hour"),
        parts["played_day"].alias("played_day"),
        parts["played_dayofweek"].alias("played_dayofweek"),
        day_type(parts["played_dayofweek"]).alias("played_daytype"),
        parts["played_month"].alias("played_month"))
    cols = list(FACT_COLUMNS)
    if with_date:
        out = out.withColumn("played_date", played_date("played_at"))
        cols.append("played_date")
    return out.select(*cols)
