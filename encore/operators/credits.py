"""Plays credited to every artist named on a track.

The fact reaches an artist through the album, which names one artist for a
whole compilation and no guests.  Landed items list all artists of a track.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import parse_played_at
from encore.operators.fact import track_details
from encore.operators.merge import arrivals
from encore.sources.landed import landed_items


def track_credits(responses: DataFrame, tracks: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """``track_id``, ``artist_id``, ``artist_name`` and ``leads`` (listed first).

    A track has the artists of its last loadable landed item.  Without one, it
    has the album's artist.
    """
    items = landed_items(responses).where(parse_played_at("item.played_at").isNotNull()).select(
        "batch_id", "response_id", "item_pos", F.col("item.track.id").alias("track_id"), F.col("item.track.artists").alias("artists"))
    last = arrivals(items, ["track_id"], last_cols=["artists"])
    listed = (last.select("track_id", F.posexplode("artists").alias("position", "artist")).where("artist.id is not null")
              .groupBy("track_id", F.col("artist.id").alias("artist_id"))
              .agg(F.min("artist.name").alias("artist_name"), (F.min("position") == 0).alias("leads")))
    others = (track_details(tracks, albums, artists).where("artist_id is not null").join(last, "track_id", "left_anti")
              .select("track_id", "artist_id", "artist_name", F.lit(True).alias("leads")))
    return listed.unionByName(others)


def artist_credits(plays: DataFrame, credits: DataFrame) -> DataFrame:
    """Per listener and artist: ``plays`` of tracks that name the artist, and
    ``lead_plays`` of those that name it first.

    Plays are counted per listener and track before they meet the credits, so a
    track that everybody plays is a few rows per listener by then.
    """
    counted = plays.groupBy("listener_id", "track_id").agg(F.count("*").alias("n"))
    return (counted.join(credits, "track_id").groupBy("listener_id", "artist_id")
            .agg(F.min("artist_name").alias("artist_name"), F.sum("n").alias("plays"),
                 F.sum(F.when(F.col("leads"), F.col("n")).otherwise(0)).alias("lead_plays")))
