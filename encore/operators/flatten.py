"""From landed items to flat play rows, with a quarantine for bad items.

An item is loadable when its ``played_at`` text parses and its track has an
id.  Loadable items become one flat row each; the others go to a rejects
frame with a reason.  Both come from one exploded input, so together they
cover every item exactly once, and a bad item never stops a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.functions import parse_played_at, parse_release_date, primary_artist
from encore.sources.landed import distinct_responses, landed_items


def item_fields(items: DataFrame) -> DataFrame:
    """Typed fields of each exploded item, plus its validity and reject reason."""
    track = F.col("item.track")
    album = track.getField("album")
    artist = primary_artist(track.getField("artists"))
    played_at = parse_played_at(F.col("item.played_at"))
    return items.select(
        "listener_id", "batch_id", "response_id", "item_pos",
        F.col("item.played_at").alias("played_at_text"),
        played_at.alias("played_at"),
        track.getField("id").alias("track_id"),
        track.getField("name").alias("track_name"),
        artist.getField("id").alias("artist_id"),
        artist.getField("name").alias("artist_name"),
        album.getField("id").alias("album_id"),
        album.getField("name").alias("album_name"),
        album.getField("album_type").alias("album_type"),
        parse_release_date(album.getField("release_date")).alias("album_release_date"),
        album.getField("release_date_precision").alias("album_release_date_precision"),
        track.getField("duration_ms").alias("duration_ms"),
        track.getField("popularity").alias("popularity"),
    ).withColumn(
        "reject_reason",
        F.when(F.col("played_at").isNull(), F.lit("bad_played_at"))
         .when(F.col("track_id").isNull(), F.lit("no_track_id")),
    )


def flat_from_fields(fields: DataFrame) -> DataFrame:
    return (fields.filter(F.col("reject_reason").isNull())
            .select(*schemas.FLAT_PLAYS.fieldNames()))


def rejects_from_fields(fields: DataFrame) -> DataFrame:
    return (fields.filter(F.col("reject_reason").isNotNull())
            .select("response_id", "item_pos", "listener_id",
                    F.col("reject_reason").alias("reason"),
                    "played_at_text", "track_name"))


def _fields(responses: DataFrame, dedupe: bool) -> DataFrame:
    if dedupe:
        responses = distinct_responses(responses)
    return item_fields(landed_items(responses))


def flatten_plays(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """One flat row per loadable item.  Repeated items all stay.

    ``dedupe`` keeps one copy of a response that landed twice.  The merges are
    insensitive to such copies (they keep first or last arrivals, and copies
    share their arrival position), so loads may skip that shuffle.
    """
    return flat_from_fields(_fields(responses, dedupe))


def reject_bad_items(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """Items that cannot be loaded: no parseable ``played_at``
    (``bad_played_at``) or no track id (``no_track_id``)."""
    return rejects_from_fields(_fields(responses, dedupe))


def conform_to_table(df: DataFrame, target: T.StructType) -> DataFrame:
    """Bind a frame to a target table's column names, order and types.

    Extra columns are dropped; a target column the frame lacks becomes NULL.
    """
    present = set(df.columns)
    cols = []
    for field in target.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
