"""Split kept flat rows into the four table shapes.

These compare whole rows: a track seen with two popularity values gives two
rows.  Key uniqueness comes from the merges, which keep first or last arrival
per key.  NULL keys never enter a dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARTIST_COLUMNS = ["artist_id", "artist_name"]
ALBUM_COLUMNS = ["album_id", "album_name", "album_type", "album_release_date",
                 "album_release_date_precision", "artist_id"]
TRACK_COLUMNS = ["track_id", "track_name", "album_id", "duration_ms", "popularity"]
PLAY_COLUMNS = ["listener_id", "played_at", "track_id"]


def normalize_artists(kept: DataFrame) -> DataFrame:
    return kept.filter(F.col("artist_id").isNotNull()).select(*ARTIST_COLUMNS).distinct()


def normalize_albums(kept: DataFrame) -> DataFrame:
    return kept.filter(F.col("album_id").isNotNull()).select(*ALBUM_COLUMNS).distinct()


def normalize_tracks(kept: DataFrame) -> DataFrame:
    return kept.filter(F.col("track_id").isNotNull()).select(*TRACK_COLUMNS).distinct()


def normalize_plays(kept: DataFrame) -> DataFrame:
    return kept.select(*PLAY_COLUMNS).distinct()
