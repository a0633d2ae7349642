"""Explicit schemas of landed responses, stored tables, the fact and audits.

Every source is read with one of these schemas, never with inference, so a
landed batch that lacks a field yields NULLs instead of a different plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

ARTIST_REF = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

ALBUM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("album_type", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("release_date_precision", T.StringType()),
])

TRACK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("explicit", T.BooleanType()),
    T.StructField("artists", T.ArrayType(ARTIST_REF)),
    T.StructField("album", ALBUM),
])

CONTEXT = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("id", T.StringType()),
])

ITEM = T.StructType([
    T.StructField("played_at", T.StringType()),
    T.StructField("track", TRACK),
    T.StructField("context", CONTEXT),
])

# One landed response of the recently-played call.
RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("listener_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("items", T.ArrayType(ITEM)),
])

# One valid item, flattened; arrival order is (batch_id, response_id, item_pos).
FLAT_PLAYS = T.StructType([
    T.StructField("listener_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("item_pos", T.IntegerType()),
    T.StructField("played_at", T.TimestampType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("album_id", T.StringType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("album_type", T.StringType()),
    T.StructField("album_release_date", T.DateType()),
    T.StructField("album_release_date_precision", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("popularity", T.IntegerType()),
])

REJECTS = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("item_pos", T.IntegerType()),
    T.StructField("listener_id", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("played_at_text", T.StringType()),
    T.StructField("track_name", T.StringType()),
])

ARTISTS = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
])

ALBUMS = T.StructType([
    T.StructField("album_id", T.StringType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("album_type", T.StringType()),
    T.StructField("album_release_date", T.DateType()),
    T.StructField("album_release_date_precision", T.StringType()),
    T.StructField("artist_id", T.StringType()),
])

TRACKS = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("album_id", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("popularity", T.IntegerType()),
])

PLAYS = T.StructType([
    T.StructField("listener_id", T.LongType()),
    T.StructField("played_at", T.TimestampType()),
    T.StructField("track_id", T.StringType()),
])

FACT = T.StructType([
    T.StructField("listener_id", T.LongType()),
    T.StructField("played_at", T.TimestampNTZType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("album_id", T.StringType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("album_type", T.StringType()),
    T.StructField("album_release_date", T.DateType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("played_hour", T.IntegerType()),
    T.StructField("played_day", T.IntegerType()),
    T.StructField("played_dayofweek", T.IntegerType()),
    T.StructField("played_daytype", T.StringType()),
    T.StructField("played_month", T.IntegerType()),
])

FACT_COLUMNS = [f.name for f in FACT.fields]

LOAD_AUDIT = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("message", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

REFRESH_AUDIT = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("rows_affected", T.LongType()),
    T.StructField("runtime_seconds", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])

# Latest play that each run stored for a listener.  The cursors of a landing batch
# come from the rows of earlier batches; ``batch_id`` is NULL for plays that were
# stored before any batch, or without one.
LATEST_PLAYS = T.StructType([
    T.StructField("listener_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("last_played_at", T.TimestampType()),
])

# When listeners first played a track; the earliest row of a pair counts.
FIRST_HEARD = T.StructType([
    T.StructField("listener_id", T.LongType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("first_played_at", T.TimestampType()),
])

TRACK_VALUES = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("item_pos", T.IntegerType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("popularity", T.IntegerType()),
])

# Stored tables of the ingest job, by name, in load order.
TABLE_SCHEMAS = {
    "artists": ARTISTS,
    "albums": ALBUMS,
    "tracks": TRACKS,
    "plays": PLAYS,
}

TABLE_KEYS = {
    "artists": ["artist_id"],
    "albums": ["album_id"],
    "tracks": ["track_id"],
    "plays": ["listener_id", "played_at"],
}
