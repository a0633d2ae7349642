"""Fact queries: the denormalized play fact, its joins and calendar columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.functions import (
    calendar_parts,
    day_type,
    epoch_millis,
    from_epoch_millis,
    played_date as played_date_of,
    to_local_time as to_local,
)
from encore.operators import fact as fact_ops
from encore.operators import report as report_ops
from encore.plans.refresh import materialize_fact as write_fact
from encore.plans.refresh import refresh_fact as run_refresh
from encore.queries.common import tables
from encore.session import join_path, new_work_dir
from encore.sources.store import TableStore


def play_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored play with track, album, artist and calendar columns."""
    t = tables(spark, tables_dir)
    return fact_ops.play_fact(t["plays"], t["tracks"], t["albums"], t["artists"])


def scan_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole fact, newest play first."""
    return report_ops.scan_fact(play_fact(spark, tables_dir))


def materialize_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact partitioned by local date into a fresh folder, then read
    it back."""
    t = tables(spark, tables_dir)
    out = join_path(new_work_dir(spark, "fact"), "fact")
    write_fact(t["plays"], t["tracks"], t["albums"], t["artists"], out)
    return spark.read.parquet(out)


def refresh_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the refresh job into a fresh store and return its audit rows."""
    t = tables(spark, tables_dir)
    store = TableStore(spark, new_work_dir(spark, "refresh"))
    run_refresh(store, t["plays"], t["tracks"], t["albums"], t["artists"])
    return (store.read("refresh_audit").orderBy("seq")
            .select("status", "rows_affected", "runtime_seconds"))


def join_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return fact_ops.join_tracks(t["plays"], t["tracks"])


def join_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return fact_ops.join_albums(t["plays"], t["tracks"], t["albums"])


def join_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return fact_ops.join_artists(t["plays"], t["tracks"], t["albums"], t["artists"])


def to_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    plays = tables(spark, tables_dir)["plays"]
    return plays.select("listener_id", "played_at", to_local("played_at").alias("local_played_at"))


def calendar_parts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    plays = tables(spark, tables_dir)["plays"]
    parts = calendar_parts(to_local("played_at"))
    return plays.select("listener_id", "played_at",
                        *[parts[c].alias(c) for c in ("played_hour", "played_day",
                                                      "played_month", "played_dayofweek")])


def day_type_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    plays = tables(spark, tables_dir)["plays"]
    dow = calendar_parts(to_local("played_at"))["played_dayofweek"]
    return plays.select("listener_id", "played_at", dow.alias("played_dayofweek"),
                        day_type(dow).alias("played_daytype"))


def played_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    plays = tables(spark, tables_dir)["plays"]
    return plays.select("listener_id", "played_at",
                        played_date_of(to_local("played_at")).alias("played_date"))


def epoch_millis_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    plays = tables(spark, tables_dir)["plays"]
    ms = epoch_millis("played_at")
    return plays.select("listener_id", "played_at", ms.alias("played_at_ms"),
                        from_epoch_millis(ms).alias("back"))


# --------------------------------------------------------------------- SQL
LOCAL = "(timezone('UTC', p.played_at) + INTERVAL 7 HOUR)"

PLAY_FACT_SQL = f"""
WITH f AS (
  SELECT p.listener_id, {LOCAL} AS played_at,
         t.track_id, t.track_name, t.duration_ms, t.popularity,
         a.album_id, a.album_name, a.album_type, a.album_release_date,
         r.artist_id, r.artist_name
  FROM plays p
  LEFT JOIN tracks t ON p.track_id = t.track_id
  LEFT JOIN albums a ON t.album_id = a.album_id
  LEFT JOIN artists r ON a.artist_id = r.artist_id
)
SELECT *,
  CAST(extract(hour FROM played_at) AS INTEGER) AS played_hour,
  CAST(extract(day FROM played_at) AS INTEGER) AS played_day,
  CAST(extract(dow FROM played_at) AS INTEGER) AS played_dayofweek,
  CASE WHEN extract(dow FROM played_at) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS played_daytype,
  CAST(extract(month FROM played_at) AS INTEGER) AS played_month
FROM f
"""

SCAN_FACT_SQL = f"SELECT * FROM ({PLAY_FACT_SQL}) ORDER BY played_at DESC"

MATERIALIZE_FACT_SQL = f"SELECT *, CAST(played_at AS DATE) AS played_date FROM ({PLAY_FACT_SQL})"

JOIN_TRACKS_SQL = """
SELECT p.listener_id, timezone('UTC', p.played_at) AS played_at, p.track_id AS play_track_id,
       t.track_id, t.track_name, t.album_id, t.duration_ms, t.popularity
FROM plays p LEFT JOIN tracks t ON p.track_id = t.track_id
"""

JOIN_ALBUMS_SQL = """
SELECT p.listener_id, timezone('UTC', p.played_at) AS played_at, t.track_id,
       a.album_id, a.album_name, a.album_type, a.album_release_date, a.artist_id AS album_artist_id
FROM plays p LEFT JOIN tracks t ON p.track_id = t.track_id
LEFT JOIN albums a ON t.album_id = a.album_id
"""

JOIN_ARTISTS_SQL = """
SELECT p.listener_id, timezone('UTC', p.played_at) AS played_at, a.album_id,
       r.artist_id, r.artist_name
FROM plays p LEFT JOIN tracks t ON p.track_id = t.track_id
LEFT JOIN albums a ON t.album_id = a.album_id
LEFT JOIN artists r ON a.artist_id = r.artist_id
"""

TO_LOCAL_TIME_SQL = f"""
SELECT listener_id, timezone('UTC', played_at) AS played_at, {LOCAL} AS local_played_at FROM plays p
"""

CALENDAR_PARTS_SQL = f"""
SELECT listener_id, timezone('UTC', played_at) AS played_at,
  CAST(extract(hour FROM {LOCAL}) AS INTEGER) AS played_hour,
  CAST(extract(day FROM {LOCAL}) AS INTEGER) AS played_day,
  CAST(extract(month FROM {LOCAL}) AS INTEGER) AS played_month,
  CAST(extract(dow FROM {LOCAL}) AS INTEGER) AS played_dayofweek
FROM plays p
"""

DAY_TYPE_SQL = f"""
SELECT listener_id, timezone('UTC', played_at) AS played_at,
  CAST(extract(dow FROM {LOCAL}) AS INTEGER) AS played_dayofweek,
  CASE WHEN extract(dow FROM {LOCAL}) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS played_daytype
FROM plays p
"""

PLAYED_DATE_SQL = f"""
SELECT listener_id, timezone('UTC', played_at) AS played_at, CAST({LOCAL} AS DATE) AS played_date
FROM plays p
"""

EPOCH_MILLIS_SQL = """
SELECT listener_id, timezone('UTC', played_at) AS played_at, epoch_ms(played_at) AS played_at_ms,
       timezone('UTC', make_timestamptz(epoch_ms(played_at) * 1000)) AS back
FROM plays
"""
