"""Period report queries, per listener, for the standard report week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.functions import ms_to_minutes, previous_period_start, relative_change
from encore.operators import report as ops
from encore.plans.report_job import period_report as build_report
from encore.queries.common import REPORT_END, REPORT_START, REPORT_TODAY, TOP_K, tables


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return ops.fact_for_dates(t["plays"], t["tracks"], t["albums"], t["artists"],
                              REPORT_START, REPORT_END)


def _both_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    prev = previous_period_start(REPORT_START, REPORT_END)
    fact = ops.fact_for_dates(t["plays"], t["tracks"], t["albums"], t["artists"], prev, REPORT_END)
    return ops.tag_periods(fact, REPORT_START, REPORT_END)


def filter_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.filter_period(_current(spark, tables_dir), REPORT_START, REPORT_END)


def filter_previous_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    prev = previous_period_start(REPORT_START, REPORT_END)
    fact = ops.fact_for_dates(t["plays"], t["tracks"], t["albums"], t["artists"], prev, REPORT_START)
    return ops.filter_previous_period(fact, REPORT_START, REPORT_END)


def period_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    prev = previous_period_start(REPORT_START, REPORT_END)
    fact = ops.fact_for_dates(t["plays"], t["tracks"], t["albums"], t["artists"], prev, REPORT_END)
    return ops.period_detail(fact, REPORT_START, REPORT_END)


def period_has_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.period_has_activity(tables(spark, tables_dir)["plays"], REPORT_START, REPORT_END)


def period_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.period_bounds(tables(spark, tables_dir)["plays"], REPORT_TODAY)


def period_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.period_kpis(_both_periods(spark, tables_dir))


def relative_change_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    k = period_kpis(spark, tables_dir)
    return k.select("listener_id", "minutes", "prev_minutes",
                    relative_change("minutes", "prev_minutes").alias("change"))


def percent_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.kpi_labels(period_kpis(spark, tables_dir))


def minutes_listened(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.minutes_listened(_current(spark, tables_dir))


def ms_to_minutes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    tracks = tables(spark, tables_dir)["tracks"]
    return tracks.select("track_id", "duration_ms", ms_to_minutes("duration_ms").alias("minutes"))


def distinct_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_tracks(_current(spark, tables_dir))


def distinct_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_artists(_current(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_distinct_counts(_current(spark, tables_dir))


def activity_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = ops.activity_heatmap(_current(spark, tables_dir))
    return cells.orderBy("listener_id", "played_dayofweek", "played_hour")


def plays_by_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.plays_by_track(_current(spark, tables_dir))


def plays_by_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.plays_by_artist(_current(spark, tables_dir))


def max_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.max_plays(_current(spark, tables_dir))


def top_tracks_tied(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.tied_leaders(plays_by_track(spark, tables_dir))


def top_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_one(plays_by_track(spark, tables_dir), "track_id", "track_name")


def top5_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    top = ops.top_k(plays_by_track(spark, tables_dir), "track_id", "track_name", TOP_K)
    return top.orderBy("listener_id", "rank")


def top_artists_tied(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.tied_leaders(plays_by_artist(spark, tables_dir))


def top5_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    top = ops.top_k(plays_by_artist(spark, tables_dir), "artist_id", "artist_name", TOP_K)
    return top.orderBy("listener_id", "rank")


def period_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All parts of every listener's report for the report week: measures,
    most played tracks and artists, plays by weekday and hour, and listings."""
    t = tables(spark, tables_dir)
    first = previous_period_start(REPORT_START, REPORT_END)
    fact = ops.fact_for_dates(t["plays"], t["tracks"], t["albums"], t["artists"], first, REPORT_END)
    return build_report(fact, REPORT_START, REPORT_END, TOP_K)


# --------------------------------------------------------------------- SQL
_FACT = """
  SELECT p.listener_id, timezone('UTC', p.played_at) + INTERVAL 7 HOUR AS played_at,
         t.track_id, t.track_name, t.duration_ms, t.popularity,
         a.album_id, a.album_name, a.album_type, a.album_release_date,
         r.artist_id, r.artist_name
  FROM plays p
  LEFT JOIN tracks t ON p.track_id = t.track_id
  LEFT JOIN albums a ON t.album_id = a.album_id
  LEFT JOIN artists r ON a.artist_id = r.artist_id
"""

_FACT_FULL = f"""
  SELECT *,
    CAST(extract(hour FROM played_at) AS INTEGER) AS played_hour,
    CAST(extract(day FROM played_at) AS INTEGER) AS played_day,
    CAST(extract(dow FROM played_at) AS INTEGER) AS played_dayofweek,
    CASE WHEN extract(dow FROM played_at) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS played_daytype,
    CAST(extract(month FROM played_at) AS INTEGER) AS played_month
  FROM ({_FACT})
"""

_CUR = f"(SELECT * FROM ({_FACT_FULL}) WHERE CAST(played_at AS DATE) BETWEEN DATE '2025-05-19' AND DATE '2025-05-25')"
_PREV = f"(SELECT * FROM ({_FACT_FULL}) WHERE CAST(played_at AS DATE) BETWEEN DATE '2025-05-12' AND DATE '2025-05-18')"

FILTER_PERIOD_SQL = f"SELECT * FROM {_CUR}"
FILTER_PREVIOUS_PERIOD_SQL = f"SELECT * FROM {_PREV}"

PERIOD_DETAIL_SQL = f"""
SELECT *, 'current' AS period, DATE '2025-05-12' AS previous_start FROM {_CUR}
UNION ALL
SELECT *, 'previous' AS period, DATE '2025-05-12' AS previous_start FROM {_PREV}
ORDER BY period, played_at DESC
"""

PERIOD_HAS_ACTIVITY_SQL = """
SELECT listener_id,
  bool_or(CAST(timezone('UTC', played_at) + INTERVAL 7 HOUR AS DATE)
          BETWEEN DATE '2025-05-19' AND DATE '2025-05-25') AS has_activity
FROM plays GROUP BY listener_id
"""

PERIOD_BOUNDS_SQL = """
SELECT listener_id, CAST(min(timezone('UTC', played_at) + INTERVAL 7 HOUR) AS DATE) AS min_date,
       DATE '2025-06-01' AS max_date
FROM plays GROUP BY listener_id
"""

_MINUTES = "CAST(round_even(CAST(coalesce(sum(duration_ms), 0) AS DECIMAL(38, 0)) / 60000, 0) AS BIGINT)"

MINUTES_LISTENED_SQL = f"SELECT listener_id, {_MINUTES} AS minutes FROM {_CUR} GROUP BY listener_id"

MS_TO_MINUTES_SQL = """
SELECT track_id, duration_ms,
       CAST(round_even(CAST(duration_ms AS DECIMAL(38, 0)) / 60000, 0) AS BIGINT) AS minutes
FROM tracks
"""

DISTINCT_TRACKS_SQL = f"SELECT listener_id, count(DISTINCT track_id) AS tracks FROM {_CUR} GROUP BY listener_id"
DISTINCT_ARTISTS_SQL = f"SELECT listener_id, count(DISTINCT artist_id) AS artists FROM {_CUR} GROUP BY listener_id"

_CHANGE = "CASE WHEN {p} = 0 THEN 0.0 ELSE CAST({c} - {p} AS DOUBLE) / {p} END"

PERIOD_KPIS_SQL = f"""
WITH cur AS (
  SELECT listener_id, {_MINUTES} AS minutes, count(DISTINCT track_id) AS tracks,
         count(DISTINCT artist_id) AS artists
  FROM {_CUR} GROUP BY listener_id),
prev AS (
  SELECT listener_id, {_MINUTES} AS minutes, count(DISTINCT track_id) AS tracks,
         count(DISTINCT artist_id) AS artists
  FROM {_PREV} GROUP BY listener_id),
j AS (
  SELECT c.listener_id, c.minutes, coalesce(p.minutes, 0) AS prev_minutes,
         CAST(c.tracks AS BIGINT) AS tracks, CAST(coalesce(p.tracks, 0) AS BIGINT) AS prev_tracks,
         CAST(c.artists AS BIGINT) AS artists, CAST(coalesce(p.artists, 0) AS BIGINT) AS prev_artists
  FROM cur c LEFT JOIN prev p USING (listener_id))
SELECT listener_id, minutes, prev_minutes,
       {_CHANGE.format(c='minutes', p='prev_minutes')} AS minutes_change,
       tracks, prev_tracks, {_CHANGE.format(c='tracks', p='prev_tracks')} AS tracks_change,
       artists, prev_artists, {_CHANGE.format(c='artists', p='prev_artists')} AS artists_change
FROM j
"""

RELATIVE_CHANGE_SQL = f"""
SELECT listener_id, minutes, prev_minutes, minutes_change AS change FROM ({PERIOD_KPIS_SQL})
"""

PERCENT_LABEL_SQL = f"""
SELECT listener_id,
       printf('%.1f%%', minutes_change * 100) AS minutes_label,
       printf('%.1f%%', tracks_change * 100) AS tracks_label,
       printf('%.1f%%', artists_change * 100) AS artists_label
FROM ({PERIOD_KPIS_SQL})
"""

ACTIVITY_HEATMAP_SQL = f"""
SELECT listener_id, played_dayofweek, played_hour, count(*) AS plays
FROM {_CUR} GROUP BY ALL ORDER BY listener_id, played_dayofweek, played_hour
"""

PLAYS_BY_TRACK_SQL = f"""
SELECT listener_id, track_id, track_name, count(*) AS plays FROM {_CUR}
WHERE track_id IS NOT NULL AND track_name IS NOT NULL GROUP BY ALL
"""

PLAYS_BY_ARTIST_SQL = f"""
SELECT listener_id, artist_id, artist_name, count(*) AS plays FROM {_CUR}
WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL GROUP BY ALL
"""

MAX_PLAYS_SQL = f"""
SELECT l.listener_id, t.m AS max_track_plays, a.m AS max_artist_plays
FROM (SELECT DISTINCT listener_id FROM {_CUR}) l
LEFT JOIN (SELECT listener_id, max(plays) AS m FROM ({PLAYS_BY_TRACK_SQL}) GROUP BY ALL) t USING (listener_id)
LEFT JOIN (SELECT listener_id, max(plays) AS m FROM ({PLAYS_BY_ARTIST_SQL}) GROUP BY ALL) a USING (listener_id)
"""

TOP_TRACKS_TIED_SQL = f"""
SELECT listener_id, track_id, track_name, plays FROM ({PLAYS_BY_TRACK_SQL})
QUALIFY plays = max(plays) OVER (PARTITION BY listener_id)
"""

TOP_ARTISTS_TIED_SQL = f"""
SELECT listener_id, artist_id, artist_name, plays FROM ({PLAYS_BY_ARTIST_SQL})
QUALIFY plays = max(plays) OVER (PARTITION BY listener_id)
"""

TOP_TRACK_SQL = f"""
SELECT listener_id, track_id, track_name, plays FROM ({PLAYS_BY_TRACK_SQL})
QUALIFY row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, track_id) = 1
"""

TOP5_TRACKS_SQL = f"""
SELECT listener_id, CAST(rank AS INTEGER) AS rank, track_id, track_name, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, track_id) AS rank
  FROM ({PLAYS_BY_TRACK_SQL}))
WHERE rank <= 5 ORDER BY listener_id, rank
"""

TOP5_ARTISTS_SQL = f"""
SELECT listener_id, CAST(rank AS INTEGER) AS rank, artist_id, artist_name, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, artist_id) AS rank
  FROM ({PLAYS_BY_ARTIST_SQL}))
WHERE rank <= 5 ORDER BY listener_id, rank
"""
