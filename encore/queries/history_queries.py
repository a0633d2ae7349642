"""Queries over the whole history: backfill, refreshes, sessions, credits, new songs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import local_date_bounds_utc
from encore.operators.credits import artist_credits as credited_plays
from encore.operators.credits import track_credits
from encore.operators.new_songs import new_songs as new_song_counts
from encore.operators.sessions import listening_sessions as sessions_of
from encore.operators.track_history import track_history as versions_of
from encore.plans.ingest import apply_replay, replay_ingest
from encore.plans.recover import recover_late_plays as recover
from encore.plans.refresh import refresh_fact
from encore.queries.common import LANDING_EPOCH, responses, tables
from encore.queries.fact_queries import MATERIALIZE_FACT_SQL
from encore.queries.ingest_queries import (
    INGEST_ALBUMS_STATE_SQL,
    INGEST_ARTISTS_STATE_SQL,
    INGEST_PLAYS_STATE_SQL,
    INGEST_TRACKS_STATE_SQL,
    kept_all_batches_sql,
)
from encore.queries.parse_queries import FLATTEN_PLAYS_SQL
from encore.session import new_work_dir
from encore.sources.store import TableStore

NEW_SONGS_PERIOD = (dt.date(2025, 5, 1), dt.date(2025, 5, 31))
CREDITS_PERIOD = (dt.date(2025, 6, 1), dt.date(2025, 6, 30))


def _seeded(spark: SparkSession, tables_dir: str, purpose: str) -> TableStore:
    store = TableStore(spark, new_work_dir(spark, purpose))
    store.seed_from(tables_dir)
    return store


def recover_late_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed batch, then add the plays that landed behind the
    cursor; returns those."""
    store, landed = _seeded(spark, tables_dir, "recover"), responses(spark, tables_dir)
    apply_replay(store, landed, LANDING_EPOCH)
    return recover(store, landed)


def refresh_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the fact, load every landed batch, and refresh it again; returns
    the fact, in which old plays have their tracks' new names."""
    store = _seeded(spark, tables_dir, "refresh-rows")

    def refresh() -> None:
        refresh_fact(store, *(store.read(x) for x in ("plays", "tracks", "albums", "artists")))

    refresh()
    apply_replay(store, responses(spark, tables_dir), LANDING_EPOCH)
    refresh()
    return spark.read.parquet(store.path("fact"))


def track_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name and popularity that tracks had while all landed batches were loaded."""
    store = _seeded(spark, tables_dir, "track-history")
    store.ensure_track_values()
    apply_replay(store, responses(spark, tables_dir), LANDING_EPOCH)
    return versions_of(store.read("track_values"))


def listening_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listener's sittings, with the time really spent listening."""
    t = tables(spark, tables_dir)
    return sessions_of(t["plays"], t["tracks"])


def artist_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """June's plays after loading every landed batch, credited to all artists of their tracks."""
    landed, stored = responses(spark, tables_dir), tables(spark, tables_dir)
    plan = replay_ingest(landed, stored, LANDING_EPOCH)
    since, until = local_date_bounds_utc(*CREDITS_PERIOD)
    plays = (stored["plays"].unionByName(plan.new_plays.drop("first_arrival"))
             .where((F.col("played_at") >= F.lit(since)) & (F.col("played_at") < F.lit(until))))
    credits = track_credits(landed, plan.tracks.drop("label"), stored["albums"].unionByName(plan.new_albums.drop("first_arrival")),
                            stored["artists"].unionByName(plan.new_artists.drop("first_arrival")))
    return credited_plays(plays, credits)


def new_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of May's tracks were new to each listener, and the share of the month spent listening."""
    store = _seeded(spark, tables_dir, "new-songs")
    store.ensure_first_heard()
    return new_song_counts(store.read("plays"), store.read("tracks"), store.read("first_heard"), *NEW_SONGS_PERIOD)


# --------------------------------------------------------------------- SQL
RECOVER_LATE_PLAYS_SQL = f"""
WITH stored AS ({INGEST_PLAYS_STATE_SQL})
SELECT listener_id, played_at, track_id FROM ({FLATTEN_PLAYS_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.listener_id = f.listener_id
                  AND date_trunc('second', s.played_at) = date_trunc('second', f.played_at))
QUALIFY row_number() OVER (PARTITION BY listener_id, date_trunc('second', played_at)
                           ORDER BY batch_id, response_id, item_pos) = 1
"""

#: The fact's statement over the tables as they are after the load.
REFRESH_FACT_ROWS_SQL = (
    MATERIALIZE_FACT_SQL
    .replace("FROM plays p", f"FROM (SELECT * REPLACE (timezone('UTC', played_at) AS played_at) FROM ({INGEST_PLAYS_STATE_SQL})) p")
    .replace("JOIN tracks t", f"JOIN ({INGEST_TRACKS_STATE_SQL}) t")
    .replace("JOIN albums a", f"JOIN ({INGEST_ALBUMS_STATE_SQL}) a")
    .replace("JOIN artists r", f"JOIN ({INGEST_ARTISTS_STATE_SQL}) r"))

LISTENING_SESSIONS_SQL = """
WITH p AS (
  SELECT listener_id, timezone('UTC', played_at) AS s, greatest(coalesce(duration_ms, 0), 0) AS ms
  FROM plays LEFT JOIN tracks USING (track_id)),
e AS (SELECT *, least(s + to_milliseconds(ms), lead(s) OVER w) AS e FROM p WINDOW w AS (PARTITION BY listener_id ORDER BY s)),
o AS (SELECT *, coalesce(s - lag(e) OVER w > INTERVAL 30 MINUTE, true) AS opens FROM e WINDOW w AS (PARTITION BY listener_id ORDER BY s)),
n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY listener_id ORDER BY s) AS session FROM o)
SELECT listener_id, min(s) AS started_at, max(e) AS ended_at, count(*) AS plays,
       sum(epoch_us(e) - epoch_us(s)) / 1000000 AS listened_seconds
FROM n GROUP BY listener_id, session
"""

ARTIST_CREDITS_SQL = f"""
WITH flat AS ({FLATTEN_PLAYS_SQL}),
lists AS (
  SELECT f.track_id, r.items[f.item_pos + 1].track.artists AS artists
  FROM flat f JOIN (SELECT DISTINCT ON (response_id) * FROM play_responses) r USING (response_id)
  QUALIFY row_number() OVER (PARTITION BY f.track_id ORDER BY f.batch_id DESC, response_id DESC, item_pos DESC) = 1),
listed AS (
  SELECT track_id, a.id AS artist_id, min(a.name) AS artist_name, min(i) = 1 AS leads
  FROM (SELECT track_id, unnest(artists) AS a, generate_subscripts(artists, 1) AS i FROM lists) WHERE a.id IS NOT NULL GROUP BY ALL),
credits AS (
  SELECT * FROM listed
  UNION ALL
  SELECT t.track_id, r.artist_id, r.artist_name, true
  FROM ({INGEST_TRACKS_STATE_SQL}) t JOIN ({INGEST_ALBUMS_STATE_SQL}) a USING (album_id)
  JOIN ({INGEST_ARTISTS_STATE_SQL}) r ON r.artist_id = a.artist_id
  WHERE t.track_id NOT IN (SELECT track_id FROM lists))
SELECT listener_id, artist_id, min(artist_name) AS artist_name, count(*) AS plays, count(*) FILTER (leads) AS lead_plays
FROM ({INGEST_PLAYS_STATE_SQL}) p JOIN credits USING (track_id)
WHERE played_at + INTERVAL 7 HOUR >= DATE '2025-06-01' AND played_at + INTERVAL 7 HOUR < DATE '2025-07-01'
GROUP BY listener_id, artist_id
"""

NEW_SONGS_SQL = """
WITH p AS (
  SELECT listener_id, track_id, t.track_id IS NOT NULL AS stored, duration_ms,
         CAST(timezone('UTC', played_at) + INTERVAL 7 HOUR AS DATE) AS day
  FROM plays LEFT JOIN (SELECT track_id AS id, * FROM tracks) t USING (track_id)),
f AS (SELECT listener_id, track_id, min(day) AS first_day FROM p GROUP BY ALL)
SELECT listener_id, count(DISTINCT CASE WHEN stored THEN track_id END) AS tracks,
       count(DISTINCT CASE WHEN stored AND first_day >= DATE '2025-05-01' THEN track_id END) AS new_tracks,
       CAST(round_even(CAST(coalesce(sum(duration_ms), 0) AS DECIMAL(38, 0)) / 60000, 0) AS BIGINT) AS minutes,
       minutes / 44640 AS time_share
FROM p JOIN f USING (listener_id, track_id) WHERE day BETWEEN DATE '2025-05-01' AND DATE '2025-05-31' GROUP BY listener_id
"""

TRACK_HISTORY_SQL = f"""
WITH v AS (
  SELECT track_id, 0 AS batch_id, track_name, popularity FROM tracks
  UNION ALL
  SELECT track_id, batch_id, track_name, popularity FROM ({kept_all_batches_sql()})
  QUALIFY row_number() OVER (PARTITION BY track_id, batch_id ORDER BY response_id DESC, item_pos DESC) = 1),
c AS (
  SELECT *, row_number() OVER w AS n, lag(track_name) OVER w AS old_name, lag(popularity) OVER w AS old_popularity
  FROM v WINDOW w AS (PARTITION BY track_id ORDER BY batch_id))
SELECT track_id, batch_id AS from_batch, lead(batch_id) OVER (PARTITION BY track_id ORDER BY batch_id) AS to_batch, track_name, popularity
FROM c WHERE n = 1 OR track_name IS DISTINCT FROM old_name OR popularity IS DISTINCT FROM old_popularity
"""
