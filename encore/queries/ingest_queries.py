"""Ingest queries: cursor, kept rows, normalisation, merges, audit, and the
table states after loading every landed batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import cursor as cursor_ops
from encore.operators import merge as merge_ops
from encore.operators import normalize as norm
from encore.operators.flatten import flatten_plays
from encore.plans import ingest as plans
from encore.plans.audit import SUCCESS, append_audit, message_for
from encore.queries.common import LANDING_EPOCH, SINGLE_RUN_NOW, responses, tables
from encore.queries.parse_queries import FIELDS_SQL, FLATTEN_PLAYS_SQL
from encore.session import new_work_dir
from encore.sources.store import TableStore


# ------------------------------------------------------------ single run
def ingest_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cursor of every polled listener for a run at the standard clock."""
    listeners = responses(spark, tables_dir).select("listener_id")
    return cursor_ops.ingest_cursor(listeners, tables(spark, tables_dir)["plays"], SINGLE_RUN_NOW)


def filter_after_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows of one run over all landed responses."""
    flat = flatten_plays(responses(spark, tables_dir))
    cursors = cursor_ops.ingest_cursor(flat.select("listener_id"),
                                       tables(spark, tables_dir)["plays"], SINGLE_RUN_NOW)
    return cursor_ops.filter_after_cursor(flat, cursors)


def normalize_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return norm.normalize_artists(filter_after_cursor(spark, tables_dir))


def normalize_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return norm.normalize_albums(filter_after_cursor(spark, tables_dir))


def normalize_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return norm.normalize_tracks(filter_after_cursor(spark, tables_dir))


def normalize_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return norm.normalize_plays(filter_after_cursor(spark, tables_dir))


def new_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = filter_after_cursor(spark, tables_dir)
    return merge_ops.new_keys(kept, tables(spark, tables_dir)["artists"], ["artist_id"])


def match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = filter_after_cursor(spark, tables_dir)
    return merge_ops.match_keys(kept, tables(spark, tables_dir)["tracks"], ["track_id"])


def _merge_into_copy(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Merge one run's kept rows into a fresh copy of the stored ``name``
    table, log the count in the load audit, and read the table back."""
    store = TableStore(spark, new_work_dir(spark, f"merge-{name}"))
    store.seed_from(tables_dir, names=(name,))
    kept = filter_after_cursor(spark, tables_dir).checkpoint(eager=True)
    if name == "tracks":
        count = plans.merge_tracks(store, kept)
    else:
        count = plans.merge_new_rows(store, name, kept)
    append_audit(store, [(None, 0, name, SUCCESS, count, message_for(name, SUCCESS, count))])
    return store.read(name)


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The artists table after merging one run's artists (appended rows)."""
    return _merge_into_copy(spark, tables_dir, "artists")


def upsert_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tracks table after merging one run's tracks (staged replace)."""
    return _merge_into_copy(spark, tables_dir, "tracks")


def merge_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = filter_after_cursor(spark, tables_dir)
    t = tables(spark, tables_dir)
    counts = [
        ("artists", merge_ops.new_keys(kept, t["artists"], ["artist_id"])),
        ("albums", merge_ops.new_keys(kept, t["albums"], ["album_id"])),
        ("tracks", kept.select("track_id").distinct()),
        ("plays", merge_ops.new_keys(kept, t["plays"], ["listener_id", "played_at"])),
    ]
    out = None
    for name, df in counts:
        one = df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all landed responses as one run on top of the stored tables, and
    return the audit rows that it appended, in order."""
    store = TableStore(spark, new_work_dir(spark, "load-audit"))
    store.seed_from(tables_dir)
    plans.run_ingest(store, responses(spark, tables_dir), SINGLE_RUN_NOW)
    return store.read("load_audit").orderBy("seq").select("table_name", "status", "row_count")


# ------------------------------------------------------------ all batches
def _replay(spark: SparkSession, tables_dir: str) -> plans.ReplayPlan:
    return plans.replay_ingest(responses(spark, tables_dir), tables(spark, tables_dir), LANDING_EPOCH)


def ingest_plays_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = tables(spark, tables_dir)["plays"]
    return stored.unionByName(_replay(spark, tables_dir).new_plays.drop("first_arrival"))


def ingest_artists_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = tables(spark, tables_dir)["artists"]
    return stored.unionByName(_replay(spark, tables_dir).new_artists.drop("first_arrival"))


def ingest_albums_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = tables(spark, tables_dir)["albums"]
    return stored.unionByName(_replay(spark, tables_dir).new_albums.drop("first_arrival"))


def ingest_tracks_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replay(spark, tables_dir).tracks.drop("label")


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed batch into a store seeded from the stored tables and
    return the audit rows of each batch's run."""
    store = TableStore(spark, new_work_dir(spark, "ingest"))
    store.seed_from(tables_dir)
    plans.apply_replay(store, responses(spark, tables_dir), LANDING_EPOCH)
    return (store.read("load_audit").orderBy("batch_id", "seq")
            .select("batch_id", "table_name", "status", "row_count"))


def one_day_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job: one run of landing batch 1 on top of the stored tables,
    returning the audit rows it appended, in order."""
    store = TableStore(spark, new_work_dir(spark, "one-day"))
    store.seed_from(tables_dir)
    batch = responses(spark, tables_dir).filter(F.col("batch_id") == 1)
    plans.run_ingest(store, batch, plans.batch_now(LANDING_EPOCH, 1), batch_id=1)
    return store.read("load_audit").orderBy("seq").select("table_name", "status", "row_count")


def load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table after loading every landed batch."""
    store = TableStore(spark, new_work_dir(spark, "rejects"))
    store.seed_from(tables_dir)
    plans.apply_replay(store, responses(spark, tables_dir), LANDING_EPOCH)
    return store.read("rejects").select("batch_id", "response_id", "item_pos", "listener_id", "reason",
                                        "played_at_text", "track_name")


def first_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First run into empty tables from landing batch 1."""
    store = TableStore(spark, new_work_dir(spark, "first-load"))
    batch = responses(spark, tables_dir).filter(F.col("batch_id") == 1)
    plans.run_ingest(store, batch, plans.batch_now(LANDING_EPOCH, 1), batch_id=1)
    return store.read("plays")


# --------------------------------------------------------------------- SQL
def kept_single_run_sql(now: str = "2025-07-01", batch: int | None = None) -> str:
    """Kept rows of one run (DuckDB): over every landed batch, or one."""
    where = "" if batch is None else f"WHERE batch_id = {int(batch)}"
    return f"""
  SELECT f.* FROM (SELECT * FROM ({FLATTEN_PLAYS_SQL}) {where}) f
  LEFT JOIN (SELECT listener_id, max(timezone('UTC', played_at)) AS m FROM plays GROUP BY ALL) s
    USING (listener_id)
  WHERE f.played_at > coalesce(date_trunc('millisecond', s.m - INTERVAL 30 MINUTE),
                               TIMESTAMP '{now}' - INTERVAL 72 HOUR)
"""


_KEPT_SINGLE = kept_single_run_sql()

INGEST_CURSOR_SQL = """
WITH c AS (
  SELECT l.listener_id, s.m IS NOT NULL AS has_history,
         coalesce(s.m - INTERVAL 30 MINUTE, TIMESTAMP '2025-07-01' - INTERVAL 72 HOUR) AS raw
  FROM (SELECT DISTINCT listener_id FROM play_responses) l
  LEFT JOIN (SELECT listener_id, max(timezone('UTC', played_at)) AS m FROM plays GROUP BY ALL) s
    USING (listener_id))
SELECT listener_id, epoch_ms(raw) AS cursor_ms, date_trunc('millisecond', raw) AS cursor, has_history FROM c
"""

FILTER_AFTER_CURSOR_SQL = f"SELECT * FROM ({_KEPT_SINGLE})"

NORMALIZE_ARTISTS_SQL = f"""
SELECT DISTINCT artist_id, artist_name FROM ({_KEPT_SINGLE}) WHERE artist_id IS NOT NULL
"""

NORMALIZE_ALBUMS_SQL = f"""
SELECT DISTINCT album_id, album_name, album_type, album_release_date, album_release_date_precision, artist_id
FROM ({_KEPT_SINGLE}) WHERE album_id IS NOT NULL
"""

NORMALIZE_TRACKS_SQL = f"""
SELECT DISTINCT track_id, track_name, album_id, duration_ms, popularity FROM ({_KEPT_SINGLE})
"""

NORMALIZE_PLAYS_SQL = f"SELECT DISTINCT listener_id, played_at, track_id FROM ({_KEPT_SINGLE})"

NEW_KEYS_SQL = f"""
SELECT DISTINCT artist_id FROM ({_KEPT_SINGLE}) k
WHERE artist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM artists a WHERE a.artist_id = k.artist_id)
"""

MATCH_KEYS_SQL = f"""
SELECT coalesce(s.track_id, b.track_id) AS track_id, s.track_id IS NOT NULL AS stored,
       b.track_id IS NOT NULL AS in_batch,
       CASE WHEN s.track_id IS NOT NULL AND b.track_id IS NOT NULL THEN 'updated'
            WHEN b.track_id IS NOT NULL THEN 'inserted' ELSE 'untouched' END AS label
FROM (SELECT DISTINCT track_id FROM tracks) s
FULL OUTER JOIN (SELECT DISTINCT track_id FROM ({_KEPT_SINGLE})) b USING (track_id)
"""

_ORDER = "ORDER BY batch_id, response_id, item_pos"

INSERT_IF_ABSENT_SQL = f"""
SELECT artist_id, artist_name FROM artists
UNION ALL
SELECT artist_id, artist_name FROM ({_KEPT_SINGLE}) k
WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists)
QUALIFY row_number() OVER (PARTITION BY artist_id {_ORDER}) = 1
"""


def _tracks_merge_sql(kept: str) -> str:
    return f"""
WITH b AS (
  SELECT track_id,
         first(album_id {_ORDER}) AS album_id, first(duration_ms {_ORDER}) AS duration_ms,
         last(track_name {_ORDER}) AS track_name, last(popularity {_ORDER}) AS popularity
  FROM ({kept}) GROUP BY track_id)
SELECT coalesce(s.track_id, b.track_id) AS track_id,
       CASE WHEN b.track_id IS NOT NULL THEN b.track_name ELSE s.track_name END AS track_name,
       CASE WHEN s.track_id IS NOT NULL THEN s.album_id ELSE b.album_id END AS album_id,
       CASE WHEN s.track_id IS NOT NULL THEN s.duration_ms ELSE b.duration_ms END AS duration_ms,
       CASE WHEN b.track_id IS NOT NULL THEN b.popularity ELSE s.popularity END AS popularity
FROM tracks s FULL OUTER JOIN b ON s.track_id = b.track_id
"""


UPSERT_COLUMNS_SQL = _tracks_merge_sql(_KEPT_SINGLE)

MERGE_ROW_COUNTS_SQL = f"""
WITH k AS ({_KEPT_SINGLE})
SELECT 'artists' AS table_name, count(DISTINCT artist_id) AS row_count FROM k
  WHERE artist_id NOT IN (SELECT artist_id FROM artists)
UNION ALL
SELECT 'albums', count(DISTINCT album_id) FROM k WHERE album_id NOT IN (SELECT album_id FROM albums)
UNION ALL
SELECT 'tracks', count(DISTINCT track_id) FROM k
UNION ALL
SELECT 'plays', count(*) FROM (SELECT DISTINCT listener_id, played_at FROM k) n
  WHERE NOT EXISTS (SELECT 1 FROM plays p WHERE p.listener_id = n.listener_id
                    AND timezone('UTC', p.played_at) = n.played_at)
"""

def load_audit_sql(kept: str) -> str:
    """Audit rows of one run over the given kept rows (DuckDB)."""
    return f"""
WITH k AS ({kept}),
c AS (SELECT
  (SELECT count(*) FROM k WHERE artist_id IS NOT NULL) AS na,
  (SELECT count(DISTINCT artist_id) FROM k WHERE artist_id NOT IN (SELECT artist_id FROM artists)) AS ia,
  (SELECT count(*) FROM k WHERE album_id IS NOT NULL) AS nb,
  (SELECT count(DISTINCT album_id) FROM k WHERE album_id NOT IN (SELECT album_id FROM albums)) AS ib,
  (SELECT count(*) FROM k) AS n,
  (SELECT count(DISTINCT track_id) FROM k) AS it,
  (SELECT count(*) FROM (SELECT DISTINCT listener_id, played_at FROM k) x
     WHERE NOT EXISTS (SELECT 1 FROM plays p WHERE p.listener_id = x.listener_id
                       AND timezone('UTC', p.played_at) = x.played_at)) AS ip)
SELECT 'ALL' AS table_name, 'START' AS status, 0::BIGINT AS row_count
UNION ALL SELECT 'artists', CASE WHEN na > 0 THEN 'SUCCESS' ELSE 'SKIP' END, CASE WHEN na > 0 THEN ia ELSE 0 END FROM c
UNION ALL SELECT 'albums', CASE WHEN nb > 0 THEN 'SUCCESS' ELSE 'SKIP' END, CASE WHEN nb > 0 THEN ib ELSE 0 END FROM c
UNION ALL SELECT 'tracks', CASE WHEN n > 0 THEN 'SUCCESS' ELSE 'SKIP' END, CASE WHEN n > 0 THEN it ELSE 0 END FROM c
UNION ALL SELECT 'plays', CASE WHEN n > 0 THEN 'SUCCESS' ELSE 'SKIP' END, CASE WHEN n > 0 THEN ip ELSE 0 END FROM c
UNION ALL SELECT 'ALL', 'SUCCESS', ip FROM c
"""


LOAD_AUDIT_SQL = load_audit_sql(_KEPT_SINGLE)

ONE_DAY_LOAD_SQL = load_audit_sql(kept_single_run_sql("2025-06-02", batch=1))

LOAD_REJECTS_SQL = f"""
SELECT batch_id, response_id, item_pos, listener_id,
       CASE WHEN played_at IS NULL THEN 'bad_played_at' ELSE 'no_track_id' END AS reason,
       played_at_text, track_name
FROM ({FIELDS_SQL}) WHERE played_at IS NULL OR track_id IS NULL
"""


def kept_all_batches_sql(fallback: bool = True) -> str:
    """Kept rows of every landed batch applied in order (DuckDB).

    A listener's stored maximum before batch b is the greatest of its stored
    maximum and the maxima of its earlier batches, counted from the first
    batch that held an item newer than that batch's look-back limit.
    ``fallback`` False drops the look-back: a listener without history has
    no limit at all.
    """
    fb = ("TIMESTAMP '2025-06-01' + batch_id * INTERVAL 1 DAY - INTERVAL 72 HOUR" if fallback
          else "TIMESTAMP '0001-01-01'")
    return f"""
  WITH flat AS ({FLATTEN_PLAYS_SQL}),
  pb AS (SELECT listener_id, batch_id, max(played_at) AS bmax FROM flat GROUP BY ALL),
  m0 AS (SELECT listener_id, max(timezone('UTC', played_at)) AS m0 FROM plays GROUP BY ALL),
  j AS (SELECT pb.*, m0.m0, {fb} AS fb FROM pb LEFT JOIN m0 USING (listener_id)),
  j2 AS (SELECT *, min(CASE WHEN bmax > fb THEN batch_id END) OVER (PARTITION BY listener_id) AS fa FROM j),
  j3 AS (SELECT *, CASE WHEN m0 IS NOT NULL OR batch_id >= fa THEN bmax END AS contrib FROM j2),
  j4 AS (SELECT *, max(contrib) OVER (PARTITION BY listener_id ORDER BY batch_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM j3),
  cur AS (SELECT listener_id, batch_id,
                 CASE WHEN m0 IS NULL AND prior IS NULL THEN fb
                      ELSE date_trunc('millisecond', greatest(coalesce(m0, prior), coalesce(prior, m0))
                                      - INTERVAL 30 MINUTE) END AS cursor FROM j4)
  SELECT flat.* FROM flat JOIN cur USING (listener_id, batch_id) WHERE flat.played_at > cur.cursor
"""


_KEPT_ALL = kept_all_batches_sql()


def _first_arrival_new_plays(kept: str) -> str:
    return f"""
  SELECT listener_id, played_at, track_id FROM ({kept}) k
  WHERE NOT EXISTS (SELECT 1 FROM plays p WHERE p.listener_id = k.listener_id
                    AND timezone('UTC', p.played_at) = k.played_at)
  QUALIFY row_number() OVER (PARTITION BY listener_id, played_at {_ORDER}) = 1
"""


INGEST_PLAYS_STATE_SQL = f"""
SELECT listener_id, timezone('UTC', played_at) AS played_at, track_id FROM plays
UNION ALL
{_first_arrival_new_plays(_KEPT_ALL)}
"""

INGEST_ARTISTS_STATE_SQL = f"""
SELECT artist_id, artist_name FROM artists
UNION ALL
SELECT artist_id, artist_name FROM ({_KEPT_ALL}) k
WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists)
QUALIFY row_number() OVER (PARTITION BY artist_id {_ORDER}) = 1
"""

INGEST_ALBUMS_STATE_SQL = f"""
SELECT * FROM albums
UNION ALL
SELECT album_id, album_name, album_type, album_release_date, album_release_date_precision, artist_id
FROM ({_KEPT_ALL}) k
WHERE album_id IS NOT NULL AND album_id NOT IN (SELECT album_id FROM albums)
QUALIFY row_number() OVER (PARTITION BY album_id {_ORDER}) = 1
"""

INGEST_TRACKS_STATE_SQL = _tracks_merge_sql(_KEPT_ALL)

FIRST_LOAD_SQL = f"""
SELECT listener_id, played_at, track_id FROM ({FLATTEN_PLAYS_SQL}) f
WHERE batch_id = 1 AND played_at > TIMESTAMP '2025-05-30'
QUALIFY row_number() OVER (PARTITION BY listener_id, played_at {_ORDER}) = 1
"""

STREAM_LATE_PLAYS_SQL = _first_arrival_new_plays(kept_all_batches_sql(fallback=False))
