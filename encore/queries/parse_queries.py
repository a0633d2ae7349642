"""Item parsing queries: timestamps, release dates, primary artists,
flattening, quarantine and binding to the tracks table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import parse_played_at as parse_ts
from encore.functions import parse_release_date as parse_date
from encore.functions import primary_artist as first_artist
from encore.operators import flatten as ops
from encore.plans.ingest import quarantine
from encore.queries.common import responses, tables
from encore.session import new_work_dir
from encore.sources.landed import distinct_responses, landed_items
from encore.sources.store import TableStore


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_items(distinct_responses(responses(spark, tables_dir)))


def parse_played_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _items(spark, tables_dir).select(
        "response_id", "item_pos", F.col("item.played_at").alias("played_at_text"),
        parse_ts(F.col("item.played_at")).alias("played_at"))


def parse_release_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = landed_items(responses(spark, tables_dir))
    texts = (items.select(F.col("item.track.album.release_date").alias("release_date_text"))
             .filter(F.col("release_date_text").isNotNull()).distinct())
    return texts.select("release_date_text", parse_date("release_date_text").alias("release_date"))


def primary_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    artist = first_artist(F.col("item.track.artists"))
    return (_items(spark, tables_dir).filter(F.col("item.track").isNotNull())
            .select("response_id", "item_pos", artist.getField("id").alias("artist_id"),
                    artist.getField("name").alias("artist_name")))


def flatten_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.flatten_plays(responses(spark, tables_dir))


def reject_bad_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the bad items of every landed response and read the
    quarantine table back."""
    store = TableStore(spark, new_work_dir(spark, "quarantine"))
    quarantine(store, ops.reject_bad_items(responses(spark, tables_dir)), None)
    return store.read("rejects").drop("batch_id")


def conform_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = tables(spark, tables_dir)["tracks"].schema
    return ops.conform_to_table(flatten_plays(spark, tables_dir), target)


# --------------------------------------------------------------------- SQL
# Items of each distinct response, with a 0-based position.
ITEMS_SQL = """
SELECT r.response_id, r.batch_id, r.listener_id, i.pos - 1 AS item_pos, i.item
FROM (SELECT DISTINCT ON (response_id) * FROM play_responses) r,
     LATERAL (SELECT unnest(r.items) AS item, generate_subscripts(r.items, 1) AS pos) i
"""

PLAYED_AT_SHAPE = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})"


def played_at_sql(col: str) -> str:
    """DuckDB expression: ISO text to a UTC timestamp, NULL for other shapes."""
    return (f"CASE WHEN regexp_full_match({col}, '{PLAYED_AT_SHAPE}') "
            f"THEN timezone('UTC', try_cast({col} AS TIMESTAMPTZ)) END")


def release_date_sql(col: str) -> str:
    """DuckDB expression: release text to a date by its own shape."""
    return (f"CASE WHEN {col} LIKE '0000%' THEN NULL "
            f"WHEN regexp_full_match({col}, '[0-9]{{4}}') THEN try_cast({col} || '-01-01' AS DATE) "
            f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}') THEN try_cast({col} || '-01' AS DATE) "
            f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({col} AS DATE) END")


PARSE_PLAYED_AT_SQL = f"""
SELECT response_id, CAST(item_pos AS INTEGER) AS item_pos, item.played_at AS played_at_text,
       {played_at_sql('item.played_at')} AS played_at
FROM ({ITEMS_SQL})
"""

PARSE_RELEASE_DATE_SQL = f"""
SELECT release_date_text, {release_date_sql('release_date_text')} AS release_date
FROM (SELECT DISTINCT i.item.track.album.release_date AS release_date_text FROM ({ITEMS_SQL}) i
      WHERE i.item.track.album.release_date IS NOT NULL)
"""

PRIMARY_ARTIST_SQL = f"""
SELECT response_id, CAST(item_pos AS INTEGER) AS item_pos,
       item.track.artists[1].id AS artist_id, item.track.artists[1].name AS artist_name
FROM ({ITEMS_SQL}) WHERE item.track IS NOT NULL
"""

FIELDS_SQL = f"""
SELECT listener_id, batch_id, response_id, CAST(item_pos AS INTEGER) AS item_pos,
       {played_at_sql('item.played_at')} AS played_at,
       item.played_at AS played_at_text,
       item.track.id AS track_id, item.track.name AS track_name,
       item.track.artists[1].id AS artist_id, item.track.artists[1].name AS artist_name,
       item.track.album.id AS album_id, item.track.album.name AS album_name,
       item.track.album.album_type AS album_type,
       {release_date_sql('item.track.album.release_date')} AS album_release_date,
       item.track.album.release_date_precision AS album_release_date_precision,
       item.track.duration_ms AS duration_ms, item.track.popularity AS popularity
FROM ({ITEMS_SQL})
"""

FLAT_COLUMNS = ", ".join(schemas.FLAT_PLAYS.fieldNames())

FLATTEN_PLAYS_SQL = f"""
SELECT {FLAT_COLUMNS} FROM ({FIELDS_SQL}) WHERE played_at IS NOT NULL AND track_id IS NOT NULL
"""

REJECT_BAD_ITEMS_SQL = f"""
SELECT response_id, item_pos, listener_id,
       CASE WHEN played_at IS NULL THEN 'bad_played_at' ELSE 'no_track_id' END AS reason,
       played_at_text, track_name
FROM ({FIELDS_SQL}) WHERE played_at IS NULL OR track_id IS NULL
"""

CONFORM_TO_TABLE_SQL = f"""
SELECT track_id, track_name, album_id, duration_ms, popularity FROM ({FLATTEN_PLAYS_SQL})
"""
