"""Each named query against its SQL statement, run by DuckDB over the same
tables, on the smallest scale and on the copy with nulls and repeats."""

import pytest

from encore.queries import fact_queries as fq
from encore.queries import ingest_queries as iq
from encore.queries import parse_queries as pq
from encore.queries import report_queries as rq
from tests.oracle import compare, duck_connection

CASES = {
    "play_fact": (fq.play_fact, fq.PLAY_FACT_SQL),
    "materialize_fact": (fq.materialize_fact, fq.MATERIALIZE_FACT_SQL),
    "scan_fact": (fq.scan_fact, fq.SCAN_FACT_SQL),
    "join_tracks": (fq.join_tracks, fq.JOIN_TRACKS_SQL),
    "join_albums": (fq.join_albums, fq.JOIN_ALBUMS_SQL),
    "join_artists": (fq.join_artists, fq.JOIN_ARTISTS_SQL),
    "to_local_time": (fq.to_local_time, fq.TO_LOCAL_TIME_SQL),
    "calendar_parts": (fq.calendar_parts_query, fq.CALENDAR_PARTS_SQL),
    "day_type": (fq.day_type_query, fq.DAY_TYPE_SQL),
    "played_date": (fq.played_date, fq.PLAYED_DATE_SQL),
    "epoch_millis": (fq.epoch_millis_query, fq.EPOCH_MILLIS_SQL),
    "ingest_plays_state": (iq.ingest_plays_state, iq.INGEST_PLAYS_STATE_SQL),
    "ingest_artists_state": (iq.ingest_artists_state, iq.INGEST_ARTISTS_STATE_SQL),
    "ingest_albums_state": (iq.ingest_albums_state, iq.INGEST_ALBUMS_STATE_SQL),
    "ingest_tracks_state": (iq.ingest_tracks_state, iq.INGEST_TRACKS_STATE_SQL),
    "first_load": (iq.first_load, iq.FIRST_LOAD_SQL),
    "one_day_load": (iq.one_day_load, iq.ONE_DAY_LOAD_SQL),
    "load_rejects": (iq.load_rejects, iq.LOAD_REJECTS_SQL),
    "ingest_cursor": (iq.ingest_cursor, iq.INGEST_CURSOR_SQL),
    "filter_after_cursor": (iq.filter_after_cursor, iq.FILTER_AFTER_CURSOR_SQL),
    "normalize_artists": (iq.normalize_artists, iq.NORMALIZE_ARTISTS_SQL),
    "normalize_albums": (iq.normalize_albums, iq.NORMALIZE_ALBUMS_SQL),
    "normalize_tracks": (iq.normalize_tracks, iq.NORMALIZE_TRACKS_SQL),
    "normalize_plays": (iq.normalize_plays, iq.NORMALIZE_PLAYS_SQL),
    "new_keys": (iq.new_keys, iq.NEW_KEYS_SQL),
    "match_keys": (iq.match_keys, iq.MATCH_KEYS_SQL),
    "insert_if_absent": (iq.insert_if_absent, iq.INSERT_IF_ABSENT_SQL),
    "upsert_columns": (iq.upsert_columns, iq.UPSERT_COLUMNS_SQL),
    "merge_row_counts": (iq.merge_row_counts, iq.MERGE_ROW_COUNTS_SQL),
    "load_audit": (iq.load_audit, iq.LOAD_AUDIT_SQL),
    "parse_played_at": (pq.parse_played_at, pq.PARSE_PLAYED_AT_SQL),
    "parse_release_date": (pq.parse_release_date, pq.PARSE_RELEASE_DATE_SQL),
    "primary_artist": (pq.primary_artist, pq.PRIMARY_ARTIST_SQL),
    "flatten_plays": (pq.flatten_plays, pq.FLATTEN_PLAYS_SQL),
    "reject_bad_items": (pq.reject_bad_items, pq.REJECT_BAD_ITEMS_SQL),
    "conform_to_table": (pq.conform_to_table, pq.CONFORM_TO_TABLE_SQL),
    "period_kpis": (rq.period_kpis, rq.PERIOD_KPIS_SQL),
    "relative_change": (rq.relative_change_query, rq.RELATIVE_CHANGE_SQL),
    "percent_label": (rq.percent_label, rq.PERCENT_LABEL_SQL),
    "activity_heatmap": (rq.activity_heatmap, rq.ACTIVITY_HEATMAP_SQL),
    "period_detail": (rq.period_detail, rq.PERIOD_DETAIL_SQL),
    "filter_period": (rq.filter_period, rq.FILTER_PERIOD_SQL),
    "filter_previous_period": (rq.filter_previous_period, rq.FILTER_PREVIOUS_PERIOD_SQL),
    "period_has_activity": (rq.period_has_activity, rq.PERIOD_HAS_ACTIVITY_SQL),
    "period_bounds": (rq.period_bounds, rq.PERIOD_BOUNDS_SQL),
    "minutes_listened": (rq.minutes_listened, rq.MINUTES_LISTENED_SQL),
    "ms_to_minutes": (rq.ms_to_minutes_query, rq.MS_TO_MINUTES_SQL),
    "distinct_artists": (rq.distinct_artists, rq.DISTINCT_ARTISTS_SQL),
    "distinct_tracks": (rq.distinct_tracks, rq.DISTINCT_TRACKS_SQL),
    "plays_by_artist": (rq.plays_by_artist, rq.PLAYS_BY_ARTIST_SQL),
    "plays_by_track": (rq.plays_by_track, rq.PLAYS_BY_TRACK_SQL),
    "max_plays": (rq.max_plays, rq.MAX_PLAYS_SQL),
    "top_tracks_tied": (rq.top_tracks_tied, rq.TOP_TRACKS_TIED_SQL),
    "top_track": (rq.top_track, rq.TOP_TRACK_SQL),
    "top5_tracks": (rq.top5_tracks, rq.TOP5_TRACKS_SQL),
    "top_artists_tied": (rq.top_artists_tied, rq.TOP_ARTISTS_TIED_SQL),
    "top5_artists": (rq.top5_artists, rq.TOP5_ARTISTS_SQL),
}

ORDERED = {"top5_tracks", "top5_artists", "activity_heatmap", "one_day_load"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_scale(spark, small_dir, name):
    query, sql = CASES[name]
    problem = compare(query(spark, small_dir), duck_connection(small_dir), sql, ordered=name in ORDERED)
    assert problem is None, problem


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd_dir, name):
    query, sql = CASES[name]
    problem = compare(query(spark, odd_dir), duck_connection(odd_dir), sql, ordered=name in ORDERED)
    assert problem is None, problem
