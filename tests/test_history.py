"""Backfill, new songs and sessions on a few plays, with results worked out by hand."""

import datetime as dt

import pytest

from encore import schemas
from encore.operators.new_songs import new_songs
from encore.operators.sessions import listening_sessions
from encore.operators.track_history import track_history
from encore.plans.ingest import run_ingest
from encore.plans.recover import recover_late_plays
from encore.queries import history_queries as hq
from encore.session import new_work_dir
from encore.sources.store import TableStore
from tests.builders import item, responses_frame
from tests.oracle import compare, duck_connection

QUERIES = {
    "recover_late_plays": (hq.recover_late_plays, hq.RECOVER_LATE_PLAYS_SQL),
    "refresh_fact_rows": (hq.refresh_fact_rows, hq.REFRESH_FACT_ROWS_SQL),
    "listening_sessions": (hq.listening_sessions, hq.LISTENING_SESSIONS_SQL),
    "artist_credits": (hq.artist_credits, hq.ARTIST_CREDITS_SQL),
    "new_songs": (hq.new_songs, hq.NEW_SONGS_SQL),
    "track_history": (hq.track_history, hq.TRACK_HISTORY_SQL),
}


@pytest.mark.parametrize("name", QUERIES)
def test_odd_rows(spark, odd_dir, name):
    query, sql = QUERIES[name]
    problem = compare(query(spark, odd_dir), duck_connection(odd_dir), sql)
    assert problem is None, problem


def _at(text):
    return dt.datetime.fromisoformat(text)


def test_late_plays_and_new_songs(spark):
    """Made up: plays of listener 7 that land after a later one."""
    def play(at, track, artist="a"):
        return item(at, track, track.upper(), [(artist, artist)], "b-" + track, "2020", 60_000, 5)

    store = TableStore(spark, new_work_dir(spark, "late"))
    now = dt.datetime(2025, 6, 3, tzinfo=dt.timezone.utc)
    day_one = responses_frame(spark, [(1, 1, 7, now, [play("2025-06-02T20:00:00.400Z", "t")])])
    store.create_missing()
    store.ensure_first_heard()
    run_ingest(store, day_one, now, batch_id=1)
    late = responses_frame(spark, [
        (2, 2, 7, now, [play("2025-06-02T19:00:00Z", "t"), play("2025-06-02T20:00:00Z", "x"), play("2025-05-31T12:00:00Z", "u", "new"),
                        play("2025-05-31T12:00:00.900Z", "v"), play("2025-06-01T08:00:00Z", "t")])])
    run_ingest(store, late.where("false"), now, batch_id=2)
    assert store.read("plays").count() == 1
    landed = day_one.unionByName(late)      # the play of x shares its second with the stored one
    added = {tuple(x) for x in recover_late_plays(store, landed).collect()}
    assert added == {(7, _at("2025-05-31T12:00:00"), "u"), (7, _at("2025-06-01T08:00:00"), "t"), (7, _at("2025-06-02T19:00:00"), "t")}
    assert {x.artist_id for x in store.read("artists").collect()} == {"a", "new"}
    assert {x.track_id for x in store.read("tracks").collect()} == {"t", "u"}
    assert recover_late_plays(store, landed).count() == 0 and store.read("plays").count() == 4

    def songs(start, end):
        return [tuple(x) for x in new_songs(store.read("plays"), store.read("tracks"), store.read("first_heard"),
                                            dt.date.fromisoformat(start), dt.date.fromisoformat(end)).collect()]

    # 19:00 and 20:00 UTC on 2 June are 3 June in local time, and t was heard on 1 June.
    assert songs("2025-06-03", "2025-06-03") == [(7, 1, 0, 2, 2 / 1440)]
    assert songs("2025-05-31", "2025-06-01") == [(7, 2, 2, 2, 2 / 2880)]
    assert songs("2025-07-01", "2025-07-01") == []


def test_sessions_cross_midnight(spark):
    plays = [(1, _at("2025-06-01T23:50:00"), "long"), (1, _at("2025-06-01T23:55:00"), "long"), (1, _at("2025-06-02T00:35:00"), None),
             (1, _at("2025-06-02T01:05:00"), "long"), (1, _at("2025-06-02T01:45:00.000001"), "odd"), (2, _at("2025-06-01T00:00:00"), "none")]
    tracks = [("long", "L", "b", 600_000, 1), ("odd", "O", "b", -5, 1)]
    got = listening_sessions(spark.createDataFrame(plays, schemas.PLAYS), spark.createDataFrame(tracks, schemas.TRACKS)).collect()
    assert {tuple(x) for x in got} == {
        # The first play is cut short by the second; 30 minutes of pause still continue a session.
        (1, _at("2025-06-01T23:50:00"), _at("2025-06-02T01:15:00"), 4, 1500.0),
        (1, _at("2025-06-02T01:45:00.000001"), _at("2025-06-02T01:45:00.000001"), 1, 0.0),
        (2, _at("2025-06-01T00:00:00"), _at("2025-06-01T00:00:00"), 1, 0.0)}


def test_track_history_over_daily_runs(spark):
    """Made up: a track that is renamed and takes its old name again."""
    store = TableStore(spark, new_work_dir(spark, "names"))
    store.create_missing()
    store.ensure_track_values()
    for day, name in enumerate(["Old", "Old", "New", "Old"], start=1):
        now = dt.datetime(2025, 6, 1 + day, tzinfo=dt.timezone.utc)
        played = item(f"2025-06-0{day}T20:00:00.000Z", "t", name, [("a", "A")], "b", "2020", 60_000, 5)
        run_ingest(store, responses_frame(spark, [(day, day, 7, now, [played])]), now, batch_id=day)
    got = sorted(tuple(r) for r in track_history(store.read("track_values")).collect())
    assert got == [("t", 1, 3, "Old", 5), ("t", 3, 4, "New", 5), ("t", 4, None, "Old", 5)]
