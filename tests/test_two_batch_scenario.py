"""A hand-computed two-batch load of one listener, then reports on it.

Items are made up for the test.  The tables start empty; batch 1 runs at
2024-01-08T00:00Z, so its cursor is the 72-hour look-back, 2024-01-05 00:00.
Batch 2's cursor is the stored maximum (2024-01-07 17:00) minus 30 minutes.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from encore.operators import report as ops
from encore.operators.fact import play_fact
from encore.plans.ingest import replay_ingest, run_ingest
from encore.sources.store import TableStore
from tests.builders import item, responses_frame

UTC = dt.timezone.utc
L = 1


def batch1_items():
    return [
        item("2024-01-07T17:00:00Z", "t1", "Song A", [("a1", "A1"), ("a2", "A2")], "b1", "2020-05-17", 90000, 50),
        item("2024-01-06T10:00:00Z", "t2", "Song B", [("a2", "A2")], "b1", "2020-05-17", 60000, 40),
        item("2024-01-06T10:00:00Z", "t2", "Song B", [("a2", "A2")], "b1", "2020-05-17", 60000, 40),
        item("2024-01-05T17:00:00Z", "t3", "Song A", [("a3", "A3")], "b2", "1999", 30000, 10),
        item("2024-01-05T00:00:00Z", "t4", "Song D", [("a4", "A4")], "b4", "2001", 10000, 5),
    ]


def batch2_items():
    return [
        item("2024-01-08T03:00:00Z", "t1", "Song A v2", [("a1", "Renamed")], "b1", "2020-05-17", 99999, 60),
        item("2024-01-07T17:00:00Z", "t1", "Song A v2", [("a1", "Renamed")], "b1", "2020-05-17", 99999, 60),
        item("2024-01-07T16:45:00Z", "t5", "Song C", [("a3", "A3")], "b3", "2011-03", 120000, 20),
        item("2024-01-07T16:00:00Z", "t2", "Song B", [("a2", "A2")], "b1", "2020-05-17", 60000, 41),
    ]


def fetched(day):
    return dt.datetime(2024, 1, day, tzinfo=UTC)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("scenario-store")))
    b1 = responses_frame(spark, [(1, 1, L, fetched(8), batch1_items())])
    b2 = responses_frame(spark, [(2, 2, L, fetched(9), batch2_items())])
    r1 = run_ingest(store, b1, dt.datetime(2024, 1, 8, tzinfo=UTC), batch_id=1)
    r2 = run_ingest(store, b2, dt.datetime(2024, 1, 9, tzinfo=UTC), batch_id=2)
    return store, r1, r2, b1.unionByName(b2)


def test_run_counts(loaded):
    _, r1, r2, _ = loaded
    assert r1.audit == [("artists", "SUCCESS", 3), ("albums", "SUCCESS", 2), ("tracks", "SUCCESS", 3),
                        ("plays", "SUCCESS", 3), ("ALL", "SUCCESS", 3)]
    assert r2.audit == [("artists", "SUCCESS", 0), ("albums", "SUCCESS", 1), ("tracks", "SUCCESS", 2),
                        ("plays", "SUCCESS", 2), ("ALL", "SUCCESS", 2)]


def test_tables_after_two_runs(loaded):
    store, *_ = loaded
    artists = {r.artist_id: r.artist_name for r in store.read("artists").collect()}
    assert artists == {"a1": "A1", "a2": "A2", "a3": "A3"}
    albums = {r.album_id: r for r in store.read("albums").collect()}
    assert set(albums) == {"b1", "b2", "b3"}
    assert albums["b1"].artist_id == "a1"
    assert albums["b2"].album_release_date == dt.date(1999, 1, 1)
    assert albums["b3"].album_release_date == dt.date(2011, 3, 1)
    tracks = {r.track_id: r for r in store.read("tracks").collect()}
    assert set(tracks) == {"t1", "t2", "t3", "t5"}
    assert (tracks["t1"].track_name, tracks["t1"].popularity, tracks["t1"].duration_ms) == ("Song A v2", 60, 90000)
    assert tracks["t2"].popularity == 40
    plays = sorted((r.played_at, r.track_id) for r in store.read("plays").collect())
    assert [p[1] for p in plays] == ["t3", "t2", "t5", "t1", "t1"]


def test_audit_table_rows(loaded):
    store, *_ = loaded
    audit = store.read("load_audit").orderBy("batch_id", "seq").collect()
    assert [(a.batch_id, a.table_name, a.status) for a in audit][:2] == [(1, "ALL", "START"), (1, "artists", "SUCCESS")]
    assert len(audit) == 12
    assert all(a.message and a.created_at for a in audit)


def test_rerun_of_finished_batch_changes_nothing(spark, loaded):
    store, _, _, _ = loaded
    before = sorted(store.read("plays").collect())
    b2 = responses_frame(spark, [(2, 2, L, fetched(9), batch2_items())])
    again = run_ingest(store, b2, dt.datetime(2024, 1, 9, tzinfo=UTC), batch_id=2)
    assert again.skipped
    forced = run_ingest(store, b2, dt.datetime(2024, 1, 9, tzinfo=UTC), batch_id=2, skip_finished=False)
    assert forced.plays_inserted == 0
    assert sorted(store.read("plays").collect()) == before


def test_replay_equals_two_runs(spark, loaded):
    store, _, _, both = loaded
    empty = {n: spark.createDataFrame([], store.schema(n)) for n in ("artists", "albums", "tracks", "plays")}
    plan = replay_ingest(both, empty, dt.datetime(2024, 1, 7, tzinfo=UTC))
    assert sorted(plan.new_plays.drop("first_arrival").collect()) == sorted(store.read("plays").collect())
    assert sorted(plan.new_artists.drop("first_arrival").collect()) == sorted(store.read("artists").collect())
    assert sorted(plan.new_albums.drop("first_arrival").collect()) == sorted(store.read("albums").collect())
    assert sorted(plan.tracks.drop("label").collect()) == sorted(store.read("tracks").collect())
    audit = [(r.batch_id, r.table_name, r.status, r.row_count)
             for r in plan.audit.orderBy("batch_id", "seq").collect()]
    assert audit[:6] == [(1, "ALL", "START", 0), (1, "artists", "SUCCESS", 3), (1, "albums", "SUCCESS", 2),
                         (1, "tracks", "SUCCESS", 3), (1, "plays", "SUCCESS", 3), (1, "ALL", "SUCCESS", 3)]
    assert audit[6:] == [(2, "ALL", "START", 0), (2, "artists", "SUCCESS", 0), (2, "albums", "SUCCESS", 1),
                         (2, "tracks", "SUCCESS", 2), (2, "plays", "SUCCESS", 2), (2, "ALL", "SUCCESS", 2)]


def test_fact_after_two_runs(loaded):
    store, *_ = loaded
    fact = play_fact(store.read("plays"), store.read("tracks"), store.read("albums"), store.read("artists"))
    rows = fact.orderBy(F.col("played_at").desc()).collect()
    got = [(r.played_at, r.track_id, r.track_name, r.duration_ms, r.popularity, r.album_release_date,
            r.artist_name, r.played_dayofweek, r.played_daytype) for r in rows]
    assert got == [
        (dt.datetime(2024, 1, 8, 10), "t1", "Song A v2", 90000, 60, dt.date(2020, 5, 17), "A1", 1, "Weekday"),
        (dt.datetime(2024, 1, 8, 0), "t1", "Song A v2", 90000, 60, dt.date(2020, 5, 17), "A1", 1, "Weekday"),
        (dt.datetime(2024, 1, 7, 23, 45), "t5", "Song C", 120000, 20, dt.date(2011, 3, 1), "A3", 0, "Weekend"),
        (dt.datetime(2024, 1, 6, 17), "t2", "Song B", 60000, 40, dt.date(2020, 5, 17), "A1", 6, "Weekend"),
        (dt.datetime(2024, 1, 6, 0), "t3", "Song A", 30000, 10, dt.date(1999, 1, 1), "A3", 6, "Weekend"),
    ]


@pytest.mark.parametrize("start,end,prev,minutes,prev_minutes,label,tracks,artists,top_track,top_artists", [
    (7, 8, 5, 5, 2, "150.0%", (2, 2), (2, 2), ("t1", 2), [("A1", 2)]),
    (6, 8, 3, 6, 0, "0.0%", (4, 0), (2, 0), ("t1", 2), [("A1", 3)]),
    (6, 7, 4, 4, 0, "0.0%", (3, 0), (2, 0), ("t2", 1), [("A3", 2)]),
    (8, 8, 7, 3, 2, "50.0%", (1, 1), (1, 1), ("t1", 2), [("A1", 2)]),
])
def test_reports(loaded, start, end, prev, minutes, prev_minutes, label, tracks, artists, top_track, top_artists):
    store, *_ = loaded
    s, e = dt.date(2024, 1, start), dt.date(2024, 1, end)
    assert ops.previous_period_start(s, e) == dt.date(2024, 1, prev)
    t = {n: store.read(n) for n in ("plays", "tracks", "albums", "artists")}
    fact = ops.fact_for_dates(t["plays"], t["tracks"], t["albums"], t["artists"],
                              ops.previous_period_start(s, e), e)
    k = ops.period_kpis(ops.tag_periods(fact, s, e)).first()
    assert (k.minutes, k.prev_minutes) == (minutes, prev_minutes)
    assert ops.kpi_labels(ops.period_kpis(ops.tag_periods(fact, s, e))).first().minutes_label == label
    assert (k.tracks, k.prev_tracks) == tracks
    assert (k.artists, k.prev_artists) == artists
    current = ops.filter_period(fact, s, e)
    best = ops.top_one(ops.plays_by_track(current), "track_id", "track_name").first()
    assert (best.track_id, best.plays) == top_track
    tied = sorted((r.artist_name, r.plays) for r in ops.tied_leaders(ops.plays_by_artist(current)).collect())
    assert tied == top_artists
    cells = ops.activity_heatmap(current).collect()
    assert sum(c.plays for c in cells) == current.count()
