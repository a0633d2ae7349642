"""Merge rules, quarantine and the pruned cursor, on small made-up batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import cursor as cur
from encore.operators import merge as mg
from encore.operators.flatten import flatten_plays, reject_bad_items
from encore.operators.normalize import TRACK_COLUMNS
from encore.plans.ingest import merge_tracks, run_ingest
from encore.sources.store import TableStore
from tests.builders import item, responses_frame

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 6, 2, tzinfo=UTC)


def flat_rows(spark, items, listener=7, batch=1, response=10):
    resp = responses_frame(spark, [(response, batch, listener, T0, items)])
    return flatten_plays(resp)


def test_quarantine_covers_every_item(spark):
    items = [
        item("2025-06-01T10:00:00Z", "t1", "A", [("a1", "X")], "b1", "2020", 1000, 1),
        item("2025-06-31T10:00:00Z", "t2", "B", [("a1", "X")], "b1", "2020", 1000, 1),
        item("2025-06-01T11:00:00Z", None, "Local file", [], None, None, 1000, None),
        item("2025-06-01T12:00:00Z", ..., None, None, None, None, None, None),
        item(None, "t3", "C", None, "b2", "junk", None, None),
    ]
    resp = responses_frame(spark, [(1, 1, 7, T0, items), (1, 1, 7, T0, items), (2, 1, 8, T0, []),
                                   (3, 1, 9, T0, None)])
    ok = flatten_plays(resp).collect()
    bad = {(r.item_pos, r.reason, r.track_name) for r in reject_bad_items(resp).collect()}
    assert [(r.response_id, r.item_pos) for r in ok] == [(1, 0)]
    assert bad == {(1, "bad_played_at", "B"), (2, "no_track_id", "Local file"),
                   (3, "no_track_id", None), (4, "bad_played_at", "C")}


def test_empty_artist_array_gives_null_artist(spark):
    flat = flat_rows(spark, [item("2025-06-01T10:00:00Z", "t1", "A", [], "b1", "2020", 1000, 1),
                             item("2025-06-01T11:00:00Z", "t2", "B", None, "b1", "2020", 1000, 1)])
    assert [r.artist_id for r in flat.collect()] == [None, None]
    stored = spark.createDataFrame([], schemas.ARTISTS)
    assert mg.insert_if_absent(flat, stored, ["artist_id"], ["artist_name"]).count() == 0


def test_upsert_last_arrival_wins_and_null_overwrites(spark):
    items = [
        item("2025-06-01T10:00:00Z", "t1", "First", [("a", "A")], "b1", "2020", 1000, 30),
        item("2025-06-01T11:00:00Z", "t1", "Second", [("a", "A")], "b9", "2020", 2000, 40),
        item("2025-06-01T12:00:00Z", "t2", "New", [("a", "A")], "b2", "2020", 3000, None),
        item("2025-06-01T13:00:00Z", "t3", "Stored", [("a", "A")], "b3", "2020", 5000, None),
    ]
    flat = flat_rows(spark, items)
    stored = spark.createDataFrame([("t1", "Old", "b0", 999, 10), ("t3", "Stored", "b3", 5000, 77),
                                    ("t4", "Other", "b4", 1, 1)], schemas.TRACKS)
    merged = {r.track_id: r for r in
              mg.upsert_columns(flat, stored, ["track_id"], ["track_name", "popularity"], TRACK_COLUMNS).collect()}
    assert (merged["t1"].track_name, merged["t1"].popularity, merged["t1"].album_id, merged["t1"].duration_ms) == \
        ("Second", 40, "b0", 999)
    assert merged["t1"].label == "updated"
    assert merged["t3"].popularity is None and merged["t3"].label == "updated"
    assert (merged["t2"].album_id, merged["t2"].label) == ("b2", "inserted")
    assert merged["t4"].label == "untouched"
    labels = {r.track_id: (r.stored, r.in_batch, r.label) for r in mg.match_keys(flat, stored, ["track_id"]).collect()}
    assert labels == {"t1": (True, True, "updated"), "t2": (False, True, "inserted"),
                      "t3": (True, True, "updated"), "t4": (True, False, "untouched")}


def test_insert_if_absent_first_arrival_and_idempotent(spark):
    items = [
        item("2025-06-01T10:00:00Z", "t1", "A", [("a1", "Name one")], "b1", "2020", 1000, 1),
        item("2025-06-01T10:00:00Z", "t2", "B", [("a1", "Name two")], "b1", "2020", 1000, 1),
    ]
    flat = flat_rows(spark, items)
    stored_plays = spark.createDataFrame([], schemas.PLAYS)
    new = mg.insert_if_absent(flat, stored_plays, ["listener_id", "played_at"], ["track_id"]).collect()
    assert [(r.track_id) for r in new] == ["t1"]
    artists = mg.insert_if_absent(flat, spark.createDataFrame([], schemas.ARTISTS), ["artist_id"], ["artist_name"])
    assert [(r.artist_id, r.artist_name) for r in artists.collect()] == [("a1", "Name one")]
    stored = spark.createDataFrame([("a1", "Stored name")], schemas.ARTISTS)
    assert mg.insert_if_absent(flat, stored, ["artist_id"], ["artist_name"]).count() == 0
    assert [r.artist_id for r in mg.new_keys(flat, stored, ["artist_id"]).collect()] == []


def _ts(s):
    return dt.datetime.fromisoformat(s.replace("Z", "+00:00"))


CURSOR_NOW = dt.datetime(2025, 6, 10, tzinfo=UTC)


def _cursor_case(spark):
    """Stored plays and one landed batch covering every cursor case."""
    now = CURSOR_NOW
    stored = [
        (1, _ts("2025-06-09T20:00:00Z"), "s"),   # recent history
        (2, _ts("2025-05-01T08:00:00Z"), "s"),   # old history only
        (4, _ts("2025-06-09T23:00:00Z"), "s"),   # recent, with an item equal to its cursor
        (5, _ts("2025-06-09T19:59:00Z"), "s"),   # just under the recent horizon
    ]
    batch_items = {
        1: ["2025-06-09T19:31:00Z", "2025-06-09T19:30:00Z", "2025-06-09T21:00:00Z"],
        2: ["2025-06-01T00:00:00Z", "2025-06-09T12:00:00Z"],
        3: ["2025-06-01T00:00:00Z", "2025-06-09T12:00:00Z", "2025-06-07T00:00:00Z"],
        4: ["2025-06-09T22:30:00Z", "2025-06-09T22:30:00.001Z"],
        5: ["2025-06-09T19:30:00Z", "2025-06-09T19:29:00Z"],
    }
    rows = []
    for i, (listener, times) in enumerate(sorted(batch_items.items())):
        its = [item(t, f"t{listener}{j}", "N", [("a", "A")], "b", "2020", 1, 1) for j, t in enumerate(times)]
        rows.append((100 + i, 1, listener, now, its))
    flat = flatten_plays(responses_frame(spark, rows))
    plays = spark.createDataFrame(stored, schemas.PLAYS)
    return rows, flat, plays


def test_stored_latest_plays_give_the_same_cursor(spark, tmp_path):
    rows, flat, plays = _cursor_case(spark)
    full = cur.filter_after_cursor(flat, cur.ingest_cursor(flat.select("listener_id"), plays, CURSOR_NOW))
    want = {(r.listener_id, r.played_at) for r in full.collect()}
    assert (3, dt.datetime(2025, 6, 7, 0, 0)) not in want and (2, dt.datetime(2025, 6, 1)) in want

    store = TableStore(spark, str(tmp_path / "store"))
    store.create_missing()
    store.append("plays", plays)
    run_ingest(store, responses_frame(spark, rows), CURSOR_NOW, batch_id=1)
    assert {(r.listener_id, r.played_at) for r in store.read("plays").collect() if r.track_id != "s"} == want


def test_latest_plays_stay_in_step_with_plays(spark, tmp_path):
    rows, _, plays = _cursor_case(spark)
    store = TableStore(spark, str(tmp_path / "store"))
    store.create_missing()
    store.append("plays", plays)

    def stop(_batch):
        raise RuntimeError("stopped before plays")

    with pytest.raises(RuntimeError, match="stopped"):
        run_ingest(store, responses_frame(spark, rows), CURSOR_NOW, batch_id=1, before_plays=stop)
    stored = {r.listener_id for r in store.read("latest_plays").collect()}
    assert stored == {1, 2, 4, 5}      # listener 3 has no play yet
    run_ingest(store, responses_frame(spark, rows), CURSOR_NOW, batch_id=1)

    def latest(before=None):
        listeners = store.read("plays").select("listener_id")
        return {r.listener_id: r.last_played_at for r in store.latest_plays(listeners, before).collect()}

    now = {r[0]: r[1] for r in store.read("plays").groupBy("listener_id").agg(F.max("played_at")).collect()}
    then = {r[0]: r[1] for r in plays.groupBy("listener_id").agg(F.max("played_at")).collect()}
    assert latest() == latest(before=2) == now and set(now) == {1, 2, 3, 4, 5}
    assert latest(before=1) == then
    store.compact_latest_plays(before=2)
    assert latest() == now and store.read("latest_plays").count() == 5


def _stored_tracks(store):
    return {r.track_id: r.track_name for r in store.read("tracks").collect()}


def test_only_touched_track_buckets_are_written(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.append("tracks", spark.createDataFrame([(f"t{i}", "Old", "b1", 1, 1) for i in range(200)], schemas.TRACKS))

    def files():
        return {x.parent.name: x.name for x in (tmp_path / "store" / "tracks").glob("bucket=*/*.parquet")}

    before = files()
    assert merge_tracks(store, flat_rows(spark, [item("2025-06-01T10:00:00Z", "t7", "New", [], "b", "2020", 5, 5)])) == 1
    assert len(before) > 8 and sum(before[x] != y for x, y in files().items()) == 1
    assert _stored_tracks(store) == {f"t{i}": "New" if i == 7 else "Old" for i in range(200)}


def test_interrupted_replace_is_finished(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "store"))
    store.append("tracks", spark.createDataFrame([("t1", "Old", "b1", 1, 1), ("t3", "Old", "b1", 1, 1)], schemas.TRACKS))
    new = spark.createDataFrame([("t1", "New", "b1", 1, 2), ("t2", "Two", "b2", 2, 3)], schemas.TRACKS)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped, pytest.raises(RuntimeError, match="stopped"):
        stopped.setattr(store, "_write", stop)
        store.replace("tracks", new)
    assert _stored_tracks(store) == {"t1": "Old", "t3": "Old"}
    assert store.recover_replace("tracks")
    assert _stored_tracks(store) == {"t1": "New", "t2": "Two", "t3": "Old"}
    # Later versions are safe from the copy that was left behind.
    store.replace("tracks", spark.createDataFrame([("t1", "Newer", "b1", 1, 2)], schemas.TRACKS))
    assert not store.recover_replace("tracks")
    assert _stored_tracks(store)["t1"] == "Newer"
