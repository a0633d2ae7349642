"""Runs that stop on the way end like uninterrupted ones when run again."""

import datetime as dt
import threading

import pytest

from encore.plans.ingest import apply_replay, run_ingest
from encore.session import new_work_dir
from encore.sources.store import TableStore
from tests.builders import item, responses_frame

NOW = dt.datetime(2024, 1, 9, tzinfo=dt.timezone.utc)
EPOCH = dt.datetime(2024, 1, 8, tzinfo=dt.timezone.utc)
TABLES = ("artists", "albums", "tracks", "plays", "rejects")


def _batch(spark):
    """Made up for the test: two listeners play one track, the later arrival
    with a new name but an earlier time than its listener's latest play."""
    def play(at, track, name, popularity):
        return item(at, track, name, [("a", "Artist")], "b", "2020", 1000, popularity)

    first = [play("2024-01-08T12:00:00Z", "t", "Old name", 50), play("not a time", "u", "Bad", 1)]
    second = [play("2024-01-08T15:00:00Z", "v", "Other", 9), play("2024-01-08T10:00:00Z", "t", "New name", 51)]
    return responses_frame(spark, [(1, 1, 10, NOW, first), (2, 1, 11, NOW, second)])


def _rows(store):
    return {name: sorted(map(str, store.read(name).collect())) for name in TABLES}


@pytest.fixture(scope="module")
def whole(spark):
    store = TableStore(spark, new_work_dir(spark, "whole"))
    run_ingest(store, _batch(spark), NOW, batch_id=1)
    rows = _rows(store)
    assert "New name" in str(rows["tracks"]) and len(rows["plays"]) == 3 and len(rows["rejects"]) == 1
    return rows


class _Stopping(TableStore):
    """Fails once, before or after the write of one table."""

    def __init__(self, spark, root, table, after):
        super().__init__(spark, root)
        self.table, self.after = table, after

    def append(self, name, df):
        if name != self.table:
            return super().append(name, df)
        if self.after == "half":
            df = df.where("listener_id = 11 and track_id = 'v'")
        if self.after:
            super().append(name, df)
        raise RuntimeError("stopped")


@pytest.mark.parametrize("after", [False, "half", True])
@pytest.mark.parametrize("replay", [False, True])
def test_stop_around_the_plays_write(spark, whole, after, replay):
    root = new_work_dir(spark, "stopped")

    def load(store):
        if replay:
            apply_replay(store, _batch(spark), EPOCH)
        else:
            run_ingest(store, _batch(spark), NOW, batch_id=1)

    with pytest.raises(RuntimeError, match="stopped"):
        load(_Stopping(spark, root, "plays", after))
    store = TableStore(spark, root)
    failed = {(r.table_name, r.row_count) for r in store.read("load_audit").where("status = 'FAILURE'").collect()}
    assert failed == {("plays", 0), ("ALL", 0)}
    load(store)
    assert _rows(store) == whole


def test_replayed_batch_is_not_loaded_again(spark, whole):
    store = TableStore(spark, new_work_dir(spark, "replayed"))
    apply_replay(store, _batch(spark), EPOCH)
    assert run_ingest(store, _batch(spark), NOW, batch_id=1).skipped
    assert _rows(store) == whole


def test_failed_audit_write_does_not_fail_the_load(spark, whole):
    store = _Stopping(spark, new_work_dir(spark, "no-audit"), "load_audit", False)
    apply_replay(store, _batch(spark), EPOCH)
    assert _rows(store) == whole


class _Meeting(TableStore):
    """Writes artists only once the write of albums has begun too, and the other way round."""

    def __init__(self, spark, root):
        super().__init__(spark, root)
        self.both = threading.Barrier(2, timeout=60)

    def append(self, name, df):
        if name in ("artists", "albums"):
            self.both.wait()
        super().append(name, df)


def test_artists_and_albums_are_written_at_the_same_time(spark, whole):
    store = _Meeting(spark, new_work_dir(spark, "meeting"))
    run_ingest(store, _batch(spark), NOW, batch_id=1)
    assert _rows(store) == whole


def test_other_tables_are_kept_when_one_fails(spark, whole):
    root = new_work_dir(spark, "one-fails")
    with pytest.raises(RuntimeError, match="stopped"):
        run_ingest(_Stopping(spark, root, "artists", False), _batch(spark), NOW, batch_id=1)
    store = TableStore(spark, root)
    audit = [(r.table_name, r.status) for r in store.read("load_audit").orderBy("seq").collect()]
    assert audit == [("ALL", "START"), ("albums", "SUCCESS"), ("tracks", "SUCCESS"), ("artists", "FAILURE"), ("ALL", "FAILURE")]
    run_ingest(store, _batch(spark), NOW, batch_id=1)
    assert _rows(store) == whole
