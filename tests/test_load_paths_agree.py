"""The three ways of applying landed batches end in the same tables:
one run per batch, the set-based replay, and the stream with a restart."""



import pytest
from pyspark.sql import functions as F

from encore.plans.ingest import apply_replay, batch_now, replay_ingest, run_ingest
from encore.queries.common import LANDING_EPOCH, responses, tables
from encore.sources.store import TableStore
from encore.streaming import start_ingest_stream, start_late_plays_stream
from encore.streaming.late_plays import read_accepted
from encore.queries.ingest_queries import STREAM_LATE_PLAYS_SQL
from tests.oracle import compare, duck_connection

NAMES = ("artists", "albums", "tracks", "plays")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _ids(resp):
    return [r.batch_id for r in resp.select("batch_id").distinct().orderBy("batch_id").collect()]


@pytest.fixture(scope="module")
def sequential(spark, small_dir, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("seq-store")))
    store.seed_from(small_dir)
    resp = responses(spark, small_dir)
    for b in _ids(resp):
        run_ingest(store, resp.filter(F.col("batch_id") == b), batch_now(LANDING_EPOCH, b), batch_id=b)
    return store


def test_replay_plan_equals_sequential_runs(spark, small_dir, sequential):
    plan = replay_ingest(responses(spark, small_dir), tables(spark, small_dir), LANDING_EPOCH)
    stored = tables(spark, small_dir)
    assert _rows(stored["plays"].unionByName(plan.new_plays.drop("first_arrival"))) == _rows(sequential.read("plays"))
    assert _rows(stored["artists"].unionByName(plan.new_artists.drop("first_arrival"))) == _rows(sequential.read("artists"))
    assert _rows(stored["albums"].unionByName(plan.new_albums.drop("first_arrival"))) == _rows(sequential.read("albums"))
    assert _rows(plan.tracks.drop("label")) == _rows(sequential.read("tracks"))
    seq_audit = sequential.read("load_audit").select("batch_id", "seq", "table_name", "status", "row_count")
    assert _rows(plan.audit) == _rows(seq_audit)


def test_applied_replay_equals_sequential_runs_and_is_idempotent(spark, small_dir, sequential, tmp_path):
    store = TableStore(spark, str(tmp_path / "replay-store"))
    store.seed_from(small_dir)
    resp = responses(spark, small_dir)
    apply_replay(store, resp, LANDING_EPOCH)
    for name in NAMES:
        assert _rows(store.read(name)) == _rows(sequential.read(name)), name
    again = apply_replay(store, resp, LANDING_EPOCH)
    assert again.count() == 0
    assert _rows(store.read("plays")) == _rows(sequential.read("plays"))


def _land(resp, path, ids):
    for b in ids:
        resp.filter(F.col("batch_id") == b).coalesce(1).write.mode("append").parquet(path)


def test_stream_with_restart_equals_sequential_runs(spark, small_dir, sequential, tmp_path):
    store = TableStore(spark, str(tmp_path / "stream-store"))
    store.seed_from(small_dir)
    resp = responses(spark, small_dir)
    ids = _ids(resp)
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    for part in (ids[:5], ids[5:]):
        _land(resp, landing, part)
        start_ingest_stream(spark, landing, store.root, ckpt, LANDING_EPOCH).awaitTermination()
    for name in NAMES:
        assert _rows(store.read(name)) == _rows(sequential.read(name)), name
    # A redelivered landing batch is recognised and changes nothing.
    last = resp.filter(F.col("batch_id") == ids[-1])
    assert run_ingest(store, last, batch_now(LANDING_EPOCH, ids[-1]), batch_id=ids[-1]).skipped


def test_late_play_stream_matches_batch_rule(spark, small_dir, tmp_path):
    resp = responses(spark, small_dir)
    ids = _ids(resp)
    landing = str(tmp_path / "landing")
    for part in (ids[:7], ids[7:]):
        _land(resp, landing, part)
        start_late_plays_stream(spark, landing, tables(spark, small_dir)["plays"], str(tmp_path / "job"),
                                str(tmp_path / "ckpt")).awaitTermination()
    got = read_accepted(spark, str(tmp_path / "job"))
    problem = compare(got, duck_connection(small_dir), STREAM_LATE_PLAYS_SQL)
    assert problem is None, problem
    assert got.groupBy("listener_id", "played_at").count().filter("count > 1").count() == 0

