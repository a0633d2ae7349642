"""Landing batches may come in several files, at once or late."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from encore.plans.ingest import apply_replay, batch_now, run_ingest
from encore.queries.common import LANDING_EPOCH, responses
from encore.session import join_path, new_work_dir
from encore.sources.store import TableStore
from encore.streaming import start_ingest_stream
from tests.builders import item, responses_frame


def _load(spark, tables_dir, files, late=False):
    work = new_work_dir(spark, "landing-files")
    store = TableStore(spark, join_path(work, "store"))
    store.seed_from(tables_dir)
    batch = responses(spark, tables_dir).where("batch_id = 1").repartition(files, "response_id")
    parts = [batch.where(F.col("response_id") % 2 == i) for i in (0, 1)] if late else [batch]
    for part in parts:
        part.write.mode("append").parquet(join_path(work, "landing"))
        start_ingest_stream(spark, join_path(work, "landing"), store.root, join_path(work, "progress"),
                            LANDING_EPOCH).awaitTermination()
    return store


def test_several_files_load_as_one(spark, small_dir):
    one, three = _load(spark, small_dir, 1), _load(spark, small_dir, 3)
    for name in ("artists", "albums", "tracks", "plays"):
        assert sorted(map(str, one.read(name).collect())) == sorted(map(str, three.read(name).collect())), name


def _tables(store):
    return {name: sorted(map(str, store.read(name).collect())) for name in ("artists", "albums", "tracks", "plays")}


def test_late_file_is_loaded(spark, small_dir):
    store = _load(spark, small_dir, 1, late=True)
    runs = store.read("load_audit").where("table_name = 'ALL' and status = 'SUCCESS'")
    assert runs.count() == 2
    assert _tables(store)["plays"] == _tables(_load(spark, small_dir, 1))["plays"]


@pytest.mark.parametrize("backlog", [False, True])
def test_listener_split_over_two_deliveries(spark, backlog):
    """Made up: the second delivery holds plays that lie far behind those of the first."""
    def play(at, track, name):
        return item(at, track, name, [("a-" + track, "Artist " + name)], "b-" + track, "2020", 1000, 5)

    rows = [(1, 1, 7, None, [play("2025-06-01T20:00:00Z", "t", "Old"), play("2025-06-01T19:00:00Z", "u", "U")]),
            (2, 1, 7, None, [play("2025-06-01T09:00:00Z", "v", "V"), play("2025-06-01T08:00:00Z", "t", "New")]),
            (3, 1, 8, None, [play("2025-06-01T07:00:00Z", "w", "W"), play("2025-05-20T07:00:00Z", "x", "Too old")]),
            (4, 2, 7, None, [play("2025-06-02T09:00:00Z", "v", "V2"), play("2025-06-01T10:00:00Z", "z", "Behind")])]
    landed = responses_frame(spark, rows).checkpoint()
    found = []
    for cut in (0, 1, 2, 3):
        store = TableStore(spark, new_work_dir(spark, "two-deliveries"))
        for name, part in (("first", landed.where(f"response_id <= {cut}")), ("second", landed.where(f"response_id > {cut}"))):
            if backlog:
                apply_replay(store, part, LANDING_EPOCH)
                continue
            for batch_id in (1, 2):
                one = part.where(F.col("batch_id") == batch_id)
                if one.count():
                    run_ingest(store, one, batch_now(LANDING_EPOCH, batch_id), batch_id=batch_id, delivery=name)
        found.append(_tables(store))
    assert len(found[0]["plays"]) == 6 and "Too old" not in str(found[0]) and "Behind" not in str(found[0])
    assert found[0] == found[1] == found[2] == found[3]


@pytest.mark.parametrize("load", ["backlog", "batch"])
def test_rest_of_a_batch_is_loaded_after_one_file(spark, small_dir, load):
    store = TableStore(spark, new_work_dir(spark, "rest-of-batch"))
    store.seed_from(small_dir)
    batch = responses(spark, small_dir).where("batch_id = 1")
    first, rest = (batch.where(F.col("response_id") % 2 == i) for i in (0, 1))

    def apply(part):
        if load == "backlog":
            apply_replay(store, part, LANDING_EPOCH)
        else:
            run_ingest(store, part, batch_now(LANDING_EPOCH, 1), batch_id=1)

    run_ingest(store, first, batch_now(LANDING_EPOCH, 1), batch_id=1, delivery="epoch-0")
    before = store.read("plays").count()
    apply(batch)
    whole = _load(spark, small_dir, 1).read("plays")
    assert rest.count() and before < whole.count()
    assert sorted(map(str, store.read("plays").collect())) == sorted(map(str, whole.collect()))
    runs = store.read("load_audit").count()
    apply(batch)
    assert store.read("load_audit").count() == runs


def test_table_without_marker_keeps_its_rows(spark, small_dir):
    store = TableStore(spark, new_work_dir(spark, "no-marker"))
    kept = responses(spark, small_dir).select("listener_id", F.lit(dt.datetime(2025, 5, 1)).alias("played_at"),
                                              F.lit("x").alias("track_id")).distinct()
    spark.conf.set("spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        store.append("plays", kept)
    finally:
        spark.conf.unset("spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs")
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    store.create_missing()
    assert store.read("plays").count() == kept.count() > 0


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_local_time_ignores_the_session_zone(spark, zone):
    from encore.functions.clock import parse_played_at, to_local_time
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = spark.createDataFrame([("2024-11-03T08:30:00Z",), ("2024-11-03T09:30:00.25Z",), ("2024-11-03T09:30:00Z\n",)], "t string")
        got = [x[0] for x in texts.select(to_local_time(parse_played_at("t")).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2024-11-03 15:30:00", "2024-11-03 16:30:00.25", None]
