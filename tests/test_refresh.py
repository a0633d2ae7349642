"""The fact refresh job: full replacement and its audit rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.operators.fact import play_fact
from encore.plans.refresh import fact_by_date, materialize_fact, refresh_fact
from encore.sources.store import TableStore

UTC = dt.timezone.utc


def _tables(spark, track_name):
    plays = spark.createDataFrame([
        (1, dt.datetime(2025, 5, 31, 17, 0, tzinfo=UTC), "t1"),
        (1, dt.datetime(2025, 5, 31, 16, 59, 59, 999000, tzinfo=UTC), "t1"),
        (2, dt.datetime(2025, 5, 20, 3, 0, tzinfo=UTC), "missing"),
        (2, dt.datetime(2025, 5, 20, 4, 0, tzinfo=UTC), None),
    ], schemas.PLAYS)
    tracks = spark.createDataFrame([("t1", track_name, "b1", 60000, 10)], schemas.TRACKS)
    albums = spark.createDataFrame([("b1", "B1", "album", dt.date(2020, 1, 1), "year", "a9")], schemas.ALBUMS)
    artists = spark.createDataFrame([("a1", "A1")], schemas.ARTISTS)
    return plays, tracks, albums, artists


def test_rebuild_replaces_every_row(spark, tmp_path):
    path = str(tmp_path / "fact")
    materialize_fact(*_tables(spark, "Old name"), path)
    materialize_fact(*_tables(spark, "New name"), path)
    fact = spark.read.parquet(path)
    assert fact.count() == 4
    assert {r.track_name for r in fact.collect()} == {"New name", None}
    dates = sorted((r.played_date, r.played_hour) for r in fact.filter(F.col("track_id") == "t1").collect())
    assert dates == [(dt.date(2025, 5, 31), 23), (dt.date(2025, 6, 1), 0)]
    # The album's artist is not stored: the artist columns stay NULL.
    assert fact.filter(F.col("artist_id").isNotNull()).count() == 0


def test_refresh_audit_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    rows = refresh_fact(store, *_tables(spark, "Name"))
    assert rows == 4
    audit = store.read("refresh_audit").orderBy("seq").collect()
    assert [(a.status, a.rows_affected) for a in audit] == [("START", None), ("SUCCESS", 4)]
    assert audit[0].runtime_seconds is None and audit[1].runtime_seconds >= 0
    assert round(audit[1].runtime_seconds, 2) == audit[1].runtime_seconds


def test_refresh_failure_is_logged_and_raised(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    plays, tracks, albums, artists = _tables(spark, "Name")
    broken = plays.withColumn("track_id", F.raise_error(F.lit("unreadable play")).cast("string"))
    with pytest.raises(Exception):
        refresh_fact(store, broken, tracks, albums, artists)
    audit = store.read("refresh_audit").orderBy("seq").collect()
    assert [(a.status, a.rows_affected) for a in audit] == [("START", None), ("FAILURE", None)]


def test_large_dimensions_are_joined_without_moving_the_fact(spark):
    _, *dimensions = _tables(spark, "Name")
    start = dt.datetime(2025, 5, 1, tzinfo=UTC)
    plays = spark.createDataFrame([(i % 3, start + dt.timedelta(hours=5 * i), "t1" if i % 2 else None) for i in range(60)], schemas.PLAYS)
    # Frames without files have no known size, so they count as large.
    fact = fact_by_date(plays, *dimensions)
    assert sorted(map(str, fact.collect())) == sorted(map(str, play_fact(plays, *dimensions, with_date=True).collect()))
    assert "rangepartitioning" not in fact._jdf.queryExecution().executedPlan().toString()
