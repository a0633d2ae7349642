"""Plan shape checks: JVM-only expressions, pushed period filters, partial
top-k, bounded broadcasts, and results that do not depend on partitioning."""

import contextlib
import io

import pytest

from encore.queries import fact_queries as fq
from encore.queries import ingest_queries as iq
from encore.queries import parse_queries as pq
from encore.queries import report_queries as rq

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonMapInArrow")


def plan_text(df, mode="formatted"):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.mark.parametrize("query", [
    fq.play_fact, fq.join_artists, fq.calendar_parts_query, rq.period_kpis, rq.activity_heatmap,
    rq.top5_tracks, rq.top_track, rq.max_plays, rq.percent_label, rq.approx_distinct_counts,
    pq.flatten_plays, pq.reject_bad_items, iq.filter_after_cursor, iq.ingest_plays_state,
    iq.ingest_tracks_state, iq.load_audit,
], ids=lambda f: f.__name__)
def test_no_python_in_plans(spark, small_dir, query):
    text = plan_text(query(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("query", [rq.period_kpis, rq.filter_period, rq.top5_artists, rq.period_detail],
                         ids=lambda f: f.__name__)
def test_period_bounds_reach_the_plays_scan(spark, small_dir, query):
    text = plan_text(query(spark, small_dir))
    scans = [block for block in text.split("\n\n") if "Scan parquet" in block and "plays.parquet" in block]
    assert scans, text
    assert all("GreaterThanOrEqual(played_at" in s and "LessThan(played_at" in s for s in scans)


def test_top_k_limits_before_the_exchange(spark, small_dir):
    text = plan_text(rq.top5_tracks(spark, small_dir), "simple")
    assert text.count("WindowGroupLimit") >= 2


def test_small_dimensions_are_broadcast_and_large_ones_shuffled(spark, small_dir):
    fact = fq.play_fact(spark, small_dir)
    assert "SortMergeJoin" not in plan_text(fact)
    want = sorted(fact.collect())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        shuffled = fq.play_fact(spark, small_dir)
        assert "SortMergeJoin" in plan_text(shuffled)
        assert sorted(shuffled.collect()) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_cursor_shuffles_no_raw_plays(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        lines = plan_text(iq.ingest_cursor(spark, small_dir), "simple").split("\n")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    scan = next(i for i, x in enumerate(lines) if "FileScan" in x and "plays.parquet" in x)
    above = [x for x in lines[:scan] if "HashAggregate" in x or "Exchange" in x]
    assert "partial_max(played_at" in above[-1]


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    want = sorted(rq.period_kpis(spark, small_dir).collect())
    heat = sorted(rq.activity_heatmap(spark, small_dir).collect())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert sorted(rq.period_kpis(spark, small_dir).collect()) == want
        assert sorted(rq.activity_heatmap(spark, small_dir).collect()) == heat
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_report_laws(spark, small_dir):
    current = rq.filter_period(spark, small_dir)
    per_listener = {r.listener_id: r["count"] for r in current.groupBy("listener_id").count().collect()}
    cells = {}
    for c in rq.activity_heatmap(spark, small_dir).collect():
        cells[c.listener_id] = cells.get(c.listener_id, 0) + c.plays
    assert cells == per_listener
    fact = fq.play_fact(spark, small_dir)
    plays = fq.tables(spark, small_dir)["plays"]
    assert fact.count() == plays.count()
    assert fact.select("listener_id", "played_at").distinct().count() == fact.count()
    exact = {r.listener_id: (r.tracks,) for r in rq.distinct_tracks(spark, small_dir).collect()}
    for r in rq.approx_distinct_counts(spark, small_dir).collect():
        (t,) = exact[r.listener_id]
        assert abs(r.approx_tracks - t) <= 0.05 * t


def test_ingest_states_keep_keys_unique(spark, odd_dir):
    for query, keys in [(iq.ingest_plays_state, ["listener_id", "played_at"]),
                        (iq.ingest_artists_state, ["artist_id"]),
                        (iq.ingest_albums_state, ["album_id"]),
                        (iq.ingest_tracks_state, ["track_id"])]:
        df = query(spark, odd_dir)
        stored_dupes = df.groupBy(*keys).count().filter("count > 1")
        base = fq.tables(spark, odd_dir)
        name = {"ingest_plays_state": "plays", "ingest_artists_state": "artists",
                "ingest_albums_state": "albums", "ingest_tracks_state": "tracks"}[query.__name__]
        base_dupes = base[name].groupBy(*keys).count().filter("count > 1").count()
        assert stored_dupes.count() <= base_dupes
