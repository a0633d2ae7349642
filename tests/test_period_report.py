"""The report of one listener, worked out by hand."""

import datetime as dt

import pytest

from encore import schemas
from encore.operators.report import fact_for_dates
from encore.plans.refresh import materialize_fact
from encore.plans.report_job import period_report, stored_fact
from encore.session import join_path, new_work_dir
from tests.test_plans import plan_text

START, END = dt.date(2025, 5, 5), dt.date(2025, 5, 6)


@pytest.fixture(scope="module")
def made(spark):
    def at(day, hour):
        return dt.datetime(2025, 5, day, hour, tzinfo=dt.timezone.utc)

    # Local time is seven hours later: the play at 18:00 on May 4 is of May 5.
    plays = [(1, at(4, 18), "t1"), (1, at(5, 2), "t1"), (1, at(5, 3), "t2"), (1, at(6, 3), "t2"), (1, at(6, 4), "t3"),
             (1, at(3, 3), "t1"), (1, at(2, 3), "t1"), (1, at(6, 18), "t3")]
    minute = 60_000
    rows = {"plays": plays,
            "tracks": [("t1", "One", "b1", minute, 5), ("t2", "Two", "b2", 2 * minute, 5), ("t3", "Three", "b2", 3 * minute, 5)],
            "albums": [("b1", "First", "album", None, None, "a1"), ("b2", "Second", "album", None, None, "a2")],
            "artists": [("a1", "Ann"), ("a2", "Bob")]}
    return [spark.createDataFrame(rows[x], schemas.TABLE_SCHEMAS[x]) for x in ("plays", "tracks", "albums", "artists")]


def _check(report):
    rows = report.collect()

    def part(name, *columns):
        return sorted(tuple(r[c] for c in columns) for r in rows if r.part == name)

    assert part("measure", "name", "value", "previous", "change", "label") == [
        ("artists", 2.0, 1.0, 1.0, "100.0%"), ("minutes", 9.0, 1.0, 8.0, "800.0%"), ("tracks", 3.0, 1.0, 2.0, "200.0%")]
    assert part("track", "position", "track_id", "name", "plays", "leads") == [(1, "t1", "One", 2, True), (2, "t2", "Two", 2, True)]
    assert part("artist", "position", "artist_id", "name", "plays", "leads") == [(1, "a2", "Bob", 3, True)]
    assert part("hour", "weekday", "hour", "plays") == [(1, 1, 1), (1, 9, 1), (1, 10, 1), (2, 10, 1), (2, 11, 1)]
    assert [x for x, _ in part("play", "period", "track_id")] == ["current"] * 5 + ["previous"]


def test_report_from_tables(made):
    _check(period_report(fact_for_dates(*made, dt.date(2025, 5, 3), END), START, END, k=1))


def test_report_from_stored_fact_reads_only_its_days(spark, made):
    path = join_path(new_work_dir(spark, "fact"), "fact")
    materialize_fact(*made, path)
    fact = stored_fact(spark, path, START, END)
    assert "PartitionFilters: [isnotnull(played_date" in plan_text(fact)
    _check(period_report(fact, START, END, k=1))


def test_default_period_is_this_month(spark, made):
    fact = fact_for_dates(*made, dt.date(2025, 5, 1), END)
    assert period_report(fact).count() == 0
