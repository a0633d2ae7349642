import datetime as dt

from encore import functions as fn


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_parse_played_at_shapes(spark):
    texts = [
        "2025-06-08T00:00:00+07:00", "2025-06-08T10:11:12Z", "2025-06-08T10:11:12.000000Z",
        "2025-06-08T10:11:12.123Z", "2025-06-08T10:11:12-02:30",
        "2025-06-31T10:00:00Z", "2025-06-08T25:00:00Z", "1749550000000", "null", "", None,
        "2025-06-08T10:11:12.1234567Z", "2025-06-08 10:11:12Z", " 2025-06-08T10:11:12Z",
        "2025-06-08T10:11:12", "2025-06-08",
    ]
    got = [r[0] for r in one_col(spark, texts, "string").select(fn.parse_played_at("v")).collect()]
    assert got[0] == dt.datetime(2025, 6, 7, 17, 0)
    assert got[1] == got[2] == dt.datetime(2025, 6, 8, 10, 11, 12)
    assert got[3] == dt.datetime(2025, 6, 8, 10, 11, 12, 123000)
    assert got[4] == dt.datetime(2025, 6, 8, 12, 41, 12)
    assert all(v is None for v in got[5:]), got[5:]


def test_parse_release_date_by_shape(spark):
    texts = ["1999", "2011-03", "2020-05-17", "0000", "0000-01-01", "2019-02-30", "2011-13",
             " 1999", "1999 ", "2011-3", "junk", "", None, "0001"]
    got = [r[0] for r in one_col(spark, texts, "string").select(fn.parse_release_date("v")).collect()]
    assert got[:3] == [dt.date(1999, 1, 1), dt.date(2011, 3, 1), dt.date(2020, 5, 17)]
    assert got[3:13] == [None] * 10
    assert got[13] == dt.date(1, 1, 1)


def test_minutes_round_half_to_even(spark):
    df = one_col(spark, [390000, 450000, 30000, 90000, 89999, None, 0], "bigint")
    got = [r[0] for r in df.select(fn.ms_to_minutes("v")).collect()]
    assert got == [6, 8, 0, 2, 1, None, 0]


def test_relative_change_and_labels(spark):
    df = spark.createDataFrame([(5, 2), (0, 0), (3, 0), (1, 2), (17, 16), (13, 1)], "c long, p long")
    out = df.select(fn.relative_change("c", "p").alias("r")).select(
        "r", fn.percent_label("r").alias("l")).collect()
    assert [r.r for r in out] == [1.5, 0.0, 0.0, -0.5, 0.0625, 12.0]
    assert [r.l for r in out] == ["150.0%", "0.0%", "0.0%", "-50.0%", "6.2%", "1200.0%"]


def test_local_time_calendar_and_day_type(spark):
    rows = [(dt.datetime(2025, 5, 31, 17, 30, tzinfo=dt.timezone.utc),),
            (dt.datetime(2025, 6, 1, 17, 0, tzinfo=dt.timezone.utc),),
            (dt.datetime(2025, 5, 31, 16, 59, 59, 999000, tzinfo=dt.timezone.utc),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    local = fn.to_local_time("ts")
    parts = fn.calendar_parts(local)
    out = df.select(local.alias("local"), fn.played_date(local).alias("d"),
                    *[parts[k].alias(k) for k in parts],
                    fn.day_type(parts["played_dayofweek"]).alias("t")).collect()
    assert out[0].local == dt.datetime(2025, 6, 1, 0, 30)
    assert (out[1].played_hour, out[1].played_day, out[1].played_month, out[1].played_dayofweek) == (0, 2, 6, 1)
    assert out[1].t == "Weekday"
    assert out[0].played_dayofweek == 0 and out[0].t == "Weekend"
    assert out[0].d == dt.date(2025, 6, 1) and out[2].d == dt.date(2025, 5, 31)


def test_local_time_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 5, 31, 17, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = df.select(fn.to_local_time("ts").alias("l"), fn.utc_date("ts").alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got.l == dt.datetime(2025, 6, 1, 0, 30)
    assert got.d == dt.date(2025, 5, 31)


def test_epoch_millis_round_trip_law(spark):
    rows = [(dt.datetime(2025, 6, 1, 0, 0, 0, 123456, tzinfo=dt.timezone.utc),),
            (dt.datetime(2025, 6, 1, 0, 0, 0, 999000, tzinfo=dt.timezone.utc),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    ms = fn.epoch_millis("ts")
    out = df.select("ts", ms.alias("ms"), fn.from_epoch_millis(ms).alias("back")).collect()
    for r in out:
        assert r.back <= r.ts < r.back + dt.timedelta(milliseconds=1)
    assert out[1].back == out[1].ts


def test_primary_artist_empty_and_null(spark):
    df = spark.createDataFrame(
        [([("a1", "One"), ("a2", "Two")],), ([],), (None,)],
        "v array<struct<id:string,name:string>>")
    got = [r[0] for r in df.select(fn.primary_artist("v").getField("id")).collect()]
    assert got == ["a1", None, None]


def test_periods():
    assert fn.previous_period_start(dt.date(2025, 5, 19), dt.date(2025, 5, 25)) == dt.date(2025, 5, 12)
    assert fn.previous_period_start(dt.date(2024, 1, 8), dt.date(2024, 1, 8)) == dt.date(2024, 1, 7)
    assert fn.default_period(dt.date(2025, 6, 17)) == (dt.date(2025, 6, 1), dt.date(2025, 6, 17))
    lo, hi = fn.local_date_bounds_utc(dt.date(2025, 5, 19), dt.date(2025, 5, 25))
    assert lo == dt.datetime(2025, 5, 18, 17, tzinfo=dt.timezone.utc)
    assert hi == dt.datetime(2025, 5, 25, 17, tzinfo=dt.timezone.utc)
