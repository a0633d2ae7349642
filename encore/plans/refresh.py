"""The fact refresh job: rebuild the play fact and record the run.

The fact is rebuilt in full on every run, because a track rename or a new
popularity changes the rows of old plays too.  It is written partitioned by
local ``played_date`` so report periods read only their days.
"""

from __future__ import annotations

import datetime as dt
import functools
import itertools
import logging
import time
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import played_date, to_local_time
from encore.operators.fact import play_fact, track_details
from encore.operators.sizing import broadcast_if_bounded
from encore.sources.store import TableStore

log = logging.getLogger(__name__)

#: Spans of time, of about as many plays each, that are joined to large dimensions one by one.
SPANS = 8


def fact_by_date(plays: DataFrame, tracks: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """The fact, dealt so that each task holds few dates and writes few folders.

    Only plays are shuffled for that, never the far wider rows of the fact.
    Small dimensions are broadcast to plays that lie by date.  Large ones are
    joined to one span of time after the other, so a task's dates are those of a span.
    """
    details = track_details(tracks, albums, artists)
    if broadcast_if_bounded(details, tracks, albums, artists) is not details:
        by_date = plays.repartitionByRange(played_date(to_local_time(F.col("played_at"))), "listener_id")
        return play_fact(by_date, tracks, albums, artists, with_date=True)
    at = F.unix_seconds("played_at")
    cuts = plays.agg(F.percentile_approx(at, [i / SPANS for i in range(1, SPANS)], 1000)).first()[0] or []
    cuts = sorted({x - x % 86_400 for x in cuts})
    # The first span also has the plays without a time.
    spans = [F.lit(True)] if not cuts else [
        F.col("played_at").isNull() | (F.col("played_at") < F.timestamp_seconds(F.lit(cuts[0]))),
        *((F.col("played_at") >= F.timestamp_seconds(F.lit(a))) & (F.col("played_at") < F.timestamp_seconds(F.lit(b)))
          for a, b in itertools.pairwise(cuts)),
        F.col("played_at") >= F.timestamp_seconds(F.lit(cuts[-1]))]
    parts = [play_fact(plays.where(span), tracks, albums, artists, with_date=True) for span in spans]
    return functools.reduce(DataFrame.unionByName, parts)


def materialize_fact(plays: DataFrame, tracks: DataFrame, albums: DataFrame, artists: DataFrame,
                     path: str, observation: Observation | None = None) -> None:
    """Replace the fact folder at ``path`` (created when missing) with the
    current fact, partitioned by local date.  No row of an earlier version
    survives: the overwrite is static, not per partition."""
    fact = fact_by_date(plays, tracks, albums, artists)
    if observation is not None:
        fact = fact.observe(observation, F.count(F.lit(1)).alias("rows"))
    (fact.write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy("played_date")
     .parquet(path))


def _append_refresh_audit(store: TableStore, run_id: str, seq: int, status: str, message: str,
                          rows: int | None, runtime: float | None) -> None:
    now = dt.datetime.now(dt.timezone.utc)
    df = store.spark.createDataFrame([(run_id, seq, status, message, rows, runtime, now)],
                                     schemas.REFRESH_AUDIT)
    try:
        store.append("refresh_audit", df)
    except Exception as exc:  # a failed audit write must not hide the job's outcome
        log.error("could not write refresh audit row: %s", exc)


def refresh_fact(store: TableStore, plays: DataFrame, tracks: DataFrame, albums: DataFrame,
                 artists: DataFrame, fact_path: str | None = None) -> int:
    """Rebuild the fact and append ``START`` then ``SUCCESS`` (rows, run time
    in seconds to 2 decimals) or ``FAILURE``, re-raising the error."""
    started = time.monotonic()
    run_id = uuid.uuid4().hex
    _append_refresh_audit(store, run_id, 0, "START", "Fact refresh started.", None, None)
    path = fact_path or store.path("fact")
    try:
        obs = Observation(f"fact-{run_id[:8]}")
        materialize_fact(plays, tracks, albums, artists, path, obs)
        rows = int(obs.get["rows"])
    except Exception as exc:
        runtime = round(time.monotonic() - started, 2)
        _append_refresh_audit(store, run_id, 1, "FAILURE", str(exc), None, runtime)
        raise
    runtime = round(time.monotonic() - started, 2)
    _append_refresh_audit(store, run_id, 1, "SUCCESS", "Fact refresh completed.", rows, runtime)
    return rows
