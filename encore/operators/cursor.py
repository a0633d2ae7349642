"""The load cursor: which landed plays are new enough to load.

A listener's cursor is its latest stored play minus a buffer (30 minutes),
or ``now`` minus a look-back (72 hours) when it has no stored play.  Items
strictly later than the cursor are kept; everything else is dropped before
normalisation, so it adds nothing to any table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import epoch_millis, from_epoch_millis

BUFFER_MINUTES = 30
FALLBACK_HOURS = 72


def latest_stored_play(stored_plays: DataFrame, listeners: DataFrame | None = None) -> DataFrame:
    """``(listener_id, last_played_at)`` of stored plays, optionally only for
    the given listeners.  Plays are aggregated before the join, so the shuffle
    holds one row per listener and task, however many plays a listener has."""
    latest = stored_plays.groupBy("listener_id").agg(F.max("played_at").alias("last_played_at"))
    return latest if listeners is None else latest.join(listeners, "listener_id", "left_semi")


def ingest_cursor(listeners: DataFrame, stored_plays: DataFrame, now: dt.datetime,
                  buffer_minutes: int = BUFFER_MINUTES,
                  fallback_hours: int = FALLBACK_HOURS) -> DataFrame:
    """One row per listener: ``cursor_ms``, ``cursor`` and ``has_history``.

    ``cursor_ms`` is whole epoch milliseconds, truncated, and ``cursor`` is
    that value turned back into an instant, so filtering compares against the
    same millisecond the cursor names.
    """
    listeners = listeners.select("listener_id").distinct()
    latest = latest_stored_play(stored_plays, listeners)
    fallback = F.lit(now) - F.expr(f"INTERVAL {int(fallback_hours)} HOURS")
    raw = F.when(F.col("last_played_at").isNotNull(),
                 F.col("last_played_at") - F.expr(f"INTERVAL {int(buffer_minutes)} MINUTES")
                 ).otherwise(fallback)
    return (listeners.join(latest, "listener_id", "left")
            .select("listener_id",
                    epoch_millis(raw).alias("cursor_ms"),
                    F.col("last_played_at").isNotNull().alias("has_history"))
            .select("listener_id", "cursor_ms",
                    from_epoch_millis("cursor_ms").alias("cursor"), "has_history"))


def flag_after_latest_play(rows: DataFrame, latest: DataFrame, now: dt.datetime,
                           buffer_minutes: int = BUFFER_MINUTES,
                           fallback_hours: int = FALLBACK_HOURS) -> DataFrame:
    """``rows`` with ``kept``: whether ``played_at`` is later than the cursor.

    ``latest`` has ``last_played_at`` of the listeners with stored plays, one
    row each.  A NULL ``played_at`` is never kept.
    """
    cursor = F.coalesce(F.col("last_played_at") - F.expr(f"INTERVAL {int(buffer_minutes)} MINUTES"),
                        F.lit(now) - F.expr(f"INTERVAL {int(fallback_hours)} HOURS"))
    return (rows.join(latest, "listener_id", "left")
            .select(*rows.columns, F.coalesce(F.col("played_at") > from_epoch_millis(epoch_millis(cursor)), F.lit(False)).alias("kept")))


def filter_after_cursor(flat: DataFrame, cursors: DataFrame) -> DataFrame:
    """Flat rows strictly later than their listener's cursor; equal is dropped."""
    return (flat.join(cursors.select("listener_id", "cursor"), "listener_id", "inner")
            .filter(F.col("played_at") > F.col("cursor"))
            .select(*flat.columns))
