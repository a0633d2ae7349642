"""Backfill of plays that a load dropped because they landed behind the cursor.

Offline plays reach the service hours or days late, with their original time.
By then newer plays of the listener are stored, so the load leaves them out.
This job looks at every landed item again and adds what no stored play matches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore import schemas
from encore.operators.flatten import flatten_plays
from encore.operators.merge import arrivals, insert_if_absent
from encore.plans.ingest import MERGE_SPECS
from encore.session import checkpoint_root
from encore.sources.store import TableStore


def missing_plays(landed: DataFrame, plays: DataFrame) -> DataFrame:
    """The first arrival per listener and UTC second that no stored play shares.

    The service sometimes cuts ``played_at`` to whole seconds, so plays are
    matched by the second, whatever their track.
    """
    second = F.unix_seconds("played_at").alias("second")
    columns = [x for x in landed.columns if x not in ("listener_id", "batch_id", "response_id", "item_pos")]
    first = arrivals(landed.select("*", second), ["listener_id", "second"], first_cols=columns)
    return (first.join(plays.select("listener_id", second), ["listener_id", "second"], "left_anti")
            .select("first_arrival.*", "listener_id", *columns).select(*landed.columns))


def recover_late_plays(store: TableStore, responses: DataFrame) -> DataFrame:
    """Add the missing plays of all landed responses to the store and return them.

    Their artists, albums and tracks are added where absent; stored rows never
    change.  Plays are written last, so a stopped job is simply run again, and
    after a finished one nothing is missing.  Stored plays are read from the
    day of the earliest landed play on.
    """
    checkpoint_root(store.spark)
    store.recover_replace("tracks")
    store.create_missing()
    store.ensure_latest_plays()
    landed = flatten_plays(responses, dedupe=False)
    earliest = landed.agg(F.min("played_at")).first()[0]
    if earliest is None:
        return store.spark.createDataFrame([], schemas.PLAYS)
    missing = missing_plays(landed, store.read_plays_since(earliest - dt.timedelta(seconds=1))).checkpoint()
    for name in ("artists", "albums", "tracks", "plays"):
        store.append(name, insert_if_absent(missing, store.read(name), *MERGE_SPECS[name]))
    store.note_first_heard(missing)
    store.note_latest_plays(missing.withColumn("batch_id", F.lit(None).cast("long")))
    return missing.select(*schemas.PLAYS.fieldNames())
