"""Streaming acceptance of new plays, per listener.

A landed play is accepted when it is strictly later than its listener's
latest known play (stored or accepted in an earlier landing batch) minus a
buffer, and its ``(listener_id, played_at)`` is not known yet.  A listener
without any known play has no limit.  Within one landing batch the limit uses
earlier batches only, and the first arrival per key wins.

State is the set of *recent keys*: per listener, the known keys later than
its latest play minus the buffer.  Older keys can never pass the time rule,
so the state stays bounded by the buffer window, and the listener's latest
play is the maximum of its recent keys.  The state is a small table
versioned by micro-batch under the job's folder; each micro-batch reads the
previous version, and writes its accepted plays and the next version with
plain DataFrame operations.  Rerunning a micro-batch rewrites the same two
outputs, so redelivery is harmless.  Keeping the work in DataFrame plans
(partial aggregation per listener and key) means a listener holding a large
share of a batch never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from encore.operators.cursor import BUFFER_MINUTES
from encore.operators.flatten import flatten_plays
from encore.operators.merge import ARRIVAL_COLUMNS, arrivals
from encore.session import join_path
from encore.sources.landed import read_responses_stream
from encore.sources.store import list_folders, path_exists

KEYS = ["listener_id", "played_at"]
ACCEPTED = "listener_id long, played_at timestamp, track_id string"
#: All that decides on a play; names and albums need not be stored on the way.
ACCEPTANCE_COLUMNS = [*KEYS, "track_id", *ARRIVAL_COLUMNS]
RECENT = T.StructType([
    T.StructField("listener_id", T.LongType()),
    T.StructField("played_at", T.TimestampType()),
])


def _buffer(minutes: int):
    return F.expr(f"INTERVAL {int(minutes)} MINUTES")


def recent_keys(keys: DataFrame, buffer_minutes: int = BUFFER_MINUTES) -> DataFrame:
    """Keys later than their listener's latest play minus the buffer."""
    latest = keys.groupBy("listener_id").agg(F.max("played_at").alias("latest"))
    return (keys.join(latest, "listener_id")
            .filter(F.col("played_at") > F.col("latest") - _buffer(buffer_minutes))
            .select(*KEYS).distinct())


def initial_recent_keys(stored_plays: DataFrame, buffer_minutes: int = BUFFER_MINUTES) -> DataFrame:
    """Starting state from the stored plays."""
    return recent_keys(stored_plays.select(*KEYS), buffer_minutes)


def accept_batch(flat: DataFrame, state: DataFrame,
                 buffer_minutes: int = BUFFER_MINUTES) -> tuple[DataFrame, DataFrame]:
    """Accepted plays of one landing batch and the next state."""
    accepted = accepted_plays(flat, state, buffer_minutes)
    return accepted, recent_keys(state.unionByName(accepted.select(*KEYS)), buffer_minutes)


def accepted_plays(flat: DataFrame, state: DataFrame, buffer_minutes: int = BUFFER_MINUTES) -> DataFrame:
    """The plays of one landing batch that are new and not too late."""
    latest = state.groupBy("listener_id").agg(F.max("played_at").alias("latest"))
    limited = (flat.join(latest, "listener_id", "left")
               .filter(F.col("latest").isNull()
                       | (F.col("played_at") > F.col("latest") - _buffer(buffer_minutes)))
               .drop("latest"))
    fresh = limited.join(state, KEYS, "left_anti")
    return arrivals(fresh, KEYS, first_cols=["track_id"]).drop("first_arrival")


class _StateVersions:
    """Versions of the recent-key table, one folder per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, epoch: int) -> str:
        return join_path(self.root, f"v={epoch:012d}")

    def latest_before(self, epoch: int) -> int | None:
        found = []
        for name, _ in list_folders(self.spark, self.root):
            if name.startswith("v=") and path_exists(self.spark, join_path(self.root, name, "_SUCCESS")):
                v = int(name[2:])
                if v < epoch:
                    found.append(v)
        return max(found) if found else None

    def read(self, epoch: int) -> DataFrame:
        return self.spark.read.schema(RECENT).parquet(self.path(epoch))

    def write(self, epoch: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(epoch))


def start_late_plays_stream(spark: SparkSession, landing_path: str, stored_plays: DataFrame,
                            job_root: str, checkpoint_path: str, *,
                            buffer_minutes: int = BUFFER_MINUTES, fmt: str = "parquet",
                            available_now: bool = True) -> StreamingQuery:
    """Start the acceptance stream.  Accepted plays go to
    ``job_root/accepted/epoch=<n>``; state versions to ``job_root/state``."""
    versions = _StateVersions(spark, join_path(job_root, "state"))
    out_root = join_path(job_root, "accepted")
    stream = read_responses_stream(spark, landing_path, fmt)

    def handle(batch_df: DataFrame, epoch_id: int) -> None:
        session = batch_df.sparkSession
        out = join_path(out_root, f"epoch={epoch_id:012d}")
        prev = versions.latest_before(epoch_id)
        before = (versions.read(prev) if prev is not None
                  else initial_recent_keys(stored_plays, buffer_minutes).checkpoint(eager=True))
        flat = flatten_plays(batch_df, dedupe=False).select(*ACCEPTANCE_COLUMNS).checkpoint(eager=True)
        ids = [r["batch_id"] for r in flat.select("batch_id").distinct().orderBy("batch_id").collect()]
        if not ids:
            session.createDataFrame([], ACCEPTED).write.mode("overwrite").parquet(out)
        state = before
        for b in ids:
            accepted = accepted_plays(flat.filter(F.col("batch_id") == b), state, buffer_minutes)
            accepted.write.mode("overwrite" if b == ids[0] else "append").parquet(out)
            # What this micro-batch has accepted so far is read back, not computed again.
            known = before.unionByName(session.read.schema(ACCEPTED).parquet(out).select(*KEYS))
            state = recent_keys(known, buffer_minutes)
            if b != ids[-1]:
                state = state.checkpoint(eager=True)
        versions.write(epoch_id, state)

    writer = (stream.writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_accepted(spark: SparkSession, job_root: str) -> DataFrame:
    """All plays the stream has accepted so far."""
    path = join_path(job_root, "accepted")
    if not path_exists(spark, path):
        return spark.createDataFrame([], ACCEPTED)
    return spark.read.parquet(path).select("listener_id", "played_at", "track_id")
