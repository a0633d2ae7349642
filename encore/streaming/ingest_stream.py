"""The ingest job as a stream: each landed batch is one ingest run.

A micro-batch holds all files that landed since the last one, and is applied
with ``run_ingest`` for every landing ``batch_id`` it holds, in ascending
order.  Progress is kept per micro-batch and landing batch, so files that
arrive later for a known batch are loaded too, and a micro-batch that is
delivered again after a failure is not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.plans.ingest import batch_now, run_ingest
from encore.sources.landed import read_responses_stream
from encore.sources.store import TableStore


def apply_micro_batch(batch: DataFrame, store_root: str, landing_epoch: dt.datetime,
                      delivery: str | None = None) -> list:
    """Apply every landing batch of a micro-batch, oldest first."""
    store = TableStore(batch.sparkSession, store_root)
    ids = [r["batch_id"] for r in
           batch.select("batch_id").distinct().orderBy("batch_id").collect()]
    results = []
    for b in ids:
        part = batch.filter(F.col("batch_id") == b)
        results.append(run_ingest(store, part, batch_now(landing_epoch, b), batch_id=b, delivery=delivery))
    return results


def start_ingest_stream(spark: SparkSession, landing_path: str, store_root: str,
                        checkpoint_path: str, landing_epoch: dt.datetime, *,
                        fmt: str = "parquet", available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start the stream.  ``available_now`` processes what has landed and
    stops; otherwise it polls with ``processing_time``."""
    stream = read_responses_stream(spark, landing_path, fmt)

    def handle(batch_df: DataFrame, epoch_id: int) -> None:
        apply_micro_batch(batch_df, store_root, landing_epoch, delivery=f"epoch-{epoch_id}")

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
