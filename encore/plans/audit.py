"""Load and refresh audit rows.

A load run appends: ``ALL``/``START``; one row per table load (``SKIP`` with 0
for an empty batch, ``SUCCESS`` with the merge's row count, or ``FAILURE``
with 0); then ``ALL`` with ``SUCCESS`` and the plays inserted, or
``FAILURE``.  A run whose responses hold no item logs only the two ``ALL``
rows.  Rows carry the landing ``batch_id`` so a redelivered batch can be
recognised, and a sequence number that fixes their order.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from encore import schemas

log = logging.getLogger(__name__)

TABLE_ORDER = ("artists", "albums", "tracks", "plays")
SKIP, SUCCESS, FAILURE, START = "SKIP", "SUCCESS", "FAILURE", "START"


def audit_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of ``(batch_id, seq, table_name, status, row_count, message)``."""
    now = dt.datetime.now(dt.timezone.utc)
    data = [(b, s, t, st, int(n), m, now) for (b, s, t, st, n, m) in rows]
    return spark.createDataFrame(data, schemas.LOAD_AUDIT)


def append_audit(store, rows: list[tuple]) -> None:
    """Append audit rows; a failed audit write is logged, never raised."""
    if rows:
        append_audit_frame(store, audit_frame(store.spark, rows).coalesce(1))


def append_audit_frame(store, frame: DataFrame) -> None:
    """Append rows with the columns of the load audit, as ``append_audit``."""
    try:
        store.append("load_audit", frame)
    except Exception as exc:  # the load itself must not fail on its audit
        log.error("could not write load audit rows: %s", exc)


def message_for(table: str, status: str, count: int) -> str:
    if status == SKIP:
        return "No new data."
    if status == FAILURE:
        return f"Load of {table} failed."
    if table == "ALL":
        return "Load completed." if count else "No new plays."
    return f"{count} rows merged." if count else "No new data."
