"""Standard parameters and table loading shared by the named queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from encore.session import join_path
from encore.sources.landed import read_responses
from encore.sources.store import read_tables

UTC = dt.timezone.utc

# Report week of the standard queries (local dates) and the report's "today".
REPORT_START = dt.date(2025, 5, 19)
REPORT_END = dt.date(2025, 5, 25)
REPORT_TODAY = dt.date(2025, 6, 1)

# Landing calendar: batch b is loaded at LANDING_EPOCH + b days.
LANDING_EPOCH = dt.datetime(2025, 6, 1, tzinfo=UTC)

# Clock of a single run over the whole landed span.
SINGLE_RUN_NOW = dt.datetime(2025, 7, 1, tzinfo=UTC)

TOP_K = 5


def tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, tables_dir)


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_responses(spark, join_path(tables_dir, "play_responses.parquet"))
