"""Structured Streaming jobs over a folder of landed responses."""

from encore.streaming.ingest_stream import apply_micro_batch, start_ingest_stream
from encore.streaming.late_plays import (
    accept_batch,
    initial_recent_keys,
    start_late_plays_stream,
)

__all__ = ["accept_batch", "apply_micro_batch", "initial_recent_keys",
           "start_ingest_stream", "start_late_plays_stream"]
