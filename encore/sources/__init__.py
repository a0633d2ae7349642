"""Sources and sinks: landed responses, the stored tables, the fact."""

from encore.sources.landed import landed_items, read_responses, read_responses_stream
from encore.sources.store import TableStore, read_tables

__all__ = ["TableStore", "landed_items", "read_responses", "read_responses_stream",
           "read_tables"]
