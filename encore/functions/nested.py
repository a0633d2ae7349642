"""Nested fields of a landed item."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def primary_artist(artists: Column | str) -> Column:
    """First element of a track's artist array, NULL when empty or NULL.

    ``get`` returns NULL past the end, where ``[0]`` would fail under ANSI
    mode.  Featured (later) artists are discarded.
    """
    c = F.col(artists) if isinstance(artists, str) else artists
    return F.get(c, 0)
