"""Minutes, relative changes and their display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60000


def ms_to_minutes(ms: Column | str) -> Column:
    """Milliseconds to whole minutes, rounded half to even (6.5 -> 6).

    Decimal arithmetic keeps the division exact, so ties are real ties.
    """
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.bround(c.cast("decimal(38,0)") / F.lit(MS_PER_MINUTE), 0).cast("long")


def relative_change(current: Column | str, previous: Column | str) -> Column:
    """``(current - previous) / previous``; exactly 0.0 when previous is 0."""
    cur = F.col(current) if isinstance(current, str) else current
    prev = F.col(previous) if isinstance(previous, str) else previous
    return (F.when(prev == 0, F.lit(0.0))
            .otherwise((cur - prev).cast("double") / prev.cast("double")))


def percent_label(ratio: Column | str) -> Column:
    """Ratio as a percentage with one decimal, e.g. 1.5 -> '150.0%'.

    ``format_number`` with the pattern ``0.0`` rounds the exact double half to
    even and adds no digit grouping.
    """
    c = F.col(ratio) if isinstance(ratio, str) else ratio
    return F.concat(F.call_function("format_number", c * F.lit(100.0), F.lit("0.0")),
                    F.lit("%"))
