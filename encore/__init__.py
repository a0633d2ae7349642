"""encore: listening-history analytics on Spark.

Ingests landed recently-played responses (nested play events), merges them
idempotently into artist, album, track and play tables, rebuilds a
denormalized play fact with local-time calendar columns, and reports per
listener period statistics: minutes listened, distinct tracks and artists
against the previous period, top tracks and artists, and a weekday-by-hour
heatmap.  Everything is expressed with the DataFrame and Structured Streaming
APIs so Catalyst plans the work and Spark distributes it.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
