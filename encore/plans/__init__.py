"""Jobs composed from the operators: ingest, fact refresh, period report."""
