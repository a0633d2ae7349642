"""Relational operators: flatten, cursor, normalise, merge, fact, report."""
