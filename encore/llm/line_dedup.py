"""Removal of repeated and nearly repeated lines across a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.shared import BROADCAST_ROWS, written
from encore.llm.similarity import Measure, later_items


def later_matches(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Every line that repeats an earlier one: ``doc_id`` and ``line``.

    Texts are split at line feeds and lines are numbered from 0.  Two lines
    match when the Jaccard similarity of their word shingles reaches
    ``percent``; a line with fewer words than ``words`` is one shingle.  A line
    is earlier if its ``doc_id`` is smaller or, in one text, its number.  A line
    that matches no earlier one stays, even if a later line matches both it and
    an earlier one.  Lines without words match nothing.
    """
    return later_items(docs.select("doc_id", "text"), Measure(lines=True, words=words, percent=percent, parity_bits=256))


def _without(text: str, gone: str) -> Column:
    """The text without the lines of some numbers.  It never leaves the JVM, whose
    executors have little memory left for copies of texts in Python workers."""
    def rest(lines: Column) -> Column:
        numbers = F.sequence(F.lit(0).cast("long"), F.size(lines).cast("long") - 1)
        return F.array_join(F.transform(F.array_except(numbers, F.col(gone)), lambda i: F.get(lines, i.cast("int"))), "\n")

    # An array of one, so that the text is split once and not for every line.
    return F.get(F.transform(F.array(F.split(text, "\n")), rest), F.lit(0))


def drop_repeated_lines(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Remove later matches from ``text``; see ``later_matches``.

    All rows and columns stay, in their order; ``lines_removed`` is added (and
    replaces a column of that name).  NULL and empty texts are unchanged.  A document of
    which every line repeats keeps its row with an empty text.
    """
    gone = written(later_matches(docs, words, percent), "repeated-lines")
    few = gone.count() <= BROADCAST_ROWS
    by_doc = gone.groupBy("doc_id").agg(F.collect_list("line").alias("__gone"))
    found = docs.drop("lines_removed").join(F.broadcast(by_doc) if few else by_doc, "doc_id", "left")
    return found.select(*(F.when(F.col("__gone").isNull(), F.col("text")).otherwise(_without("text", "__gone")).alias("text")
                          if x == "text" else F.col(x) for x in docs.columns if x != "lines_removed"),
                        F.when(F.col("__gone").isNull(), 0).otherwise(F.size("__gone")).cast("long").alias("lines_removed"))
