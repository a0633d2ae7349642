"""Near-duplicate documents by an exact n-gram Jaccard join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.shared import small, written
from encore.llm.similarity import Measure, similar_groups


def document_groups(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents linked by the similarity of their word n-grams.

    Returns ``doc_id``, ``n_shingles`` (distinct n-grams) and ``component_id``,
    the smallest ``doc_id`` reachable over links, itself included.  A document
    with fewer words than ``words`` has its whole sequence as one n-gram; NULL
    text and text without words have none and link with nothing.  Other columns
    of ``docs`` are ignored.  ``doc_id`` must be unique.
    """
    docs = docs.select("doc_id", "text")
    labels = similar_groups(docs, Measure(words=words, percent=percent))
    lowest = labels.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    found = labels.join(lowest, "label").select("doc_id", "n", "component_id")
    return (docs.select("doc_id").join(found, "doc_id", "left")
            .select("doc_id", F.coalesce("n", F.lit(0)).alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_similar_documents(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group, all columns."""
    later = document_groups(docs, words, percent).where("doc_id <> component_id").select("doc_id")
    return docs.join(small(written(later, "later-copies")), "doc_id", "left_anti").select(docs.columns)
