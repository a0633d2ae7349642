"""Corpus operators applied to whole tables with production parameters.

Each query takes ``(spark, sf_dir)``, the folder of the tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.bpe import decode_documents, encode_documents
from encore.llm.byte_bpe import decode_bytes, encode_bytes
from encore.llm.document_join import document_groups
from encore.llm.embedding_dedup import similar_vectors
from encore.llm.line_dedup import drop_repeated_lines
from encore.llm.packing import pack_documents
from encore.llm.phrases import collocations
from encore.llm.quality import judge_quality
from encore.llm.repeats import drop_repeated_passages
from encore.llm.shared import table
from encore.llm.shards import whole_sequences, write_shards
from encore.llm.source_audit import divergence_audit
from encore.llm.url_rules import judge_urls, rule_table
from encore.session import checkpoint_root, join_path


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose five-word shingles are at least 75% similar."""
    return document_groups(table(spark, sf_dir, "documents"))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without lines that are at least 75% similar to an earlier line."""
    return drop_repeated_lines(table(spark, sf_dir, "documents")).select("doc_id", "lines_removed", "text")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return judge_quality(table(spark, sf_dir, "documents"))


#: Rules of the page filter: verdict, host (with subdomains) and path start.
PAGE_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
              ("block", "net", "/es/"), ("block", "net", "/fr/")]


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The longest rule that fits each page's URL, and its verdict."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, PAGE_RULES)).select("page_id", "host", "path", "rule", "verdict")


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vectors of equal label linked by a cosine of at least 0.93."""
    return similar_vectors(table(spark, sf_dir, "embeddings"))


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    found = decode_documents(encode_documents(table(spark, sf_dir, "documents"), _tokenizer()), _tokenizer())
    return found.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


#: Id that ends a document in packed sequences.
END_ID = 1


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the pieces of every document lie in sequences of 2,048 tokens."""
    pieces = pack_documents(table(spark, sf_dir, "documents"), _tokenizer(), END_ID)
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without passages of 100 bytes and more that occur earlier."""
    found = drop_repeated_passages(table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


#: Key of the training order.
ORDER_KEY = 20250601


def training_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as packed sequences in training order.

    Returns where each sequence lies, with the documents that it holds.
    """
    pieces = pack_documents(table(spark, sf_dir, "documents"), _tokenizer(), END_ID)
    folder = join_path(checkpoint_root(spark), f"shards-{uuid.uuid4().hex[:12]}")
    return write_shards(whole_sequences(pieces, 2048, pad_id=END_ID), folder, ORDER_KEY)


def byte_encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level token counts and digests of the ids and the decoded bytes of every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = decode_bytes(encode_bytes(table(spark, sf_dir, "documents"), ranks), ranks)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def frequent_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of every language."""
    return collocations(table(spark, sf_dir, "documents"))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and in which."""
    return divergence_audit(table(spark, sf_dir, "documents"))
