"""Runnable jobs: each applies one operator to a folder of tables and returns its result per row.

The tables are documents (doc_id, text, lang, source), labels (doc_id, quality, toxic), pages
(page_id, url, html) and embeddings (vec_id, embedding).  Tokenizer files come
from the folder in environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm import (
    attention, extraction, filter_audit, huffman, jaccard, mixing, neighbours, packing, phrases, quality, token_counts, toxicity,
)
from pulseframe.llm.subwords import limit_batches, tokenizer_path
from pulseframe.llm.urls import ALLOW, BLOCK, UrlRule, judge_urls
from pulseframe.storage import new_run_dir
from pulseframe.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
# Hosts and paths that are blocked or allowed whatever their pages look like; the longest fitting rule holds.
URL_RULES = [UrlRule(BLOCK, "net"), UrlRule(ALLOW, "example.net", "/en/"), UrlRule(BLOCK, "example.com", "/de/"),
             UrlRule(ALLOW, "org", "/fr/")]


def fold(key: Column) -> Column:
    """Which of five folds a document belongs to, by the checksum of its id."""
    return F.crc32(key.cast("string")) % 5


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; the labels of fold 0 are held out."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = toxicity.fit_toxicity(documents, labels.where(fold(F.col("doc_id")) != 0))
    scored = documents.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"),
                              toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(WORD_TOKENIZER),
                                  END_ID).drop("ids")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-first quality measures and verdict for every document."""
    return quality.quality_measures(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def mix_to_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix by cyclic source weights takes from every document, in serving order."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(documents).drop("text").sort("virtual_finish")


def group_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return (jaccard.similar_documents(read_table(spark, tables_dir, "documents"), width=3, percent=90)
            .select("doc_id", "n_shingles", "component_id"))


def round_trip_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents as read back from Huffman-coded token files written for them."""
    path = new_run_dir(spark, "token-files")
    huffman.write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_path(WORD_TOKENIZER), path, END_ID)
    return huffman.read_token_files(spark, path).drop("ids")


def count_tokens(spark: SparkSession, tables_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of `limit` tokens."""
    limit_batches(spark)
    documents = read_table(spark, tables_dir, "documents")
    return (documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                             token_counts.token_count(F.col("text"), tokenizer_path(BYTE_TOKENIZER)).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all embeddings."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extraction.extract_articles(pages).withColumn("n_chars", F.length("text").cast("long"))


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document; fold 1 is held out."""
    documents = read_table(spark, tables_dir, "documents")
    scored = attention.score_documents(documents, fold(F.col("doc_id")) != 1, tokenizer_path(WORD_TOKENIZER), END_ID)
    return scored.withColumn("held_out", fold(F.col("doc_id")) == 1)


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every web page, by rules and learnt path templates."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def find_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best phrases of every language."""
    return phrases.mine_phrases(read_table(spark, tables_dir, "documents"))


def audit_filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes, in every order, per language."""
    return filter_audit.audit_filters(*(read_table(spark, tables_dir, t) for t in ("documents", "labels")))
