"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, tables_dir) and works on all documents that its
predecessor kept.  Documents have the columns doc_id, text, lang, source and
n_chars; the last stage returns the pieces of the packed sequences.  Rows with
null texts hold no training data and leave at the quality stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.jaccard import one_per_group
from pulseframe.llm.jobs import END_ID, WORD_TOKENIZER
from pulseframe.llm.mixing import mixed_documents
from pulseframe.llm.packing import pack_documents
from pulseframe.llm.quality import clean_text, quality_measures
from pulseframe.llm.subwords import tokenizer_path
from pulseframe.llm.toxicity import fit_toxicity, toxicity_score
from pulseframe.storage import new_run_dir, write_and_reload
from pulseframe.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, does not reject."""
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the line-first quality rules, without their failed lines."""
    kept = quality_measures(docs).where("kept").select(*docs.columns).withColumn("text", clean_text(F.col("text")))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return one_per_group(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the proportions of their sources' target weights, repeated where a source is short."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of training sequences of at most 2,048 tokens, with their token ids."""
    return pack_documents(docs, tokenizer_path(WORD_TOKENIZER), END_ID, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_quality),
    ("near_copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, tables_dir), new_run_dir(spark, name))
    return docs
