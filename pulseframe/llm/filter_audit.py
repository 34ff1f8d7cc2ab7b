"""Audit of how document filters interact, over every order in which they could run.

Filters that look useful one by one often remove the same documents.  The audit
counts, for each order and each step in it, what the step keeps and removes, what
it would have removed had an earlier step not done so, and which good or toxic
documents it costs.

What happens to a document in all orders depends only on its mask: which filters
it fails, and its labels.  Every mask maps to one big integer made of fields of
FIELD_BITS bits, a field for each outcome of each step of each order.  Adding up
these integers counts all outcomes at once; a field holds up to 2**FIELD_BITS - 1
documents, so no sum runs into its neighbour.  Spark counts the masks first, so
each part of the corpus brings at most one row per mask to the addition.

A null text counts as empty; its words, and every document's, are runs of
anything but ASCII white space.  A document is a copy when a smaller doc_id has
the same text; rows that repeat a doc_id are no copies of each other, and rows
without one are copies of nothing.  Missing labels count as 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.subwords import limit_batches

# The filters by letter: too short, too repetitive, too many capitals, symbols, copy.
FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
SYMBOLS = b"#$%&*|"

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# Bytes that continue a character in UTF-8.
CONTINUATION = bytes(range(0x80, 0xC0))

# Bits of a mask beyond those of the filters.
GOOD, TOXIC = 1 << len(FILTERS), 2 << len(FILTERS)
FIELD_BITS = 64
OUTCOMES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
COUNTS = OUTCOMES + ("shapley",)


def failed_filters(text: bytes) -> int:
    """Bits of the filters that a text fails by itself (A to D)."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    characters = len(text) if text.isascii() else len(text.translate(None, CONTINUATION))
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITAL_PERCENT * characters) << 2
            | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def describe_texts(documents: DataFrame) -> DataFrame:
    """doc_id, part, text_key (128-bit hash of the text) and the filters that each text fails by itself."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(xxhash.xxh3_128_digest, texts), pa.binary()),
                 pa.array(map(failed_filters, texts), pa.int32())],
                names=["doc_id", "part", "text_key", "failed"])

    limit_batches(documents.sparkSession)
    part = F.coalesce(F.col("lang"), F.lit("")).alias("part")
    return (documents.select(F.col("doc_id").cast("long"), part, F.col("text").cast("binary"))
            .mapInArrow(describe, "doc_id long, part string, text_key binary, failed int"))


def count_masks(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and mask: part, mask, documents."""
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    mask = (F.col("failed") + F.when(F.col("quality") == 1, GOOD).otherwise(0)
            + F.when(F.col("toxic") == 1, TOXIC).otherwise(0))
    marked = describe_texts(documents).join(known, "doc_id", "left").withColumn("mask", mask)
    # Copies come together by text in three sums, each combined before its shuffle, so a
    # text that fills a third of the corpus sends on one row per part and mask.
    rows = marked.groupBy("text_key", "part", "mask", "doc_id").agg(F.count("*").alias("n"))
    alike = rows.groupBy("text_key", "part", "mask").agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("n_first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_without_id"))
    member = F.struct("part", "mask", "n", "first", "n_first", "n_without_id")
    texts = alike.groupBy("text_key").agg(F.min("first").alias("smallest"), F.collect_list(member).alias("members"))
    each = texts.select("smallest", F.explode("members").alias("m")).select("smallest", "m.*")
    originals = F.col("n_without_id") + F.when(F.col("first") == F.col("smallest"), F.col("n_first")).otherwise(0)
    copy = 1 << FILTERS.index("E")
    split = F.array(F.struct(F.col("mask"), originals.alias("n")),
                    F.struct((F.col("mask") + copy).alias("mask"), (F.col("n") - originals).alias("n")))
    return (each.select("part", F.explode(split).alias("s")).where("s.n > 0")
            .groupBy("part", F.col("s.mask").alias("mask")).agg(F.sum("s.n").alias("documents")))


def steps() -> list[tuple[str, int]]:
    """Every order of the filters with its steps from 1, in the order of the fields."""
    return [("".join(order), step) for order in permutations(FILTERS) for step in range(1, len(FILTERS) + 1)]


@lru_cache(maxsize=4 << len(FILTERS))
def packed_outcomes(mask: int) -> int:
    """All outcomes of a document with this mask, one field of FIELD_BITS each."""
    failed = mask & (1 << len(FILTERS)) - 1
    packed = bytearray()
    for order, step in steps():
        bit = 1 << FILTERS.index(order[step - 1])
        earlier = any(failed >> FILTERS.index(f) & 1 for f in order[:step - 1])
        fails = bool(failed & bit)
        removed = fails and not earlier
        for outcome in (not fails and not earlier, removed, fails and earlier, failed == bit,
                        removed and bool(mask & GOOD), removed and bool(mask & TOXIC)):
            packed += int(outcome).to_bytes(FIELD_BITS // 8, "little")
    return int.from_bytes(packed, "little")


def unpack(total: int) -> pd.DataFrame:
    """The counts in a sum of packed outcomes: one row per order and step."""
    width = FIELD_BITS // 8
    data = total.to_bytes(len(steps()) * len(OUTCOMES) * width, "little")
    fields = [int.from_bytes(data[i:i + width], "little") for i in range(0, len(data), width)]
    rows = [fields[i:i + len(OUTCOMES)] for i in range(0, len(fields), len(OUTCOMES))]
    table = pd.DataFrame(rows, columns=list(OUTCOMES), dtype="int64")
    table.insert(0, "filter_order", [order for order, _ in steps()])
    table.insert(1, "step", [step for _, step in steps()])
    applied = [order[step - 1] for order, step in steps()]
    table["shapley"] = table.groupby(applied)["removed"].transform("sum")
    return table


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Outcomes of every step of every filter order, per part of the corpus (its lang, null as empty).

    Columns: part, filter_order, step, kept, removed, redundant (fails, removed
    earlier), unique_fails (fails this filter only), good_lost, toxic_lost and
    shapley (what the filter removes, summed over all orders).  Divided by the
    number of orders, shapley is the filter's fair share of all removals.
    """
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(n * packed_outcomes(mask) for mask, n in zip(rows["mask"].tolist(), rows["documents"].tolist()))
        found = unpack(total)
        found.insert(0, "part", rows["part"].iloc[0])
        return found

    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS)
    return count_masks(documents, labels).groupBy("part").applyInPandas(add, schema)
