"""Packing documents into training sequences by cutting-stock column generation.

Documents longer than a sequence fill whole sequences first; what remains of
each is a piece shorter than a sequence.  The histogram of piece lengths, in a
fixed number of length classes, is all that the planner sees: a linear program
chooses how often each pattern (a combination of classes that fits into one
sequence) is used, and a knapsack over its dual prices finds the next pattern
worth adding.  The rounded patterns are then dealt to the pieces by their rank
within their class, which needs no communication between pieces.

A null text is an empty document: only the end token.  Repeated rows are
documents of their own.  An empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.llm.subwords import encoder, limit_batches, slices
from pulseframe.storage import new_run_dir, write_and_reload

CAPACITY = 2048
# Width of a length class in tokens.
UNIT = 8
# The linear program stops within this share of its optimum, or after MAX_PATTERNS patterns.
MAX_GAP = 0.003
MAX_PATTERNS = 3_000

PIECES = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(),
          "ids_crc32": pa.int64(), "ids": pa.binary(), "task": pa.int32(), "class": pa.int32(), "place": pa.int64()}
PIECES_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, ids_crc32 long, ids binary, "
                 "task int, class int, place long")


def cut_documents(documents: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY,
                  unit: int = UNIT, with_ids: bool = False) -> DataFrame:
    """Token pieces of every document: whole sequences, then one shorter rest.

    ids_crc32 is the checksum of a piece's ids as unsigned 32-bit little-endian
    numbers, ids are those bytes if asked for.  Each piece carries its length
    class (0: a whole sequence) and its place in the class within its task.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        tokens = encoder(tokenizer)
        seen: dict[int, int] = {}
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for a, b in slices(texts):
                ids, bounds = tokens.encode(texts[a:b])
                rows = []
                for key, first, last in zip(keys[a:b], bounds[:-1].tolist(), bounds[1:].tolist()):
                    own = np.append(ids[first:last], end_id).astype("<u4")
                    for start in range(0, len(own), capacity):
                        piece = own[start:start + capacity]
                        data = piece.tobytes()
                        kind = 0 if len(piece) == capacity else -(-len(piece) // unit)
                        seen[kind] = seen.get(kind, 0) + 1
                        rows.append((key, start, len(piece), len(own), zlib.crc32(data), data if with_ids else None,
                                     task, kind, seen[kind] - 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), PIECES.values())], names=list(PIECES))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES_SCHEMA)


def best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits, by dynamic programming over the room."""
    value = np.zeros(room + 1)
    choice = np.full(room + 1, -1)
    usable = np.searchsorted(sizes, np.arange(room + 1), side="right")
    for at in range(1, room + 1):
        value[at] = value[at - 1]
        if n := usable[at]:
            gains = prices[:n] + value[at - sizes[:n]]
            pick = gains.argmax()
            if gains[pick] > value[at] + 1e-12:
                value[at], choice[at] = gains[pick], pick
    pattern, at = np.zeros(len(sizes)), room
    while at > 0:
        if choice[at] < 0:
            at -= 1
        else:
            pattern[choice[at]] += 1
            at -= sizes[choice[at]]
    return float(value[room]), pattern


def plan_patterns(histogram: dict[int, int], room: int, gap: float = MAX_GAP) -> list[tuple[int, dict[int, int]]]:
    """How often to use which pattern: (times, {class: pieces}) covering the histogram.

    Revised simplex with generated columns, started from single-class patterns.
    The solution is rounded down; the few pieces left are packed largest first.
    """
    sizes = np.array(sorted(k for k, n in histogram.items() if n > 0))
    if not len(sizes):
        return []
    demand = np.array([histogram[k] for k in sizes], float)
    basis = np.diag((room // sizes).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    used = inverse @ demand
    for step in range(MAX_PATTERNS):
        prices = inverse.sum(0)
        worth, pattern = best_pattern(prices, sizes, room)
        # The optimum is at least the current value divided by this worth.
        if worth <= 1 + gap:
            break
        column = inverse @ pattern
        ratios = np.where(column > 1e-9, used / np.where(column > 1e-9, column, 1), np.inf)
        out = int(ratios.argmin())
        basis[:, out] = pattern
        row = inverse[out] / column[out]
        inverse = inverse - np.outer(column, row)
        inverse[out] = row
        if step % 50 == 49:  # one Newton step takes out the rounding errors
            inverse = 2 * inverse - np.einsum("ij,jk->ik", inverse, np.einsum("ij,jk->ik", basis, inverse))
        used = np.maximum(inverse @ demand, 0)
    plan, left = [], demand.astype(int)
    for times, pattern in sorted(zip(np.floor(used + 1e-7).astype(int), basis.T.astype(int)), key=lambda x: -x[0]):
        wanted = pattern > 0
        times = min(times, *(left[wanted] // pattern[wanted])) if wanted.any() else 0
        if times > 0:
            left = left - times * pattern
            plan.append((int(times), {int(s): int(n) for s, n in zip(sizes, pattern) if n}))
    return plan + _first_fit({int(s): int(n) for s, n in zip(sizes, left) if n}, room)


def _first_fit(left: dict[int, int], room: int) -> list[tuple[int, dict[int, int]]]:
    """Pack the remaining pieces by filling one sequence after the other, largest first."""
    plan = []
    while left:
        free, pattern = room, {}
        for size in sorted(left, reverse=True):
            if n := min(left[size], free // size):
                pattern[size] = n
                free -= n * size
        times = min(left[s] // n for s, n in pattern.items())
        for size, n in pattern.items():
            left[size] -= n * times
            if not left[size]:
                del left[size]
        plan.append((times, pattern))
    return plan


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY,
                   unit: int = UNIT, with_ids: bool = False) -> DataFrame:
    """Pieces of all documents with their sequence and their place in it.

    Columns: doc_id, start (in the document), length, doc_tokens, ids_crc32,
    ids (null unless asked for), sequence_id and offset (in the sequence).
    Every token of every document lies in exactly one piece; sequences hold at
    most `capacity` tokens, without gaps.
    """
    spark = documents.sparkSession
    limit_batches(spark)
    # The stored pieces keep their ranks if a task is repeated later.
    pieces = write_and_reload(cut_documents(documents, tokenizer, end_id, capacity, unit, with_ids),
                              new_run_dir(spark, "pieces"))
    counts = pieces.groupBy("class", "task").count()
    # One number per length class reaches the planner.
    histogram = {r["class"]: r["n"] for r in counts.groupBy("class").agg(F.sum("count").alias("n")).collect()}
    whole = histogram.pop(0, 0)
    slots, sequence, dealt = [(0, 0, whole, 1, 0)], whole, dict.fromkeys(histogram, 0)
    for times, pattern in plan_patterns(histogram, capacity // unit):
        for size, n in pattern.items():
            slots.append((size, dealt[size], dealt[size] + n * times, n, sequence))
            dealt[size] += n * times
        sequence += times
    plan = (spark.createDataFrame(slots, "class int, first long, last long, each long, sequence long")
            .groupBy("class").agg(F.collect_list(F.struct("first", "last", "each", "sequence")).alias("slots")))
    earlier = Window.partitionBy("class").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("class", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("earlier"))
    slot = F.filter("slots", lambda s: (s["first"] <= F.col("rank")) & (F.col("rank") < s["last"]))[0]
    placed = (pieces.join(offsets, ["class", "task"]).withColumn("rank", F.col("earlier") + F.col("place"))
              .join(F.broadcast(plan), "class")  # one row per length class
              .withColumn("slot", slot)
              .withColumn("sequence_id", F.col("slot.sequence")
                          + F.floor((F.col("rank") - F.col("slot.first")) / F.col("slot.each"))))
    before = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "class", "rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select("doc_id", "start", "length", "doc_tokens", "ids_crc32", "ids", "sequence_id",
                         F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long").alias("offset"))
