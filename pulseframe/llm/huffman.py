"""Token-id files in canonical length-limited Huffman code.

The code is fitted to the counts of token ids over all documents.  Files hold
whole documents in ascending order of their id, cut into blocks that decode
independently.  A block keeps the bit offset of every LANE-th token, so that its
lanes are decoded side by side with one table lookup per token.

File format: a Parquet table with one row per block (part, block, doc_ids,
lengths, lanes, bits), beside a Parquet table with the code lengths by token
id.  Parquet is the container because any store that Spark reaches can hold it.
Codes are assigned in order of (length, id), so the lengths define the code.

A null text is an empty document and holds only the end token.  Null ids sort
first; repeated rows are documents of their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe.llm.subwords import encoder, limit_batches, slices
from pulseframe.storage import new_run_dir

MAX_BITS = 16
# Tokens between two bit offsets of a block.

LANE = 128


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Lengths of an optimal prefix code of at most `limit` bits, by package-merge; 0 for unused ids."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    # Per level, which entries of the merged list are packages rather than single ids.
    levels, merged = [], weights
    packaged = np.zeros(len(weights), bool)
    for _ in range(limit - 1):
        levels.append(packaged)
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        merged, packaged = both[order], order >= len(weights)
    levels.append(packaged)
    take = 2 * len(used) - 2
    for packaged in reversed(levels):
        packages = int(packaged[:take].sum())
        lengths[used[:take - packages]] += 1
        take = 2 * packages
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Code of every id, numbered in order of (length, id)."""
    codes = np.zeros(len(lengths), np.int64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = np.int64(1) << (MAX_BITS - lengths[order].astype(np.int64))
    codes[order] = (np.cumsum(steps) - steps) >> (MAX_BITS - lengths[order].astype(np.int64))
    return codes


def encode_block(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Bits of a block and the bit offset of every LANE-th token."""
    sizes = lengths[ids].astype(np.int64)
    ends = np.cumsum(sizes)
    at = ends - sizes
    # A code of up to 16 bits touches at most three bytes.
    spread = codes[ids] << (24 - sizes - (at & 7))
    total = (int(ends[-1]) + 7) // 8 + 3 if len(ids) else 3
    data = np.zeros(total)
    for i in range(3):
        data += np.bincount((at >> 3) + i, weights=(spread >> (16 - 8 * i)) & 255, minlength=total)
    return data.astype(np.uint8).tobytes(), at[::LANE]


def decode_block(bits: bytes, lanes: np.ndarray, total: int, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Token ids of a block; `symbols` and `sizes` are looked up by the next MAX_BITS bits."""
    data = np.frombuffer(bits, np.uint8).astype(np.int64)
    window = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    out = np.zeros((LANE, len(lanes)), np.uint32)
    at = lanes.astype(np.int64)
    last = total - LANE * (len(lanes) - 1)
    for step in range(LANE if len(lanes) > 1 else last):
        if step == last:  # the last lane may be shorter
            at = at[:-1]
        peek = (window[at >> 3] >> (8 - (at & 7))) & 0xFFFF
        out[step, :len(at)] = symbols[peek]
        at = at + sizes[peek]
    return out.T.reshape(-1)[:total]


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbol and code length for every value of the next MAX_BITS bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    repeats = 1 << (MAX_BITS - lengths[order].astype(np.int64))
    symbols = np.zeros(1 << MAX_BITS, np.uint32)
    sizes = np.ones(1 << MAX_BITS, np.int64)
    symbols[:repeats.sum()] = np.repeat(order, repeats)
    sizes[:repeats.sum()] = np.repeat(lengths[order], repeats)
    return symbols, sizes


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end_id: int = 1) -> None:
    """Encode all documents and write them below `path` (tables `blocks` and `code`)."""
    spark = documents.sparkSession
    limit_batches(spark)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part = encoder(tokenizer), TaskContext.get().partitionId()
        order = 0
        for batch in batches:
            keys, texts = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
            for a, b in slices(texts):
                ids, bounds = tokens.encode(texts[a:b])
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = (bounds + np.arange(len(bounds))).tolist()
                small = ids.astype("<u2") if tokens.vocabulary <= 1 << 16 else ids
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([order], pa.int32()),
                     pa.array([keys[a:b].to_pylist()], pa.list_(pa.int64())),
                     pa.array([np.diff(bounds)], pa.list_(pa.int64())), pa.array([small.tobytes()], pa.binary())],
                    names=["part", "block", "doc_ids", "lengths", "ids"])
                order += 1

    schema = "part int, block int, doc_ids array<long>, lengths array<long>, ids binary"
    raw = new_run_dir(spark, "token-ids")
    in_order = (documents.select(F.col("doc_id").cast("long"), "text")
                .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    in_order.mapInArrow(tokenize, schema).write.option("compression", "zstd").parquet(raw)
    stored = spark.read.schema(schema).parquet(raw)
    vocabulary = encoder(tokenizer).vocabulary
    width = "<u2" if vocabulary <= 1 << 16 else "<u4"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                total += np.bincount(np.frombuffer(ids.as_buffer(), width), minlength=vocabulary)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen], pa.int64())], names=["id", "n"])

    # One row per token id of the vocabulary.
    totals = stored.select("ids").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(vocabulary, np.int64)
    counts[totals["id"]] = totals["n"]
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    spark.createDataFrame(pd.DataFrame({"id": np.flatnonzero(lengths), "bits": lengths[lengths > 0].astype(int)}),
                          "id int, bits int").coalesce(1).write.parquet(f"{path}/code")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = np.frombuffer(batch.column(4)[row].as_buffer(), width)
                bits, lanes = encode_block(ids, lengths, codes)
                yield pa.RecordBatch.from_arrays(
                    [c[row:row + 1] for c in batch.columns[:4]]
                    + [pa.array([lanes], pa.list_(pa.int64())), pa.array([bits], pa.binary())],
                    names=["part", "block", "doc_ids", "lengths", "lanes", "bits"])

    stored.mapInArrow(compress, "part int, block int, doc_ids array<long>, lengths array<long>, lanes array<long>, bits binary"
                      ).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Documents of token files: doc_id, start (tokens before it), n_tokens, ids_crc32 and, if asked for, ids.

    ids are unsigned 32-bit little-endian numbers; ids_crc32 is their checksum.
    """
    code = spark.read.parquet(f"{path}/code").toPandas()  # one row per token id
    lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 1, np.uint8)
    lengths[code["id"]] = code["bits"]
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    # Tokens before each part (one row per part), then before each block within its part.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.withColumn("inside", F.coalesce(F.sum("n").over(within), F.lit(0)))
              .join(parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "part")
              .select("part", "block", (F.col("before") + F.col("inside")).alias("first")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, bits = decoding_table(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                part, block, keys, counts, lanes, data = (c[row] for c in batch.columns)
                counts = np.asarray(counts.values)
                ids = decode_block(data.as_py(), np.asarray(lanes.values), int(counts.sum()), symbols, bits).astype("<u4")
                ends = np.cumsum(counts)
                raw = memoryview(ids.tobytes())
                own = [raw[4 * a:4 * b] for a, b in zip((ends - counts).tolist(), ends.tolist())]
                n = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * n, pa.int32()), pa.array([block.as_py()] * n, pa.int32()), keys.values,
                     pa.array(ends - counts, pa.int64()), pa.array(counts, pa.int64()),
                     pa.array([zlib.crc32(x) for x in own], pa.int64()),
                     pa.array([bytes(x) if with_ids else None for x in own], pa.binary())],
                    names=["part", "block", "doc_id", "inside", "n_tokens", "ids_crc32", "ids"])

    decoded = (blocks.select("part", "block", "doc_ids", "lengths", "lanes", "bits")
               .mapInArrow(decode, "part int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long, ids binary"))
    return (decoded.join(starts, ["part", "block"])
            .select("doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32", "ids"))
