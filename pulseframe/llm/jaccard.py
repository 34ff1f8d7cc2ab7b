"""Groups of documents whose word shingles overlap, by T-occurrence search.

Two sets link when their Jaccard similarity reaches a threshold, that is, when
they share at least T shingles.  All but the T - 1 most frequent shingles of a
set form its prefix, and linked sets share a part of their prefixes.

1. Equal sets are one: only distinct sets take part.  A sketch of fixed size,
   counted over all documents, tells frequent shingles from rare ones.
2. Inverted lists of prefix shingles bring sets together.  Pairs that meet in
   short lists only must meet often enough; sets in long lists (large families
   of near copies) are searched block against block instead of being paired.
3. Within a block, DivideSkip finds every partner of a set: short inverted lists
   are merged with a heap, the long ones are only probed by binary search for
   candidates that can still reach T.
4. Links become connected components.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text
of fewer words than a shingle is one shingle as a whole; empty and null texts
have no shingles and link with nothing.  Repeated rows belong to the same set.
Work on a family of m near copies that are not all linked grows with m squared,
as every pair could be the link that joins it; the rows written grow with m.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.components import connected_components
from pulseframe.llm.subwords import limit_batches
from pulseframe.storage import new_run_dir, write_and_reload

# Counters of the frequency sketch (a power of two); 4 bytes each are sent to every executor.
SKETCH_BITS = 20
SKETCH_PARTS = 64
# Inverted lists up to this length are paired directly, longer ones searched in blocks.
SHORT_LIST = 48
# Sets in one side of a block.
BLOCK = 800
# Filters with up to this many keys are broadcast (16 bytes each), larger ones shuffled.
BROADCAST_KEYS = 1_000_000


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(hashes.tobytes())], np.uint64)
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i:len(hashes) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * np.uint64(0xBF58476D1CE4E5B9))


def needed_overlap(n: int, m: int, percent: int) -> int:
    """Fewest shared shingles of linked sets of n and m: 100 * shared >= percent * union."""
    return -(-percent * (n + m) // (100 + percent))


def prefix_length(n: int, percent: int) -> int:
    """Shingles of a set of n among which any linked set has one: all but T - 1, for the smallest partner."""
    return n - -(-percent * n // 100) + 1


def frequency_sketch(documents: DataFrame, width: int, bits: int = SKETCH_BITS) -> np.ndarray:
    """How many documents' shingles fall on each of 2**bits counters, over all documents."""
    part = (1 << bits) // SKETCH_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.int64)
        for batch in batches:
            found = [shingles(t, width) >> np.uint64(64 - bits) for t in batch.column(0).to_pylist()]
            if found:
                total += np.bincount(np.concatenate(found).astype(np.int64), minlength=1 << bits)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(SKETCH_PARTS), pa.int32()),
             pa.array([total[i * part:(i + 1) * part].astype("<u4").tobytes() for i in range(SKETCH_PARTS)], pa.binary())],
            names=["part", "counts"])

    def add(key, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(part, np.int64)
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(counts, "<u4")
        yield pd.DataFrame({"part": [key[0]], "counts": [np.minimum(total, 2**32 - 1).astype("<u4").tobytes()]})

    sums = (documents.select("text").mapInArrow(count, "part int, counts binary")
            .groupBy("part").applyInPandas(lambda key, rows: next(add(key, iter([rows]))), "part int, counts binary"))
    sketch = np.zeros(1 << bits, np.uint32)
    for row in sums.collect():  # SKETCH_PARTS rows, 4 * 2**bits bytes in all
        sketch[row["part"] * part:(row["part"] + 1) * part] = np.frombuffer(row["counts"], "<u4")
    return sketch


def shingle_sets(documents: DataFrame, width: int, percent: int, bits: int = SKETCH_BITS) -> DataFrame:
    """One row per document: doc_id, text_key, set_key, n_shingles and its prefix, rarest shingles first."""
    sketch = documents.sparkSession.sparkContext.broadcast(frequency_sketch(documents, width, bits))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sketch.value
        for batch in batches:
            keys, sizes, prefixes = [], [], []
            for text in batch.column(2).to_pylist():
                found = shingles(text, width)
                keys.append(set_key(found))
                sizes.append(len(found))
                order = np.argsort(counts[found >> np.uint64(64 - bits)], kind="stable")
                prefixes.append(found[order[:prefix_length(len(found), percent) if len(found) else 0]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(prefixes, pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "set_key", "n_shingles", "prefix"])

    return (documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
            .mapInArrow(describe, "doc_id long, text_key long, set_key long, n_shingles long, prefix array<long>"))


def set_key(found: np.ndarray) -> int:
    """A 64-bit fingerprint of a shingle set."""
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def divide_skip(lists: list[list[int]], needed: int) -> dict[int, int]:
    """Ids that occur in at least `needed` of the sorted lists, with their counts.

    The longest lists are set aside, fewer than `needed` of them, so every answer
    is in a short list.  Short lists are merged with a heap; an id that can still
    reach `needed` is then looked up in the long ones by binary search.
    """
    lists = sorted(lists, key=len)
    longest = len(lists[-1]) if lists else 0
    aside = min(needed - 1, int(needed / (0.01 * math.log(longest + 1) + 1)))
    cut = len(lists) - aside
    merged = [(i, sum(1 for _ in run)) for i, run in groupby(heapq.merge(*lists[:cut]))]
    found = np.array([x for x in merged if x[1] + aside >= needed], np.int64).reshape(-1, 2)
    ids, counts = found[:, 0], found[:, 1].copy()
    for k, long in enumerate(lists[cut:]):
        if not len(ids):
            break
        at = np.searchsorted(long, ids)
        counts += np.asarray(long)[np.minimum(at, len(long) - 1)] == ids
        alive = counts + (aside - k - 1) >= needed
        ids, counts = ids[alive], counts[alive]
    return dict(zip(ids.tolist(), counts.tolist()))


def linked_in_block(keys: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all linked sets of a block, at most one fewer than sets."""
    order = sorted(range(len(keys)), key=lambda i: len(sets[i]))
    keys, sets = [keys[i] for i in order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    by_shingle = np.argsort(flat, kind="stable")
    tokens, starts = np.unique(flat[by_shingle], return_index=True)
    owner, ends = owner[by_shingle], np.append(starts[1:], len(flat))
    root = list(range(len(keys)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for q, found in enumerate(sets):
        # Partners that come later are at least as large; equal pairs are met once.
        places = np.searchsorted(tokens, found)
        lists = [owner[a:b] for a, b in zip(starts[places], ends[places])]
        lists = [x[np.searchsorted(x, q + 1):] for x in lists if x[-1] > q]
        needed = needed_overlap(len(found), len(found), percent)
        if len(lists) < needed:
            continue
        for other, shared in divide_skip(lists, needed).items():
            if shared >= needed_overlap(len(found), len(sets[other]), percent) and find(q) != find(other):
                root[find(other)] = find(q)
                links.append((keys[q], keys[other]))
    return links


def _meetings(sets: DataFrame, percent: int) -> DataFrame:
    """Blocks of sets that can be linked: block, set_key."""
    postings = sets.select("set_key", "n_shingles", F.explode("prefix").alias("shingle"))
    lengths = postings.groupBy("shingle").agg(F.count("*").alias("length"), F.min("set_key").alias("hub")).where("length > 1")
    lengths = write_and_reload(lengths, new_run_dir(sets.sparkSession, "list-lengths"))
    # Short lists: pairs that share enough of their prefixes.
    member = F.struct("n_shingles", "set_key")
    short = (postings.join(lengths.where(F.col("length") <= SHORT_LIST), "shingle")
             .groupBy("shingle").agg(F.sort_array(F.collect_list(member)).alias("m")))
    pairs = (short.select(F.posexplode("m").alias("i", "x"), "m")
             .select("x", F.explode(F.filter(F.slice("m", F.col("i") + 2, SHORT_LIST),
                                             lambda y: percent * y["n_shingles"] <= 100 * F.col("x.n_shingles"))).alias("y"))
             .groupBy(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b"),
                      F.col("x.n_shingles").alias("n"), F.col("y.n_shingles").alias("m")).agg(F.count("*").alias("shared")))
    # Beyond the shorter prefix, at most T - 1 shingles of one of the two can be shared.
    rest = F.greatest(F.ceil(percent * F.col("n") / 100), F.ceil(percent * F.col("m") / 100)) - 1
    needed = F.ceil(percent * (F.col("n") + F.col("m")) / (100 + percent))
    near = write_and_reload(pairs.where(F.col("shared") >= needed - rest).select("a", "b"),
                            new_run_dir(sets.sparkSession, "near-pairs"))
    buckets = max(1, near.count() // BLOCK)
    block = F.concat_ws("/", F.lit("pair"), F.pmod(F.xxhash64("a"), F.lit(buckets)))
    paired = near.select(block.alias("block"), "a").union(near.select(block.alias("block"), "b")).toDF("block", "set_key")
    # Long lists: all sets that meet under the same smallest member, cut into parts that are searched two by two.
    family = (postings.join(lengths.where(F.col("length") > SHORT_LIST), "shingle").select("hub", "set_key").distinct())
    parts = family.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    own = F.pmod(F.xxhash64("set_key"), F.col("parts"))
    searched = (family.join(parts, "hub").withColumn("own", own)
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                .select(F.concat_ws("/", "hub", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "set_key"))
    return paired.union(searched).distinct()


def keep_keys(rows: DataFrame, keys: DataFrame, on: list[str], how: str = "left_semi") -> DataFrame:
    """Semi or anti join that broadcasts the keys only up to BROADCAST_KEYS of them."""
    return rows.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, on, how)


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Every document with its set and group: doc_id, text_key, n_shingles, set_key, group_key, component_id.

    Groups are the connected components of links between sets whose Jaccard
    similarity is at least `percent` / 100.  component_id is the smallest doc_id
    of the group; without shingles it is the document's own.
    """
    spark = documents.sparkSession
    limit_batches(spark)
    members = write_and_reload(shingle_sets(documents, width, percent), new_run_dir(spark, "shingle-sets"))
    sets = (members.where("n_shingles > 0").groupBy("set_key")
            .agg(F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n_shingles"), F.first("prefix").alias("prefix")))
    meetings = write_and_reload(_meetings(sets, percent), new_run_dir(spark, "blocks"))
    wanted = (members.select("set_key", "text_key").join(meetings.select("set_key").distinct(), "set_key", "left_semi")
              .groupBy("set_key").agg(F.min("text_key").alias("text_key")))
    wanted = write_and_reload(wanted, new_run_dir(spark, "wanted-texts"))
    keyed = documents.select(F.xxhash64("text").alias("text_key"), "text")
    texts = keep_keys(keyed, wanted.select("text_key"), ["text_key"])
    # Exact copies are common, so one text is kept per key before it is sent on.
    texts = texts.groupBy("text_key").agg(F.first("text").alias("text")).join(wanted, "text_key").select("set_key", "text")

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        links = linked_in_block(rows["set_key"].tolist(), [shingles(t, width) for t in rows["text"]], percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    links = meetings.join(texts, "set_key").groupBy("block").applyInPandas(search, "a long, b long")
    groups = connected_components(links)
    rows = (members.drop("prefix").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
            .withColumn("group_key", F.coalesce("root", "set_key")).drop("root"))
    smallest = rows.where("n_shingles > 0").groupBy("group_key").agg(F.min("doc_id").alias("component_id"))
    return (rows.join(smallest, "group_key", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))))


def one_per_group(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest doc_id stays.

    Documents without shingles stay.  Rows that repeat a kept document's id and
    text are dropped too.
    """
    grouped = similar_documents(documents, width, percent).where("n_shingles > 0")
    best = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    rows = grouped.groupBy("group_key", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    rows = write_and_reload(rows, new_run_dir(documents.sparkSession, "groups"))
    kept = rows.groupBy("group_key").agg(F.min(best).alias("k")).select("k.doc_id", "k.text_key")
    marked = (rows.join(kept.withColumn("kept", F.lit(True)),
                        rows["doc_id"].eqNullSafe(kept["doc_id"]) & (rows["text_key"] == kept["text_key"]), "left")
              .select(F.xxhash64(rows["doc_id"], rows["text_key"]).alias("_row"), "kept", "copies"))
    keyed = documents.withColumn("_row", F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text")))
    left = keep_keys(keyed, marked.where("kept is null").select("_row"), ["_row"], "left_anti")
    repeated = marked.where("kept and copies > 1").select("_row")
    once = keep_keys(left, repeated, ["_row"], "left_anti")
    return once.union(keep_keys(left, repeated, ["_row"]).dropDuplicates(["_row"])).select(*documents.columns)
