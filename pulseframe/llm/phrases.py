"""Phrases whose words occur together far more often than chance, per language.

A phrase of k words is a pair of neighbouring phrases of k - 1 words that share
all but one word each, so phrases of every length are found as pairs:

1. Words are counted, and those with MIN_COUNT occurrences or more are kept.
2. Neighbouring kept words are pairs.  The most frequent words are ranked and
   numbered, which puts the bulk of all pairs into few square tiles of the table
   of pairs.  A crowded tile is counted by direct address (one dense NumPy
   bincount); the pairs of sparse tiles, and those with unranked words, are sorted
   and counted as coordinates.
3. Spark adds up the counts of all tasks.  Pairs that reach MIN_COUNT are ranked
   and numbered in turn, and step 2 finds phrases of one more word.

No phrase can be more frequent than its parts, so nothing is lost on the way and
all counts are exact.  Phrases are known by 64-bit hashes while they are counted.
Executors are sent at most RANKED numbered phrases and a bitmap of at most
MAX_FILTER_BITS bits, whatever the size of the corpus.

Texts are lower-cased (A-Z) and cut into pieces at punctuation and line ends;
words are runs of anything but spaces and tabs, and phrases never span pieces.
A null text is empty, a null language is 'und', and a repeated row counts again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.llm.subwords import limit_batches
from pulseframe.storage import new_run_dir, write_and_reload

MIN_COUNT = 100
MAX_WORDS = 5
TOP_PHRASES = 2_000
# A phrase is left out when a longer one around it has at least this percentage of its occurrences.
COVERED_PERCENT = 100

# Phrases that get a number, and the side of a tile, in numbers.
RANKED = 1 << 16
TILE_BITS = 10
# A tile is counted by direct address from this many pairs on.
CROWDED = 1 << (2 * TILE_BITS - 3)
# Words that a task gathers before it counts.
CHUNK_WORDS = 2_000_000
# Distinct words, and the longest one, that a task remembers.
CACHE_WORDS = 300_000
CACHE_LENGTH = 100
MAX_FILTER_BITS = 27
# Bits that one row of a distributed bitmap holds.
BITMAP_ROW = 1 << 15

# Stands between pieces; no UTF-8 text holds this byte.
BREAK = b"\xff"
_CUTS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10)


def words_and_breaks(text: bytes) -> list[bytes]:
    """Lower-case words of a UTF-8 text, with BREAK wherever a piece ends."""
    return text.lower().translate(_CUTS).replace(BREAK, b" \xff ").split()


class WordKeys(dict):
    """64-bit keys of one language's words; BREAK has key 0."""

    def __init__(self, lang: str) -> None:
        super().__init__({BREAK: 0})
        self.seed = xxhash.xxh3_64_intdigest(lang.encode())

    def __missing__(self, word: bytes) -> int:
        key = xxhash.xxh3_64_intdigest(word, self.seed)
        if len(word) <= CACHE_LENGTH:
            if len(self) > CACHE_WORDS:
                self.clear()
                self[BREAK] = 0
            self[word] = key
        return key


def joined_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Keys of the phrases that start with `left` and end with `right`."""
    mixed = (left ^ (left >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + right
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


class FrequentPhrases:
    """The frequent phrases of one length, as far as a task needs to know them.

    A bitmap tells which keys may be frequent; it can let others pass, which are
    dropped once their counts are added up.  The most frequent have numbers.
    """

    def __init__(self, bitmap: np.ndarray, bits: int, ranked: np.ndarray) -> None:
        self.bitmap, self.shift = bitmap, np.uint64(64 - bits)
        self.by_rank = ranked
        self.order = np.argsort(ranked)
        self.keys = ranked[self.order]

    def keep(self, keys: np.ndarray) -> np.ndarray:
        """The keys with 0 in place of phrases that are not frequent."""
        at = keys >> self.shift
        found = self.bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1
        return keys * found

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Number of each phrase, most frequent first; -1 without one."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)


def count_pairs(keys: np.ndarray, known: FrequentPhrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring frequent phrases (left, right) and how often each pair occurs."""
    at = np.flatnonzero((keys[:-1] != 0) & (keys[1:] != 0))
    left, right = keys[at], keys[at + 1]
    i, j = known.numbers(left), known.numbers(right)
    both = (i >= 0) & (j >= 0)
    found = []
    # Unranked phrases: sorted coordinates.
    rest = ~both
    _, first, n = np.unique(joined_keys(left[rest], right[rest]), return_index=True, return_counts=True)
    found.append((left[rest][first], right[rest][first], n))
    # Ranked ones: tile by tile if crowded, all others together.
    i, j = i[both], j[both]
    side = RANKED >> TILE_BITS
    tile = (i >> TILE_BITS) * side + (j >> TILE_BITS)
    for crowded in np.flatnonzero(np.bincount(tile, minlength=1) >= CROWDED):
        inside = tile == crowded
        low = (1 << TILE_BITS) - 1
        counts = np.bincount((i[inside] & low) << TILE_BITS | (j[inside] & low))
        cells = np.flatnonzero(counts)
        found.append((known.by_rank[(crowded // side << TILE_BITS) + (cells >> TILE_BITS)],
                      known.by_rank[(crowded % side << TILE_BITS) + (cells & low)], counts[cells]))
        i, j, tile = i[~inside], j[~inside], tile[~inside]
    cells, n = np.unique(i * RANKED + j, return_counts=True)
    found.append((known.by_rank[cells // RANKED], known.by_rank[cells % RANKED], n))
    return tuple(np.concatenate(part) for part in zip(*found))


def _texts(documents: DataFrame) -> DataFrame:
    limit_batches(documents.sparkSession)
    return documents.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))


def frequent_words(documents: DataFrame, min_count: int) -> DataFrame:
    """Frequent words and, as the empty word, the number of all words: key, lang, phrase, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            known = {lang: WordKeys(lang) for lang in counts}
            flat = [(known[lang][w], lang, w, n) for lang, found in counts.items() for w, n in found.items() if w != BREAK]
            keys, langs, words, ns = zip(*flat) if flat else ([], [], [], [])
            return pa.RecordBatch.from_arrays(
                [pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(langs, pa.string()),
                 pa.array(words, pa.binary()), pa.array(ns, pa.int64())], names=["key", "lang", "word", "n"])

        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_and_breaks(text or b"")
                found = counts.setdefault(lang, Counter())
                found.update(words)
                found[b""] += len(words) - words.count(BREAK)
            if sum(map(len, counts.values())) > CACHE_WORDS:
                yield rows()
                counts.clear()
        yield rows()

    counted = (_texts(documents).mapInArrow(count, "key long, lang string, word binary, n long")
               .groupBy("key", "lang", "word").agg(F.sum("n").alias("n")))
    return (counted.where((F.col("n") >= min_count) | (F.octet_length("word") == 0))
            .select("key", "lang", F.col("word").cast("string").alias("phrase"), "n"))


def describe_frequent(phrases: DataFrame) -> FrequentPhrases | None:
    """What tasks need to know about the phrases of one length (columns key and n); None if there are none."""
    size = F.floor(8 * F.log2("n"))
    sizes = phrases.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()  # at most 8 * 63 rows
    total = sum(r["count"] for r in sizes)
    if not total:
        return None
    least, ranked = None, 0
    for r in sizes:
        ranked += r["count"]
        if ranked > RANKED:
            break
        least = r["size"]
    top = phrases.where(size >= least).select("key", "n").collect() if least is not None else []
    top.sort(key=lambda r: (-r["n"], r["key"]))
    # About 16 bits a phrase let few others pass.
    bits = min(max((16 * total).bit_length(), BITMAP_ROW.bit_length() - 1), MAX_FILTER_BITS)
    at = F.shiftrightunsigned("key", 64 - bits)
    rows = (phrases.groupBy(F.floor(at / BITMAP_ROW).alias("row"))
            .agg(F.bitmap_construct_agg(at % BITMAP_ROW).alias("bits")).collect())
    bitmap = np.zeros((1 << bits) // 8, np.uint8)
    for r in rows:
        start = r["row"] * BITMAP_ROW // 8
        bitmap[start:start + BITMAP_ROW // 8] = np.frombuffer(r["bits"], np.uint8)
    return FrequentPhrases(bitmap, bits, np.array([r["key"] for r in top], np.int64).view(np.uint64))


def frequent_pairs(documents: DataFrame, known: list[FrequentPhrases], min_count: int) -> DataFrame:
    """Frequent phrases of one word more than the longest known ones: key, left, right, n."""
    spark = documents.sparkSession
    levels = spark.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            keys = levels.value[0].keep(np.concatenate(gathered))
            for longer in levels.value[1:]:
                both = (keys[:-1] != 0) & (keys[1:] != 0)
                keys = longer.keep(joined_keys(keys[:-1], keys[1:]) * both)
            return pa.RecordBatch.from_arrays([pa.array(column.view(np.int64)) for column in count_pairs(keys, levels.value[-1])],
                                              names=["left", "right", "n"])

        words: dict[str, WordKeys] = {}
        gathered, size = [np.zeros(1, np.uint64)], 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if lang not in words:
                    words[lang] = WordKeys(lang)
                found = words_and_breaks(text or b"")
                found.append(BREAK)
                gathered.append(np.fromiter(map(words[lang].__getitem__, found), np.uint64, len(found)))
                size += len(found)
                if size > CHUNK_WORDS:
                    yield rows()
                    gathered, size = [np.zeros(1, np.uint64)], 0
        yield rows()

    @F.pandas_udf("long")
    def key(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(joined_keys(*(side.to_numpy(np.int64).view(np.uint64) for side in (left, right))).view(np.int64))

    # Only frequent pairs need a key of their own, so it is not sent along with the counts.
    return (_texts(documents).mapInArrow(count, "left long, right long, n long")
            .groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
            .select(key("left", "right").alias("key"), "left", "right", "n"))


def mine_phrases(documents: DataFrame, top: int = TOP_PHRASES, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                 covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """The best phrases of every language: lang, rank, phrase, a, l, r, n, score.

    a is how often the phrase occurs and n the number of all words.  Cutting it in
    two parts that occur l and r times gives the score 1000 * a * n / (l * r),
    rounded down; the cut with the lowest score counts, so every part must belong.
    """
    spark = documents.sparkSession

    def stored(table: DataFrame, words: int) -> DataFrame:
        return write_and_reload(table, new_run_dir(spark, f"phrases-{words}"))

    counted = stored(frequent_words(documents, min_count), 1)
    totals = counted.where("phrase = ''").select("lang", F.col("n").alias("total"))
    none = F.array().cast("array<long>")
    # firsts and lasts: occurrences of both parts for each place to cut.
    level = counted.where("phrase <> ''").withColumns({"firsts": none, "lasts": none})
    known, found = [], []
    for words in range(2, max_words + 1):
        described = describe_frequent(level)
        if described is None:
            break
        known.append(described)
        pairs = stored(frequent_pairs(documents, known, min_count), words)
        a, b = level.alias("a"), level.alias("b")
        longer = (pairs.alias("p").join(a, F.col("p.left") == F.col("a.key")).join(b, F.col("p.right") == F.col("b.key"))
                  .select("p.key", "a.lang", F.concat_ws(" ", "a.phrase", F.substring_index("b.phrase", " ", -1)).alias("phrase"),
                          "p.n", F.concat("a.firsts", F.array("a.n")).alias("firsts"),
                          F.concat(F.array("b.n"), "b.lasts").alias("lasts")))
        if words > 2:
            around = (pairs.select(F.col("left").alias("key"), "n").union(pairs.select("right", "n"))
                      .groupBy("key").agg(F.max("n").alias("around")))
            found[-1] = (found[-1].join(around, "key", "left")
                         .where(F.col("around").isNull() | (100 * F.col("around") < covered_percent * F.col("n"))))
        level = stored(longer, words)
        found.append(level)
    if not found:
        return spark.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    phrases = reduce(DataFrame.union, [one.select("lang", "phrase", "n", "firsts", "lasts") for one in found])
    # Decimals hold the products, which can pass 64 bits.
    best = F.expr("array_min(transform(firsts, (l, i) -> struct("
                  "cast(1000 * cast(n as decimal(17, 0)) * total div (cast(l as decimal(19, 0)) * lasts[i]) as long) as score,"
                  " i as cut, l as l, lasts[i] as r)))")
    scored = phrases.join(totals, "lang").withColumn("best", best)
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("n"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", F.col("n").alias("a"), "best.l", "best.r",
                    F.col("total").alias("n"), "best.score"))
