"""Toxic passages by maximum-scoring segment search.

Every word gets a score: the log-odds of standing in a toxic rather than a
clean document, under a Dirichlet prior drawn from the pooled counts.  Words
without significant odds cost a little, so a toxic passage is a stretch of text
whose summed score is maximal.  One linear scan finds all such stretches.  How
high the best stretch of a clean text of n words gets follows an extreme-value
law; a document's evidence is how far its stretches exceed that law, and a
logistic curve fitted on labelled documents turns evidence into a score.

Null and empty texts hold no passage and get the score of zero evidence in an
empty text.  Repeated rows are scored alike.  Documents are only read through
their text column, so other columns can have any names.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.subwords import limit_batches

# Labelled documents that the model is fitted on, at most about this many.
MAX_LABELLED = 20_000
# Standard deviations by which a word's log-odds must differ from zero.
MIN_Z = 3.0
# Toxic documents of the sample that must hold a word.
MIN_DOCUMENTS = 4
# Cost of a word without significant odds.
GAP = 0.25
# Strength of the prior, in words per vocabulary entry.
PRIOR = 0.5
WORD = r"[\p{L}\p{N}]+"

_words = re.compile(r"[^\W_]+").findall

PASSAGES = "struct<evidence double, passages array<struct<first_word int, last_word int, points double>>>"


@dataclass
class ToxicityModel:
    """Word scores, the extreme-value law of clean texts and the logistic curve."""

    odds: dict[str, float] = field(default_factory=dict)
    rate: float = 1.0
    scale: float = 1e-3
    slope: float = 1.0
    bias: float = -4.0

    def probability(self, evidence):
        return 1.0 / (1.0 + np.exp(-np.clip(self.slope * np.asarray(evidence, float) + self.bias, -500, 500)))


def segments(places: list[int], points: list[float], gap: float = GAP) -> list[tuple[int, int, float]]:
    """All maximal scoring stretches of a word sequence, in linear time.

    `places` are the positions of the words that have points, ascending; every
    other word costs `gap`.  Returns (first place, last place, summed score).
    """
    # First, last, sum before it, sum at its end, and the last earlier stretch that starts from a lower sum.
    found: list[tuple[int, int, float, float, int]] = []
    total, before = 0.0, -1
    for place, value in zip(places, points):
        total -= gap * (place - before - 1)
        before = place
        if value <= 0:
            total += value
            continue
        first, low, total = place, total, total + value
        # Join with earlier stretches while one of them starts lower and ends no higher.
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                break
            first, _, low, _, lower = found[j]
            del found[j:]
            j = lower
        found.append((first, place, low, total, j))
    return [(a, b, high - low) for a, b, low, high, _ in found]


def word_odds(labelled: DataFrame, min_z: float = MIN_Z) -> DataFrame:
    """Words with significant log-odds between toxic and clean documents.

    `labelled` has text and toxic (0 or 1).  A word counts once per document,
    so a document that repeats itself has one vote, and equal texts count once.
    """
    words = (labelled.select("text", "toxic").distinct()
             .select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(
                 F.lower("text"), F.lit(WORD), F.lit(0)))).alias("word")))
    counts = words.groupBy("word").agg(F.sum("toxic").cast("double").alias("bad"),
                                       F.sum(1 - F.col("toxic")).cast("double").alias("good"))
    sums = counts.agg(F.sum("bad").alias("all_bad"), F.sum("good").alias("all_good"), F.count("*").alias("vocabulary"))
    bad, good = F.col("bad") + F.col("prior"), F.col("good") + F.col("prior")
    strength = PRIOR * F.col("vocabulary")
    everything = F.col("all_bad") + F.col("all_good")
    odds = (F.log(bad / (F.col("all_bad") + strength - bad))
            - F.log(good / (F.col("all_good") + strength - good)))
    return (counts.crossJoin(F.broadcast(sums))  # one row of sums
            .withColumn("prior", F.greatest(F.lit(PRIOR), strength * (F.col("bad") + F.col("good")) / everything / 10))
            .withColumn("odds", odds)
            .where((F.abs("odds") >= min_z * F.sqrt(1 / bad + 1 / good))
                   & ((F.col("bad") >= MIN_DOCUMENTS) | (F.col("odds") < 0)))
            .select("word", "odds"))


def _scan(text: str | None, model: ToxicityModel) -> tuple[float, list]:
    """Evidence and passages of one text."""
    get = model.odds.get
    words = _words((text or "").lower())
    hits = [(i, p) for i, p in enumerate(map(get, words)) if p is not None]
    found = segments([i for i, _ in hits], [p for _, p in hits]) if hits else []
    expected = math.log(1.0 + model.scale * len(words))
    above = [(a, b, s) for a, b, s in found if model.rate * s > expected]
    evidence = sum(model.rate * s - expected for _, _, s in above) if above else -expected
    return math.copysign(math.log1p(abs(evidence)), evidence), above


def passages(text: Column, model: ToxicityModel) -> Column:
    """Evidence and significant passages (word positions and points) of a text column."""

    @F.pandas_udf(PASSAGES)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = [_scan(t, model) for t in texts]
        return pd.DataFrame({"evidence": [r[0] for r in rows],
                             "passages": [[{"first_word": a, "last_word": b, "points": s} for a, b, s in r[1]]
                                          for r in rows]})

    return scan(text)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability([_scan(t, model)[0] for t in texts]), dtype="float64")

    return score(text)


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit the model on labelled documents (labels: doc_id, toxic).

    A document labelled twice counts as toxic if one label says so; null ids
    and labels are left out.  Of more than `max_labelled` labels, those with
    the smallest hash of their id are used.  Without toxic or without clean
    examples the model finds nothing toxic.
    """
    limit_batches(documents.sparkSession)
    labels = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    share = max_labelled / max(labels.count(), 1)
    if share < 1:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # At most about max_labelled rows of two numbers.
    sample = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .join(F.broadcast(labels), "doc_id").select("text", "toxic"))
    model = ToxicityModel(odds={r.word: float(r.odds) for r in word_odds(sample).toLocalIterator()})
    if not any(v > 0 for v in model.odds.values()):
        return ToxicityModel()

    @F.pandas_udf("struct<words int, hits int, best double>")
    def best(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = _words(text.lower())
            hits = [(i, model.odds[w]) for i, w in enumerate(words) if w in model.odds]
            found = segments([i for i, _ in hits], [p for _, p in hits])
            rows.append((len(words), len(hits), max((s for _, _, s in found), default=0.0)))
        return pd.DataFrame(rows, columns=["words", "hits", "best"])

    # Three numbers per sampled document.
    seen = sample.select("toxic", best("text").alias("b")).select("toxic", "b.*").toPandas()
    clean = seen[seen["toxic"] == 0]
    if clean.empty or len(clean) == len(seen):
        return ToxicityModel()
    # Log-odds scores make the rate of the extreme-value law 1; its scale follows by maximum likelihood.
    weight = float((clean["words"] * np.exp(-model.rate * clean["best"])).sum())
    model.scale = len(clean) / max(weight, 1.0)
    rows = sample.select("toxic", passages(F.col("text"), model)["evidence"].alias("e")).toPandas()
    model.slope, model.bias = _logistic(rows["e"].to_numpy(float), rows["toxic"].to_numpy(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and bias of a logistic curve by Newton's method; the slope is never negative."""
    design = np.stack([x, np.ones_like(x)], 1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2),
                               design.T @ (y - p) - ridge * weights)
        weights = weights + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(weights[0]), 1e-6), float(weights[1])
