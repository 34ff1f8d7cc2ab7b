"""The filter audit against applying all filters in every order, one document at a time."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

from pulseframe.llm import filter_audit

DOCUMENTS = "doc_id long, text string, lang string, quality string, mask int"
LABELS = "doc_id long, quality int, toxic int"


def failures(rows):
    """Letters of the filters that every row fails."""
    smallest = {}
    for i, text, _ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield {f for f, fails in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": i is not None and smallest[text] < i}.items() if fails}


def expected(rows, labels):
    counts = defaultdict(lambda: [0] * 7)
    known = {i: (good, toxic) for i, good, toxic in labels}
    parts = {lang or "" for _, _, lang in rows}
    shares = defaultdict(int)
    for order in map("".join, permutations("ABCDE")):
        for part in parts:
            for step in range(1, 6):
                counts[part, order, step]
        for (i, _, lang), failed in zip(rows, failures(rows)):
            gone = False
            for step, f in enumerate(order, 1):
                cell = counts[lang or "", order, step]
                removed = f in failed and not gone
                good, toxic = known.get(i, (0, 0))
                cell[0] += not gone and f not in failed
                cell[1] += removed
                cell[2] += f in failed and gone
                cell[3] += failed == {f}
                cell[4] += removed and good == 1
                cell[5] += removed and toxic == 1
                shares[lang or "", f] += removed
                gone |= removed
    return sorted((part, order, step, *cell[:6], shares[part, order[step - 1]]) for (part, order, step), cell in counts.items())


def test_equals_applying_the_filters_in_every_order(spark):
    rng = random.Random(2)
    rows = []
    for i in range(120):
        words = [f"w{rng.randrange(rng.choice([40, 4000]))}" for _ in range(rng.choice([20, 100, 150]))]
        text = " ".join(words) + rng.choice(["", "", " #", " ÜÉ", " " + "LOUD" * 40])
        rows.append((i, rng.choice([text, "copied text", "copied text " * 50]), rng.choice(["en", "de", None, ""])))
    rows += [(500, None, "en"), (501, "", "en"), (502, " \t\n", None), (503, "x" * 50_000, "de"), (None, "copied text", "en"),
             (3, rows[3][1], rows[3][2]), (504, "#", "fr")]
    labels = [(i, rng.choice([0, 1]), rng.choice([0, 1, None])) for i in range(0, 500, 3)]
    documents = spark.createDataFrame([(*row, "clash", 1) for row in rows], DOCUMENTS)
    found = filter_audit.audit_filters(documents, spark.createDataFrame(labels, LABELS))
    assert found.columns == ["part", "filter_order", "step", *filter_audit.COUNTS]
    assert sorted(map(tuple, found.collect())) == expected(rows, labels)


def test_no_documents(spark):
    none = filter_audit.audit_filters(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS))
    assert none.count() == 0


def test_fields_do_not_run_into_each_other():
    most = 2 ** 55
    table = filter_audit.unpack(most * filter_audit.packed_outcomes(0b00001) + most * filter_audit.packed_outcomes(0))
    first = table[table["filter_order"].str.startswith("A") & (table["step"] == 1)]
    assert (first["kept"] == most).all() and (first["removed"] == most).all() and (first["unique_fails"] == most).all()
