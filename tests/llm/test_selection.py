"""Quality rules, mixing and similarity groups against plain-Python statements of their results."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pulseframe.llm import jaccard
from pulseframe.llm.jaccard import divide_skip, one_per_group, similar_documents
from pulseframe.llm.mixing import mix_sources, mixed_documents
from pulseframe.llm import quality
from pulseframe.llm.quality import clean_text, quality_measures
from tests.llm.conftest import ODD_ROWS


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i:i + 8])].append(i)
    repeated = {k for found in places.values() if len(found) > 1 for i in found for k in range(i, i + 8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_quality_measures(documents):
    draw = random.Random(4)
    texts = [" ".join(draw.choices("ab", k=draw.randint(0, 40))) + draw.choice(["", "\n \nx | y\nx | y", "\na b\na b"]) for _ in range(60)]
    rows = [(i, t, "a") for i, t in enumerate(texts)] + ODD_ROWS
    got = quality_measures(documents(rows)).collect()
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(r.text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)


def test_line_rules(documents):
    # Sentences differ in every word, as repeated passages are judged by another rule.
    prose = "\n".join(" ".join(f"word{i}x{k}" for k in range(12)) + "." for i in range(6))
    menu = "\n".join(f"Home{i} | News{i} | About{i} | Contact{i} | Jobs{i} | Press{i}" for i in range(6))
    rows = [(1, prose, "a"), (2, menu, "a"), (3, prose + "\nHome | News | About | Contact", "a"),
            (4, prose + "\nAll rights reserved.", "a")]
    table = documents(rows)
    assert {r.doc_id: r.kept for r in quality_measures(table).collect()} == {1: True, 2: False, 3: True, 4: True}
    assert {r.x for r in table.select(clean_text(F.col("text")).alias("x")).collect()} == {prose, ""}


def test_rest_without_failed_lines_is_judged(documents):
    short = " ".join(f"word{i}" for i in range(18)) + "."
    long = " ".join(f"word{i}" for i in range(24)) + "."
    table = documents([(1, short + "\nAll rights reserved by us.", "a"), (2, long + "\nAll rights reserved by us.", "a")])
    assert {r.doc_id: (r.base_failed, r.kept) for r in quality_measures(table).collect()} == {1: (False, False), 2: (False, True)}


def test_lists_are_no_menus(documents):
    recipe = "\n".join(f"• {i} cups of plain flour{i}." for i in range(1, 9))
    table = documents([(1, recipe, "a"), (2, "• Home • News • Sport", "a"), (3, "salt | pepper, as you like.", "a")])
    assert [r.kept for r in quality_measures(table).where("doc_id = 1").collect()] == [True]
    assert {r.doc_id: r.x for r in table.select("doc_id", clean_text(F.col("text")).alias("x")).collect()} == {
        1: recipe, 2: "", 3: "salt | pepper, as you like."}


def fails(line):
    """The line rules in plain Python."""
    size = len(line)
    separators = sum(line.count(c) for c in "|»›•")
    menu = separators >= 2 and 40 * (separators - line.lstrip().startswith("•")) > size and separators - line.lstrip().startswith("•") >= 2
    noise = 20 * sum(line.count(c) for c in "#*$%&|<>") > size and not any(c in line for c in "=;{}()")
    shout = 20 * line.count("!") > size and line.upper() == line
    words = re.findall(r"\w+", line.lower())
    links = size <= 60 and bool(words) and set(words) <= set(quality.LINK_WORDS) and not re.search(r"[.!?:;]", line[re.search(r"\w", line).start():])
    notice = size <= 200 and any(n in line.lower() for n in quality.NOTICES)
    return menu or noise or shout or links or notice


def test_line_rules_equal_their_plain_statement(documents):
    draw = random.Random(6)
    parts = ["Home", "about us", "next", "flour", "x = 1;", "|", "•", "#", "**", "!", "OK", ".", "cookie policy", "a longer stretch of plain words", "नमस्ते।"]
    lines = [" ".join(draw.choices(parts, k=draw.randint(1, 6))) for _ in range(800)]
    table = documents([(i, line, "a") for i, line in enumerate(lines)])
    kept = {r.doc_id: r.x for r in table.select("doc_id", clean_text(F.col("text")).alias("x")).collect()}
    wrong = [line for i, line in enumerate(lines) if (kept[i] == "") != bool(fails(line))]
    assert not wrong


def test_lists_verse_code_and_other_scripts_stay_whole(documents):
    # Made-up texts of short lines without closing marks.
    texts = ["2 cups flour\n1 egg\nSalt\nPepper\n" + "\n".join(f"{i} spoons of spice{i}" for i in range(8)),
             "\n".join(f"The wind{i} is low\nand leaves{i} fall" for i in range(5)),
             "#include <stdio.h>;\nint main() {\n    if (a && b) {\n        x *= 2;\n    }\n    return x;\n}\n" + "\n".join(f"y{i} = {i} * z{i}" for i in range(9)),
             "\n".join(f"यह पंक्ति{i} छोटी है।\nऔर यह{i} भी" for i in range(5))]
    table = quality_measures(documents([(i, t, "a") for i, t in enumerate(texts)]))
    for r in table.withColumn("cleaned", clean_text(F.col("text"))).collect():
        assert r.kept and r.cleaned == texts[r.doc_id]
    menus = documents([(1, "Home\nAbout us\nLog in\nNext page »", "a")])
    assert menus.select(clean_text(F.col("text"))).first()[0] == ""


def test_mix_meets_targets(documents):
    draw = random.Random(5)
    rows = ODD_ROWS + [(100 + i, "w " * draw.randint(1, 30), draw.choice("abcde")) for i in range(400)]
    rows += [(1000, "w " * 10_000, "hot")]
    got = mix_sources(documents(rows)).collect()
    sizes, weights = defaultdict(int), {}
    for r in got:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r.size
    for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s))):
        weights[source] = i % 3 + 1
    level, capped = 0.0, set()
    while True:  # raise the level until no further source is full
        level = (sum(sizes.values()) - sum(3 * sizes[s] for s in capped)) / sum(w for s, w in weights.items() if s not in capped)
        full = {s for s in sizes if 3 * sizes[s] < level * weights[s]}
        if full <= capped:
            break
        capped |= full
    for source in sizes:
        own = [r for r in got if r.source == source]
        assert own[0].target == pytest.approx(min(3 * sizes[source], level * weights[source]))
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(documents(rows)).collect()))
    assert mixed_documents(documents(rows)).columns == documents(rows).columns
    assert mix_sources(documents([])).count() == 0


def groups(rows, width, percent):
    sets = []
    for _, text, _ in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    ids = defaultdict(list)
    for i, r in enumerate(root):
        ids[r].append(rows[i][0])
    return sorted((str(rows[i][0]), len(sets[i]), str(min((x for x in ids[root[i]] if x is not None), default=None))) for i in range(len(rows)))


@pytest.mark.parametrize("short_list, block", [(48, 800), (2, 5)])
def test_similarity_groups(documents, monkeypatch, short_list, block):
    # Small limits send the same families through the search in blocks.
    monkeypatch.setattr(jaccard, "SHORT_LIST", short_list)
    monkeypatch.setattr(jaccard, "BLOCK", block)
    draw = random.Random(6)
    rows = list(ODD_ROWS)
    for family in range(6):
        text = [f"w{draw.randint(0, 400)}" for _ in range(80)]
        for copy in range(12):
            rows.append((100 * (family + 1) + copy, " ".join(text).upper() if copy % 2 else " ".join(text), "a"))
            text[draw.randrange(80)] = f"n{draw.randint(0, 400)}"
    got = similar_documents(documents(rows), 3, 90).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == groups(rows, 3, 90)
    kept = one_per_group(documents(rows), 3, 90).collect()
    expected = {c for _, n, c in groups(rows, 3, 90) if n}
    assert sorted(str(r.doc_id) for r in kept if (r.text or "").strip()) == sorted(expected)


def test_divide_skip_counts_occurrences():
    draw = random.Random(7)
    for _ in range(200):
        lists = [sorted(draw.sample(range(30), draw.randint(1, 20))) for _ in range(draw.randint(1, 12))]
        needed = draw.randint(1, len(lists))
        counts = {i: sum(i in x for x in lists) for i in range(30)}
        assert divide_skip(lists, needed) == {i: n for i, n in counts.items() if n >= needed}


def test_similarity_of_no_documents(documents):
    assert similar_documents(documents([])).count() == 0
    assert one_per_group(documents([])).count() == 0
