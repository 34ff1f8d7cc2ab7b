"""Token counts, packed sequences and token files against the tokenizers library."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulseframe.llm.huffman import MAX_BITS, code_lengths, read_token_files, write_token_files
from pulseframe.llm.packing import pack_documents, plan_patterns
from pulseframe.llm.subwords import encoder, tokenizer_path
from pulseframe.llm.token_counts import TokenCounter, token_count
from pulseframe.storage import new_run_dir
from tests.llm.conftest import ODD_ROWS

WORDS, BYTES = tokenizer_path("word_bpe_49k.json"), tokenizer_path("byte_bpe_50k.json")
PARTS = ["'", " ", "  ", "\n", "\r\n", "\t", "s", "'ll", "'s", "re", "Ab", "the", "!!", "9", "12", "é", "É", "中文", "😀", "don't",
         "<|endoftext|>", "<|startoftext|>", "\xa0", "-----", "\x00", "\x1c", " ", "    ", "'RE", "ing", "ǅ", "²", "İ"]


def random_texts(n, seed):
    draw = random.Random(seed)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 15))) for _ in range(n)] + ["", " " * 300, "ab" * 999]


def test_token_counts_equal_the_library():
    texts = random_texts(2000, 1)
    expected = [len(e.ids) for e in Tokenizer.from_file(BYTES).encode_batch(texts, add_special_tokens=False)]
    assert TokenCounter(BYTES).count(texts) == expected


def test_subword_ids_equal_the_library():
    texts = random_texts(2000, 2)
    ids, bounds = encoder(WORDS).encode(texts)
    expected = [e.ids for e in Tokenizer.from_file(WORDS).encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == expected


def test_token_count_column(documents):
    assert {r.doc_id: r.n for r in documents(ODD_ROWS).select("doc_id", token_count(F.col("text"), BYTES).alias("n")).collect()}[1] == 0


def expected_ids(rows):
    return [np.array([*e.ids, 1], "<u4") for e in
            Tokenizer.from_file(WORDS).encode_batch([t or "" for _, t, _ in rows], add_special_tokens=False)]


def test_packing_places_every_token_once(documents):
    rows = ODD_ROWS + [(100 + i, "word " * n, "a") for i, n in enumerate([5, 900, 1100, 2047, 2048, 5000, 40, 41, 42, 700] * 3)]
    pieces = pack_documents(documents(rows), WORDS, with_ids=True).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length and p.ids_crc32 == zlib.crc32(p.ids)
        texts[p.doc_id].append((p.start, bytes(p.ids)))
        sequences[p.sequence_id].append((p.offset, p.length))
    wanted = defaultdict(bytes)
    for (i, _, _), ids in zip(rows, expected_ids(rows)):
        wanted[i] += ids.tobytes()
    assert {i: b"".join(x for _, x in sorted(t)) for i, t in texts.items()} == wanted
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048
    assert pack_documents(documents([]), WORDS).count() == 0


def test_patterns_cover_the_histogram_with_little_waste():
    draw = random.Random(3)
    histogram = {size: draw.randint(1, 3000) for size in draw.sample(range(1, 257), 120)}
    plan = plan_patterns(histogram, 256)
    dealt = defaultdict(int)
    for times, pattern in plan:
        assert sum(size * n for size, n in pattern.items()) <= 256
        for size, n in pattern.items():
            dealt[size] += times * n
    assert dealt == histogram
    # No packing does with fewer sequences than the pieces' total, or than the pieces above half a sequence.
    least = max(sum(s * n for s, n in histogram.items()) / 256, sum(n for s, n in histogram.items() if s > 128))
    assert sum(times for times, _ in plan) <= 1.02 * least + 5


def test_token_files_round_trip(spark, documents):
    rows = sorted(ODD_ROWS + [(50 + i, "Some words, again " * i, "a") for i in range(40)], key=lambda r: (r[0] is not None, r[0] or 0))
    path = new_run_dir(spark, "token-files")
    write_token_files(documents(rows), WORDS, path)
    got = read_token_files(spark, path, with_ids=True).orderBy("start").collect()
    ids = expected_ids(rows)
    assert [(r.doc_id, bytes(r.ids), r.n_tokens) for r in got] == [(i, x.tobytes(), len(x)) for (i, _, _), x in zip(rows, ids)]
    assert [r.start for r in got] == [sum(map(len, ids[:k])) for k in range(len(ids))]
    empty = new_run_dir(spark, "token-files")
    write_token_files(documents([]), WORDS, empty)
    assert read_token_files(spark, empty).count() == 0


def test_code_lengths_are_optimal_and_bounded():
    fibonacci = [1, 1]
    while len(fibonacci) < 30:
        fibonacci.append(sum(fibonacci[-2:]))
    lengths = code_lengths(np.array([*fibonacci, 0])).astype(int)
    assert lengths.max() == MAX_BITS and lengths[-1] == 0
    assert sum(2.0 ** -n for n in lengths[:-1]) == 1
    assert code_lengths(np.array([5, 2, 1, 1])).tolist() == [1, 2, 3, 3]
