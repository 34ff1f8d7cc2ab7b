"""Token ids of texts under a tokenizer file, with a cache of words.

Tokenizers whose pieces never span white space give a word the same ids
wherever it stands, so each distinct word is encoded once and a text's ids are
gathered with NumPy.  Plain words (printable ASCII and Latin-1 letters) go
through a byte-pair merger built from the same vocabulary; all others, and all
texts of tokenizers of another kind, go through the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import xxhash
from pyspark.sql import SparkSession

# Text is handled in slices of about this many characters, which bounds memory.
SLICE_CHARS = 1_000_000
# Rows of text that a Python worker holds at once.
BATCH_ROWS = 1_000
# Cached words are dropped beyond these bounds.
CACHE_WORDS = 500_000
CACHE_CHARS = 20_000_000
# Longer words go to the tokenizers library, whose merges stay near-linear.
LONG_WORD = 200

_LETTERS = "a-z\xdf-\xf6\xf8-\xff"
_PLAIN_WORD = re.compile("[!-~\xc0-\xd6\xd8-\xf6\xf8-\xff]+").fullmatch
# How word-end tokenizers cut a lower-case word without white space.
_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^{_LETTERS}0-9]+")
_WORD_END = "</w>"

_encoders: dict[str, "SubwordEncoder"] = {}


def limit_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches of BATCH_ROWS, as the default batch of long texts takes too much memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> "SubwordEncoder":
    """The encoder of a tokenizer file, built once per Python process."""
    if path not in _encoders:
        _encoders[path] = SubwordEncoder(path)
    return _encoders[path]


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


def slices(texts: list[str], limit: int = SLICE_CHARS):
    """Bounds of consecutive runs of texts holding about `limit` characters each."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= limit:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


class _Words(dict):
    """Numbers words in order of first sight and remembers the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.fresh.append(word)
        return number


class SubwordEncoder:
    """Encodes texts without special tokens, as the tokenizers library does."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = [s["type"] for s in (spec.get("normalizer") or {}).get("normalizers", [])]
        self.by_word = spec["model"].get("end_of_word_suffix") == _WORD_END and steps == ["NFC", "Replace", "Lowercase"]
        self.plain = self._merger(spec) if self.by_word else None
        self._forget()

    @staticmethod
    def _merger(spec: dict):
        """A byte-pair merger in which a zero byte marks the end of a word."""
        import tiktoken

        alphabet = byte_alphabet()
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {}
        for token, number in spec["model"]["vocab"].items():
            if token in special:
                continue
            ends = token.endswith(_WORD_END) and token != _WORD_END
            body = token[:-len(_WORD_END)] if ends else token
            ranks.setdefault(bytes(alphabet[c] for c in body) + b"\0" * ends, number)
        return tiktoken.Encoding("words", pat_str="[^\\x00]*\\x00", mergeable_ranks=ranks, special_tokens={})

    def _forget(self) -> None:
        self.words = _Words()
        self.chars = 0
        self.pool = np.empty(0, np.uint32)
        self.starts = np.empty(0, np.int64)
        self.counts = np.empty(0, np.int64)
        self.hashes = np.empty(0, np.int64)

    def _learn(self) -> None:
        """Encode the words seen since the last call."""
        fresh, self.words.fresh = self.words.fresh, []
        if not fresh:
            return
        ids: list[list[int] | None] = []
        rest = []
        for word in fresh:
            if len(word) <= LONG_WORD and _PLAIN_WORD(word) and "<|" not in word:
                ids.append(self.plain.encode_ordinary("\0".join(_PIECES.findall(word.lower())) + "\0"))
            else:
                rest.append((len(ids), word))
                ids.append(None)
        if rest:
            for (at, _), got in zip(rest, self.tokenizer.encode_batch([w for _, w in rest], add_special_tokens=False)):
                ids[at] = got.ids
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((x for one in ids for x in one), np.uint32, int(counts.sum()))
        self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.pool = np.concatenate([self.pool, flat])
        self.hashes = np.concatenate([self.hashes, np.fromiter(map(word_hash, fresh), np.uint64, len(fresh)).view(np.int64)])
        self.chars += sum(map(len, fresh))

    def _numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all words in one array, and how many each text has; two white spaces enclose an empty word."""
        if len(self.words) > CACHE_WORDS or self.chars > CACHE_CHARS:
            self._forget()
        look = self.words.__getitem__
        rows = []
        for text in texts:
            for space in "\n\t\r\x0b\x0c":
                if space in text:
                    text = text.replace(space, " ")
            rows.append(list(map(look, text.split(" "))))
        self._learn()
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        return np.fromiter((n for row in rows for n in row), np.int64, int(sizes.sum())), sizes

    def _gather(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words in one array, and the words' bounds in it."""
        counts = self.counts[numbers]
        bounds = np.concatenate([[0], np.cumsum(counts)])
        flat = np.repeat(self.starts[numbers] - bounds[:-1], counts) + np.arange(bounds[-1])
        return self.pool[flat], bounds

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the texts' bounds in it (one more than texts)."""
        if not self.by_word:
            ids = [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)]).astype(np.int64)
            return np.fromiter((x for one in ids for x in one), np.uint32, int(bounds[-1])), bounds
        numbers, sizes = self._numbers(texts)
        ids, bounds = self._gather(numbers)
        return ids, bounds[np.concatenate([[0], np.cumsum(sizes)])]

    def encode_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids, the words' bounds in them, the texts' bounds in the words, and the words' 64-bit hashes.

        Words are runs of anything but ASCII white space, hashed with A-Z
        lower-cased.  Only for tokenizers whose pieces never span white space.
        """
        numbers, sizes = self._numbers(texts)
        real = numbers != self.words[""]
        self._learn()
        cuts = np.concatenate([[0], np.cumsum(real)])[np.concatenate([[0], np.cumsum(sizes)])]
        ids, bounds = self._gather(numbers[real])
        return ids, bounds, cuts, self.hashes[numbers[real]]


def word_hash(word: str) -> int:
    """64-bit hash of a word with A-Z lower-cased."""
    return xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass").lower())
