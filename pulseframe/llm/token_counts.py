"""Token counts of texts by finite-state transducers compiled from a tokenizer file.

Two deterministic machines stand in for a byte-level byte-pair tokenizer.

The split machine reads character classes and tells where a pre-token starts.
It has few states, so a stretch of text is a small map from entry state to exit
state.  The maps of all stretches of a batch are computed side by side and
composed by a parallel prefix scan, which yields every stretch's true entry
state; a second pass then marks the starts.

The merge machine reads the bytes of a pre-token.  Each transition carries the
number of tokens that it adds to the count, which can be negative: one more byte
may join several tokens into one.  States hold what later bytes can depend on:
for every suffix that may still grow into a token, the last token before it and
the count up to there.  Transitions are compiled when first taken.

Null and empty texts have no tokens.  The tokenizer's special strings inside a
text count as one token each, as the tokenizers library has it by default.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseframe.llm.subwords import byte_alphabet, slices

STRETCH = 64
# Compiled transitions and remembered pre-tokens are dropped beyond these numbers.
MAX_TRANSITIONS = 2_000_000
MAX_REMEMBERED = 1_000_000

# Classes of characters; CONTRACTION_2 and _3 are apostrophes before s, t, m, d and before re, ve, ll.
# BORDER stands between two texts.
LETTER, NUMBER, OTHER, SPACE, BLANK, LAST_SPACE, LAST_BLANK, CONTRACTION_2, CONTRACTION_3, PAD, BORDER = range(11)
# States name what a further character would continue; in CUT nothing can be continued.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_BLANKS, AFTER_SPACE, TAKE_1, TAKE_2, CUT = range(8)


def split_machine() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a pre-token starts, by state and class.

    A pre-token is a contraction, a run of letters, of numbers or of other marks,
    each with at most one space before it, or a run of white space.  The last
    white space before a word is a class of its own, as the run ends before it.
    """
    after = np.zeros((8, 11), np.uint8)
    starts = np.ones((8, 11), bool)
    after[:, [LETTER, NUMBER, OTHER, SPACE, BLANK, LAST_SPACE, LAST_BLANK, CONTRACTION_2, CONTRACTION_3]] = [
        IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_BLANKS, IN_BLANKS, AFTER_SPACE, CUT, TAKE_1, TAKE_2]
    for state, kind in ((IN_LETTERS, LETTER), (IN_NUMBERS, NUMBER), (IN_OTHERS, OTHER), (IN_BLANKS, SPACE), (IN_BLANKS, BLANK)):
        starts[state, kind] = False
    # An apostrophe within a run of marks, or after a space, is a mark like others.
    for kind in (CONTRACTION_2, CONTRACTION_3):
        after[[IN_OTHERS, AFTER_SPACE], kind] = IN_OTHERS
        starts[IN_OTHERS, kind] = False
    starts[AFTER_SPACE, [LETTER, NUMBER, OTHER, CONTRACTION_2, CONTRACTION_3]] = False
    after[TAKE_2], starts[TAKE_2] = TAKE_1, False
    after[TAKE_1], starts[TAKE_1] = CUT, False
    after[:, PAD], starts[:, PAD] = np.arange(8), False
    after[:, BORDER], starts[:, BORDER] = CUT, True
    return after, starts


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point without regard to its neighbours."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for code in range(sys.maxunicode + 1):
        major = unicodedata.category(chr(code))[0]
        if major in "LN":
            classes[code] = LETTER if major == "L" else NUMBER
    blanks = [*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    classes[blanks] = BLANK
    classes[32] = SPACE
    return classes


def classify(codes: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Classes of characters, with what the following ones decide; `borders` lie between texts."""
    classes = character_classes()[codes]
    blank = (classes == SPACE) | (classes == BLANK)
    blank[borders] = True  # white space at the end of a text is one run
    last = np.zeros(len(codes), bool)
    last[:-1] = blank[:-1] & ~blank[1:]
    classes = np.where(last, classes + (LAST_SPACE - SPACE), classes).astype(np.uint8)
    at = np.flatnonzero(codes == ord("'"))
    if len(at):
        following = np.concatenate([codes, [0, 0]])
        one, two = following[at + 1], following[at + 2]
        classes[at[np.isin(one, [ord(c) for c in "stmd"])]] = CONTRACTION_2
        pairs = np.isin(one * 256 + two, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]) & (two < 256)
        classes[at[pairs]] = CONTRACTION_3
    classes[borders] = BORDER
    return classes


def scan_maps(maps: np.ndarray) -> np.ndarray:
    """Composition of each map with all before it, in a logarithmic number of steps; one map per row."""
    maps, step = maps.copy(), 1
    while step < len(maps):
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step].astype(np.intp), 1)
        step *= 2
    return maps


def pretoken_starts(classes: np.ndarray) -> np.ndarray:
    """Positions at which pre-tokens start."""
    after, starts = split_machine()
    padded = np.full(-(-len(classes) // STRETCH) * STRETCH, PAD, np.intp)
    padded[:len(classes)] = classes
    columns = padded.reshape(-1, STRETCH).T
    # Column by column, all stretches at once and from every entry state.
    flat = after.reshape(-1)
    maps = np.tile(np.arange(8, dtype=np.intp), (columns.shape[1], 1))
    for kinds in columns:
        maps = flat[maps * 11 + kinds[:, None]].astype(np.intp)
    state = np.full(columns.shape[1], CUT, np.intp)
    state[1:] = scan_maps(maps)[:-1, CUT]
    marks = np.zeros(columns.shape, bool)
    for i, kinds in enumerate(columns):
        where = state * 11 + kinds
        marks[i] = starts.reshape(-1)[where]
        state = flat[where].astype(np.intp)
    return np.flatnonzero(marks.T.reshape(-1)[:len(classes)])


class MergeMachine:
    """Byte transducer whose emitted numbers add up to a pre-token's token count."""

    def __init__(self, vocabulary: dict[bytes, int], merges: dict[tuple[bytes, bytes], int]) -> None:
        self.vocabulary, self.merges = vocabulary, merges
        self.prefixes = {token[:i] for token in vocabulary for i in range(1, len(token) + 1)}
        self._forget()

    def _forget(self) -> None:
        # A state is (growing suffixes, longest first: (suffix, token before it, tokens since)).
        start = (((b"", b"", 0),))
        self.numbers = {start: 0}
        self.states = [start]
        self.moves: dict[int, tuple[int, int]] = {}
        self.kept: dict[tuple[bytes, bytes], bool] = {}

    def stands(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens stay apart when they follow each other."""
        if not left:
            return True
        if (left, right) not in self.kept:
            self.kept[left, right] = self.merge(left + right) == [left, right]
        return self.kept[left, right]

    def merge(self, data: bytes) -> list[bytes]:
        """Tokens of a short byte string by the merge rules themselves."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.merges.get(pair, len(self.merges)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.merges):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compile(self, move: int) -> tuple[int, int]:
        """Next state and count change for a state and a byte."""
        byte = bytes([move & 255])
        grown = [(suffix + byte, before, since) for suffix, before, since in self.states[move >> 8]]
        # The last token is the one suffix that its predecessor leaves alone.
        token, added = next((text, 1 - since) for text, before, since in grown
                            if text in self.vocabulary and self.stands(before, text))
        state = tuple((text, before, since + added) for text, before, since in grown
                      if text in self.prefixes) + ((b"", token, 0),)
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        self.moves[move] = found = (self.numbers[state], added)
        return found

    def count(self, data: bytes) -> int:
        """Tokens of one pre-token."""
        if len(self.moves) > MAX_TRANSITIONS:
            self._forget()
        state = total = 0
        moves = self.moves
        for byte in data:
            move = state << 8 | byte
            state, added = moves.get(move) or self.compile(move)
            total += added
        return total


class _Remembered(dict):
    """Token counts of pre-tokens, computed when first asked for."""

    def __init__(self, machine: MergeMachine) -> None:
        super().__init__()
        self.machine = machine

    def __missing__(self, pretoken: str) -> int:
        self[pretoken] = n = self.machine.count(pretoken.encode("utf-8", "replace"))
        return n


class TokenCounter:
    """Counts the tokens of texts under a byte-level tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = byte_alphabet()

        def raw(token: str) -> bytes:
            return bytes(alphabet[c] for c in token)

        self.special = [t["content"] for t in spec["added_tokens"]]
        vocabulary = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.machine = MergeMachine(vocabulary, {(raw(a), raw(b)): i for i, (a, b) in enumerate(pairs)})
        self.known = _Remembered(self.machine)

    def count(self, texts: list[str]) -> list[int]:
        """Token count of every text."""
        out: list[int] = []
        for first, last in slices(texts):
            out += self._count(texts[first:last])
        return out

    def _count(self, texts: list[str]) -> list[int]:
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        extra = [0] * len(texts)
        pieces, owner = [], []
        for i, text in enumerate(texts):
            parts = [text]
            for special in self.special:
                parts = [p for part in parts for p in part.split(special)] if special in text else parts
            extra[i] = len(parts) - 1
            pieces += parts
            owner += [i] * len(parts)
        # All texts are read as one, with a border after each.
        ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
        everything = "\0".join(pieces) + "\0"
        codes = np.frombuffer(everything.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        starts = pretoken_starts(classify(codes, ends))
        places = starts.tolist() + [len(everything)]
        counts = np.fromiter(map(self.known.__getitem__, map(everything.__getitem__, map(slice, places, places[1:]))),
                             np.int64, len(starts))
        at = np.searchsorted(starts, ends)  # a border starts a pre-token of its own
        counts[at] = 0
        sums = np.cumsum(counts)[at]
        for i, n in zip(owner, np.diff(sums, prepend=0).tolist()):
            extra[i] += n
        return extra


_counters: dict[str, TokenCounter] = {}


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of a text column under a byte-level tokenizer file that every executor can read."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if tokenizer not in _counters:
            _counters[tokenizer] = TokenCounter(tokenizer)
        return pd.Series(_counters[tokenizer].count([t or "" for t in texts]), dtype="int64")

    return count(text)
