"""Line-first quality rules for documents, as Spark SQL expressions.

Every line is judged on its own first: navigation menus and links, symbol noise,
shouting and boilerplate notices fail.  Short lines as such do not, so lists, verse
and code stay whole.
A document is rejected when the failed lines hold too much of its text, or when
it is too short or repeats itself too much, be it as a whole or without its
failed lines.

A null text has no words and is rejected, as is an empty one.  Repeated rows
are judged alike.  Input columns other than the text are not read; columns that
share a name with a measure are replaced by it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
SEPARATORS = "|»›•"

# Words a document needs, and the share of its words that may stand in repeated passages.
MIN_WORDS = 20
MAX_REPEATED = 0.30
# Words in a window that counts as a repeated passage when found twice.
WINDOW = 8
# Share of a document's characters that its failed lines may hold.
MAX_REMOVED = 0.40

# A line fails with two menu separators or more, if there is more than one in this many characters,
SEPARATOR_EVERY = 40
# with more than one symbol in this many characters,
SYMBOL_EVERY = 20
# or, in upper case, with more than one exclamation mark in this many characters.
SHOUT_EVERY = 20
# Lines made of these words only, without a closing mark, are links of a navigation.
LINK_WORDS = ("about account all archive back cart contact content faq forward help home in items language log login logout "
              "main menu more my next out page pages prev previous print read register rss search share shop sign site "
              "sitemap skip submit subscribe tags to top tweet up us view").split()
LINK_CHARS = 60
# Notices that make a line of up to NOTICE_CHARS boilerplate, in lower case.
NOTICES = ["accept cookies", "cookie policy", "privacy policy", "terms of use", "terms of service",
           "all rights reserved", "enable javascript", "sign in to continue", "subscribe to our newsletter"]
NOTICE_CHARS = 200
# A bullet that starts a line marks a list item and separates nothing.
BULLET = r"^\s*+•"
LINKS = rf"(?iU)^[\s\W]*(?:(?:{'|'.join(LINK_WORDS)})\b[^\w.!?:;]*)+$"
# Marks of program code, in which symbols are no noise.
CODE = r"[=;{}()]"


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once per row, however often `use` reads it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_BREAK))


def count_of(text: Column, characters: str) -> Column:
    """How many characters of a text belong to a set."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words standing in some window of `window` words that the text holds twice or more.

    Windows are sorted by hash with their places, so equal ones are neighbours;
    the work grows as n log n with the words, and most texts stop after finding
    that all windows differ.
    """
    def covered(places: Column) -> Column:
        spans = F.transform(places, lambda p, i: F.least(
            F.lit(window), F.coalesce(F.get(places, i + 1) - p, F.lit(window))))
        return F.aggregate(spans, F.lit(0), lambda total, n: total + n)

    def places_of_equal(marks: Column) -> Column:
        same = F.filter(marks, lambda m, i: F.coalesce(m["h"] == F.get(marks, i - 1)["h"], F.lit(False))
                        | F.coalesce(m["h"] == F.get(marks, i + 1)["h"], F.lit(False)))
        return F.sort_array(F.transform(same, lambda m: m["i"]))

    def search(hashes: Column) -> Column:
        marks = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        found = with_value(marks, lambda m: with_value(places_of_equal(m), covered))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(found)

    def hashes_of(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - window)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))

    return with_value(words, lambda w: F.when(F.size(w) <= window, F.lit(0))
                      .otherwise(with_value(hashes_of(w), search)))


def has_word(text: Column) -> Column:
    """Whether a text holds anything but ASCII white space."""
    return text.rlike(r"[^\x20\x09-\x0D]")


def failed_line(line: Column) -> Column:
    """Whether a line (with at least one word) breaks a line rule."""
    def crowded(characters: str, every: int) -> Column:
        # The pattern test is cheap and spares clean lines the count.
        return line.rlike(f"[{characters}]") & (every * count_of(line, characters) > F.length(line))

    separators = count_of(line, SEPARATORS) - line.rlike(BULLET).cast("int")
    menu = (line.rlike(f"[{SEPARATORS}][^{SEPARATORS}]*[{SEPARATORS}]") & (separators >= 2)
            & (SEPARATOR_EVERY * separators > F.length(line)))
    return (menu
            | (crowded(SYMBOLS, SYMBOL_EVERY) & ~line.rlike(CODE))
            | (crowded("!", SHOUT_EVERY) & (F.upper(line) == line))
            | ((F.length(line) <= LINK_CHARS) & line.rlike(LINKS))
            | ((F.length(line) <= NOTICE_CHARS) & F.lower(line).rlike("|".join(NOTICES))))


def too_poor(n_words: Column, n_repeat_words: Column) -> Column:
    """Whether a text has too few words or too many in repeated passages."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > round(100 * MAX_REPEATED) * n_words)


def quality_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with their measures and verdict.

    Added columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    removed_chars (characters of failed lines), base_failed and kept.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), has_word)
    removed = F.aggregate(lines, F.lit(0), lambda total, line: total + F.when(failed_line(line), F.length(line)).otherwise(0))
    measured = documents.withColumns({
        "n_words": F.size(words_of(body)).cast("long"),
        "word_chars": F.length(F.translate(body, SPACES, "")).cast("long"),
        "n_symbols": F.when(body.rlike(f"[{SYMBOLS}]"), count_of(body, SYMBOLS)).otherwise(0).cast("long"),
        "n_dup_lines": with_value(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words_of(body)).cast("long"),
        "removed_chars": removed.cast("long"),
    })
    # Without failed lines the rest is the whole text, which is judged already.
    poor_rest = F.when(F.col("removed_chars") > 0, with_value(
        words_of(clean_text(body)), lambda w: too_poor(F.size(w), repeated_words(w)))).otherwise(False)
    return (measured.withColumn("base_failed", too_poor(F.col("n_words"), F.col("n_repeat_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("removed_chars") <= MAX_REMOVED * F.length(body)) & ~poor_rest))


def clean_text(text: Column) -> Column:
    """A text without its failed lines; blank lines stay, null stays null."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line: ~has_word(line) | ~failed_line(line)), "\n")
