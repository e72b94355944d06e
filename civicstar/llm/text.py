"""Column expressions over texts, all built from Spark functions.

Words are maximal runs of characters other than the six ASCII white-space
characters.  A NULL text counts as an empty one everywhere.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
SHINGLE_WORDS = 5
# A word of prose: letters, perhaps with inner apostrophes or hyphens and one mark after it.
PROSE_WORD = r"^[(\"']?\p{L}[\p{L}\p{M}'’-]*[.,;:!?)\"']?$"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column used inside another column's lambda is otherwise evaluated again
    for every element, which makes per-text work quadratic.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text in order; an empty array when it has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def plain_words(text: Column) -> Column:
    """Words for comparing texts: lower-case runs of letters and digits, so layout and punctuation do not matter."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def shingles(word_array: Column, size: int = SHINGLE_WORDS) -> Column:
    """64-bit ids of every run of ``size`` words, in text order; empty for shorter texts."""
    return let(
        word_array,
        lambda w: F.when(
            F.size(w) >= size,
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(w) - size, F.lit(0))),
                lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )


def count_characters(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_lines(text: Column) -> Column:
    """Struct of the lines that hold a word and how many of them equal an earlier one."""
    kept = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    return let(
        kept,
        lambda lines: F.struct(
            F.size(lines).cast("bigint").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
        ),
    )


def repeated_words(word_array: Column, window: int = 3) -> Column:
    """Number of words inside a ``window``-word run that occurs twice or more in the text.

    Windows are sorted with their positions, neighbours that are equal mark
    repeated ones, and the words that the marked positions cover are counted
    once each: n log n in the text's length however often a window repeats.
    """

    def covered(starts: Column) -> Column:
        first = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(
            starts,
            first,
            lambda seen, p: F.struct(
                p.alias("last"), (seen["n"] + F.least(F.lit(window), p - seen["last"])).alias("n")
            ),
            lambda seen: seen["n"],
        )

    def repeated_starts(grams: Column) -> Column:
        order = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        return let(
            order,
            lambda s: F.array_sort(
                F.array_compact(
                    F.transform(
                        s,
                        lambda x, j: F.when(
                            F.coalesce(F.get(s, j - 1)["g"] == x["g"], F.lit(False))
                            | F.coalesce(F.get(s, j + 1)["g"] == x["g"], F.lit(False)),
                            x["i"],
                        ),
                    )
                )
            ),
        )

    def count(w: Column) -> Column:
        hashed = shingles(w, window)
        exact = F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(w) - window, F.lit(0))),
            lambda i: F.concat_ws(" ", *[F.get(w, i + k) for k in range(window)]),
        )
        # Equal windows have equal ids, so distinct ids prove that nothing repeats.
        none = let(hashed, lambda h: F.size(h) == F.size(F.array_distinct(h)))
        return F.when(none, F.lit(0)).otherwise(covered(repeated_starts(exact)))

    return let(word_array, count).cast("bigint")


def statistics(text: Column) -> Column:
    """One struct of counts that describe a text's form; zero throughout for an empty text."""

    def of_words(t: Column, w: Column) -> Column:
        lines = repeated_lines(t)
        return let(
            lines,
            lambda found: F.struct(
                F.size(w).cast("bigint").alias("n_words"),
                F.length(F.translate(t, SPACES, "")).cast("bigint").alias("word_chars"),
                count_characters(t, SYMBOLS).cast("bigint").alias("n_symbols"),
                found["n_lines"].alias("n_lines"),
                found["n_dup_lines"].alias("n_dup_lines"),
                repeated_words(w).alias("n_repeat_words"),
                F.size(F.filter(w, lambda x: ~x.rlike(PROSE_WORD))).cast("bigint").alias("n_odd_words"),
                F.size(F.array_distinct(w)).cast("bigint").alias("n_distinct_words"),
                (F.length(t) - F.length(F.regexp_replace(t, r"\p{Lu}+", ""))).cast("bigint").alias("n_upper"),
                count_characters(t, "0123456789").cast("bigint").alias("n_digits"),
                count_characters(t, ".").cast("bigint").alias("n_stops"),
                count_characters(t, "!?").cast("bigint").alias("n_shouts"),
            ),
        )

    return let(F.coalesce(text, F.lit("")), lambda t: let(words(t), lambda w: of_words(t, w)))
