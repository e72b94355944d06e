"""Tie every word of a corpus to the far more frequent word one character away from it.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  Words are arranged in a trie by how many letters they have, and
then by how often each group of letters occurs in them, one group a level.  One
edit adds at most one letter to a group and takes at most one from another, so a
depth-first search may exceed the counts of the word it looks for by one and
fall short of them by one, once each.  The few words it reaches are then
compared letter by letter.

The first levels of the trie are also how it is dealt to tasks: each task holds
the words of some branches, and a word is looked up in its own branch and in
those that one edit can reach.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.llm.shingling import slices
from civicstar.llm.text import count_characters
from civicstar.operators.sizing import broadcast_if_small
from civicstar.session import share_package, written

#: Letters counted at each level of the trie after the first, frequent ones alone; all others make up a last level.
LETTER_GROUPS = ["e", "a", "i", "n", "r", "t", "o", "s", "l", "u", "dé", "cm", "hp", "gbv", "fwyk"]
#: Words of a trie that one task holds at once.
WORDS_PER_TRIE = 50_000
#: Words looked up together, which lets them share the way through the trie.
LOOKED_UP = 100_000
#: A branch with so few words is compared without going further down.
FEW = 300
#: Characters compared at once.
COMPARED = 4_000_000
#: Letters of each word that are kept laid out for comparing.
SHORT = 24
MIN_LETTERS = 5
MIN_COUNT = 3
#: One distinct word in so many of a text loses a letter.
TYPO_SHARE = 97

# Letters a-z and U+00C0 to U+00FF in UTF-8.
_find_runs = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+").findall
_LETTERS = bytes([*range(ord("a"), ord("z") + 1), 0xC3, *range(0x80, 0xC0)])
_ONLY_LETTERS = bytes(b if b in _LETTERS else ord(" ") for b in bytes(range(256)).lower())
_SINGLE = bytes(range(128))


def letter_runs(text: bytes) -> list[bytes]:
    """Runs of the letters A-Z, a-z and U+00C0 to U+00FF in a UTF-8 text, A to Z in lower case."""
    if text.translate(None, _SINGLE + _LETTERS):  # other characters may share bytes with these letters
        return _find_runs(text.lower())
    return text.translate(_ONLY_LETTERS).split()


def without_letter(run: bytes, at: int) -> bytes:
    """``run`` without one letter, counted from 0 modulo its length."""
    letters = run.decode()
    at %= len(letters)
    return (letters[:at] + letters[at + 1 :]).encode()


def count_words(docs: DataFrame, typo_share: int = TYPO_SHARE) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts of ``docs`` (doc_id, text).

    Words are runs of letters, A to Z in lower case.  Where the checksum of
    ``doc_id:word`` is divisible by ``typo_share``, the word loses a letter in that
    document, which plants typing errors that are the same in every run.  A NULL
    text has no words, a NULL id counts as an empty one, and repeated rows count again.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                found: Counter[bytes] = Counter()
                part = batch.slice(start, stop - start)
                for doc_id, text in zip(part["id"].to_pylist(), part["text"].cast(pa.binary()).to_pylist()):
                    prefix = crc32(f"{doc_id}:".encode())
                    runs = letter_runs(text or b"")
                    mistyped = {run: without_letter(run, crc32(run, prefix)) for run in set(runs) if crc32(run, prefix) % typo_share == 0}
                    found.update([mistyped.get(run, run) for run in runs] if mistyped else runs)
                words = pa.array(found.keys(), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([words, pa.array(found.values(), pa.int64())], ["word", "n"])

    share_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), "text")
    return texts.mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Spelled:
    """Words as arrays: letters, how many letters of each group they hold, and hashes of their halves."""

    def __init__(self, words: list[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        levels = len(LETTER_GROUPS) + 1
        group = np.full(256, levels - 1)
        for level, letters in enumerate(LETTER_GROUPS):
            group[[ord(letter) for letter in letters]] = level
        of_letter = np.where(self.letters < 256, group[self.letters & 255], levels - 1)
        word = np.repeat(np.arange(len(words)), self.lengths)
        groups = np.bincount(word * levels + of_letter, minlength=len(words) * levels).reshape(-1, levels)
        self.counts = np.column_stack([self.lengths, groups])
        self.short = self._laid_out(np.arange(len(words)), SHORT)
        self.halves = [self._halves(word, (self.lengths - less) // 2) for less in (0, 1)]

    def _halves(self, word: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Hashes of the first and of the last ``n`` letters of each word."""
        ahead = np.arange(len(word)) - self.starts[word]
        powers = np.uint64(0x9E3779B97F4A7C15) ** np.arange(self.lengths.max(initial=0), dtype=np.uint64)
        letters = self.letters.astype(np.uint64)
        first = np.append(np.uint64(0), np.cumsum(letters * powers[ahead]))
        last = np.append(np.uint64(0), np.cumsum(letters * powers[self.lengths[word] - 1 - ahead]))
        ends = self.starts + self.lengths
        return np.stack([first[self.starts + n] - first[self.starts], last[ends] - last[ends - n]])

    def padded(self, rows: np.ndarray, width: int) -> np.ndarray:
        """The first ``width`` letters of the given words, one word a row, filled up with zeros."""
        return self.short[rows, :width] if width <= SHORT else self._laid_out(rows, width)

    def _laid_out(self, rows: np.ndarray, width: int) -> np.ndarray:
        place = np.arange(width)
        inside = place < self.lengths[rows, None]
        letters = np.zeros(inside.shape, np.uint32)
        letters[inside] = self.letters[(self.starts[rows, None] + place)[inside]]
        return letters


def one_edit_apart(a: np.ndarray, b: np.ndarray, longer_by: int) -> np.ndarray:
    """For each row of padded words, whether one edit turns ``a`` into ``b``; ``a`` is longer by ``longer_by``, 0 or 1."""
    same = a == b
    if not longer_by:
        return (~same).sum(1) == 1
    # One letter too many in a: b goes on as a did before it, and from there on as a does one letter later.
    shifted = np.ones_like(same)
    shifted[:, :-1] = a[:, 1:] == b[:, :-1]
    return (np.logical_and.accumulate(same, 1) | np.logical_and.accumulate(shifted[:, ::-1], 1)[:, ::-1]).all(1)


class FrequencyTrie:
    """Looks words up among ``words``, kept in the order of their letter counts so that each branch is a range of rows."""

    def __init__(self, words: list[str], n: list[int]):
        order = np.lexsort(Spelled(words).counts.T[::-1])
        self.words, self.n = [words[i] for i in order], np.array(n, np.int64)[order]
        self.spelled = Spelled(self.words)
        # The most frequent word comes first, the first in order among equally frequent ones.
        self.preference = np.empty(len(words), np.int64)
        self.preference[sorted(range(len(words)), key=lambda i: (-self.n[i], self.words[i]))] = np.arange(len(words))

    def near(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``words`` and rows of the trie of all pairs that are one edit apart."""
        asked, counts = Spelled(words), self.spelled.counts
        found = [np.zeros((2, 0), np.int64)]
        nothing = np.zeros(len(words), bool)
        branches = [(0, len(self.words), 0, np.arange(len(words)), nothing, nothing)]
        while branches:
            first, end, level, rows, surplus, deficit = branches.pop()
            if level == counts.shape[1] or (level and end - first <= FEW):
                found.append(self._compared(asked, rows, first, end))
                continue
            here = counts[first:end, level]
            cuts = [0, *(np.flatnonzero(here[1:] != here[:-1]) + 1).tolist(), end - first]
            wanted = asked.counts[rows, level]
            for a, b in zip(cuts, cuts[1:]):
                over = here[a] - wanted
                keep = np.flatnonzero((over == 0) | ((over == 1) & ~surplus) | ((over == -1) & ~deficit))
                if not len(keep):
                    continue
                over = over[keep]
                # A word with a letter more lacks none of the others, and one with a letter less has none too many.
                spent = (over == -1, over == 1) if not level else (surplus[keep] | (over == 1), deficit[keep] | (over == -1))
                branches.append((first + a, first + b, level + 1, rows[keep], *spent))
        rows, members = np.concatenate(found, 1)
        return rows, members

    def _compared(self, asked: Spelled, rows: np.ndarray, first: int, end: int) -> np.ndarray:
        """Of all pairs of the asked rows and one branch's words, which are of one length, those that are one edit apart."""
        own, found = self.spelled, [np.zeros((2, 0), np.int64)]
        longer_by = asked.lengths[rows] - own.lengths[first]
        width = int(own.lengths[first]) + 2
        for by in (-1, 0, 1):
            some = rows[longer_by == by]
            if not len(some):
                continue
            # One edit leaves the first half of the shorter word or the last half as it is.
            halves, wanted = own.halves[int(by == -1)][:, first:end], asked.halves[int(by == 1)][:, some]
            for side in (0, 1):
                order = np.argsort(halves[side])
                low, high = (np.searchsorted(halves[side, order], wanted[side], to) for to in ("left", "right"))
                total = np.cumsum(high - low)
                cuts = np.searchsorted(total, np.arange(1, total[-1] * width // COMPARED + 1) * (COMPARED // width), "right")
                for start, stop in zip([0, *cuts], [*cuts, len(some)]):
                    n = (high - low)[start:stop]
                    i = np.repeat(np.arange(start, stop), n)
                    j = order[np.arange(len(i)) + np.repeat(low[start:stop] - (np.cumsum(n) - n), n)]
                    if side:
                        new = halves[0, j] != wanted[0, i]
                        i, j = i[new], j[new]
                    pair = np.stack([some[i], first + j])
                    x, y = asked.padded(pair[0], width), own.padded(pair[1], width)
                    found.append(pair[:, one_edit_apart(y, x, 1) if by == -1 else one_edit_apart(x, y, by)])
        return np.concatenate(found, 1)

    def best_near(self, words: list[str]) -> pa.RecordBatch:
        """For each of ``words`` that has near ones here: their number, and the preferred one with its count."""
        rows, members = self.near(words)
        order = np.lexsort((self.preference[members], rows))
        rows, members = rows[order], members[order]
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        best = members[first]
        columns = [
            pa.array([words[i] for i in rows[first]], pa.string()),
            pa.array(np.diff(np.append(first, len(rows))), pa.int64()),
            pa.array([self.words[i] for i in best], pa.string()),
            pa.array(self.n[best], pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["word", "n_near", "form", "form_n"])


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers for rows sorted by trie, each trie's own words before the words looked up in it."""
    key, trie = None, None
    members: tuple[list[str], list[int]] = ([], [])
    asked: list[str] = []
    for batch in batches:
        keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("branch", "share", "asks")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if key != tuple(keys[:2, start]):
                if asked:
                    yield trie.best_near(asked)
                key, trie, members, asked = tuple(keys[:2, start]), None, ([], []), []
            part = batch.slice(start, end - start)
            if not keys[2, start]:
                members[0].extend(part["word"].to_pylist())
                members[1].extend(part["n"].to_pylist())
                continue
            trie = trie or FrequencyTrie(*members)
            asked.extend(part["word"].to_pylist())
            if len(asked) >= LOOKED_UP:
                yield trie.best_near(asked)
                asked = []
    if asked:
        yield trie.best_near(asked)


#: Each level of the trie counts this many times as much in a branch's number as the one before.
BASE = 64


def _branch(depth: int) -> Column:
    """Number of the trie branch that a word lies in at ``depth``; a very long word may share one with others."""
    counts = [F.length("word"), *[count_characters(F.col("word"), letters) for letters in LETTER_GROUPS[: depth - 1]]]
    return sum((n.cast("bigint") * BASE**level for level, n in enumerate(counts[1:], 1)), counts[0].cast("bigint"))


def _reached(depth: int) -> list[int]:
    """What one edit can add to the number of a word's branch at ``depth``."""
    letter = [0, 1, *[1 + BASE**level for level in range(1, depth)]]
    return sorted({added - removed for added in letter for removed in letter})


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``form`` and ``form_n`` of every word of ``words`` (word, n; each word once) that has near ones.

    ``form`` is the most frequent near word, the first in order among equally
    frequent ones.  The trie is dealt out at the first level at which no branch
    has more than ``WORDS_PER_TRIE`` words.  Words that no level tells apart are
    dealt in shares, and what is looked up among them goes to each share.
    """
    share_package(words.sparkSession)
    for depth in range(1, 9):
        sizes = words.groupBy(_branch(depth).alias("branch")).agg(F.count(F.lit(1)).alias("size"))
        if (sizes.agg(F.max("size")).first()[0] or 0) <= WORDS_PER_TRIE:
            break
    shares = broadcast_if_small(sizes.select("branch", F.ceil(F.col("size") / WORDS_PER_TRIE).cast("int").alias("shares")))
    reached = F.array(*[F.lit(step).cast("bigint") for step in _reached(depth)])
    rows = words.select("word", "n", _branch(depth).alias("own"))
    members = rows.withColumnRenamed("own", "branch").join(shares, "branch").select(
        "branch", F.pmod(F.xxhash64("word"), "shares").cast("int").alias("share"), F.lit(False).alias("asks"), "word", "n"
    )
    asked = (
        rows.select("word", "n", F.explode(F.transform(reached, lambda x: F.col("own") + x)).alias("branch"))
        .join(shares, "branch")
        .select("branch", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.lit(True).alias("asks"), "word", "n")
    )
    found = (
        members.union(asked)
        .repartition("branch", "share")
        .sortWithinPartitions("branch", "share", "asks")
        .mapInArrow(_look_up, "word string, n_near bigint, form string, form_n bigint")
    )
    best = F.min_by(F.struct("form", "form_n"), F.struct(-F.col("form_n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.*")


def _roots(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it by following ``links`` (word, form), which form no circle.

    Every round doubles how far each word sees, so the number of rounds grows
    with the logarithm of the longest chain.
    """
    roots = written(links.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not roots.where("moved").limit(1).count():
            return roots.select("word", "root")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Each of ``words`` (word, n; each word once) with the form it is a variant of.

    A word's ``form`` is its most frequent near word if that occurs at least
    twice as often, else NULL; ``root`` is where forms of forms lead, the word
    itself if it has none.  ``n_near`` counts all near words.
    """
    kept = written(words.select("word", "n"))
    is_form = F.col("form_n") >= 2 * F.col("n")
    tied = written(
        kept.join(near_words(kept), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(is_form, F.col("form")).alias("form"),
            F.when(is_form, F.col("form_n")).alias("form_n"),
        )
    )
    roots = _roots(tied.where(F.col("form").isNotNull()))
    return tied.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents: five letters or more, three occurrences or more."""
    words = count_words(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return spelling_variants(words.where((F.length("word") >= MIN_LETTERS) & (F.col("n") >= MIN_COUNT)))
