"""Similarity join of short texts by edit distance, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Two texts are similar if at most a fifth of the longer one's characters must change.
LENGTH_PER_EDIT = 5
# Pairs are found by equal pieces where the longer text has at most so many characters, and by rare letter pairs
# beyond, as the places where a piece may lie grow with the cube of the length.
MOST_BY_PIECES = 40


def _allowed(length: Column) -> Column:
    return F.floor(length / LENGTH_PER_EDIT).cast("int")


def _numbers(first: Column, last: Column) -> Column:
    """The numbers from ``first`` to ``last``, none if ``last`` is smaller."""
    return F.when(first <= last, F.sequence(first, last))


def _letters(text: Column) -> Column:
    """The characters of a text as bits of one number, of which an edit changes two at most."""
    bits = F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda i: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ascii(F.substring(text, i, F.lit(1))) % 64),
    )
    return F.aggregate(bits, F.lit(0).cast("bigint"), lambda found, bit: found.bitwiseOR(bit))


def _part(texts: DataFrame) -> DataFrame:
    """One row per part of a text of ``size`` characters cut into one part more than edits are allowed: part, at, chars.

    Parts are numbered from 0 and begin ``at`` a position from 0; the last ones may be one character longer.
    """
    size, part = F.col("size"), F.col("part")
    parts = _allowed(size) + 1
    even = F.floor(size / parts).cast("int")
    longer = size % parts
    return texts.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).withColumns(
        {"at": part * even + F.greatest(part - (parts - longer), F.lit(0)), "chars": even + (part >= parts - longer).cast("int")}
    )


def _pieces(texts: DataFrame, name: str) -> DataFrame:
    """Each text cut into its parts (name, name_letters, size, part, piece)."""
    short = texts.where(F.length("text") <= MOST_BY_PIECES)
    cut = _part(short.select(F.col("text").alias(name), _letters(F.col("text")).alias(f"{name}_letters"), F.length("text").alias("size")))
    return cut.select(name, f"{name}_letters", "size", "part", F.substring(name, F.col("at") + 1, F.col("chars")).alias("piece"))


def _possible_pieces(texts: DataFrame, name: str, longer_by: int) -> DataFrame:
    """What the parts of a similar text, longer by at least ``longer_by`` characters, may be (name, name_letters, size, part, piece).

    With k edits allowed, one of the k + 1 parts is unchanged and has at most as many
    edits before it as parts, and at most as many after it as parts.  So it lies in
    the shorter text at most that far from its place, counted from either end.
    """
    own = F.length(name)
    # A text of a characters is similar to none of more than a + a / 4.
    most = F.least(own + F.floor(own / (LENGTH_PER_EDIT - 1)).cast("int"), F.lit(MOST_BY_PIECES))
    short = texts.where(F.length("text") <= MOST_BY_PIECES)
    sizes = short.select(F.col("text").alias(name), _letters(F.col("text")).alias(f"{name}_letters")).withColumn("size", F.explode(_numbers(own + longer_by, most)))
    before, after = F.col("part"), _allowed(F.col("size")) - F.col("part")
    from_end = F.col("at") - (F.col("size") - own)
    first = F.greatest(F.col("at") - before, from_end - after, F.lit(0))
    last = F.least(F.col("at") + before, from_end + after, own - F.col("chars"))
    placed = _part(sizes).withColumn("place", F.explode(_numbers(first, last)))
    return placed.select(name, f"{name}_letters", "size", "part", F.substring(name, F.col("place") + 1, F.col("chars")).alias("piece")).distinct()


def _letter_pairs(text: Column) -> Column:
    """Every two neighbouring characters; a text of up to three characters is one group, as only equal ones are similar."""
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - 1, F.lit(1))), lambda i: F.substring(text, i, F.lit(2)))
    return F.when(F.length(text) < 4, F.array(text)).otherwise(pairs)


def _groups(texts: DataFrame) -> DataFrame:
    """One row per text and letter pair (text, pair, nth); the second 'an' of 'banana' differs from the first."""
    each = texts.select("text", F.explode(_letter_pairs(F.col("text"))).alias("pair")).groupBy("text", "pair").agg(F.count(F.lit(1)).alias("n"))
    return each.select("text", "pair", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("nth"))


def _rare_groups(groups: DataFrame, frequency: DataFrame) -> DataFrame:
    """Each text with as many of its rarest groups, in one order for all texts, as a similar text must share one of.

    An edit changes at most two letter pairs.  Of texts with a and b characters, b
    the larger, at least b - 1 - 2 * (b div 5) pairs are thus common to both, and so
    the first 2 * (a div 5) + 2 of either text hold one of them.
    """
    group = F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "pair", "nth")
    ordered = groups.join(frequency, ["pair", "nth"], "left").groupBy("text").agg(F.sort_array(F.collect_list(group)).alias("all"))
    needed = 2 * _allowed(F.length("text")) + 2
    return ordered.select("text", F.slice("all", F.lit(1), needed).alias("rare"))


def _sharing_rare_groups(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs (ours, theirs) that may be similar and of which one is too long to be found by pieces."""
    shortest = MOST_BY_PIECES - MOST_BY_PIECES // LENGTH_PER_EDIT
    sides = [_groups(side.where(F.length("text") > shortest)) for side in (left, right)]
    frequency = sides[1].groupBy("pair", "nth").agg(F.count(F.lit(1)).alias("texts"))
    ours, theirs = (
        _rare_groups(side, frequency).select(F.col("text").alias(name), F.explode("rare").alias("group"))
        for side, name in zip(sides, ("ours", "theirs"))
    )
    longer = F.greatest(F.length("ours"), F.length("theirs"))
    near = F.abs(F.length("ours") - F.length("theirs")) <= _allowed(longer)
    return ours.join(theirs, "group").where((longer > MOST_BY_PIECES) & near).select("ours", "theirs")


def possible_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs (ours, theirs) of two tables of different texts among which all similar ones are; some come several times."""
    key = ["size", "part", "piece"]
    ours_longer = _pieces(left, "ours").join(_possible_pieces(right, "theirs", 0), key)
    theirs_longer = _possible_pieces(left, "ours", 1).join(_pieces(right, "theirs"), key)
    near = F.bit_count(F.col("ours_letters").bitwiseXOR(F.col("theirs_letters"))) <= 2 * _allowed(F.col("size"))
    by_pieces = [pairs.where(near).select("ours", "theirs") for pairs in (ours_longer, theirs_longer)]
    return by_pieces[0].unionByName(by_pieces[1]).unionByName(_sharing_rare_groups(left, right))


def similar_texts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of similar texts of two tables (text): text, similar, distance.

    The distance is the least number of characters to insert, delete or replace;
    a fifth of the longer text's length is allowed.  The result is that of comparing
    all pairs.  NULL and empty texts are similar to nothing, and repeats count once.
    """
    pairs = possible_pairs(*(side.select("text").where(F.col("text") != "").distinct() for side in (left, right)))
    distance = F.call_function("levenshtein", "ours", "theirs", _allowed(F.greatest(F.length("ours"), F.length("theirs"))))
    found = pairs.select(F.col("ours").alias("text"), F.col("theirs").alias("similar"), distance.alias("distance"))
    return found.where(F.col("distance") >= 0).distinct()


def ranked_by_distance(pairs: DataFrame, weight: str) -> DataFrame:
    """``pairs`` with ``place_rank``: 1 + the summed ``weight`` of the text's pairs that are closer.

    Sums per distance are ranked, not pairs, so a text with very many pairs is no large group.
    """
    closer = Window.partitionBy("text").orderBy("distance").rowsBetween(Window.unboundedPreceding, -1)
    ranks = pairs.groupBy("text", "distance").agg(F.sum(weight).alias("n")).select(
        "text", "distance", (F.lit(1) + F.coalesce(F.sum("n").over(closer), F.lit(0))).cast("bigint").alias("place_rank")
    )
    return pairs.join(ranks, ["text", "distance"])
