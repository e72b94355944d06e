"""Similar names against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random

from civicstar.operators.similar_names import possible_pairs, similar_texts


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(word: str, rng: random.Random) -> str:
    """``word`` with a few characters put in, taken out or replaced."""
    letters = list(word)
    for _ in range(rng.randint(0, 1 + len(word) // 4)):
        at = rng.randint(0, len(letters))
        letters[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "é", "𝒳"])
    return "".join(letters)


def test_similar_texts_are_those_of_all_pairs(spark):
    rng = random.Random(5)
    # Made-up names; few letters, so that many letter pairs repeat within a name.
    names = ["".join(rng.choices("abné ", k=rng.choice([0, 1, 2, 3, 4, 5, 6, 9, 10, 11, 14, 15, 24, 40]))) for _ in range(150)]
    left, right = names + [changed(n, rng) for n in names], names[::2] + [changed(n, rng) for n in names]
    found = similar_texts(*(spark.createDataFrame([(n,) for n in [*side, None]], "text STRING") for side in (left, right)))
    expected = {(a, b, distance(a, b)) for a in set(left) for b in set(right) if a and b}
    expected = {(a, b, d) for a, b, d in expected if d <= max(len(a), len(b)) // 5}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
    assert sum(d > 1 for _, _, d in rows) > 20


def test_few_pairs_are_compared_among_names_of_common_syllables(spark):
    syllables = ["nor", "der", "mar", "vik", "pol", "ost", "hal", "bro", "ulg", "ska"]
    names = ["".join(s) for s in itertools.product(syllables, repeat=3)]
    texts = spark.createDataFrame([(n,) for n in names], "text STRING")
    # One edit in five characters is allowed, so 9 characters allow one and no two of these names are similar.
    assert similar_texts(texts, texts).count() == len(names)
    assert possible_pairs(texts, texts).count() < len(names) ** 2 / 10
