"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from barrelwise.llm import spelling_variants as spelling


def plain_distance_one(a: str, b: str) -> bool:
    edits = {a[:i] + a[i + 1:] for i in range(len(a))}
    if b in edits or a in {b[:i] + b[i + 1:] for i in range(len(b))}:
        return True
    return len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1


def plain_variants(texts, least_length, least_count, times):
    upper = str.maketrans({c: c + 32 for c in range(65, 91)})
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(upper)))
    n = {w: c for w, c in counts.items() if len(w) >= least_length and c >= least_count}
    near = {w: [v for v in n if plain_distance_one(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= times * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


@pytest.mark.parametrize("letters", ["ab", "abÀÿ", "abcdefgh"])
def test_equals_a_comparison_of_all_words(spark, letters):
    # Made-up words over few letters, so that many are close to each other.
    pick = random.Random(len(letters))
    words = ["".join(pick.choices(letters, k=pick.choice([3, 4, 5, 6]))) for _ in range(150)]
    texts = [" ".join(pick.choices(words, [2.0 ** -(i % 12) for i in range(150)], k=60)) for _ in range(60)]
    texts += [None, "", "42 !", words[0].upper() + "," + words[1], "x" * 300, "x" * 299, "x" * 300, "x" * 299]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    found = spelling.spelling_variants(docs, 4, 2, 3).collect()
    assert len(found) == len({r["word"] for r in found})
    assert {tuple(r) for r in found} == plain_variants(texts, 4, 2, 3)


def test_forms_are_followed_to_the_last(spark):
    chain = {"colouring": 1000, "coloring": 100, "colorng": 10, "colrng": 1}
    docs = spark.createDataFrame([(" ".join([w] * n),) for w, n in chain.items()], "text string")
    found = {r["word"]: r["root"] for r in spelling.spelling_variants(docs, 3, 1).collect()}
    assert found == dict.fromkeys(chain, "colouring")


def test_hash_of_an_edit_follows_from_the_word():
    import numpy as np
    word = "straßen"
    edits = {word[:i] + word[i + 1:] for i in range(len(word))}
    edits |= {word[:i] + c + word[i + 1:] for i in range(len(word)) for c in spelling.LETTERS if c > word[i]}
    full = {length: np.array([~np.uint64(0)]) for length in (6, 7)}  # lets everything through
    found = np.concatenate([e for _, e in spelling.likely_edits([word], full)])
    assert set(found.tolist()) == set(spelling.word_hashes(sorted(edits)).tolist())


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).collect() == []
