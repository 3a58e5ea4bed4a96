"""Spelling variants against a search of all pairs; the words are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mdengine.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def searched(words: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in words if one_edit_apart(v, w)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word
    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("crowded", [4, 20_000])
def test_near_words_equal_a_search_of_all_pairs(spark, crowded):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 6))): rng.randint(1, 9) for _ in range(250)}
    words |= {"a" * 3000: 1, "a" * 3001: 3}
    found = spelling.near_words(spark.createDataFrame(list(words.items()), "word string, n long"), crowded)
    want = {w: [v for v in words if one_edit_apart(v, w)] for w in words}
    assert {r.word: (r.n_near, r.near_word, r.near_n) for r in found.collect()} == {
        w: (len(vs), best := min(vs, key=lambda v: (-words[v], v)), words[best]) for w, vs in want.items() if vs}


def test_variants_of_whole_texts(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["Hello", "hallo", "helloo", "hell", "été-été", "ÉTÉS", "étés", "spell,ing", "x"], k=40))
             for _ in range(20)] + [None, "", "hello hello hello hello", "jello jello jello"]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:2])), "doc_id long, text string").withColumns(
        {n: F.lit(1) for n in ("word", "n")})
    runs = "".join(c.lower() if c.isascii() else c for t in texts + texts[:2] for c in f"{t or ''} ")
    counts = Counter("".join(c if c.isalpha() else " " for c in runs).split())
    words = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 3}
    assert {tuple(r) for r in spelling.spelling_variants(docs, least_letters=4).collect()} == searched(words)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
