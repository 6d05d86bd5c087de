"""Spelling variants against a comparison of all pairs. The words are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from salesmart.llm import spelling


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def expected(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    near = {w: [x for x in counts if is_near(w, x)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= ratio * n else None

    def root(w: str) -> str:
        while form[w]:
            w = form[w]
        return w

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def vocabulary() -> dict[str, int]:
    rng = random.Random(3)
    found = {"aaaaaaa": 5000, "aaaaaab": 5000, "aaaaaac": 300, "aaaaacc": 20, "aaaacc": 2, "a": 9, "b": 1, "ñañañañ": 40}
    for _ in range(60):
        word = "".join(rng.choices("abñÿ", k=rng.randint(2, 9)))
        found[word] = rng.choice([1, 2, 30, 400])
        for _ in range(5):
            k = rng.randrange(len(word))
            changed = word[:k] + rng.choice(["", "a", "b", word[k] + "a"]) + word[k + 1 :]
            if changed:
                found[changed] = rng.choice([1, 2, 30, 400])
    return found


@pytest.mark.parametrize("filter_bytes", [1 << 20, 256])  # one load of filters, and many sliced ones
def test_variants_equal_all_pairs(spark, filter_bytes):
    counts = vocabulary()
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    found = spelling.spelling_variants(words, 10, filter_bytes).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected(counts, 10)
    assert len(found) == len(counts)


def test_words_of_odd_texts(spark):
    long_text = "Straßen-Namen " * 50_000
    rows = [(1, None), (2, ""), (3, "ÀBCDEFG àbcdefg 1abcdefgh2"), (3, "abcdefgh"), (None, long_text), (4, "short")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, word string")
    counts = Counter({"abcdefgh": 2, "straßen": 50_000})
    assert {r.word: r.n for r in spelling.word_counts(docs).collect()} == counts
    none = spelling.document_variants(docs.limit(0))
    assert none.collect() == []
    assert none.columns == ["word", "form", "root", "n", "n_near", "form_n"]


def test_a_ratio_that_allows_circles_is_refused(spark):
    with pytest.raises(ValueError, match="circle"):
        spelling.spelling_variants(spark.createDataFrame([("word", 1)], "word string, n long"), ratio=1)
