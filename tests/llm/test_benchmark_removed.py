"""Which rows go with the benchmark. The texts are made up."""

from __future__ import annotations

import random

import numpy as np

from salesmart.llm import decontamination


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(n))


def test_rows_go_by_their_own_text(spark):
    item = words(1, 30)
    leak = f"{words(2, 50)} {item} {words(3, 50)}"
    rows = [(None, leak), (None, words(4, 80)), (1, leak), (1, words(5, 80)), (2, None), (3, ""), (4, words(6, 20_000))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, leaked_id string")
    benchmark = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    kept = decontamination.without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {r for r in rows if r[1] != leak}
    assert kept.count() == 5


def test_latent_space_finds_reworded_passages(spark):
    docs = spark.createDataFrame([(k, words(k, 400)) for k in range(60)], "doc_id long, text string")
    vectors = decontamination.latent_vectors(decontamination.word_hashes(docs))
    text = np.array([decontamination.word_hash(w) for w in words(7, 400).split()], np.uint32)
    item = text[200:240].copy()
    item[5:35:5] = text[:6]
    query = vectors[item % decontamination.FEATURES].sum(0)
    starts = np.arange(0, 400, 10)
    found = decontamination.window_cosines(
        decontamination.running_sums(vectors, text), 10, 40, (query / np.linalg.norm(query))[None]
    )[:, 0]
    for start, cosine in zip(starts, found, strict=True):
        passage = vectors[text[start : start + 40] % decontamination.FEATURES].sum(0)
        assert abs(cosine - passage @ query / np.linalg.norm(passage) / np.linalg.norm(query)) < 1e-4
    assert starts[found.argmax()] == 200 and found.max() >= decontamination.COSINE
    assert all(found[abs(starts - 200) >= 40] < decontamination.COSINE)  # windows that share nothing with the passage
