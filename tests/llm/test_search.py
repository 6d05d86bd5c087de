"""Ranked search against scoring every document. The texts are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from salesmart.llm import search


def expected(docs, queries, size):
    counts = [(doc, Counter(search.terms_of(text))) for doc, text in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    found = []
    for item, text in queries:
        scores = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // n_terms
            score = 0
            for t in set(search.terms_of(text)):
                with_term = sum(1 for _, x in counts if t in x)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * with_term + 1)))
                score += weight * (10**9 * c[t] // (1000 * c[t] + 20 * m))
            if score:
                scores.append((-score, doc is None, doc))
        found += [(item, k, doc, -s) for k, (s, _, doc) in enumerate(sorted(scores)[:size], 1)]
    return Counter(found)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(1)
    vocabulary = [f"w{k}" for k in range(60)] + ["Ñu", "a1", "中文"]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    found = [(k, " ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 40)))) for k in range(400)]
    found += [(1000 + k, "w3 w5 w50") for k in range(100)]  # ties
    return [*found, (2000, None), (2001, ""), (None, "w50 w50"), (7, "w50, W50!"), (2002, "w1 w59 " * 100_000)]


@pytest.mark.parametrize(("query_bytes", "docs_at_once"), [(1 << 17, 2048), (20, 50)])
def test_lists_equal_scoring_everything(spark, docs, monkeypatch, query_bytes, docs_at_once):
    monkeypatch.setattr(search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(search, "DOCS_AT_ONCE", docs_at_once)
    queries = [(1, "w50 w3, w59"), (2, "w0 w1 W0 中文"), (3, "nothing"), (4, None), (None, "Ñu a1"), (5, "w3 w5 w50")]
    rows = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, rank int").repartition(3)
    found = search.ranked_documents(rows, spark.createDataFrame(queries, "item_id long, text string"), 20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == expected(docs, queries, 20)


def test_empty_tables(spark, docs):
    rows = spark.createDataFrame(docs[:5], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert search.ranked_documents(rows.limit(0), queries).collect() == []
    assert search.ranked_documents(rows, queries.limit(0)).collect() == []
