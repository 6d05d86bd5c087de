"""Ranking all documents for each of a set of queries by the words they share.

A document scores for every distinct term of the query: more for rare terms,
for terms that it repeats, and for being short. Numbers are integers, so that
scores are the same on every machine.

Documents are reduced to the terms that queries use, each term's most frequent
first, and a task files its documents in a tree by these sequences: documents
that start alike share a path, and every subtree is an unbroken run of them.
The greatest term frequencies and the smallest length factor in a subtree
bound every score below it. Each query goes down the tree depth first, most
promising branch first, and leaves out subtrees that can't reach its list of
best documents. The lists of all tasks are then merged.

Queries are handled in groups of a bounded size, whatever their number.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

#: Letters, digits and everything beyond ASCII.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {n: n + 32 for n in range(ord("A"), ord("Z") + 1)}
BEST = 50
QUERY_BYTES = 1 << 17  # text of queries handled together, about
DOCS_AT_ONCE = 2048  # documents in one tree
LEAF_DOCS = 32  # subtrees of so many documents are scored, not divided
MERGED_TASKS = 64  # tasks whose lists are merged first


def terms_of(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def term_weight(n_docs: int, n_with_term: int) -> int:
    return floor(1000 * log((2 * n_docs + 2) / (2 * n_with_term + 1)))


def restricted_vectors(docs: DataFrame, terms: list[str]) -> DataFrame:
    """doc_id, n (number of terms in the text), and which of the given terms it has (at) how often (tf)."""
    number = {t: k for k, t in enumerate(terms)}
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, DOCS_AT_ONCE):
                some = batch.slice(first, DOCS_AT_ONCE)
                sizes, at, tf = [], [], []
                for text in some["text"]:
                    found = terms_of(text.as_py())
                    known = Counter(filter(number.__contains__, found))
                    sizes.append(len(found))
                    at.append([number[t] for t in known])
                    tf.append(list(known.values()))
                columns = [some["doc_id"], pa.array(sizes, pa.int64())]
                columns += [pa.array(x, pa.list_(pa.int32())) for x in (at, tf)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "at", "tf"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n long, at array<int>, tf array<int>")


def gains(tf: np.ndarray, m: np.ndarray | int) -> np.ndarray:
    """What a term adds to a score before its weight, if it occurs tf times in a text of length factor m."""
    return 10**9 * tf // (1000 * tf + 20 * m)


class DocumentTree:
    """Documents filed by the terms they have, the most frequent of the corpus first.

    sizes tells how many of the entries of at and tf, terms and their
    frequencies, belong to each document; m is its length factor and rank the
    place of each term in the order.
    """

    def __init__(self, sizes: np.ndarray, at: np.ndarray, tf: np.ndarray, m: np.ndarray, rank: np.ndarray):
        docs = np.repeat(np.arange(len(sizes)), sizes)
        by_rank = np.lexsort((rank[at], docs))
        ends = np.cumsum(sizes).tolist()
        steps = rank[at[by_rank]].tolist()
        paths = [steps[b - n : b] for b, n in zip(ends, sizes.tolist(), strict=True)]
        #: The documents in the order of the tree.
        self.order = np.array(sorted(range(len(paths)), key=paths.__getitem__), np.int64)
        self._spans, self._children = self._grow([paths[k] for k in self.order.tolist()])

        place = np.empty(len(sizes), np.int64)
        place[self.order] = np.arange(len(sizes))
        self._gains = np.zeros((len(rank), len(sizes)), np.int32)
        self._gains[at, place[docs]] = gains(tf, m[docs])

        leaf = np.zeros(len(sizes), np.int64)
        for node, (first, end) in enumerate(self._spans):
            leaf[first:end] = node  # the last to claim a document is its leaf
        most_tf = np.zeros((len(self._spans), len(rank)), np.int64)
        least_m = np.full(len(self._spans), np.iinfo(np.int64).max // 100)
        np.maximum.at(most_tf, (leaf[place[docs]], at), tf)
        np.minimum.at(least_m, leaf[place], m)
        for node in range(len(self._spans) - 1, -1, -1):
            for child in self._children[node]:
                np.maximum(most_tf[node], most_tf[child], out=most_tf[node])
                least_m[node] = min(least_m[node], least_m[child])
        #: What each term adds in a subtree at most.
        self._bounds = gains(most_tf, np.maximum(least_m, 1)[:, None])

    @staticmethod
    def _grow(paths: list[list[int]]) -> tuple[list[tuple[int, int]], list[list[int]]]:
        """The run of documents that each node covers, and its children, which come after it.

        Paths that all documents of a node share are passed over, and small
        branches beside each other make one leaf.
        """
        spans, children, todo = [(0, len(paths))], [[]], [0]
        while todo:
            node = todo.pop()
            first, end = spans[node]
            if end - first <= LEAF_DOCS:
                continue
            low, high = paths[first], paths[end - 1]
            depth = next((k for k, (a, b) in enumerate(zip(low, high, strict=False)) if a != b), len(low))
            if depth == len(high):
                continue  # all the same
            steps = [path[depth] if len(path) > depth else -1 for path in paths[first:end]]
            starts = [first, *(first + k for k in range(1, len(steps)) if steps[k] != steps[k - 1]), end]
            start = first
            for k in range(1, len(starts)):
                if k + 1 == len(starts) or starts[k + 1] - start > LEAF_DOCS:
                    children[node].append(len(spans))
                    todo.append(len(spans))
                    spans.append((start, starts[k]))
                    children.append([])
                    start = starts[k]
        return spans, children

    def search(self, terms: np.ndarray, weights: np.ndarray, best: BestList) -> None:
        """Add the documents that belong to the best for these terms."""
        bounds = (self._bounds[:, terms] @ weights).tolist()
        todo = [0]
        while todo:
            node = todo.pop()
            if bounds[node] < best.least:
                continue
            if self._children[node]:
                todo += sorted(self._children[node], key=bounds.__getitem__)
                continue
            first, end = self._spans[node]
            scores = weights @ self._gains[terms, first:end]
            for k in np.flatnonzero(scores >= best.least).tolist():
                best.add(int(scores[k]), int(self.order[first + k]))


class BestList:
    """The size best documents so far, equal scores by the smallest id, null last."""

    def __init__(self, size: int):
        self._size = size
        self._rows: list[tuple] = []
        #: Documents below this score don't belong to the best.
        self.least = 1
        self.ids: list = []  # of the documents that are being added

    def add(self, score: int, doc: int) -> None:
        self._rows.append((-score, self.ids[doc] is None, self.ids[doc]))
        if len(self._rows) >= 4 * self._size:
            self.rows()

    def rows(self) -> list[tuple]:
        self._rows.sort()
        del self._rows[self._size :]
        if len(self._rows) == self._size:
            self.least = -self._rows[-1][0]
        return self._rows


def _best(found: DataFrame, size: int, *keys: str) -> DataFrame:
    """The size best rows of each list, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def search_group(docs: DataFrame, queries: pa.Table, size: int) -> DataFrame:
    """item_id, rank, doc_id and score of the best documents for each of the queries (item_id, text)."""
    wanted = [sorted(set(terms_of(text.as_py()))) for text in queries["text"]]
    terms = sorted(set().union(*wanted))
    number = {t: k for k, t in enumerate(terms)}
    vectors = stored(restricted_vectors(docs, terms), "term-vectors")
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    with_term = np.zeros(len(terms), np.int64)
    for r in vectors.select(F.explode("at").alias("term")).groupBy("term").count().collect():
        with_term[r["term"]] = r["count"]
    rank = np.empty(len(terms), np.int64)
    rank[np.lexsort((np.arange(len(terms)), -with_term))] = np.arange(len(terms))
    asked = [np.array([number[t] for t in some], np.int64) for some in wanted]
    weights = [np.array([term_weight(n_docs, int(with_term[k])) for k in some], np.int64) for some in asked]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [BestList(size) for _ in asked]
        for batch in batches:
            for first in range(0, batch.num_rows, DOCS_AT_ONCE):
                some = batch.slice(first, DOCS_AT_ONCE)
                at, tf = some["at"], some["tf"]
                m = 50 + 50 * some["n"].to_numpy() * n_docs // max(n_terms, 1)
                sizes = at.value_lengths().to_numpy().astype(np.int64)
                at, tf = (x.flatten().to_numpy().astype(np.int64) for x in (at, tf))
                tree = DocumentTree(sizes, at, tf, m, rank)
                ids = some["doc_id"].to_pylist()
                for some_terms, weight, best in zip(asked, weights, lists, strict=True):
                    if len(some_terms):
                        best.ids = ids
                        tree.search(some_terms, weight, best)
                        best.rows()
        for k, best in enumerate(lists):
            if rows := best.rows():
                scores, _, docs_of = zip(*rows, strict=True)
                columns = [pa.repeat(pa.scalar(k, pa.int32()), len(rows)), pa.array(docs_of, id_type)]
                columns.append(pa.array([-s for s in scores], pa.int64()))
                yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    id_type = vectors.select("doc_id").limit(0).toArrow().schema.field("doc_id").type
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = vectors.mapInArrow(run, f"query int, doc_id {kind}, score long")
    part = found.withColumn("part", F.spark_partition_id() % MERGED_TASKS)
    found = _best(_best(part, size, "query", "part"), size, "query")
    names = pa.table({"query": pa.array(range(len(queries)), pa.int32()), "item_id": queries["item_id"]})
    names = docs.sparkSession.createDataFrame(names)
    return found.join(names, "query").select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, queries: DataFrame, size: int = BEST) -> DataFrame:
    """item_id, rank, doc_id and score of the size best of docs (doc_id, text) for each query (item_id, text).

    Fewer, if fewer share a term with the query; null and empty queries find
    nothing. Equal scores rank by ascending doc_id, null last. Rows that
    repeat an id count as documents or queries of their own.
    """
    queries = queries.select("item_id", "text")
    total = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = total // QUERY_BYTES + 1
    if groups > 1:
        queries = stored(queries.withColumn("group", F.pmod(F.xxhash64("text", "item_id"), F.lit(groups))), "queries")
    found = None
    for k in range(groups):
        some = queries.where(F.col("group") == k).drop("group") if groups > 1 else queries
        best = search_group(docs, some.toArrow(), size)
        found = best if found is None else found.union(best)
    return found


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that are most like each benchmark item."""
    docs, items = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return ranked_documents(docs, items)
