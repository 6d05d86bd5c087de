"""Toxicity scores from a weighted lexicon.

Texts are folded first: case, look-alike letters of other alphabets and digits
or signs that stand for letters. An Aho-Corasick automaton then finds all
lexicon stems at the start of words in one pass. Phrases known to be harmless
cover the stems within them. The summed weights, relative to the text's
length, give a probability by a logistic curve.

The lexicon, the exceptions and the curve are learned from a bounded sample of
labelled texts; scoring runs on whole texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import exp, log, log1p

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.language import held_out

TOXIC_SAMPLE, CLEAN_SAMPLE = 1500, 3000  # labelled texts to learn from, about
SAMPLE_CHARS = 100_000  # longest text to learn from, which bounds the sample's size; all are scored
STEM = 4  # letters of the shortest stem
LONGEST = 12  # and of the longest
LEAST_WEIGHT = 2.0  # a stem is e ** 2 times likelier in toxic texts, at least
EVIDENCE = 10.0  # least log-likelihood ratio of a stem, which keeps chance finds out
THRESHOLD = 0.3

#: Cyrillic and Greek letters that look like Latin ones, and what they look like.
LOOKS = dict(zip("аеорсухіјѕԁԛԝкмтвнαονρτυικ", "aeopcyxijsdqwkmtbhaovptuik", strict=True))
#: Digits and signs written in place of letters.
STANDS_FOR = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
APART = re.compile(r"[\W_]+")


def fold(text: str) -> str:
    """Words in plain letters, each with a space before it."""
    plain = text.lower().translate(_FOLDS)
    return " " + APART.sub(" ", plain).strip()


_FOLDS = str.maketrans(LOOKS | STANDS_FOR)


@dataclass
class Lexicon:
    weights: dict[str, float] = field(default_factory=dict)  # stems
    exceptions: list[str] = field(default_factory=list)  # phrases that excuse the stems in them
    slope: float = 1.0
    shift: float = -3.0

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(f" {phrase}", (len(phrase), None))
        for stem, weight in self.weights.items():
            found.add_word(f" {stem}", (len(stem), weight))
        if len(found):
            found.make_automaton()
        return found if len(found) else None


def burden(text: str | None, automaton: ahocorasick.Automaton | None) -> float:
    """Logarithm of one plus the weight of a text's lexicon words in a hundred words.

    A word counts once, with its heaviest stem. Texts under a hundred words are
    taken as that long, so that one word doesn't condemn a short text more.
    """
    if not text or automaton is None:
        return 0.0
    plain = fold(text)
    words: dict[int, float] = {}
    excused: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(plain):
        start = end - length + 1
        if weight is None:
            excused.append((start, end))
        else:
            words[start] = max(weight, words.get(start, 0.0))
    for start, end in excused:
        words = {k: w for k, w in words.items() if not start <= k <= end}
    return log1p(100 * sum(words.values()) / max(plain.count(" "), 100))


def learn(texts: list[tuple[str, int]]) -> Lexicon:
    """Fit a lexicon to texts labelled 1 (toxic) or 0."""
    seen = [Counter(), Counter()]
    pairs = [Counter(), Counter()]
    total = [0, 0]
    for text, toxic in texts:
        words = fold(text).split()
        stems = {w[:k] for w in set(words) for k in range(STEM, min(len(w), LONGEST) + 1)}
        seen[toxic].update(stems)
        pairs[toxic].update(set(zip(words, words[1:], strict=False)))
        total[toxic] += 1
    if not all(total):
        return Lexicon()
    share = total[1] / sum(total)
    weights = {}
    for stem, n in seen[1].items():
        weight = log((n + 0.1) / (total[1] + 1)) - log((seen[0][stem] + 0.5) / (total[0] + 1))
        clean = seen[0][stem]
        part = n / (n + clean)
        ratio = 2 * (n * log(part / share) + (clean * log((1 - part) / (1 - share)) if clean else 0.0))
        if weight >= LEAST_WEIGHT and ratio >= EVIDENCE:
            weights[stem] = weight
    # A longer stem that is found no more often than its beginning says nothing new.
    shortest = {s: w for s, w in weights.items() if weights.get(s[:-1], 0.0) < w or seen[1][s[:-1]] == 0}
    bad = {w for pair in pairs[0] for w in pair if any(w[:k] in shortest for k in range(STEM, LONGEST + 1))}
    harmless = [p for p, n in pairs[0].items() if n >= 3 and not pairs[1][p] and not bad.isdisjoint(p)]
    lexicon = Lexicon(dict(sorted(shortest.items())), sorted(" ".join(p) for p in harmless))
    automaton = lexicon.automaton()
    x = np.array([[burden(t, automaton), 1.0] for t, _ in texts])
    y = np.array([toxic for _, toxic in texts], float)
    fit = np.zeros(2)
    for _ in range(25):  # Newton steps of a logistic regression with a light penalty
        p = 1 / (1 + np.exp(-x @ fit))
        bend = x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        fit += np.linalg.solve(bend, x.T @ (y - p) - 0.1 * fit)
    lexicon.slope, lexicon.shift = map(float, fit)
    return lexicon


def labelled_sample(docs: DataFrame, labels: DataFrame) -> list[tuple[str, int]]:
    """About TOXIC_SAMPLE toxic and CLEAN_SAMPLE other texts that may be learned from.

    Rows are picked by a hash of their id, at rates that follow from the number
    of labels. Texts over SAMPLE_CHARS are not learned from.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    rate = F.when(F.col("toxic") == 1, TOXIC_SAMPLE / max(counts.get(1, 0), 1))
    rate = rate.otherwise(CLEAN_SAMPLE / max(counts.get(0, 0), 1))
    pick = F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("string")), 11) / 2.0**53
    chosen = known.where(pick < rate).select("doc_id", "toxic")
    rows = docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS).join(F.broadcast(chosen), "doc_id").collect()
    return sorted((r["text"], int(r["toxic"])) for r in rows)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id and score (0 to 1) of every row of docs (doc_id, text).

    Null and empty texts get the score of a text without lexicon words;
    repeated rows are scored each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = (burden(t.as_py(), automaton) for t in batch["text"])
            scores = [1 / (1 + exp(-lexicon.slope * x - lexicon.shift)) for x in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs, labels = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels"))
    scores = score_toxicity(docs, learn(labelled_sample(docs, labels)))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)
