"""Grouping spelling variants: rare words one letter away from a much more frequent one.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Every word's possible edits are generated and looked up in Bloom
filters of the vocabulary, one filter for each word length, which all tasks
hold. Only the edits that a filter knows go through a shuffle, to a join with
the vocabulary that drops the filters' false positives.

A filter takes two bytes a word. Filters that would exceed FILTER_BYTES are cut
into slices, and the words are looked up in one load of filters after another,
so what a task holds does not grow with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LETTERS = 7
MIN_COUNT = 2
RATIO = 10  # a variant's form occurs at least so many times as often
FILTER_BYTES = 64 << 20  # Bloom filters that a task holds at once
WORD_BITS = 16  # bits of filter for each word
WORDS_AT_ONCE = 4096  # words whose edits are generated together
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2 ** 64


@dataclass(frozen=True)
class Shard:
    """The part of the vocabulary that one Bloom filter covers."""

    length: int
    slice: int
    slices: int
    start: int  # first 64-bit block of the filter within its load
    blocks: int


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n, its occurrences in all texts of docs, A-Z lower-cased.

    A word is an unbroken run of letters. Null texts have none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{min_letters},}})"), F.lit(1))
    words = docs.select(F.explode(runs).alias("word")).select(F.translate("word", UPPER, LOWER).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(length: int) -> np.ndarray:
    found = np.full(length + 1, BASE, np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


def _letters(words: list[str], length: int) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.array(words, f"<U{length}").view(np.uint32).reshape(-1, length)


def _by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length its words' places and letters, WORDS_AT_ONCE at most."""
    texts = np.array(words.to_pylist(), object)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    for length in np.unique(lengths[lengths > 0]).tolist():
        places = np.flatnonzero(lengths == length)
        for k in range(0, len(places), WORDS_AT_ONCE):
            some = places[k : k + WORDS_AT_ONCE]
            yield length, some, _letters(texts[some].tolist(), length)


def _names(letters: np.ndarray) -> np.ndarray:
    """The 64-bit name of each row of letters: a polynomial in their mixed code points."""
    return (_mixed(letters.astype(np.uint64)) * _powers(letters.shape[1])[:-1]).sum(1, dtype=np.uint64)


def _places(names: np.ndarray, shard: Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each name belongs to the shard, its block and the bits it sets there."""
    mixed = _mixed(names)
    block = ((mixed >> np.uint64(32)) * np.uint64(shard.blocks) >> np.uint64(32)).astype(np.int64) + shard.start
    six, one = np.uint64(63), np.uint64(1)
    bits = one << (mixed & six)
    for shift in (6, 12, 18):
        bits |= one << (mixed >> np.uint64(shift) & six)
    if shard.slices == 1:
        return np.ones(names.shape, bool), block, bits
    return _mixed(mixed) % np.uint64(shard.slices) == shard.slice, block, bits


def filter_loads(sizes: dict[int, int], filter_bytes: int = FILTER_BYTES) -> list[dict[int, list[Shard]]]:
    """Shards for so many words of each length, in loads that fit into filter_bytes."""
    most = max(filter_bytes // 8, 1)
    loads: list[dict[int, list[Shard]]] = []
    used = most
    for length, n in sorted(sizes.items()):
        blocks = ceil(n * WORD_BITS / 64)
        slices = ceil(blocks / most)
        for k in range(slices):
            size = ceil(blocks / slices)
            if used + size > most:
                loads.append({})
                used = 0
            loads[-1].setdefault(length, []).append(Shard(length, k, slices, used, size))
            used += size
    return loads


def bloom_filters(words: DataFrame, load: dict[int, list[Shard]]) -> np.ndarray:
    """The load's filters, one after another, as 64-bit blocks."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, letters in _by_length(batch["word"]):
                names = _names(letters)
                for shard in load.get(length, []):
                    own, block, bits = _places(names, shard)
                    columns = [pa.array(block[own]), pa.array(bits[own].view(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, ["block", "bits"])

    blocks = words.where(F.length("word").isin(list(load))).select("word").mapInArrow(place, "block long, bits long")
    found = blocks.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    size = max(s.start + s.blocks for shards in load.values() for s in shards)
    filters = np.zeros(size, np.uint64)
    filters[found["block"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return filters


def _edits(letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Edits of words of one length: place, change in length, names and whether they count.

    Names have a row for each word. With replacements these have a column for
    each letter of the alphabet. Every near pair comes up once: from the longer
    word, or from the one with the smaller letter in the place that differs.
    """
    length = letters.shape[1]
    powers = _powers(length)
    codes = _mixed(letters.astype(np.uint64))
    terms = codes * powers[:-1]
    upto = np.cumsum(terms, 1, dtype=np.uint64)
    total = upto[:, -1]
    down = np.uint64(pow(BASE, -1, 1 << 64))
    new = _mixed(alphabet.astype(np.uint64))
    for i in range(length):
        yield i, 0, total[:, None] + (new - codes[:, i : i + 1]) * powers[i], alphabet > letters[:, i : i + 1]
        # Of equal letters in a row, leaving out any gives the same word.
        last = letters[:, i] != letters[:, i + 1] if i + 1 < length else np.ones(len(letters), bool)
        yield i, -1, (upto[:, i] - terms[:, i] + (total - upto[:, i]) * down)[:, None], last[:, None]


def near_candidates(words: DataFrame, load: dict[int, list[Shard]], alphabet: np.ndarray) -> DataFrame:
    """word, n and near, an edit of the word that the load's filters know."""
    known = words.sparkSession.sparkContext.broadcast(bloom_filters(words, load))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = known.value
        for batch in batches:
            for length, places, letters in _by_length(batch["word"]):
                rows, near = [], []
                for i, change, names, counts in _edits(letters, alphabet):
                    for shard in load.get(length + change, []):
                        own, block, bits = _places(names, shard)
                        row, letter = np.nonzero((filters[block] & bits == bits) & own & counts)
                        found = letters[row]
                        if change:
                            found = np.delete(found, i, 1)
                        else:
                            found[:, i] = alphabet[letter]
                        rows.append(row)
                        near += np.ascontiguousarray(found).view(f"<U{length + change}").ravel().tolist()
                if near:
                    own_rows = batch.take(pa.array(places[np.concatenate(rows)]))
                    columns = [own_rows["word"], own_rows["n"], pa.array(near, pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, ["word", "n", "near"])

    lengths = {length + more for length in load for more in (0, 1)}
    return (
        words.where(F.length("word").isin(sorted(lengths)))
        .select("word", "n")
        .mapInArrow(probe, "word string, n long, near string")
    )


def near_words(words: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Every pair of near words, in both directions: word, near, near_n."""
    sizes = {r[0]: r[1] for r in words.groupBy(F.length("word")).count().collect() if r[0]}
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).distinct().where("letter <> ''")
    alphabet = np.array(sorted(ord(r[0]) for r in letters.collect()), np.uint32)
    pairs = None
    for load in filter_loads(sizes, filter_bytes):
        found = near_candidates(words, load, alphabet)
        pairs = found if pairs is None else pairs.union(found)
    if pairs is None:
        return words.select("word", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)
    exact = pairs.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    here = F.struct("word", "near", "near_n")
    there = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return exact.select(F.inline(F.array(here, there)))


def roots(forms: DataFrame, longest: int) -> DataFrame:
    """word and root, where each word's form, and its form's, lead to; longest is the most steps."""
    found = forms.select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(longest)) if longest > 1 else 0):
        found = stored(found, "roots")
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = found.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found


def spelling_variants(words: DataFrame, ratio: int = RATIO, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """form, root, n, n_near and form_n of every word of words (word, n; no word twice).

    A word's form is its most frequent near word (of equal ones the smallest in
    code-point order) if that occurs at least ratio times as often, else null.
    Its root is where forms lead to, or the word itself. n_near counts its near
    words.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 at least, or forms could lead in a circle")
    words = stored(words.select("word", "n"), "words")
    near = near_words(words, filter_bytes).groupBy("word")
    best = near.agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    is_form = -F.col("best.col1") >= ratio * F.col("n")
    joined = words.join(best, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, -F.col("best.col1")).alias("form_n"),
    )
    joined = stored(joined, "forms")
    most = joined.agg(F.max("n")).first()[0] or 1
    # Every step multiplies the count by ratio at least.
    to_root = roots(joined.where("form IS NOT NULL"), int(log(most, ratio)) + 1)
    return joined.join(to_root, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of all texts of docs (doc_id, text)."""
    return spelling_variants(word_counts(docs))
