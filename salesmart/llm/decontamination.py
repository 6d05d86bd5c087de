"""Finding documents that contain passages of a benchmark, word for word or reworded.

Passages are compared in a latent space: a randomised singular value
decomposition of the corpus's TF-IDF passages gives every word a short vector,
and a passage is the sum of its words'. Document windows about as long as a
benchmark item whose vector points the same way are candidates.

Heavily reworded passages may point elsewhere. The item's rarest words add those:
as only so many of an item's words may be missing, a match has at least a certain
number of any subset of them. So no match is lost, whatever its cosine.

A candidate counts if most of the item's words occur in it in the same order
(longest common subsequence), those of the item's ending, where the answer
stands, included.

Texts are turned once into 32-bit word hashes, which all passes read.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

FEATURES = 2048  # columns that words are hashed into for TF-IDF
RANK = 24  # dimensions of the latent space
COMMON_PARTS = 8  # leading dimensions left out: they tell languages apart, not passages
EXTRA = 8  # further random directions, for accuracy
PASSAGE = 64  # words of a passage in the decomposition
COSINE = 0.6  # least similarity of a candidate in the latent space
CELLS = 1 << 16  # cells that words are hashed into to find an item's rare ones
COMMON = 0.7  # least share of the item's words found in order
ANSWER_WORDS = 5  # length of an item's ending
ANSWER = 0.5  # least share of the ending found in order
SLICE_WORDS = 1 << 18  # words handled at once
MARKS = ".,;:!?\"'()[]{}<>*#&%$|/-_«»„“”‚‘’…"


def word_hash(word: str) -> int:
    return zlib.crc32(word.strip(MARKS).lower().encode())


def word_hashes(docs: DataFrame) -> DataFrame:
    """doc_id and words (32-bit hashes in a binary) of every row of docs (doc_id, text).

    Case and marks around a word don't matter, and what is only marks is no word.
    """
    nothing = word_hash("")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = pc.utf8_split_whitespace(pc.fill_null(batch["text"], ""))
            words = lists.flatten().dictionary_encode()
            plain = pc.utf8_lower(pc.utf8_trim(words.dictionary, characters=MARKS)).cast(pa.binary())
            known = np.array(list(map(zlib.crc32, plain.to_pylist())), "<u4")
            found = known[words.indices.to_numpy()] if len(known) else np.zeros(0, "<u4")
            real = found != nothing
            ends = np.concatenate([[0], np.cumsum(real)])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
            packed = pa.Array.from_buffers(
                pa.binary(), len(batch), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(found[real])]
            )
            yield pa.RecordBatch.from_arrays([batch["doc_id"], packed], ["doc_id", "words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, words binary")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Rows' ids, all their words in a row and the bounds of each row's, about SLICE_WORDS at once."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch["words"]).to_numpy(zero_copy_only=False)) // 4
        start = 0
        while start < len(sizes):
            used = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, used + SLICE_WORDS)))
            texts = batch["words"].slice(start, stop - start)
            words = np.frombuffer(b"".join(texts.to_pylist()), "<u4")
            yield batch["doc_id"].slice(start, stop - start), words, np.concatenate([[0], sizes[start:stop] - used])
            start = stop


def _summed(rows: DataFrame, cells: int, fill) -> np.ndarray:
    """Sum over all tasks of an array of a fixed number of cells that fill adds each slice to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells)
        for _, words, bounds in _slices(batches):
            fill(total, words, bounds)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["cell", "value"])

    parts = rows.select(F.lit(None).cast("long").alias("doc_id"), "words").mapInArrow(run, "cell long, value double")
    found = parts.groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(cells)
    total[found["cell"].to_numpy(np.int64)] = found["value"]
    return total


def latent_vectors(rows: DataFrame, rank: int = RANK, seed: int = 11) -> np.ndarray:
    """A vector (feature, rank) for every word feature, from all passages of rows.

    One pass counts the documents of each feature. A second multiplies the
    passages' co-occurrence matrix with random directions, of which the leading
    singular vectors follow.
    """

    def count(total: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> None:
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        present = np.zeros((len(bounds) - 1, FEATURES), bool)
        present[owner, words % FEATURES] = True
        total[:-1] += present.sum(0)
        total[-1] += len(present)

    counts = _summed(rows, FEATURES + 1, count)
    weight = (np.log((1 + counts[-1]) / (1 + counts[:-1])) + 0.1).astype(np.float32)
    width = COMMON_PARTS + rank + EXTRA
    directions = np.random.default_rng(seed).normal(size=(FEATURES, width)).astype(np.float32)

    def multiply(total: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> None:
        place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
        passage = np.cumsum(place % PASSAGE == 0) - 1
        features = (words % FEATURES).astype(np.int64)
        for a in range(0, len(words) and int(passage[-1]) + 1, 1024):
            at = slice(*np.searchsorted(passage, [a, a + 1024]))
            cells = (passage[at] - a) * FEATURES + features[at]
            block = np.bincount(cells, weight[features[at]], 1024 * FEATURES).astype(np.float32)
            block = block.reshape(1024, FEATURES)
            block /= np.maximum(np.sqrt(np.einsum("ij,ij->i", block, block)), 1e-6)[:, None]
            total += (block.T @ (block @ directions)).ravel()

    product = _summed(rows, FEATURES * width, multiply).reshape(FEATURES, width)
    inner = directions.T.astype(float) @ product
    inner = (inner + inner.T) / 2
    values, vectors = np.linalg.eigh(inner)
    root = vectors / np.sqrt(np.maximum(values, 1e-6 * max(values.max(), 1e-6)))
    basis = np.linalg.svd(product @ root, full_matrices=False)[0][:, COMMON_PARTS : COMMON_PARTS + rank]
    return (basis * weight[:, None]).astype(np.float32)


def common_words(item: np.ndarray, window: np.ndarray) -> np.ndarray:
    """Which words of item are in a longest common subsequence with window."""
    longest = np.zeros((len(item) + 1, len(window) + 1), np.int32)
    for i, w in enumerate(item):
        longest[i + 1, 1:] = np.maximum(longest[i, 1:], (longest[i, :-1] + 1) * (window == w))
        np.maximum.accumulate(longest[i + 1], out=longest[i + 1])
    used, i, j = np.zeros(len(item), bool), len(item), len(window)
    while i and j:
        if longest[i, j] == longest[i - 1, j]:
            i -= 1
        elif longest[i, j] == longest[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            used[i] = True
    return used


def running_sums(vectors: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each place in words, the sum of the vectors of all words before it; one row for each dimension."""
    features = (words % FEATURES).astype(np.int64)
    sums = np.zeros((vectors.shape[1], len(words) + 1))
    for row, values in zip(sums, vectors.T.astype(float), strict=True):
        np.cumsum(values.take(features), out=row[1:])
    return sums


def window_cosines(before: np.ndarray, step: int, length: int, items: np.ndarray) -> np.ndarray:
    """Cosines in the latent space of windows, one at every step, with items, whose vectors have unit length.

    A window's vector is the difference of two of the running sums before.
    """
    sums = np.empty((len(before), len(range(0, before.shape[1] - 1, step))), np.float32)
    for row, total in zip(sums, before, strict=True):
        ends = total[length::step][: len(row)]
        np.subtract(ends, total[:-1:step][: len(ends)], out=row[: len(ends)], casting="same_kind")
        row[len(ends) :] = total[-1] - total[:-1:step][len(ends) :]
    sums /= np.maximum(np.sqrt(np.einsum("ij,ij->j", sums, sums)), 1e-6)
    return sums.T @ items.T


def _least_common(n: int) -> int:
    """How many of an item's n words a match has at least."""
    return int(np.argmax(np.arange(n + 1) / n >= COMMON))


def rare_cells(item: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Cells of the item's rarest words, and how many words of a match are in them at least.

    counts has the number of words in each cell.
    """
    least = _least_common(len(item))
    needed = min(max(1, len(item) // 4), least)
    cells = item % CELLS
    return cells[np.argsort(counts[cells], kind="stable")[: len(item) - least + needed]], needed


def sharing(words, starts, width, items, near, asked) -> tuple[np.ndarray, np.ndarray]:
    """Those pairs of a window and an item where the window has enough of the item's words, in any order.

    starts has the windows' first words and width their length; items is padded with -1.
    """
    kept = []
    for k in range(0, len(near), 1024):
        item = items[asked[k : k + 1024]]
        places = starts[near[k : k + 1024]][:, None] + np.arange(width)
        window = words[np.clip(places, 0, len(words) - 1)].astype(items.dtype)
        found = np.zeros(item.shape, bool)
        for j in range(width):
            found |= item == window[:, j, None]
        kept.append(found.sum(1) / (item >= 0).sum(1) >= COMMON)
    keep = np.concatenate(kept) if kept else np.zeros(0, bool)
    return near[keep], asked[keep]


def _window_length(n: int) -> int:
    """Lengths grow by a quarter or so from one class of items to the next."""
    length = 4
    while length < n:
        length += max(1, length // 4)
    return length


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of docs (doc_id, text) that match items of benchmark (item_id, text).

    Returns doc_id, item_id, word (where the window starts), cosine and common
    (share of the item's words found in order), one row for each document and
    item, the best window. Items without words match nothing; null texts have
    no passages; repeated rows match each for themselves. The benchmark is a
    fixed set of questions that each task holds in memory.
    """
    items: dict[int, list] = defaultdict(list)
    for r in benchmark.select("item_id", "text").where("text IS NOT NULL").collect():
        hashes = np.array([h for h in map(word_hash, r["text"].split()) if h != word_hash("")], np.uint32)
        if len(hashes):
            items[_window_length(len(hashes))].append((r["item_id"], hashes))
    kinds = {c: t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id"))}
    schema = f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, word long, cosine double, common double"
    if not items:
        return docs.sparkSession.createDataFrame([], schema)
    rows = stored(word_hashes(docs), "word-hashes")
    vectors = latent_vectors(rows)

    def count(total: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> None:
        total += np.bincount(words % CELLS, minlength=CELLS)

    counts = _summed(rows, CELLS, count)
    queries, padded, rare, needed = {}, {}, {}, {}
    for length, group in items.items():
        padded[length] = np.stack([np.pad(h.astype(np.int64), (0, length - len(h)), constant_values=-1) for _, h in group])
        sums = np.stack([vectors[h % FEATURES].sum(0) for _, h in group])
        queries[length] = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-6)
        chosen = [rare_cells(h, counts) for _, h in group]
        rare[length] = np.zeros((CELLS, len(group)), bool)
        for q, (cells, _) in enumerate(chosen):
            rare[length][cells, q] = True
        needed[length] = np.array([n for _, n in chosen])
    wanted = {length: r.any(1) for length, r in rare.items()}

    def in_slice(words: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int, int], tuple]:
        """Best match of each row, item class and item: word, cosine, common."""
        best: dict[tuple[int, int, int], tuple] = {}
        cells = (words % CELLS).astype(np.int64)
        before = running_sums(vectors, words)
        for length, group in items.items():
            # Windows may run across texts; each belongs to the text that its middle is in.
            # The word order is compared up to a step further on both sides.
            step = max(1, length // 4)
            start = np.arange(0, len(words), step)
            owner = np.searchsorted(bounds, np.minimum(start + length // 2, len(words) - 1), "right") - 1
            hits = np.flatnonzero(wanted[length][cells])
            hit, item = np.nonzero(rare[length][cells[hits]])
            found = np.bincount(hits[hit] // step * len(group) + item, minlength=len(start) * len(group))
            # Each window's own steps, and one more on both sides.
            span = 2 - (-length // step)
            in_step = np.zeros((len(start) + span - 1, len(group)), np.int32)
            in_step[1 : len(start) + 1] = found.reshape(len(start), len(group))
            enough = sum(in_step[d : d + len(start)] for d in range(span)) >= needed[length]
            cosines = window_cosines(before, step, length, queries[length])
            near, asked = np.nonzero((cosines >= COSINE) | enough)
            near, asked = sharing(words, start - step, length + 2 * step, padded[length], near, asked)
            for i, q in zip(near, asked, strict=True):
                row, hashes = int(owner[i]), group[q][1]
                low = max(start[i] - step, bounds[row])
                used = common_words(hashes, words[low : min(start[i] + length + step, bounds[row + 1])])
                if used.mean() >= COMMON and used[-ANSWER_WORDS:].mean() >= ANSWER:
                    passage = vectors[words[start[i] : start[i] + length] % FEATURES].sum(0)
                    cosine = passage @ queries[length][q] / max(np.linalg.norm(passage), 1e-6)
                    match = (float(used.mean()), float(cosine), int(low - bounds[row]))
                    best[row, length, int(q)] = max(match, best.get((row, length, int(q)), match))
        return best

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words, bounds in _slices(batches):
            found = sorted(in_slice(words, bounds).items())
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array([k[0] for k, _ in found], pa.int64())),
                    pa.array([items[k[1]][k[2]][0] for k, _ in found], item_type),
                    pa.array([v[2] for _, v in found], pa.int64()),
                    pa.array([v[1] for _, v in found], pa.float64()),
                    pa.array([v[0] for _, v in found], pa.float64()),
                ],
                ["doc_id", "item_id", "word", "cosine", "common"],
            )

    item_type = pa.array([group[0][0] for group in items.values()]).type
    return rows.mapInArrow(search, schema)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs in which no item of the benchmark was found.

    A row goes by its text alone, so ids may be missing or repeat.
    """
    found = benchmark_matches(docs.select(F.md5("text").alias("doc_id"), "text"), benchmark).select("doc_id").distinct()
    return docs.join(found, F.md5(docs["text"]) == found["doc_id"], "left_anti")


def leaked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    docs, benchmark = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_matches(docs, benchmark)
