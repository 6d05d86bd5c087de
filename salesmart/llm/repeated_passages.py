"""Removing long byte strings that occur more than once in a corpus.

Every byte covered by a LENGTH-byte string that also starts elsewhere, in the
same text or another, is removed. Strings are named by 64-bit fingerprints,
and equal names are found by grouping, in three rounds:

* Every LENGTH-byte string is filed under a sample: the first of its parts of
  half that length that has the smallest name. Equal strings have equal samples,
  and neighbours mostly share one, so there is about one sample in fifty bytes.
* Samples that occur twice are told apart by their context, the bytes of all
  strings filed under them. Where a whole context occurs twice, so do its strings.
* Where a sample occurs in different contexts, the strings of one place for
  each context are named and grouped. These are the edges of repeated passages.

Rows are keyed by a text's own fingerprint, so that copies of a text count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.storage import stored, stored_meanwhile

LENGTH = 200  # bytes of a repeated string
TEXTS_AT_ONCE = 64  # texts whose names leave a task together
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2 ** 64


def _powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base & (2**64 - 1), np.uint64)
    found[:1] = 1
    return np.multiply.accumulate(found)


class Namer:
    """Fingerprints of strings within a text."""

    def __init__(self, seed: int = 5):
        self._codes = np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64)
        self._up = self._down = np.zeros(0, np.uint64)

    def of(self, data: np.ndarray) -> Callable[..., np.ndarray]:
        """A function that names the strings between given starts and ends (arrays or slices)."""
        if len(data) >= len(self._up):
            self._up = _powers(BASE, 2 * len(data) + 1)
            self._down = _powers(pow(BASE, -1, 2**64), 2 * len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._codes[data] * self._up[: len(data)], out=sums[1:])

        def between(starts, ends) -> np.ndarray:
            found = (sums[ends] - sums[starts]) * self._down[: len(sums)][starts]
            found ^= found >> np.uint64(32)
            found *= np.uint64(0xD6E8FEB86659FD93)
            return found ^ (found >> np.uint64(32))

        return between


def first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For every width consecutive values, the position of the first that is smallest."""
    found, done = np.arange(len(values)), 1
    while done < width:
        step = min(done, width - done)
        later = values[step:] < values[:-step]
        found = np.where(later, found[step:], found[:-step])
        values = np.minimum(values[step:], values[:-step])
        done += step
    return found


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of size bytes lie between one of starts and its end."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def _places(batch: pa.RecordBatch, column: str, row: int) -> np.ndarray:
    return np.array(batch[column][row].as_py() or [], np.int64)


def _named(texts: DataFrame, columns: list[str], choose) -> DataFrame:
    """The columns, then key, of all places that choose(namer, data, marks) gives for every text.

    Copies that follow each other in a task are named once. Others may be
    named again, which does no harm: all of a copied text is removed anyway.
    """
    columns = [*columns, "key"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        namer, held, last = Namer(), [], None
        for batch in batches:
            for row, key in enumerate(batch["key"].to_pylist()):
                if key == last:
                    continue
                last = key
                data = np.frombuffer(batch["data"][row].as_buffer() or b"", np.uint8)
                marks = _places(batch, "marks", row) if "marks" in batch.schema.names else None
                found = choose(namer, data, marks)
                held.append([*(c.view(np.int64) for c in found), np.full(len(found[0]), key)])
                if len(held) == TEXTS_AT_ONCE:
                    yield rows(held)
                    held = []
        if held:
            yield rows(held)

    def rows(held: list[list[np.ndarray]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held, strict=True)], columns)

    return texts.mapInArrow(run, ", ".join(f"{c} long" for c in columns))


def _repeated(places: DataFrame) -> DataFrame:
    """The rows of places whose name another row has too.

    The names are stored, which lets Spark split a very common one in the join.
    """
    twice = stored(places.groupBy("name").count().where("count > 1").select("name"), "repeated-names")
    return places.join(twice, "name", "left_semi")


def _by_text(places: DataFrame, label: str) -> DataFrame:
    """key, and the places of each text in a list."""
    return places.groupBy("key").agg(F.collect_list("at").alias(label))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans of every row of docs (doc_id, text).

    Null texts are empty. Rows that repeat a text lose all of it, if it is long
    enough, whatever their doc_id. Strings are judged on the input, not on what
    is left, and never cross texts.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select("doc_id", data.alias("data")).withColumn("key", F.xxhash64("data"))
    sample = length // 2
    width = length - sample + 1  # samples that a string may be filed under

    def ranges(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last start of the strings filed under a sample, which are at most width."""
        return packed // width, packed // width + packed % width

    def samples(namer: Namer, data: np.ndarray, _) -> tuple[np.ndarray, ...]:
        between = namer.of(data)
        names = between(slice(0, len(data) - sample + 1), slice(sample, None))
        chosen = first_smallest(names, width)
        last = np.append(np.flatnonzero(np.diff(chosen)), len(chosen) - 1)
        first = np.append(0, last[:-1] + 1)
        at = chosen[last]
        context = between(first, last + length) + (at - first).astype(np.uint64)
        return names[at], context, first * width + last - first

    def strings(namer: Namer, data: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, ...]:
        first, last = ranges(marks)
        at = np.flatnonzero(covered(first, last + 1, len(data)))
        return namer.of(data)(at, at + length), at

    long = texts.where(F.octet_length("data") >= length)
    found = _named(long.select("key", "data"), ["name", "context", "at"], samples).distinct()
    with stored_meanwhile(found, "samples") as every:
        found = stored(_repeated(every), "repeated-samples")
    contexts = found.groupBy("name", "context").agg(F.count("*").alias("n"), F.min(F.struct("key", "at")).alias("first"))
    contexts = stored(contexts, "contexts")
    whole = _by_text(found.join(contexts.where("n > 1"), ["name", "context"], "left_semi"), "whole")
    edges = _by_text(_repeated(contexts).select("first.*"), "marks")
    near = long.select("key", "data").join(edges, "key").sortWithinPartitions("key")
    with stored_meanwhile(_named(near, ["name", "at"], strings), "string-names") as every:
        starts = stored(_by_text(_repeated(every), "starts"), "repeated-strings")
    copies = long.groupBy("key").agg((F.count("*") > 1).alias("copied")).where("copied")
    gone = starts.join(whole, "key", "full").join(copies, "key", "full")
    ready = texts.join(gone, "key", "left").select("doc_id", "data", "starts", "whole", "copied")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, copied in enumerate(batch["copied"].to_pylist()):
                data = np.frombuffer(batch["data"][row].as_buffer() or b"", np.uint8)
                at = _places(batch, "starts", row)
                first, last = ranges(_places(batch, "whole", row))
                gone = covered(np.append(at, first), np.append(at, last) + length, len(data)) | bool(copied)
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((data[~gone].tobytes(), len(data), int(gone.sum()), spans))
            if rows:
                kept = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *kept], names)

    names = ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"]
    types = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return ready.mapInArrow(cut, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is removed of every document, with a digest of what remains."""
    found = remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
