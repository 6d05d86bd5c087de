"""Packing documents into as few token sequences of a fixed capacity as possible.

Only documents longer than a sequence are cut. How many pieces there are of each
length is all that decides the packing, so it is planned on that histogram,
whatever the size of the corpus:

* A configuration is a set of lengths that fit into one sequence. The linear
  program asks how often to use each configuration so that all pieces are
  covered by the fewest sequences. Its weights, one for each length, start in
  proportion to the length and shrink by a factor as a length gets covered; a
  knapsack dynamic program finds the configurations of the greatest weight.
* The uses are rounded down. The pieces left over go, longest first, to the
  sequence with the least room that takes them.

Pieces of one length are interchangeable. Each is numbered among those of its
length, and the plan says which numbers go where.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

MODEL = "byte_bpe_50k"
#: How the model splits texts before it looks for tokens.
PATTERN = r"""'(?:[sdmt]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s"""
SPECIAL = {"<|endoftext|>": 50256}
END_ID = 0
CAPACITY = 2048
PRICINGS = 60  # times that configurations are looked for
STEP = 0.03  # share of its weight that a length loses when it is fully covered
FULL = 0.998  # least share of a sequence that a configuration fills
DOCS_AT_ONCE = 256  # documents whose pieces leave a task together


class ByteTokenizer:
    """Token ids of texts, all below 65,536."""

    def __init__(self, folder: str):
        import tiktoken

        self._folder = folder
        with open(os.path.join(folder, f"{MODEL}.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self._fast = tiktoken.Encoding(MODEL, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all").astype("<u2")
        except ValueError:  # it gives up on very long runs of white space
            return np.array(self._slow.encode(text, add_special_tokens=False).ids, "<u2")

    @cached_property
    def _slow(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(os.path.join(self._folder, f"{MODEL}.json"))


@lru_cache(maxsize=1)
def byte_tokenizer(folder: str) -> ByteTokenizer:
    return ByteTokenizer(folder)


def cut_documents(docs: DataFrame, folder: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token pieces of docs (doc_id, text), end_id after each document.

    Null texts count as empty. A document beyond capacity is cut so that all
    pieces but the first are full. ids are little-endian 16-bit numbers. task
    and nth number the pieces of each length: the writing task, and the place
    among its own.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length int, ids binary, task int, nth long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for first in range(0, batch.num_rows, DOCS_AT_ONCE):
                some = batch.slice(first, DOCS_AT_ONCE)
                docs_of, rows = [], []
                for k, text in enumerate(some["text"]):
                    ids = np.append(byte_tokenizer(folder).encode(text.as_py() or ""), np.uint16(end_id))
                    start = 0
                    for piece, end in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                        length = end - start
                        docs_of.append(k)
                        rows.append((piece, start, length, ids[start:end].tobytes(), task, seen[length]))
                        seen[length] += 1
                        start = end
                columns = [pa.array(c) for c in zip(*rows, strict=True)]
                types = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"].take(pa.array(docs_of)), *(c.cast(t) for c, t in zip(columns, types, strict=True))],
                    ["doc_id", "piece", "start", "length", "ids", "task", "nth"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def fullest(weights: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """For every room, the greatest weight of lengths that fit into it, and one of these lengths (0: none)."""
    best, last = np.zeros(len(weights)), [0] * len(weights)
    for room in range(1, len(weights)):
        found = weights[1 : room + 1] + best[room - 1 :: -1]
        k = int(found.argmax())
        best[room], last[room] = found[k], k + 1 if found[k] > 0 else 0
    return best, last


def solve_configurations(counts: np.ndarray) -> dict[tuple[int, ...], float]:
    """How often to use each configuration; counts[n] pieces have length n.

    Lengths that no nearly full configuration takes stay uncovered.
    """
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1) / capacity
    covered = np.where(counts > 0, 0.0, 1.0)
    uses: dict[tuple[int, ...], float] = defaultdict(float)
    for _ in range(PRICINGS):
        weights = np.where(covered < 1 - 1e-9, sizes * (1 - STEP) ** covered, 0.0)
        _, last = fullest(weights)
        found = False
        for length in np.flatnonzero(weights)[::-1].tolist():
            lengths, room = [length], capacity - length
            while last[room]:
                lengths.append(last[room])
                room -= last[room]
            if capacity - room < FULL * capacity:
                continue
            # As often as the length that is used up first allows.
            times = Counter(lengths)
            amount = min((1 - covered[n]) * counts[n] / k for n, k in times.items())
            if amount > 1e-9:
                for n, k in times.items():
                    covered[n] += amount * k / counts[n]
                uses[tuple(sorted(lengths, reverse=True))] += amount
                found = True
        if not found:
            break
    return uses


class Plan:
    """Where the pieces of each length go.

    An entry holds, for the pieces of a length from some number on: how many
    go into one sequence, the first sequence, and the place of the first piece
    in it. Each further sequence takes the next ones.
    """

    def __init__(self, counts: np.ndarray):
        self.sequences = 0
        self._placed = np.zeros(len(counts), np.int64)
        self._entries: list[tuple[int, int, int, int, int]] = []
        capacity = len(counts) - 1
        uses = solve_configurations(counts)
        for lengths, amount in sorted(uses.items(), key=lambda u: (-u[1], u[0])):
            times = Counter(lengths)
            n = min(int(amount + 1e-6), *(int(counts[x] - self._placed[x]) // k for x, k in times.items()))
            if n > 0:
                offset = 0
                for length, k in times.items():
                    self._place(length, n, k, self.sequences, offset)
                    offset += length * k
                self.sequences += n
        self._fit(counts - self._placed, capacity)
        entries = np.array(sorted(self._entries), np.int64).reshape(-1, 5)
        self._keys = entries[:, 0] << 48 | entries[:, 1]
        self._numbers, self._each, self._sequence, self._offset = entries[:, 1:].T

    def _place(self, length: int, sequences: int, each: int, first: int, offset: int) -> None:
        self._entries.append((length, int(self._placed[length]), each, first, offset))
        self._placed[length] += sequences * each

    def _fit(self, left: np.ndarray, capacity: int) -> None:
        """Put the pieces left over where they leave the least room, longest first."""
        open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room: first sequence, how many
        for length in np.flatnonzero(left)[::-1].tolist():
            n = int(left[length])
            while n:
                room = min((r for r in open_runs if r >= length), default=0)
                if room:
                    first, size = open_runs[room].pop()
                    if not open_runs[room]:
                        del open_runs[room]
                    each, used = 1, min(n, size)
                    if used < size:
                        open_runs[room].append((first + used, size - used))
                else:
                    room, each, first = capacity, min(capacity // length, n), self.sequences
                    used = n // each
                    self.sequences += used
                self._place(length, used, each, first, capacity - room)
                n -= used * each
                if room > length * each:
                    open_runs[room - length * each].append((first, used))

    def locate(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers."""
        lengths = lengths.astype(np.int64)
        at = np.searchsorted(self._keys, lengths << 48 | numbers, side="right") - 1
        beyond = numbers - self._numbers[at]
        each = self._each[at]
        return self._sequence[at] + beyond // each, self._offset[at] + beyond % each * lengths


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """pieces (stored, as cut_documents gives them) with sequence_id and offset in place of task and nth."""
    counts = stored(pieces.groupBy("length", "task").count(), "piece-counts")
    histogram = np.zeros(capacity + 1, np.int64)
    for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect():
        histogram[r["length"]] = r["n"]
    plan = Plan(histogram)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))

    # Only two numbers of each piece go through Python, not its ids.
    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.locate(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    kept = [name for name in pieces.columns if name not in ("task", "nth")]
    numbered = pieces.join(firsts, ["length", "task"]).withColumn("place", place("length", F.col("first") + F.col("nth")))
    return numbered.select(*kept, "place.*")


def packed_sequences(
    docs: DataFrame, folder: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """sequence_id and pieces of every sequence that docs (doc_id, text) fill.

    pieces is an array of offset, doc_id, piece, start, length and ids, in
    order and without gaps. Rows that repeat a doc_id are packed each. folder
    holds the tokenizer files and defaults to TOKENIZER_DIR.
    """
    pieces = stored(cut_documents(docs, folder or os.environ["TOKENIZER_DIR"], capacity, end_id), "pieces")
    placed = place_pieces(pieces, capacity)
    piece = F.struct("offset", "doc_id", "piece", "start", "length", "ids")
    return placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))


def piece_places(sequences: DataFrame) -> DataFrame:
    """One row for each piece of sequences, with a checksum of its ids as 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(np.frombuffer(x.as_buffer(), "<u2").astype("<u4")) for x in batch["ids"]]
            columns = [*(batch[c] for c in names[:4]), pa.array(sums, pa.int64()), *(batch[c] for c in names[5:])]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    rows = sequences.select("sequence_id", F.inline("pieces"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    rows = rows.select("doc_id", "piece", "start", F.col("length").cast("long"), "sequence_id", "offset", "ids")
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return rows.mapInArrow(run, schema)


def document_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document stands in the packed sequences."""
    return piece_places(packed_sequences(spark.read.parquet(f"{source_dir}/documents.parquet")))
