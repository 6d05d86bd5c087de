"""Token ids in compact binary files, in document order.

Ids are replaced by their frequency rank in the corpus, so that common ones
are small, and written with one to four bytes each. The byte counts stand
apart, four to a control byte, which lets numpy decode a whole block by table
lookup. A folder holds ``ranks.bin`` (the id of each rank) and one file for
each range of document ids. A file is a series of blocks:

    magic, number of documents, of ids, of data bytes
    document ids, number of ids of each document, control bytes, data bytes
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.storage import OutputFile, file_system, shared_folder, stored_meanwhile
from salesmart.llm.words import PieceTokenizer

MODEL = "word_bpe_49k.json"
END_ID = 2
HEAD = "<4sIQQ"
MAGIC = b"VIDS"
BLOCK_IDS = 1 << 20  # a block ends after the document that brings it to so many ids
SLICE_BYTES = 4 << 20  # text tokenised at once
NULL_ID = -(1 << 63)  # stands for a null doc_id in the files
#: The byte counts of the four ids that a control byte describes.
COUNTS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


class TextTokenizer:
    """Token ids of many texts at once, whole text by whole text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32) for x in found]


@lru_cache(maxsize=2)
def tokenizer(path: str) -> PieceTokenizer | TextTokenizer:
    return PieceTokenizer(path) if PieceTokenizer.fits(path) else TextTokenizer(path)


def id_type(path: str) -> str:
    """The narrowest little-endian number that holds every id of a tokenizer."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_file(path).get_vocab_size() <= 1 << 16 else "<u4"


def _slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about SLICE_BYTES of text, one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy())
    start = 0
    while start < len(sizes):
        used = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, used + SLICE_BYTES)))
        yield batch.slice(start, stop - start)
        start = stop


def tokenize(docs: DataFrame, path: str, end_id: int = END_ID) -> DataFrame:
    """doc_id and ids (little-endian numbers of id_type) of every row of docs, end_id last."""
    kind = id_type(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _slices(whole, "text")):
            found = tokenizer(path).encode(pc.fill_null(batch["text"], "").to_pylist())
            packed = [np.append(ids, np.uint32(end_id)).astype(kind).tobytes() for ids in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(packed, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def rank_ids(tokens: DataFrame, kind: str = "<u4") -> np.ndarray:
    """Ids from the most to the least frequent in the corpus; as many as the vocabulary has at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                found = np.bincount(np.frombuffer(ids.as_buffer(), kind))
                if len(found) > len(total):
                    total = np.concatenate([total, np.zeros(len(found) - len(total), np.int64)])
                total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return np.array([r["id"] for r in sorted(counts.collect(), key=lambda r: (-r["n"], r["id"]))], np.uint32)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of a row of ranks."""
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    fours = np.pad(extra, (0, -len(extra) % 4)).reshape(-1, 4)
    return (fours << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8).tobytes(), data.tobytes()


def unpack(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The n ranks that control and data bytes hold."""
    counts = COUNTS[control].ravel()[:n]
    starts = np.cumsum(counts, dtype=np.int64) - counts
    ranks = data[starts].astype(np.uint32)
    for k in range(1, counts.max(initial=1)):
        more = np.flatnonzero(counts > k)
        ranks[more] |= data[starts[more] + k].astype(np.uint32) << (8 * k)
    return ranks


def write_token_files(tokens: DataFrame, folder: str, kind: str = "<u4") -> list[tuple[str, int]]:
    """Write tokens (doc_id, ids as numbers of this kind) in ascending doc_id order, null first.

    Returns each file's name and number of ids, in order. Rows that repeat a
    doc_id are each written, ordered by their ids.
    """
    by_rank = rank_ids(tokens, kind)
    ranks_file = OutputFile(folder, "ranks.bin")
    ranks_file.write(by_rank.astype("<u4").tobytes())
    ranks_file.close()
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name, out, total = f"tokens-{part:06d}.bin", None, 0
        docs: list[int] = []
        rows: list[np.ndarray] = []

        def flush() -> None:
            ids = np.concatenate(rows)
            control, data = pack(rank_of[ids])
            out.write(struct.pack(HEAD, MAGIC, len(docs), len(ids), len(data)))
            out.write(np.array(docs, "<i8").tobytes() + np.array([len(r) for r in rows], "<u4").tobytes())
            out.write(control)
            out.write(data)
            docs.clear()
            rows.clear()

        held = 0
        for batch in batches:
            for doc, ids in zip(batch["doc_id"].to_pylist(), batch["ids"], strict=True):
                out = out or OutputFile(folder, name)
                docs.append(NULL_ID if doc is None else doc)
                rows.append(np.frombuffer(ids.as_buffer(), kind))
                held, total = held + len(rows[-1]), total + len(rows[-1])
                if held >= BLOCK_IDS:
                    flush()
                    held = 0
        if out:
            if docs:
                flush()
            out.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "n_ids": [total]})

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    files = ordered.mapInArrow(write, "part long, name string, n_ids long").collect()
    return [(r["name"], r["n_ids"]) for r in sorted(files, key=lambda r: r["part"])]


def read_blocks(folder: str, name: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, number of ids of each, and all their ids, of each block of a file."""
    store, base = file_system(folder)
    with store.open_input_file(f"{base}/ranks.bin") as f:
        by_rank = np.frombuffer(f.read(), "<u4")
    with store.open_input_stream(f"{base}/{name}") as f:
        while head := f.read(struct.calcsize(HEAD)):
            magic, n_docs, n_ids, n_data = struct.unpack(HEAD, head)
            if magic != MAGIC:
                raise ValueError(f"{name} is not a token file")
            docs, counts = np.frombuffer(f.read(8 * n_docs), "<i8"), np.frombuffer(f.read(4 * n_docs), "<u4")
            control = np.frombuffer(f.read(-(-n_ids // 4)), np.uint8)
            yield docs, counts, by_rank[unpack(control, np.frombuffer(f.read(n_data), np.uint8), n_ids)]


def read_token_files(spark: SparkSession, folder: str, files: list[tuple[str, int]]) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in the files.

    start counts the ids of all documents before it.
    """
    starts = np.cumsum([0, *(n for _, n in files)])[:-1].tolist()
    names = spark.createDataFrame([(f[0], s) for f, s in zip(files, starts, strict=True)], "name string, start long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            start = row["start"]
            for docs, counts, ids in read_blocks(folder, row["name"]):
                ends = np.cumsum(counts, dtype=np.int64)
                sums = [zlib.crc32(ids[b - n : b]) for b, n in zip(ends.tolist(), counts.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(docs, pa.int64(), mask=docs == NULL_ID),
                        pa.array(start + ends - counts),
                        pa.array(counts.astype(np.int64)),
                        pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )
                start += int(ends[-1])

    spread = names.repartition(max(len(files), 1))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokens_of(docs: DataFrame, model_path: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Write the token files of docs (doc_id, text) to shared storage and read them back.

    Null texts count as empty and have the end id only. model_path defaults to
    the word tokenizer in the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    folder = shared_folder(spark, "token-files")
    with stored_meanwhile(tokenize(docs, path, end_id), "token-ids") as tokens:
        files = write_token_files(tokens, folder, id_type(path))
    return read_token_files(spark, folder, files)


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the corpus's token files."""
    return tokens_of(spark.read.parquet(f"{source_dir}/documents.parquet"))
