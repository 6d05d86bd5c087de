"""Near-duplicate documents by 64-bit similarity fingerprints.

A fingerprint has a bit set where more than half of the text's word-shingle
hashes have it set, so similar texts differ in few bits. Documents link when
their fingerprints differ in at most max_bits bits, and groups are what links
connect.

The search follows the generalised pigeonhole principle. Bits that tend to
agree are grouped into the same partition; each partition gets its own
distance threshold, and as the thresholds add up to max_bits - partitions + 1,
two fingerprints within max_bits are within the threshold in one partition at
least. A dynamic program picks the thresholds with the fewest expected
candidates. Fingerprints that meet another one in a probed partition are then
verified on all 64 bits by way of shared neighbours: two fingerprints are
close exactly when some bit pattern lies within half the distance of both.
That costs a fixed number of rows for each candidate, however many texts fall
into one partition value, and no pair is ever compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.graph import component_roots
from salesmart.llm.storage import stored

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
NEVER = -1  # threshold of a partition that is not probed


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text's word shingles, lower-cased in A-Z; 0 without words."""
    found = (text or "").encode().lower().split()  # bytes fold and split on ASCII only
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(map(len, found), lambda a, n: a + n + 1))
    starts = [0, *(e + 1 for e in ends)]
    last = max(len(found) - words, 0)
    hashes = np.fromiter(
        (
            xxhash.xxh64_intdigest(joined[a:b], SEED)
            for a, b in zip(starts[: last + 1], ends[len(ends) - last - 1 :], strict=True)
        ),
        "<u8",
        last + 1,
    )
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit number) of every row of docs."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "print"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, print long")


def bit_agreement(prints: DataFrame) -> np.ndarray:
    """Correlation of every two bits over all fingerprints, from one 64 x 64 count matrix."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch["print"].to_numpy(zero_copy_only=False).astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
        cells = np.arange(BITS * BITS)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(both.ravel().astype(np.int64))], ["cell", "n"])

    cells = prints.select("print").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    both = np.zeros(BITS * BITS)
    for r in cells.collect():
        both[r["cell"]] = r["n"]
    both = both.reshape(BITS, BITS) / max(prints.count(), 1)
    mean = both.diagonal()
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    return (both - np.outer(mean, mean)) / np.outer(spread, spread)


def group_bits(agreement: np.ndarray, partitions: int) -> list[list[int]]:
    """Split the bits into equal partitions, each grown from the bits that agree most."""
    left, groups = set(range(BITS)), []
    strength = np.abs(agreement) - np.eye(BITS) * np.abs(agreement)
    for k in range(partitions, 0, -1):
        rest = sorted(left)
        group = [max(rest, key=lambda b: strength[b, rest].max(initial=0))]
        while len(group) < len(left) / k:
            group.append(max(sorted(left - set(group)), key=lambda b: strength[b, group].sum()))
        left -= set(group)
        groups.append(sorted(group))
    return groups


def choose_thresholds(candidates: list[list[float]], total: int) -> list[int]:
    """Thresholds, one for each partition, that add up to total with the fewest candidates.

    candidates[i][t + 1] is what partition i is expected to yield at threshold
    t, from -1 (not probed).
    """
    best = {0: (0.0, [])}
    for costs in candidates:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, more in enumerate(costs, NEVER):
                option = (cost + more, [*chosen, t])
                if spent + t not in step or option < step[spent + t]:
                    step[spent + t] = option
        best = step
    return best[total][1]


def _mask(bits: Iterable[int]) -> int:
    """The signed 64-bit number with these bits set."""
    mask = sum(1 << b for b in bits)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _flips(bits: Iterable[int], radius: int) -> list[int]:
    """Masks that flip up to radius of the given bits, those that flip fewest first."""
    return [_mask(some) for r in range(radius + 1) for some in combinations(bits, r)]


def candidates(prints: DataFrame, max_bits: int) -> DataFrame:
    """Distinct fingerprints that come within a partition's threshold of another one.

    As the corpus grows, ever more unrelated fingerprints agree in a partition.
    So the bits outside it are dealt into max_bits + 1 slices, one of which has
    no difference if the two are close, and a probe must agree in a slice too.
    """
    groups = group_bits(bit_agreement(prints), max_bits + 1)
    values = [F.col("print").bitwiseAND(F.lit(_mask(g))) for g in groups]
    n = prints.count()
    costs = []
    for g, value in zip(groups, values, strict=True):
        sizes = prints.groupBy(value).count()
        pairs = sizes.agg(F.sum(F.col("count") * (F.col("count") - 1.0))).first()[0] or 0.0
        # Each pattern of differing bits is one more probe for every fingerprint,
        # and is expected to meet as many others as the value itself.
        costs.append([0.0, *accumulate(comb(len(g), t) * (pairs + n) for t in range(max_bits + 1))])
    thresholds = choose_thresholds(costs, max_bits - len(groups) + 1)
    probes = []
    for i, (g, t) in enumerate(zip(groups, thresholds, strict=True)):
        rest = sorted(set(range(BITS)) - set(g))
        for k in range(max_bits + 1 if t != NEVER else 0):
            part = F.lit(i * (max_bits + 1) + k).alias("part")
            value = F.col("print").bitwiseAND(F.lit(_mask([*g, *rest[k :: max_bits + 1]])))
            probes += [
                F.struct(part, value.bitwiseXOR(F.lit(flip)).alias("value"), F.lit(flip == 0).alias("own"))
                for flip in _flips(g, t)
            ]
    probed = prints.select("print", F.explode(F.array(*probes)).alias("p")).select("print", "p.*")
    met = probed.groupBy("part", "value").agg(F.count("*").alias("n"), F.max("own").alias("own"))
    met = met.where("n > 1 AND own").select("part", "value")
    return probed.join(met, ["part", "value"], "left_semi").select("print").distinct()


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all within max_bits.

    Each fingerprint is listed under every pattern within half the distance,
    rounded up. A pattern has a bounded number of fingerprints; they link to
    the smallest of those within half the distance, rounded down, so that no
    link is longer than max_bits.
    """
    inner = len(_flips(range(BITS), max_bits // 2))
    flips = _flips(range(BITS), (max_bits + 1) // 2)
    near = F.posexplode(F.array(*[F.lit(m) for m in flips])).alias("k", "mask")
    listed = prints.select("print", near).select(
        F.col("print").bitwiseXOR(F.col("mask")).alias("pattern"), "print", (F.col("k") < inner).alias("inner")
    )
    shared = listed.groupBy("pattern").agg(
        F.min(F.when(F.col("inner"), F.col("print"))).alias("a"), F.collect_list("print").alias("members")
    )
    shared = shared.where((F.size("members") > 1) & F.col("a").isNotNull())
    return shared.select("a", F.explode("members").alias("b")).where("a <> b").distinct()


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of docs (doc_id, text).

    component_id is the smallest doc_id that links reach. Null and empty texts
    have fingerprint zero and link like any other; rows that repeat a doc_id
    each get its group; a group of null ids only has a null component_id.
    max_bits may be 0 to 4.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be between 0 and 4")
    rows = stored(fingerprints(docs, words), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    found = stored(candidates(prints, max_bits), "candidates") if max_bits else prints.limit(0)
    roots = component_roots(close_links(found.select("print"), max_bits))
    linked = prints.join(roots.withColumnRenamed("node", "print"), "print", "left")
    linked = stored(linked.select("print", "first_id", F.coalesce("root", "print").alias("root")), "groups")
    first = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = linked.join(first, "root").select("print", "component_id")
    return rows.join(of_print, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of docs for each near-duplicate group, that with the smallest doc_id.

    Of rows that repeat this id one stays, and a row without an id only if no
    row of its group has one.
    """

    def name(text: Column, doc_id: Column) -> Column:
        text = F.md5(F.coalesce(text, F.lit("")))
        return F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), text.alias("text"))

    named = docs.select(name(F.col("text"), F.col("doc_id")).alias("doc_id"), "text")
    groups = near_duplicate_groups(named, words, max_bits).where("doc_id = component_id")
    chosen = stored(groups.groupBy(F.col("doc_id").alias("name")).count(), "chosen-documents")
    own_name = name(docs["text"], docs["doc_id"])
    once, more = (docs.join(chosen.where(which), own_name == chosen["name"], "left_semi") for which in ("count = 1", "count > 1"))
    # Only rows that share both id and text have to be brought together.
    row = F.struct(*(more[c] for c in more.columns))
    first = more.groupBy(F.col("doc_id"), F.md5(F.coalesce("text", F.lit("")))).agg(F.first(row).alias("row_kept"))
    return once.union(first.select("row_kept.*"))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
