"""Mixing sources to target weights by entropy balancing.

Every source has a target number of words. Document rates stay as close as
possible, in relative entropy over words, to given base rates while each
source's expected words meet its target. The solution tilts the base rates
exponentially, min(cap, base * exp(tilt of the source)), and the tilts solve a
convex dual problem by Newton steps whose sums Spark computes over all
documents. Rates are then rounded into whole copies by a hash of the document,
with a cut per source that brings the copies' words to the target.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5  # words of the mix, as a multiple of all words
CAP = 2.0  # most copies of a document
STEPS = 40  # Newton steps at most; a few are enough
CLOSE = 1e-6  # relative distance from a target at which the steps end
BINS = 4096  # hash ranges counted in each of the two passes that find a cut

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text) -> F.Column:
    """Number of words between ASCII white space; 0 for null."""
    marked = F.regexp_replace(text, WORD, "w")
    return F.coalesce(F.length(F.regexp_replace(marked, r"[^w]+", "")), F.lit(0)).cast("long")


def source_targets(
    sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, cap: float = CAP
) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources in code point order, null last, take the weights in turn and share
    the mix by them. A target stops at cap times the source's size; what it
    leaves goes to the others by weight, until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, open_, targets = share * sum(sizes.values()), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit >= cap * sizes[s]}
        if not full:
            return targets | {s: weight[s] * unit for s in open_}
        targets |= {s: cap * sizes[s] for s in full}
        left = max(0.0, left - sum(targets[s] for s in full))
        open_ -= full
    return targets


def _per_source(values: dict[str | None, float], source) -> F.Column:
    """Look a source's value up. There are as many values as sources, which is few."""
    known = {s: v for s, v in values.items() if s is not None}
    table = F.create_map(*[F.lit(x) for s, v in known.items() for x in (s, float(v))]) if known else None
    found = table[source] if known else F.lit(None).cast("double")
    return F.when(source.isNull(), F.lit(float(values.get(None, 0.0)))).otherwise(found)


def solve_tilts(rows: DataFrame, targets: dict[str | None, float], cap: float = CAP) -> dict[str | None, float]:
    """Tilt of each source at which min(cap, base * exp(tilt)) meets its target.

    rows has source, size and base. The dual splits by source, and each Newton
    step needs two sums over a source's documents: the words that the present
    rates yield and those whose rate still responds. Steps that leave the
    bracket found so far are replaced by its middle.
    """
    tilt = {s: 0.0 for s in targets}
    bracket = {s: (-60.0, 60.0) for s in targets}
    for _ in range(STEPS):
        rate = F.col("base") * F.exp(_per_source(tilt, F.col("source")))
        sums = rows.groupBy("source").agg(
            F.sum(F.col("size") * F.least(rate, F.lit(cap))).alias("words"),
            F.sum(F.when(rate < cap, F.col("size") * rate).otherwise(0.0)).alias("slope"),
        )
        done = True
        for r in sums.collect():
            s, gap = r["source"], r["words"] - targets[r["source"]]
            if abs(gap) <= CLOSE * max(targets[s], 1.0):
                continue
            done = False
            low, high = bracket[s] = (bracket[s][0], tilt[s]) if gap > 0 else (tilt[s], bracket[s][1])
            # Newton on the logarithm of the words, which is nearly straight in the tilt.
            step = log(targets[s] / r["words"]) * r["words"] / r["slope"] if r["slope"] and targets[s] else None
            near = None if step is None else tilt[s] + step
            tilt[s] = near if near is not None and low < near < high else (low + high) / 2
        if done:
            break
    return tilt


def _cuts(rows: DataFrame, wanted: dict[str | None, float]) -> dict[str | None, float]:
    """For each source the draw below which extra copies add up to the wanted words.

    rows has source, size and draw (0 to 1, lower draws copy first). Two passes
    count words in BINS ranges, the second within the range that holds the cut.
    """
    start, width = {s: 0.0 for s in wanted}, 1.0
    left = dict(wanted)
    for last in (False, True):
        width /= BINS
        bin_ = F.floor((F.col("draw") - _per_source(start, F.col("source"))) / width)
        counts = rows.groupBy("source", bin_.alias("bin")).agg(F.sum("size").alias("size"))
        by_source: dict[str | None, list[tuple[int, int]]] = {}
        for r in counts.where(F.col("bin").between(0, BINS - 1)).collect():
            by_source.setdefault(r["source"], []).append((r["bin"], r["size"]))
        for s in wanted:
            at = BINS
            for k, size in sorted(by_source.get(s, [])):
                if size > left[s]:
                    # At the end, take the document that crosses the target if that comes nearer.
                    at = k + (last and size < 2 * left[s])
                    break
                left[s] -= size
            start[s] += at * width
    return start


def _sizes(docs: DataFrame, base: str | None) -> DataFrame:
    """doc_id, source, size (words) and base rate of every row."""
    base_rate = F.coalesce(F.col(base).cast("double"), F.lit(1.0)) if base else F.lit(1.0)
    source = F.col("source").cast("string").alias("source")
    return docs.select("doc_id", source, word_count(F.col("text")).alias("size"), base_rate.alias("base"))


def _solve(
    rows: DataFrame, weights: tuple[float, ...], share: float, cap: float, base: F.Column
) -> dict[str, F.Column]:
    """Columns source_size, target, rate and copies for a table with doc_id, source and the column base."""
    source = F.col("source")
    sizes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, share, cap)
    tilt = solve_tilts(rows, targets, cap)
    rate = F.least(base * F.exp(_per_source(tilt, source)), F.lit(cap))
    whole = F.floor(rate + 1e-9)
    part = rate - whole
    # A document with a larger remaining part gets a lower draw, and so copies earlier.
    even = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(2**40)) / float(2**40)
    draw = F.when(part > 1e-6, 1 - F.pow(1 - even, 1 / part))
    rated = rows.select("source", "size", whole.alias("whole"), draw.alias("draw"))
    taken = rated.groupBy("source").agg(F.sum(F.col("size") * F.col("whole")).alias("words")).collect()
    wanted = {r["source"]: max(0.0, targets[r["source"]] - r["words"]) for r in taken}
    cut = _cuts(rated.where("draw IS NOT NULL AND size > 0"), wanted)
    extra = F.when(draw < _per_source(cut, source), 1).otherwise(0)
    return {
        "source_size": _per_source(sizes, source).cast("long"),
        "target": _per_source(targets, source),
        "rate": rate,
        "copies": (whole + extra).cast("int"),
    }


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    cap: float = CAP,
    base: str | None = None,
) -> DataFrame:
    """Whole copies that the mix takes of each row of docs (doc_id, source, text).

    Returns doc_id, size (words), source_size, target (its source's), rate and
    copies. base names a column of base rates (1 where absent or null). Null
    sources count as one source; null texts have no words, and rows without
    words are copied like others of their source. Rows that repeat a doc_id
    are rounded alike. The same rows give the same mix.
    """
    rows = stored(_sizes(docs, base), "sizes")
    return rows.withColumns(_solve(rows, weights, share, cap, F.col("base"))).drop("source", "base")


def copied(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, cap: float = CAP) -> DataFrame:
    """The mix itself: every row of docs as many times as the mix takes it."""
    copies = _solve(stored(_sizes(docs, None), "sizes"), weights, share, cap, F.lit(1.0))["copies"]
    repeated = docs.select(F.struct(*docs.columns).alias("row"), F.explode(F.array_repeat(F.lit(0), copies)))
    return repeated.select("row.*")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    mix = mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet"))
    taken = F.col("size") * F.col("copies")
    return mix.withColumn("taken", taken).select("doc_id", "size", "source_size", "target", "taken", "rate", "copies")
