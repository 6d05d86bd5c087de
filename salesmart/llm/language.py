"""Language identification by a small recurrent network over bytes.

A bidirectional network of gated recurrent units reads a text's UTF-8 bytes,
gives every byte position a probability for each language, and the mean over
all positions is the document's. It is trained in numpy, by backpropagation
through time, on a bounded sample of labelled texts; prediction runs on whole
texts in Arrow batches.

Long texts are read in windows of WINDOW bytes that are processed side by
side, each starting from an empty state, so memory does not depend on the
length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
WINDOW = 64  # bytes that one run of the network reads
UNITS = 8  # recurrent units in each direction
BLOCK = 4096  # windows processed at once
SAMPLE = 400  # labelled texts of each language to learn from, about
EXCERPT = 512  # characters taken from each of them, at a place picked by its id
STEPS = 160  # training steps


def held_out(doc_id) -> F.Column:
    """True for the quarter of documents that no model learns from."""
    remainder = F.crc32(doc_id.cast("string").cast("binary")) % 4
    return F.coalesce(remainder == 2, F.lit(False))


def training_texts(docs: DataFrame, per_language: int = SAMPLE) -> list[tuple[str, str]]:
    """About per_language excerpts with their language, for every language.

    Rows are picked by a hash of their id at a rate that follows from the
    number of labelled rows, so what reaches the driver is bounded whatever
    the size of the corpus.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return []
    pick = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_003)) / 1_000_003
    rate = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.length("text") - EXCERPT, F.lit(1))) + 1
    rows = (
        labelled.where((pick < rate[F.col("lang")]) & (F.length("text") > 0))
        .select("lang", F.col("text").substr(start.cast("int"), F.lit(EXCERPT)).alias("excerpt"))
        .collect()
    )
    return sorted((r["lang"], r["excerpt"]) for r in rows)


def has_letter(text) -> F.Column:
    """Whether a text has a letter; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


class ByteTagger:
    """The network: gates[d] maps a byte, mix[d] the last state, to the gates of direction d."""

    def __init__(self, languages: list[str], units: int = UNITS, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.units = units
        scale = 1 / np.sqrt(units)
        self.weights = {}
        for d in "fb":
            self.weights["gates" + d] = rng.normal(0, 0.5, (256, 3 * units)).astype(np.float32)
            self.weights["mix" + d] = rng.normal(0, scale, (units, 3 * units)).astype(np.float32)
            self.weights["out" + d] = rng.normal(0, scale, (units, len(languages))).astype(np.float32)
        self.weights["bias"] = np.zeros(len(languages), np.float32)

    def _run(self, codes: np.ndarray, d: str, trace: list | None = None) -> np.ndarray:
        """States (time, window, unit) of one direction; codes is (time, window)."""
        gates, mix, u = self.weights["gates" + d], self.weights["mix" + d], self.units
        steps, width = codes.shape
        states = np.empty((steps, width, u), np.float32)
        state = np.zeros((width, u), np.float32)
        for t in range(steps) if d == "f" else range(steps - 1, -1, -1):
            given, past = gates.take(codes[t], 0), state @ mix
            both = given[:, : 2 * u] + past[:, : 2 * u]
            np.tanh(both, out=both)  # the logistic function, by way of tanh
            both *= 0.5
            both += 0.5
            keep, reset = both[:, :u], both[:, u:]
            new = reset * past[:, 2 * u :]
            new += given[:, 2 * u :]
            np.tanh(new, out=new)
            if trace is not None:
                trace.append((t, state, keep, reset, past[:, 2 * u :], new))
            state = new + keep * (state - new)
            states[t] = state
        return states

    def _scores(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        scores = forward @ self.weights["outf"]
        scores += backward @ self.weights["outb"]
        scores += self.weights["bias"]
        scores -= scores.max(-1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(-1, keepdims=True)
        return scores

    def windows(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Summed position probabilities (window, language) over each window's first bytes."""
        found = self._scores(self._run(codes, "f"), self._run(codes, "b"))
        found *= (np.arange(len(codes))[:, None] < lengths)[:, :, None]
        return found.sum(0)

    def gradients(self, codes: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy over all positions of full windows."""
        w, u = self.weights, self.units
        traces = {"f": [], "b": []}
        states = {d: self._run(codes, d, traces[d]) for d in "fb"}
        error = self._scores(states["f"], states["b"])
        error[:, np.arange(codes.shape[1]), target] -= 1
        error /= codes.size
        grads = {"bias": error.sum((0, 1))}
        for d in "fb":
            grads["out" + d] = np.einsum("twu,twl->ul", states[d], error, optimize=True)
            into = error @ w["out" + d].T
            by_byte, by_state = np.zeros_like(w["gates" + d]), np.zeros_like(w["mix" + d])
            carried = np.zeros((codes.shape[1], u), np.float32)
            for t, before, keep, reset, past, new in reversed(traces[d]):
                carried = carried + into[t]
                at_new = carried * (1 - keep) * (1 - new * new)
                # The gates' inputs are halved by the tanh form, hence 2 * keep * (1 - keep).
                at_keep = carried * (before - new) * 2 * keep * (1 - keep)
                at_reset = at_new * past * 2 * reset * (1 - reset)
                at_given = np.concatenate([at_keep, at_reset, at_new], 1)
                at_past = np.concatenate([at_keep, at_reset, at_new * reset], 1)
                np.add.at(by_byte, codes[t], at_given)
                by_state += before.T @ at_past
                carried = carried * keep + at_past @ w["mix" + d].T
            grads["gates" + d], grads["mix" + d] = by_byte, by_state
        return grads


def train(examples: list[tuple[str, str]], steps: int = STEPS, batch: int = 160, seed: int = 7) -> ByteTagger | None:
    """Fit the network with Adam on random windows, each language equally often."""
    languages = sorted({lang for lang, _ in examples})
    if not languages:
        return None
    model, rng = ByteTagger(languages, seed=seed), np.random.default_rng(seed)
    texts = []
    for lang in languages:
        joined = " ".join(text for found, text in examples if found == lang).encode()
        texts.append(np.frombuffer(joined.ljust(WINDOW + 1), np.uint8))
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for step in range(1, steps + 1):
        target = rng.integers(0, len(languages), batch)
        at = (rng.random(batch) * [len(texts[k]) - WINDOW for k in target]).astype(int)
        codes = np.stack([texts[k][a : a + WINDOW] for k, a in zip(target, at, strict=True)], 1)
        rate = 0.03 * min(1, 2 * (1 - step / (steps + 1)))
        for k, g in model.gradients(codes.astype(np.intp), target).items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            scale = np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8
            model.weights[k] -= (rate / (1 - 0.9**step) * first[k] / scale).astype(np.float32)
    return model


def document_probabilities(model: ByteTagger, texts: pa.StringArray) -> np.ndarray:
    """Mean position probabilities (text, language); zeros for null and empty texts."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)
    sizes = np.diff(ends)
    pieces = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = ends[:-1][owner] + place * WINDOW
    lengths = np.minimum(sizes[owner] - place * WINDOW, WINDOW)
    total = np.zeros((len(sizes), len(model.languages)))
    for a in range(0, len(owner), BLOCK):
        part = slice(a, a + BLOCK)
        at = starts[part] + np.arange(WINDOW)[:, None]
        codes = data.take(at, mode="clip").astype(np.intp)
        codes[np.arange(WINDOW)[:, None] >= lengths[part]] = 0
        found = model.windows(codes, lengths[part])
        rows, first = np.unique(owner[part], return_index=True)
        total[rows] += np.add.reduceat(found, first, axis=0)
    return total / np.maximum(sizes, 1)[:, None]


def identify_languages(docs: DataFrame, model: ByteTagger | None, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """lang_pred and score of every row of docs, beside the columns to keep.

    Texts that are null or hold no letter are 'und' with score 0, and so is
    everything if there was nothing to learn from. Repeated rows are judged
    each. Kept columns called lang_pred or score give way to the new ones.
    """
    kept = [docs[c] for c in keep if c not in ("lang_pred", "score")]
    names = docs.select(*kept).columns
    rows = docs.select(F.struct(*kept).alias("row"), "text", has_letter(F.col("text")).alias("lettered"))
    if model is None:
        return rows.select("row.*", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    labels = np.array([*model.languages, UNDETERMINED], object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = document_probabilities(model, batch["text"])
            sure = batch["lettered"].to_numpy(zero_copy_only=False)
            best = np.where(sure, found.argmax(1), len(model.languages))
            score = np.where(sure, np.clip(found.max(1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch["row"].flatten(), pa.array(labels[best], pa.string()), pa.array(score, pa.float64())],
                [*names, "lang_pred", "score"],
            )

    added = T.StructType().add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(judge, T.StructType([*docs.select(*kept).schema, *added]))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = identify_languages(docs, train(training_texts(docs)))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
