"""Quality rules on whole texts, and on lines that many documents of a host share.

Besides counts within a text, each line is looked up across documents: lines
that more than MAX_TEXTS documents of one host contain are boilerplate.
A document that loses most of its words with them is rejected. Copies count
like other documents: a text that a host repeats often is boilerplate itself.

Everything is DataFrame expressions that Spark evaluates itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 20
WINDOW = 8  # words of a repeated sequence
MAX_REPEATED = 30  # per cent of the words in repeated sequences
MAX_TEXTS = 50  # documents of a host that may share a line
LEAST_LEFT = 0.5  # share of its words that a document must keep


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated(windows: Column) -> Column:
    """Words in windows whose hash occurs twice or more; windows lists the hash at each word."""

    def covered(ordered: Column) -> Column:
        def twice(x: Column, i: Column) -> Column:
            same = [F.get(ordered, i + d)["hash"] == x["hash"] for d in (-1, 1)]
            return F.coalesce(same[0], F.lit(False)) | F.coalesce(same[1], F.lit(False))

        places = F.sort_array(F.transform(F.filter(ordered, twice), lambda x: x["place"]))
        # A window adds the words up to the next one's start, its own length at most.
        gaps = _let(
            places,
            lambda p: F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))),
        )
        return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

    placed = F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("place")))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(F.sort_array(placed), covered))


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a sequence of WINDOW words found twice or more."""

    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < WINDOW, 0).otherwise(_let(hashes, lambda h: _let(windows(h), _repeated)))


def measure(docs: DataFrame, host: str) -> DataFrame:
    """Counts and the hash and number of words of each line, repeats included, of every row of docs."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def normal(line: Column) -> Column:
        plain = F.lower(F.trim(F.regexp_replace(line, SPACE, " ")))
        blanks = F.length(plain) - F.length(F.replace(plain, F.lit(" ")))
        return F.struct(F.xxhash64(plain).alias("hash"), (blanks + 1).alias("words"))

    counts = _let(
        words,
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words")),
    )
    line_counts = _let(
        lines,
        lambda x: F.struct(
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.transform(x, normal).alias("lines"),
        ),
    )
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.col(host).cast("string").alias("host"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        counts.alias("counts"),
        line_counts.alias("line_counts"),
    ).select("row", "doc_id", "host", "counts.*", "word_chars", "n_symbols", "line_counts.*")


def judge_documents(docs: DataFrame, host: str = "source", max_texts: int = MAX_TEXTS) -> DataFrame:
    """Counts, base_failed, words_left and kept for every row of docs (doc_id, text and the host column).

    Null texts have no words and fail. Rows without a host share one. Rows
    that repeat a doc_id are judged each.
    """
    rows = stored(measure(docs, host), "line-counts")
    lines = rows.select("row", "host", F.explode("lines").alias("line")).select("row", "host", "line.*")
    by_document = rows.select("host", F.explode(F.array_distinct("lines.hash")).alias("hash"))
    common = by_document.groupBy("host", "hash").agg(F.count("*").alias("texts")).where(F.col("texts") > max_texts)
    common = common.select(F.col("host").alias("its_host"), F.col("hash").alias("its_hash"))
    same = F.col("host").eqNullSafe(F.col("its_host")) & (F.col("hash") == F.col("its_hash"))
    lost = lines.join(common, same, "left_semi").groupBy("row").agg(F.sum("words").alias("lost"))
    left = F.greatest(F.col("n_words") - F.coalesce("lost", F.lit(0)), F.lit(0)).cast("long")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = rows.join(lost, "row", "left").withColumns({"words_left": left, "base_failed": failed})
    kept = ~F.col("base_failed") & (F.col("words_left") >= LEAST_LEFT * F.col("n_words"))
    return judged.withColumn("kept", kept).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "words_left"
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdict of every document; a document's host is its source."""
    return judge_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
