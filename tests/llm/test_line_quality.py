"""Quality counts against plain Python, and the verdict on common lines. The texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from salesmart.llm import line_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    repeated = {k + d for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for d in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_counts_equal_plain_python(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(["a ", "b ", "c#\t", "é|", "\n", "  ", " d "], k=rng.randint(0, 90))) for _ in range(150)]
    texts += [None, "", " \n ", "one two three four five six seven eight " * 4, "word\r\nword\r\n" * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS source")
    found = {r.doc_id: r for r in line_quality.judge_documents(docs).collect()}
    for k, text in enumerate(texts):
        r = found[k]
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == counts(text), text and text[:80]


def test_every_repetition_of_a_common_line_counts(spark):
    common = "read our terms and conditions here"
    own = [" ".join(f"w{k}x{j}" for j in range(30)) for k in range(60)]
    texts = [f"{common}\n{text}" for text in own]
    texts.append("\n".join(f"{common}\nown{k} words{k}" for k in range(20)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS source")
    found = {r.doc_id: r for r in line_quality.judge_documents(docs).collect()}
    assert (found[60].n_words, found[60].words_left, found[60].base_failed, found[60].kept) == (160, 40, False, False)
    assert all(found[k].kept and found[k].words_left == 30 for k in range(60))


def test_a_line_counts_once_for_each_document(spark):
    copied, own = (" ".join(f"{w}{k}" for k in range(40)) for w in "ab")
    repeated = "\n".join([" ".join(f"c{k}" for k in range(7))] * 6 + [" ".join(f"d{k}" for k in range(150))])
    rows = [(k, copied, "x") for k in range(6)] + [(6, own, "x"), (7, repeated, "x")] + [(k, copied, "y") for k in range(8, 13)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: (r.words_left, r.kept) for r in line_quality.judge_documents(docs, max_texts=5).collect()}
    assert found == {k: (0, False) for k in range(6)} | {6: (40, True), 7: (192, True)} | {k: (40, True) for k in range(8, 13)}
