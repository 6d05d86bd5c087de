"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from salesmart.llm import (
    archives,
    decontamination,
    language,
    line_quality,
    link_trust,
    mixing,
    near_duplicates,
    repeated_passages,
    token_files,
    toxicity,
)
from salesmart.llm.storage import shared_folder

DOCS = "doc_id long, text string, lang string, source string, lang_pred string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    shared = words(1, 60)
    return [
        (1, f"{shared} {words(2, 40)}", "en", "a", "x"),
        (2, f"{words(3, 30)} {shared}", "en", "a", "x"),
        (3, words(4, 50), None, None, None),
        (4, words(4, 50), "fr", "b", None),
        (5, None, None, "b", None),
        (6, "", "fr", "c", None),
        (7, "short", "en", "c", None),
        (8, "é ñ 中文 ... <|endoftext|>\x1c\n\tend " * 30, "fr", "c", None),
        (9, " ".join([words(5, 9)] * 400), "fr", "c", None),
        (None, "text without a number", "fr", "c", None),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS).repartition(3)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(0)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for p in prints[:20]:  # chains of one or two flipped bits
        for _ in range(4):
            p ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            prints.append(p)
    values = sorted({p - (p >> 63 << 64) for p in prints})
    root = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if bin((a ^ b) & (2**64 - 1)).count("1") <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    df = spark.createDataFrame([(v,) for v in values], "print long")
    near = near_duplicates.candidates(df, 2)
    found = near_duplicates.component_roots(near_duplicates.close_links(near, 2))
    assert {r.node: r.root for r in found.collect()} == {v: r for v, r in root.items() if list(root.values()).count(r) > 1}


def test_near_duplicate_groups_of_odd_rows(docs):
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found[3][1] == found[4][1] == 3
    assert found[5] == found[6] == ("0" * 16, 5)
    kept = near_duplicates.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {4, 6}.isdisjoint(r.doc_id for r in kept.collect())


def test_one_row_of_each_group_stays(spark):
    same, other = words(1, 50), words(2, 50)
    rows = [(7, same), (7, same), (8, same), (None, same), (None, other), (None, other), (9, words(3, 50)), (9, words(4, 50))]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in near_duplicates.one_of_each_group(df).collect()]
    assert sorted(kept, key=str) == sorted([(7, same), (None, other), *rows[-2:]], key=str)


def test_repeats_equal_brute_force(docs, texts):
    data = {i: (t or "").encode() for i, t, *_ in texts}
    count = Counter(d[k : k + 200] for d in data.values() for k in range(len(d) - 199))
    for r in repeated_passages.remove_repeats(docs).collect():
        d = data[r.doc_id]
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - 199):
            if count[d[k : k + 200]] > 1:
                gone[k : k + 200] = True
        assert r.kept == np.frombuffer(d, np.uint8)[~gone].tobytes()
        assert (r.n_bytes, r.n_removed) == (len(d), gone.sum())


def test_token_files_round_trip(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.MODEL))
    found = {r.doc_id: r for r in token_files.tokens_of(docs).collect()}
    start = 0
    for i, text, *_ in sorted(texts, key=lambda t: (t[0] is not None, t[0])):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_ranks_of_every_width_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    control, data = (np.frombuffer(x, np.uint8) for x in token_files.pack(ranks))
    assert token_files.unpack(control, data, len(ranks)).tolist() == ranks.tolist()


def test_archives_round_trip(spark):
    rows = [(1, "http://a/", "same"), (5, None, "same"), (3, "http://b/\r\nX: y", "ünlike"), (4, "u", None), (2, "u", "")]
    folder = shared_folder(spark, "test-archives")
    index = archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = {r.page_id: tuple(r)[1:] for r in archives.read_archives(index, folder).collect()}
    digest = {i: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode() for i, _, h in rows}
    refers = {1: 5, 2: 4}
    assert found == {
        i: (len((h or "").encode()), digest[i], "revisit" if i in refers else "response", refers.get(i)) for i, _, h in rows
    }
    at = index.where("page_id = 3").first()
    fields, block = archives.read_record(folder, at.bundle, at.frame, at.offset)
    assert fields["WARC-Record-ID"] == "<urn:page:3>" and block.endswith("ünlike".encode())


def test_archives_are_read_side_by_side(spark):
    index = spark.createDataFrame([(f"pages-{k % 40}",) for k in range(400)], "bundle string")
    assert archives.read_archives(index, "").rdd.getNumPartitions() == 40


def test_mix_meets_its_targets(spark):
    rows = [(i, words(i, 20 + i % 50), s) for s, n in (("a", 300), ("b", 900), (None, 100)) for i in range(n)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    for _, part in mix.groupby("source_size"):
        assert (part["size"] * part["copies"]).sum() == pytest.approx(part["target"].iloc[0], abs=70)
    assert mix["copies"].max() <= 2
    assert mixing.source_targets({"a": 10, "b": 100}, share=1.5) == {"a": 20.0, "b": 145.0}


def test_benchmark_items_are_found_reworded(spark):
    item = words(100, 40)
    changed = item.split()
    changed[5], changed[20:22] = "another", ["and", "more"]
    rows = [(k, words(k, 300)) for k in range(40)] + [(98, None), (99, f"{words(7, 90)} {' '.join(changed).upper()}. {words(8, 80)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    asked = spark.createDataFrame([(1, item), (2, words(101, 30)), (3, None), (4, "...")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, asked).collect()] == [(99, 1)]


def test_every_reworded_item_in_order_is_found(spark):
    rng = random.Random(3)
    common = [words(k, 1) for k in range(60)]  # made-up function words, which all texts share

    def text(n: int) -> list[str]:
        return [rng.choice(common) if rng.random() < 0.5 else words(rng.randrange(900, 3000), 1) for _ in range(n)]

    items = [text(rng.randint(15, 60)) for _ in range(150)]
    rows = []
    for k, item in enumerate(items):
        changed = list(item)
        for place in rng.sample(range(len(item) - 5), int(0.3 * len(item))):
            changed[place] = words(rng.randrange(900, 3000), 1)
        used = decontamination.common_words(*(np.array(list(map(decontamination.word_hash, t))) for t in (item, changed)))
        assert used.mean() >= decontamination.COMMON and used[-5:].all()
        rows.append((k, " ".join(text(rng.randint(0, 200)) + changed + text(rng.randint(0, 200)))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    asked = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, asked).collect()}
    assert {(k, k) for k in range(len(items))} - found == set()


def test_languages_are_told_apart(spark):
    def text(seed: int, lang: str) -> str:
        parts = {"en": ["the", "ing", "wh", "sh"], "fr": ["eux", "é", "oi", "qu"]}[lang]
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(parts, k=3)) for _ in range(60))

    rows = [(i, text(i, lang), lang, "s", "old") for i, lang in enumerate(["en", "fr"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, None, "s", "old"), (901, "12 ..", None, "s", "old")], DOCS)
    model = language.train(language.training_texts(docs), steps=60)
    found = language.identify_languages(docs, model, docs.columns).collect()
    assert np.mean([r.lang == r.lang_pred for r in found if r.lang]) > 0.95
    assert {r.lang_pred for r in found if not r.lang} == {"und"}


def test_unlabelled_texts_are_kept(spark):
    rows = [(1, "some words", None, "s", None), (2, "12 ..", None, "s", None), (3, None, None, "s", None), (4, "слово", None, "s", None)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, DOCS), "")
    assert kept.columns == ["doc_id", "text", "lang", "source", "lang_pred"]
    assert {r.doc_id for r in kept.collect()} == {1, 4}


def test_page_rules_and_links(spark):
    link = '<a href="http://bad.net/x">'
    rows = [
        (1, "http://Bad.NET/", None), (2, "https://x.example.net/en/a?b", ""), (3, "http://example.com/de/1#x", ""),
        (4, "http://friend.info/", link), (5, "http://free.info", "<a href='/bad.net'>"), (6, None, link), (7, "no address", ""),
    ]
    found = link_trust.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: (r.host, r.rule, r.verdict) for r in found} == {
        1: ("bad.net", "net/", "block"), 2: ("x.example.net", "example.net/en/", "allow"),
        3: ("example.com", "example.com/de/", "block"), 4: ("friend.info", None, "block"),
        5: ("free.info", None, "allow"), 6: ("", None, "allow"), 7: ("", None, "allow"),
    }


def test_distrust_does_not_depend_on_other_linkers(spark):
    def link(host: str) -> str:
        return f'<a href="http://{host}/x">'

    rows = [("bad.net", None), ("rare.net", None), ("lone.net", None)]
    rows += [(f"friend{k}.info", link("bad.net")) for k in range(5)]
    rows += [("large.info", link(f"fine{k}.info")) for k in range(20)] + [("large.info", link("rare.net"))]
    rows += [("menu.info", "".join(link(f"fine{k}.info") for k in range(20)) + link("lone.net"))]
    pages = spark.createDataFrame([(k, f"http://{h}/", t) for k, (h, t) in enumerate(rows)], "page_id long, url string, html string")
    found = {r.host: r.verdict for r in link_trust.judge_pages(pages).collect()}
    assert {h for h, verdict in found.items() if verdict == "allow"} == {"large.info", "menu.info"}


def test_links_to_blocked_hosts_without_pages(spark):
    rows = [(1, "http://friend.info/", '<a href="http://unseen.net/x">'), (2, "http://free.info/", '<a href="http://example.com/x">')]
    found = link_trust.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.host: r.verdict for r in found} == {"friend.info": "block", "free.info": "allow"}


def test_lines_shared_by_many_texts(spark):
    menu = words(500, 60)
    rows = [(i, f"{menu}\n{words(i, 25)}", "h") for i in range(8)] + [(20, words(20, 50), "h"), (21, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: (r.n_words, r.kept) for r in line_quality.judge_documents(docs, max_texts=5).collect()}
    assert found == {i: (85, False) for i in range(8)} | {20: (50, True), 21: (0, False)}


def test_toxic_words_in_disguise():
    plain = [(words(i, 50), 0) for i in range(300)]
    lexicon = toxicity.learn(plain + [(f"{words(i, 25)} nastyword {words(i + 1, 25)}", 1) for i in range(400, 440)])
    automaton = lexicon.automaton()
    assert toxicity.burden("you N4stywоrd!", automaton) > 1 > toxicity.burden(words(9, 50), automaton)
    assert toxicity.burden(None, automaton) == toxicity.burden("", None) == 0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert token_files.tokens_of(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert mixing.copied(none).columns == none.columns
    assert line_quality.judge_documents(none).count() == 0
    assert language.identify_languages(none, language.train(language.training_texts(none))).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert link_trust.judge_pages(pages).count() == 0
    folder = shared_folder(spark, "test-archives")
    assert archives.read_archives(archives.write_archives(pages, folder), folder).count() == 0
    asked = spark.createDataFrame([(1, "some question")], "item_id long, text string")
    assert decontamination.benchmark_matches(none, asked).count() == 0
