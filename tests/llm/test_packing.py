"""Packed sequences: every token once, no gaps, close to the fewest. The texts are made up."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from salesmart.llm import packing


@pytest.fixture(scope="module")
def reference_tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def check(rows, texts, tokenizer, capacity):
    by_doc, sequences = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(by_doc.pop(doc_id), key=lambda r: r.piece)
        assert [p.piece for p in pieces] == list(range(-(-len(ids) // capacity)))
        assert all(p.length == capacity for p in pieces[1:])
        at = 0
        for p in pieces:
            assert p.start == at
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    assert not by_doc
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_every_token_is_packed_once(spark, reference_tokenizer):
    texts = {k: f"the cat {k} sat, " * (k % 37) for k in range(300)}
    texts |= {300: None, 301: "", 302: "don't <|endoftext|> é 中文 \x00\n\n  x", 303: "word " * 30_000, 304: " " * 300_000}
    rows = [(k, t, 0) for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int").repartition(4)
    found = packing.piece_places(packing.packed_sequences(docs, capacity=64)).collect()
    used = check(found, texts, reference_tokenizer, 64)
    assert used <= 1.02 * sum(r.length for r in found) / 64 + 1


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "same"), (1, "same"), (None, "a"), (None, None)], "doc_id long, text string")
    found = packing.piece_places(packing.packed_sequences(docs)).collect()
    assert sorted(r.offset for r in found) == [0, 2, 4, 6]  # the null text has only its end
    assert {r.sequence_id for r in found} == {0}
    assert packing.piece_places(packing.packed_sequences(docs.limit(0))).collect() == []


@pytest.mark.parametrize("seed", range(4))
def test_plans_come_close_to_the_fewest_sequences(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.lognormal(5, 1.2, 20_000).astype(int) + 1, 1024)
    plan = packing.Plan(np.bincount(lengths, minlength=1025))
    assert plan.sequences <= 1.002 * lengths.sum() / 1024 + 1
    numbers = np.concatenate([np.arange(n) for n in np.bincount(lengths)])
    sequence, offset = plan.locate(np.sort(lengths), numbers)
    filled = np.zeros((plan.sequences, 1025), int)
    np.add.at(filled, (sequence, offset), 1)
    np.add.at(filled, (sequence, offset + np.sort(lengths)), -1)
    covered = filled.cumsum(1)
    assert covered.min() == 0
    assert covered.max() == 1


def test_pieces_that_do_not_share_a_sequence():
    assert packing.Plan(np.array([0, 0, 0, 7, 0])).sequences == 7  # three of four places each
    assert packing.Plan(np.array([0, 0, 5, 0, 0])).sequences == 3
