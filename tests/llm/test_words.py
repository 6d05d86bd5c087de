"""Fast word tokenizer against the tokenizers library, id by id. The texts are made up."""

from __future__ import annotations

import os
import random

import pytest

from salesmart.llm.words import PieceTokenizer


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def both(path):
    from tokenizers import Tokenizer

    return PieceTokenizer(path), Tokenizer.from_file(path)


def test_ids_are_the_same_for_every_character(both):
    chars = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}b {c} c{c}{c}'s" for c in chars[k : k + 64]) for k in range(0, len(chars), 64)]
    slow = both[1].encode_batch_fast(texts, add_special_tokens=False)
    assert [x.tolist() for x in both[0].encode(texts)] == [x.ids for x in slow]


def test_ids_are_the_same_for_odd_texts(both):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab's tdrevml'1 2.,\n\téé…İß'\"\x85", k=60)) for _ in range(3000)]
    texts += ["", " ", "'", "'s", "x'", "''s", "don't'll", "word " * 200_000, "a<|endoftext|>b", "<|EndOfText|> x"]
    slow = both[1].encode_batch_fast(texts, add_special_tokens=False)
    assert [x.tolist() for x in both[0].encode(texts)] == [x.ids for x in slow]


def test_other_tokenizers_do_not_fit(path):
    assert PieceTokenizer.fits(path)
    assert not PieceTokenizer.fits(path.replace("word_bpe_49k", "byte_bpe_50k"))
