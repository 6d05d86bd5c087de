"""Token ids of lower-case word tokenizers, faster than by their own library.

Such a tokenizer lower-cases a text, cuts it into runs of letters, single
digits, runs of signs and a few English endings, and looks for tokens within
each piece. Here numpy lower-cases and cuts many texts at once by a table of
all characters, and tiktoken finds the tokens: a piece's end is a space, which
no piece contains. Texts with special tokens or with characters that the table
can't stand for go through the tokenizers library.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from functools import lru_cache

import numpy as np

#: How the tokenizer cuts texts.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")  # that belong to an apostrophe
END = "</w>"  # ends the last token of a piece
SPACE, LETTER, DIGIT, SIGN, OTHER = range(5)
#: White space besides the separators, by code point.
CONTROLS = {9, 10, 11, 12, 13, 0x85}


def _kind(char: str) -> int:
    category = unicodedata.category(char)
    if category[0] == "Z" or ord(char) in CONTROLS:
        return SPACE
    if len(char.lower()) > 1 or category in ("Cs", "Cn"):
        return OTHER
    return {"L": LETTER, "N": DIGIT}.get(category[0], SIGN)


@lru_cache(maxsize=1)
def characters() -> tuple[np.ndarray, np.ndarray]:
    """Kind and lower-case code point of every character."""
    chars = [chr(c) for c in range(sys.maxunicode + 1)]
    kinds = np.array([_kind(c) for c in chars], np.uint8)
    lower = np.array([ord(c.lower()) if k != OTHER else c0 for c0, (c, k) in enumerate(zip(chars, kinds, strict=True))])
    return kinds, lower.astype(np.uint32)


def _byte_of() -> dict[str, int]:
    """The byte that each character stands for in the vocabulary: itself if printable, else the next free one."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}


class PieceTokenizer:
    """Token ids of many texts at once."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self._slow = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            found = json.load(f)
        model = found["model"]
        #: Tokens that stand for themselves wherever they occur in a text.
        self._special = [t["content"] for t in found["added_tokens"]]
        byte_of = _byte_of()

        def content(token: str) -> bytes:
            body = token.removesuffix(END)
            return bytes(byte_of[c] for c in body) + b" " * (body != token)

        # Ends join the last byte of their piece before anything else.
        ends = [c + END for c in byte_of]
        merged = [a + b for a, b in model["merges"]]
        tokens = list(dict.fromkeys([*ends, *byte_of, *merged]))
        self._ids = np.array([model["vocab"][t] for t in tokens], np.uint32)
        ranks = {content(t): k for k, t in enumerate(tokens)}
        self._fast = tiktoken.Encoding("pieces", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    @staticmethod
    def fits(path: str) -> bool:
        """Whether the tokenizer in this file cuts and lower-cases texts as this class does."""
        with open(path, encoding="utf-8") as f:
            found = json.load(f)
        steps = json.dumps([found["normalizer"], found["pre_tokenizer"]])
        return json.dumps(PIECES) in steps and '"Lowercase"' in steps and found["model"].get("end_of_word_suffix") == END

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        odd = {k for k, t in enumerate(texts) if any(s in t for s in self._special)}
        texts = [t if unicodedata.is_normalized("NFC", t) else unicodedata.normalize("NFC", t) for t in texts]
        # Each text ends in a space, so pieces never run across texts.
        codes = np.frombuffer((" ".join(texts) + " ").encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts])
        all_kinds, lower = characters()
        kinds, codes = all_kinds[codes], lower[codes]
        odd.update(np.searchsorted(ends, np.flatnonzero(kinds == OTHER), side="right").tolist())
        codes = np.where(kinds == SPACE, np.uint32(32), codes)

        # A piece ends where the kind changes, and after each digit.
        cut = (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
        cut &= (kinds[:-1] != SPACE) & (kinds[1:] != SPACE)
        marks = np.flatnonzero((codes == 39) & np.concatenate([[True], kinds[:-1] != SIGN]))
        left = marks
        for ending in ENDINGS:
            fits = left + len(ending) < len(codes)
            for k, char in enumerate(ending, 1):
                fits[fits] = codes[left[fits] + k] == ord(char)
            cut[left[fits]] = False
            after = left[fits] + len(ending)
            cut[after[kinds[after + 1] != SPACE]] = True
            left = left[~fits]

        gaps = np.flatnonzero(cut) + 1
        spaced = np.insert(codes, gaps, 32).tobytes().decode("utf-32-le")
        ends = ends + np.searchsorted(gaps, ends)
        found, start = [], 0
        for k, end in enumerate(ends.tolist()):
            if k in odd:
                found.append(np.array(self._slow.encode(texts[k], add_special_tokens=False).ids, np.uint32))
            else:
                found.append(self._ids[self._fast.encode_to_numpy(spaced[start:end])])
            start = end
        return found
