"""Cutting the text of sheet rows into cells, all cells of a text at once.

Only plain cells are cut: an empty one, or one with a single text or number and
no formula. Their tags follow each other in few ways, which is checked for the
whole text, so that a text with anything else is told apart and can be parsed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Each tag that plain rows have, by its first two characters, and the tags that may follow it.
_FOLLOWING = {
    "ro": ("c ", "/r"),
    "c ": ("v>", "is", "/c"),
    "v>": ("/v",),
    "/v": ("/c",),
    "is": ("t>", "t "),
    "t>": ("/t",),
    "t ": ("/t",),
    "/t": ("/i",),
    "/i": ("/c",),
    "/c": ("c ", "/r"),
    "/r": ("ro",),
    "c/": ("c ", "/r"),  # stands for an empty cell, written as one tag
}
_TAGS = list(_FOLLOWING)
_ROW, _CELL, _VALUE, _TEXT, _SPACED_TEXT, _EMPTY = map(_TAGS.index, ("ro", "c ", "v>", "t>", "t ", "c/"))
_UNKNOWN = len(_TAGS)
_TAG_OF = np.full(1 << 16, _UNKNOWN, np.uint8)  # by both characters, the first in the low byte
_MISPLACED = bytearray(b"x" * 256)  # by a tag and 16 times the one before it
for _tag, _next in _FOLLOWING.items():
    if _tag != "c/":
        _TAG_OF[ord(_tag[0]) | ord(_tag[1]) << 8] = _TAGS.index(_tag)
    for _name in _next + ("c/",) * ("c " in _next):
        _MISPLACED[_TAGS.index(_tag) << 4 | _TAGS.index(_name)] = ord(" ")
_MISPLACED = bytes(_MISPLACED)


class PlainCells(NamedTuple):
    """The cells with a text: row and column, from 0, and a number for their other attributes."""

    rows: int
    row: np.ndarray
    column: np.ndarray
    kind: np.ndarray
    kinds: list[str]
    pieces: pa.StringArray  # every second one is a cell's text

    def texts(self, cells: np.ndarray) -> pa.StringArray:
        return self.pieces.take(pa.array(2 * cells))


def _pieces(text: bytes, begins: np.ndarray, ends: np.ndarray) -> pa.StringArray:
    """The text from each begin to its end, and between them what lies between."""
    bounds = np.stack([begins, ends], 1).astype(np.int32).ravel()
    return pa.StringArray.from_buffers(max(len(bounds) - 1, 0), pa.py_buffer(bounds), pa.py_buffer(text))


def cut_cells(text: bytes) -> PlainCells | None:
    """The cells of whole rows, the last without its end tag; None if they aren't all plain."""
    if b"&#" in text:
        return None
    text = text.replace(b"\r\n", b"\n").replace(b"\r", b"\n") + b"</row>"
    if not text.isascii():
        text.decode()  # refuses what isn't UTF-8
    data = np.frombuffer(text, np.uint8)
    opens, closes = np.flatnonzero(data == ord("<")), np.flatnonzero(data == ord(">"))
    if len(opens) != len(closes) or (opens > closes).any() or (closes[:-1] > opens[1:]).any():
        return None
    pairs = np.ndarray(len(text) - 1, "<u2", text, strides=(1,))  # each character with the next
    tags = _TAG_OF[pairs[opens + 1]]
    single = data[closes - 1] == ord("/")
    tags[single] = np.where(tags[single] == _CELL, _EMPTY, _UNKNOWN)
    if tags[0] != _ROW or b"x" in (tags[:-1] << 4 | tags[1:]).tobytes().translate(_MISPLACED):
        return None

    held = np.flatnonzero((tags == _VALUE) | (tags == _TEXT) | (tags == _SPACED_TEXT))
    held = held[opens[held + 1] > closes[held] + 1]
    cell = held - np.where(tags[held] == _VALUE, 1, 2)
    at = opens[cell]
    if not ((data[at + 3] == ord("r")) & (data[at + 4] == ord("=")) & (data[at + 5] == ord('"'))).all():
        return None
    column, after = np.zeros(len(at), np.int64), at + 6
    more = np.ones(len(at), bool)
    for _ in range(3):
        letter = data[after]
        more &= letter >= ord("A")
        column = np.where(more, column * 26 + letter - 64, column)
        after += more
    while (digit := (data[after] >= ord("0")) & (data[after] <= ord("9"))).any():
        after += digit
    if len(at) == 0 or (data[after] != ord('"')).any():
        return None
    after += 1
    attributes = _pieces(text, after, closes[cell])
    kinds = attributes.take(pa.array(np.arange(0, len(attributes), 2))).dictionary_encode()
    return PlainCells(
        rows=int((tags == _ROW).sum()),
        row=np.cumsum(tags == _ROW)[cell] - 1,
        column=column - 1,
        kind=kinds.indices.to_numpy(),
        kinds=kinds.dictionary.to_pylist(),
        pieces=_pieces(text, closes[held] + 1, opens[held + 1]),
    )
