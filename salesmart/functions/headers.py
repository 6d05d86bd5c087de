"""The sheet header rule: display header text to column name.

In order: strip leading and trailing white space, lower-case, replace each
single space with '_', delete '(' and ')'. Nothing else changes: '%' stays,
two spaces give '__' and other characters pass through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at either end: Python's str.isspace() set.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)


def normalize_header(text: str) -> str:
    """Column name for one header text."""
    return text.strip().lower().replace(" ", "_").replace("(", "").replace(")", "")


def normalize_header_col(c: str | Column) -> Column:
    """The same rule as a Spark expression, for headers held in a DataFrame."""
    col = F.col(c) if isinstance(c, str) else c
    stripped = F.regexp_replace(
        col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", ""
    )
    return F.translate(F.replace(F.lower(stripped), F.lit(" "), F.lit("_")), "()", "")


def colliding(names: list[str]) -> set[str]:
    """Names produced by more than one header."""
    seen: set[str] = set()
    dup: set[str] = set()
    for n in names:
        (dup if n in seen else seen).add(n)
    return dup
