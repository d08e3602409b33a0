"""Test documents. All texts here, including the deliberately malformed ones, are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dwellrank.session import inline_rows

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "score",
    "words",
    "label",
    "digest",
    "node",
    "length",
    "count",
    "ids",
    "start",
    "a.b",
)

LONG_TEXT = " ".join(f"w{n * n % 9973}" for n in range(30_000))
EDGE_CASE_ROWS = [
    (-7, None),
    (-6, ""),
    (-5, " \t\r\n\x0b\x0c"),
    (-4, "one"),
    (-4, "the same id, another text"),
    (-3, "a row that comes three times"),
    (-3, "a row that comes three times"),
    (-3, "a row that comes three times"),
    (
        -2,
        "É é e\u0301 İ ΟΔΟΣ 😀\u00a0x\u2003y\x1cz\x00 it's `quoted` <|endoftext|> 12.5%",
    ),
    (None, "a text without an id"),
    (None, "one"),
    (None, None),
    (2**62, LONG_TEXT),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame coalesced to three partitions, with ``CONFLICTING_COLUMNS`` added."""
    docs = inline_rows(spark, "doc_id long, text string", list(rows)).coalesce(3)
    return docs.select(
        "*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def expected_passthrough_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Append the extra column values from ``documents``, which a filter must pass through unchanged."""
    return [(*row, *["theirs"] * len(CONFLICTING_COLUMNS)) for row in rows]


def random_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate nonsense words, with each short word far more frequent than any long one."""
    syllables = "ba de fi go hu ka le mi no pu ra se".split()
    return [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 4])))
        for _ in range(n_words)
    ]


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(
        pattern,
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        ),
    )
