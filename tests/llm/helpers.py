"""Made-up documents for the text operators, odd rows included."""

from __future__ import annotations

import random

# Extra columns carry names that the operators use for their own columns.
SCHEMA = "doc_id long, text string, lang string, kept string, row int, print string, spans int, length double"


def documents(spark, rows):
    """A documents table from (doc_id, text) or (doc_id, text, lang)."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else None, "x", 1, "y", 2, 0.5) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def prose(seed: int, words: int) -> str:
    """Text of invented words."""
    draw = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ré", "tun", "es", "o", "bra", "süd", "n"]
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Null and empty texts, repeated rows and ids, a missing id, and a long text."""
    text = prose(1, 300)
    return [
        (1, None), (2, ""), (3, "   \n\t"), (4, text), (4, text), (4, prose(2, 40)), (None, text), (None, None),
        (5, text + " " + prose(3, 5)), (6, prose(4, 4)), (7, prose(5, 20_000)), (8, "word"), (9, "\U0001F600é" * 30),
    ]
