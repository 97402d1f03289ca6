from __future__ import annotations

import pytest

#: Invented words; nothing in these tests is real text.
WORDS = [a + b for a in ("ba", "du", "ke", "lo", "mi", "nu", "pra", "sto", "ti", "vu") for b in ("ban", "dek", "lin", "mor", "nes", "pul", "rit", "sam", "tok", "zer")]


def invented(seed: int, n: int) -> str:
    import random

    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty and very long texts, repeated rows, null columns, and columns named like the operators' own."""
    base = invented(1, 120)
    rows = [
        (0, base, "en", "a", 1), (1, base, "en", "a", 1), (2, base + " plus", "en", None, 1), (3, None, None, "b", None), (4, "", "de", "b", 0),
        (5, " \n\t ", "de", "b", 4), (6, "one two", "en", "a", 7), (7, invented(2, 60_000), "en", "a", 1), (8, invented(3, 70) + "\n" + base, None, None, 1),
        (9, "word " * 500, "en", "c", 1), (9, "word " * 500, "en", "c", 1), (None, invented(4, 30), "en", "c", 1), (10, "é 你好 🙂 <|endoftext|> don't", "en", "c", 1),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return df.selectExpr("*", "'x' as value", "1 as n", "array(1) as head", "'y' as size", "2 as copies", "3 as row")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
