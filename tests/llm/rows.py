"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

WORDS = "river stone light garden quiet morning paper window letter bridge winter apple market story cloud".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(60)) * (pick.random() < 0.5) for _ in range(n))


def documents(spark, texts: list[str | None], first: int = 10):
    """A table with the texts, and extra columns whose names operators use themselves."""
    rows = [(first + k, text, "en", f"s{k % 2}", len(text or ""), "x", k) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, body string, n int")


ODD = [None, "", " \t\n", "one", "a b c d", "Same  words\there", "same words here", "x" * 3000,
       "é ñ 😀 ▁ tail ", "\x85 \x1c odd\x0bspace", prose(1, 80), prose(1, 80), prose(2, 3000)]
