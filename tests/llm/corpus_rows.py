"""Small invented documents for tests, with odd rows among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"
WORDS = "river stone garden window letter market winter doctor simple bridge yellow travel".split()


def sentence(seed: int, length: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ed", "er"]) for _ in range(length))


def documents(spark, texts, first: int = 1):
    rows = [(first + i, t, "en", f"s{i % 3}", len(t or ""), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", "   \n", "a", "ß é", "\U0001f600" * 5, "x" * 70_000, "word " * 9_000]
