"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

WORDS = "amber bridge copper delta ember forest garnet harbor island jasper kernel lantern meadow nectar orchid".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(300)) for _ in range(words))


def odd_documents(spark, texts: list[str | None]):
    """The texts with ids from 0, and columns whose names the operators use
    themselves; the last row is repeated and one row has no id."""
    rows = [(i, t, "k", 7, "x") for i, t in enumerate(texts)]
    rows += [rows[-1], (None, texts[0], "k", 7, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n long, node string")
