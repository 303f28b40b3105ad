"""Small invented documents for the tests, odd ones included."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, source string, id string, key string, part int, n_lines long"


def texts(seed: int = 3, n: int = 120) -> dict[int, str | None]:
    """Texts made up for the tests: shared lines, copies, edits, blanks, nulls, long and non-ASCII ones."""
    pick = random.Random(seed)
    words = ["harbour", "Æther", "river", "stone", "naïve", "light", "quiet", "ÉTÉ", "moss", "#tag",
             "glass", "winter", "of", "the", "and", "copper", "7", "façade", "lantern", "orchard"]
    line = lambda n: " ".join(pick.choice(words) for _ in range(n))
    shared = [line(9) for _ in range(6)]
    made: dict[int, str | None] = {}
    for doc in range(n):
        body = [line(pick.randint(1, 30)) for _ in range(pick.randint(1, 6))]
        if pick.random() < 0.5:
            body.insert(pick.randint(0, len(body)), pick.choice(["", "  ", "\t"]) + pick.choice(shared))
        made[doc] = "\n".join(body)
    for doc in range(0, n // 4, 3):
        made[n + doc] = made[doc]
        made[2 * n + doc] = (made[doc] or "") + " moss"
    made |= {5000: None, 5001: "", 5002: " \t\n ", 5003: "x", 5004: line(40_000),
             5005: "\n".join([shared[0].upper()] * 4), 5006: "a " * 3000, 5007: "é" * 25}
    return made


def documents(spark, made: dict[int, str | None] | None = None):
    """The texts as a table with columns whose names operators use inside."""
    rows = [(doc, text, None, "x", "y", 0, 7) for doc, text in (made or texts()).items()]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5)
