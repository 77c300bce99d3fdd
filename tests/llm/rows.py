"""Small document tables that the tests build, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bucket string, node string, size string"
WORDS = "the of and river stone über naïve maps green été lamp under seven ciel window paper 東京 fields".split()


def prose(seed: int, n: int) -> str:
    """Made-up prose of ``n`` words."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", "er", "ing"]) + str(rng.randrange(40)) for _ in range(n))


def table(spark, texts: dict | list):
    """Documents with the given texts, and columns whose names operators might use themselves."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, None, "s", None if t is None else len(t), "x", None, "y") for i, t in rows], SCHEMA).repartition(3)


def corpus() -> list[tuple[int | None, str | None]]:
    """Unrelated texts, exact, near and partial copies, and null, empty, tiny and repetitive texts."""
    rows = [(i, prose(i, 40 + 7 * (i % 30))) for i in range(1, 60)]
    rows += [(100 + i, rows[i][1]) for i in range(0, 20, 3)]
    rows += [(130 + i, rows[i][1].upper()) for i in range(0, 20, 5)]
    for i in range(12):
        words = rows[25][1].split()
        words[5 + 13 * i % len(words)] = f"edit{i}"
        rows.append((160 + i, " ".join(words)))
    passage = prose(999, 70)
    rows += [(200 + i, f"{prose(300 + i, 20)} {passage} {prose(400 + i, 15 + i)}") for i in range(9)]
    rows += [(250, None), (251, ""), (252, " \n\t "), (253, "one two"), (254, "one two"), (255, "ONE two"), (256, "é" * 900), (257, "ab " * 700),
             (258, prose(5000, 6000)), (259, prose(5000, 6000) + " end")]
    return rows
