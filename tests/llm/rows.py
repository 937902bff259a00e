"""Small document tables that the tests build; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """Documents with these ids and texts, over several partitions."""
    full = [(i, t, "en", "src", len(t or "")) for i, t in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3, "n_chars")


def prose(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{int(rng.paretovariate(0.7)) % vocabulary}" for _ in range(words))


def copies(seed: int = 5, groups: int = 12) -> list[tuple[int, str]]:
    """Texts in groups: exact copies, versions with a few words changed, and passages shared by many."""
    rng = random.Random(seed)
    shared = prose(rng, 40)
    texts = []
    for g in range(groups):
        base = prose(rng, rng.choice([5, 60, 150, 300])).split()
        for _ in range(rng.choice([1, 2, 6])):
            words = list(base)
            for _ in range(rng.choice([0, 1, 2, 5])):
                words[rng.randrange(len(words))] = f"x{rng.random():.4f}"
            if g % 4 == 0:
                words[len(words) // 2 : len(words) // 2] = shared.split()
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


ODD_TEXTS = ["", None, " \n\t ", "one", "One", "one two", "é ü 中文 🙂   x", "a  b\x0bc\r\nd", "don't we'll 's  ''s x'RE 12,345  \n\n end  ", "the " * 3000, "z" * 5000]
