"""Small document tables that the tests build; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = {
    "en": "the of and to in a is that it for on was river stone market garden window letter morning evening".split(),
    "de": "der die und den von zu das mit sich des auf ist Fluss Stein Markt Garten Fenster Brief Morgen Abend".split(),
}


def prose(seed: int, lang: str = "en", size: int = 120) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS[lang]) + rnd.choice(["", "", "s", "er", "ing"]) for _ in range(size))


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    """``doc_id``, ``text``, ``lang``, and columns whose names operators use themselves."""
    rows = spark.createDataFrame(texts, "doc_id bigint, text string")
    clashing = ["row", "found", "n_words", "score", "_spans", "_text", "_row", "words", "key", "id", "kept", "hash"]
    return rows.withColumns({"lang": F.lit("en"), **{c: F.lit(7) for c in clashing}})


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null and blank texts, a null id, repeated rows, equal texts, one very long text and one endless word."""
    long = " ".join(prose(i) for i in range(400))
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, prose(4)),
        (4, prose(4)),
        (5, prose(4)),
        (None, prose(6)),
        (7, long),
        (8, "x" * 200_000),
        (9, "1" * 50_000),
        (10, "é 🙂 ß"),
    ]
