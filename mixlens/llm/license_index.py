"""Licence scan with a positional index of rare licence words.

Licence notices are templates of words, with phrases that must stand in a text.
How rare a licence word is follows from the number of documents that hold it.
The index lists, for the rarest words of each notice's mandatory phrases, the
notice and the word's place in it.  A text looks its own rare licence words up
there; where two postings of a notice agree on where it would begin, its
mandatory phrases are verified word by word.  The score is the share of the
notice that stands there, weighted by rarity.

Words are runs of letters, digits and characters outside ASCII, A-Z lower-cased.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.sources.crm import read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Licences and the usual wording of their notices; what is in brackets must stand in a text.
NOTICES = [
    ("mit", "released [under the mit license]"),
    ("mit", "[permission is hereby granted free of charge to any person obtaining a copy] of this software and associated documentation files"),
    ("apache-2", "licensed under the [apache license version 2] 0 the license you may not use this file except in compliance with the license"),
    ("gpl-2", "licensed under the [gnu general public license version 2]"),
    ("gpl-2", "licensed under the [gnu gpl version 2]"),
    ("gpl-2", "licensed under the [gnu gpl v2]"),
    ("gpl-2", "under the terms of the [gnu general public license as published by the free software foundation either version 2] of the license"),
    ("gpl-2", "under the terms of the [gnu general public license as published by the free software foundation version 2] of the license"),
    ("gpl-3", "licensed under the [gnu general public license version 3]"),
    ("gpl-3", "licensed under the [gnu gpl version 3]"),
    ("gpl-3", "licensed under the [gnu gpl v3]"),
    ("gpl-3", "under the terms of the [gnu general public license as published by the free software foundation either version 3] of the license"),
    ("gpl-3", "under the terms of the [gnu general public license as published by the free software foundation version 3] of the license"),
    ("lgpl-2.1", "under the terms of the [gnu lesser general public license as published by the free software foundation either version 2 1] of the license"),
    ("lgpl-2.1", "licensed under the [gnu lesser general public license version 2 1]"),
    ("lgpl-3", "under the terms of the [gnu lesser general public license as published by the free software foundation either version 3] of the license"),
    ("lgpl-3", "licensed under the [gnu lesser general public license version 3]"),
    ("agpl-3", "under the terms of the [gnu affero general public license as published by the free software foundation either version 3] of the license"),
    ("agpl-3", "licensed under the [gnu affero general public license version 3]"),
    ("bsd", "[redistribution and use in source and binary forms] with or without modification are permitted"),
    ("isc", "[permission to use copy modify and or distribute this software for any purpose] with or without fee is hereby granted"),
    ("isc", "[permission to use copy modify and distribute this software for any purpose] with or without fee is hereby granted"),
    ("mpl-2", "subject to the terms of the [mozilla public license v 2] 0"),
    ("mpl-2", "licensed under the [mozilla public license version 2] 0"),
    ("epl-2", "made available under the terms of the [eclipse public license 2] 0"),
    ("epl-2", "made available under the terms of the [eclipse public license v 2] 0"),
    ("unlicense", "this is [free and unencumbered software released into the public domain]"),
    ("cc-by", "licensed under a [creative commons attribution] 4 0 [international license]"),
    ("cc-by", "licensed under a [creative commons attribution] 3 0 [unported license]"),
    ("cc-by", "licensed under [cc by 4] 0"),
    ("cc-by-sa", "licensed under a [creative commons attribution sharealike] 4 0 international license"),
    ("cc-by-sa", "licensed under a [creative commons attribution share alike] 4 0 international license"),
    ("cc-by-sa", "licensed under [cc by sa] 4 0"),
    ("cc-by-nc", "licensed under a [creative commons attribution noncommercial] 4 0 international license"),
    ("cc-by-nc", "licensed under [cc by nc] 4 0"),
    ("cc-by-nd", "licensed under a [creative commons attribution noderivatives] 4 0 international license"),
    ("cc-by-nd", "licensed under [cc by nd] 4 0"),
    ("cc0", "released under [cc0 1 0 universal]"),
    ("all-rights-reserved", "[all rights reserved]"),
]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(text: Column) -> Column:
    """Lower-case words of a text; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), "")


def _literal(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


@dataclass(frozen=True)
class Notice:
    """A notice's words, and whether each is part of a mandatory phrase."""

    label: str
    words: list[str]
    needed: list[bool]

    @classmethod
    def read(cls, label: str, wording: str) -> Notice:
        words, needed, inside = [], [], False
        for word in wording.split():
            inside |= word.startswith("[")
            words.append(word.strip("[]"))
            needed.append(inside)
            inside &= not word.endswith("]")
        return cls(label, words, needed)

    def rarest(self, rarity: dict[str, float]) -> list[int]:
        """Places of the two rarest words that must stand."""
        places = [i for i, must in enumerate(self.needed) if must]
        return sorted(places, key=lambda i: (self.words[:i].count(self.words[i]) > 0, -rarity[self.words[i]], i))[:2]


def word_rarity(words: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of licence words over all rows of ``words`` (an array column of that name)."""
    held = words.select(F.explode(F.array_intersect("words", _literal(vocabulary))).alias("word"))
    # One row for each licence word at most.
    holders = {row["word"]: row["count"] for row in held.groupBy("word").count().collect()}
    total = words.count()
    return {w: math.log((total + 1) / (holders.get(w, 0) + 1)) + 1 for w in vocabulary}


def _postings(notices: list[Notice], rarity: dict[str, float]) -> dict[str, list[tuple[int, int]]]:
    """For each rare word, the notices that are found by it and its place in them."""
    found: dict[str, list[tuple[int, int]]] = {}
    for number, notice in enumerate(notices):
        for at in notice.rarest(rarity):
            found.setdefault(notice.words[at], []).append((number, at))
    return found


def _candidates(words: Column, postings: dict[str, list[tuple[int, int]]]) -> Column:
    """Notice and start wherever both rare words of the notice stand as far apart as in it."""
    listed = [F.array(*[F.struct(F.lit(n).alias("notice"), F.lit(at).alias("at")) for n, at in places]) for places in postings.values()]
    index = F.create_map(*[x for pair in zip(map(F.lit, postings), listed, strict=True) for x in pair])
    places = F.filter(F.transform(words, lambda w, i: F.when(w.isin(*postings), i)), lambda i: i.isNotNull())
    begins = F.flatten(
        F.transform(
            places,
            lambda i: F.transform(index[F.get(words, i)], lambda p: F.struct(p["notice"].alias("notice"), (i - p["at"]).alias("start"))),
        )
    )
    # Equal pairs, one for each of the two words, are neighbours once sorted.
    return F.transform(
        F.array(F.array_sort(begins)), lambda found: F.filter(found, lambda c, i: (i > 0) & c.eqNullSafe(F.get(found, i - 1)))
    )[0]


def _verified(words: Column, candidates: Column, notices: list[Notice], rarity: dict[str, float]) -> Column:
    """Candidates whose mandatory phrases all stand: ``notice``, ``start`` and ``score``."""
    table = F.array(
        *[
            F.struct(
                F.split(F.lit(" ".join(n.words)), " ").alias("words"),
                F.split(F.lit(" ".join(str(rarity[w]) for w in n.words)), " ").cast("array<double>").alias("weights"),
                F.split(F.lit(" ".join(str(i) for i, must in enumerate(n.needed) if must)), " ").cast("array<int>").alias("needed"),
            )
            for n in notices
        ]
    )
    of = lambda c: F.get(table, c["notice"])
    stands = lambda c: F.forall(of(c)["needed"], lambda i: F.get(words, c["start"] + i).eqNullSafe(F.get(of(c)["words"], i)))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    held = lambda c: F.transform(
        of(c)["words"], lambda w, i: F.when(F.get(words, c["start"] + i) == w, F.get(of(c)["weights"], i)).otherwise(0.0)
    )
    return F.transform(
        F.filter(candidates, stands),
        lambda c: F.struct(c["notice"].alias("notice"), c["start"].alias("start"), (total(held(c)) / total(of(c)["weights"])).alias("score")),
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences that the texts of ``docs`` (``doc_id``, ``text``) name.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_base`` (places
    of phrases that name a licence), ``first_word`` and ``last_word`` (smallest
    and largest start of such a place, null without one), ``base_labels``,
    ``labels`` (those of notices too) and ``score`` (0 to 1: how much of the
    best notice is there).  Null texts have no words; repeated rows get equal
    results; other columns are ignored.
    """
    rows = docs.select("doc_id", text_words(F.col("text")).alias("words"))
    notices = [Notice.read(label, f"[{phrase}]") for phrase, label in PHRASES.items()]
    notices += [Notice.read(label, wording) for label, wording in NOTICES]
    rarity = word_rarity(rows, sorted({w for n in notices for w in n.words}))
    # A text without the rarest word of every notice names no licence.
    marks = sorted({n.words[n.rarest(rarity)[0]] for n in notices})
    words = F.col("words")
    found = _verified(words, _candidates(words, _postings(notices, rarity)), notices, rarity)
    rows = rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.when(F.arrays_overlap("words", _literal(marks)), found).alias("found"),
    )
    label = lambda c: F.get(_literal([n.label for n in notices]), c["notice"])
    joined = lambda x: F.coalesce(F.array_join(F.sort_array(F.array_distinct(F.transform(x, label))), ","), F.lit(""))
    rows = rows.withColumn("base", F.filter("found", lambda c: c["notice"] < len(PHRASES)))
    return rows.select(
        "doc_id",
        "n_words",
        F.coalesce(F.size("base"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        joined(F.col("base")).alias("base_labels"),
        joined(F.col("found")).alias("labels"),
        F.least(F.coalesce(F.array_max("found.score"), F.lit(0.0)), F.lit(1.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
