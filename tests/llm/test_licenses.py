"""Licence notices in made-up texts, and base phrases against a plain search."""

import random
import re

from mixlens.llm import license_index
from tests.llm.rows import documents, prose

# The usual wording of notices, as files carry it.
HEADERS = {
    "gpl-3": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by\n"
    " * the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-2": "under the terms of the GNU General Public License as published by the Free Software Foundation; version 2 of the License.",
    "lgpl-2.1": "modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either\n"
    "version 2.1 of the License",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa": "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "": "the free software foundation has published a public license, version 3, and creative people in the commons",
}


def test_usual_notices(spark):
    texts = [(i, f"{prose(i)} {text} {prose(i + 50)}") for i, text in enumerate(HEADERS.values())]
    rows = {r.doc_id: r for r in license_index.scan_licenses(documents(spark, texts)).collect()}
    assert [rows[i].labels for i in range(len(texts))] == list(HEADERS)
    assert all(rows[i].score > 0.7 for i in range(len(texts) - 1)) and rows[len(texts) - 1].score == 0


def test_phrases_match_a_plain_search(spark):
    rnd = random.Random(3)
    parts = ["under", "the", "MIT", "license", "under the mit license", "Apache License, Version 2", "cc", "by", "nc", "CC-BY-NC", "é", "version 2"]
    texts = [(i, " ".join(rnd.choices(parts, k=rnd.randrange(40)))) for i in range(300)] + [(300, None)]
    rows = {r.doc_id: r for r in license_index.scan_licenses(documents(spark, texts)).collect()}
    for i, text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        at = [(k, label) for p, label in license_index.PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        starts = [k for k, _ in at]
        expected = (len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at})))
        assert (rows[i].n_words, rows[i].n_base, rows[i].first_word, rows[i].last_word, rows[i].base_labels) == expected
        assert set(rows[i].base_labels.split(",")) <= set(rows[i].labels.split(",")) or not at
