"""The prefix trie equals one built conversation by conversation; all turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from mixlens.llm import prefix_trie
from mixlens.llm.prefix_trie import prefix_trie as build

SCHEMA = "conv_id long, turn long, role string, text string, depth string, prefix int"


def plain_trie(turns, further=()):
    """Nodes of the trie from (conv_id, turn, role, text) rows, worked out one by one."""
    convs = {c: [] for c in further}
    for c, turn, role, text in turns:
        convs.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in convs.items()}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    inner = {node[:-1] for node in members if node}
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if paths[c] == node)
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(n not in inner for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def _made_up_turns(seed, convs=60):
    rnd = random.Random(seed)
    for c in range(convs):
        for turn in range(rnd.randint(1, 7)):
            text = rnd.choice(["yes", "no thanks", "tell me more please"]) if turn < 4 else f"turn {rnd.random()}"
            yield c, turn, rnd.choice(["user", "user", "user", "assistant"]), text


def _frame(spark, turns):
    return spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA)


@pytest.mark.parametrize("most_cells", [1 << 26, 1 << 3])
def test_matches_a_plain_trie(spark, monkeypatch, most_cells):
    # Few cells make most prefixes look shared; small blocks split every conversation.
    monkeypatch.setattr(prefix_trie, "MOST_CELLS", most_cells)
    monkeypatch.setattr(prefix_trie, "BLOCK", 2)
    monkeypatch.setattr(prefix_trie, "ENDS", 5)
    turns = list(_made_up_turns(4)) + [(100, 0, "user", "yes")] + [(c, t, "user", "same") for c in range(200, 230) for t in range(3)]
    further = [1, 300, 301]
    got = build(_frame(spark, turns), spark.createDataFrame([(c,) for c in further], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(turns, further)


def test_odd_turns(spark):
    long = "word " * 50_000
    turns = [(1, None, None, None), (1, 0, "user", long), (2, 0, "", ""), (2, 1, "user", long), (3, 5, "user", "hi"), (3, 5, "user", "hi")]
    got = build(_frame(spark, turns + [(None, 0, "user", "lost")]))
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(turns)


def test_no_conversations(spark):
    assert build(_frame(spark, [])).collect() == []
