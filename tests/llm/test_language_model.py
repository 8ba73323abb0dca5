"""Language-model scores against plain-Python frequencies, and on texts held out; all texts are made up."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from mixlens.llm import entropy_model
from tests.llm.rows import documents


def sentence(seed: int, size: int = 60) -> str:
    """Words of which each mostly settles the next."""
    rnd, at, words = random.Random(seed), 0, []
    for _ in range(size):
        at = (at * 7 + 3) % 2000 if rnd.random() < 0.8 else rnd.randrange(2000)
        words.append(f"w{at}")
    return " ".join(words)


def test_frequencies_and_context(spark, monkeypatch):
    monkeypatch.setattr(entropy_model, "FREQUENT", 300)  # most words are looked up by the join
    learned = [(i, sentence(i)) for i in range(800)] + [(9000, None), (9001, "")]
    asked = [(i, sentence(i)) for i in range(1000, 1040)] + [(1, None), (2, "W3 new-word x w3")]
    counts = Counter(w for _, t in learned for w in [*(t or "").lower().split(" "), None] if w != "")
    total, distinct = sum(counts.values()), len(counts)
    model = entropy_model.learn_language(documents(spark, learned))
    assert (model.vocabulary.total, model.vocabulary.distinct) == (total, distinct)
    rows = {r.doc_id: r for r in entropy_model.score_texts(documents(spark, asked), model).collect()}
    for i, text in asked:
        tokens = [*[w for w in (text or "").lower().split(" ") if w], None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(tokens), sum(w in counts for w in tokens))
        assert rows[i].base_score == pytest.approx(base)
    # Words of every frequency are foreseen from the ones before them.
    gain = sum(rows[i].score - rows[i].base_score for i in range(1000, 1040)) / (40 * 61)
    assert gain > 0.8


def test_classes_after_a_context_add_up_to_one():
    rnd = np.random.default_rng(1)
    tables = [rnd.normal(size=1 << 12).astype(np.float32) for _ in entropy_model.FEATURES]
    weights = entropy_model.Weights(rnd.uniform(0.1, 9, entropy_model.CLASSES), 12, tables)
    classes = np.arange(entropy_model.CLASSES, dtype=np.uint64) << np.uint64(64 - entropy_model.SPLITS)
    context = [np.full(len(classes), x, np.uint64) for x in (5, 6, 7)]
    assert (10 ** weights.log10(classes, context) * weights.sizes).sum() == pytest.approx(1, abs=1e-4)


def test_training_sends_its_sums_in_few_rows():
    bits, splits = 14, entropy_model.SPLITS
    weights = entropy_model.Weights(np.random.default_rng(2).uniform(0.1, 9, entropy_model.CLASSES), bits, [])
    texts = [sentence(i) for i in range(400)]
    halves = [pa.RecordBatch.from_pydict({"text": texts[at : at + 200]}) for at in (0, 200)]
    sent = [batch for half in halves for batch in entropy_model._followers(weights)(iter([half]))]
    assert sum(batch.num_rows for batch in sent) <= 2 * (1 << bits) // entropy_model.PART
    moved = np.zeros(((1 << bits) // entropy_model.PART, entropy_model.PART), np.float32)
    for batch in entropy_model._steps(iter(sent)):
        moved[batch["part"][0].as_py()] = np.frombuffer(batch["steps"][0].as_py(), np.float32)

    # The same from single counts of every weight.
    tokens = [[*text.split(" "), None] for text in texts]
    hashes, counts = entropy_model._tokens(np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *map(len, texts)]))
    assert len(hashes) == sum(map(len, tokens))
    before = entropy_model._features(hashes, counts)[0]
    lower, upper, expected = Counter(), Counter(), Counter()
    for _, places, up, odds in weights.splits(hashes, [before]):
        for at, led, x in zip(places[0].tolist(), up.tolist(), odds.tolist(), strict=True):
            (upper if led else lower)[at] += 1
            expected[at] += 1 / (1 + math.exp(-x))
    assert sum(lower.values()) + sum(upper.values()) == splits * len(hashes)
    for at, found in enumerate(moved.ravel().tolist()):
        seen = lower[at] + upper[at]
        step = math.log((upper[at] + 1) / (expected[at] + 1)) - math.log((lower[at] + 1) / (seen - expected[at] + 1))
        assert found == pytest.approx(step, abs=1e-4)
