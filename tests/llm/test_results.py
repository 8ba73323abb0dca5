"""Operators against brute-force versions, round trips and held-out accuracy; all rows are made up."""

import hashlib
import os
import random

import numpy as np
import pytest

import corpus_pipeline

from mixlens.llm import byte_bpe, contamination, host_reputation, language_id, license_index, parity_join, personal_data, quality_model, quality_rules
from mixlens.sources.crm import read_table
from tests.llm.rows import WORDS, documents, prose


def test_near_copies_match_all_pairs(spark):
    rnd = random.Random(5)
    texts = []
    for group in range(12):
        words = prose(group, size=rnd.choice([6, 30, 90])).split()
        for _ in range(12):
            changed = list(words)
            for _ in range(rnd.randint(0, 4)):
                changed[rnd.randrange(len(changed))] = rnd.choice(WORDS["en"])
            texts.append((len(texts), " ".join(changed)))
    sets = {i: {tuple(w[k : k + 3]) for k in range(len(w) - 2)} for i, t in texts for w in [t.split()]}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and group[a] != group[b] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = parity_join.near_duplicates(documents(spark, texts), width=3, percent=80).collect()
    assert {r.doc_id: r.component_id for r in found} == group


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_have_a_key_in_common(percent):
    rnd = np.random.default_rng(percent)
    draw = lambda n: rnd.integers(0, 1 << parity_join.HASH_BITS, n, dtype=np.uint64)
    for _ in range(3000):
        shared = draw(int(np.exp(rnd.uniform(1.5, 7))))
        # As many differences as a link allows, split at random between both sets.
        apart = len(shared) * (100 - percent) // percent
        ours = rnd.integers(0, apart + 1)
        a, b = (np.unique(np.concatenate([shared, draw(n)])) for n in (ours, apart - ours))
        if apart:
            assert np.intersect1d(parity_join.join_keys(a, percent), parity_join.join_keys(b, percent)).size


def test_repeated_windows_and_lines(spark):
    texts = [(1, "a b c d e f a b c d e"), (2, "one\none\n\n\ntwo"), (3, "w " * 40), (4, prose(1))]
    rows = {r.doc_id: r for r in quality_rules.text_counts(documents(spark, texts).select("doc_id", "text")).collect()}
    assert [rows[i].n_repeat_words for i in (1, 2, 3)] == [10, 0, 40]
    assert rows[2].n_dup_lines == 1


def test_junk_does_not_shape_the_references(spark):
    # Made-up word lists and a made-up telephone and card number.
    def listed(seed, size, gap):
        rnd = random.Random(seed)
        return gap.join("".join(rnd.choices("aeinorst", k=6)) for _ in range(size))

    good = [(i, prose(i, size=200)) for i in range(30)]
    cut_up = [(100 + i, listed(i, 300, " | ")) for i in range(12)]
    plain = [(200, listed(99, 900, " "))]
    numbers = [(300, prose(7, size=50) + " call +1 (487) 555-0109 or 4736962573099581")]
    rows = quality_rules.judged(documents(spark, good + cut_up + plain + numbers).select("doc_id", "text", "lang")).collect()
    assert not any(r.base_failed for r in rows)
    assert {r.doc_id for r in rows if r.kept} == {i for i, _ in good + numbers}


def test_hosts_are_judged_by_their_pages(spark):
    # Made-up pages: one host repeats itself, its neighbour under the same suffix has prose.
    page = lambda text: f'<html lang="en"><head><title>x</title></head><body><nav>menu</nav><p>{text}</p></body></html>'
    pages = [(i, f"http://good.net/en/{i}", page(prose(i))) for i in range(30)]
    pages += [(100 + i, f"http://bad.org/en/{i}", page("buy this now " * 40)) for i in range(30)]
    pages += [(200, "http://good.net/es/1", page(prose(200))), (201, "http://fine.org/1", page(prose(201)))]
    pages += [(300 + i, f"http://fine.org/en/{i}", page(prose(i + 300))) for i in range(30)]
    rows = host_reputation.judge_urls(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()
    assert {(r.host, r.rule, r.verdict) for r in rows} == {
        ("good.net", None, "allow"),
        ("good.net", "net/es/", "block"),
        ("bad.org", None, "block"),
        ("fine.org", None, "allow"),
    }


def test_licences(spark):
    texts = [
        (1, "Released under the MIT License. Under the MIT license!"),
        (2, "under the mit licenses"),
        (3, "This work is licensed under the GNU General Public License, version 3."),
        (4, "the license of the apache people"),
    ]
    rows = {r.doc_id: r for r in license_index.scan_licenses(documents(spark, texts)).collect()}
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].labels) == (2, 1, 5, "mit")
    assert [rows[i].labels for i in (2, 3, 4)] == ["", "gpl-3", ""]


def test_personal_data_spans(spark):
    # Invented addresses and numbers in reserved ranges.
    text = "é mail a.b@mail.example.com or +1 (555) 555-0100, host 192.0.2.7 not 300.1.1.1; card 4111 1111 1111 1111."
    rows = spark.createDataFrame([(1, text), (2, 'token = "' + "0a1b2c3d4e" * 4 + '"'), (3, "in 2021 about 120 people")], "doc_id int, text string")
    spans = {r.doc_id: [(text[s.start : s.end] if r.doc_id == 1 else "", s["rank"]) for s in r._spans] for r in personal_data.find_personal_data(rows).collect()}
    assert spans[1] == [("a.b@mail.example.com", 0), ("+1 (555) 555-0100", 3), ("192.0.2.7", 1), ("4111 1111 1111 1111", 2)]
    assert [rank for _, rank in spans[2]] == [personal_data.KINDS.index("secret")] and spans[3] == []
    clean = {r.doc_id: r.text for r in personal_data.redact(rows).collect()}
    assert clean[1] == "é mail [email] or [phone], host [ip] not 300.1.1.1; card [card]."
    assert clean[2] == 'token = "[secret]"'


def test_benchmark_places_in_the_original(spark, monkeypatch):
    monkeypatch.setattr(contamination, "AUTOMATON_CHARS", 40)  # several automata
    items = spark.createDataFrame([("a", prose(1, size=14)), ("b", "Blue, moon"), ("c", prose(2, size=30))], "item_id string, text string")
    text = f"é {prose(3)} {prose(1, size=14).upper().replace(' ', ' - ')} end blue MOON"
    row = contamination.find_contamination(documents(spark, [(1, text)]), items, ["doc_id"]).first().found
    assert list(row["items"]) == ["a", "b"] and sum(w.end - w.start for w in row.words) == 16
    assert text[row.places[-1].start : row.places[-1].end] == "blue MOON"


def test_pieces_encode_like_the_whole():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    rnd = random.Random(1)
    for _ in range(300):
        text = "".join(rnd.choice(["ab", " ", "  ", "\n", "'re", "'", "9", "!", "é"]) for _ in range(60))
        assert np.array_equal(byte_bpe.encode(text, ranks, rnd.randint(1, 9)), byte_bpe.encode(text, ranks))


def test_models_on_held_out_texts(spark):
    texts = [(i, prose(i, "en" if i % 2 else "de", 30), "en" if i % 2 else "de") for i in range(400)]
    rows = spark.createDataFrame([(i, t.replace(" ", " ### ") if i % 4 < 2 else t, lang, int(i % 4 > 1)) for i, t, lang in texts], "doc_id int, text string, lang string, label int")
    learned, rest = rows.filter("doc_id < 300"), rows.filter("doc_id >= 300")
    langs = language_id.identify_languages(rest, language_id.learn_languages(learned)).collect()
    assert all(r.lang_pred == ("en" if r.doc_id % 2 else "de") for r in langs)
    scores = quality_model.score_quality(rest, quality_model.learn_quality(learned)).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 > 1) for r in scores]) > 0.9


def test_digests_and_pieces_of_ordinary_texts(spark, data_root):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").collect()}
    assert sum(len(byte_bpe.pieces(t)) > 1 for t in texts.values()) > 20
    encoding = byte_bpe._encoding(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)))
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for row in byte_bpe.document_tokens(spark, folder).collect():
        ids = encoding.encode_ordinary(texts[row.doc_id])
        assert (row.n_tokens, row.ids_sha256) == (len(ids), digest(np.array(ids, "<u4").tobytes()))
        assert row.decoded_sha256 == digest(texts[row.doc_id].encode())


def test_pipeline_keeps_one_clean_copy_and_redacts_it(spark, scratch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    # Made-up documents: prose with an address and its near copy, junk, a benchmark passage and a blank text.
    mail = prose(1, size=200) + " write to a.b@mail.example.com today"
    texts = [(1, mail), (2, mail + " again"), (3, "buy this now " * 50), (4, prose(4, size=100) + " " + prose(9, size=40)), (5, ""), (6, None)]
    texts += [(10 + i, prose(10 + i, size=200)) for i in range(20)]
    rows = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in texts], "doc_id long, text string, lang string, source string, n_chars long")
    rows.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("a", prose(9, size=40))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    encoding = byte_bpe._encoding(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)))
    found = {r.doc_id: encoding.decode(np.frombuffer(r.ids, "<u4").tolist()) for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) == {1, *range(10, 30)}
    assert found[1] == mail.replace("a.b@mail.example.com", "[email]")
