"""Every operator returns a row for each odd row, and works on empty tables."""

import os

import pytest
from pyspark.sql import functions as F

from mixlens.llm import (
    byte_bpe,
    contamination,
    entropy_model,
    host_reputation,
    language_id,
    license_index,
    parity_join,
    personal_data,
    quality_model,
    quality_rules,
)
from tests.llm.rows import documents, odd_texts


def ranks() -> bytes:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_bpe.read_ranks(os.path.join(folder, byte_bpe.RANK_FILE))


def items(spark):
    return spark.createDataFrame([("a", "é"), (None, "the river"), ("b", None)], "item_id string, text string")


OPERATORS = {
    "quality rules": lambda spark, docs: quality_rules.judged(docs),
    "near copies": lambda spark, docs: parity_join.near_duplicates(docs),
    "licences": lambda spark, docs: license_index.scan_licenses(docs),
    "personal data": lambda spark, docs: personal_data.redact(docs),
    "contamination": lambda spark, docs: contamination.find_contamination(docs, items(spark), ["doc_id"]),
    "languages": lambda spark, docs: language_id.identify_languages(docs, language_id.learn_languages(docs)),
    "quality model": lambda spark, docs: quality_model.score_quality(
        docs, quality_model.learn_quality(docs.withColumn("label", F.col("doc_id") % 2))
    ),
    "language model": lambda spark, docs: entropy_model.score_texts(docs, entropy_model.learn_language(docs, rounds=1)),
    "tokens": lambda spark, docs: byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks(), ["doc_id"]), ranks()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_odd_row(spark, name):
    docs = documents(spark, odd_texts())
    assert len(OPERATORS[name](spark, docs).collect()) == docs.count()


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark, documents(spark, [])).collect() == []


def test_filters_keep_the_columns(spark):
    docs = documents(spark, odd_texts())
    kept = quality_rules.keep_good_texts(docs), parity_join.keep_one_of_each(docs), contamination.drop_contaminated(docs, items(spark))
    for rows in kept:
        assert rows.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept[1].collect()) == [0, 1, 2, 3, 4, 7, 8, 9, 10]
    assert 10 not in {r.doc_id for r in kept[2].collect()}


def test_odd_urls(spark):
    pages = [(1, None), (2, "no address"), (3, "http://"), (4, "HTTP://WWW.Example.COM/en/x?y"), (4, "http://a.net/es/#z"), (5, "http://a.net/es")]
    rows = host_reputation.judge_urls(spark.createDataFrame(pages, "page_id int, url string")).collect()
    found = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in rows if r.rule)
    assert found == [(4, "a.net", "/es/", "net/es/", "block"), (4, "www.example.com", "/en/x", "www.example.com/en/", "allow")]
    assert len(rows) == len(pages)
    assert host_reputation.judge_urls(spark.createDataFrame([], "page_id int, url string")).collect() == []
