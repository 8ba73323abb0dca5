"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the rows that the one before it kept and returns a DataFrame,
which is written as Parquet and read again, so a lost executor or a stopped run
repeats one stage at most.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mixlens.llm import byte_bpe, contamination, parity_join, personal_data, quality_rules
from mixlens.llm.storage import stored
from mixlens.sources.crm import read_table


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts that pass the quality rules."""
    return quality_rules.keep_good_texts(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One text of each group that shares four fifths of its five-word shingles."""
    return parity_join.keep_one_of_each(docs)


def clean_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts that hold no passage of ``benchmark``."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redacted_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with personal data replaced by its kind."""
    return personal_data.redact(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, checked by decoding them, with the ranks in the folder ``TOKENIZER_DIR``."""
    return byte_bpe.round_trip(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", good_texts),
    ("near duplicates", distinct_texts),
    ("benchmark decontamination", clean_texts),
    ("personal data", redacted_texts),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
