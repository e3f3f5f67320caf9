"""From raw documents to training tokens: filter, identify, de-duplicate, mix, encode.

Every stage takes the documents that the stage before it kept and returns a
DataFrame; all but the last keep the columns of the documents. Each result is
written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import bpe_stream, languages, mixing, quality, similar_texts
from txnrisk.llm.bpe_tables import tokenizer_file
from txnrisk.session import materialize
from txnrisk.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short texts and texts that mostly repeat themselves or hold symbols."""
    return quality.keep_good_texts(docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in none of the languages that the labels teach."""
    model = languages.fit_languages(docs, "text", "lang", F.lit(True), F.xxhash64("text"))
    return languages.keep_known_languages(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one text of each group tied by 80 % common 5-word shingles."""
    return similar_texts.one_text_of_each(docs, "doc_id", "text")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mixed_documents(docs, "doc_id", "source", "text")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with digests of the ids and of the text decoded from them."""
    return bpe_stream.roundtrip_digests(docs, tokenizer_file("byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("quality rules", keep_good_texts),
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the result of the last."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
