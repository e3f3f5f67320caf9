"""Runnable jobs over the corpus tables: one function of (session, data folder) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import bpe_stream, languages, licenses, mixing, quality, sharding, similar_texts, similar_vectors, token_counts, urls, warc
from txnrisk.llm.bpe_tables import tokenizer_file
from txnrisk.llm.texts import with_text_columns
from txnrisk.llm.words import word_counts
from txnrisk.session import materialize
from txnrisk.sources.tables import read_table


#: Hosts and paths whose verdict is fixed.
HOST_RULES = [
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
]

#: Phrases whose every place is reported, with their labels.
RIGHTS_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def archive_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back, with its digest and record type."""
    archives = warc.write_archives(read_table(spark, data_dir, "pages"), "page_id", "url", "html")
    records = warc.read_archives(archives)
    return records.select(F.col("record_key").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast("long").alias("refers_to"), "url")


def verdicts_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, "url", HOST_RULES).drop("url")


def tokens_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document for the lower-casing word vocabulary."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = token_counts.token_counts(docs, tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def encoding_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again with the byte-level vocabulary, as digests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe_stream.roundtrip_digests(docs, tokenizer_file("byte_bpe_50k.json"))


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    held_out = F.coalesce(held_out, F.lit(False))
    model = languages.fit_languages(docs, "text", "lang", ~held_out, F.xxhash64("text"))
    return languages.with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and the keep-or-drop verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.quality_report(docs)


def shards_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of equal row counts along a Hilbert curve over source, language and size."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.hilbert_shards(docs, ["source", "lang", "size"], ["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents tied by links of 90 % common 3-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return similar_texts.text_components(docs, "doc_id", "text", words=3, percent=90)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of near-duplicates of every embedding, and one embedding kept of each group."""
    return similar_vectors.vector_links(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")


def mixture_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document adds to a mixture of the sources at weights 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    sizes = with_text_columns(docs, "text", "size long", lambda column: {"size": word_counts(column)})
    sizes = materialize(sizes.withColumn("draw", mixing.draw("doc_id", "source")), "mixture-sizes")
    plan = mixing.mixture(sizes)
    taken = mixing.copies(sizes, plan, "source", F.col("draw"))
    return taken.select("doc_id", "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
                        (F.col("size") * F.col("_copies")).alias("taken"))


def licenses_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document; ``score`` is the rank of the surest detection, from 0 to 1."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = licenses.scan_licenses(docs, rules=licenses.phrase_rules(RIGHTS_PHRASES) + licenses.signature_rules())
    base = F.filter("detections", lambda d: d["fixed"])

    def labels(detections: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(detections["label"])), ",")

    surest = F.coalesce(F.array_max(F.col("detections")["rank"]), F.lit(0)) / F.lit(float(licenses.RANKS))
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(base["start"]).alias("first_word"),
                        F.array_max(base["start"]).alias("last_word"), labels(base).alias("base_labels"),
                        labels(F.col("detections")).alias("labels"), surest.alias("score"))
