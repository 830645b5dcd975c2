"""Corpus jobs over a data folder: each takes (spark, data_dir) and reads whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.chat import conversation_digests, format_conversations
from tillcast.llm.decontamination import benchmark_matches
from tillcast.llm.embedding_duplicates import near_vectors
from tillcast.llm.html_text import extract_main_text, train_tree
from tillcast.llm.near_duplicates import near_duplicates
from tillcast.llm.packing import pack_documents
from tillcast.llm.personal_data import KINDS, find_personal_data
from tillcast.llm.quality import judge_quality, train_classifier
from tillcast.llm.sharding import assign_shards
from tillcast.llm.token_alignment import align_tokens
from tillcast.llm.url_rules import judge_urls, page_aliases
from tillcast.llm.warc import archive_pages, page_id, read_archives
from tillcast.llm.whitening import whiten

#: What good documents have in the label table.
GOOD = (("quality", 1), ("toxic", 0))
#: Shards that a corpus is dealt to.
SHARDS = tuple(f"shard-{k:03d}" for k in range(128))
#: Which sites may be crawled.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by its text, its source and its language there."""
    docs = read(spark, data_dir, "documents")
    model = train_classifier(docs, read(spark, data_dir, "labels"), "doc_id", "text", GOOD)
    return judge_quality(docs, model, keep=("doc_id", "source", "lang"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its token ids."""
    pieces = pack_documents(read(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return benchmark_matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    text = extract_main_text("html", train_tree(spark))
    return read(spark, data_dir, "pages").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shard."""
    return assign_shards(read(spark, data_dir, "documents"), ["doc_id"], SHARDS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules for its address or its aliases."""
    pages = read(spark, data_dir, "pages")
    return judge_urls(pages, URL_RULES, page_aliases(pages))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    found = read(spark, data_dir, "documents").select("doc_id", find_personal_data("text").alias("found"))

    def written(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.sha2(written(F.filter("found", lambda s: s["plain"])), 256)
    return found.select("doc_id", *map(count, KINDS), plain.alias("base_sha256"), written(F.col("found")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicates(read(spark, data_dir, "documents"), shingle_words=2)


def conversation_windows(turns: DataFrame) -> DataFrame:
    """Format conversations, and say what each one's windows hold."""
    return conversation_digests(format_conversations(turns))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return near_vectors(read(spark, data_dir, "embeddings"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two vocabularies cut every document, and how usual the links between their tokens are in the corpus."""
    return align_tokens(read(spark, data_dir, "documents")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight strongest components of every embedding, whitened; a deviation too large for a long is null."""
    return whiten(read(spark, data_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as long)"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back, and say what each page's record holds."""
    records = read_archives(archive_pages(read(spark, data_dir, "pages")))
    sound = F.when(F.col("problem").isNull(), page_id("record_id")).otherwise(F.raise_error(F.col("problem")).cast("long"))
    return records.select(
        sound.alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_id("refers_to").alias("refers_to")
    )
