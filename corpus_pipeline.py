"""From raw documents to training sequences, in stages that each write their result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.decontamination import benchmark_matches
from tillcast.llm.near_duplicates import near_duplicates
from tillcast.llm.packing import pack_documents
from tillcast.llm.personal_data import redact_personal_data
from tillcast.llm.quality import judge_quality, train_classifier
from tillcast.llm.queries import GOOD, read
from tillcast.session import cut_lineage, fresh_path

#: Rows and bytes handed to Python at once: documents can be long, and a task holds several copies of a batch.
BATCH_ROWS, BATCH_BYTES = 2_000, 8 << 20
#: The column that tells rows apart between stages. Documents that come with one of this name lose it.
ROW = "corpus_row_id"


def bound_batches(spark: SparkSession) -> None:
    """Keep the memory of Python tasks low for the rest of the session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Give each row a number of its own, as document ids may be missing or repeated; rows that were written with one keep it."""
    return docs if ROW in docs.columns else cut_lineage(docs.withColumn(ROW, F.monotonically_increasing_id()))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, and number the rows for the stages that compare them.

    Null and empty texts are judged as texts without words, and every repeated row is judged. All columns stay as they are.
    """
    bound_batches(spark)
    docs = docs.drop(ROW)
    model = train_classifier(docs, read(spark, data_dir, "labels"), "doc_id", "text", GOOD)
    # As one column, so that the verdict's columns replace none of the documents'.
    whole = docs.select("text", "source", "lang", F.struct(*docs.columns).alias("document"))
    return judge_quality(whole, model).where("accepted").select("document.*", F.monotonically_increasing_id().alias(ROW))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest document id of each group of near-duplicates.

    Repeated rows are copies of each other. Null texts, and texts without words, are copies of nothing and stay.
    """
    bound_batches(spark)
    rows = with_row_ids(docs)
    found = near_duplicates(rows, ROW).withColumnRenamed(ROW, "row_id")
    groups = found.where("not kept").select("component_id").distinct()
    ids = rows.select(F.col(ROW).alias("row_id"), "doc_id")
    members = cut_lineage(found.join(groups, "component_id").join(ids, "row_id").select("component_id", "row_id", "doc_id"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")
    first = members.groupBy("component_id").agg(F.min_by("row_id", order).alias("first_id"))
    extra = members.join(first, "component_id").where("row_id <> first_id").select(F.col("row_id").alias(ROW))
    return rows.join(extra, ROW, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items, each repeated row too. Null and empty texts contain none."""
    bound_batches(spark)
    rows = with_row_ids(docs)
    leaks = benchmark_matches(rows, read(spark, data_dir, "benchmark"), ROW).select(ROW).distinct()
    return rows.join(leaks, ROW, "left_anti").drop(ROW)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts, and count their characters anew. Null texts stay null, and keep their count."""
    bound_batches(spark)
    return docs.withColumn("text", redact_personal_data("text")).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into training sequences. Null and empty texts hold only the token that ends a document."""
    bound_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each one's result is written and read again."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
