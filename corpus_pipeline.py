"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the output of the previous stage. Stage outputs are materialized as Parquet,
so losing an executor only requires recomputing part of one stage, never the whole run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from wattledger.llm import line_dedup, near_dedup, quality, queries
from wattledger.scratch import ScratchFolder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by importance resampling, including any with no words."""
    labels = queries.read_table(spark, sf_dir, "labels")
    return (
        quality.resample_by_quality(docs, labels)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and drop newly empty documents."""
    deduped_df = line_dedup.remove_repeated_chunks(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = size("removed_chunks") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered_df = deduped_df.filter(is_unchanged | (col("text") != ""))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest doc_id in each group."""
    return near_dedup.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a sequence of at most 1024 tokens."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Only the final output is retained on disk."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        output_df = stage(spark, docs, sf_dir)
        output_dir = ScratchFolder(spark, name)
        output_df.write.parquet(output_dir.path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(output_df.schema).parquet(output_dir.path)
        previous_dir = output_dir
    return docs
