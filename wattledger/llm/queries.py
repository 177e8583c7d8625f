"""Run each corpus operator with its production settings on a folder of Parquet tables.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding). Vocabularies are read from
`tokenizer_folder`, which defaults to the environment variable TOKENIZER_DIR.
"""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

import wattledger
from wattledger.llm import (
    bpe,
    html_text,
    line_dedup,
    near_dedup,
    packing,
    quality,
    top_k,
    url_filter,
    warc,
    warc_files,
)
from wattledger.llm.url_filter import ALLOW, BLOCK, UrlRule
from wattledger.scratch import ScratchFolder

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
VECTOR_SCALE = 64
NEIGHBOURS = 20
QUERY_STRIDE = 20


def configure_local_worker_imports(spark: SparkSession) -> None:
    """Add the source checkout to local workers' PYTHONPATH. Clusters need the package installed."""
    context = spark.sparkContext
    root = str(Path(wattledger.__file__).parents[1])
    paths = [
        path
        for path in context.environment.get("PYTHONPATH", "").split(os.pathsep)
        if path
    ]
    if context.master.startswith("local") and root not in paths:
        context.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Configure worker imports for the corpus operators and read a Parquet table from `folder`."""
    configure_local_worker_imports(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table_name}.parquet")


def _resolve_vocabulary_path(filename: str, tokenizer_folder: str | None) -> Path:
    return Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], filename)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the chunks of lines that occur earlier in the corpus."""
    docs = read_table(spark, folder, "documents")
    with_length = docs.select(
        "doc_id", "text", length("text").cast("bigint").alias("before")
    )
    return line_dedup.remove_repeated_chunks(with_length).select(
        "doc_id",
        "text",
        size("removed_chunks").alias("n_removed_chunks"),
        coalesce(col("before") - length("text"), lit(0)).alias("n_removed_chars"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL. Spam terms in the host provide weak labels for the model."""
    urls = read_table(spark, folder, "pages").select("page_id", "url")
    model = url_filter.train_url_model(urls, url_filter.has_spam_host("url"))
    return url_filter.classify_urls(urls, model, URL_RULES).drop("url")


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.from_ranks(
        _resolve_vocabulary_path(MULTILINGUAL_RANKS, tokenizer_folder)
    )
    docs = read_table(spark, folder, "documents")
    encoded = docs.select(
        "doc_id", bpe.encode("text", vocabulary, round_trip=True).alias("tokens")
    )
    ids = col("tokens.ids")
    return encoded.select(
        "doc_id",
        size(ids).cast("bigint").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by integer inner product."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", top_k.quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    return top_k.exact_top_k(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return near_dedup.find_near_duplicates(read_table(spark, folder, "documents"))


def build_packing_plan(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each piece's placement in a 1024-token sequence, with a checksum of its token ids."""
    vocabulary = bpe.Vocabulary.from_json(
        _resolve_vocabulary_path(PACKING_TOKENIZER, tokenizer_folder)
    )
    pieces = packing.tokenize_and_split(docs, vocabulary, END_OF_DOCUMENT_ID)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_documents(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack all documents into the fewest training sequences the search can find."""
    return build_packing_plan(read_table(spark, folder, "documents"), tokenizer_folder)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, folder, "pages")
    text = html_text.extract_main_text("html", html_text.train_labeller(pages))
    texts = pages.select("page_id", "url", text.alias("text"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC files to the shared scratch folder and read back record metadata."""
    archive_path = ScratchFolder(spark, "archives").path
    warc.write_archives(
        read_table(spark, folder, "pages"), archive_path, datetime.now(UTC)
    )
    records = warc.resolve_revisits(warc_files.read_archives(spark, archive_path))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Compute importance weights against the documents labelled good and flag the sampled ones."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return quality.resample_by_quality(docs, labels).select(
        "doc_id", "kept", "log_weight", "sample_key"
    )
