"""Deduplicated WARC archives: store each payload once and write duplicates as revisit records."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    sequence,
    sha1,
    struct,
    unhex,
    when,
)

from wattledger.llm.frames import SaltedJoin
from wattledger.llm.warc_files import RESPONSE, REVISIT, write_captures
from wattledger.operators.joins import broadcast_if_small, look_up, union_all
from wattledger.scratch import checkpoint


def _find_duplicate_payloads(headers: DataFrame) -> DataFrame:
    """Return the headers of duplicate payloads, with their `copies` count and `original` page."""
    header_counts = headers.groupBy("sha1", "page", "payload_bytes").agg(
        count("*").alias("copies")
    )
    by_digest = SaltedJoin(checkpoint(header_counts), "sha1", "page")
    digests = by_digest.summarize(
        F.min("page").alias("original"), F.sum("copies").alias("total")
    )
    return by_digest.join(digests.filter("total > 1").drop("total"))


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_payload_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> DataFrame:
    """Write one WARC record with newly generated headers per row, and return the record index.

    Payloads of at least `min_payload_bytes` are deduplicated: the first row by ID, then URL, is
    written as a response and the others as revisits of it. Only headers are shuffled to choose
    that row. The index has `archive`, `offset`, `length`, `record_type`, `page_id` and `url`.

    The payload may be text (written as UTF-8) or binary; null is treated as empty. Null IDs sort
    last. Duplicate rows produce one response, with revisits for the rest. Spaces and control
    characters in URLs are percent-encoded, and null URLs are left blank. Other columns are ignored,
    empty input produces no archives, and existing files in `output_dir` are preserved.
    """
    payload = coalesce(col(payload_column).cast("binary"), lit(b""))
    page = struct(
        isnull(id_column).alias("no_id"),
        col(id_column).cast("bigint").alias("page_id"),
        col(url_column).alias("url"),
    )
    hashed_pages = pages.select(
        unhex(sha1(payload)).alias("sha1"),
        page.alias("page"),
        octet_length(payload).alias("payload_bytes"),
        payload.alias("payload"),
        lit(0).cast("bigint").alias("copy"),
    )
    duplicates = checkpoint(
        _find_duplicate_payloads(
            hashed_pages.filter(col("payload_bytes") >= min_payload_bytes)
        )
    )

    keys = ["sha1", "page"]
    unique = hashed_pages.join(
        broadcast_if_small(duplicates.select(*keys)), keys, "left_anti"
    )
    originals = look_up(
        hashed_pages, duplicates.filter("page = original"), keys
    ).dropDuplicates(keys)
    copies = duplicates.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
    revisits = copies.filter("page != original OR copy > 0").drop("copies")
    captures = union_all(unique, originals.sortWithinPartitions(*keys), revisits)
    return write_captures(captures, output_dir, captured_at)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return `read_archives` headers with `payload_bytes` and each revisit's `refers_to` page ID.

    Each revisit is joined by digest to the response with the lowest page ID across all archives.
    Both columns are null if no response matches. Payloads are not shuffled.
    """
    payload_bytes = octet_length("payload").cast("bigint")
    headers = checkpoint(
        records.withColumn("payload_bytes", payload_bytes).drop("payload")
    )
    is_response = col("record_type") == RESPONSE
    response = when(is_response, struct(isnull("page_id"), "page_id", "payload_bytes"))
    by_digest = SaltedJoin(headers, "payload_digest", "record_id")
    originals = by_digest.summarize(F.min(response).alias("original"))
    resolved = by_digest.join(originals, "left").withColumns(
        {
            "payload_bytes": col("original.payload_bytes"),
            "refers_to": when(~is_response, col("original.page_id")),
        }
    )
    return resolved.select(*headers.columns, "refers_to")


def restore_payloads(records: DataFrame) -> DataFrame:
    """Return `read_archives` records with each revisit's `payload` restored, or null if unmatched.

    Pass the result to `write_archives` to merge several crawls into one deduplicated set.
    """
    responses = records.filter(col("record_type") == RESPONSE)
    revisits = checkpoint(records.filter(col("record_type") == REVISIT).drop("payload"))
    payloads = look_up(
        responses.select("payload_digest", "payload"), revisits, ["payload_digest"]
    )
    by_digest = SaltedJoin(revisits, "payload_digest", "record_id")
    return responses.unionByName(
        by_digest.look_up(payloads.dropDuplicates(["payload_digest"]), "left")
    )
