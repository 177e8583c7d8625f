"""Corpus-wide deduplication of multi-line chunks, using only Spark SQL functions."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    flatten,
    get,
    inline,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wattledger.llm.frames import SaltedJoin, let, row_key
from wattledger.scratch import checkpoint

WINDOW_LINES = 2
MAX_CHUNK_LINES = 16

# Match a newline not followed by a blank line, so blank lines stay attached to the preceding line.
_LINE_BREAK = r"\n(?![ \t\r]*+(?:\n|\z))"


def _split_lines(text: Column) -> Column:
    return split(text, _LINE_BREAK)


def _span(first_line: Column, end_line: Column) -> Column:
    return struct(first_line.alias("first_line"), end_line.alias("end_line"))


def _slice_lines(lines: Column, first_line: Column, end_line: Column) -> Column:
    # Inside a lambda, `slice` copies the whole array, making it quadratic in the number of lines.
    sliced = transform(sequence(first_line, end_line - 1), lambda i: lines[i])
    return when(end_line > first_line, sliced).otherwise(array())


def _chunk_text(lines: Column, span: Column) -> Column:
    return array_join(_slice_lines(lines, span["first_line"], span["end_line"]), "\n")


def _rolling_hashes(line_hashes: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash of the `window` lines ending at each line."""

    def rotate_left(value: Column, bits: int) -> Column:
        return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))

    def hash_window(_: Column, i: Column) -> Column:
        lagged = [coalesce(get(line_hashes, i - lag), lit(0)) for lag in range(window)]
        terms = [rotate_left(value, lag) for lag, value in enumerate(lagged)]
        return reduce(lambda left, right: left.bitwiseXOR(right), terms)

    return transform(line_hashes, hash_window)


def _split_at_minima(hashes: Column, max_lines: int) -> Column:
    num_lines = size(hashes)

    def is_chunk_start(i: Column) -> Column:
        is_minimum = get(hashes, i) < least(get(hashes, i - 1), hashes[i + 1])
        return (i == 0) | ((i > 1) & is_minimum)

    def to_spans(starts: Column) -> Column:
        return transform(
            starts,
            lambda start, i: _span(start, coalesce(get(starts, i + 1), num_lines)),
        )

    def get_split_points(span: Column) -> Column:
        return sequence(span["first_line"], span["end_line"] - 2, lit(max_lines))

    spans = let(F.filter(sequence(lit(0), num_lines - 2), is_chunk_start), to_spans)
    return when(
        num_lines > 1, let(flatten(transform(spans, get_split_points)), to_spans)
    )


def line_chunks(
    text: Column, window: int = WINDOW_LINES, max_lines: int = MAX_CHUNK_LINES
) -> Column:
    """Split text into content-defined chunks of two or more lines.

    A chunk starts at each local minimum of the rolling hash, on average every third line.
    Boundaries depend only on nearby lines, so a passage is split the same way wherever it appears.
    Without a local minimum, a boundary is forced every `max_lines` lines.

    Returns an array of (`span`, `hash`) structs, or null if the text has fewer than two lines.
    """
    if window < 1 or max_lines < 2:
        raise ValueError("A window needs at least one line and a chunk at least two.")

    def build_chunks(lines: Column) -> Column:
        line_hashes = transform(lines, lambda line: xxhash64(line))
        rolling_hashes = let(
            line_hashes, lambda hashes: _rolling_hashes(hashes, window)
        )
        return transform(
            let(rolling_hashes, lambda hashes: _split_at_minima(hashes, max_lines)),
            lambda span: struct(
                span.alias("span"), xxhash64(_chunk_text(lines, span)).alias("hash")
            ),
        )

    return let(_split_lines(text), build_chunks)


def _group_spans_by_document(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy("key").agg(sort_array(collect_set("span")).alias("spans"))


def _find_duplicate_candidates(chunks: DataFrame) -> DataFrame:
    by_hash = SaltedJoin(chunks, "hash", "key", "span")
    return by_hash.join(
        by_hash.summarize(count("*").alias("copies")).filter("copies > 1")
    )


def _find_duplicate_chunks(candidates: DataFrame, text: Column) -> DataFrame:
    """Return the chunks in each document's `spans` that exactly match an earlier chunk."""

    def extract_chunks(lines: Column) -> Column:
        return transform(
            "spans",
            lambda span: struct(
                span.alias("span"), _chunk_text(lines, span).alias("chunk")
            ),
        )

    chunks = candidates.select("key", inline(let(_split_lines(text), extract_chunks)))
    by_content = SaltedJoin(chunks, "chunk", "key", "span")
    position = struct("key", "span")
    first_occurrences = by_content.summarize(F.min(position).alias("first_place"))
    return by_content.join(first_occurrences).filter(position != col("first_place"))


def _remove_spans(lines: Column, spans: Column) -> Column:
    def get_gap_before(i: Column) -> Column:
        first_line = coalesce(get(spans, i - 1)["end_line"], lit(0))
        return _slice_lines(
            lines, first_line, coalesce(get(spans, i)["first_line"], size(lines))
        )

    gaps = transform(sequence(lit(0), size(spans)), get_gap_before)
    return array_join(flatten(gaps), "\n")


def remove_repeated_chunks(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW_LINES,
    max_lines: int = MAX_CHUNK_LINES,
) -> DataFrame:
    """Deduplicate chunks from `line_chunks`, keeping the first occurrence by id, then position.

    Returns every row with duplicate chunks removed from its text. `removed_chunks` holds their line
    spans in the original text, where blank lines count as part of the preceding line. Candidates
    are found by hash, and only those are compared byte by byte. A duplicated passage may keep a
    line or two at each end; a fully duplicated text becomes empty.

    Null, empty and single-line texts are unchanged. Null ids sort last. Rows with the same id and
    text count as one document and get the same result. Other columns pass through, except that an
    existing `removed_chunks` column is overwritten.
    """
    key = row_key(id_column, text_column).alias("key")
    # Project the key first: in the same select as the generator, it would rehash the text per chunk.
    keyed = docs.select(key, col(text_column).alias("text"))
    chunks = keyed.select("key", inline(line_chunks(col("text"), window, max_lines)))
    candidates = checkpoint(
        _group_spans_by_document(_find_duplicate_candidates(chunks))
    )

    # Wrap each row in an array to prevent column pruning, so both joins below reuse one shuffle.
    corpus = docs.select(key, array(struct("*")).alias("boxed"))
    row = element_at("boxed", 1)
    text, spans = row[text_column], col("spans")
    duplicates = _group_spans_by_document(
        _find_duplicate_chunks(corpus.join(candidates, "key"), text)
    )

    deduped_text = let(_split_lines(text), lambda lines: _remove_spans(lines, spans))
    updated_row = row.withField(
        text_column, when(spans.isNull(), text).otherwise(deduped_text)
    )
    updated_row = updated_row.withField("removed_chunks", coalesce(spans, array()))
    return (
        corpus.join(duplicates, "key", "left")
        .select(updated_row.alias("row"))
        .select("row.*")
    )
