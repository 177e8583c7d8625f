import pytest
from pyspark.sql.functions import col, lit, transform

from tests.llm.support import executed_plan, make_lines, uses_python_udf
from wattledger.llm import line_dedup, queries

PASSAGE = make_lines(40, "passage")


def text(*line_groups):
    return "\n".join(line for lines in line_groups for line in lines)


def get_chunks(table, texts):
    rows = (
        table(enumerate(texts))
        .select("text", line_dedup.line_chunks(col("text")))
        .collect()
    )
    return [
        [tuple(doc_text.split("\n")[slice(*chunk.span)]) for chunk in chunks or []]
        for doc_text, chunks in rows
    ]


def test_chunks_cover_full_text_within_size_limits(table):
    texts = [text(make_lines(count, count)) for count in range(2, 40)] + [
        text(["same"] * 50)
    ]
    for doc_text, chunks in zip(texts, get_chunks(table, texts)):
        assert text(*chunks) == doc_text
        assert all(
            2 <= len(chunk) <= line_dedup.MAX_CHUNK_LINES + 1 for chunk in chunks
        )


def test_chunk_boundaries_are_shift_resistant(table):
    baseline, *shifted = get_chunks(
        table, [text(make_lines(shift, shift), PASSAGE) for shift in range(8)]
    )
    assert len(baseline) > 8
    assert all(set(baseline[2:]) <= set(chunks) for chunks in shifted)


def test_deduplication_matches_sequential_reference(table):
    texts = [
        text(make_lines(n % 7, n), PASSAGE[n % 5 :] * (n % 3), make_lines(3, -n))
        for n in range(1, 31)
    ]
    seen, expected = set(), []
    for chunks in get_chunks(table, texts):
        expected.append(
            text(*(chunk for chunk in dict.fromkeys(chunks) if chunk not in seen))
        )
        seen.update(chunks)

    rows = (
        line_dedup.remove_repeated_chunks(table(enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == expected
    assert all(
        set(make_lines(3, -n)) <= set(row.text.split("\n"))
        for n, row in enumerate(rows, 1)
    )
    assert sum(row.text.count(PASSAGE[20]) for row in rows) == 1


def test_hash_collisions_do_not_remove_distinct_chunks(table, monkeypatch):
    original_line_chunks = line_dedup.line_chunks

    def make_colliding_chunks(*args):
        return transform(
            original_line_chunks(*args), lambda chunk: chunk.withField("hash", lit(0))
        )

    monkeypatch.setattr(line_dedup, "line_chunks", make_colliding_chunks)
    result_df = line_dedup.remove_repeated_chunks(
        table([(1, "a\nb"), (2, "a\nB"), (3, "a\nb")])
    )
    assert dict(result_df.select("doc_id", "text").collect()) == {
        1: "a\nb",
        2: "a\nB",
        3: "",
    }


def test_handles_edge_case_rows_and_column_name_collisions(table):
    whitespace_text = "one\r\n\r\n \ntwo\n\n"
    long_text = text(map(str, range(200_000)))
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, "\n\n\n", "\n\n\n"),
        (4, "\n\n\n", "\n\n\n"),
        (5, "single\n\n", "single\n\n"),
        (6, "single\n\n", "single\n\n"),
        (7, whitespace_text, whitespace_text),
        (7, whitespace_text, whitespace_text),
        (7, "other\ntext", "other\ntext"),
        (None, whitespace_text, ""),
        (None, "no\nid", "no\nid"),
        (8, long_text, long_text),
        (9, long_text, ""),
    ]
    rows = [
        (doc_id, input_text, n, "x", None)
        for n, (doc_id, input_text, _) in enumerate(cases)
    ]
    docs = table(
        rows, "doc_id bigint, text string, key int, spans string, removed_chunks string"
    )
    result_df = line_dedup.remove_repeated_chunks(docs)

    assert result_df.columns == docs.columns
    actual = [
        (row.doc_id, row.text, row.spans) for row in result_df.orderBy("key").collect()
    ]
    assert actual == [
        (doc_id, expected_text, "x") for doc_id, _, expected_text in cases
    ]


def test_handles_empty_input(table):
    assert line_dedup.remove_repeated_chunks(table([])).collect() == []


def test_rejects_invalid_max_lines(spark):
    with pytest.raises(ValueError, match="at least"):
        line_dedup.line_chunks(col("text"), max_lines=1)


def test_query_avoids_python_udfs_and_reuses_corpus_shuffle(spark, sample_folder):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = queries.deduplicated_lines(session, sample_folder)
    rows = result_df.collect()

    assert 0.01 < sum(row.n_removed_chunks > 0 for row in rows) / len(rows) < 0.3
    assert not uses_python_udf(result_df)
    assert any(
        "ReusedExchange" in node and "boxed" in node
        for node in executed_plan(result_df).splitlines()
    )
