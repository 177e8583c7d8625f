import corpus_pipeline
from tests.llm.support import sort_rows, make_lines, make_prose

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PASSAGE = make_lines(30, "passage")


def write_corpus(table, corpus_dir, texts, labels):
    rows = [(doc_id, text, None, "web", len(text or ""), "x") for doc_id, text in texts]
    table(rows, f"{DOCUMENT_SCHEMA}, kept string").write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(labels, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_content(spark, table, tmp_path):
    clean = {doc_id: "\n".join(make_lines(12, doc_id)) for doc_id in range(100)}
    # Deliberately corrupted to fail the quality filter.
    low_quality = {
        doc_id: make_prose(80, doc_id).upper().replace(" ", "!! ")
        for doc_id in range(100, 120)
    }
    overlapping = {
        doc_id: "\n".join(make_lines(20, doc_id) + PASSAGE) for doc_id in (200, 201)
    }
    near_duplicates = {
        300: make_prose(200, "near"),
        301: make_prose(200, "near") + " Kalo mine.",
    }
    edge_cases = [
        (400, clean[7]),
        (5, clean[5]),
        (500, None),
        (501, ""),
        (None, make_prose(80, "no id")),
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(60, 110)]
    corpus_dir = write_corpus(
        table,
        tmp_path,
        [*(clean | low_quality | overlapping | near_duplicates).items(), *edge_cases],
        labels,
    )

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        stage_outputs.append(docs.collect())
    filtered, line_deduped, near_deduped, packed = stage_outputs

    def get_ids(rows):
        return [row[0] for row in sort_rows(row[:1] for row in rows)]

    assert get_ids(filtered) == [*sorted([*clean, 5]), 200, 201, 300, 301, 400, None]
    assert get_ids(line_deduped) == [*sorted([*clean, 5]), 200, 201, 300, 301, None]
    assert get_ids(near_deduped) == [*clean, 200, 201, 300, None]
    assert get_ids(row for row in packed if row.piece == 0) == get_ids(near_deduped)
    assert {tuple(row.asDict()) for row in filtered + line_deduped + near_deduped} == {
        corpus_pipeline.DOCUMENT_COLUMNS
    }
    texts = {row.doc_id: row.text for row in near_deduped}
    assert clean.items() <= texts.items()
    assert [PASSAGE[15] in texts[doc_id] for doc_id in overlapping] == [True, False]
    assert all(row.n_chars == len(row.text) for row in near_deduped)


def test_handles_empty_input(spark, table, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(table, tmp_path, [], []))
    assert result_df.collect() == []
    assert {"doc_id", "sequence_id", "offset"} <= set(result_df.columns)
