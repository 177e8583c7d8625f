import math

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, desc, expr, lit

from tests.llm.support import sort_rows, make_prose, make_words
from wattledger.llm import quality, queries

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_synthetic_document(doc_id):
    """Return prose, or one of three kinds of low-quality text for every fifth document."""
    if doc_id % 5:
        return make_prose(16 * (1 + doc_id % 23), doc_id)
    words = make_words(60, doc_id)
    low_quality_variants = [
        [f"{word.upper()}!!" for word in words],
        words[:1] * 60,
        [f"#{word}%" for word in words],
    ]
    return " ".join(low_quality_variants[doc_id % 3])


@pytest.fixture(scope="module")
def corpus(table):
    labels = table(
        [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(200)], LABEL_SCHEMA
    )
    return [(doc_id, make_synthetic_document(doc_id)) for doc_id in range(600)], labels


def test_drops_unlabelled_low_quality_text_and_keeps_prose_of_any_length(table, corpus):
    rows, labels = corpus
    selected = quality.resample_by_quality(table(rows), labels).filter("kept")
    assert {row.doc_id for row in selected.collect()} == {
        n for n in range(600) if n % 5
    }


def test_keeps_exactly_top_k_sample_keys(table, corpus):
    rows, labels = corpus
    ranked = quality.resample_by_quality(table(rows), labels, k=37).orderBy(
        desc("sample_key")
    )
    assert [row.kept for row in ranked.collect()] == [True] * 37 + [False] * 563


def test_weight_is_log_likelihood_ratio_of_target_to_corpus(table):
    docs = table([(1, "a"), (2, "B"), (3, "B"), (4, "B")])
    buckets = 1_009
    log_ratio = quality.fit_log_ratio(docs, "text", col("doc_id") == 1, buckets)
    weights = dict(docs.select("text", quality.log_weight("text", log_ratio)).collect())

    # A one-word text has three features, so the target has 3 in total and the corpus has 12.
    corpus_prob = (1 + 1) / (12 + buckets)
    assert weights["a"] == pytest.approx(
        3 * math.log((1 + buckets * corpus_prob) / (3 + buckets) / corpus_prob),
        abs=1e-5,
    )
    assert weights["B"] == pytest.approx(
        3 * math.log(buckets / (3 + buckets)), abs=1e-5
    )


def test_gumbel_noise_samples_in_proportion_to_weight(spark):
    noise_a, noise_b = (quality.gumbel_noise("id", lit(item)) for item in (1, 2))
    selected_count = spark.range(20_000).filter(math.log(3) + noise_a > noise_b).count()
    assert selected_count / 20_000 == pytest.approx(0.75, abs=0.01)


@pytest.mark.parametrize("k", [0, 1, 5_000, 12_345, 30_000, 40_000])
def test_kth_largest_is_exact_with_ties(spark, k):
    values = spark.range(30_000).select(
        expr("double(if(id % 3 = 0, 9000, id))").alias("value")
    )
    ordered = [
        math.inf,
        *sorted((9_000 if n % 3 == 0 else n for n in range(30_000)), reverse=True),
    ]
    assert quality.kth_largest(values, "value", k) == ordered[min(k, 30_000)]


def test_threshold_is_midpoint_or_negative_infinity_for_uninformative_labels():
    weights = np.array([-90.0, -50.0, -2.0, 4.0])
    assert (
        quality.find_best_threshold(weights, np.array([False, False, True, True]), 4)
        == -26
    )
    assert (
        quality.find_best_threshold(weights, np.array([True, True, False, True]), 4)
        == -math.inf
    )
    assert quality.find_best_threshold(weights, np.ones(4, bool), 4) == -math.inf


def test_handles_edge_case_rows_labels_and_column_name_collisions(table, corpus):
    rows, labels = corpus
    duplicate_row = (-4, make_prose(80, "twice"))
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, " \n"),
        duplicate_row,
        duplicate_row,
        (-5, make_prose(400_000, 0)),
        (None, make_prose(80, 1)),
    ]
    docs = table(
        [(*row, "x", "y") for row in rows + edge_cases],
        "doc_id bigint, text string, kept string, id string",
    )
    labels = labels.union(
        table(
            [(None, 1), (-4, None), (-1, 0), (1, 1), (5, 1), (10**9, 0)], LABEL_SCHEMA
        )
    )
    result = quality.resample_by_quality(docs, labels).filter(
        "doc_id < 0 OR doc_id IS NULL"
    )

    assert sort_rows(result.select("doc_id", "kept", "id").collect()) == [
        (-5, True, "y"),
        (-4, True, "y"),
        (-4, True, "y"),
        (-3, False, "y"),
        (-2, False, "y"),
        (-1, False, "y"),
        (None, True, "y"),
    ]


def test_keeps_all_documents_without_labels_and_handles_empty_input(table):
    no_labels = table([], LABEL_SCHEMA)
    assert (
        quality.resample_by_quality(table([(1, "a"), (2, "b")]), no_labels)
        .filter("kept")
        .count()
        == 2
    )
    assert quality.resample_by_quality(table([]), no_labels).collect() == []


def test_accuracy_on_held_out_labels(spark, sample_folder):
    docs, labels = (
        queries.read_table(spark, sample_folder, name)
        for name in ("documents", "labels")
    )
    scored = quality.resample_by_quality(docs, labels.filter("doc_id % 2 = 0"))
    held_out = scored.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    keep_rate = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate[1] > 0.98
    assert keep_rate[0] < 0.1


def test_query_scores_every_document(spark, sample_folder):
    rows = queries.quality_sample(spark, sample_folder).collect()
    assert len(rows) == queries.read_table(spark, sample_folder, "documents").count()
    assert 0.8 < sum(row.kept for row in rows) / len(rows) < 0.92
