import math
import random

import pytest

from tests.llm.support import run_duckdb_query
from wattledger.llm import queries, queries_sql, top_k

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(query_rows, candidate_rows, k, skip_own_id=True):
    results = []
    for query_id, query in query_rows:
        scores = {
            vec_id: max(
                min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1), -(2**63)
            )
            for vec_id, vector in candidate_rows
            if not (skip_own_id and vec_id == query_id)
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(results)


def random_vectors(count, dim, low, high):
    rng = random.Random(count)
    return [
        (vec_id, [rng.randint(low, high) for _ in range(dim)])
        for vec_id in range(count)
    ]


@pytest.mark.parametrize("slices", [1, 2, 5])
def test_handles_ties_duplicates_zeros_and_negative_thresholds_across_tiles(
    table, slices
):
    candidate_rows = random_vectors(200, 8, 0, 3) + [
        (vec_id, [2] * 8) for vec_id in range(200, 300)
    ]
    query_rows = random_vectors(40, 8, -3, 3) + [
        (250, [2] * 8),
        (201, [2] * 8),
        (-1, [0] * 8),
        (-2, [-1] * 8),
    ]
    tiling = top_k.TilingConfig(slices, queries=16, candidates=64)
    actual = top_k.exact_top_k(
        table(query_rows, VECTOR_SCHEMA),
        table(candidate_rows, VECTOR_SCHEMA),
        7,
        tiling=tiling,
    )
    assert sorted(actual.collect()) == brute_force_top_k(query_rows, candidate_rows, 7)


def test_scores_are_exact_beyond_double_precision_and_saturate_on_long_overflow(table):
    rows = random_vectors(30, 3, 2**29, 2**29 + 3) + [
        (30, [2**62] * 3),
        (31, [-(2**63)] * 3),
    ]
    actual = top_k.exact_top_k(
        table(rows, VECTOR_SCHEMA), table(rows, VECTOR_SCHEMA), 4, skip_own_id=False
    )
    assert sorted(actual.collect()) == brute_force_top_k(
        rows, rows, 4, skip_own_id=False
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(table):
    valid_rows = [(1, [1, 2, 3]), (2, [5]), (3, [])]
    edge_cases = [
        (1, [1, 2, 3]),
        (2, [4, 9]),
        (4, None),
        (5, [1, None]),
        (None, [7, 7, 7]),
    ]
    df = table(
        [(*row, "x", "y") for row in valid_rows + edge_cases],
        f"{VECTOR_SCHEMA}, score string, row string",
    )
    assert sorted(top_k.exact_top_k(df, df, 20).collect()) == brute_force_top_k(
        valid_rows, valid_rows, 20
    )


def test_returns_no_rows_without_queries_or_candidates(table):
    one_row_df = table([(1, [1])], VECTOR_SCHEMA)
    empty_df = table([], VECTOR_SCHEMA)
    for query_df, candidate_df in [
        (empty_df, one_row_df),
        (one_row_df, empty_df),
        (one_row_df, one_row_df),
    ]:
        assert top_k.exact_top_k(query_df, candidate_df, 3).collect() == []


def test_quantize_scales_values_and_returns_null_for_invalid_vectors(table):
    vectors = [[0.5, -0.01, 1.0], [math.nan], [-math.inf], [None], None, []]
    df = table([(vector,) for vector in vectors], "vector array<float>")
    actual = [row[0] for row in df.select(top_k.quantize("vector", 64)).collect()]
    assert actual == [[32, -1, 64], None, None, None, None, []]


def test_query_matches_reference_sql(spark, sample_folder):
    expected = run_duckdb_query(
        queries_sql.NEAREST_VECTORS, sample_folder, "embeddings"
    )
    assert sorted(queries.nearest_vectors(spark, sample_folder).collect()) == expected
