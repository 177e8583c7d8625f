import random
import re
from itertools import combinations

import pytest

from tests.llm.support import run_duckdb_query, sort_rows, make_words
from wattledger.llm import near_dedup, queries, queries_sql
from wattledger.llm.minhash import MinHash


def shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_near_duplicates(texts):
    shingle_sets, components = list(map(shingles, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 75 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            pair_labels = components[i], components[j]
            components = [
                min(pair_labels) if label in pair_labels else label
                for label in components
            ]
    return [
        (n, len(shingle_sets[n]), label, label == n)
        for n, label in enumerate(components)
    ]


def make_edited_text(original_words, num_edits, seed):
    rng = random.Random(seed)
    words = list(original_words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_components_match_brute_force_on_chains_clusters_and_threshold_cases(table):
    words = make_words(400, "chain")
    base = make_words(100, "crowd")
    passage = make_words(60, "passage")
    chain = [" ".join(words[start : start + 104]) for start in range(0, 280, 14)]
    cluster = [make_edited_text(base, i % 5, i) for i in range(150)]
    overlapping = [
        " ".join(passage + make_words(12, i // 2) + [str(i)]) for i in range(60)
    ]
    at_threshold = [" ".join(make_words(104, "on")[:size]) for size in (104, 79)]
    below_threshold = [" ".join(make_words(104, "off")[:size]) for size in (104, 78)]
    texts = chain + cluster + overlapping + at_threshold + below_threshold
    random.Random(0).shuffle(texts)

    result_df = near_dedup.find_near_duplicates(table(enumerate(texts)), block_texts=8)
    assert sorted(result_df.collect()) == brute_force_near_duplicates(texts)


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimates_correct_for_random_collisions(table, bits):
    words = make_words(4_000, "estimates")
    minhash = MinHash(bits=bits, hashes=1_024)
    texts = [
        " ".join(words[start : start + 1_004]) for start in (0, 100, 300, 600, 2_000)
    ]
    signatures = (
        table(enumerate(texts)).select(minhash.sketch("text")["signature"]).toArrow()[0]
    )

    assert len(signatures[0].as_py()) == 128 * bits
    estimates = minhash.estimates(minhash.unpack(signatures.combine_chunks()))
    assert estimates[0] == pytest.approx([1, 9 / 11, 7 / 13, 4 / 16, 0], abs=0.09)


@pytest.fixture(scope="module")
def odd_rows(table):
    long_doc_words = make_words(200_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, ""),
        (5, "Two Words"),
        (6, "two\twords "),
        (7, "É b"),
        (8, "é b"),
        (9, "said twice"),
        (9, "said twice"),
        (9, "same id"),
        (None, "two words"),
        (None, "no id"),
        (10, " ".join(long_doc_words)),
        (11, make_edited_text(long_doc_words, 50, 0)),
    ]
    return table(
        [(*row, "x", "y") for row in rows],
        "doc_id bigint, text string, _key string, kept string",
    )


def test_handles_edge_case_rows(odd_rows):
    assert sort_rows(
        near_dedup.find_near_duplicates(odd_rows).drop("n_shingles").collect()
    ) == [
        (1, 1, True),
        (2, 2, True),
        (3, 3, True),
        (4, 4, True),
        (5, 5, True),
        (6, 5, False),
        (7, 7, True),
        (8, 8, True),
        (9, 9, True),
        (9, 9, True),
        (9, 9, True),
        (10, 10, True),
        (11, 10, False),
        (None, 5, False),
        (None, None, True),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_rows):
    deduped_df = near_dedup.drop_near_duplicates(odd_rows)
    assert deduped_df.columns == odd_rows.columns
    expected = [1, 2, 3, 4, 5, 7, 8, 9, 9, 10, None]
    assert sort_rows(deduped_df.drop("text").collect()) == [
        (doc_id, "x", "y") for doc_id in expected
    ]


def test_handles_empty_input(table):
    assert near_dedup.drop_near_duplicates(table([])).collect() == []


def test_query_matches_duckdb(spark, sample_folder):
    expected = run_duckdb_query(
        queries_sql.NEAR_DUPLICATE_GROUPS, sample_folder, "documents"
    )
    assert (
        sorted(queries.near_duplicate_groups(spark, sample_folder).collect())
        == expected
    )
