import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import transform

from tests.llm.support import uses_python_udf, make_words
from wattledger.llm import fingerprints

BASE_WORDS = make_words(1_200, "base")


def chained_hash(*values):
    """Return the upper bits of Spark's xxhash64 over the given values."""
    digest = 42
    for value in values:
        digest = xxhash.xxh64_intdigest(value, digest)
    return (digest >> 28 << 28) - (digest >> 63 << 64)


def brute_force_slot_tuples(text):
    """Brute-force each slot's two minimum occurrence-indexed bigram hashes, in text order."""
    tokens = text.encode().split()
    counts = Counter()
    elements = []
    for position, bigram in enumerate(zip(tokens, tokens[1:])):
        digest = chained_hash(*bigram)
        if counts[bigram]:
            digest = chained_hash(
                struct.pack("<q", digest), struct.pack("<i", counts[bigram])
            )
        counts[bigram] += 1
        elements.append((position, digest))
    tuples = []
    for slot_start in range(-(2**63), 2**63, 2**58):
        min_elements = sorted(
            elements, key=lambda element: (element[1] - slot_start) % 2**64
        )[:2]
        tuples.append([digest for _, digest in sorted(min_elements)])
    return tuples


def compute_similarities(table, pairs, **options):
    fingerprint_cols = [
        fingerprints.fingerprint(column, **options) for column in ("one", "other")
    ]
    pairs_df = table(
        [(" ".join(left), " ".join(right)) for left, right in pairs],
        "one string, other string",
    )
    return [
        row[0]
        for row in pairs_df.select(fingerprints.similarity(*fingerprint_cols)).collect()
    ]


def test_slot_hashes_match_brute_force(table):
    repeated_words = random.Random(0).choices(["a", "b", "c"], k=300)
    texts = [" ".join(BASE_WORDS), " ".join(repeated_words), "one two three"]
    df = table(
        [(text, brute_force_slot_tuples(text)) for text in texts],
        "text string, tuples array<array<bigint>>",
    )
    expected_col = transform("tuples", lambda slot_tuple: F.hash(slot_tuple))
    assert all(
        actual == expected
        for actual, expected in df.select(
            fingerprints.fingerprint("text"), expected_col
        ).collect()
    )


def test_similarity_decreases_with_more_edits(table):
    def replace_words(step):
        return [
            f"new{n}" if n % step == 0 else word for n, word in enumerate(BASE_WORDS)
        ]

    similarities = compute_similarities(
        table,
        [
            (BASE_WORDS, BASE_WORDS),
            *((BASE_WORDS, replace_words(n)) for n in (100, 20, 6, 1)),
        ],
        slots=512,
    )
    assert similarities == sorted(set(similarities), reverse=True)
    assert (similarities[0], similarities[-1]) == (1, 0)


def test_detects_reordering_and_repetition_missed_by_kmer_sets(table):
    swapped = (BASE_WORDS, BASE_WORDS[600:] + BASE_WORDS[:600])
    assert compute_similarities(table, [swapped], slots=512, tuple_size=1)[0] > 0.98
    reordered, repeated = compute_similarities(
        table, [swapped, (BASE_WORDS, BASE_WORDS * 3)], slots=512
    )
    assert reordered == pytest.approx(0.5, abs=0.1)
    assert repeated == pytest.approx(1 / 9, abs=0.06)


def test_texts_without_spaces_are_compared_by_character(table):
    text = "".join(
        chr(0x4E00 + offset) for offset in random.Random(0).choices(range(500), k=600)
    )
    assert compute_similarities(table, [([text], [text[3:]])])[0] > 0.85


def test_handles_edge_case_texts(table):
    long_text = " ".join(make_words(100_000, "long"))
    texts = [
        None,
        "",
        " \n",
        "word",
        " word\n",
        "Word",
        "x " * 50_000,
        "y" * 100_000,
        long_text,
        long_text,
    ]
    fingerprints_df = (
        table(enumerate(texts))
        .repartition(2)
        .select("doc_id", fingerprints.to_hex(fingerprints.fingerprint("text")))
    )
    hex_digests = [digest for _, digest in sorted(fingerprints_df.collect())]

    assert [hex_digests.index(digest) for digest in hex_digests] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        7,
        8,
        8,
    ]
    assert {len(digest) for digest in hex_digests} == {8 * fingerprints.NUM_SLOTS}
    assert not uses_python_udf(fingerprints_df)


def test_handles_empty_input(table):
    assert table([]).select(fingerprints.fingerprint("text")).collect() == []
