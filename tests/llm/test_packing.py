import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.support import sort_rows, make_prose
from wattledger.llm import packing, queries
from wattledger.llm.bpe import Vocabulary
from wattledger.llm.genetic import Island

PIECE_SCHEMA = "doc_id bigint, length bigint"


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that none has gaps or exceeds capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


@pytest.fixture(scope="module")
def ids_of(tokenizer_folder):
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / queries.PACKING_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_evolution_improves_on_initial_population_and_keeps_packings_valid():
    bins_saved = 0
    for seed in range(6):
        rng = np.random.default_rng(seed)
        lengths = rng.integers(200, 520, 150)
        island = Island(lengths, 1_024, rng)
        initial = island.founders(4)
        evolved = island.evolve(initial, 4, children=600)

        for assignment in evolved:
            bin_loads = np.bincount(assignment, lengths)
            assert 0 < bin_loads.min() <= bin_loads.max() <= 1_024
        assert island.cost(evolved[0]) <= min(map(island.cost, initial))
        bins_saved += min(map(island.cost, initial))[0] - island.cost(evolved[0])[0]
    assert bins_saved > 0


def test_crossover_inherits_full_bins_from_donor():
    island = Island(np.array([3, 3, 3, 3, 4, 4]), 10, np.random.default_rng(0))
    best_fit = island.founders(1)[0]
    optimal = np.array([0, 0, 1, 1, 0, 1], np.int32)
    assert island.cost(best_fit)[0] == 3
    assert island.cost(island.child(best_fit, optimal)) == island.cost(optimal)


def test_best_packing_migrates_to_next_island_in_ring(table):
    rows = [
        (0, [5], island_id, [[island_id], [10 + island_id]]) for island_id in range(3)
    ]
    islands = table(
        rows, "shard int, lengths array<int>, island int, population array<array<int>>"
    )
    migrated = packing._migrate_best_packings(
        islands, packing.SearchConfig(islands=3), tasks=2
    )
    assert {row.island: row.population for row in migrated.collect()} == {
        0: [[0], [2], [10]],
        1: [[0], [1], [11]],
        2: [[1], [2], [12]],
    }


def test_skewed_lengths_pack_tightly_regardless_of_partitioning(table):
    rng = random.Random(1)
    rows = [
        (n, 37 if n % 3 == 0 else min(rng.randint(1, 110), 100)) for n in range(3_000)
    ]
    pieces = table(rows, PIECE_SCHEMA)
    config = packing.SearchConfig(shard_pieces=500, children_per_epoch=20)
    packed = packing.pack_pieces(pieces, 100, config).collect()
    unsharded = Island(
        np.array([length for _, length in rows]), 100, np.random.default_rng(0)
    )

    assert sorted(row[:2] for row in packed) == rows
    assert (
        count_sequences(packed, 100)
        <= 1.005 * unsharded.cost(unsharded.founders(1)[0])[0]
    )
    assert sorted(
        packing.pack_pieces(pieces.repartition(3), 100, config).collect()
    ) == sorted(packed)


def test_edge_case_documents_round_trip_through_packing(
    table, tokenizer_folder, ids_of
):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 15),
        (4, " a" * 16),
        (5, make_prose(3_000, 5)),
        (None, "no id"),
    ]
    docs = table(
        [(*row, 0) for row in [*rows, rows[1]]],
        "doc_id bigint, text string, length int",
    )
    vocabulary = Vocabulary.from_json(tokenizer_folder / queries.PACKING_TOKENIZER)
    pieces = packing.tokenize_and_split(docs, vocabulary, end_id=2, capacity=16)
    packed = packing.pack_pieces(
        pieces.selectExpr("*", "'mine' AS rank", "-1 AS offset"), 16
    ).cache()

    assert count_sequences(packed.collect(), 16)
    splits = packed.filter("doc_id < 5").select(
        "doc_id", "piece", "start", "length", "rank"
    )
    assert sort_rows(splits.collect()) == [
        (1, 0, 0, 1, "mine"),
        (2, 0, 0, 1, "mine"),
        (2, 0, 0, 1, "mine"),
        (3, 0, 0, 16, "mine"),
        (4, 0, 0, 1, "mine"),
        (4, 1, 1, 16, "mine"),
    ]
    restored = defaultdict(dict)
    for sequence in packing.assemble_sequences(packed).collect():
        for part in sequence.pieces:
            ids = np.frombuffer(sequence.ids, "<u4")[part.offset :][: part.length]
            restored[part.doc_id][part.piece] = ids.tolist()
    packed.unpersist()
    for doc_id, text in rows:
        assert [
            n for _, ids in sorted(restored[doc_id].items()) for n in ids
        ] == ids_of(text)


def test_accepts_empty_input_and_rejects_invalid_lengths(table):
    assert queries.build_packing_plan(table([])).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            table([(1, 0), (2, None), (3, 11), (4, 10)], PIECE_SCHEMA), 10
        )


def test_query_preserves_all_tokens_and_packs_near_lower_bound(
    spark, sample_folder, ids_of
):
    expected = []
    for doc in pq.read_table(f"{sample_folder}/documents.parquet").to_pylist():
        ids = np.array(ids_of(doc["text"]), "<u4")
        for piece, end in enumerate(
            range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        ):
            start = max(end - 1024, 0)
            expected.append(
                (doc["doc_id"], piece, start, end - start, zlib.crc32(ids[start:end]))
            )

    rows = queries.packed_documents(spark, sample_folder).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert count_sequences(rows, 1024) <= 1.005 * math.ceil(
        sum(row.length for row in rows) / 1024
    )
