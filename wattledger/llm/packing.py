"""Pack tokenized documents into as few fixed-length training sequences as possible.

Pieces are ranked by length and assigned round-robin to shards of bounded size, so every shard has
the corpus's length distribution and sharding barely affects packing efficiency. Each shard is
packed by an island-model genetic algorithm. Islands are separate rows that any task can evolve, and
after each epoch a shuffle migrates every island's best packing to the next island in its ring.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    first,
    flatten,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wattledger.llm import arrays
from wattledger.llm.bpe import Vocabulary
from wattledger.llm.genetic import Island
from wattledger.scratch import checkpoint

SEQUENCE_TOKENS = 1024


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search settings. Memory per task scales with `shard_pieces` times `population`."""

    shard_pieces: int = 8192
    islands: int = 4
    population: int = 4
    epochs: int = 3
    children_per_epoch: int = 300
    seed: int = 0


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it only if it exceeds `capacity`.

    Returns the id, `piece` (zero-based), `start`, `length` and `ids` (little-endian 32-bit
    integers). Every piece except a document's first has exactly `capacity` tokens. Null or empty
    text yields only `end_id`. Rows with null or duplicate ids are processed normally, and other
    columns are dropped.
    """

    @arrow_udf("array<struct<piece int, start bigint, length bigint, ids binary>>")
    def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.slices(batches):
            ids, offsets = vocabulary.encode_batch(texts)
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            full_pieces, remainder = np.divmod(np.diff(offsets), capacity)
            piece_counts = full_pieces + 1
            piece_index = arrays.concat_ranges(
                np.zeros_like(piece_counts), piece_counts
            )
            end = np.repeat(remainder + 1, piece_counts) + piece_index * capacity
            start = np.maximum(end - capacity, 0)
            packed_ids = arrays.from_bytes(
                ids, arrays.lengths_to_offsets(end - start) * ids.itemsize
            )
            pieces = pa.StructArray.from_arrays(
                [
                    piece_index.astype(np.int32),
                    start,
                    end - start,
                    packed_ids.cast(pa.binary()),
                ],
                ["piece", "start", "length", "ids"],
            )
            yield arrays.to_lists(pieces, arrays.lengths_to_offsets(piece_counts))

    return docs.select(id_column, inline(encode_pieces(make_valid_utf8(text_column))))


def _rank_by_length(pieces: DataFrame, length_counts: list[int]) -> DataFrame:
    """Add a zero-based `rank` by length, salting each length's n pieces into sqrt(n) partitions."""

    def lookup_by_length(values: list[int]) -> Column:
        return expr(f"array({', '.join(f'{value}L' for value in values)})")[
            col("length")
        ]

    num_salts = lookup_by_length([math.isqrt(count) + 1 for count in length_counts])
    first_rank = lookup_by_length(list(accumulate(length_counts, initial=0)))
    salted = pieces.withColumn("part", pmod("digest", num_salts))
    salt_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    start_ranks = (
        salted.groupBy("length", "part")
        .count()
        .withColumn("start", first_rank + salt_offset)
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "part").orderBy("digest")
    )
    numbered = salted.withColumn("place", row_number).join(
        start_ranks, ["length", "part"]
    )
    return numbered.select(
        "row", "length", (col("start") + col("place") - 1).alias("rank")
    )


def _evolve_islands(
    islands: DataFrame, capacity: int, search: SearchConfig, epoch: int
) -> DataFrame:
    @arrow_udf("array<array<int>>")
    def evolve(
        seeds: pa.Array, shard_lengths: pa.Array, populations: pa.Array
    ) -> pa.Array:
        results = []
        for seed, lengths, packings in zip(
            seeds.to_pylist(), shard_lengths, populations
        ):
            island = Island(
                lengths.values.to_numpy(), capacity, np.random.default_rng(abs(seed))
            )
            population = [packing.values.to_numpy() for packing in packings]
            population = population or island.founders(search.population)
            results.append(
                island.evolve(population, search.population, search.children_per_epoch)
            )
        return pa.array(results, pa.list_(pa.list_(pa.int32())))

    seed = xxhash64("shard", "island", lit(epoch), lit(search.seed))
    return islands.withColumn("population", evolve(seed, "lengths", "population"))


def _migrate_best_packings(
    islands: DataFrame, search: SearchConfig, tasks: int
) -> DataFrame:
    """Copy each island's best packing into the population of the next island in the ring."""
    migrant = struct(
        ((col("island") + 1) % search.islands).alias("island"),
        F.slice("population", 1, 1).alias("population"),
    )
    assignments = inline(array(struct("island", "population"), migrant))
    shuffled = islands.select("shard", "lengths", assignments).repartition(
        tasks, "shard", "island"
    )
    return shuffled.groupBy("shard", "island").agg(
        first("lengths").alias("lengths"),
        sort_array(flatten(collect_list("population"))).alias("population"),
    )


def _compute_placements(
    pieces: DataFrame, count: int, capacity: int, search: SearchConfig
) -> DataFrame:
    """Return the `sequence_id` and `offset` for each `rank`. Sequence ids are less than `count`."""
    num_shards = max(math.ceil(count / search.shard_pieces), 1)
    # Island rows are small but CPU-intensive, so the partition count is not based on data size.
    tasks = max(pieces.sparkSession.sparkContext.defaultParallelism, num_shards // 4)
    shard_lengths = pieces.groupBy((col("rank") % num_shards).alias("shard")).agg(
        sort_array(collect_list("length")).alias("lengths")
    )
    islands = shard_lengths.select(
        "*",
        explode(sequence(lit(0), lit(search.islands - 1))).alias("island"),
        array().cast("array<array<int>>").alias("population"),
    )
    islands = _evolve_islands(
        islands.repartition(tasks, "shard", "island"), capacity, search, epoch=0
    )
    for epoch in range(1, search.epochs):
        islands = _evolve_islands(
            _migrate_best_packings(islands, search, tasks), capacity, search, epoch
        )

    best_packing = col("population")[0]
    candidate = struct(array_max(best_packing), best_packing.alias("bins"), "lengths")
    shard_best = (
        islands.groupBy("shard")
        .agg(F.min(candidate).alias("best"))
        .select("shard", "best.*")
    )
    placements = shard_best.select(
        "shard", posexplode(arrays_zip("bins", "lengths"))
    ).select(
        (col("pos").cast("bigint") * num_shards + col("shard")).alias("rank"),
        (col("col.bins").cast("bigint") * num_shards + col("shard")).alias(
            "sequence_id"
        ),
        col("col.lengths").alias("length"),
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("rank"))
    )
    return placements.select(
        "rank", "sequence_id", (end_offset - col("length")).alias("offset")
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Bin-pack rows by `length`, assigning each a `sequence_id` and an `offset` in that sequence.

    Sequences have no gaps and at most `capacity` tokens; their ids are not consecutive. The result
    depends on the rows and the seed, not on partitioning. Duplicate rows are placed separately, and
    other columns pass through. A length outside 1 to `capacity` raises `ValueError`.
    """
    row, length = struct("*"), col("length")
    checkpointed = checkpoint(
        pieces.select(
            row.alias("row"),
            when(length.between(1, capacity), length)
            .otherwise(0)
            .cast("int")
            .alias("length"),
            xxhash64(row.cast("string")).alias("digest"),
        )
    )
    histogram = dict(checkpointed.groupBy("length").count().collect())
    if 0 in histogram:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}."
        )
    counts = [histogram.get(size, 0) for size in range(capacity + 1)]

    ranked = _rank_by_length(checkpointed, counts)
    placements = _compute_placements(
        ranked.filter(length < capacity), sum(counts[:-1]), capacity, search
    )
    # A full piece gets its own sequence and uses its rank as the id. Full pieces rank last, so
    # these ids cannot collide with those of packed sequences.
    placed_row = col("row").withField("sequence_id", coalesce("sequence_id", "rank"))
    placed_row = placed_row.withField("offset", coalesce("offset", lit(0)))
    return (
        ranked.join(placements, "rank", "left")
        .select(placed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its concatenated `ids` and its `pieces`, in offset order."""
    piece = struct("offset", id_column, "piece", "length", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("parts")
    )
    return grouped.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )
