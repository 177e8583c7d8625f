"""Exact top-k inner product search using TPUT (three-phase uniform threshold; Cao and Wang, 2004).

The dimensions are split into m slices, so a score is the sum of m partial scores, and each slice
produces its own ranked list of candidates.

1. Take the top k of each list. A query's k-th highest full score among them is its cutoff, a lower
   bound on its final k-th score.
2. Apply the cutoff to all lists. A candidate that reaches it must score at least cutoff / m in some
   slice, so each list emits only the entries that meet that uniform threshold. Candidates whose
   upper bound is below the cutoff are pruned.
3. Compute exact scores for the remaining candidates that have missing partial scores.

Queries and candidates are cogrouped into tiles of bounded size. One task processes all lists of a
tile, so the phase 2 entries, which are a fixed fraction of all pairs, are never shuffled.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    floor,
    isnan,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from wattledger.scratch import checkpoint

_INT64_INFO = np.iinfo(np.int64)
_QUERIES_PER_BATCH = 256
_PAIRS_PER_BATCH = 8_192

Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TilingConfig:
    """Slice count and tile sizes used to partition the work. They do not affect the result."""

    slices: int = 2
    queries: int = 2_048
    candidates: int = 4_096


def quantize(vector: Column | str, scale: float) -> Column:
    """Map each component x to floor(scale * x). Return null if any is null or non-finite."""
    is_invalid = exists(
        vector, lambda x: x.isNull() | isnan(x) | (F.abs(x) == math.inf)
    )
    return when(
        ~is_invalid, transform(vector, lambda x: floor(scale * x.cast("double")))
    )


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a zero-padded matrix whose dtype keeps products exact."""
    vectors = [table["vector"].combine_chunks() for table in tables]
    lengths_by_table = [pc.list_value_length(column).to_numpy() for column in vectors]
    width = max(int(lengths.max()) for lengths in lengths_by_table)
    matrices, score_bound = [], width
    for column, lengths in zip(vectors, lengths_by_table):
        matrix = np.zeros((len(column), width), np.int64)
        matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
        score_bound *= max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
        matrices.append(matrix)
    return [
        matrix.astype(np.float64 if score_bound < 2**48 else object)
        for matrix in matrices
    ]


def _as_long(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)


def _top_k_per_row(
    rows: np.ndarray, columns: np.ndarray, scores: np.ndarray, k: int
) -> Entries:
    """Return the k highest-scoring entries per row, breaking ties by the smaller column index."""
    order = np.lexsort((columns, ~scores, rows))
    order = order[np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k]
    return rows[order], columns[order], scores[order]


class _Tile:
    """A block of the score matrix, with queries as rows and candidates, sorted by id, as columns."""

    def __init__(
        self, queries: pa.Table, candidates: pa.Table, num_slices: int, k: int
    ) -> None:
        self._queries = queries
        self._slices = num_slices
        self._k = k
        self._ids = candidates["vec_id"].to_numpy()
        self._left, self._right = _to_padded_matrices(queries, candidates)
        own_index = pc.index_in(
            queries["own_id"], candidates["vec_id"].combine_chunks()
        )
        self._is_eligible = own_index.fill_null(-1).to_numpy()[:, None] != np.arange(
            len(self._ids)
        )

    def _lists(self) -> Iterator[np.ndarray]:
        for slice_index in range(self._slices):
            dimensions = np.arange(slice_index, self._left.shape[1], self._slices)
            yield self._left[:, dimensions] @ self._right[:, dimensions].T

    def _resolve(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        scores = np.empty(len(rows), self._left.dtype)
        for start in range(0, len(rows), _PAIRS_PER_BATCH):
            pairs = slice(start, start + _PAIRS_PER_BATCH)
            scores[pairs] = (self._left[rows[pairs]] * self._right[columns[pairs]]).sum(
                axis=1
            )
        return scores

    def nominate(self) -> Entries:
        """Run phase 1: shortlist each slice's top k and return the k best by full score.

        Partial scores can be negative, so only full scores give a valid lower bound.
        """
        is_shortlisted = np.zeros_like(self._is_eligible)
        depth = min(self._k + 1, len(self._ids))
        for partial in map(_as_long, self._lists()):
            min_score = np.partition(partial, -depth, axis=1)[:, [-depth]]
            rows, columns = np.nonzero((partial >= min_score) & self._is_eligible)
            is_shortlisted[
                _top_k_per_row(rows, columns, partial[rows, columns], self._k)[:2]
            ] = True
        rows, columns = np.nonzero(is_shortlisted)
        return _top_k_per_row(
            rows, columns, _as_long(self._resolve(rows, columns)), self._k
        )

    def collect_and_resolve(self) -> Entries:
        """Run phases 2 and 3: prune candidates by the cutoff and return the exact top k."""
        cutoff = self._queries["cutoff"].to_numpy().astype(self._left.dtype)
        cutoff[cutoff == _INT64_INFO.min] = -(2**256)
        # Ties go to the smaller id, so a candidate with an id above `cutoff_id` must score higher.
        must_exceed = self._ids > self._queries["cutoff_id"].to_numpy()[:, None]
        min_to_tie, min_to_exceed = (
            -(-(cutoff + delta) // self._slices)[:, None] for delta in (0, 1)
        )
        threshold = np.where(must_exceed, min_to_exceed, min_to_tie)

        slice_hits = []
        for partial in self._lists():
            cells = np.flatnonzero((partial >= threshold) & self._is_eligible)
            slice_hits.append((cells, partial.ravel()[cells]))
        cells, hit_scores = map(np.concatenate, zip(*slice_hits))
        cells, inverse, hit_counts = np.unique(
            cells, return_inverse=True, return_counts=True
        )
        scores = np.zeros(len(cells), hit_scores.dtype)
        np.add.at(scores, inverse, hit_scores)

        rows, columns = np.divmod(cells, len(self._ids))
        missing_counts = self._slices - hit_counts
        upper_bound = scores + missing_counts * (threshold[rows, columns] - 1)
        is_viable = upper_bound >= cutoff[rows] + must_exceed[rows, columns]
        is_unresolved = is_viable & (missing_counts > 0)
        scores[is_unresolved] = self._resolve(
            rows[is_unresolved], columns[is_unresolved]
        )
        return _top_k_per_row(
            rows[is_viable], columns[is_viable], _as_long(scores[is_viable]), self._k
        )


class _TileGrid:
    """Runs one phase on every tile and merges the results into a top k for each query."""

    def __init__(
        self, query_count: int, candidates: DataFrame, k: int, tiling: TilingConfig
    ) -> None:
        self._k, self._slices = k, tiling.slices
        self._rows = max(math.ceil(query_count / tiling.queries), 1)
        self._columns = max(math.ceil(candidates.count() / tiling.candidates), 1)
        self._candidates = candidates.select(
            "*",
            self._every(self._rows).alias("row"),
            self._one("vec_id", self._columns).alias("column"),
        )

    @staticmethod
    def _one(id_column: str, num_blocks: int) -> Column:
        return pmod(xxhash64(id_column), num_blocks).cast("int")

    @staticmethod
    def _every(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def run(self, queries: DataFrame, phase: Callable[[_Tile], Entries]) -> DataFrame:
        k, num_slices = self._k, self._slices

        def run_tile(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
            candidates = candidates.sort_by("vec_id")
            results = [np.zeros((3, 0), np.int64)]
            for start in range(
                0, len(tile_queries) if len(candidates) else 0, _QUERIES_PER_BATCH
            ):
                batch = tile_queries.slice(start, _QUERIES_PER_BATCH)
                rows, columns, scores = phase(_Tile(batch, candidates, num_slices, k))
                query_ids = batch["query_id"].to_numpy()
                vec_ids = candidates["vec_id"].to_numpy()
                results.append(np.stack([query_ids[rows], vec_ids[columns], scores]))
            return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

        tiled = queries.select(
            "*",
            self._one("query_id", self._rows).alias("row"),
            self._every(self._columns).alias("column"),
        )
        tiles = tiled.groupBy("row", "column").cogroup(
            self._candidates.groupBy("row", "column")
        )
        entries = tiles.applyInArrow(
            run_tile, "query_id bigint, vec_id bigint, score bigint"
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = entries.select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        return ranked.filter(col("rank") <= k)


def _deduplicate_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    typed_df = df.select(
        col(id_column).cast("bigint").alias("vec_id"),
        col(vector_column).cast("array<bigint>").alias("vector"),
    )
    valid_df = typed_df.filter(
        col("vec_id").isNotNull() & ~exists("vector", lambda x: x.isNull())
    )
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    skip_own_id: bool = True,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need an integer id and an integer vector, such as the output of `quantize`. The
    score is the inner product, clamped to the int64 range, and ties go to the smaller id.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors are padded with zeros. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    query_df = _deduplicate_vectors(queries, id_column, vector_column).toDF(
        "query_id", "vector"
    )
    query_df = checkpoint(
        query_df.withColumn("own_id", when(lit(skip_own_id), col("query_id")))
    )
    # Identical vectors always tie, so keep only the first k, plus one in case a self-match is skipped.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    candidate_df = _deduplicate_vectors(
        candidates, id_column, vector_column
    ).withColumn("copy", duplicate_rank)
    grid = _TileGrid(
        query_df.count(),
        checkpoint(candidate_df.filter(col("copy") <= k + 1).drop("copy")),
        k,
        tiling,
    )

    cutoffs = (
        grid.run(query_df, _Tile.nominate)
        .groupBy("query_id")
        .agg(
            F.min("score").alias("cutoff"), max_by("vec_id", "rank").alias("cutoff_id")
        )
    )
    return grid.run(
        checkpoint(query_df.join(cutoffs, "query_id")), _Tile.collect_and_resolve
    )
