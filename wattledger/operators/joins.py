"""Join and merge utilities shared across jobs."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 * 1024**2

# A Bloom filter of 2^20 words has a false positive rate of about 5% at ten million keys.
_SIEVE_WORDS = 2**20
_SIEVE_HASH_SHIFTS = (34, 40, 46, 52)


def _is_small(df: DataFrame) -> bool:
    row_bytes = octet_length(struct("*").cast("string"))
    row_count, total_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    return row_count <= MAX_BROADCAST_ROWS and (total_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is within the row and byte limits; otherwise return it as is."""
    return broadcast(df) if _is_small(df) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def bloom_filter(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is in `keys_df`, plus some false positives, without shuffling `df`."""
    return bloom_split(df, keys_df, keys)[0]


def bloom_split(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `keys_df` and rows whose key definitely is not.

    Uses a blocked Bloom filter stored as a DataFrame. Each key sets four bits in one of a fixed
    number of 64-bit words, so the broadcast size is bounded regardless of the number of keys.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(_SIEVE_WORDS))
    # shiftleft uses only the low six bits of the shift amount, so no masking is needed.
    bit_positions = [
        shiftrightunsigned(key_hash, shift).cast("int") for shift in _SIEVE_HASH_SHIFTS
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    bloom_df = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (col("_word") == word_index) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    candidates = df.join(bloom_df, might_contain, "left_semi")
    return candidates, df.join(bloom_df, might_contain, "left_anti")


def look_up(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of a large table whose key is in `batch`, avoiding a full-table shuffle."""
    batch_keys = batch.select(*keys)
    if _is_small(batch_keys):
        return join_null_safe(target, broadcast(batch_keys), keys, "left_semi")
    return join_null_safe(
        bloom_filter(target, batch_keys, keys), batch_keys, keys, "left_semi"
    )


class KeySplit(NamedTuple):
    """A table's `matched` rows and its unmatched rows, either unshuffled (`in_place`) or `shuffled`."""

    matched: DataFrame
    in_place: DataFrame
    shuffled: DataFrame


def split_by_keys(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> KeySplit:
    """Split a large table by whether each key is in `batch`, shuffling only candidate matches."""
    batch_keys = batch.select(*keys).distinct()
    if _is_small(batch_keys):
        batch_keys = broadcast(batch_keys)
        matched = join_null_safe(target, batch_keys, keys, "left_semi")
        return KeySplit(
            matched, without(target, batch_keys, keys), target.filter(lit(False))
        )
    candidates, non_candidates = bloom_split(target, batch_keys, keys)
    matched = join_null_safe(candidates, batch_keys, keys, "left_semi")
    return KeySplit(matched, non_candidates, without(candidates, batch_keys, keys))


def candidate_existing_keys(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys of `batch` that exist in `target`, plus some false positives.

    Only key hashes are shuffled, which is efficient for two large inputs with little overlap.
    """
    key_hash = xxhash64(*keys).alias("_digest")
    common_hashes = target.select(key_hash).join(
        batch.select(key_hash), "_digest", "left_semi"
    )
    return bloom_filter(batch.select(*keys, key_hash), common_hashes, ["_digest"]).drop(
        "_digest"
    )


def rows_to_insert(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows an insert-only merge adds: one source row per non-null key not in `target`."""
    return source.join(target, list(keys), "left_anti").dropDuplicates(list(keys))


def without(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `other`, using a null-safe anti join."""
    return join_null_safe(df, other.select(*keys), keys, "left_anti")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all `source` rows plus the `target` rows whose key is not in `source`."""
    return without(target, source, keys).unionByName(source.selectExpr(*target.columns))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row, computing them concurrently."""
    combined = union_all(*summaries)
    return combined.agg(*[F.max(column).alias(column) for column in combined.columns])
