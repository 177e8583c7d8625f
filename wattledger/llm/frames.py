"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    named_struct,
    pmod,
    transform,
    xxhash64,
)

from wattledger.scratch import staged

Stage = Callable[[DataFrame], DataFrame]

# One bucket per bit of the 64-bit mask that tracks which salts a key uses.
_NUM_SALT_BUCKETS = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def row_key(identifier: Column | str, content: Column | str) -> Column:
    """Build a non-null composite key that distinguishes rows with null or duplicate IDs.

    Keys sort by ID, nulls last. Rows share a key only if both their ID and content match.
    """
    return named_struct(
        lit("no_id"),
        isnull(identifier),
        lit("id"),
        identifier,
        lit("content_hash"),
        xxhash64(content),
    )


def sample_by_hash(
    df: DataFrame, sample_size: int, approx_count: int, seed: int = 0
) -> DataFrame:
    """Deterministically sample up to `sample_size` distinct rows from about `approx_count` rows.

    Rows are filtered by hash before the shuffle, then deduplicated and ordered by hash.
    """
    row_hash = xxhash64(*df.columns, lit(seed))
    threshold = min(2 * sample_size * 2**64 // max(approx_count, 1), 2**64 - 1) - 2**63
    return (
        df.filter(row_hash <= threshold).distinct().orderBy(row_hash).limit(sample_size)
    )


@contextmanager
def workspace() -> Iterator[Stage]:
    """Yield a function that materializes DataFrames to shared storage, cleaning up on exit."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(staged(df))


class SaltedJoin:
    """A many-to-one join that uses salting to handle skewed keys.

    Each row is salted with a hash of `salt_cols` and joined on key and salt. A lookup row is
    replicated only to the salts its key uses, so rare keys add little or no replication.
    """

    def __init__(self, df: DataFrame, key: str, *salt_cols: str) -> None:
        self._key = key
        self._rows = df.withColumn(
            "salt", pmod(xxhash64(*salt_cols), _NUM_SALT_BUCKETS).cast("int")
        )

    def summarize(self, *aggregates: Column) -> DataFrame:
        """Aggregate by key with a map-side combine, adding the `salts` bitmask used by `join`."""
        salt_bit = call_function("shiftleft", lit(1).cast("bigint"), col("salt"))
        return self._rows.groupBy(self._key).agg(
            bit_or(salt_bit).alias("salts"), *aggregates
        )

    def join(self, summary_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join to the output of `summarize`, which may be filtered or have extra columns."""
        used_salts = F.filter(
            lit(list(range(_NUM_SALT_BUCKETS))),
            lambda salt: bit_get("salts", salt) == 1,
        )
        replicated_df = summary_df.withColumn("salt", explode(used_salts)).drop("salts")
        return self._rows.join(replicated_df, [self._key, "salt"], how).drop("salt")

    def look_up(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join to a lookup table that has at most one row per key."""
        return self.join(self.summarize().join(lookup_df, self._key), how)
