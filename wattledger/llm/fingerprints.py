"""Order MinHash fingerprints (Marçais et al., 2019) using only Spark SQL functions.

Standard MinHash treats text as a set of k-mers, so it ignores reordering and repetition. Order
MinHash tags each k-mer with its occurrence number. Each fingerprint slot selects the smallest few
k-mers under its own permutation and hashes them in text order, so fewer slots match as edit
distance grows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    call_function,
    get,
    greatest,
    lit,
    log2,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wattledger.llm.frames import let, null_to_empty

NUM_SLOTS = 64
KMER_WORDS = 2
TUPLE_SIZE = 2

# Thai, Lao and CJK scripts are written without spaces, so each character counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}"
_WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,32}}+|[{_UNSPACED_SCRIPT_RANGES}]"

# Pack each element into a long for fast sorting: hash in the high bits, position in the low bits.
_POSITION_BITS = 28
_POSITION_MASK = 2**_POSITION_BITS - 1


def _element(digest: Column, position: Column) -> Column:
    return _extract_hash(digest).bitwiseOR(position)


def _extract_hash(element: Column) -> Column:
    return element.bitwiseAND(~_POSITION_MASK)


def _extract_position(element: Column) -> Column:
    return element.bitwiseAND(_POSITION_MASK)


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than `value`, using binary search."""

    def search_step(count: Column, exponent: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    exponents = sequence(log2(size(sorted_array) + 1).cast("int"), lit(0), lit(-1))
    return aggregate(exponents, lit(0), search_step)


def _kmers(words: Column, k: int) -> Column:
    def hash_kmer(position: Column) -> Column:
        return _element(
            xxhash64(*[get(words, position + i) for i in range(k)]), position
        )

    return transform(sequence(lit(0), greatest(size(words) - k, lit(0))), hash_kmer)


def _rehash_repeated_kmers(kmers: Column) -> Column:
    """Rehash each repeated k-mer with its occurrence number. `kmers` must be sorted."""

    def rehash_if_repeated(element: Column, index: Column) -> Column:
        occurrence = index - count_below(kmers, _extract_hash(element))
        rehashed = _element(
            xxhash64(_extract_hash(element), occurrence), _extract_position(element)
        )
        return when(
            get(kmers, index - 1) >= _extract_hash(element), rehashed
        ).otherwise(element)

    return transform(kmers, rehash_if_repeated)


def _compute_slots(ring: Column, slots: int, tuple_size: int) -> Column:
    """Compute each slot from the elements that follow its start point on the hash ring."""

    def hash_tuple(start_index: Column) -> Column:
        min_elements = array(
            *[ring[(start_index + i) % size(ring)] for i in range(tuple_size)]
        )
        position_hash_pairs = transform(
            min_elements,
            lambda element: struct(
                _extract_position(element), _extract_hash(element).alias("hash")
            ),
        )
        return F.hash(sort_array(position_hash_pairs)["hash"])

    slot_starts = lit([slot * 2**64 // slots - 2**63 for slot in range(slots)])
    return transform(
        transform(slot_starts, lambda start: count_below(ring, start)), hash_tuple
    )


def fingerprint(
    text: Column | str,
    slots: int = NUM_SLOTS,
    k: int = KMER_WORDS,
    tuple_size: int = TUPLE_SIZE,
) -> Column:
    """Compute a fingerprint of `slots` integers from the full text's k-mers of `k` words.

    Texts with the same word sequence have the same fingerprint regardless of whitespace. Fewer than
    `k` words form a single k-mer, so null, empty and blank texts share one fingerprint.
    """
    if min(slots, k, tuple_size) < 1:
        raise ValueError("slots, k and tuple_size must be positive.")
    words = regexp_extract_all(null_to_empty(text), lit(_WORD_PATTERN), 0)
    kmers = sort_array(let(words, lambda word_array: _kmers(word_array, k)))
    return let(
        sort_array(let(kmers, _rehash_repeated_kmers)),
        lambda ring: _compute_slots(ring, slots, tuple_size),
    )


def similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots (0 to 1), or null if either fingerprint is null."""
    matches = F.filter(
        zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return array_size(matches) / array_size(left)


def to_hex(signature: Column | str) -> Column:
    """Format a fingerprint as a hex string with eight digits per slot."""
    hex_slots = transform(
        signature,
        lambda slot: lpad(F.hex(slot.cast("bigint").bitwiseAND(2**32 - 1)), 8, "0"),
    )
    return lower(array_join(hex_slots, ""))
