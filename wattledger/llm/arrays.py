"""Working on whole Arrow batches of texts inside a task.

A ragged array is a flat array of values with `offsets`: row i is `values[offsets[i]:offsets[i+1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_SIZE = 2**21


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of consecutive rows with these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of every range `start, start + 1, ...` of its length, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def iter_row_spans(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Runs of whole rows that hold about `size` values each."""
    changes = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
    return pairwise([*changes.tolist(), len(offsets) - 1])


def slices(batches: Iterable[pa.Array], size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Batches of texts or lists, recut so that working memory follows `size` or the longest row."""
    for batch in batches:
        measure = (
            pc.list_value_length if pa.types.is_nested(batch.type) else pc.binary_length
        )
        for start, end in iter_row_spans(
            lengths_to_offsets(measure(batch).fill_null(0).to_numpy()), size
        ):
            yield batch[start:end]
    # Workers outlive their tasks, and Arrow's allocator would keep the most that any of them took.
    pa.default_memory_pool().release_unused()


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Strings or binaries as a ragged array of bytes, in which null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, values = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(values, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A ragged array of bytes as binaries, without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """A ragged array as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class EncodedWords(NamedTuple):
    """The words of some texts, as a ragged array of `numbers` that point into `distinct`."""

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in every batch and process."""
        words = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)[
            self.numbers
        ]


def split_words(texts: pa.Array) -> EncodedWords:
    """The runs of characters between ASCII white space. A null text has none."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = parts.flatten()
    filled = pc.binary_length(flat).to_numpy() > 0
    encoded = pc.dictionary_encode(flat if filled.all() else flat.filter(filled))
    offsets = lengths_to_offsets(filled)[
        lengths_to_offsets(pc.list_value_length(parts).to_numpy())
    ]
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)
