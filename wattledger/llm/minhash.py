"""b-bit MinHash (Li and König, 2010) over word shingles, as column functions."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wattledger.llm import arrays

# Skip exact comparison only if a pair's estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 5.5
# Hash texts in slices small enough to stay in the CPU cache across all hash functions.
_SKETCH_BYTES = 2**19
_MEMBERS_PER_SLICE = 256


def _generate_odd_multipliers(count: int) -> np.ndarray:
    return arrays.mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def _deduplicate_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], arrays.lengths_to_offsets(is_first[:-1])[offsets]


def _unnest(groups: pa.Array) -> tuple[pa.StructArray, np.ndarray]:
    return groups.flatten(), arrays.lengths_to_offsets(
        pc.list_value_length(groups).to_numpy()
    )


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and the similarity threshold for near-duplicate detection.

    Each text is represented as a set of shingles of `shingle_words` words, with ASCII letters
    lowercased; a shorter text yields a single shingle. The signature stores the lowest `bits` bits
    of each of the `hashes` MinHash values. Two texts are candidates if all `band_rows` full values
    match in any of the `bands` bands. With the defaults, the false negative rate is about 1e-6 at
    the threshold and about 1e-8 at a similarity of 0.8.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    hashes: int = 256
    bits: int = 2
    bands: int = 36
    band_rows: int = 4

    def __post_init__(self) -> None:
        if self.hashes % 64 or self.bands * self.band_rows > self.hashes:
            raise ValueError(
                "hashes must be a multiple of 64 and enough for all bands."
            )

    def _shingles(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a ragged array with one row of words per shingle, zero-padding short shingles."""
        padding = self.shingle_words - 1
        lengths = np.diff(offsets)
        starts = offsets[:-1] + padding * np.arange(len(lengths))
        padded = np.zeros(
            len(words) + padding * len(lengths) + self.shingle_words, words.dtype
        )
        padded[arrays.concat_ranges(starts, lengths)] = words
        counts = np.maximum(lengths - padding, np.minimum(lengths, 1))
        windows = sliding_window_view(padded, self.shingle_words)
        return windows[arrays.concat_ranges(starts, counts)], arrays.lengths_to_offsets(
            counts
        )

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        has_shingles = np.diff(offsets) > 0
        starts = offsets[:-1][has_shingles]
        keys = shingles.astype(np.uint32)
        raw_minima = np.empty((self.hashes, len(starts)), np.uint32)
        permuted = np.empty_like(keys)
        for multiplier, row in zip(
            _generate_odd_multipliers(self.hashes).astype(np.uint32), raw_minima
        ):
            np.minimum.reduceat(
                np.multiply(keys, multiplier, out=permuted), starts, out=row
            )
        minima = np.zeros((len(has_shingles), self.hashes), np.uint64)
        minima[has_shingles] = raw_minima.T
        # Remix, since multiplication alone leaves the low bits correlated across hash functions.
        return arrays.mix64(minima + _generate_odd_multipliers(self.hashes))

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of the text's `n_shingles`, packed `signature` and per-band `buckets`."""

        @arrow_udf("n_shingles bigint, signature binary, buckets array<bigint>")
        def sketch_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in arrays.slices(batches, _SKETCH_BYTES):
                words = arrays.split_words(pc.ascii_lower(texts))
                windows, offsets = self._shingles(words.hashes(), words.offsets)
                shingle_hashes = arrays.mix64(
                    windows @ _generate_odd_multipliers(self.shingle_words)
                )
                shingles, offsets = _deduplicate_per_row(shingle_hashes, offsets)
                minima = self._minima(shingles, offsets)

                rows = np.arange(len(texts) + 1)
                bit_planes = [
                    minima & np.uint64(1 << bit) > 0 for bit in range(self.bits)
                ]
                packed = np.packbits(np.hstack(bit_planes), axis=1)
                signatures = arrays.from_bytes(packed.ravel(), rows * packed.shape[1])
                bands = minima[:, : self.bands * self.band_rows].reshape(
                    -1, self.band_rows
                )
                buckets = arrays.to_lists(
                    bands.sum(axis=1).view(np.int64), rows * self.bands
                )
                yield pa.StructArray.from_arrays(
                    [np.diff(offsets), signatures.cast(pa.binary()), buckets],
                    ["n_shingles", "signature", "buckets"],
                )

        return sketch_texts(text)

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Unpack signatures into 64-bit words, indexed by (text, bit plane, word)."""
        return (
            arrays.to_bytes(signatures)[0]
            .view(np.uint64)
            .reshape(-1, self.bits, self.hashes // 64)
        )

    def estimates(self, signatures: np.ndarray) -> np.ndarray:
        """Estimate pairwise Jaccard similarity from unpacked signatures, corrected for collisions."""
        mismatches = np.zeros((len(signatures), len(signatures)), np.int32)
        for bit_planes in signatures.transpose(2, 1, 0):
            mismatch_mask = np.bitwise_or.reduce(
                bit_planes[:, :, None] ^ bit_planes[:, None, :]
            )
            mismatches += np.bitwise_count(mismatch_mask)
        return 1 - mismatches / (self.hashes * (1 - 2.0**-self.bits))

    def _promising(
        self, signatures: np.ndarray, labels: np.ndarray, sides: np.ndarray
    ) -> np.ndarray:
        threshold = self.threshold_percent / 100
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.hashes) / (
            1 - collision_prob
        )
        is_eligible = (labels[:, None] != labels) & (sides[:, None] == -sides)
        return is_eligible & (
            self.estimates(signatures) >= threshold - _STANDARD_ERRORS * std_error
        )

    def _promising_pairs(
        self, members: pa.StructArray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        signatures = self.unpack(members.field("signature"))
        labels = members.field("label").to_numpy()
        sides = members.field("side").to_numpy()
        for start, end in pairwise(offsets.tolist()):
            yield self._promising(
                signatures[start:end], labels[start:end], sides[start:end]
            )

    def screen(self, group: Column) -> Column:
        """Filter an array of (node, label, side, signature) to members with a candidate match.

        Two members are compared if their labels differ and their sides sum to zero.
        """

        @arrow_udf(
            "array<struct<node bigint, label bigint, side int, signature binary>>"
        )
        def screen_groups(groups: pa.Array) -> pa.Array:
            members, offsets = _unnest(groups)
            masks = [
                pairs.any(axis=1) for pairs in self._promising_pairs(members, offsets)
            ]
            is_candidate = np.concatenate([np.zeros(0, bool), *masks])
            return arrays.to_lists(
                members.filter(is_candidate),
                arrays.lengths_to_offsets(is_candidate)[offsets],
            )

        # Mark as nondeterministic so a later filter won't rerun it in a second Python worker per task.
        return screen_groups.asNondeterministic()(group)

    def _exact_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as collision-free integer ids."""
        words = arrays.split_words(pc.ascii_lower(texts))
        windows, offsets = self._shingles(words.numbers + 1, words.offsets)
        byte_offsets = (
            np.arange(len(windows) + 1) * self.shingle_words * windows.itemsize
        )
        shingle_ids = pc.dictionary_encode(
            arrays.from_bytes(windows.ravel(), byte_offsets)
        ).indices
        shingle_ids, offsets = _deduplicate_per_row(
            shingle_ids.to_numpy().copy(), offsets
        )
        return np.split(shingle_ids, offsets[1:-1])

    def _merge(
        self,
        labels: np.ndarray,
        pairs: np.ndarray,
        shingle_sets: list,
        mask: np.ndarray,
    ) -> None:
        """Give matching members their minimum label in place, skipping already connected pairs."""
        for member in np.flatnonzero(pairs.any(axis=1)):
            candidates = np.flatnonzero(pairs[member] & (labels != labels[member]))
            if not len(candidates):
                continue
            member_set = shingle_sets[member]
            candidate_sets = [shingle_sets[i] for i in candidates]
            sizes = np.fromiter(map(len, candidate_sets), np.int64)
            mask[member_set] = True
            overlap = np.add.reduceat(
                mask[np.concatenate(candidate_sets)],
                arrays.lengths_to_offsets(sizes)[:-1],
            )
            mask[member_set] = False
            matches = candidates[
                100 * overlap
                >= self.threshold_percent * (len(member_set) + sizes - overlap)
            ]
            labels_to_merge = np.append(labels[matches], labels[member])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()

    def confirm(self, group: Column) -> Column:
        """Return (source, target) edges connecting the labels of a group's near duplicates.

        Takes an array of (label, side, signature, text) and checks the exact Jaccard similarity of
        the pairs that pass `screen`. Returns fewer edges than there are members.
        """

        @arrow_udf("array<struct<source bigint, target bigint>>")
        def confirm_groups(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for groups in arrays.slices(batches, _MEMBERS_PER_SLICE):
                members, offsets = _unnest(groups)
                shingle_sets = self._exact_sets(members.field("text"))
                mask = np.zeros(sum(map(len, shingle_sets)), bool)
                old_labels = members.field("label").to_numpy()
                new_labels = old_labels.copy()
                for start, pairs in zip(
                    offsets, self._promising_pairs(members, offsets)
                ):
                    rows = slice(start, start + len(pairs))
                    self._merge(
                        new_labels[rows], np.triu(pairs), shingle_sets[rows], mask
                    )
                changed = old_labels != new_labels
                edges = pa.StructArray.from_arrays(
                    [old_labels[changed], new_labels[changed]], ["source", "target"]
                )
                yield arrays.to_lists(
                    edges, arrays.lengths_to_offsets(changed)[offsets]
                )

        return confirm_groups(group)
