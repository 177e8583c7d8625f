"""Byte-level BPE encoding and decoding of Arrow batches using the tokenizers library."""

import base64
import codecs
import json
import string
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from wattledger.llm import arrays

# Limits for each Python worker's token ID cache: number of words and word length in bytes.
_CACHED_WORDS = 400_000
_CACHED_WORD_BYTES = 32

_IS_ASCII_SPACE, _IS_ASCII_LETTER, _IS_ASCII_PUNCTUATION = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (string.whitespace, string.ascii_letters, string.punctuation)
)
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_START_SPACE = _IS_ASCII_SPACE | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def byte_table() -> dict[int, int]:
    """Map bytes to code points, remapping space and non-printable bytes to 256 and above."""
    remapped = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    return {byte: byte for byte in range(256)} | {
        byte: 256 + i for i, byte in enumerate(remapped)
    }


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A byte-level BPE tokenizer serialized with each task, so executors need no local file."""

    definition: str = field(repr=False)
    token_bytes: pa.Array = field(repr=False)

    @classmethod
    def from_json(cls, path: str | Path) -> "Vocabulary":
        """Load a vocabulary from a tokenizers JSON file."""
        return cls._of(Tokenizer.from_file(str(path)))

    @classmethod
    def from_ranks(cls, path: str | Path) -> "Vocabulary":
        """Load a tiktoken file with one base64-encoded token and its rank per line.

        tiktoken merges the adjacent pair that forms the lowest-ranked token. The equivalent merge
        list contains every split of each token into two other tokens, ordered by rank.
        """
        byte_to_char = byte_table()
        lines = (line.partition(b" ") for line in Path(path).read_bytes().splitlines())
        ranks = {
            base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
            for token, _, rank in lines
            if rank
        }
        merges = [
            (token[:split], token[split:])
            for token in sorted(ranks, key=ranks.get)
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls._of(tokenizer)

    @classmethod
    def _of(cls, tokenizer: Tokenizer) -> "Vocabulary":
        definition = tokenizer.to_str()
        pre_tokenizer = json.loads(definition)["pre_tokenizer"] or {}
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if (
            tokenizer.normalizer is not None
            or not expected.items() <= pre_tokenizer.items()
        ):
            raise ValueError(
                "Expected byte-level BPE that neither normalizes nor adds a space."
            )
        char_to_byte = {character: byte for byte, character in byte_table().items()}
        tokens = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
        }
        added_tokens = tokenizer.get_added_tokens_decoder()
        tokens |= {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        # The extra entry after the highest ID is the fallback for unknown IDs.
        unknown_token = "\N{REPLACEMENT CHARACTER}".encode()
        token_bytes = [
            tokens.get(token_id, unknown_token) for token_id in range(max(tokens) + 2)
        ]
        return cls(definition, pa.array(token_bytes, pa.large_binary()))

    def token_lengths(self) -> np.ndarray:
        """Return the byte length of each token, indexed by token ID."""
        return pc.binary_length(self.token_bytes).fill_null(0).to_numpy()

    def encode_batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts into a ragged array of (token IDs, offsets)."""
        data, text_offsets = arrays.to_bytes(texts)
        split_offsets = _word_offsets(data, text_offsets)
        words = pc.dictionary_encode(arrays.from_bytes(data, split_offsets))
        word_ids = _word_cache(self.definition).ids_of(words.dictionary)
        id_bytes, word_offsets = arrays.to_bytes(word_ids.take(words.indices))
        ids = id_bytes.view(np.int32)
        return (
            ids,
            word_offsets[np.searchsorted(split_offsets, text_offsets)] // ids.itemsize,
        )

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        """Decode a batch of token ID lists to bytes."""
        unknown_id = len(self.token_bytes) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, token_offsets = arrays.to_bytes(self.token_bytes.take(ids))
        offsets = arrays.lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return arrays.from_bytes(data, token_offsets[offsets]).cast(pa.binary())


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where texts can be split without changing their token IDs.

    The pre-tokenizer regex always starts a new match at the last whitespace character before a
    non-whitespace character, and at punctuation that follows a letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = _IS_ASCII_SPACE.take(data[:-1]) & ~_MAY_START_SPACE.take(
        data[1:]
    )
    is_boundary[1:-1] |= _IS_ASCII_LETTER.take(data[:-1]) & _IS_ASCII_PUNCTUATION.take(
        data[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _WordCache(dict):
    """Cache of packed token IDs by word. The tokenizer runs only on a cache miss."""

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._characters = "".join(map(chr, byte_table().values()))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if text.removeprefix(" ").isalpha():
            # This is a single regex match, so skip pre-tokenization, which costs more than merging.
            tokens = self._merge(
                codecs.charmap_decode(word, "strict", self._characters)[0]
            )
        else:
            tokens = [
                token for piece, _ in self._split(text) for token in self._merge(piece)
            ]
        ids = array("i", [token.id for token in tokens]).tobytes()
        if len(word) <= _CACHED_WORD_BYTES:
            self[word] = ids
        return ids

    def ids_of(self, words: pa.Array) -> pa.Array:
        if len(self) > _CACHED_WORDS:
            # Evict the newest entries first, since frequent words tend to be cached early.
            while len(self) > _CACHED_WORDS * 3 // 4:
                self.popitem()
        packed_ids = map(self.__getitem__, words.to_numpy(zero_copy_only=False))
        return pa.array(list(packed_ids), pa.large_binary())


_word_cache = lru_cache(maxsize=2)(_WordCache)


def _character_spans(
    texts: pa.Array, token_lengths: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    data, text_offsets = arrays.to_bytes(texts)
    char_offsets = arrays.lengths_to_offsets(data & 0xC0 != 0x80).astype(np.int32)
    text_starts = np.repeat(char_offsets[text_offsets[:-1]], np.diff(offsets))
    bounds = arrays.lengths_to_offsets(token_lengths)
    return (
        char_offsets[bounds[:-1] + 1] - 1 - text_starts,
        char_offsets[bounds[1:]] - text_starts,
    )


def encode(
    text: Column | str, vocabulary: Vocabulary, round_trip: bool = False
) -> Column:
    """Tokenize the full text into a struct of `ids` and code point offsets `starts` and `ends`.

    If a character is split across tokens, each token's span includes it. Special tokens are
    neither added nor recognised. Null or empty text yields empty arrays, and invalid UTF-8 is
    replaced with U+FFFD.

    With `round_trip`, the struct also includes the `decoded` bytes. This avoids the second Python
    worker per task that a separate `decode_bytes` call would need.
    """
    field_names = ["ids", "starts", "ends", "decoded"]
    schema = "ids array<int>, starts array<int>, ends array<int>"

    @arrow_udf(f"{schema}, decoded binary" if round_trip else schema)
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_lengths = vocabulary.token_lengths()
        for texts in arrays.slices(batches, arrays.SLICE_SIZE // 2):
            ids, offsets = vocabulary.encode_batch(texts)
            spans = _character_spans(texts, token_lengths[ids], offsets)
            fields = [arrays.to_lists(values, offsets) for values in (ids, *spans)]
            if round_trip:
                fields.append(vocabulary.decode_batch(fields[0]))
            yield pa.StructArray.from_arrays(fields, field_names[: len(fields)])

    return encode_texts(make_valid_utf8(text))


def decode_bytes(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token IDs to bytes. Null or unknown IDs decode to U+FFFD."""

    @arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            vocabulary.decode_batch, arrays.slices(batches, arrays.SLICE_SIZE // 4)
        )

    return decode_ids(ids)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token IDs to text.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    Incomplete characters are replaced with U+FFFD.
    """
    return make_valid_utf8(decode_bytes(ids, vocabulary).cast("string"))
