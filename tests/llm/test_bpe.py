import base64
import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import make_prose
from wattledger.llm import bpe, queries

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = (
    " \t\n\r\x0b\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\x00'stlaé1²!.中😀"
)
TEXTS = [
    None,
    "",
    " ",
    "It's  two\n\n lines, we'll say 'twas 12345. ",
    "<|endoftext|> stays text",
    "naïve 😀 𝔘 日本語 हिन्दी",
    "a" * 20_000,
    make_prose(400_000, "long"),
]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_folder):
    return bpe.Vocabulary.from_ranks(tokenizer_folder / queries.MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def by_tiktoken(tokenizer_folder):
    entries = map(
        bytes.split,
        (tokenizer_folder / queries.MULTILINGUAL_RANKS).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def ids_of(vocabulary, texts):
    ids, offsets = vocabulary.encode_batch(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def test_byte_table_matches_byte_level_alphabet():
    assert sorted(map(chr, bpe.byte_table().values())) == sorted(
        pre_tokenizers.ByteLevel.alphabet()
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(strategies.lists(strategies.text(EDGE_CASE_CHARS, max_size=25), max_size=6))
def test_word_splitting_and_caching_preserve_token_ids(vocabulary, by_tiktoken, texts):
    assert ids_of(vocabulary, texts) == list(map(by_tiktoken, texts))


def test_unicode_tokenization_matches_tiktoken(vocabulary, by_tiktoken):
    characters = [
        chr(codepoint)
        for codepoint in range(0x34000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    texts = [f"{character}'s {character}  {character}" for character in characters]
    assert ids_of(vocabulary, texts) == list(map(by_tiktoken, texts))


def test_cache_eviction_preserves_token_ids(vocabulary, by_tiktoken, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHED_WORDS", 20)
    for seed in range(3):
        assert ids_of(vocabulary, [make_prose(80, seed)]) == [
            by_tiktoken(make_prose(80, seed))
        ]


def test_token_ids_offsets_and_round_trip_on_edge_cases(table, vocabulary, by_tiktoken):
    docs = table(
        [(None, text) for text in TEXTS + TEXTS[:4]], "ids string, text string"
    )
    encoded_df = docs.withColumn("tokens", bpe.encode("text", vocabulary))
    rows = (
        encoded_df.withColumn("decoded", bpe.decode("tokens.ids", vocabulary))
        .toArrow()
        .to_pylist()
    )
    tokenizer = Tokenizer.from_str(vocabulary.definition)

    assert len(rows) == len(TEXTS) + 4
    for row in rows:
        text, tokens = row["text"] or "", row["tokens"]
        assert tokens["ids"] == by_tiktoken(text)
        assert row["decoded"] == text
        if len(text) < 100_000:
            assert (
                list(zip(tokens["starts"], tokens["ends"]))
                == tokenizer.encode(text).offsets
            )


def test_decode_handles_partial_characters_and_unknown_ids(
    table, vocabulary, by_tiktoken
):
    char_ids = by_tiktoken("𒀱")
    assert len(char_ids) > 1
    id_lists = [char_ids, char_ids[:-1], [-1, 10**6, None, *by_tiktoken("a")], [], None]
    decoded_df = table([(ids,) for ids in id_lists], "ids array<int>").select(
        bpe.decode("ids", vocabulary), bpe.decode_bytes("ids", vocabulary)
    )
    texts, raw_bytes = zip(*decoded_df.collect())
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    assert texts == ("𒀱", replacement_char, replacement_char * 3 + "a", "", "")
    assert raw_bytes[1] and "𒀱".encode().startswith(raw_bytes[1])


def test_json_vocabulary_matches_hugging_face_token_ids(tokenizer_folder):
    path = tokenizer_folder / queries.PACKING_TOKENIZER
    texts = [
        "".join(random.Random(seed).choices(EDGE_CASE_CHARS, k=60))
        for seed in range(200)
    ]
    expected = [
        encoding.ids for encoding in Tokenizer.from_file(str(path)).encode_batch(texts)
    ]
    assert ids_of(bpe.Vocabulary.from_json(path), texts) == expected


def test_rejects_non_byte_level_tokenizer(tokenizer_folder):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_json(tokenizer_folder / "word_bpe_49k.json")


def test_handles_empty_input(table, vocabulary):
    assert table([]).select(bpe.encode("text", vocabulary)).collect() == []


def test_query_checksums_match_tiktoken(spark, sample_folder, by_tiktoken):
    def build_expected_row(doc):
        ids = by_tiktoken(doc["text"])
        texts = (",".join(map(str, ids)), doc["text"] or "")
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    docs = pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    assert sorted(queries.token_round_trip(spark, sample_folder).collect()) == sorted(
        map(build_expected_row, docs)
    )
