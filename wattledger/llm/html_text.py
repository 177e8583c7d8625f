"""Main text extraction from web pages with a recurrent block labeller (Leonhardt et al., 2020).

Each leaf block is encoded as a vector of tag path features, a hashed bag of words and numeric
features. A bidirectional LSTM over the page's blocks labels each one as content or boilerplate.
"""

import random
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import batched, chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, octet_length

from wattledger.llm import arrays
from wattledger.llm.frames import sample_by_hash
from wattledger.llm.html_blocks import Block, parse_blocks
from wattledger.llm.html_examples import (
    CONTENT,
    Example,
    label_by_markup,
    make_synthetic_example,
)
from wattledger.llm.lstm import Batch, BiLstm

MAX_SAMPLE_PAGES = 256
MAX_SAMPLE_PAGE_BYTES = 256 * 1024
NUM_SYNTHETIC_PAGES = 2_500

_NUM_PATH_FEATURES = 256
_WORD_BUCKETS = 128
_NUM_NUMERIC_FEATURES = 7
_HIDDEN_SIZE = 32
_PAGES_PER_STEP = 16
_BLOCKS_PER_BATCH = 4_096


def _compute_numeric_features(pages: Sequence[list[Block]]) -> np.ndarray:
    """Compute length, link density, tree position, punctuation and text share features per block."""
    rows = []
    for blocks in pages:
        non_link_chars = Counter()
        for block in blocks:
            non_link_chars[block.container] += len(block.text) * (1 - block.link_share)
        total = max(non_link_chars.total(), 1)
        for text, _, link_share, ups, downs, container in blocks:
            shares = len(text) / total, non_link_chars[container] / total
            rows.append(
                (
                    len(text),
                    link_share,
                    ups,
                    downs,
                    text.endswith((".", "!", "?")),
                    *shares,
                )
            )
    features = np.array(rows, np.float32).reshape(-1, _NUM_NUMERIC_FEATURES)
    features[:, 0] = np.log1p(features[:, 0]) / 2 - 2
    features[:, 2:4] = np.minimum(features[:, 2:4], 4) / 2
    return np.minimum(features, 2)


class BlockLabeller:
    """A BiLSTM block classifier and its vocabulary of tag path tokens."""

    def __init__(self, vocabulary: Sequence[str], seed: int = 0) -> None:
        self._columns = {token: column for column, token in enumerate(vocabulary)}
        input_size = len(vocabulary) + _WORD_BUCKETS + _NUM_NUMERIC_FEATURES
        self.network = BiLstm(input_size, _HIDDEN_SIZE, np.random.default_rng(seed))

    def _features(
        self, blocks: Sequence[Block], numeric_features: np.ndarray
    ) -> np.ndarray:
        path_ids = {}
        block_path_ids = [
            path_ids.setdefault(block.path, len(path_ids)) for block in blocks
        ]
        paths = np.zeros((len(path_ids), len(self._columns)), np.float32)
        for path, path_id in path_ids.items():
            paths[
                path_id,
                [self._columns[token] for token in path if token in self._columns],
            ] = 1

        words = arrays.split_words(
            pc.ascii_lower(pa.array([block.text for block in blocks], pa.string()))
        )
        counts = np.diff(words.offsets)
        bins = np.repeat(np.arange(len(blocks)) * _WORD_BUCKETS, counts)
        bins += (words.hashes() % _WORD_BUCKETS).astype(np.int64)
        bags = np.bincount(bins, minlength=len(blocks) * _WORD_BUCKETS).reshape(
            -1, _WORD_BUCKETS
        )
        term_freqs = bags.astype(np.float32) / (counts[:, None] + 4).astype(np.float32)
        return np.hstack([paths[block_path_ids], term_freqs, numeric_features])

    def _batch(self, examples: Sequence[Example]) -> Batch:
        pages, labels = zip(*examples)
        features = self._features(list(chain(*pages)), _compute_numeric_features(pages))
        return (
            features,
            arrays.lengths_to_offsets(list(map(len, pages))),
            np.array(list(chain(*labels))),
        )

    @classmethod
    def train(
        cls, examples: Sequence[Example], epochs: int = 4, seed: int = 0
    ) -> "BlockLabeller":
        """Fit a labeller to pages with labelled blocks."""
        examples = sorted(
            (page for page in examples if page.blocks),
            key=lambda page: len(page.blocks),
        )
        counts = Counter(
            token for page in examples for block in page.blocks for token in block.path
        )
        labeller = cls(
            sorted(counts, key=lambda token: (-counts[token], token))[
                :_NUM_PATH_FEATURES
            ],
            seed,
        )
        rng = random.Random(seed)
        batches = [
            pages
            for _ in range(epochs)
            for pages in batched(rng.sample(examples, len(examples)), _PAGES_PER_STEP)
        ]
        labeller.network.fit(map(labeller._batch, batches), len(batches))
        return labeller

    def label(self, pages: Sequence[list[Block]]) -> list[np.ndarray]:
        """Return a boolean mask of the main content blocks for each page."""
        blocks = list(chain(*pages))
        numeric_features = _compute_numeric_features(pages)
        embedded = np.empty((len(blocks), _HIDDEN_SIZE), np.float32)
        for start in range(0, len(blocks), _BLOCKS_PER_BATCH):
            rows = slice(start, start + _BLOCKS_PER_BATCH)
            embedded[rows] = self.network.embed(
                self._features(blocks[rows], numeric_features[rows])
            )
        offsets = arrays.lengths_to_offsets(list(map(len, pages)))
        return np.split(self.network.logits(embedded, offsets) > 0, offsets[1:-1])


def train_labeller(
    pages: DataFrame,
    html_column: str = "html",
    max_sample_pages: int = MAX_SAMPLE_PAGES,
    max_page_bytes: int = MAX_SAMPLE_PAGE_BYTES,
    made_up_pages: int = NUM_SYNTHETIC_PAGES,
    seed: int = 0,
) -> BlockLabeller:
    """Train a block labeller without manually labelled data.

    Samples up to `max_sample_pages` pages of at most `max_page_bytes` each, by hash. Sampled pages
    with semantic markup are used directly as training examples. The sample's words also populate
    `made_up_pages` synthetic pages, which are enough to train on even if the input is empty.
    """
    html = col(html_column)
    eligible = pages.filter(octet_length(html) <= max_page_bytes).select(
        make_valid_utf8(html)
    )
    sample = sample_by_hash(
        eligible.toDF("html"), max_sample_pages, pages.count(), seed
    )
    parsed = [label_by_markup(parse_blocks(page)) for (page,) in sample.collect()]
    examples = [example for example in parsed if CONTENT in example.labels]

    words = [
        word for page in parsed for block in page.blocks for word in block.text.split()
    ]
    words += [f"w{i}" + "." * (i % 9 == 0) for i in range(1_000 - len(words))]
    rng = random.Random(seed)
    examples += [make_synthetic_example(words, rng) for _ in range(made_up_pages)]
    return BlockLabeller.train(examples, seed=seed)


def extract_main_text(html: Column | str, labeller: BlockLabeller) -> Column:
    """Extract a page's main content blocks in document order, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed to a single space.
    Malformed HTML is parsed on a best-effort basis. Returns an empty string if the page is null,
    empty or has no main content.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html_batch in arrays.slices(batches):
            pages = [parse_blocks(page) for page in html_batch.to_pylist()]
            content = map(compress, pages, labeller.label(pages))
            yield pa.array(
                ["\n\n".join(block.text for block in blocks) for blocks in content],
                pa.string(),
            )

    return extract(make_valid_utf8(html))
