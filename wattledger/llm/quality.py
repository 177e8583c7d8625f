"""Select high-quality documents by importance resampling (DSIR; Xie et al., 2023).

Two bag-of-n-gram models are fitted on hashed features: a target model on known high-quality text
and a raw model on the whole corpus. A document's importance weight is its likelihood ratio under
the two. Taking the k largest log weights after adding Gumbel noise (the Gumbel top-k trick) samples
k documents without replacement, in proportion to their weights.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    log,
    percentile_approx,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from wattledger.llm import arrays
from wattledger.llm.frames import sample_by_hash, workspace

BUCKETS = 2**14
MAX_LABELLED = 100_000
# Log weights of longer texts are normalized to this many words so that length does not dominate.
PASSAGE_WORDS = 128

# Log ratios are quantized to multiples of this, so per-text sums are exact regardless of batching.
_LOG_UNIT = 2.0**-20
_HOLDOUT_MODULUS = 4
_SKETCH_ACCURACY = 1_000


def _byte_class(byte: int) -> int:
    character = chr(byte)
    if byte > 127 or character.islower():
        return ord("a")
    return ord(
        "A" if character.isupper() else "0" if character.isdigit() else character
    )


_BYTE_CLASSES = np.array([_byte_class(byte) for byte in range(256)], np.uint64)


def hashed_ngrams(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a (3, word count) array of hash buckets and each text's offsets into its columns.

    The rows are unigrams, bigrams and word-shape bigrams. A shape encodes the class of a word's
    first and last character and whether it repeats the previous word, which captures all-caps text,
    symbol noise and keyword stuffing in any language.
    """
    words = arrays.split_words(texts)

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.insert(values, 0, 0)
        shifted[words.offsets] = 0
        return shifted[:-1]

    data, offsets = arrays.to_bytes(words.distinct)
    edge_classes = (
        _BYTE_CLASSES[data[offsets[:-1]]] << 9
        | _BYTE_CLASSES[data[offsets[1:] - 1]] << 1
    )
    unigrams = words.hashes()
    prev_unigrams = lag(unigrams)
    shapes = edge_classes[words.numbers] | (unigrams == prev_unigrams)
    ngrams = [
        unigrams,
        arrays.mix64(~prev_unigrams) ^ unigrams,
        arrays.mix64(lag(shapes) << 17 | shapes),
    ]
    return (np.stack(ngrams) % np.uint64(num_buckets)).view(np.int64), words.offsets


def fit_log_ratio(
    docs: DataFrame, text: Column | str, is_target: Column, num_buckets: int = BUCKETS
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in the target rows to that in all rows.

    The target model is smoothed towards the raw one, so without target rows all ratios are 1.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, num_buckets), np.int64)
        for batch in batches:
            target_mask = (
                batch["is_target"].fill_null(False).to_numpy(zero_copy_only=False)
            )
            for label in (0, 1):
                for texts in arrays.slices(
                    [batch["text"].filter(target_mask == label)]
                ):
                    counts[label] += np.bincount(
                        hashed_ngrams(texts, num_buckets)[0].ravel(), None, num_buckets
                    )
        raw = counts.sum(axis=0)
        bucket_ids = np.flatnonzero(raw)
        yield pa.record_batch(
            {
                "bucket": bucket_ids,
                "raw": raw[bucket_ids],
                "target": counts[1, bucket_ids],
            }
        )

    flagged = docs.select(text, is_target).toDF("text", "is_target")
    partial_counts = flagged.mapInArrow(
        count_ngrams, "bucket bigint, raw bigint, target bigint"
    )
    totals = partial_counts.groupBy("bucket").sum("raw", "target").toArrow()
    bucket_ids, *counts = (column.to_numpy() for column in totals.columns)
    raw, target = (np.bincount(bucket_ids, weights, num_buckets) for weights in counts)

    raw_model = (raw + 1) / (raw.sum() + num_buckets)
    target_model = (target + num_buckets * raw_model) / (target.sum() + num_buckets)
    return np.log(target_model / raw_model)


def log_weight(text: Column | str, log_ratio: np.ndarray) -> Column:
    """Return the log importance weight of a text, or null if it has no words."""
    quantized = np.rint(log_ratio / _LOG_UNIT).astype(np.int64)

    @arrow_udf("double")
    def compute_log_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.slices(batches):
            ngrams, offsets = hashed_ngrams(texts, len(quantized))
            totals = np.diff(
                arrays.lengths_to_offsets(quantized[ngrams].sum(axis=0))[offsets]
            )
            word_counts = np.diff(offsets)
            passage_counts = np.maximum(word_counts / PASSAGE_WORDS, 1)
            yield pa.array(totals * _LOG_UNIT / passage_counts, mask=word_counts == 0)

    return compute_log_weights(text)


def gumbel_noise(*key_columns: Column | str) -> Column:
    """Derive standard Gumbel noise from a hash, so it is deterministic across task retries."""
    uniform = (shiftrightunsigned(xxhash64(*key_columns), 12) + 0.5) / 2.0**52
    return -log(-log(uniform))


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Return the exact k-th largest value of a column without sorting.

    A quantile sketch bounds the value, exact counts locate it relative to the bounds, and the
    search repeats between them. Returns the minimum if there are fewer than k values, and infinity
    if k is 0 or there are no values.
    """
    value = col(column)
    count = df.agg(F.count(value)).first()[0]
    k = min(k, count)
    while k > 0:
        quantile = 1 - k / count
        margin = 2 / _SKETCH_ACCURACY + 1 / count
        quantiles = [
            max(quantile - margin, 0.0),
            min(quantile + margin + 1 / count, 1.0),
        ]
        low, high = df.agg(
            percentile_approx(value, quantiles, _SKETCH_ACCURACY)
        ).first()[0]
        num_ge_high, num_gt_low = df.agg(
            count_if(value >= high), count_if(value > low)
        ).first()
        if k <= num_ge_high:
            return high
        if k > num_gt_low:
            return low
        df = df.filter((value > low) & (value < high))
        k = k - num_ge_high
        count = num_gt_low - num_ge_high
    return math.inf


def find_best_threshold(
    weights: np.ndarray, is_good: np.ndarray, cost_of_losing_good: float
) -> float:
    """Return the weight threshold that minimizes misclassification cost.

    The threshold is the midpoint between two adjacent weights, with ties broken by the widest gap.
    """
    if is_good.all() or not is_good.any():
        return -math.inf
    unique_weights, inverse = np.unique(weights, return_inverse=True)
    # Cost of each candidate threshold relative to keeping every document.
    costs = np.cumsum(np.bincount(inverse, np.where(is_good, cost_of_losing_good, -1)))[
        :-1
    ]
    if costs.min(initial=0) == 0:
        return -math.inf
    best_split = np.argmax(np.diff(unique_weights) * (costs == costs.min()))
    return float(unique_weights[best_split : best_split + 2].mean())


def _sample_labels(
    labels: DataFrame, id_column: str, label_column: str, size: int
) -> DataFrame:
    normalized = labels.select(id_column, col(label_column).cast("boolean")).toDF(
        "id", "is_good"
    )
    deduped = (
        normalized.dropna().groupBy("id").agg(bool_and("is_good").alias("is_good"))
    )
    is_target = col("is_good") & (pmod(F.hash("id"), _HOLDOUT_MODULUS) > 0)
    return sample_by_hash(deduped, size, deduped.count()).withColumn(
        "is_target", is_target
    )


def _estimate_good_count(weighted: DataFrame) -> int:
    """Count the rows that meet a weight threshold tuned on labels held out of the target model."""
    held_out = (
        weighted.filter("NOT is_target")
        .groupBy("id", "is_good")
        .max("log_weight")
        .dropna()
    )
    _, is_good, weights = (column.to_numpy() for column in held_out.toArrow().columns)
    threshold = find_best_threshold(
        weights, is_good, cost_of_losing_good=_HOLDOUT_MODULUS
    )
    return weighted.filter(col("log_weight") >= threshold).count()


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_labelled: int = MAX_LABELLED,
    seed: int = 0,
) -> DataFrame:
    """Add `log_weight`, `sample_key` and `kept`, which is true for the `k` largest keys.

    `labels` marks some ids as good (1) or bad (0); at most `max_labelled` of them are sampled by
    hash. Three quarters of the good documents train the target model. The rest and the bad ones are
    held out to tune a weight threshold. By default, `k` is the number of documents that meet that
    threshold, or all of them if either class is missing. The raw model, the weights and the
    sampling cover every row, and no text is shuffled.

    A text without words has a null weight and is never kept. Rows with the same id and text tie and
    share a `kept` value, even if that exceeds `k`. Null ids get a weight but match no label, null
    labels are ignored, and an id with conflicting labels is treated as bad. Existing columns with
    the three output names are overwritten.
    """
    with workspace() as stage:
        sample = broadcast(
            stage(_sample_labels(labels, id_column, label_column, max_labelled))
        )
        texts = (
            docs.select(id_column, text_column)
            .toDF("id", "text")
            .join(sample, "id", "left")
        )
        log_ratio = fit_log_ratio(texts, "text", col("is_target"))

        def add_sample_keys(df: DataFrame, id_name: str, text_name: str) -> DataFrame:
            sample_key = col("log_weight") + gumbel_noise(id_name, text_name, lit(seed))
            return df.withColumn(
                "log_weight", log_weight(text_name, log_ratio)
            ).withColumn("sample_key", sample_key)

        weighted = stage(add_sample_keys(texts, "id", "text").drop("text"))
        min_key = kth_largest(
            weighted, "sample_key", _estimate_good_count(weighted) if k is None else k
        )

    is_selected = coalesce(col("sample_key") >= min_key, lit(False))
    return add_sample_keys(docs, id_column, text_column).withColumn("kept", is_selected)
