"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

A generative bag-of-n-grams model over hashed unigrams and bigrams is fitted to each of the target and raw corpora. A
document's importance weight is the ratio of its probabilities under the two models. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wireloom.llm.batches import (
    Columns,
    offsets_from_counts,
    iter_chunks,
    map_batches,
    map_chunks,
)
from wireloom.llm.corpus import distinct_documents, exclude_documents
from wireloom.llm.hashing import GOLDEN_RATIO_64, WORD_PUNCT_TOKENIZER, mix64
from wireloom.operators.ordering import with_global_row_number
from wireloom.workspace import materialize

BUCKETS = 2**16
MAX_LABELLED = 200_000
# Smoothing pseudocount, in target n-grams per bucket. Both models mix in the same proportion of the uniform distribution.
_PRIOR_COUNT = 5.0
_UNIFORM_BITS = 52


def _hash_features(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's bucket, the bucket of the bigram ending at each token, and each text's token offsets."""
    tokens, offsets = WORD_PUNCT_TOKENIZER.hashes(texts)
    previous = np.roll(tokens, 1)
    previous[offsets[offsets < len(tokens)]] = 0
    # All bigrams of two identical tokens share one hash, so repetition is learnt as a single feature rather than per word.
    bigrams = np.where(
        previous == tokens, GOLDEN_RATIO_64, mix64(previous * GOLDEN_RATIO_64 + tokens)
    )
    return (
        (tokens % np.uint64(buckets)).astype(np.intp),
        (bigrams % np.uint64(buckets)).astype(np.intp),
        offsets,
    )


def _count_buckets(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros(buckets, np.int64)
    for chunk in iter_chunks(batches):
        unigrams, bigrams, _ = _hash_features(chunk["text"], buckets)
        counts += np.bincount(unigrams, minlength=buckets) + np.bincount(
            bigrams, minlength=buckets
        )
    nonempty_buckets = np.flatnonzero(counts)
    yield {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}


def count_ngrams(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Count the unigrams and bigrams in each hash bucket across all texts."""
    partial_counts = map_batches(
        docs.select("text"),
        partial(_count_buckets, buckets),
        "bucket bigint, count bigint",
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the smoothed log p(target) - log p(raw) for each bucket, or zeros if either model has no counts."""
    if not (target_counts.any() and raw_counts.any()):
        return np.zeros(len(raw_counts))
    return np.log(target_counts + _PRIOR_COUNT) - np.log(
        raw_counts * (target_counts.sum() / raw_counts.sum()) + _PRIOR_COUNT
    )


def _compute_log_weights(ratios: np.ndarray, docs: pa.RecordBatch) -> Columns:
    unigrams, bigrams, offsets = _hash_features(docs["text"], len(ratios))
    n_tokens = np.diff(offsets)
    log_weights = np.bincount(
        np.repeat(np.arange(len(docs)), n_tokens),
        ratios[unigrams] + ratios[bigrams],
        len(docs),
    )
    return {
        "doc_id": docs["doc_id"],
        "n_tokens": n_tokens,
        "log_weight": pa.array(log_weights, pa.float64(), mask=n_tokens == 0),
    }


def compute_importance_weights(
    raw_docs: DataFrame, target_docs: DataFrame, buckets: int = BUCKETS
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``log_weight`` (null if there are no tokens) for each row of ``raw_docs``."""
    ratios = log_ratios(
        count_ngrams(target_docs, buckets), count_ngrams(raw_docs, buckets)
    )
    texts = raw_docs.select(F.col("doc_id").cast("bigint"), "text")
    weights = map_chunks(
        texts,
        partial(_compute_log_weights, ratios),
        "doc_id bigint, n_tokens bigint, log_weight double",
    )
    return materialize(weights, "importance-weights")


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add ``gumbel_key``, its 1-based ``rank``, and a ``selected`` flag for the top ``k`` rows with a non-null weight.

    The noise is a hash of the seed and ``doc_id``, so task retries are deterministic. Ties go to the smaller id.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - _UNIFORM_BITS)
        + 0.5
    ) / 2**_UNIFORM_BITS
    keyed = weights.withColumn(
        "gumbel_key", F.col("log_weight") - F.log(-F.log(uniform))
    )
    ranked = with_global_row_number(
        keyed, [F.desc_nulls_last("gumbel_key"), "doc_id"], "rank", first=1
    )
    return ranked.withColumn(
        "selected", (F.col("rank") <= k) & F.col("gumbel_key").isNotNull()
    )


def _acceptable_count(weights: DataFrame, labelled: DataFrame) -> int:
    """Count the documents whose log weight per token reaches a threshold.

    The threshold is the value that best separates good from bad labelled documents, capped at 0.
    """
    score = F.try_divide("log_weight", "n_tokens")
    scored_labels = (
        weights.join(labelled, "doc_id")
        .select(score.alias("rate"), "good")
        .dropna()
        .toArrow()
        .sort_by("rate")
    )
    scores = scored_labels["rate"].to_numpy()
    is_good = scored_labels["good"].to_numpy()
    n_rejected = np.argmin(offsets_from_counts(np.where(is_good, 1, -1)))
    threshold = (
        scores[max(n_rejected - 1, 0) : n_rejected + 1].mean() if len(scores) else 0
    )
    return weights.filter(score >= min(float(threshold), 0.0)).count()


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_labelled: int = MAX_LABELLED,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_weight``, ``gumbel_key``, ``rank`` and ``selected`` for each document.

    Up to ``max_labelled`` labelled documents are sampled by hash. The target corpus consists of those with ``quality``
    1 in every label and ``toxic`` 1 in none. The raw model is fitted to all documents. By default, ``k`` is the number
    of documents whose weight per token reaches the threshold learnt from the labels, or is at least 1.

    Labels with a null quality are ignored, and every text is selected if the target is empty. Null, empty and blank
    texts are never selected. Long texts are not truncated. Null and duplicate ids are handled by
    :func:`distinct_documents`, and other columns are ignored.
    """
    docs = distinct_documents(docs.select("doc_id", "text"))
    doc_labels = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.bool_and(F.col("quality") == 1).alias("good"),
            F.bool_or(F.col("toxic").eqNullSafe(1)).alias("toxic"),
        )
    )
    labelled = doc_labels.join(docs.select("doc_id"), "doc_id")
    sample = materialize(
        labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled),
        "labelled-sample",
    )
    target_docs = docs.join(
        F.broadcast(sample.filter(F.col("good") & ~F.col("toxic"))), "doc_id", "semi"
    )
    weights = compute_importance_weights(docs, target_docs)
    return gumbel_top_k(
        weights, _acceptable_count(weights, sample) if k is None else k, seed
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, k: int | None = None
) -> DataFrame:
    """Return the documents selected by :func:`resample_by_quality`, with all their columns."""
    docs = distinct_documents(docs)
    return exclude_documents(
        docs, resample_by_quality(docs, labels, k).filter(~F.col("selected"))
    )
