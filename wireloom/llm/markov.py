"""Variable-order byte-level Markov models for short strings, with Witten-Bell smoothing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wireloom.llm.batches import Columns, to_utf8_buffer, iter_chunks, map_chunks
from wireloom.operators.joins import join_lookup
from wireloom.workspace import checkpointed

MAX_ORDER = 5
CHUNK_BYTES = 2**19
MAX_LOCAL_GRAMS = 600_000

# The alphabet is the 256 byte values plus an end-of-string symbol and a start padding symbol.
_END, _START, _SYMBOL_BITS = 256, 257, 9
_EMPTY_CONTEXT = 1
_UNIFORM_PROBABILITY = 1 / (_END + 1)


def _encode_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return each symbol's text index and the bit-packed n-grams for each context length from 0 to ``order``."""
    data, offsets = to_utf8_buffer(texts)
    symbols = np.insert(data.astype(np.int64), offsets[1:], _END)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets) + 1)
    positions = np.arange(len(symbols)) - offsets[text_indices] - text_indices

    def iter_ngrams_by_length() -> Iterator[np.ndarray]:
        context = np.full(len(symbols), _EMPTY_CONTEXT)
        for lag in range(1, order + 2):
            yield context << _SYMBOL_BITS | symbols
            context = context << _SYMBOL_BITS | np.where(
                positions >= lag, np.roll(symbols, lag), _START
            )

    return text_indices, iter_ngrams_by_length()


def _count_ngrams(order: int, rows: pa.RecordBatch) -> Columns:
    ngrams, counts = np.unique(
        np.concatenate(list(_encode_ngrams(rows["text"], order)[1])), return_counts=True
    )
    return {"gram": ngrams, "count": counts}


def _extract_longest_ngrams(order: int, rows: pa.RecordBatch) -> Columns:
    text_indices, (*_, longest) = _encode_ngrams(rows["text"], order)
    return {"text_key": rows["text_key"].take(text_indices), "longest": longest}


def _ngram_context() -> Column:
    return F.shiftright("gram", _SYMBOL_BITS)


def _lookup_or_zero(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(query_keys))
    indices = keys.searchsorted(query_keys).clip(max=len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], 0.0)


@dataclass(frozen=True)
class MarkovModel:
    """In-memory model holding the discounted conditional probability of each retained n-gram.

    Each context's remaining probability mass backs off to the next shorter context.
    """

    order: int
    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    spent: np.ndarray

    def mean_log_likelihood(self, texts: pa.Array) -> np.ndarray:
        """Return the mean log probability of each text's bytes and end symbol. Nulls are treated as empty strings."""
        text_indices, ngrams_by_length = _encode_ngrams(texts, self.order)
        probability = np.full(len(text_indices), _UNIFORM_PROBABILITY)
        for ngrams in ngrams_by_length:
            backoff_weight = 1 - _lookup_or_zero(
                self.contexts, self.spent, ngrams >> _SYMBOL_BITS
            )
            probability = (
                _lookup_or_zero(self.grams, self.shares, ngrams)
                + backoff_weight * probability
            )
        return np.bincount(text_indices, np.log(probability)) / np.bincount(
            text_indices
        )

    def with_likelihood(
        self, rows: DataFrame, text_col: str, output_col: str
    ) -> DataFrame:
        """Add the :meth:`mean_log_likelihood` of ``text_col`` as ``output_col``, without a shuffle."""
        broadcast_fields = rows.sparkSession.sparkContext.broadcast(vars(self))

        def score_texts(texts: pa.Array) -> pa.Array:
            model = MarkovModel(**broadcast_fields.value)
            text_chunks = (
                chunk["text"]
                for chunk in iter_chunks(
                    [pa.record_batch({"text": texts})], CHUNK_BYTES
                )
            )
            return pa.array(
                np.concatenate(
                    [np.empty(0), *map(model.mean_log_likelihood, text_chunks)]
                )
            )

        return rows.withColumn(output_col, F.arrow_udf(score_texts, "double")(text_col))


@dataclass(frozen=True)
class MarkovTable:
    """A :class:`MarkovModel` too large to broadcast, stored as a DataFrame with ``gram`` and ``share`` columns."""

    order: int
    shares: DataFrame

    def with_likelihood(
        self, rows: DataFrame, text_col: str, output_col: str
    ) -> DataFrame:
        """Compute :meth:`MarkovModel.with_likelihood` using joins, looking up each distinct text and n-gram once."""
        text_or_empty = F.coalesce(text_col, F.lit(""))
        keyed = rows.withColumn("text_key", F.unhex(F.md5(text_or_empty)))
        texts = keyed.select("text_key", text_or_empty.alias("text")).distinct()
        ngrams = map_chunks(
            texts,
            partial(_extract_longest_ngrams, self.order),
            "text_key binary, longest bigint",
            CHUNK_BYTES,
        )
        scored = join_lookup(
            ngrams,
            self._probabilities(ngrams.select("longest").distinct()),
            ["longest"],
        )
        means = scored.groupBy("text_key").agg(
            F.avg(F.log("probability")).alias(output_col)
        )
        return join_lookup(keyed, means, ["text_key"], "left").drop("text_key")

    def _probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Compute the ``probability`` of each ``longest`` n-gram's last symbol, interpolating from low to high order."""
        contexts = F.array(
            *(
                F.shiftright("longest", _SYMBOL_BITS * shift)
                for shift in range(1, self.order + 2)
            )
        )
        ngram = (
            F.shiftleft("context", _SYMBOL_BITS) + F.col("longest") % 2**_SYMBOL_BITS
        )
        levels = ngrams.withColumn("context", F.explode(contexts)).withColumn(
            "gram", ngram
        )
        context_mass = self.shares.groupBy(_ngram_context().alias("context")).agg(
            F.sum("share").alias("spent")
        )
        levels = join_lookup(
            join_lookup(levels, context_mass, ["context"], "left"),
            self.shares,
            ["gram"],
            "left",
        )
        interpolated = F.aggregate(
            F.sort_array(F.collect_list(F.struct("context", "share", "spent"))),
            F.lit(_UNIFORM_PROBABILITY),
            lambda backoff_prob, level: level["share"]
            + (1 - level["spent"]) * backoff_prob,
        )
        return (
            levels.fillna(0.0, ["share", "spent"])
            .groupBy("longest")
            .agg(interpolated.alias("probability"))
        )


def _pruned_probabilities(
    ngrams: np.ndarray,
    counts: np.ndarray,
    n_total: np.ndarray,
    n_distinct: np.ndarray,
    order: int,
) -> np.ndarray:
    """Return each n-gram's discounted conditional probability, or 0 if its context is pruned.

    ``n_total`` counts the context's occurrences and ``n_distinct`` the distinct symbols that follow it. A context is
    retained only if its leave-one-out log-likelihood gain over the next shorter context exceeds a complexity
    penalty: the cost of encoding one position in the training data.
    """
    discounted_probs = counts / (n_total + n_distinct)
    probability = np.zeros(len(ngrams))
    backoff_ngrams = (
        ngrams >> 2 * _SYMBOL_BITS << _SYMBOL_BITS | ngrams % 2**_SYMBOL_BITS
    )
    for length in range(order + 1):
        idx = np.flatnonzero(ngrams >> _SYMBOL_BITS * (length + 1) == _EMPTY_CONTEXT)
        context = np.unique(ngrams[idx] >> _SYMBOL_BITS, return_inverse=True)[1]
        backoff_prob = (
            _lookup_or_zero(ngrams, probability, backoff_ngrams[idx])
            if length
            else _UNIFORM_PROBABILITY
        )
        backoff_weight = 1 - np.bincount(context, discounted_probs[idx])[context]
        held_out_prob = (counts[idx] - 1) / (
            n_total[idx] + n_distinct[idx] - 1
        ) + backoff_weight * backoff_prob
        n_singletons = n_total[idx] - np.bincount(context, counts[idx])[context]
        gain = np.bincount(context, counts[idx] * np.log(held_out_prob / backoff_prob))[
            context
        ] + n_singletons * np.log(backoff_weight)
        is_retained = gain > np.log(n_total.max(initial=1))
        probability[idx] = np.where(
            is_retained,
            discounted_probs[idx] + backoff_weight * backoff_prob,
            backoff_prob,
        )
        discounted_probs[idx] *= is_retained
    return discounted_probs


def _pruned_probability_table(ngram_stats: DataFrame, order: int) -> DataFrame:
    """Return ``gram`` and ``share`` for retained contexts. Distributed version of :func:`_pruned_probabilities`."""
    count, n_total, n_distinct, backoff_prob, backoff_weight = map(
        F.col, ("count", "seen", "kinds", "fallback", "left_over")
    )
    complexity_penalty = math.log(ngram_stats.agg(F.max(n_total)).first()[0] or 1)
    context_window = Window.partitionBy(_ngram_context())
    backoff_ngram = (
        F.shiftleft(F.shiftright("gram", 2 * _SYMBOL_BITS), _SYMBOL_BITS)
        + F.col("gram") % 2**_SYMBOL_BITS
    )
    discounted_prob = count / (n_total + n_distinct)
    held_out_prob = (count - 1) / (
        n_total + n_distinct - 1
    ) + backoff_weight * backoff_prob
    gain = F.sum(count * F.log(held_out_prob / backoff_prob)).over(context_window) + (
        n_total - F.sum(count).over(context_window)
    ) * F.log(backoff_weight)
    probability = F.when(
        F.col("useful"), F.col("share") + backoff_weight * backoff_prob
    ).otherwise(backoff_prob)
    levels: list[DataFrame] = []
    for length in range(order + 1):
        level = ngram_stats.filter(
            F.shiftright("gram", _SYMBOL_BITS * (length + 1)) == _EMPTY_CONTEXT
        )
        if levels:
            lower_order = levels[-1].select(
                F.col("gram").alias("shorter"), probability.alias("fallback")
            )
            level = level.withColumn("shorter", backoff_ngram).join(
                lower_order, "shorter"
            )
        else:
            level = level.withColumn("fallback", F.lit(_UNIFORM_PROBABILITY))
        level = level.withColumns(
            {
                "share": discounted_prob,
                "left_over": 1 - F.sum(discounted_prob).over(context_window),
            }
        )
        is_retained = (gain > complexity_penalty).alias("useful")
        levels.append(
            checkpointed(
                level.select("gram", "share", backoff_weight, backoff_prob, is_retained)
            )
        )
    return reduce(DataFrame.union, levels).filter("useful").select("gram", "share")


def fit_markov_model(
    texts: DataFrame, order: int = MAX_ORDER, max_local_grams: int = MAX_LOCAL_GRAMS
) -> MarkovModel | MarkovTable:
    """Fit a model on the ``text`` column, keeping n-grams that occur at least twice and pruning low-gain contexts.

    At most ``max_local_grams`` n-grams are collected to the driver. The limit affects only the execution strategy,
    not the fitted probabilities.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
    partial_counts = map_chunks(
        texts.select("text"),
        partial(_count_ngrams, order),
        "gram bigint, count bigint",
        CHUNK_BYTES,
    )
    counts = partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    context_window = Window.partitionBy(_ngram_context())
    ngram_stats = counts.withColumns(
        {
            "seen": F.sum("count").over(context_window),
            "kinds": F.count("*").over(context_window),
        }
    )
    ngram_stats = checkpointed(ngram_stats.filter(F.col("count") >= 2))
    if ngram_stats.count() <= max_local_grams:
        table = ngram_stats.toArrow().sort_by("gram")
        discounted_probs = _pruned_probabilities(
            *(column.to_numpy() for column in table.columns), order
        )
    else:
        retained_ngrams = _pruned_probability_table(ngram_stats, order)
        if retained_ngrams.count() > max_local_grams:
            return MarkovTable(order, retained_ngrams)
        table = retained_ngrams.toArrow().sort_by("gram")
        discounted_probs = table["share"].to_numpy()
    ngrams = table["gram"].to_numpy()[discounted_probs > 0]
    discounted_probs = discounted_probs[discounted_probs > 0]
    contexts, context_indices = np.unique(ngrams >> _SYMBOL_BITS, return_inverse=True)
    return MarkovModel(
        order,
        ngrams,
        discounted_probs,
        contexts,
        np.bincount(context_indices, discounted_probs),
    )
