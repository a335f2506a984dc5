"""A hashed n-gram text classifier for labels that a single passage can trigger for the whole text.

The model is a noisy-OR: each n-gram triggers the label independently with probability ``p`` and has weight
``-log(1 - p)``. Spark estimates the probabilities from counts in two steps. The first selects n-grams that are
significantly overrepresented in positive texts. The second recounts them, crediting each word only to its most
significant n-gram and discounting that credit when a much stronger n-gram already explains the text. This removes
the weight of n-grams that merely co-occur with predictive ones, such as the common words of a language that has
many positive texts.

A text is scored by its highest-weighted window of words, so its length does not dilute the score. Only
fixed-size tables and a histogram are collected to the driver.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    log,
    median,
    try_divide,
    when,
    zeroifnull,
)

from matinee.llm.templates import mix_hashes
from matinee.llm.word_grams import BIGRAM_INDEX, GramTable, Words, iter_words
from matinee.llm.workers import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    slice_text_batches,
)
from matinee.operators.joins import left_join, skew_aware_join
from matinee.operators.kernels import to_lists
from matinee.session import map_concurrently
from matinee.sources.scratch import scratch_scope, stage

WINDOW_WORDS = 128
# Weights are quantized to this step so that their sums are exact and scores do not depend on batching.
WEIGHT_STEP = 1 / 1024
# MinHash signature length over word trigrams. Texts that share most hashes are near-duplicates and count as one.
SKETCH_SIZE = 15
# Cap an n-gram's count per text at MAX_REPEATS, and require it to occur in more than one positive text.
MAX_REPEATS, MIN_TEXTS = 4, 1.9
# Significance threshold for an n-gram, against the null hypothesis that it is independent of the label.
MIN_LOG_LIKELIHOOD_RATIO = 9.0
# Smoothing pseudocount added to each n-gram's occurrences in negative texts.
DOUBT = 2
# An n-gram gets full credit at this fraction of the text's maximum weight. Below that, credit decays quadratically.
FULL_CREDIT_SHARE, RECOUNTS = 0.5, 2
HISTOGRAM_STEP = 0.01
RIDGE = 0.1
NEWTON_STEPS = 30

# The row index, n-gram hash and credit of each occurrence to count.
NgramOccurrences = tuple[np.ndarray, np.ndarray, np.ndarray]


class NgramClassifier(NamedTuple):
    """N-gram ``weights`` and the logistic calibration that maps evidence to a probability."""

    weights: GramTable
    intercept: float = 0.0
    slope: float = 0.0

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum weight over ``WINDOW_WORDS``-word windows, using each word's strongest n-gram."""
        rows, positions, ngrams = self.weights.fresh_words(texts)
        prefix_sums = np.append(
            0, np.cumsum(self.weights.get(ngrams).max(axis=0), dtype=float)
        )
        positions = positions + rows * WINDOW_WORDS
        max_sums = np.zeros(len(texts))
        np.maximum.at(
            max_sums,
            rows,
            prefix_sums[1:]
            - prefix_sums[
                np.searchsorted(positions, positions - WINDOW_WORDS, side="right")
            ],
        )
        return max_sums

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each text."""
        return _sigmoid(self.intercept + self.slope * np.log1p(self.evidence(texts)))


def train(labelled_df: DataFrame) -> NgramClassifier:
    """Train a classifier on rows with a unique ``example`` id, a ``text`` and a boolean ``label``.

    If there are no positive examples, the classifier scores every text close to 0.
    """
    with scratch_scope(labelled_df.sparkSession):
        # Stage the input first: generating it in Python in the same task would leave a second worker alive per core.
        examples_df = _add_sample_weights(stage(labelled_df))
        words_by_label = dict(
            examples_df.groupBy("label")
            .agg(expr("sum(importance * n_words)"))
            .collect()
        )
        if True not in words_by_label:
            return NgramClassifier(GramTable(np.zeros(1)), intercept=-20.0)
        base_rate = (words_by_label[True] + 1) / (sum(words_by_label.values()) + 2)
        return _calibrate(_fit_weights(examples_df, base_rate), examples_df)


def _add_sample_weights(labelled_df: DataFrame) -> DataFrame:
    """Add ``n_words`` and ``importance``, a weight split among near-duplicates so their rare words don't look predictive."""
    sketches_df = stage(
        map_texts(
            labelled_df,
            "text",
            _compute_sketches,
            "sketch array<long>, n_words long",
            labelled_df.columns,
        )
    )
    keys_df = sketches_df.select("example", "label", explode("sketch").alias("key"))
    key_counts_df = skew_aware_join(
        keys_df, keys_df.groupBy("label", "key").count(), "label", "key"
    )
    sample_weights_df = key_counts_df.groupBy("example").agg(
        (1 / median("count")).alias("importance")
    )
    return skew_aware_join(
        sketches_df.drop("sketch"), stage(sample_weights_df), "example"
    )


def _compute_sketches(texts: pa.Array) -> Columns:
    words = Words.joined(iter_words(texts))
    min_hashes = np.full((SKETCH_SIZE, len(texts)), np.iinfo(np.int64).max)
    hashes = words.grams[BIGRAM_INDEX] + words.earlier(words.grams[BIGRAM_INDEX])
    for minima in min_hashes:
        hashes = mix_hashes(hashes.view(np.uint64)).view(np.int64)
        np.minimum.at(minima, words.row, hashes)
    return to_lists(min_hashes.T - np.arange(SKETCH_SIZE)), np.bincount(
        words.row, minlength=len(texts)
    )


def _fit_weights(examples_df: DataFrame, base_rate: float) -> GramTable:
    """Estimate the n-gram weights. ``base_rate`` is the fraction of all words that are in positive texts."""
    positives_df = examples_df.filter("label")
    llr = _log_likelihood_ratio(base_rate)
    miss_probability = (
        (col("others") + DOUBT)
        / (col("marked") + col("others") + DOUBT)
        / (1 - base_rate)
    )
    weight = F.round(-log(miss_probability) / WEIGHT_STEP) * WEIGHT_STEP

    frequent_ngrams = GramTable.of(
        _totals(positives_df, partial(_extract_all_ngrams, GramTable())),
        col("n_texts") - MIN_TEXTS,
    )
    candidates_df = stage(
        _totals(examples_df, partial(_extract_all_ngrams, frequent_ngrams)).filter(
            llr >= MIN_LOG_LIKELIHOOD_RATIO
        )
    )
    llr_table, weights = map_concurrently(
        examples_df.sparkSession, partial(GramTable.of, candidates_df), (llr, weight)
    )
    for _ in range(RECOUNTS):
        credited_df = _totals(
            positives_df, partial(_select_informative_ngrams, llr_table, weights)
        )
        recounted_df = left_join(
            credited_df.select("gram", "marked"),
            candidates_df.select("gram", "others"),
            "gram",
        )
        weights = GramTable.of(
            recounted_df.filter(llr >= MIN_LOG_LIKELIHOOD_RATIO), weight
        )
    return weights


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return an n-gram's log-likelihood ratio, or null unless it is overrepresented in positive texts."""
    positives = col("marked")
    negatives = col("others")
    rate = try_divide(positives, positives + negatives)
    return when(
        rate > base_rate,
        positives * log(rate / base_rate)
        + zeroifnull(negatives * log((1 - rate) / (1 - base_rate))),
    )


def _totals(
    examples_df: DataFrame, extract_fn: Callable[[pa.Array], NgramOccurrences]
) -> DataFrame:
    """Aggregate each ``gram``'s ``n_texts`` and its weighted positive (``marked``) and negative (``others``) counts."""
    broadcast_fn = examples_df.sparkSession.sparkContext.broadcast(extract_fn)

    def count_ngrams(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, "text"):
            rows, ngrams, credit = broadcast_fn.value(batch["text"])
            unique_ngrams, ngram_idx = np.unique(ngrams, return_inverse=True)
            _, first_idx, term_freq = np.unique(
                ngram_idx * len(batch) + rows, return_index=True, return_counts=True
            )
            sample_weight, label = (
                np.asarray(batch[name])[rows[first_idx]]
                for name in ("importance", "label")
            )
            counts = (
                sample_weight * credit[first_idx] * np.minimum(term_freq, MAX_REPEATS)
            )
            yield unique_ngrams, *map(
                partial(np.bincount, ngram_idx[first_idx]),
                (sample_weight, counts * label, counts * ~label),
            )

    partial_counts_df = map_batches(
        examples_df,
        count_ngrams,
        "gram long, n_texts double, marked double, others double",
    )
    return partial_counts_df.groupBy("gram").agg(
        *(F.sum(name).alias(name) for name in partial_counts_df.columns[1:])
    )


def _extract_all_ngrams(wanted: GramTable, texts: pa.Array) -> NgramOccurrences:
    rows, _, ngrams = wanted.fresh_words(texts)
    type_idx, word_idx = np.nonzero(wanted.get(ngrams))
    return rows[word_idx], ngrams[type_idx, word_idx], np.ones(len(word_idx))


def _select_informative_ngrams(
    surprises: GramTable, weights: GramTable, texts: pa.Array
) -> NgramOccurrences:
    """Select each word's most significant n-gram. Ties go to the longest stem, which also matches inflected forms."""
    rows, _, ngrams = surprises.fresh_words(texts)
    best_ngrams = ngrams[surprises.get(ngrams).argmax(axis=0), np.arange(len(rows))]
    max_weights = np.full(len(texts), WEIGHT_STEP)
    np.maximum.at(max_weights, rows, weights.get(best_ngrams))
    return (
        rows,
        best_ngrams,
        np.minimum(
            weights.get(best_ngrams) / (FULL_CREDIT_SHARE * max_weights[rows]), 1
        )
        ** 2,
    )


def _calibrate(weights: GramTable, examples_df: DataFrame) -> NgramClassifier:
    """Fit a logistic calibration to a histogram of the evidence. The slope is clamped so more evidence never lowers a score."""
    broadcast_model = examples_df.sparkSession.sparkContext.broadcast(
        NgramClassifier(weights)
    )

    def bin_evidence(texts: pa.Array) -> Columns:
        return [
            np.rint(np.log1p(broadcast_model.value.evidence(texts)) / HISTOGRAM_STEP)
        ]

    binned_df = map_texts(
        examples_df, "text", bin_evidence, "step double", keep=["label", "importance"]
    )
    bins, label, sample_weight = np.array(
        sorted(binned_df.groupBy("step", "label").sum("importance").collect())
    ).T
    features = np.column_stack([np.ones(len(bins)), bins * HISTOGRAM_STEP])
    coef = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        predicted = _sigmoid(features @ coef)
        hessian = (
            features.T * sample_weight * predicted * (1 - predicted)
        ) @ features + RIDGE * np.eye(2)
        coef += np.linalg.solve(
            hessian, features.T @ (sample_weight * (label - predicted)) - RIDGE * coef
        )
    return NgramClassifier(weights, coef[0], max(coef[1], 0))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
