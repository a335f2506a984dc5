"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. For each bit, a logistic regression over hashed character n-grams is
trained to separate the languages that have the bit set from the rest (Dietterich and Bakiri). Prediction
uses loss-weighted decoding: it picks the codeword with the lowest loss under the classifier margins,
weighting each bit by its accuracy for that language (Escalera, Pujol and Radeva).
"""

import math
from itertools import cycle, islice, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    explode,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from matinee.llm.characters import (
    LOWER,
    Characters,
    TextChunk,
    hash_ngrams,
    ngram_mask,
    kinds,
    pieces,
    concat_ranges,
    symbols,
    pack_char_ngrams,
)
from matinee.llm.workers import Columns, map_texts, ship_package
from matinee.sources.scratch import scratch_scope, stage

UNDETERMINED_LANGUAGE = "und"
ROWS_PER_LANGUAGE = 1000
MAX_LANGUAGES = 1000
# Use an exhaustive code (one bit per binary split) up to this many languages, and a random code above it.
MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
RANDOM_CODE_TRIALS = 20

NGRAM_ORDERS = (1, 2, 3, 4)
BUCKET_BITS = 17
# A margin is a text's mean n-gram weight, shrunk toward zero by adding this many zero-weight characters.
SHRINKAGE = 20
MIN_SCORE = 0.9

# Training splits each full text into snippets of these lengths, so margins are calibrated for short texts too.
SNIPPET_CHARS = (12, 25, 50, 100, 200)
PIECE_CHARS, SHARD_CHARS = 2000, 1 << 20
SNIPPETS_PER_STEP = 64
STEPS = 250
LEARNING_RATE = 0.5


class LanguageModel(NamedTuple):
    """A trained ECOC model. ``code`` and ``reliability`` have one row per language, ``weights`` one per bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nearest codeword's index, its score and an ambiguity flag for each row of margins.

        A prediction is ambiguous if another codeword is almost as close, or if there are more bit errors
        than the code can correct.
        """
        bit_weights = self.reliability / self.reliability.sum(axis=1, keepdims=True)
        losses = sum(
            np.logaddexp(0, -sign * margins) @ (bit_weights * (self.code == sign)).T
            for sign in (1, -1)
        )
        nearest = losses.argmin(axis=1)
        min_distance = least_distance(self.code)
        logits = (
            (losses.min(axis=1, keepdims=True) - losses)
            * self.code.shape[1]
            / min_distance
        )
        score = 1 / np.exp(logits).sum(axis=1)
        bit_errors = (margins * self.code[nearest] <= 0).sum(axis=1)
        return nearest, score, (score < MIN_SCORE) | (2 * bit_errors >= min_distance)


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix with one row per language, where any two rows differ in about half their bits."""
    if n_languages <= 1:
        return np.ones((n_languages, 1), int)
    if n_languages <= MAX_EXHAUSTIVE_CODE_LANGUAGES:
        return np.array(
            [
                (1, *other_bits)
                for other_bits in product((-1, 1), repeat=n_languages - 1)
            ][:-1]
        ).T
    rng = np.random.default_rng(n_languages)
    balanced_code = np.tile(
        np.resize([1, -1], (n_languages, 1)), math.ceil(10 * math.log2(n_languages))
    )
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(RANDOM_CODE_TRIALS)),
        key=least_distance,
    )


def least_distance(code: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    dot_products = (code @ code.T)[np.triu_indices(len(code), 1)]
    return (code.shape[1] - dot_products.max(initial=-code.shape[1])) // 2


def train(
    labelled_df: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns, using at most ``rows_per_language`` distinct texts per language.

    Rows with a null language or no letters are ignored. The sample is partitioned into fixed-size shards,
    the classifiers are fitted on each shard in parallel, and the resulting weights are averaged.
    """
    spark = labelled_df.sparkSession
    valid_df = labelled_df.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    counts = dict(
        valid_df.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    languages = sorted(counts)
    code = build_codewords(len(counts))
    if not languages:
        return LanguageModel(
            languages, code, np.zeros((1, 1 << BUCKET_BITS), np.float32), code
        )

    with scratch_scope(spark):
        sample_df = stage(_sample_per_language(valid_df, counts, rows_per_language))
        weights = _fit_bit_classifiers(sample_df, code)
        return LanguageModel(
            languages,
            code,
            weights,
            _estimate_bit_reliability(sample_df, code, weights),
        )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row of ``docs_df`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``lang_pred``, ``score`` and ``ambiguous``. Null texts, texts with no letters, and all
    texts when the model has no languages are labelled ``und`` with score 0 and flagged as ambiguous. Ties are
    broken alphabetically. Duplicate rows are preserved, texts are never truncated, other columns are ignored,
    and empty input returns no rows.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> Columns:
        model = broadcast_model.value
        if not model.languages:
            return [
                [UNDETERMINED_LANGUAGE] * len(texts),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            ]
        margins, has_letter = _compute_margins(texts, model.weights)
        nearest, score, ambiguous = model.decode(margins)
        labels = pa.array([UNDETERMINED_LANGUAGE, *model.languages]).take(
            (nearest + 1) * has_letter
        )
        return [labels, score * has_letter, ambiguous | ~has_letter]

    return map_texts(
        docs_df,
        "text",
        predict,
        "lang_pred string, score double, ambiguous boolean",
        keep=["doc_id"],
    )


def _extract_features(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the n-grams ending at each letter or word end, and each text's feature offsets."""
    ngrams = pack_char_ngrams(symbols(chunk.text.codes), max(NGRAM_ORDERS))
    positions = np.flatnonzero(ngrams[chunk.start : chunk.end]) + chunk.start
    ngrams = ngrams[positions]
    buckets = [
        hash_ngrams(ngrams & ngram_mask(order), order, BUCKET_BITS)
        for order in NGRAM_ORDERS
    ]
    return np.stack(buckets), np.searchsorted(positions, chunk.text.bounds)


def _sum_feature_weights(
    weights: np.ndarray, buckets: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum each bit's feature weights over consecutive segments of the given lengths."""
    sums = np.zeros((len(lengths), len(weights)))
    is_nonempty = lengths > 0
    starts = (np.cumsum(lengths) - lengths)[is_nonempty]
    for bit, bit_weights in enumerate(weights):
        sums[is_nonempty, bit] = np.add.reduceat(
            bit_weights.take(buckets).sum(axis=0), starts, dtype=float
        )
    return sums


def _compute_margins(
    texts: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's per-bit margins and a mask of the texts that contain a letter."""
    sums = np.zeros((len(texts), len(weights)))
    lengths = np.zeros(len(texts))
    has_letter = np.zeros(len(texts), bool)
    for chunk in pieces(texts):
        rows, text, (buckets, offsets) = (
            chunk.rows,
            chunk.text,
            _extract_features(chunk),
        )
        sums[rows] += _sum_feature_weights(weights, buckets, np.diff(offsets))
        lengths[rows] += np.diff(offsets)
        has_letter[rows] |= np.logical_or.reduceat(
            kinds(text.codes) >= LOWER, text.bounds[:-1]
        )
    return sums / (lengths[:, None] + SHRINKAGE), has_letter


def _sample_per_language(
    df: DataFrame, counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language, taking those with the lowest hashes.

    A hash pre-filter limits the shuffle for ranking to about twice that many texts.
    """
    languages = sorted(counts)
    lang_index = array_position(lit(languages), col("lang")).cast("int") - 1
    fraction = lit([2 * sample_size / counts[lang] for lang in languages])[lang_index]
    sampled_df = df.filter(xxhash64("text") / 2.0**64 + 0.5 <= fraction).select(
        lang_index.alias("language"), "text"
    )
    rank = row_number().over(Window.partitionBy("language").orderBy(xxhash64("text")))
    return (
        sampled_df.distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= sample_size)
        .drop("rank")
    )


def _fit_bit_classifiers(sample_df: DataFrame, code: np.ndarray) -> np.ndarray:
    n_shards = math.ceil(sample_df.agg(F.sum(length("text"))).first()[0] / SHARD_CHARS)
    chunk_col = explode(regexp_extract_all("text", lit(f"(?s).{{1,{PIECE_CHARS}}}"), 0))
    chunks_df = sample_df.select("language", chunk_col.alias("text")).distinct()
    shards = chunks_df.withColumn(
        "shard", pmod(xxhash64("text"), lit(n_shards))
    ).groupBy("shard")

    def fit(shard: pa.Table) -> pa.Table:
        weights = _fit_shard(
            shard.sort_by([("language", "ascending"), ("text", "ascending")]), code
        ).ravel()
        return pa.table(
            {"place": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    ship_package(sample_df.sparkSession)
    weight_sums = (
        shards.applyInArrow(fit, "place long, weight double")
        .groupBy("place")
        .sum("weight")
        .toArrow()
    )
    weights = np.zeros((code.shape[1], 1 << BUCKET_BITS), np.float32)
    weights.flat[weight_sums[0].to_numpy()] = weight_sums[1].to_numpy() / n_shards
    return weights


def _fit_shard(shard: pa.Table, code: np.ndarray) -> np.ndarray:
    """Fit one logistic regression per bit, using AdaGrad on language-balanced mini-batches."""
    buckets, offsets = _extract_features(
        TextChunk(slice(len(shard)), Characters.of(shard["text"]))
    )
    split_points = np.cumsum(
        list(islice(cycle(SNIPPET_CHARS), offsets[-1] // min(SNIPPET_CHARS))), dtype=int
    )
    snippet_offsets = np.union1d(offsets, split_points[split_points < offsets[-1]])
    starts = snippet_offsets[:-1]
    lengths = np.diff(snippet_offsets)
    labels = shard["language"].to_numpy()[
        np.searchsorted(offsets, starts, side="right") - 1
    ]

    weights, squared_grad_sums = (
        np.zeros((code.shape[1], 1 << BUCKET_BITS)) for _ in range(2)
    )
    if not len(starts):
        return weights
    inv_freq = 1 / np.bincount(labels)[labels]
    for batch in np.random.default_rng(0).choice(
        len(starts), (STEPS, SNIPPETS_PER_STEP), p=inv_freq / inv_freq.sum()
    ):
        features = buckets[:, concat_ranges(starts[batch], lengths[batch])]
        targets = code[labels[batch]]
        smoothed_lengths = lengths[batch, None] + SHRINKAGE
        margins = (
            _sum_feature_weights(weights, features, lengths[batch]) / smoothed_lengths
        )
        residuals = (
            targets * np.exp(-np.logaddexp(0, targets * margins)) / smoothed_lengths
        )
        active, inverse = np.unique(features.ravel(), return_inverse=True)
        for bit, bit_residuals in enumerate(residuals.T):
            gradient = np.bincount(
                inverse,
                np.tile(np.repeat(bit_residuals, lengths[batch]), len(features)),
            )
            squared_grad_sums[bit, active] += np.square(gradient)
            weights[bit, active] += (
                LEARNING_RATE
                * gradient
                / (np.sqrt(squared_grad_sums[bit, active]) + 1e-4)
            )
    return weights


def _estimate_bit_reliability(
    sample_df: DataFrame, code: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the Laplace-smoothed accuracy of each bit for each language, measured on the sample."""
    broadcast_weights = sample_df.sparkSession.sparkContext.broadcast(weights)

    def predict_signs(texts: pa.Array) -> Columns:
        margins, _ = _compute_margins(texts, broadcast_weights.value)
        return [np.sign(margins).astype(int).tolist()]

    signs_df = map_texts(
        sample_df, "text", predict_signs, "signs array<int>", keep=["language"]
    )
    counts_df = (
        signs_df.select("language", posexplode("signs"))
        .groupBy("language", "pos", "col")
        .count()
    )
    n_correct = np.ones(code.shape)
    n_total = np.full(code.shape, 2.0)
    for lang_index, bit, sign, count in counts_df.collect():
        n_correct[lang_index, bit] += count * (sign == code[lang_index, bit])
        n_total[lang_index, bit] += count
    return n_correct / n_total
