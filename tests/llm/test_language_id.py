"""Tests for language identification, measuring accuracy on held-out texts."""

import math
import random
import re
from itertools import product

import numpy as np
import pytest

from matinee.llm import language_id, queries
from matinee.llm.characters import hash_ngrams
from matinee.llm.language_id import LanguageModel, build_codewords, least_distance
from tests.llm.support import create_df_with_conflicting_columns, prose, read_table_rows
from tests.support import to_sorted_tuples

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Nine synthetic languages that share an alphabet and some syllables.
ALL_SYLLABLES = list(map("".join, product("bdfgklmnprstж", "aeiouå")))
LANGUAGES = {
    f"l{seed}": random.Random(seed).sample(ALL_SYLLABLES, 20) for seed in range(9)
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, prose(60, (lang, i), LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for i in range(12)
    ]
    rows += [rows[0]] * 200 + [
        (1, None, "xx"),
        (2, "123", "yy"),
        (3, "no language", None),
    ]
    return language_id.train(
        create_df_with_conflicting_columns(spark, rows, LABELLED_SCHEMA),
        rows_per_language=10,
    )


@pytest.mark.parametrize("n_languages", [2, 4, 6, 7, 50])
def test_codewords_meet_minimum_hamming_distance(n_languages):
    code = build_codewords(n_languages)
    assert least_distance(code) >= code.shape[1] / 4 and np.all(
        np.abs(code.sum(axis=0)) < n_languages
    )


def test_decoding_corrects_single_bit_errors_and_flags_ties():
    code = build_codewords(4)
    single_bit_errors = 8.0 * code[2] * (1 - 2 * np.eye(7))
    margins = np.vstack([single_bit_errors, 8.0 * (code[1] + code[3])])
    nearest, score, ambiguous = LanguageModel(
        list("abcd"), code, None, np.ones(code.shape)
    ).decode(margins)
    assert nearest.tolist() == [2] * 7 + [1] and ambiguous.tolist() == [False] * 7 + [
        True
    ]
    assert score[-1] == pytest.approx(0.5, abs=0.01)


def test_decoding_downweights_unreliable_bits_per_language():
    code = build_codewords(4)
    margins = np.array([3.0 * code[0] + 2.0 * code[1]])
    reliability = np.where(
        (np.arange(4) == 1)[:, None] & (code[0] != code[1]), 0.01, 1.0
    )
    predictions = [
        LanguageModel([], code, None, weights).decode(margins)[0][0]
        for weights in (reliability**0, reliability)
    ]
    assert predictions == [0, 1]


def test_identifies_language_of_unseen_texts(spark, model):
    labels = [lang for lang in LANGUAGES for _ in range(20)]
    docs = create_df_with_conflicting_columns(
        spark,
        [
            (doc_id, prose(25, doc_id, LANGUAGES[lang]).upper())
            for doc_id, lang in enumerate(labels)
        ],
    )
    predictions = to_sorted_tuples(language_id.identify_languages(docs, model))
    assert model.languages == list(LANGUAGES)
    assert np.mean([row[1] == lang for row, lang in zip(predictions, labels)]) >= 0.98
    assert all(0 < score <= 1 for _, _, score, _ in predictions)


def brute_force_prediction(text: str, model: LanguageModel) -> tuple[str, float]:
    """Return the predicted language and its score, looking up each n-gram and weighting each bit individually."""
    buckets = []
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        code_points = [*map(ord, word), 0]
        for end, order in product(range(1, len(code_points) + 1), (1, 2, 3, 4)):
            packed = sum(
                code_point << 12 * offset
                for offset, code_point in enumerate(
                    reversed(code_points[:end][-order:])
                )
            )
            buckets += hash_ngrams(
                np.array([packed]), order, language_id.BUCKET_BITS
            ).tolist()
    margins = [
        math.fsum(weights[buckets]) / (len(buckets) / 4 + language_id.SHRINKAGE)
        for weights in model.weights
    ]
    losses = {
        lang: np.average(
            [
                math.log(1 + math.exp(-bit * margin))
                for bit, margin in zip(bits, margins)
            ],
            weights=reliability,
        )
        for lang, bits, reliability in zip(
            model.languages, model.code, model.reliability
        )
    }
    odds = {
        lang: math.exp(-loss * len(margins) / least_distance(model.code))
        for lang, loss in losses.items()
    }
    return min(losses, key=losses.get), max(odds.values()) / sum(odds.values())


def test_predictions_match_brute_force(spark, model):
    texts = [
        f"{prose(1 + seed % 7, seed, ALL_SYLLABLES).title()}, 12 {prose(2, seed)}!"
        for seed in range(40)
    ]
    actual = to_sorted_tuples(
        language_id.identify_languages(
            create_df_with_conflicting_columns(spark, enumerate(texts)), model
        )
    )
    expected = (brute_force_prediction(text, model) for text in texts)
    assert [row[1:3] for row in actual] == [
        (lang, pytest.approx(score, rel=1e-4)) for lang, score in expected
    ]


def test_handles_null_empty_duplicate_and_long_documents(spark, model):
    long_text = prose(100_000, 1, LANGUAGES["l4"])
    rows = [
        (None, long_text),
        (1, None),
        (2, ""),
        (3, "12 😀 \u0301"),
        (3, "12 😀 \u0301"),
    ]
    first, *rest = to_sorted_tuples(
        language_id.identify_languages(
            create_df_with_conflicting_columns(spark, rows), model
        )
    )
    assert (first[1], first[3]) == ("l4", False) and rest == [
        (doc_id, "und", 0.0, True) for doc_id in (1, 2, 3, 3)
    ]
    assert (
        language_id.identify_languages(
            create_df_with_conflicting_columns(spark, []), model
        ).collect()
        == []
    )


@pytest.mark.parametrize(("rows", "expected"), [([], "und"), ([(1, "a", "en")], "en")])
def test_handles_zero_or_one_training_language(spark, rows, expected):
    model = language_id.train(
        create_df_with_conflicting_columns(spark, rows, LABELLED_SCHEMA)
    )
    assert (
        language_id.identify_languages(
            create_df_with_conflicting_columns(spark, [(1, "words")]), model
        )
        .first()
        .lang_pred
        == expected
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert len(predictions) == len(labels)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.97
    )
