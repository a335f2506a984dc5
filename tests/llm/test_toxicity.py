"""Test deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic test data."""

import math
import random
import re
from itertools import product
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from matinee.llm import deobfuscation, gram_classifier, queries, toxicity
from matinee.llm.characters import Characters, symbols, pack_char_ngrams
from matinee.llm.word_grams import STEM_LENGTHS, GramTable, iter_words
from matinee.sources.small import small_frame
from tests.llm.support import create_df_with_conflicting_columns, prose, read_table_rows
from tests.support import to_sorted_tuples

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["idiot", "stupid", "loser", "fool"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "id!ot": "idiot",
    "$tup1d!": "stupid!",
    "l0s3r": "loser",
    "f00l": "fool",
    "i d i o t": "idiot",
    "S.T.U.P.I.D": "STUPID",
    "l-0-s-3-r": "loser",
    "stu pid": "stupid",
    "lo\u200bser": "loser",
    "stuuuuupiiid": "stupid",
    "foooooool": "fool",
    "iddiot": "idiot",
    "i  d  i  o  t": "idiot",
    "i. d. i. o. t": "idiot",
    "f - 0 - 0 - l": "fool",
    "iiddiioott": "idiot",
    "ffooooll": "fool",
    "ll oo ss ee rr": "loser",
    "s t u p i d  l o s e r": "stupid  loser",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        f"{prose(40, i)} {rng.choice(INSULTS) * (i % 4 == 0)} {prose(9, -i)}."
        for i in range(600)
    ]
    near_duplicates = [
        (1000 + i, f"{texts[0]} quixotic {prose(1, i)}") for i in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)] + [
        (doc_id, 1) for doc_id, _ in near_duplicates
    ]
    docs = create_df_with_conflicting_columns(
        spark, [*enumerate(texts), *near_duplicates, (None, "no id"), (700, None)]
    )
    return toxicity.train(
        docs,
        create_df_with_conflicting_columns(
            spark,
            [*labels, (700, 0), (1, None), (None, 1), (0, 1), (9999, 1)],
            LABELS_SCHEMA,
        ),
    )


def deobfuscate_texts(
    texts: list[str | None], model: toxicity.ToxicityModel
) -> list[str]:
    return deobfuscation.deobfuscate(
        Characters.of(pa.array(texts, pa.string())), model.spelling
    ).texts()


@pytest.mark.parametrize("disguise", OBFUSCATIONS)
def test_obfuscated_words_are_restored(model, disguise):
    assert deobfuscate_texts([f"bade {disguise} mino"], model) == [
        f"bade {OBFUSCATIONS[disguise]} mino"
    ]


def test_plain_text_is_unchanged(model):
    texts = [
        prose(500, "plain"),
        "Bade, mino! 1000 + 2024 = 3024",
        "",
        "!!!",
        "fool\nka",
    ]
    assert deobfuscate_texts([*texts, None], model) == [*texts, ""]


def test_chunked_decoding_matches_single_pass(model, monkeypatch):
    texts = [
        " ".join("".join(random.Random(3).choices(INSULTS, k=300))),
        "1d10t-" * 400,
    ]
    chunked = deobfuscate_texts(texts, model)
    monkeypatch.setattr(deobfuscation, "STRETCH_CHARS", 10_000)
    assert chunked == deobfuscate_texts(texts, model) and chunked[1] == "idiot-" * 400


def test_viterbi_finds_minimum_cost_path(model):
    rng = np.random.default_rng(2)
    lengths = np.array([1, 6, 3, 7, 7, 2])
    emissions = rng.choice(
        [*map(ord, "idotba "), deobfuscation.NOTHING], (lengths.sum(), 3)
    )
    costs = np.where(
        rng.random(emissions.shape) < [1, 0.8, 0.5],
        rng.random(emissions.shape) * 4,
        np.inf,
    )
    decoded = deobfuscation.viterbi(emissions, costs, lengths, model.spelling)

    def compute_path_cost(positions: np.ndarray, arcs: tuple) -> float:
        path = np.array(
            [
                code
                for code in emissions[positions, arcs]
                if code != deobfuscation.NOTHING
            ],
            int,
        )
        return (
            costs[positions, arcs].sum()
            + model.spelling.costs(pack_char_ngrams(symbols(path), 5)).sum()
        )

    for positions in np.split(np.arange(len(emissions)), np.cumsum(lengths)[:-1]):
        best_arcs = min(
            product(range(3), repeat=len(positions)),
            key=lambda arcs: compute_path_cost(positions, arcs),
        )
        assert decoded[positions].tolist() == emissions[positions, best_arcs].tolist()


def test_only_insults_have_weight_despite_near_duplicate_training_texts(model):
    words = sorted(
        {*INSULTS, "quixotic", *prose(40, 0).split(), *prose(5000, 1).split()}
    )
    assert {
        word
        for word, weight in zip(words, model.classifier.evidence(pa.array(words)))
        if weight
    } == set(INSULTS)
    assert model.classifier.evidence(pa.array([prose(40, 0), "Idiots!"])).astype(
        bool
    ).tolist() == [False, True]


def test_language_and_boilerplate_cooccurring_with_insults_are_not_toxic(spark):
    foreign_vocab = "ba zu kri sto wen ol".split()
    signature = "sent from my little phone"
    examples = [(prose(40, i), False) for i in range(300)] + [
        (prose(40, i, foreign_vocab), False) for i in range(60)
    ]
    examples += [
        (
            f"{prose(20, -i, foreign_vocab)} {INSULTS[i % 2]} {prose(20, i + 0.5, foreign_vocab)}",
            True,
        )
        for i in range(60)
    ]
    rows = [
        (i, f"{text}\n{signature}", label) for i, (text, label) in enumerate(examples)
    ]
    classifier = gram_classifier.train(
        small_frame(spark, rows, "example long, text string, label boolean")
    )
    clean_score, toxic_score = classifier.scores(
        pa.array([f"{prose(3000, 'new', foreign_vocab)} {signature}", "bade idiot"])
    )
    assert clean_score < 0.1 and toxic_score > 0.9


def test_scores_match_reference_implementation(spark):
    stem_weights = {"badefi": 2.0, "bad": 0.25, "mino": 0.5}
    word_weights = {"ka": 0.125, "bade": 1.0}
    bigram_weights = {("go", "hu"): 0.75}

    def get_ngram_key(text: str, kind: int) -> int:
        return int(next(iter_words(pa.array([text]))).grams[kind, -1])

    def brute_force_score(text: str) -> float:
        seen, weights = set(), []
        for prev_word, word in zip(
            ["", *re.findall("[a-z]+", text.lower())],
            re.findall("[a-z]+", text.lower()),
        ):
            candidates = [
                word_weights.get(word, 0),
                bigram_weights.get((prev_word, word), 0),
                *(stem_weights.get(word[:n], 0) for n in range(3, 8)),
            ]
            weights.append(0 if (prev_word, word) in seen else max(candidates))
            seen.add((prev_word, word))
        evidence = max(
            sum(weights[start : start + 128]) for start in range(len(weights) + 1)
        )
        return 1 / (1 + math.exp(2 - 1.5 * math.log(1 + evidence)))

    entries = [
        (get_ngram_key(stem, STEM_LENGTHS.index(len(stem))), weight)
        for stem, weight in stem_weights.items()
    ]
    entries += [
        (get_ngram_key(word, -2), weight) for word, weight in word_weights.items()
    ] + [(get_ngram_key("go hu", -1), 0.75)]
    table = GramTable.of(
        small_frame(spark, entries, "gram long, weight double"), col("weight")
    )
    texts = [
        "",
        "go",
        "Hu, GO HU!",
        *(prose(n * n, n) for n in range(40)),
        prose(70_000, "long"),
    ]
    actual = gram_classifier.NgramClassifier(table, -2, 1.5).scores(pa.array(texts))
    assert actual.tolist() == pytest.approx(list(map(brute_force_score, texts)))


def test_insult_score_is_independent_of_text_length(spark, model):
    texts = [f"{prose(n, 1)} idiot {prose(n, 2)}" for n in (0, 100, 60_000)]
    scores = [
        score
        for _, score in to_sorted_tuples(
            toxicity.score(
                create_df_with_conflicting_columns(spark, enumerate(texts)), model
            )
        )
    ]
    assert scores[0] > 0.9 and scores == [scores[0]] * 3


def test_obfuscated_insults_score_as_toxic(spark, model):
    texts = [
        f"{prose(30, word)} {word} {prose(10, 1)}"
        for word in ["", "quixotic", *OBFUSCATIONS]
    ]
    scores = [
        score
        for _, score in to_sorted_tuples(
            toxicity.score(
                create_df_with_conflicting_columns(spark, enumerate(texts)), model
            )
        )
    ]
    assert max(scores[:2]) < 0.1 and min(scores[2:]) > 0.9


def test_repeated_lines_do_not_change_score(spark, model):
    model = model._replace(
        classifier=model.classifier._replace(intercept=-1.0, slope=1.0)
    )
    insult = f"{prose(20, 1)} idiot {prose(20, 2)}\n"
    filler = f"{prose(40, 3)}\n"
    texts = [
        insult * 2 + filler * 2,
        insult * 50 + filler * 2,
        insult * 2 + filler * 5000,
    ]
    scores = [
        score
        for _, score in to_sorted_tuples(
            toxicity.score(
                create_df_with_conflicting_columns(spark, enumerate(texts)), model
            )
        )
    ]
    assert 0.1 < scores[0] < 0.9 and scores == pytest.approx([scores[0]] * 3)


def test_drop_toxic_filters_edge_case_rows_independently(spark, model):
    clean_rows = [
        (None, "bade"),
        (1, None),
        (2, ""),
        (2, ""),
        (3, prose(100_000, 1) + " a1" * 2000),
    ]
    docs = create_df_with_conflicting_columns(
        spark, [*clean_rows, (2, "you 1d10t"), (None, "f00l")]
    )
    filtered = toxicity.drop_toxic(docs, model)
    assert filtered.dtypes == docs.dtypes
    assert to_sorted_tuples(filtered.select("doc_id", "text", "score")) == [
        (*row, "extra") for row in clean_rows
    ]


def test_model_trained_on_empty_input_flags_nothing(spark):
    model = toxicity.train(
        create_df_with_conflicting_columns(spark, []),
        create_df_with_conflicting_columns(spark, [], LABELS_SCHEMA),
    )
    assert (
        toxicity.score(create_df_with_conflicting_columns(spark, [(1, "1diot")]), model)
        .first()
        .score
        < 0.01
    )
    assert (
        toxicity.score(create_df_with_conflicting_columns(spark, []), model).collect()
        == []
    )


def test_query_meets_per_class_recall_on_held_out_documents(spark, sample_dir):
    data_dir = Path(sample_dir).with_name("sf0.01")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    predictions = [
        row
        for row in queries.toxicity_scores(spark, data_dir).collect()
        if row.held_out
    ]
    for label, min_recall in ((0, 0.95), (1, 0.8)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in predictions
                    if labels.get(row.doc_id) == label
                ]
            )
            >= min_recall
        )


def test_detects_held_out_toxic_documents_despite_padding_or_obfuscation(
    spark, sample_dir
):
    data_dir = Path(sample_dir).with_name("sf0.1")
    model = queries.toxicity_model(spark, data_dir)
    texts_by_label = {0: [], 1: []}
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    for row in read_table_rows(data_dir, "documents"):
        if row["doc_id"] in labels and crc32(str(row["doc_id"]).encode()) % 5 == 0:
            texts_by_label[labels[row["doc_id"]]].append(row["text"])
    words = sorted(set(re.findall("[a-z]+", " ".join(texts_by_label[1]).lower())))
    insults = [
        word
        for word, score in zip(words, model.classifier.scores(pa.array(words)))
        if score > 0.5
    ]
    insult_pattern = re.compile("|".join(insults), re.IGNORECASE)
    padding = " ".join(" ".join(texts_by_label[0]).split()[:20_000])

    perturbations = {
        "padded": lambda text: f"{text} {padding}",
        "spaced": lambda text: insult_pattern.sub(
            lambda match: "  ".join(match[0]), text
        ),
        "dotted": lambda text: insult_pattern.sub(
            lambda match: ". ".join(match[0]), text
        ),
        "doubled": lambda text: insult_pattern.sub(
            lambda match: "".join(2 * letter for letter in match[0]), text
        ),
    }
    rows = [
        (name, perturb(text))
        for name, perturb in perturbations.items()
        for text in texts_by_label[1]
    ]
    docs = create_df_with_conflicting_columns(
        spark,
        rows + [("clean", text) for text in (*texts_by_label[0], padding)],
        "doc_id string, text string",
    )
    positive_rates = dict(
        toxicity.score(docs, model)
        .groupBy("doc_id")
        .agg(expr("avg(int(score >= 0.5))"))
        .collect()
    )
    assert (
        insults
        and positive_rates.pop("clean") < 0.01
        and min(positive_rates.values()) >= 0.9
    )
