"""Tests for quality rules against Python and SQL references. The texts, including low-quality ones, are synthetic."""

import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from matinee.llm import quality, queries
from matinee.llm.quality import QualityRule
from matinee.llm.queries_sql import QUALITY_VERDICTS
from tests.llm.support import (
    create_df_with_conflicting_columns,
    get_physical_plan,
    prose,
    has_python_stage,
    run_sql_on_documents,
    read_table_rows,
    write_documents,
)
from tests.support import assert_same_rows, to_sorted_tuples

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LINES = [f"The {prose(9, seed)} of {prose(4, -seed)}." for seed in range(1, 11)]
GOOD_TEXT = "\n".join(LINES)
LOW_QUALITY_TEXTS = {
    "few_words": LINES[0],
    "repeated_passages": " ".join(LINES + LINES[:3]),
    "word_length": f"{GOOD_TEXT} {'long' * 300}",
    "symbols": GOOD_TEXT.replace(".", "##"),
    "few_letters": GOOD_TEXT.replace(".", " 1234567890" * 5),
    "capitals": GOOD_TEXT.upper(),
    "few_stop_words": GOOD_TEXT.replace(" ", "x ") + "x",
    "echoed_words": re.sub(WORD_PATTERN, r"\g<0> \g<0>", GOOD_TEXT),
    "repeated_lines": "\nRead more\n".join(LINES),
    "bullet_lines": "\n".join(f" - {line}" for line in LINES),
    "ellipsis_lines": GOOD_TEXT.replace(".", "... "),
}


def brute_force_counts(text: str) -> tuple[int, ...]:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_random_texts() -> list[str]:
    rng = random.Random(1)
    words = ["a", "😀#", "A", "é\u00a0|", "\x1c", "\u2028", "...", "-"]
    separators = [" ", " ", "\n", "\r\n", "\t\x0b", "\n \n"]
    return [
        "".join(
            rng.choice(words[: 1 + i % 8]) + rng.choice(separators)
            for _ in range(rng.randint(0, 70))
        )
        for i in range(300)
    ]


def test_counts_match_brute_force(spark):
    long_text = f"{prose(150_000, 1)}\n{prose(20_000, 1)}"
    texts = [
        *make_random_texts(),
        "a " * 8,
        "a " * 9,
        "x" * 300_000,
        "ka\n" * 50_000,
        long_text,
    ]
    assessed = quality.assess_quality(
        create_df_with_conflicting_columns(spark, enumerate(texts))
    )
    counts = assessed.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert to_sorted_tuples(counts) == [
        (doc_id, *brute_force_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_low_quality_text_fails_only_its_target_rule(spark):
    assessed = (
        quality.assess_quality(
            create_df_with_conflicting_columns(
                spark, enumerate([GOOD_TEXT, *LOW_QUALITY_TEXTS.values()])
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert list(LOW_QUALITY_TEXTS) == [rule.name for rule in quality.RULES]
    assert [(row.failed, row.kept) for row in assessed] == [
        ([], True),
        *(([name], False) for name in LOW_QUALITY_TEXTS),
    ]


def test_ratio_bounds_are_inclusive(spark):
    docs = create_df_with_conflicting_columns(
        spark, [(n, "#" * n + "x" * (100 - n)) for n in (6, 7, 29, 30)]
    )
    filtered = quality.filter_by_quality(
        docs,
        [QualityRule("some_symbols", "n_symbols", "word_chars", least=0.07, most=0.29)],
    )
    assert to_sorted_tuples(filtered.select("doc_id")) == [(7,), (29,)]


def test_rules_and_stop_words_are_configurable(spark):
    docs = create_df_with_conflicting_columns(spark, [(1, "Og, hun"), (2, "the cat")])
    rules = [QualityRule("danish", "n_stop_words", least=1)]
    assert to_sorted_tuples(
        quality.filter_by_quality(docs, rules, {"og"}).select("doc_id")
    ) == [(1,)]
    assert quality.filter_by_quality(docs, []).count() == 2
    with pytest.raises(ValueError, match="typo"):
        quality.assess_quality(docs, [QualityRule("typo", "n_wrods", least=1)])


def test_null_empty_and_duplicate_rows_are_assessed_independently(spark):
    docs = create_df_with_conflicting_columns(
        spark,
        [
            (None, GOOD_TEXT),
            (1, None),
            (2, ""),
            (3, GOOD_TEXT),
            (3, GOOD_TEXT),
            (3, " \n"),
        ],
    )
    filtered = quality.filter_by_quality(docs)
    assert filtered.dtypes == docs.dtypes
    assert to_sorted_tuples(filtered.select("doc_id", "kept")) == [
        (None, "extra"),
        (3, "extra"),
        (3, "extra"),
    ]
    assert to_sorted_tuples(quality.assess_quality(docs.filter("doc_id = 1"))) == [
        (1, *[0] * len(quality.COUNT_FIELDS), ["few_words"], False)
    ]
    assert (
        quality.assess_quality(create_df_with_conflicting_columns(spark, [])).collect()
        == []
    )


def test_plan_splits_text_once_without_python_stage_or_shuffle(
    spark, sample_dir, setting
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    with setting("spark.sql.debug.maxToStringFields", "1000"):
        for df in (
            quality.assess_quality(docs),
            quality.filter_by_quality(docs),
            queries.quality_verdicts(spark, sample_dir),
        ):
            plan = get_physical_plan(df).partition("FileScan")[0]
            assert (
                not has_python_stage(df)
                and "Exchange" not in plan
                and plan.count("split(") == 1
            )


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    edge_case_dir = write_documents(
        tmp_path,
        enumerate(
            [None, "", GOOD_TEXT, *LOW_QUALITY_TEXTS.values(), *make_random_texts()]
        ),
    )
    for data_dir in (sample_dir, edge_case_dir):
        assert_same_rows(
            queries.quality_verdicts(spark, data_dir),
            run_sql_on_documents(QUALITY_VERDICTS, data_dir),
        )


def test_query_meets_minimum_recall_for_each_label(spark, sample_dir):
    data_dir = Path(sample_dir).with_name("sf0.01")
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    assessed = (
        queries.quality_verdicts(spark, data_dir).filter("NOT base_failed").collect()
    )
    for label, min_recall in ((0, 0.9), (1, 0.97)):
        assert (
            np.mean(
                [
                    row.kept == label
                    for row in assessed
                    if labels.get(row.doc_id) == label
                ]
            )
            >= min_recall
        )
