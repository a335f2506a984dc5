"""Tests for the source divergence audit against dense-array and SQL references. All text is synthetic."""

import random
from collections import Counter
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from matinee.llm import divergence, queries
from matinee.llm.queries_sql import SOURCE_DIVERGENCE
from matinee.llm.run_lengths import l1_distances, encode_columns
from matinee.sources.small import small_frame
from tests.llm.support import (
    create_df_with_conflicting_columns,
    prose,
    run_sql_on_documents,
    write_documents,
)
from tests.support import assert_same_rows, to_sorted_tuples

DOCUMENTS_SCHEMA = "text string, lang string, source string"


def encode_table(table: np.ndarray) -> list:
    row, column = np.nonzero(table)
    return list(
        encode_columns(row, column, table[row, column], np.zeros(table.shape[1], int))
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(0, 30), st.integers(2, 20)),
        elements=st.integers(0, 3),
    )
)
def test_run_length_l1_distances_match_dense_computation(table):
    first, *others = encode_table(table)
    assert (
        l1_distances(first, others).tolist()
        == np.abs(table[:, 1:] - table[:, :1]).sum(axis=0).tolist()
    )


def test_reordering_bounds_run_count_by_distinct_row_count():
    table = np.random.default_rng(1).integers(0, 3, (5000, 3))
    assert sorted(len(runs.ends) for runs in encode_table(table)) == [3, 9, 27]


def test_audit_matches_hand_computed_example(spark):
    docs = create_df_with_conflicting_columns(
        spark,
        [("Ka ka, KA-mi rare", "x", "a"), ("mi9ka", "x", "b"), (None, "x", "c")],
        DOCUMENTS_SCHEMA,
    )
    shares_a = (571_428_572, 428_571_429)
    shares_b = (500_000_001, 500_000_001)
    overall_shares = (562_500_001, 437_500_001)
    distance = shares_a[0] - shares_b[0] + shares_b[1] - shares_a[1]
    assert [
        row[1:]
        for row in to_sorted_tuples(divergence.audit_sources(docs, min_documents=2))
    ] == [
        ("a", "pair", "b", distance, 1),
        ("a", "pair", "c", distance, 2),
        ("a", "term", "ka", shares_a[0] - overall_shares[0], 1),
        ("b", "pair", "a", distance, 1),
        ("b", "pair", "c", 0, 2),
        ("b", "term", "mi", shares_b[1] - overall_shares[1], 1),
        ("c", "pair", "a", distance, 1),
        ("c", "pair", "b", 0, 2),
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_each_pair_appears_once_across_blocks_and_panels(spark):
    texts = {
        f"source {i}": prose(3000 if i == 0 else 10 * i - 10, i) for i in range(23)
    }
    docs = create_df_with_conflicting_columns(
        spark, [(text, "x", source) for source, text in texts.items()], DOCUMENTS_SCHEMA
    )
    encoded_profiles = divergence.run_length_encode_profiles(
        divergence.build_term_profiles(docs, min_documents=1), block_cells=300
    )
    actual = divergence.compute_pairwise_divergences(encoded_profiles, panel_sources=4)

    terms = sorted(set(" ".join(texts.values()).split()))
    counts = {
        source: Counter(text.split() + 5 * terms) for source, text in texts.items()
    }
    shares = {
        source: np.array([10**9 * counter[term] for term in terms]) // counter.total()
        for source, counter in counts.items()
    }
    expected = [
        (left, right, np.abs(shares[left] - shares[right]).sum())
        for left, right in permutations(texts, 2)
    ]
    assert to_sorted_tuples(actual.select("source", "item", "value")) == sorted(
        expected
    )
    assert encoded_profiles.select("block").distinct().count() > 5


def test_term_shares_are_exact_for_counts_in_the_trillions(spark, monkeypatch):
    counts = {"ka": 7 * 10**12 + 1, "mi": 2 * 10**12, "no": 3}
    rows = [("x", "a", term, n, n, True) for term, n in counts.items()]
    schema = (
        "lang string, source string, term string, n long, lang_n long, is_first boolean"
    )
    monkeypatch.setattr(
        divergence, "_common_terms", lambda *_: small_frame(spark, rows, schema)
    )
    cells = divergence.build_term_profiles(
        create_df_with_conflicting_columns(spark, [], DOCUMENTS_SCHEMA)
    ).cells
    expected = {
        term: 1 + 10**9 * (n + 5) // (sum(counts.values()) + 15)
        for term, n in counts.items()
    }
    assert dict(to_sorted_tuples(cells.select("term", "share"))) == expected


def test_query_matches_reference_sql_on_edge_cases(spark, tmp_path):
    rng = random.Random(2)
    suffixes = ["É é Éa", "😀x\uffffy", "a_b@c[d`e{f\x7fg\x00h", "\u00a0", ""]
    texts = [f"{prose(40, seed)} {rng.choice(suffixes)}" for seed in range(400)] + [
        None,
        "",
        "12 ?!",
        prose(200_000, 0),
    ]
    rows = [
        (1, text, rng.choice(["x", "x", "", None]), rng.choice(["a", "é", "", None]))
        for text in texts
    ]
    rows += [
        *rows[:20],
        (None, None, "x", "😀"),
        (2, "", "x", "\uffff"),
        (3, "ka", "rare", "a"),
        (4, "mi", "rare", "b"),
    ]
    rows += [(5, "ka mi", "one source", "a")] * 30 + [
        (6, "ka", "ties", "a"),
        (6, "é z 😀 \uffff", "ties", "b"),
    ] * 30
    data_dir = write_documents(tmp_path, rows)
    assert_same_rows(
        queries.source_divergence(spark, data_dir),
        run_sql_on_documents(SOURCE_DIVERGENCE, data_dir),
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_empty_or_all_null_input_returns_no_rows(spark, rows):
    assert (
        divergence.audit_sources(
            create_df_with_conflicting_columns(spark, rows, DOCUMENTS_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    data_dir = Path(sample_dir).with_name("sf0.01")
    assert_same_rows(
        queries.source_divergence(spark, data_dir),
        run_sql_on_documents(SOURCE_DIVERGENCE, data_dir),
    )
