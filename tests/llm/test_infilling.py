"""Tests for the rank index and fill-in-the-middle examples against Python and SQL references. All texts are synthetic."""

import random
import re
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, sequence, transform

from matinee.llm import infilling, queries, rank_index
from matinee.llm.infilling import FimConfig
from matinee.llm.queries_sql import INFILLING_EXAMPLES
from matinee.sources.scratch import stage
from tests.llm.support import (
    create_df_with_conflicting_columns,
    get_physical_plan,
    prose,
    has_python_stage,
    run_sql_on_documents,
    write_documents,
)
from tests.support import assert_same_rows, to_sorted_tuples

TOKEN_PATTERN = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


def make_random_texts() -> list[str | None]:
    rng = random.Random(1)
    fragments = [
        "a",
        "é",
        "😀",
        "<",
        "P>",
        "<S",
        "\u00a0",
        "\x1c",
        "\ufeff",
        " ",
        " ",
        "\r\n",
        "\x0b",
        "w" * 400,
        " " * 300,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(200)]
    return [*texts, *[None, "", " ", "one", " one ", "a <M> b"] * 6]


def boundaries(text: str | None) -> list[int]:
    return [0, *accumulate(map(len, re.findall(TOKEN_PATTERN, text or "")))]


def build_reference_example(doc_id: int | None, text: str | None) -> tuple:
    text, offsets, digest = (
        text or "",
        boundaries(text),
        sha256(f"42:{doc_id}".encode()).hexdigest(),
    )
    first_draw, second_draw, fim_draw, form_draw = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if doc_id is None or not text or re.search("<[PSM]>", text) or fim_draw % 100 >= 50:
        return doc_id, len(offsets) - 1, "plain", None, None, text
    start, end = sorted(
        offsets[draw % len(offsets)] for draw in (first_draw, second_draw)
    )
    prefix = f"<P>{text[:start]}"
    middle = f"<M>{text[start:end]}"
    suffix = f"<S>{text[end:]}"
    form, context = (
        ("spm", suffix + prefix) if form_draw % 100 < 80 else ("psm", prefix + suffix)
    )
    return doc_id, len(offsets) - 1, form, start, end - start, context + middle


@pytest.mark.parametrize("max_error", [0, 5, rank_index.MAX_ERROR])
def test_index_returns_exact_token_boundaries(spark, max_error):
    texts = [*make_random_texts(), prose(3000, 1)]
    index = col("token_index")
    ranks = sequence(lit(0), rank_index.n_tokens(index))
    offsets = transform(ranks, lambda rank: rank_index.offset_at_rank(index, rank))
    actual = rank_index.index_tokens(
        create_df_with_conflicting_columns(spark, enumerate(texts)), max_error
    ).select("doc_id", offsets)
    assert to_sorted_tuples(actual) == list(enumerate(map(boundaries, texts)))


@pytest.mark.parametrize("at_once", [700, rank_index.FITTED_AT_ONCE])
def test_index_meets_error_bound_with_few_segments(monkeypatch, at_once):
    monkeypatch.setattr(rank_index, "FITTED_AT_ONCE", at_once)
    text = f"{prose(5000, 1)} {'x' * 9000} {'a ' * 5000}"
    (index,), offsets = rank_index._build_token_indexes(20, pa.array([text]))[
        0
    ].to_pylist(), boundaries(text)
    residuals = np.array(list(index["residuals"])) - rank_index.RESIDUAL_BIAS
    interpolated = np.interp(np.arange(len(offsets)), index["ranks"], index["offsets"])
    assert np.array_equal(np.floor(interpolated + 1e-6) + residuals, offsets)
    assert np.abs(residuals).max() <= 20 and len(index["ranks"]) < len(offsets) / 100


def test_examples_match_reference_with_nulls_and_duplicates(spark):
    rows = [
        *enumerate([*make_random_texts(), *[prose(300_000, 1)] * 4], start=-50),
        *[(1000, "ka mi no")] * 2,
    ]
    rows = [(None, "no id"), *rows, (2**63 - 1, "the last id")]
    examples = infilling.fill_in_middle(create_df_with_conflicting_columns(spark, rows))
    assert to_sorted_tuples(examples) == [build_reference_example(*row) for row in rows]
    assert {row.form for row in examples.select("form").collect()} == {
        "plain",
        "psm",
        "spm",
    }
    assert "Exchange" not in get_physical_plan(examples)


def test_stored_index_is_reusable_and_examples_round_trip_without_python_stage(spark):
    texts = make_random_texts()
    indexed = stage(
        rank_index.index_tokens(
            create_df_with_conflicting_columns(spark, enumerate(texts))
        )
    )
    seen = set()
    for config in (
        FimConfig(1, 100),
        FimConfig(2, 100),
        FimConfig(2, 100, 0, "[pre.]", "[suf.]", "[mid.]"),
    ):
        examples = infilling.build_fim_examples(indexed, config)
        reconstructed = examples.select(
            "doc_id", infilling.reconstruct_text(col("text"), col("form"), config)
        )
        assert to_sorted_tuples(reconstructed) == [
            (doc_id, text or "") for doc_id, text in enumerate(texts)
        ] and not has_python_stage(reconstructed)
        seen.add(tuple(to_sorted_tuples(examples)))
    assert len(seen) == 3


@pytest.mark.parametrize("middle", ["", "<P>", "<P>x", "||", "x<"])
def test_rejects_ambiguous_sentinels(middle):
    with pytest.raises(ValueError, match="sentinel"):
        FimConfig(middle=middle).sentinels()


def test_empty_input_returns_no_rows(spark):
    assert (
        infilling.fill_in_middle(
            create_df_with_conflicting_columns(spark, [])
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    edge_case_dir = write_documents(
        tmp_path, [(None, "no id"), *enumerate(make_random_texts(), start=-9)]
    )
    for data_dir in (sample_dir, edge_case_dir):
        assert_same_rows(
            queries.infilling_examples(spark, data_dir),
            run_sql_on_documents(INFILLING_EXAMPLES, data_dir),
        )
