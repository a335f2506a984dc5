"""Tests that Bloom joins avoid shuffling unmatched documents when a lookup can't be broadcast. All text is synthetic."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame

from matinee.llm import bloom_join, decontamination, secret_scan, simhash
from tests.llm.support import (
    create_df_with_conflicting_columns,
    prose,
    has_python_stage,
)

pytestmark = pytest.mark.usefixtures("no_broadcasts")

BENCHMARK_ITEM = prose(30, "item")
# Thirty documents are duplicates containing the benchmark item and a fake password; the rest are clean.
TEXTS = [
    f"{BENCHMARK_ITEM} password=hunter22" if doc_id % 100 == 0 else prose(20, doc_id)
    for doc_id in range(3000)
]
OPERATORS = {
    "near copies": (lambda docs, _: simhash.drop_near_duplicates(docs), 2971),
    "leaks": (decontamination.drop_contaminated, 2970),
    "redacting": (lambda docs, _: secret_scan.redact_secrets(docs), 3000),
    "finding": (lambda docs, _: secret_scan.find_secrets(docs), 3000),
}


def count_shuffled_documents(df: DataFrame) -> int:
    """Count the shuffle records written by the executed plan that include document text."""
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if (
            node.nodeName() == "Exchange"
            and "text:string" in node.schema().catalogString().replace("_extract_", "")
        ):
            total += node.metrics().apply("shuffleRecordsWritten").value()
        children = map(node.children().apply, range(node.children().size()))
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return total


@pytest.mark.parametrize("name", OPERATORS)
def test_clean_document_text_is_not_shuffled(spark, name):
    operator, expected_count = OPERATORS[name]
    result = operator(
        create_df_with_conflicting_columns(spark, enumerate(TEXTS)),
        create_df_with_conflicting_columns(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    )
    assert len(result.collect()) == expected_count and not has_python_stage(result)
    assert 29 <= count_shuffled_documents(result) <= 40


@pytest.mark.parametrize("max_pages", [1, bloom_join.MAX_PAGES])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_pages
):
    monkeypatch.setattr(bloom_join, "MAX_PAGES", max_pages)
    df = spark.range(-30_000, 30_000).selectExpr(
        "nullif(int(id), 3) AS key", "string(id) AS text"
    )
    lookup_df = spark.range(-30_000, 30_000, 3).selectExpr("id AS key", "1 AS found")
    joined = bloom_join.bloom_lookup(df, lookup_df, "key")
    assert Counter(row.found for row in joined.collect()) == {1: 19_999, None: 40_001}
    assert (count_shuffled_documents(joined) < 20_400) == (max_pages > 1)
