"""Tests for secret scanning against a full scan of every text with every pattern. All credentials are fake."""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import queries, secret_scan
from matinee.llm.secret_scan import BASE_RULES, RULES, SecretRule
from matinee.llm.trigram_index import (
    MATCH_ALL,
    Query,
    build_postings,
    find_candidates,
    build_trigram_query,
)
from tests.llm.support import (
    create_df_with_conflicting_columns,
    prose,
    has_python_stage,
    read_table_rows,
)
from tests.support import to_sorted_tuples

HEX = "0123456789abcdef" * 2
SECRETS = [
    "PassWord = 'hunter22'",
    f'token: "{HEX}"',
    "AKIA" + "X" * 16,
    "-----BEGIN TEST PRIVATE KEY-----\nAAAA\n-----END TEST PRIVATE KEY-----",
    "ghp_" + "x" * 36,
    "xoxb-" + "0" * 12,
    "sk_live_" + "x" * 24,
    "AIza" + "x" * 35,
    "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "Bearer " + "x" * 20,
    "https://me:madeup@example.com",
]
NEAR_MISSES = [
    "token: token: abcdefgh",
    "secret=short",
    "api_key",
    "AKIA123",
    HEX[:23],
    "to\u212aen=abcdefgh",
    "😀é\n",
]


def slow_spans(text: str | None, rules=RULES, whole=()) -> list[tuple]:
    return sorted(
        (
            match.start(0 if rule in whole else rule.group),
            rule_index,
            match.end(),
            rule.kind,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def matches_query(text: str, query: Query | str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, subquery) for subquery in query.parts
    )


PATTERNS = [
    "ab(cd|e)*fgh",
    "(abc|d)ef?g",
    "a[bc]{2}d+xyz",
    r"(?i)\bKey\d(one|two){2,9}",
    "abc(?=d)def",
    "abé?cde",
]


@pytest.mark.parametrize("pattern", [*PATTERNS, *(rule.pattern for rule in BASE_RULES)])
@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern.replace("(?=d)", ""), re.ASCII)))
    assert matches_query(text, build_trigram_query(pattern))


def test_only_patterns_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert all(
        build_trigram_query(pattern) == MATCH_ALL
        for pattern in ("abc|x", "(abc)?", r"\p{L}abc", "[a[b]]cd")
    )
    assert build_trigram_query("AKIA.+") == Query(True, frozenset({"aki", "kia"}))


def test_find_candidates_intersects_posting_lists(spark):
    texts = {
        -65: "abcd",
        -1: "abc bcd xyz",
        0: "abc",
        63: "XYZ",
        64: "bcd",
        2**62: "abcd",
        7: None,
    }
    docs = create_df_with_conflicting_columns(spark, texts.items())
    trigram_queries = {
        "both": build_trigram_query("abcd"),
        "either": build_trigram_query("abcd|xyz"),
    }
    candidates = find_candidates(
        build_postings(docs, ["abc", "bcd", "xyz"]), trigram_queries
    )
    expected = dict.fromkeys((-65, -1, 2**62), {"both", "either"}) | {63: {"either"}}
    assert {doc_id: set(names) for doc_id, names in candidates.collect()} == expected


@pytest.mark.usefixtures("no_broadcasts")
def test_spans_match_full_scan(spark):
    rng = random.Random(1)
    texts = [
        rng.choice([" ", ""]).join(rng.choices(SECRETS + NEAR_MISSES * 3, k=5))
        for _ in range(200)
    ]
    texts += [
        *SECRETS,
        *NEAR_MISSES,
        None,
        "",
        f"é token={HEX} " * 5000 + prose(100_000, 1),
    ]
    rows = [*enumerate(texts), (0, "clean"), (1, texts[1]), (None, SECRETS[0])]
    actual = [
        (doc_id, list(map(tuple, spans)))
        for doc_id, spans in secret_scan.find_secrets(
            create_df_with_conflicting_columns(spark, rows)
        ).collect()
    ]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, slow_spans(text)) for doc_id, text in rows), key=str
    )
    assert {span[-1] for _, spans in actual for span in spans} == {
        rule.kind for rule in RULES
    }


def test_full_index_contains_all_ascii_trigrams_and_supports_any_rules(spark):
    texts = [
        f"{prose(400, seed)[: 495 + seed]} AKIA{'X' * 16} é😀ab" for seed in range(20)
    ]
    docs = create_df_with_conflicting_columns(spark, enumerate(texts))
    postings = build_postings(docs)
    trigrams = {text[i : i + 3].lower() for text in texts for i in range(len(text) - 2)}
    assert {row.trigram for row in postings.collect()} == set(
        filter(str.isascii, trigrams)
    )
    actual = (
        secret_scan.find_secrets(docs, BASE_RULES, postings).orderBy("doc_id").collect()
    )
    assert [list(map(tuple, row.spans)) for row in actual] == list(
        map(slow_spans, texts)
    )


def test_finds_secrets_when_no_rule_has_trigrams(spark):
    (row,) = secret_scan.find_secrets(
        create_df_with_conflicting_columns(spark, [(1, "a 1234")]),
        [SecretRule("pin", r"\d{4}")],
    ).collect()
    assert list(map(tuple, row.spans)) == [(2, 0, 6, "pin")]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        f'\ufeff😀 token: "{HEX}" é {HEX}\ufeff': '\ufeff😀 token: "#" é #\ufeff',
        f"{HEX}AKIA{'X' * 16}": "#",
        f"secret=x{HEX}x{HEX}x.": "secret=#",
        "nothing here": "nothing here",
        None: None,
    }
    docs = create_df_with_conflicting_columns(
        spark,
        [(doc_id, text, -1) for doc_id, text in enumerate(cases)],
        "doc_id long, text string, n_chars long",
    )
    redacted = secret_scan.redact_secrets(
        docs, replacement="#", length_column="n_chars"
    )
    assert redacted.dtypes == docs.dtypes
    expected = [
        (doc_id, new, -1 if old == new else len(new), "extra")
        for doc_id, (old, new) in enumerate(cases.items())
    ]
    assert (
        to_sorted_tuples(redacted.select("doc_id", "text", "n_chars", "spans"))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        secret_scan.redact_secrets(
            create_df_with_conflicting_columns(spark, [])
        ).collect()
        == []
    )


def test_query_hashes_base_spans_without_python_stage(spark, sample_dir):
    def format_spans(spans: list[tuple]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)

    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        base_spans = slow_spans(row["text"], BASE_RULES, whole=BASE_RULES)
        counts = [
            sum(span[1] == rule_index for span in base_spans) for rule_index in range(3)
        ]
        digest = sha256(format_spans(base_spans).encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                *counts,
                digest,
                format_spans(slow_spans(row["text"], whole=BASE_RULES)),
            )
        )
    actual = queries.secret_spans(spark, sample_dir)
    assert to_sorted_tuples(actual) == sorted(expected) and not has_python_stage(actual)


def test_query_reports_full_assignment_span_when_value_meets_min_length(
    spark, tmp_path
):
    create_df_with_conflicting_columns(
        spark, [(1, f"😀 Token: '{HEX}' password = short")]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:42,hex:10:42"
    assert to_sorted_tuples(queries.secret_spans(spark, tmp_path)) == [
        (1, 1, 0, 1, sha256(spans.encode()).hexdigest(), spans)
    ]
