"""Credential detection and redaction using only built-in Spark functions.

A trigram index prefilters the documents, so each rule's regex runs only on its candidates. Rules with no
required trigrams run on every document.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    decode,
    encode,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from matinee.llm.bloom_join import bloom_lookup
from matinee.llm.trigram_index import (
    MATCH_ALL,
    build_postings,
    find_candidates,
    posting_id,
    build_trigram_query,
)
from matinee.sources.scratch import stage

SPANS_SCHEMA = "array<struct<start: long, rule: int, end: long, kind: string>>"
REDACTED = "[REDACTED]"


class SecretRule(NamedTuple):
    """A detection rule based on a Java regex that must not match the empty string. Matches are leftmost and non-overlapping.

    The secret is capture group ``group``, which must extend to the end of the match. A match whose secret is
    shorter than ``min_length`` is dropped, and its text is not rescanned. The span covers the secret or, with
    ``whole_match``, the entire match, including the name the secret is assigned to.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Password and key assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Documented formats of other common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("bearer", r"Bearer\x20+([A-Za-z0-9+/_.=~-]{20,})", 1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", 1),
)
RULES = BASE_RULES + FORMAT_RULES
# Redaction replaces only the assigned value, whereas reported spans cover the whole assignment.
REPORT_RULES = (
    *(rule._replace(whole_match=True) for rule in BASE_RULES),
    *FORMAT_RULES,
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of detected secrets for each row of ``docs`` (``doc_id``, ``text``).

    Spans have the fields ``start``, ``rule`` (the rule's index), ``end`` and ``kind``, and are sorted by them in
    that order. Offsets are in code points with an exclusive end, and spans from different rules may overlap.
    Null and empty texts have no spans. Rows with duplicate or null ids are scanned independently. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.

    Pass a precomputed trigram index of ``docs`` as ``postings`` to avoid rebuilding it when scanning with new rules.
    """
    return _scan_documents(docs.select("doc_id", "text"), rules, postings).select(
        "doc.doc_id", "spans"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    replacement: str = REDACTED,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``replacement``, merging overlapping or adjacent spans.

    For redacted rows, ``length_column`` is set to the new text length. All other values, including null texts,
    are unchanged.
    """
    redacted = when(
        size("spans") > 0, _redact_spans(col("doc.text"), col("spans"), replacement)
    )
    updates = {"text": col("redacted"), length_column: length("redacted")}
    columns = [
        coalesce(updates.get(name, lit(None)), col("doc")[name]).alias(name)
        for name in docs.columns
    ]
    return (
        _scan_documents(docs, rules).withColumn("redacted", redacted).select(*columns)
    )


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], postings: DataFrame | None = None
) -> DataFrame:
    """Return each input row as a ``doc`` struct, along with its ``spans``."""
    if len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("Each rule needs a kind of its own.")
    keyed_df = docs.select(posting_id().alias("id"), struct("*").alias("doc"))
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    if postings is None:
        postings = build_postings(
            docs, set().union(*(query.trigrams() for query in queries.values()))
        )
    candidates = stage(find_candidates(postings, queries))

    def match_rule(rule_index: int, rule: SecretRule) -> Column:
        is_candidate = lit(rule.kind not in queries) | array_contains(
            "satisfies", rule.kind
        ).eqNullSafe(True)
        rule_spans = when(
            is_candidate & col("doc.text").rlike(rule.pattern),
            _find_match_spans(col("doc.text"), rule_index, rule),
        )
        return rule_spans.otherwise(array()).cast(SPANS_SCHEMA)

    spans = sort_array(
        concat(
            array().cast(SPANS_SCHEMA),
            *(match_rule(*indexed_rule) for indexed_rule in enumerate(rules)),
        )
    )
    # Emit the spans through explode so that they are computed once, however often downstream expressions use them.
    return bloom_lookup(keyed_df, candidates, "id").select(
        "doc", explode(array(spans)).alias("spans")
    )


def _find_match_spans(text: Column, rule_index: int, rule: SecretRule) -> Column:
    """Return a rule's spans. Spark does not expose match offsets, so they are derived from cumulative gap and match lengths."""
    pattern = lit(rule.pattern)
    matches = regexp_extract_all(text, pattern, 0)
    secrets = regexp_extract_all(text, pattern, rule.group)
    end_deltas = zip_with(
        split(text, pattern), matches, lambda gap, match: length(gap) + length(match)
    )
    if rule.whole_match and rule.group:
        secrets = zip_with(
            matches,
            secrets,
            lambda match, secret: when(length(secret) >= rule.min_length, match),
        )

    def build_span(end: Column, secret: Column) -> Column:
        fields = {
            "start": end - length(secret),
            "rule": lit(rule_index),
            "end": end,
            "kind": lit(rule.kind),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    spans = zip_with(
        _prefix_scan(end_deltas, lambda acc, delta: acc + delta), secrets, build_span
    )
    return F.filter(spans, lambda span: span.end - span.start >= rule.min_length)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative values with a Hillis-Steele scan, in ``O(n log n)``."""

    def scan_step(acc: Column, stride: Column) -> Column:
        combined = transform(
            acc, lambda x, i: combine(coalesce(get(acc, i - stride), lit(0)), x)
        )
        return when(stride < size(acc), combined).otherwise(acc)

    return aggregate(
        expr("transform(sequence(0, 30), power -> shiftleft(1, power))"),
        values,
        scan_step,
    )


def _redact_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace the spans in ``text``, slicing it as UTF-32 for constant-time access to any code point."""
    gap_starts = array_prepend(_prefix_scan(spans.end, greatest), lit(0).cast("long"))
    gap_ends = array_append(spans.start, length(text).cast("long"))
    gaps = arrays_zip(gap_starts.alias("start"), gap_ends.alias("end"))
    gaps = F.filter(
        gaps, lambda gap, i: (gap.start < gap.end) | (i == 0) | (i == size(spans))
    )

    def join_gaps(utf32_bytes: Column) -> Column:
        # The decoder strips one leading byte order mark, so prepend one to preserve any that belongs to the text.
        bom = lit("\ufeff".encode("utf-32-be"))
        segments = transform(
            gaps,
            lambda gap: substr(
                utf32_bytes, 4 * gap.start + 1, 4 * (gap.end - gap.start)
            ),
        )
        return array_join(
            transform(segments, lambda segment: decode(concat(bom, segment), "UTF-32")),
            replacement,
        )

    return transform(array(encode(text, "UTF-32")), join_gaps)[0]
