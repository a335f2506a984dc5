"""Document quality filters, defined as threshold rules and compiled into a single native Spark expression.

Each rule bounds a per-document count or the ratio of two counts. Evaluation therefore needs no shuffle
or Python worker, and the counts are computed once regardless of how many rules use them.
"""

from collections.abc import Callable, Collection, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
BULLET_PATTERN = r"^\s*(?:[•‣◦▪●]|[-*]\s)"
ELLIPSIS_PATTERN = r"(?:\.\.\.|…)\s*+\z"
PUNCTUATION = ".,;:!?"
WINDOW_WORDS = 8
# Maximum denominator for thresholds. They are compared as fractions so that a ratio exactly at a threshold passes.
BOUND_PRECISION = 1_000_000

# The most common function words in English, German, Spanish and French.
STOP_WORDS = frozenset(
    "the of and to a in is that it for was on with as be by at this have are from "
    "der die das und den von zu mit ist des sich nicht dem ein eine auf für im als "
    "de la que el en y los del se las por un para con no una su al es "
    "le et les à du une est dans pour qui par sur au il pas".split()
)
COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_letters",
    "n_capitals",
    "n_stop_words",
    "n_echo_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


class QualityRule(NamedTuple):
    """Inclusive bounds ``least`` and ``most`` on one of the ``COUNT_FIELDS``, or on its ratio to the count ``per``.

    A ratio of 0/0 satisfies every bound.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


# Language-independent rules that reject texts too short or too repetitive to train on.
BASE_RULES = (
    QualityRule("few_words", "n_words", least=20),
    QualityRule("repeated_passages", "n_repeat_words", "n_words", most=0.3),
)
# Heuristics for natural-language prose, mostly based on Rae et al., "Scaling Language Models", appendix A.
PROSE_RULES = (
    QualityRule("word_length", "word_chars", "n_words", least=3, most=10),
    QualityRule("symbols", "n_symbols", "n_words", most=0.1),
    QualityRule("few_letters", "n_letters", "word_chars", least=0.6),
    QualityRule("capitals", "n_capitals", "n_letters", most=0.3),
    QualityRule("few_stop_words", "n_stop_words", "n_words", least=0.05),
    QualityRule("echoed_words", "n_echo_words", "n_words", most=0.3),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", most=0.3),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)
RULES = BASE_RULES + PROSE_RULES


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the :func:`quality_metrics` fields and ``kept`` for each row of ``docs`` (``doc_id``, ``text``).

    ``kept`` is true if the text passes every rule. Null text is treated as empty, so all its counts are 0. Rows with
    duplicate or null ids each produce an output row. Texts are never truncated, other columns are ignored, and
    empty input returns no rows.
    """
    metrics_df = docs.select(
        "doc_id", quality_metrics(col("text"), rules, stop_words).alias("quality")
    )
    return metrics_df.select(
        "doc_id", "quality.*", (size("quality.failed") == 0).alias("kept")
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows of ``docs`` whose ``text`` passes every rule, unchanged."""
    return docs.filter(
        size(quality_metrics(col("text"), rules, stop_words).failed) == 0
    )


def quality_metrics(
    text: Column,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Return a struct of the text's ``COUNT_FIELDS`` and ``failed``, the names of the failed rules in rule order.

    Words are split on ASCII whitespace, and characters are counted as code points. Lines are split on line feeds,
    and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an earlier line, ``n_echo_words`` counts
    words equal to the previous word, and ``n_repeat_words`` counts words covered by an 8-gram that occurs more than
    once. Stop word matching ignores case and trailing punctuation.
    """

    def apply_rules(counts: Column) -> Column:
        failures = array(
            *(when(_fails_rule(rule, counts), rule.name) for rule in rules)
        ).cast("array<string>")
        return struct(
            *(counts[name].alias(name) for name in COUNT_FIELDS),
            array_compact(failures).alias("failed"),
        )

    return _evaluate_once(_counts(coalesce(text, lit("")), stop_words), apply_rules)


def _fails_rule(rule: QualityRule, counts: Column) -> Column:
    if rule.measure not in COUNT_FIELDS or rule.per not in (*COUNT_FIELDS, None):
        raise ValueError(
            f"The rule '{rule.name}' must be about the counts {COUNT_FIELDS}."
        )

    def compare_to(bound: float) -> Column:
        numerator, denominator = (
            Fraction(bound).limit_denominator(BOUND_PRECISION).as_integer_ratio()
        )
        return (
            counts[rule.measure] * denominator
            - (counts[rule.per] if rule.per else 1) * numerator
        )

    below_min = lit(False) if rule.least is None else compare_to(rule.least) < 0
    return below_min if rule.most is None else below_min | (compare_to(rule.most) > 0)


def _counts(text: Column, stop_words: Collection[str]) -> Column:
    def count_matching_chars(pattern: str) -> Column:
        return length(array_join(regexp_extract_all(text, lit(pattern), 0), ""))

    def is_stop_word(word: Column) -> Column:
        return lower(rtrim(word, lit(PUNCTUATION))).isin(sorted(stop_words))

    def compute_counts(tokenized: Column) -> Column:
        words, lines = tokenized.words, tokenized.lines
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_matching_chars(SYMBOL_PATTERN),
            "n_letters": count_matching_chars(r"[\p{L}\p{M}]+"),
            "n_capitals": count_matching_chars(r"\p{Lu}+"),
            "n_stop_words": size(F.filter(words, is_stop_word)),
            "n_echo_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_PATTERN))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_PATTERN))
            ),
        }
        return struct(*(counts[name].cast("long").alias(name) for name in COUNT_FIELDS))

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _evaluate_once(
        struct(words.alias("words"), lines.alias("lines")), compute_counts
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a duplicate n-gram.

    Most texts have no duplicates, which a hash-based distinct check detects. For the rest, the n-grams are sorted
    so that duplicates are adjacent.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.window == get(sorted_ngrams, i - 1).window) | (
                ngram.window == get(sorted_ngrams, i + 1).window
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: F.least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, n: acc + n)

    def count_repeated(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        n_covered = _evaluate_once(
            _evaluate_once(sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        )
        return when(size(array_distinct(ngrams)) < size(ngrams), n_covered).otherwise(0)

    ngram_starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)
    ngrams = transform(
        ngram_starts, lambda start: array_join(F.slice(words, start, WINDOW_WORDS), " ")
    )
    return when(
        size(words) > WINDOW_WORDS, _evaluate_once(ngrams, count_repeated)
    ).otherwise(0)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once. Inside a lambda, Spark would recompute it per element."""
    return transform(array(value), func)[0]
