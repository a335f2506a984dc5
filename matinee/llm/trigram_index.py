"""An inverted trigram index that finds the candidate documents for a regular expression.

Based on Russ Cox, "Regular Expression Matching with a Trigram Index". The index is case-insensitive, and only
the ASCII parts of a pattern produce trigrams; both can add false positives but never drop a match.
"""

import re
import warnings
from collections.abc import Iterable, Mapping
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    is_valid_utf8,
    length,
    lit,
    lower,
    map_from_entries,
    shiftleft,
    shiftright,
    struct,
    try_element_at,
)

# A subpattern that matches more distinct strings than this is reduced to its required trigrams.
MAX_SPELLINGS = 16
MAX_CLASS_CHARS = 6
# A posting is a bitmask over 2**BLOCK_BITS consecutive ids, so rows stay small even for a trigram in every document.
BLOCK_BITS = 6
# Texts are split into overlapping chunks first, so that exploded trigram rows do not each carry a long text.
CHUNK_BYTES = 512


class Query(NamedTuple):
    """A boolean query over trigrams and subqueries: an AND of ``parts`` if ``needs_all``, otherwise an OR."""

    needs_all: bool
    parts: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query every matching text satisfies: ``MATCH_ALL`` if no trigram is required or syntax is Java-only."""
    try:
        with warnings.catch_warnings(action="error"):
            return _to_query(_analyze_sequence(syntax.parse(pattern)))
    except (re.error, FutureWarning):
        return MATCH_ALL


def _and_queries(queries: Iterable[Query]) -> Query:
    return Query(
        True,
        frozenset().union(
            *(query.parts if query.needs_all else {query} for query in queries)
        ),
    )


def _or_queries(queries: Iterable[Query]) -> Query:
    """Combine queries with OR, dropping alternatives that are subsumed by a less restrictive one."""
    clauses = {_and_queries([query]) for query in queries}
    minimal = frozenset(
        query
        for query in clauses
        if not any(other.parts < query.parts for other in clauses)
    )
    return Query(False, minimal) if len(minimal) > 1 else next(iter(minimal))


def _to_query(known: set[str] | Query) -> Query:
    if isinstance(known, Query):
        return known
    return _or_queries(
        Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    """Return the exact set of strings a sequence of regex nodes matches if it is small, otherwise a trigram query."""
    clauses, exact_set = [], {""}
    for opcode, operand in nodes:
        known = _analyze_node(opcode, operand)
        if isinstance(known, Query):
            clauses, exact_set = [*clauses, _to_query(exact_set), known], {""}
        elif len(exact_set) * len(known) > MAX_SPELLINGS:
            clauses, exact_set = [*clauses, _to_query(exact_set)], known
        else:
            exact_set = {prefix + suffix for prefix in exact_set for suffix in known}
    return _and_queries([*clauses, _to_query(exact_set)]) if clauses else exact_set


def _analyze_node(opcode, operand) -> set[str] | Query:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([(opcode, operand)])
        case syntax.IN:
            if (syntax.LITERAL, ord("[")) in operand:
                raise re.error("Java may read this as a class within a class")
            return _analyze_char_class(operand)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.SUBPATTERN:
            return _analyze_sequence(operand[-1])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in operand[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = operand
            if max_count <= 3:
                return _analyze_alternation(
                    [
                        _analyze_sequence(list(body) * n)
                        for n in range(min_count, max_count + 1)
                    ]
                )
            return _to_query(_analyze_sequence(list(body) * min(min_count, 3)))
    return MATCH_ALL


def _analyze_alternation(branches: list[set[str] | Query]) -> set[str] | Query:
    if any(isinstance(branch, Query) for branch in branches):
        return _or_queries(map(_to_query, branches))
    return set().union(*branches)


def _analyze_char_class(members: list[tuple]) -> set[str] | Query:
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return MATCH_ALL
    ranges = [
        operand if opcode is syntax.RANGE else (operand, operand)
        for opcode, operand in members
    ]
    if any(last > 127 for _, last in ranges):
        return MATCH_ALL
    characters = {
        chr(code).lower() for first, last in ranges for code in range(first, last + 1)
    }
    return characters if len(characters) <= MAX_CLASS_CHARS else MATCH_ALL


def posting_id() -> Column:
    """Return the id under which a document is indexed. A null ``doc_id`` maps to 0."""
    return coalesce(col("doc_id").cast("long"), lit(0))


def build_postings(docs: DataFrame, trigrams: Iterable[str] | None = None) -> DataFrame:
    """Build the posting lists for ``docs`` (``doc_id``, ``text``): ``trigram``, ``block`` and the ``ids`` bitmask.

    By default every ASCII trigram is indexed, so the table can be persisted and reused for any query.
    For a one-off scan, pass ``trigrams`` to index only those that will be queried.
    """
    lowercased = docs.select(
        posting_id().alias("id"), lower("text").cast("binary").alias("bytes")
    )
    chunk_sql = f"transform(sequence(0, length(bytes), {CHUNK_BYTES}), at -> substr(bytes, at + 1, {CHUNK_BYTES + 2}))"
    chunks = lowercased.selectExpr("id", f"explode({chunk_sql}) AS piece")
    positions = chunks.filter("length(piece) > 2").withColumn(
        "at", explode(expr("sequence(1, length(piece) - 2)"))
    )
    occurrences = positions.selectExpr("id", "string(substr(piece, at, 3)) AS trigram")
    is_ascii = is_valid_utf8("trigram") & (length("trigram") == 3)
    filtered = occurrences.filter(
        is_ascii if trigrams is None else col("trigram").isin(sorted(trigrams))
    )
    blocks = filtered.groupBy("trigram", shiftright("id", BLOCK_BITS).alias("block"))
    return blocks.agg(
        expr(f"bit_or(shiftleft(1L, int(pmod(id, {1 << BLOCK_BITS}))))").alias("ids")
    )


def find_candidates(postings: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``id`` that matches any of the named queries, with the matching query names in ``satisfies``.

    Posting lists are intersected and unioned block by block, as bitmasks. No query may be ``MATCH_ALL``.
    """
    masks_by_trigram = map_from_entries(collect_list(struct("trigram", "ids")))
    blocks = postings.groupBy("block").agg(masks_by_trigram.alias("lists"))

    def evaluate(query: Query | str) -> Column:
        if isinstance(query, str):
            return coalesce(try_element_at("lists", lit(query)), lit(0))
        masks = map(evaluate, query.parts)
        return reduce(
            lambda left, right: (
                left.bitwiseAND(right) if query.needs_all else left.bitwiseOR(right)
            ),
            masks,
        )

    results = array(
        *(struct(lit(name), evaluate(query)) for name, query in queries.items())
    )
    hits = blocks.select(
        "block", inline(results.cast("array<struct<name: string, ids: long>>"))
    ).filter("ids != 0")
    set_bits = explode(
        expr(
            f"filter(sequence(0, {(1 << BLOCK_BITS) - 1}), bit -> getbit(ids, bit) = 1)"
        )
    )
    by_id = hits.withColumn("bit", set_bits).groupBy(
        (shiftleft("block", BLOCK_BITS) + col("bit")).alias("id")
    )
    return by_id.agg(collect_list("name").alias("satisfies"))
