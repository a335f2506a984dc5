"""Tests for benchmark decontamination. All questions are synthetic."""

import random

import pyarrow as pa
import pytest

from matinee.llm import decontamination, queries
from matinee.llm.characters import Characters
from matinee.llm.templates import (
    NAME,
    NUMBER,
    PRONOUN,
    UNIT,
    WORD,
    tokenize_plain,
    tokenize_template,
)
from tests.llm.support import create_df_with_conflicting_columns, prose, read_table_rows
from tests.support import to_sorted_tuples

RIDE_TEMPLATE = (
    "{0} rides {1} {2} to school and meets {3} at the old bridge. Then {4} walks another {5} {6} through the park "
    "with {7} dog. How far has {8} travelled in all, if the first {9} {2} were uphill?"
)
BENCHMARK_ITEM = RIDE_TEMPLATE.format(
    "Alice", "12", "km", "Bob", "Alice", "3", "km", "her", "Alice", "12"
)
SHORT_BENCHMARK_ITEM = "Which planet has the tallest volcano?"
BENCHMARK = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, SHORT_BENCHMARK_ITEM),
    (3, "Yes"),
    (4, None),
    (5, ""),
    (None, prose(20, "no id")),
]
MEAN_QUESTION_TEMPLATE = (
    "What is the mean of the numbers {}, {}, {}, {}, {}, {}, {}, {} and {}?"
)
BENCHMARK += [
    (6, "What is 17 * 23 + 5?"),
    (7, MEAN_QUESTION_TEMPLATE.format(12, 15, 15, 21, 30, 44, 51, 60, 72)),
    (8, "2, 3, 5 or 7?"),
]
INCONSISTENT_VARIANT = RIDE_TEMPLATE.format(
    "Carl", "7", "m", "Dan", "Eve", "9", "hours", "her", "Eve", "7"
)

SPELLED = False
REPARAMETERIZED = True
CLEAN = None
CASES = {
    "copy": (BENCHMARK_ITEM, SPELLED),
    "other case and spacing": (BENCHMARK_ITEM.upper().replace(" ", " \n "), SPELLED),
    "one word more": (
        BENCHMARK_ITEM.replace("old bridge", "old stone bridge"),
        SPELLED,
    ),
    "a long excerpt": (" ".join(BENCHMARK_ITEM.split()[:16]), SPELLED),
    "short item": (SHORT_BENCHMARK_ITEM, SPELLED),
    "item without an id": (prose(20, "no id"), SPELLED),
    "in a very long text": (f"{prose(300_000, 1)} {BENCHMARK_ITEM}", SPELLED),
    "new parameters": (
        RIDE_TEMPLATE.format(
            "Li Wei",
            "1,200.5",
            "miles",
            "Émile",
            "Li Wei",
            "twenty-one",
            "mile",
            "his",
            "Li Wei",
            "1,200.5",
        ),
        REPARAMETERIZED,
    ),
    "one name became two": (
        RIDE_TEMPLATE.format(
            "Carl", "7", "m", "Dan", "Eve", "9", "m", "his", "Carl", "7"
        ),
        CLEAN,
    ),
    "two names became one": (
        RIDE_TEMPLATE.format(
            "Carl", "7", "m", "Carl", "Carl", "9", "m", "his", "Carl", "7"
        ),
        CLEAN,
    ),
    "one unit became two": (
        RIDE_TEMPLATE.format(
            "Carl", "7", "m", "Dan", "Carl", "9", "hours", "his", "Carl", "7"
        ),
        CLEAN,
    ),
    "one quantity became two": (
        RIDE_TEMPLATE.format(
            "Carl", "7", "m", "Dan", "Carl", "9", "m", "his", "Carl", "8"
        ),
        CLEAN,
    ),
    "a conflict across an inserted word": (
        INCONSISTENT_VARIANT.replace("old", "very old"),
        CLEAN,
    ),
    "a conflict across a missing word": (
        INCONSISTENT_VARIANT.replace("old ", ""),
        CLEAN,
    ),
    "a conflict across a sentence": (
        INCONSISTENT_VARIANT.replace("bridge.", f"bridge, {prose(30, 1)}."),
        CLEAN,
    ),
    "new parameters and two edits": (
        INCONSISTENT_VARIANT.replace("Eve", "Carl")
        .replace("hours", "m")
        .replace("old", "very old")
        .replace("dog", "big dog"),
        REPARAMETERIZED,
    ),
    "twice with different parameters": (
        " ".join(
            RIDE_TEMPLATE.format(name, n, "m", "Dan", name, 9, "m", "his", name, n)
            for name, n in (("Al", 1), ("Ed", 2))
        ),
        REPARAMETERIZED,
    ),
    "other operands": ("What is 4*(91 + 0.5)?", REPARAMETERIZED),
    "other operators": ("What is 4 - 91 / 2?", CLEAN),
    "another list of numbers": (
        MEAN_QUESTION_TEMPLATE.format(*range(100, 109)),
        REPARAMETERIZED,
    ),
    "only a list of numbers": (", ".join(map(str, range(100, 200))) + " and 5", CLEAN),
    "a common phrase": (" ".join(BENCHMARK_ITEM.split()[:9]), CLEAN),
    "a one-word item": ("Yes", CLEAN),
}
UNICODE_PREFIX = "Über 😀 text. "


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_df_with_conflicting_columns(
        spark, BENCHMARK, "item_id long, text string"
    )


@pytest.fixture(scope="module")
def report(spark, benchmark):
    docs = create_df_with_conflicting_columns(
        spark,
        enumerate(
            f"{UNICODE_PREFIX}{text} {prose(30, name)}"
            for name, (text, _) in CASES.items()
        ),
    )
    return dict(
        zip(
            CASES,
            decontamination.contamination_report(docs, benchmark)
            .orderBy("doc_id")
            .collect(),
        )
    )


@pytest.mark.parametrize("name", CASES)
def test_flags_only_verbatim_matches_and_consistent_variants(report, name):
    _, expected = CASES[name]
    assert (report[name].contaminated, report[name].reparameterized) == (
        expected is not CLEAN,
        expected,
    )


def test_match_offsets_are_in_code_points(report):
    match = report["copy"]
    assert (match.item_id, match.n_items, match.coverage) == (1, 1, 1.0)
    assert (UNICODE_PREFIX + BENCHMARK_ITEM)[
        match.start : match.end
    ] == BENCHMARK_ITEM.rstrip("?")


def test_items_with_too_few_words_are_reported(benchmark):
    unmatchable = decontamination.find_unmatchable_items(benchmark).select(
        "item_id", "found_as_spelled"
    )
    assert to_sorted_tuples(unmatchable) == [
        (3, False),
        (4, False),
        (5, False),
        (8, True),
    ]


def test_coverage_ties_are_broken_by_lowest_item_id(spark):
    items = create_df_with_conflicting_columns(
        spark,
        [
            (9, SHORT_BENCHMARK_ITEM),
            (4, BENCHMARK_ITEM),
            (2, f"{BENCHMARK_ITEM} Round it."),
        ],
        "item_id long, text string",
    )
    match = decontamination.contamination_report(
        create_df_with_conflicting_columns(
            spark, [(1, f"{SHORT_BENCHMARK_ITEM} {BENCHMARK_ITEM}")]
        ),
        items,
    ).first()
    assert (match.n_items, match.item_id, match.coverage) == (3, 4, 1.0)


def brute_force_coverage(item: list[str], doc: list[str]) -> float | None:
    """Compute coverage by trying every ordering of matching runs of 8+ tokens; return None if no match qualifies."""

    def find_matching_runs(
        item: list[str], doc: list[str]
    ) -> list[list[tuple[int, int]]]:
        matches = []
        for shift in range(-len(item), len(doc)):
            starts = [
                pos
                for pos in range(max(-shift, 0), len(item) - 7)
                if item[pos : pos + 8] == doc[pos + shift :][:8]
            ]
            for pos in sorted(
                {start + offset for start in starts for offset in range(8)}
            ):
                if not matches or matches[-1][-1] != (pos - 1, pos + shift - 1):
                    matches.append([])
                matches[-1].append((pos, pos + shift))
        return matches

    def find_longest_chain(chain: list[tuple[int, int]]) -> list[tuple[int, int]]:
        item_pos, doc_pos = chain[-1] if chain else (-1, -1)
        suffixes = (
            ([pair for pair in run if pair[0] > item_pos and pair[1] > doc_pos], run)
            for run in runs
        )
        return max(
            (
                find_longest_chain(chain + suffix)
                for suffix, run in suffixes
                if len(suffix) > len(run) - 8
            ),
            key=len,
            default=chain,
        )

    def to_template(words: list[str]) -> list[str]:
        return [
            "NAME" if word.istitle() else "NUMBER" if word.isdigit() else word
            for word in words
        ]

    runs = find_matching_runs(to_template(item), to_template(doc))
    chain = find_longest_chain([])
    name_pairs = {
        (item[item_pos], doc[doc_pos])
        for item_pos, doc_pos in chain
        if item[item_pos].istitle()
    }
    is_consistent = (
        len(name_pairs)
        == len(dict(name_pairs))
        == len({doc_name for _, doc_name in name_pairs})
    )
    verbatim_positions = {
        item_pos for run in find_matching_runs(item, doc) for item_pos, _ in run
    }
    n_matched = max(
        len(verbatim_positions),
        len(chain) * (is_consistent and 2 * len(chain) >= len(item)),
    )
    return n_matched / len(item) if n_matched >= 13 else None


def test_coverage_matches_brute_force_on_random_parameters_and_edits(spark):
    rng = random.Random(1)
    names = ["Ann", "Bob", "Cy", "Di", "Ed", "Flo"]
    items = [prose(45, item_id).split() for item_id in range(10)]
    docs = []
    for item in items:
        for pos in rng.sample(range(45), 10):
            item[pos] = rng.choice([*names[:3], str(pos)])
    for doc_id in range(400):
        name_mapping = dict(zip(names, rng.sample(names, len(names))))
        doc = [
            str(rng.randrange(99)) if word.isdigit() else name_mapping.get(word, word)
            for word in items[doc_id % 10]
        ]
        doc = [
            rng.choice(names) if word in names and rng.random() < 0.15 else word
            for word in doc
        ]
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(doc))
            doc[pos : pos + rng.randrange(2)] = prose(
                rng.randrange(4), rng.random()
            ).split()
        docs.append(prose(5, -doc_id).split() + doc)

    benchmark = create_df_with_conflicting_columns(
        spark, enumerate(map(", ".join, items)), "item_id long, text string"
    )
    actual = decontamination.contamination_report(
        create_df_with_conflicting_columns(spark, enumerate(map(", ".join, docs))),
        benchmark,
    )
    expected = [
        brute_force_coverage(items[doc_id % 10], doc) for doc_id, doc in enumerate(docs)
    ]
    assert (
        to_sorted_tuples(actual.select("doc_id", "coverage"))
        == list(enumerate(expected))
        and 40 < expected.count(None) < 360
    )


def test_tokens_get_typed_placeholders():
    text = Characters.of(
        pa.array(["The baker Mary Ann sold two hundred loaves, 3.5kg each; she won"])
    )
    kinds = tokenize_template(text, tokenize_plain(text)).kind.tolist()
    assert kinds == [
        WORD,
        WORD,
        NAME,
        WORD,
        NUMBER,
        WORD,
        NUMBER,
        UNIT,
        WORD,
        PRONOUN,
        WORD,
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_drop_contaminated_preserves_edge_case_rows_and_all_columns(spark, benchmark):
    docs = create_df_with_conflicting_columns(
        spark,
        [
            (1, None),
            (2, ""),
            (2, ""),
            (3, BENCHMARK_ITEM),
            (3, BENCHMARK_ITEM),
            (4, "?!"),
            (None, BENCHMARK_ITEM),
        ],
    )
    filtered_docs = decontamination.drop_contaminated(docs, benchmark)
    assert filtered_docs.columns == docs.columns
    assert to_sorted_tuples(filtered_docs.select("doc_id", "leaks")) == [
        (doc_id, "extra") for doc_id in (None, 1, 2, 2, 4)
    ]


def test_passage_shared_by_many_documents_and_items_is_aligned_once(spark):
    shared_passage = prose(20, "instruction")
    items = create_df_with_conflicting_columns(
        spark,
        [(item_id, f"{shared_passage} ka{item_id}") for item_id in range(50)],
        "item_id long, text string",
    )
    docs = create_df_with_conflicting_columns(
        spark,
        [
            (doc_id, f"{prose(doc_id, doc_id)} {shared_passage}")
            for doc_id in range(200)
        ],
    )
    doc_excerpts, matches = decontamination._match_excerpts(
        docs, items, decontamination.MatchCriteria()
    )
    assert (doc_excerpts.count(), matches.count()) == (200, 50)


def test_lists_every_matched_item_per_document(spark, benchmark):
    texts = [
        f"{SHORT_BENCHMARK_ITEM} {BENCHMARK_ITEM}",
        f"{UNICODE_PREFIX}{SHORT_BENCHMARK_ITEM} {BENCHMARK_ITEM}",
    ]
    matches = to_sorted_tuples(
        decontamination.find_contamination(
            create_df_with_conflicting_columns(spark, enumerate(texts)), benchmark
        )
    )
    spans = [
        (item_id, texts[doc_id][start:end] + "?")
        for doc_id, item_id, _, _, start, end in matches
    ]
    assert spans == [(1, BENCHMARK_ITEM), (2, SHORT_BENCHMARK_ITEM)] * 2


def test_empty_inputs_return_no_matches(spark, benchmark):
    assert (
        decontamination.find_contamination(
            create_df_with_conflicting_columns(spark, []), benchmark
        ).collect()
        == []
    )
    assert (
        decontamination.find_contamination(
            create_df_with_conflicting_columns(spark, [(1, BENCHMARK_ITEM)]),
            benchmark.limit(0),
        ).collect()
        == []
    )


def test_query_flags_documents_containing_a_benchmark_item(spark, sample_dir):
    items = [row["text"] for row in read_table_rows(sample_dir, "benchmark")]
    expected = {
        row["doc_id"]: any(item in row["text"] for item in items)
        for row in read_table_rows(sample_dir, "documents")
    }
    actual = queries.benchmark_contamination(spark, sample_dir)
    assert dict(
        to_sorted_tuples(actual.select("doc_id", "contaminated"))
    ) == expected and any(expected.values())
