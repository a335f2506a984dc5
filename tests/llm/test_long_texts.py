"""Tests that chunked and unchunked processing of long texts give the same results. All texts are synthetic."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm import (
    characters,
    decontamination,
    deobfuscation,
    language_id,
    simhash,
    templates,
)
from matinee.llm.characters import Characters
from matinee.llm.word_grams import Words, iter_words
from tests.llm.support import create_df_with_conflicting_columns, prose
from tests.support import to_sorted_tuples

CLAUSES = [
    "Mary Ann sold two hundred loaves",
    "3.5kg for 1,000 euros",
    "i d i o t",
    "l0s3r 😀",
    "stuuupid",
    "!" * 30,
]
SHORT_PIECE, SHORT_MARGIN = 23, 40


def make_random_clauses(n_clauses: int, seed: int) -> str:
    rng = random.Random(seed)
    return "".join(
        rng.choice([*CLAUSES, prose(4, i)]) + rng.choice(["\n", ". ", ", "])
        for i in range(n_clauses)
    )


TEXTS = pa.array(
    [
        "bade",
        make_random_clauses(90, 1),
        None,
        "",
        make_random_clauses(2, 2),
        "ka mi" + "\n" * 500 + "no",
        make_random_clauses(60, 3),
    ]
)


@pytest.fixture(scope="module")
def spelling(spark):
    return deobfuscation.train_character_model(
        create_df_with_conflicting_columns(
            spark, enumerate([f"idiot loser stupid {prose(99, 1)}"] * 20)
        )
    )


def force_small_chunks(monkeypatch) -> None:
    """Reduce the chunk size so that boundaries fall inside words, names, numbers and obfuscated terms."""
    monkeypatch.setattr(characters, "PIECE_CHARS", SHORT_PIECE)
    monkeypatch.setattr(characters, "MARGIN_CHARS", SHORT_MARGIN)


@pytest.mark.parametrize(
    "text",
    ["", "a" * 1001, " " * 10 * SHORT_PIECE, prose(500, 1), make_random_clauses(90, 1)],
    ids=len,
)
def test_chunks_have_bounded_size_and_reconstruct_text(monkeypatch, text):
    force_small_chunks(monkeypatch)
    chunks = list(characters.pieces(pa.array([text])))
    assert (
        "".join(
            chr(code)
            for chunk in chunks
            for code in chunk.text.codes[chunk.start : chunk.end]
        )
        == f"{text}\n"
    )
    assert (
        max(len(chunk.text.codes) for chunk in chunks)
        <= SHORT_PIECE + 2 * SHORT_MARGIN + 1
    )


def test_chunking_preserves_deobfuscated_texts(monkeypatch, spelling):
    unchunked = deobfuscation.deobfuscate(Characters.of(TEXTS), spelling).texts()
    force_small_chunks(monkeypatch)
    assert "idiot" in unchunked[1]
    assert (
        characters.rewrite_texts(
            TEXTS, lambda text: deobfuscation.decode(text, spelling)
        )
        == unchunked
    )


def test_chunking_preserves_word_and_character_ngrams(monkeypatch):
    weights = np.random.default_rng(1).normal(size=(2, 1 << language_id.BUCKET_BITS))
    words, (margins, _) = Words.joined(iter_words(TEXTS)), language_id._compute_margins(
        TEXTS, weights
    )
    force_small_chunks(monkeypatch)
    assert all(map(np.array_equal, Words.joined(iter_words(TEXTS)), words))
    assert language_id._compute_margins(TEXTS, weights)[0] == pytest.approx(margins)


def test_chunking_does_not_drop_or_duplicate_token_windows(monkeypatch):
    def collect_windows(length: int) -> list:
        result = []
        for template, tokens, position, n_overlap in templates.iter_token_chunks(
            TEXTS, length
        ):
            token_rows = list(zip(*(field.tolist() for field in (*tokens, position))))
            windows = (
                token_rows[end - length : end]
                for end in range(max(length, n_overlap + 1), len(token_rows) + 1)
            )
            result += [
                (template, window)
                for window in windows
                if window[0][0] == window[-1][0]
            ]
        return sorted(result)

    unchunked = [collect_windows(length) for length in (1, 3, 8)]
    force_small_chunks(monkeypatch)
    assert (
        all(unchunked)
        and [collect_windows(length) for length in (1, 3, 8)] == unchunked
    )


def test_locates_benchmark_item_spanning_chunk_boundary(spark):
    item = f"{prose(10, 'first')}\n{prose(10, 'second')}"
    start = characters.PIECE_CHARS - item.index("\n") - 2
    docs = create_df_with_conflicting_columns(
        spark, [(1, f"{prose(60_000, 1)[: start - 1]} {item} {prose(60_000, 2)}")]
    )
    matches = decontamination.find_contamination(
        docs,
        create_df_with_conflicting_columns(
            spark, [(7, item)], "item_id long, text string"
        ),
    )
    assert to_sorted_tuples(matches) == [(1, 7, False, 1.0, start, start + len(item))]


@pytest.mark.parametrize("shingle_words", [1, 3, 5])
def test_chunking_preserves_fingerprints(monkeypatch, shingle_words):
    texts = [*characters.to_utf8_bytes(TEXTS), b"one" + b" " * 50 + b"two", b"x" * 99]
    unchunked = [simhash.fingerprint(text, shingle_words) for text in texts]
    monkeypatch.setattr(simhash, "STRETCH", re.compile(rb"(?s).{1,7}\S*"))
    assert [simhash.fingerprint(text, shingle_words) for text in texts] == unchunked


@pytest.mark.parametrize("work", ["restoring", "tokenizing"])
def test_peak_memory_grows_by_under_five_bytes_per_character(spelling, work):
    def measure_peak_bytes(n_chars: int) -> int:
        line = f"{prose(300, 1)[:999]}\n"
        texts = pa.array([line * (n_chars // len(line))])
        tracemalloc.start()
        try:
            if work == "restoring":
                characters.rewrite_texts(
                    texts, lambda text: deobfuscation.decode(text, spelling)
                )
            else:
                sum(
                    len(chunk.position)
                    for chunk in templates.iter_token_chunks(texts, 8)
                )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    _, *peaks = map(measure_peak_bytes, (1000, 1_000_000, 3_000_000))
    assert np.diff(peaks) < 5 * 2_000_000
