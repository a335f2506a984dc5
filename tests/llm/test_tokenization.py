"""Test SentencePiece encoding against the sentencepiece package, and decoding with round trips."""

import os
import random
import struct
import sys
from array import array
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from matinee.llm import piece_model, queries, tokenization
from matinee.llm.piece_model import SentencePieceModel
from matinee.sources.small import small_frame
from tests.llm.support import create_df_with_conflicting_columns, prose, read_table_rows
from tests.support import to_sorted_tuples

FRAGMENTS = [
    "a",
    "b",
    "c",
    "the",
    "ing",
    " ",
    "   ",
    "\n",
    "\r",
    "\t",
    "=",
    "1",
    "é",
    "梦",
    "😀",
    "\0",
    "</s>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=8
)
SCORES = {
    "▁": -3.1,
    "a": -2.3,
    "b": -2.9,
    "▁a": -2.01,
    "ab": -3.57,
    "bab": -4.113,
    "▁the": -1.7,
    "ca": -5.3,
}


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    return bytes([8 * field_number + 2, len(payload)]) + payload


def build_unigram_model(
    normalizer: bytes = b"", scores: dict[str, float] = SCORES
) -> bytes:
    """Serialize a small synthetic unigram model with no byte fallback pieces."""
    pieces = [encode_protobuf_field(1, b"<unk>") + b"\x18\x02"]
    pieces += [
        encode_protobuf_field(1, text.encode()) + b"\x15" + struct.pack("<f", score)
        for text, score in scores.items()
    ]
    return b"".join(
        encode_protobuf_field(1, piece) for piece in pieces
    ) + encode_protobuf_field(3, normalizer)


@pytest.fixture(scope="module")
def serialized():
    return Path(os.environ["TOKENIZER_DIR"], tokenization.DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def model(serialized):
    return SentencePieceModel(serialized)


@pytest.fixture(scope="module")
def processor(serialized):
    return SentencePieceProcessor(model_proto=serialized)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(TEXTS)
def test_bpe_encoding_matches_sentencepiece(model, processor, texts):
    ids = tokenization.encode_texts(model, pa.array(texts, pa.string()))
    assert ids.to_pylist() == [processor.encode(text) for text in texts]


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(TEXTS)
def test_unigram_encoding_matches_sentencepiece(texts):
    ids = tokenization.encode_texts(
        SentencePieceModel(build_unigram_model()), pa.array(texts, pa.string())
    )
    assert ids.to_pylist() == [
        SentencePieceProcessor(model_proto=build_unigram_model()).encode(text)
        for text in texts
    ]


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text() | st.just("▁ a▁"), max_size=5))
def test_arbitrary_text_round_trips(model, texts):
    ids = tokenization.encode_texts(model, pa.array(texts, pa.string()))
    assert tokenization.decode_ids(model, ids).to_pylist() == texts


def test_each_trie_node_is_scored_once(monkeypatch):
    model = SentencePieceModel(build_unigram_model())
    scored_nodes = []
    original_walk = model._walk
    monkeypatch.setattr(
        model,
        "_walk",
        lambda path, nodes: original_walk(
            path, (scored_nodes.append(node) or node for node in nodes)
        ),
    )
    words = [" ab", " aba", " abab", " abb", " b"]
    model.segment(pa.array(words))
    prefixes = sorted({word[:end] for word in words for end in range(1, len(word) + 1)})
    assert scored_nodes == [(len(prefix), prefix[-1]) for prefix in prefixes]


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("ab c梦😀\n", max_size=6), max_size=20), st.integers(1, 40))
def test_batch_segmentation_matches_per_word_for_any_order_and_branch_size(
    model, words, branch_chars
):
    for tokenizer in (model, SentencePieceModel(build_unigram_model())):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(piece_model, "BRANCH_CHARS", branch_chars)
            batch_ids = tokenizer.segment(pa.array(words, pa.string()))
        assert batch_ids.to_pylist() == [list(tokenizer.stream(word)) for word in words]


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(TEXTS, st.integers(1, 5))
def test_streaming_stride_does_not_change_ids(model, texts, stride):
    column = pa.array(texts, pa.string())
    for tokenizer in (model, SentencePieceModel(build_unigram_model())):
        expected = tokenization.encode_texts(tokenizer, column)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(piece_model, "STRIDE_CHARS", stride)
            assert tokenization.encode_texts(tokenizer, column) == expected


def test_ties_prefer_longest_last_piece_even_if_paths_never_converge():
    model = SentencePieceModel(build_unigram_model(scores={"a": -1, "aa": -1}))
    a_id = 1
    aa_id = 2
    actual = model.segment(pa.array(["aaa", "a" * 50_000, "a" * 50_001])).to_pylist()
    assert actual == [[a_id, aa_id], [aa_id] * 25_000, [a_id] + [aa_id] * 25_000]


def test_streaming_long_text_without_spaces_uses_bounded_allocations(model, processor):
    line = "".join(random.Random(1).choices("梦的人一是，。ab+/", k=1999)) + "\n"
    one_line_ids = processor.encode(line)
    two_line_ids = processor.encode(line * 2)
    ids = model.stream(" " + line * 4000)
    actual = array("i")
    allocated_blocks = []
    for batch in batched(ids, 10_000):
        actual.extend(batch)
        allocated_blocks.append(sys.getallocatedblocks())
    assert (
        actual
        == array("i", one_line_ids)
        + array("i", two_line_ids[len(one_line_ids) :]) * 3999
    )
    assert (
        max(allocated_blocks) - sys.getallocatedblocks() < 20 * piece_model.STRIDE_CHARS
    )


def test_missing_model_error_names_environment_variable(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        tokenization.encode(create_df_with_conflicting_columns(spark, []))


def test_rejects_model_with_non_identity_normalizer():
    with pytest.raises(ValueError, match="identity normalizer"):
        SentencePieceModel(
            build_unigram_model(
                encode_protobuf_field(piece_model.CHARACTER_MAP, b"map")
            )
        )


def test_edge_case_rows_round_trip(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " "),
        (3, " "),
        (4, prose(100_000, 1)),
        (5, "x" * 50_000),
    ]
    decoded = tokenization.decode(
        tokenization.encode(create_df_with_conflicting_columns(spark, rows))
    )
    assert to_sorted_tuples(decoded) == [(doc_id, text or "") for doc_id, text in rows]


def test_decode_skips_null_control_and_out_of_range_ids(spark, processor):
    rows = [
        (1, None),
        (2, [1, *processor.encode("ok"), None, -5, 10**6, 2]),
        (3, [processor.piece_to_id("<0xFF>")]),
    ]
    decoded = tokenization.decode(
        small_frame(spark, rows, "doc_id long, ids array<int>")
    )
    assert to_sorted_tuples(decoded) == [(1, ""), (2, "ok"), (3, "\ufffd")]


def test_empty_input_returns_no_rows(spark):
    assert (
        tokenization.decode(
            tokenization.encode(create_df_with_conflicting_columns(spark, []))
        ).collect()
        == []
    )


def test_query_matches_sentencepiece(spark, sample_dir, processor):
    ids = {
        row["doc_id"]: processor.encode(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    expected = [(doc_id, ids[doc_id], len(ids[doc_id]), True) for doc_id in sorted(ids)]
    assert to_sorted_tuples(queries.sentencepiece_ids(spark, sample_dir)) == expected
