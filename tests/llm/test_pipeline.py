"""End-to-end tests for the pipeline from documents to token ids. The injected insults and password are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

import corpus_pipeline
from matinee.llm import tokenization
from tests.llm.support import create_df_with_conflicting_columns, prose
from tests.support import to_sorted_tuples

BENCHMARK_ITEM = prose(30, "item")
CLEAN_TEXTS = {doc_id: prose(80, doc_id) for doc_id in range(60)}


def write_corpus(
    output_dir: Path, texts: dict[int, str | None], labels: dict[int, int]
) -> str:
    nulls = pa.nulls(len(texts), pa.string())
    tables = {
        "documents": {
            "doc_id": list(texts),
            "text": list(texts.values()),
            "lang": nulls,
            "source": nulls,
        },
        "labels": {
            "doc_id": list(labels),
            "toxic": pa.array(list(labels.values()), pa.int32()),
        },
        "benchmark": {"item_id": [1], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    toxic_texts = {doc_id: f"{prose(70, doc_id)} idiot" for doc_id in range(100, 130)}
    long_text = prose(5000, "long")
    injected_texts = {
        200: f"{prose(50, 200)} 1d10t",
        201: CLEAN_TEXTS[1].upper(),
        202: long_text,
        203: f"{long_text} bade",
        204: f"{prose(50, 204)} {BENCHMARK_ITEM}",
        205: f"{prose(50, 205)} password=hunter22 bade",
        206: None,
        207: "",
    }
    labels = dict.fromkeys(CLEAN_TEXTS, 0) | dict.fromkeys(toxic_texts, 1)
    encoded = corpus_pipeline.run(
        spark,
        write_corpus(tmp_path, CLEAN_TEXTS | toxic_texts | injected_texts, labels),
    )
    expected = CLEAN_TEXTS | {
        202: long_text,
        205: injected_texts[205].replace("hunter22", "[REDACTED]"),
        206: "",
    }
    assert dict(to_sorted_tuples(tokenization.decode(encoded))) == expected
    assert encoded.filter("NOT round_trips").isEmpty()


def test_filter_stages_preserve_schema_on_empty_input(spark, tmp_path):
    data_dir = write_corpus(tmp_path, CLEAN_TEXTS, {1: 0})
    docs = create_df_with_conflicting_columns(
        spark, [], "doc_id long, text string, n_chars long"
    )
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filters:
        result = stage(spark, docs, data_dir)
        assert result.dtypes == docs.dtypes and result.isEmpty()
    assert encode(spark, docs, data_dir).isEmpty()


def test_handles_duplicates_and_conflicting_columns_and_deletes_intermediate_files(
    spark, tmp_path, monkeypatch
):
    secret_text = f"{CLEAN_TEXTS[2]} token=hunter22"
    rows = [
        (1, CLEAN_TEXTS[1], 1),
        (2, secret_text, 1),
        (3, BENCHMARK_ITEM, 1),
        (None, CLEAN_TEXTS[3], None),
        (4, prose(80_000, 4), 1),
    ] * 2
    docs = create_df_with_conflicting_columns(
        spark, rows, "doc_id long, text string, n_chars long"
    )
    intermediate_files = []
    file_counts = []

    def instrument_stage(stage):
        def run(spark, input_df: DataFrame, sf_dir: str) -> DataFrame:
            intermediate_files.extend(
                Path(file.removeprefix("file:")) for file in input_df.inputFiles()[:1]
            )
            file_counts.append(sum(file.exists() for file in intermediate_files))
            assert input_df.dtypes == docs.dtypes and set(input_df.first()[3:]) == {
                "extra"
            }
            return stage(spark, input_df, sf_dir)

        return run

    original_read_table = corpus_pipeline.read_table
    monkeypatch.setattr(
        corpus_pipeline,
        "read_table",
        lambda *args: docs if "documents" in args else original_read_table(*args),
    )
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, instrument_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = corpus_pipeline.run(spark, write_corpus(tmp_path, CLEAN_TEXTS, {1: 0}))
    expected = [
        *[(None, CLEAN_TEXTS[3])] * 2,
        (1, CLEAN_TEXTS[1]),
        (2, secret_text.replace("hunter22", "[REDACTED]")),
        rows[4][:2],
    ]
    assert to_sorted_tuples(tokenization.decode(encoded)) == expected
    assert file_counts == [0, 1, 1, 1, 1] and not any(
        file.exists() for file in intermediate_files
    )
