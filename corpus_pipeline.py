"""Corpus pipeline: filter toxic documents, near-duplicates and benchmark contamination, redact secrets, tokenize.

Each stage takes a session, the output of the previous stage, and the data directory from which it reads any
auxiliary tables. All stages but the last preserve the input schema. Stages accept nulls in any column and
duplicate rows, as documented below and on the operators, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matinee.llm import decontamination, secret_scan, simhash, tokenization, toxicity
from matinee.llm.corpus import read_table
from matinee.llm.queries import toxicity_model
from matinee.sources.scratch import stage_sequentially


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model trained on the documents and labels in ``sf_dir``.

    Each row is scored by its most toxic passage, regardless of text length. Null text is treated as empty.
    Other columns pass through unchanged, regardless of their names.
    """
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each cluster linked by a SimHash distance of at most 3 bits.

    Null and blank texts form one cluster, duplicate rows collapse to one, and rows with a null id are kept. Texts
    are hashed without truncation. Other columns pass through unchanged, regardless of their names.
    """
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Rows sharing an id are kept or dropped together, and rows with a null text or id are kept. Texts are searched
    without truncation. Other columns pass through unchanged, regardless of their names.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for the modified texts.

    All rows are kept, including duplicates, and null text stays null. Texts are scanned without truncation. Other
    columns pass through unchanged, regardless of their names.
    """
    return secret_scan.redact_secrets(docs, length_column="n_chars")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ``ids``, its token count, and whether the ids decode back to its text.

    Produces one output row per input row, including duplicates. Null or empty text yields no ids. Texts and words
    are encoded without truncation. Other columns are ignored, regardless of their names.
    """
    return tokenization.encode(docs, verify=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared directory and cleaned up once the next is written.
    """
    steps = (partial(stage_fn, spark, sf_dir=sf_dir) for _, stage_fn in STAGES)
    return stage_sequentially(read_table(spark, sf_dir, "documents"), steps)
