"""Toxicity scoring that is robust to obfuscated words.

Each text is first deobfuscated by :mod:`matinee.llm.deobfuscation`. The result is then scored window by
window with a :mod:`matinee.llm.gram_classifier` trained on labelled documents, which may be in any
language.
"""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, xxhash64

from matinee.llm import gram_classifier
from matinee.llm.characters import rewrite_texts
from matinee.llm.deobfuscation import (
    CharacterModel,
    decode,
    deobfuscate_texts,
    train_character_model,
)
from matinee.llm.workers import Columns, map_texts
from matinee.operators.joins import choose_partition_count

SAMPLE_ROWS = 10_000
TOXICITY_THRESHOLD = 0.5


class ToxicityModel(NamedTuple):
    """A character model of the corpus and a classifier for deobfuscated texts. Both have a fixed size."""

    spelling: CharacterModel
    classifier: gram_classifier.NgramClassifier


def train(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> ToxicityModel:
    """Train the character model on all ``docs`` and the classifier on a sample of ``labels`` (``doc_id``, ``toxic``).

    At most ``sample_rows`` labels are used. Sampled texts are never truncated, and null texts are treated as
    empty. Exact and near duplicates together count as one example. Labels that are null or have no matching
    document are ignored, and the maximum is used if a document has several. With no toxic examples, every
    text scores close to 0.
    """
    char_model = train_character_model(docs)
    labels_by_id = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = labels_by_id.agg((F.max("toxic").cast("int") == 1).alias("label"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    sample = sample.select(xxhash64("text", "label").alias("example"), "label", "text")
    deduped = sample.distinct().repartition(
        choose_partition_count(sampled_labels), "example"
    )
    return ToxicityModel(
        char_model,
        gram_classifier.train(
            deobfuscate_texts(deduped, char_model, ("example", "label"))
        ),
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for each row of ``docs`` (``doc_id``, ``text``).

    Texts are never truncated, and each gets the score of its most toxic window. A null text is treated as empty
    and scores the same as a text with no toxic words. Duplicate rows are preserved, other columns are ignored,
    and empty input returns no rows.
    """
    return map_texts(
        docs, "text", _make_scorer(docs, model), "score double", keep=["doc_id"]
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` whose ``text`` scores below ``threshold``, unchanged and without a shuffle."""
    rows = docs.select(struct("*").alias("doc"), "text")
    rows = rows.select(col("doc").withField("text", lit("")).alias("others"), "text")
    scored = map_texts(
        rows, "text", _make_scorer(docs, model), "score double", keep=["others", "text"]
    )
    columns = [
        col("text") if name == "text" else col("others")[name].alias(name)
        for name in docs.columns
    ]
    return scored.filter(col("score") < threshold).select(*columns)


def _make_scorer(
    docs: DataFrame, model: ToxicityModel
) -> Callable[[pa.Array], Columns]:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        char_model, classifier = broadcast_model.value
        return [
            classifier.scores(
                pa.array(rewrite_texts(texts, lambda text: decode(text, char_model)))
            )
        ]

    return score_batch
