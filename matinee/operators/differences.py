"""Shrinkage and drift metrics that compare the effects of two fitted models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from matinee.functions.metrics import support
from matinee.operators.joins import left_join, union_by_name
from matinee.operators.model import TERMS, TERM_KEYS, RatingModel
from matinee.sources.small import small_frame


def _join_model_effects(model: RatingModel, other: RatingModel) -> DataFrame:
    """Return ``term``, ``n`` and ``effect`` for every key in ``model``, left-joined to its effect in ``other``."""
    return union_by_name(
        left_join(
            model.effects[term], other.term_table(term), key, null_safe=True
        ).selectExpr(f"'{term}' AS term", "n", "effect", f"{term}_effect AS other")
        for term, key in TERM_KEYS.items()
    )


def compute_shrinkage(
    unregularized: RatingModel, regularized: RatingModel
) -> DataFrame:
    """Summarize how regularization changes the effects, by term and support, for two models fit on the same data."""
    return (
        _join_model_effects(unregularized, regularized)
        .groupBy("term", support(col("n")).alias("support"))
        .agg(
            expr("count(*) AS n_keys"),
            expr("avg(abs(effect)) AS mean_abs_plain"),
            expr("avg(abs(other)) AS mean_abs_regularized"),
            expr("max(abs(effect - other)) AS max_abs_change"),
        )
    )


def compute_drift(old_model: RatingModel, new_model: RatingModel) -> DataFrame:
    """Report the new model's key count, added keys and change in existing effects, for the mean and each term."""
    spark = new_model.effects["movie"].sparkSession
    mean_rows = (
        [("mean", new_model.n, new_model.mean, old_model.mean)] if new_model.n else []
    )
    effect_pairs = _join_model_effects(new_model, old_model).union(
        small_frame(
            spark, mean_rows, "term string, n long, effect double, other double"
        )
    )
    changes = effect_pairs.groupBy("term").agg(
        expr("count(*) AS n_keys"),
        expr("count_if(other IS NULL) AS n_added"),
        expr("avg(abs(effect - other)) AS mean_abs_change"),
        expr("max(abs(effect - other)) AS max_abs_change"),
    )
    terms = small_frame(spark, [(term,) for term in ("mean", *TERMS)], "term string")
    return terms.join(changes, "term", "left").fillna(0, ["n_keys", "n_added"])
