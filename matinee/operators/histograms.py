"""Histograms of per-movie, per-user and per-genre aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10

from matinee.operators.joins import union_by_name
from matinee.operators.profile import union_dimensions
from matinee.sources.scratch import stage
from matinee.sources.small import small_frame

# Default number of bins in each histogram.
HISTOGRAM_BINS = 30
BIN_EDGE_TOLERANCE = 1e-9


def compute_histogram(
    groups: DataFrame, x: Column, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count the rows of each ``dimension`` in equal-width bins of ``x``, including empty bins.

    The first bin is centred on the minimum and the last on the maximum. A value on the edge
    between two bins falls in the lower one. A dimension whose values are all equal has one bin.
    """
    if bins < 2:
        raise ValueError(f"A histogram needs at least two bins, not {bins}.")
    value_counts = stage(
        groups.groupBy("dimension", x.alias("x")).agg(count("*").alias("n_groups"))
    )
    spark = groups.sparkSession
    bin_specs = [
        (dimension, low, (high - low) / (bins - 1))
        for dimension, low, high in value_counts.groupBy("dimension")
        .agg(F.min("x"), F.max("x"))
        .collect()
    ]
    empty_bins = [
        (dimension, bin_index, low + bin_index * width, 0)
        for dimension, low, width in bin_specs
        for bin_index in range(bins if width else 1)
    ]
    nearest_bin_sql = f"ceil(try_divide(x - low - {BIN_EDGE_TOLERANCE}, width) - 0.5)"
    binned = value_counts.join(
        small_frame(spark, bin_specs, "dimension string, low double, width double"),
        "dimension",
    ).selectExpr("dimension", f"int(greatest({nearest_bin_sql}, 0)) AS bin", "n_groups")
    all_bins = small_frame(
        spark, empty_bins, "dimension string, bin int, center double, n_groups long"
    )
    return (
        union_by_name([all_bins, binned])
        .groupBy("dimension", "bin")
        .agg(F.max("center").alias("center"), F.sum("n_groups").alias("n_groups"))
    )


def rating_count_histogram(
    bins: int = HISTOGRAM_BINS, **totals: DataFrame
) -> DataFrame:
    """Compute log-scale histograms of the number of ratings per key."""
    histogram = compute_histogram(
        union_dimensions("n_ratings", **totals), log10("n_ratings"), bins
    )
    return histogram.withColumn("center", F.pow(lit(10.0), "center"))


def rating_mean_histogram(bins: int = HISTOGRAM_BINS, **totals: DataFrame) -> DataFrame:
    """Compute histograms of the mean rating per key."""
    return compute_histogram(
        union_dimensions("mean_rating", **totals), col("mean_rating"), bins
    )
