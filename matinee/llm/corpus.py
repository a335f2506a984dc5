"""Schemas and reader for the training corpus tables, and fold assignment for documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32
from pyspark.sql.types import StructType

from matinee.operators.joins import repartition_small_scan

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of ``<data_dir>/<name>.parquet``, repartitioning a single small file across cores.

    Columns are cast to their declared types, except that vectors keep their stored precision.
    """
    raw_df = spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    fields = [
        field
        for field in StructType.fromDDL(SCHEMAS[name])
        if field.name in raw_df.columns
    ]
    cast_types = {
        field.name: field.dataType
        for field in fields
        if (field.name, "array<double>") not in raw_df.dtypes
    }
    df = raw_df.select([field.name for field in fields])
    df = df.withColumns(
        {
            column: col(column).cast(data_type)
            for column, data_type in cast_types.items()
        }
    )
    return repartition_small_scan(df, df.columns[0])


def assign_fold(n_folds: int) -> Column:
    """Return a document's zero-based fold: the CRC-32 of its ``doc_id`` as a string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string")) % n_folds
