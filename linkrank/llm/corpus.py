"""Parquet table schemas for a text corpus, and conventions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from linkrank.functions.columns import fill_null

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "conversations": "conv_id long, turn long, role string, text string",
}

NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the Parquet tables defined in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return fill_null("text", "").alias("text")


def held_out() -> Column:
    """Return whether a document is in the 20% evaluation holdout; false if ``doc_id`` is null."""
    return fill_null(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, False)
