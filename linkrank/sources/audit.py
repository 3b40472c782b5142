"""Validate text input before a long-running job."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, when

from linkrank.functions.columns import union_by_name
from linkrank.operators.skew import salted_join
from linkrank.scratch import stage
from linkrank.sources.snapshots import SnapshotTable
from linkrank.sources.text import MALFORMED, parse_edge_list, parse_tagged

PARSERS = {"edge_list": parse_edge_list, "tagged": parse_tagged}


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name, line_no, line``, numbered from 1 within each file.

    Large files are still read in parallel. Lines get consecutive ids within their input split,
    which are then offset by the line counts of the file's preceding splits.
    """
    lines = stage(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    split_key = ["file_name", "split"]
    split_stats = lines.groupBy(*split_key).agg(
        count("*").alias("n_lines"), F.max("serial").alias("last")
    )
    cumulative_count = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = split_stats.select(
        *split_key, (cumulative_count - col("last")).alias("shift")
    )
    line_no = (col("serial") + col("shift")).alias("line_no")
    return salted_join(lines, offsets, split_key).select("file_name", line_no, "line")


def audit_lines(
    inputs: Mapping[str, DataFrame], malformed_table: SnapshotTable
) -> DataFrame:
    """Summarize parse results as ``format, file_name, status, n_lines, first_line_no``.

    ``inputs`` maps a format in ``PARSERS`` to its ``file_name, line_no, line`` rows. Malformed
    lines are published to ``malformed_table``.
    """
    line_cols = ["format", "file_name", "line_no", "line"]
    parsed_inputs = (
        PARSERS[format_name](lines)
        .withColumn("format", lit(format_name))
        .select(*line_cols, "status")
        for format_name, lines in inputs.items()
    )
    is_malformed = col("status") == MALFORMED
    parsed_lines = union_by_name(parsed_inputs)
    parsed_lines = stage(
        parsed_lines.withColumn("line", when(is_malformed, col("line")))
    )
    malformed_table.publish(parsed_lines.where(is_malformed).select(*line_cols))
    return parsed_lines.groupBy("format", "file_name", "status").agg(
        count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )
