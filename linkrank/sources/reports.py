"""Append-only report folders.

Each run writes its own subfolder, which becomes visible once committed. Spark's append mode would
instead publish the partial output of an interrupted run along with the next run's output.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from linkrank.functions.columns import explode_rows
from linkrank.sources.snapshots import SnapshotTable

logger = logging.getLogger(__name__)

METRICS_SCHEMA = "metric string, value double"

# Use standard CSV quoting, preserve whitespace and line breaks in page names, and distinguish
# empty strings from nulls.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "nullValue": "\\N",
}


def append_report(
    report: DataFrame, path: str, file_format: str = "csv", header: bool = False
) -> None:
    """Append the rows as new files, leaving earlier runs intact. Sort order is preserved."""
    report_table = SnapshotTable(report.sparkSession, path, keep=None)
    report_table.publish_files(report, file_format, header=header, **CSV_OPTIONS)


def append_metrics(spark: SparkSession, path: str, **metrics: float | None) -> None:
    """Log a run's metrics and append them to a report as ``metric, value``."""
    logger.info("measured %s", metrics)
    rows = (
        {"metric": name, "value": lit(v).cast("double")} for name, v in metrics.items()
    )
    append_report(spark.range(1, numPartitions=1).select(explode_rows(*rows)), path)


def read_report(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "csv",
    header: bool = False,
) -> DataFrame:
    """Read the rows of all committed runs."""
    reader = spark.read.format(file_format).options(
        header=header, mode="FAILFAST", **CSV_OPTIONS
    )
    return reader.schema(schema).load(
        list(SnapshotTable(spark, path).versions().values())
    )
