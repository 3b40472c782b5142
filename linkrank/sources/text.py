"""Parsing and serialization for the two link graph text formats.

Edge lists contain one ``<src><TAB><dst>`` per line. Tagged files contain ``n <id> <name>`` for a
page and ``e <src> <dst>`` for a link; their other lines are skipped. Both formats ignore extra
fields after a link.

Malformed lines are never dropped silently: they are quarantined or fail the load.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    get,
    lit,
    nullif,
    split,
    substr,
    substring_index,
    translate,
    when,
)

from linkrank.functions.text import parse_page_name, parse_id
from linkrank.graph import DEFAULT_LABEL, Graph
from linkrank.scratch import stage_with_metrics
from linkrank.sources.snapshots import SnapshotTable

logger = logging.getLogger(__name__)

VERTEX = "vertex"
EDGE = "edge"
SKIPPED = "skipped"
MALFORMED = "malformed"


class MalformedInputError(ValueError):
    """Raised for malformed lines in strict mode or when no quarantine is configured."""


@dataclass(frozen=True)
class TextInput:
    """Configuration for loading text files and handling malformed lines.

    Attributes:
        path: A file, directory or glob.
        quarantine: Path of a ``SnapshotTable``; each load writes its malformed ``file_name, line``
            rows as a new version. If unset, malformed lines fail the load.
        strict: Fail on malformed lines even if a quarantine is configured.
        separator: Single-character field delimiter for edge lists.
        comment: Prefix of the comment lines to skip in edge lists.
    """

    path: str
    quarantine: str | None = None
    strict: bool = False
    separator: str = "\t"
    comment: str | None = None


def parse_edge_list(
    lines: DataFrame, separator: str = "\t", comment: str | None = None
) -> DataFrame:
    """Parse ``line`` into ``src``, ``dst`` and ``status`` on a batch or streaming DataFrame."""
    fields = split("line", _escape_regex_char(separator), 3)
    endpoints = {"src": parse_id(get(fields, 0)), "dst": parse_id(get(fields, 1))}
    is_comment = col("line").startswith(comment) if comment else lit(False)
    is_edge = col("src").isNotNull() & col("dst").isNotNull()
    status = when(is_comment, SKIPPED).when(is_edge, EDGE).otherwise(MALFORMED)
    return lines.withColumns(endpoints).withColumn("status", status)


def parse_tagged(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``id``, ``name``, ``src``, ``dst`` and ``status`` columns.

    Any character is accepted as the delimiter after the tag.
    """
    is_page = col("line").startswith("n")
    is_link = col("line").startswith("e")
    parts = split(substr("line", lit(3)), " ", 2)
    first_id = parse_id(get("parts", 0))
    remainder = get("parts", 1)
    fields = {
        "id": when(is_page, first_id),
        "name": when(is_page, parse_page_name(remainder)),
        "src": when(is_link, first_id),
        "dst": when(is_link, parse_id(substring_index(remainder, " ", 1))),
    }
    status = (
        when(col("id").isNotNull(), VERTEX)
        .when(col("src").isNotNull() & col("dst").isNotNull(), EDGE)
        .when(is_page | is_link, MALFORMED)
        .otherwise(SKIPPED)
    )
    parsed = lines.withColumn("parts", parts).withColumns(fields).drop("parts")
    return parsed.withColumn("status", status)


def with_file_names(df: DataFrame) -> DataFrame:
    """Return ``file_name, line`` for a batch or streaming text source.

    Files in a ``file_name=...`` partition are splits of one source file and use that name.
    """
    file_name = col("file_name" if "file_name" in df.columns else "_metadata.file_path")
    return df.select(file_name.cast("string"), "value").toDF("file_name", "line")


def declared_pages(parsed: DataFrame) -> DataFrame:
    """Return ``id, name`` for each valid page line."""
    return parsed.where(col("status") == VERTEX).select("id", "name")


def declared_links(parsed: DataFrame) -> DataFrame:
    """Return ``src, dst, label`` for each valid link line."""
    links = parsed.where(col("status") == EDGE)
    return links.select("src", "dst", lit(DEFAULT_LABEL).alias("label"))


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return ``file_name, line`` for each line that failed to parse."""
    return parsed.where(col("status") == MALFORMED).select("file_name", "line")


def read_edge_list(spark: SparkSession, source: TextInput) -> DataFrame:
    """Read one ``src, dst, label`` row per link line, including duplicates and self-loops."""
    lines = with_file_names(spark.read.text(source.path))
    return declared_links(
        _stage_and_validate(
            parse_edge_list(lines, source.separator, source.comment), source
        )
    )


def read_tagged(spark: SparkSession, source: TextInput) -> tuple[DataFrame, DataFrame]:
    """Read pages (``id, name``) and links (``src, dst, label``) in a single scan."""
    parsed = _stage_and_validate(
        parse_tagged(with_file_names(spark.read.text(source.path))), source
    )
    return declared_pages(parsed), declared_links(parsed)


def load_edge_list_graph(spark: SparkSession, source: TextInput) -> Graph:
    """Load a graph from an edge list, deriving vertices from the edge endpoints."""
    return Graph.from_edges(read_edge_list(spark, source))


def load_tagged_graph(spark: SparkSession, source: TextInput) -> Graph:
    """Load a graph from tagged files. Undeclared endpoints have a null name."""
    return Graph.from_tables(*read_tagged(spark, source))


def edge_list_lines(links: DataFrame) -> DataFrame:
    """Format each ``src, dst`` row as an edge list ``line``."""
    return links.select(concat_ws("\t", "src", "dst").alias("line"))


def tagged_lines(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Format each page and link as a tagged ``line``. Line breaks in names become spaces."""
    name = nullif(translate("name", "\r\n", "  "), lit(""))
    page_lines = pages.select(concat_ws(" ", lit("n"), "id", name).alias("line"))
    return page_lines.union(links.select(concat_ws(" ", lit("e"), "src", "dst")))


def _stage_and_validate(parsed: DataFrame, source: TextInput) -> DataFrame:
    """Stage rows in columnar form to avoid reparsing; quarantine or raise on malformed lines."""
    is_malformed = col("status") == MALFORMED
    error_cols = {name: when(is_malformed, col(name)) for name in ("file_name", "line")}
    parsed, metrics = stage_with_metrics(
        parsed.withColumns(error_cols), bad=count_if(is_malformed)
    )
    if metrics["bad"] and (source.strict or source.quarantine is None):
        example = malformed_lines(parsed).first()
        raise MalformedInputError(
            f"{metrics['bad']} malformed lines, such as {example.line!r:.200} in {example.file_name}"
        )
    if source.quarantine is not None:
        SnapshotTable(parsed.sparkSession, source.quarantine).publish(
            malformed_lines(parsed)
        )
        logger.info(
            "quarantined %d malformed lines in %s", metrics["bad"], source.quarantine
        )
    return parsed


def _escape_regex_char(character: str) -> str:
    if len(character) != 1:
        raise ValueError(f"the separator must be one character, got {character!r}")
    return character if character.isalnum() else f"\\{character}"
