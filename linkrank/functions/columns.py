"""Small helpers for building select lists and unions."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, inline, lit, struct


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias every column by its key."""
    return [column.alias(name) for name, column in columns.items()]


def fill_null(column: Column | str, default: object) -> Column:
    """Replace nulls in ``column`` with ``default``."""
    return coalesce(column, lit(default))


def explode_rows(*rows: Mapping[str, object]) -> Column:
    """Explode each input row into the given rows, avoiding the repeated scans of a union.

    All mappings must have the same keys. Values can be columns or literals.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return inline(array(*structs))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
