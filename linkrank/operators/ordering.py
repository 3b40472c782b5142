"""Row numbers, running totals and top-k queries that avoid moving all rows to one partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from linkrank.scratch import checkpoint, stage

Order = Sequence[Column | str]


def top_rows(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Each task emits only its local top k."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn("position", row_number().over(Window.orderBy(*order_by)))


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``position``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows per
    group, even for skewed groups.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= k)


def with_positions(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort the rows and add a 1-based row number as ``position``. ``order_by`` must be unique."""
    sorted_df = checkpoint(
        _range_partition_and_sort(df, order_by).withColumn(
            "_serial", _row_index_in_partition()
        )
    )
    with_offsets, _ = _with_partition_offsets(sorted_df, {"position": lit(1)})
    return with_offsets.withColumn(
        "position", col("position") + col("_serial") + 1
    ).drop("_range", "_serial")


def with_group_positions(df: DataFrame, group_col: str, order_by: Order) -> DataFrame:
    """Add a 1-based row number within each group as ``position``.

    ``order_by`` must be unique within a group. Unlike a window partitioned by the group, this lets
    a skewed group span many tasks.
    """
    sorted_df = _range_partition_and_sort(df, [group_col, *order_by]).withColumn(
        "_serial", _row_index_in_partition()
    )
    sorted_df = stage(sorted_df)
    partition_stats = sorted_df.groupBy(group_col, "_range").agg(
        count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(group_col).orderBy("_range"))
    offsets_df = partition_stats.select(
        group_col, "_range", (running_count - col("_last")).alias("_shift")
    )
    position = (col("_serial") + col("_shift")).alias("position")
    return sorted_df.join(offsets_df, [group_col, "_range"]).select(
        *df.columns, position
    )


def with_running_totals(
    df: DataFrame, order_by: Order, **measures: Column
) -> tuple[DataFrame, dict[str, float]]:
    """Add an inclusive running total for each measure, and also return the grand totals."""
    with_offsets, totals = _with_partition_offsets(
        checkpoint(_range_partition_and_sort(df, order_by)), measures
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col(name) + F.sum(measure).over(window)
        for name, measure in measures.items()
    }
    return with_offsets.withColumns(running_totals).drop("_range"), totals


def _range_partition_and_sort(df: DataFrame, order_by: Order) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("_range", spark_partition_id())


def _row_index_in_partition() -> Column:
    """Return the 0-based row index within a partition: the lower 33 bits of the generated id."""
    return monotonically_increasing_id() % 2**33


def _with_partition_offsets(
    sorted_df: DataFrame, measures: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, float]]:
    """Add each measure's sum over all preceding partitions, and also return the grand totals.

    The broadcast offset table has only one row per partition.
    """
    sums_df = sorted_df.groupBy("_range").agg(
        *(F.sum(c).alias(name) for name, c in measures.items())
    )
    partition_sums = sums_df.toArrow().sort_by("_range")
    offsets = {"_range": partition_sums["_range"]}
    totals = {}
    for name in measures:
        *prefix_sums, totals[name] = accumulate(
            partition_sums[name].to_pylist(), initial=0
        )
        offsets[name] = pa.array(prefix_sums, partition_sums[name].type)
    offsets_df = sorted_df.sparkSession.createDataFrame(pa.table(offsets))
    return sorted_df.join(broadcast(offsets_df), "_range"), totals
