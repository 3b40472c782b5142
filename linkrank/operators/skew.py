"""Salted joins for data with skewed join keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
That is rare here, as the vertex side is usually an aggregate on the join key. Instead, hot keys are
detected by row count and salted: each is split into shards, and the matching rows on the other side
of the join are replicated to every shard.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from linkrank.functions.columns import explode_rows, fill_null
from linkrank.scratch import stage_with_count
from linkrank.session import get_parallelism

HOT_KEY_SETTING = "spark.linkrank.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Maximum number of hot keys to broadcast, largest first. Each remaining key holds at most 0.001%
# of the rows, so those can be looked up in a shuffle join without skew.
BROADCAST_KEYS = 100_000


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is salted."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


@dataclass(frozen=True)
class Salting:
    """A salting plan holding the shard count (``_shards``) for each of ``n_keys`` hot keys.

    With no hot keys, ``join`` falls back to a regular join.
    """

    on: tuple[str, ...]
    hot_keys: DataFrame | None = None
    n_keys: int = 0

    @classmethod
    def from_sizes(
        cls,
        key_sizes: DataFrame,
        on: Sequence[str],
        size: Column,
        rows_per_shard: int | None = None,
    ) -> "Salting":
        """Plan shards of about ``rows_per_shard`` rows from a table with one row per key."""
        rows_per_shard = rows_per_shard or get_hot_key_threshold(key_sizes.sparkSession)
        hot_keys = key_sizes.where(size > rows_per_shard).select(
            *on, ceil(size / rows_per_shard).alias("_shards")
        )
        hot_keys, n_keys = stage_with_count(hot_keys)
        return cls(tuple(on), hot_keys if n_keys else None, n_keys)

    @property
    def join_keys(self) -> list[str]:
        return list(self.on) if self.hot_keys is None else [*self.on, "_shard"]

    def hot(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key. The plan must have at least one hot key."""
        return self._marked(df).where(col("_shards").isNotNull()).drop("_shards")

    def cold(self, df: DataFrame) -> DataFrame:
        """Return the rows without a hot key, the complement of ``hot``."""
        return self._marked(df).where(col("_shards").isNull()).drop("_shards")

    def split(self, df: DataFrame, *hash_columns: Column | str) -> DataFrame:
        """Assign every row to one shard of its key by hashing ``hash_columns``."""
        if self.hot_keys is None:
            return df
        return self._with_shard(
            df, pmod(xxhash64(*hash_columns), fill_null("_shards", 1))
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate every row to all shards of its key."""
        if self.hot_keys is None:
            return df
        return self._with_shard(
            df, explode(sequence(lit(0), fill_null("_shards", 1) - 1))
        )

    def join(
        self, skewed_df: DataFrame, other_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``skewed_df`` to ``other_df``, salting the hot keys.

        A row's shard depends on its values, so they must be deterministic across task retries.
        Stage inputs that contain floating-point sums first.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join would repeat the unmatched partners of hot keys"
            )
        # Include the partition id in the hash so that exact duplicates also spread across shards.
        salted_df = self.split(skewed_df, spark_partition_id(), *skewed_df.columns)
        return salted_df.join(self.replicate(other_df), self.join_keys, how).drop(
            "_shard"
        )

    def _with_shard(self, df: DataFrame, shard: Column) -> DataFrame:
        return self._marked(df).withColumn("_shard", shard).drop("_shards")

    def _marked(self, df: DataFrame) -> DataFrame:
        """Add the ``_shards`` column, which is null for rows without a hot key."""
        on = list(self.on)
        if self.n_keys <= BROADCAST_KEYS:
            return df.join(broadcast(self.hot_keys), on, "left")
        hottest_keys = self.hot_keys.orderBy(desc("_shards"), *on).limit(BROADCAST_KEYS)
        # Salt rows matched by the broadcast with their partition id to avoid skewing the second join.
        salt = when(col("_known").isNull(), -1).otherwise(spark_partition_id())
        return (
            df.join(
                broadcast(hottest_keys.withColumnRenamed("_shards", "_known")),
                on,
                "left",
            )
            .withColumn("_lane", salt)
            .join(self.hot_keys.withColumn("_lane", lit(-1)), [*on, "_lane"], "left")
            .withColumn("_shards", coalesce("_known", "_shards"))
            .drop("_known", "_lane")
        )


def find_hot_keys(
    df: DataFrame, on: str | Sequence[str], rows_per_shard: int | None = None
) -> Salting:
    """Count the rows per key, with map-side combining, and build a salting plan for the hot keys."""
    on = [on] if isinstance(on, str) else on
    return Salting.from_sizes(df.groupBy(*on).count(), on, col("count"), rows_per_shard)


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: str | list[str],
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Return ``skewed_df.join(other_df, on, how)``, salting any hot keys in ``skewed_df``.

    Detecting hot keys requires a scan of ``skewed_df``. Pass a known upper bound on the rows per
    key as ``max_rows`` to skip that scan when no key can be hot.
    """
    if max_rows is not None and max_rows <= get_hot_key_threshold(
        skewed_df.sparkSession
    ):
        return skewed_df.join(other_df, on, how)
    return find_hot_keys(skewed_df, on).join(skewed_df, other_df, how)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` ahead of a high fan-out operation.

    AQE sizes tasks by their input and would leave most cores idle, so the partition count is set
    explicitly.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def fanout_join(
    skewed_df: DataFrame, other_df: DataFrame, on: str, rows_per_shard: int
) -> DataFrame:
    """Perform a salted inner join whose output is far larger than its input."""
    salting = find_hot_keys(skewed_df, on, rows_per_shard)
    salted_df = spread(salting.split(skewed_df, *skewed_df.columns), *salting.join_keys)
    return salted_df.join(
        salting.replicate(other_df).hint("merge"), salting.join_keys
    ).drop("_shard")


def prefix_for_endpoint(vertices: DataFrame, end: str) -> DataFrame:
    """Rename vertex columns for a join on one endpoint, e.g. ``id, x`` becomes ``src, src_x``."""
    return vertices.toDF(
        *(end if name == "id" else f"{end}_{name}" for name in vertices.columns)
    )


def join_both_endpoints(
    edges: DataFrame, vertices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a table keyed by ``id`` to both endpoints of ``edges``, as ``src_*`` and ``dst_*``."""
    endpoints = ("src", "dst")
    endpoint_ids = edges.select(
        explode_rows(*({"end": end, "id": col(end)} for end in endpoints))
    )
    combined_salting = find_hot_keys(endpoint_ids, ["end", "id"])
    for end in endpoints:
        salting = Salting((end,))
        if combined_salting.n_keys:
            hot_keys = combined_salting.hot_keys.where(col("end") == end)
            salting = Salting(
                (end,),
                hot_keys.select(col("id").alias(end), "_shards"),
                combined_salting.n_keys,
            )
        edges = salting.join(edges, prefix_for_endpoint(vertices, end), how)
    return edges
