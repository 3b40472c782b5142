"""Idempotent table sinks that accept one write per micro-batch and ignore replayed batches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from linkrank.operators.ordering import top_per_group
from linkrank.sources.files import read_folders
from linkrank.sources.snapshots import SnapshotTable


class AppendTable:
    """An append-only table that stores batch ``n`` as version ``n`` of a ``SnapshotTable``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keep: int | None = None
    ):
        self._spark = spark
        self._schema = schema
        self._batches = SnapshotTable(spark, path, keep)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return the stored rows, which can be reused without recomputation."""
        if self._batches.folder_of(batch_id):
            # Consume the replayed batch: Spark commits its state only after all rows are read.
            df.write.format("noop").mode("append").save()
        return self._batches.publish(df, batch_id)

    def read(self, after: int = -1, before: float = math.inf) -> DataFrame:
        """Read batches with IDs strictly between ``after`` and ``before``; defaults to all."""
        versions = self._batches.versions()
        folders = [
            folder for batch_id, folder in versions.items() if after < batch_id < before
        ]
        return read_folders(self._spark, folders, self._schema)


class UpsertTable:
    """A merge-on-read table that exposes the latest row for each key.

    Each batch writes only its changed rows. Every ``compact_every`` batches, the changes are
    compacted into a full snapshot, so a reader merges at most that many rows per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 20,
    ):
        self._key = key
        self._compact_every = compact_every
        self._changes = AppendTable(
            spark, f"{path}/changes", f"{schema}, batch_id long", keep=2 * compact_every
        )
        self._compacted = SnapshotTable(spark, f"{path}/compacted")

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch, which must have at most one row per key, and return its stored rows."""
        changes = df.withColumn("batch_id", lit(batch_id).cast("long"))
        stored = self._changes.append(changes, batch_id)
        if (batch_id + 1) % self._compact_every == 0:
            self._compacted.publish(self._latest_rows(), batch_id)
        return stored.drop("batch_id")

    def read(
        self, before: float = math.inf, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally using only batch IDs less than ``before``.

        ``among`` contains a subset of the key columns and restricts the read to matching keys.
        """
        return self._latest_rows(before, among).drop("batch_id")

    def _latest_rows(
        self, before: float = math.inf, among: DataFrame | None = None
    ) -> DataFrame:
        compacted_version = max(
            (v for v in self._compacted.versions() if v < before), default=-1
        )
        df = self._changes.read(compacted_version, before)
        if compacted_version >= 0:
            df = df.unionByName(self._compacted.read(compacted_version))
        if among is not None:
            df = df.join(among, among.columns, "left_semi")
        return top_per_group(df, self._key, [desc("batch_id")], 1).drop("position")
