"""Append-only Parquet tables, bucketed by key so that lookups never shuffle the stored data."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from linkrank.session import get_parallelism, temporary_settings
from linkrank.sources import files

# Allow bucketed joins when the join keys are a superset of the bucket columns.
JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class SegmentedTable:
    """A table with one segment folder per append under ``path``, bucketed and sorted by ``key``.

    A segment becomes visible only once Spark has committed it, and is immutable afterwards, so
    partial output from an interrupted job is never read or published. ``compact`` starts a new
    generation of segments, and only the latest generation is read. Concurrent writers are not
    supported.

    Args:
        buckets: Bucket count for a new table, fixed at creation; by default one per shuffle
            partition. Aim for a few million rows per bucket at the table's expected size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._key = list(key)
        existing_bucket_counts = (
            int(folder.rsplit("-", 2)[1]) for folder in self.segments()
        )
        self.buckets = next(existing_bucket_counts, buckets or get_parallelism(spark))

    def segments(self) -> list[str]:
        """List the committed folders of the latest generation, which together contain all rows."""
        folders = files.list_committed_folders(
            self.spark, f"{self.path}/segment-*-buckets"
        )
        latest_generation = max(map(_parse_generation, folders), default=0)
        return [
            folder
            for folder in folders
            if _parse_generation(folder) == latest_generation
        ]

    def read(self) -> DataFrame:
        """Read all rows as plain Parquet, without bucketing metadata."""
        return files.read_folders(self.spark, self.segments(), self._schema)

    @contextmanager
    def bucketed(self) -> Iterator[DataFrame]:
        """Yield all rows as a bucketed table. The DataFrame is valid only within the block."""
        bucket_cols = ", ".join(self._key)
        with self._catalog_name() as table_name, temporary_settings(
            self.spark, JOIN_SETTINGS
        ):
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self._schema}, segment int) USING parquet"
                f" PARTITIONED BY (segment) CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols})"
                f" INTO {self.buckets} BUCKETS LOCATION {{path}}",
                path=files.qualify_path(self.spark, self.path),
            )
            for index, folder in enumerate(self.segments()):
                self.spark.sql(
                    f"ALTER TABLE {table_name} ADD PARTITION (segment = {index}) LOCATION {{folder}}",
                    folder=folder,
                )
            yield self.spark.table(table_name).drop("segment")

    def append(self, df: DataFrame) -> None:
        """Append a segment with at most one file per bucket."""
        self._write(df, max(map(_parse_generation, self.segments()), default=0))

    def compact(self) -> list[str]:
        """Rewrite all segments as one, so that a lookup opens a single file per bucket again.

        Returns the superseded folders. They are left in place for jobs that are still reading
        them, and can be deleted afterwards.
        """
        folders = self.segments()
        if len(folders) < 2:
            return []
        self._write(self.read(), _parse_generation(folders[0]) + 1)
        return folders

    def _write(self, df: DataFrame, generation: int) -> None:
        folder = f"{self.path}/segment-g{generation}-{uuid.uuid4().hex}-of-{self.buckets}-buckets"
        writer = files.writer_with_success_marker(
            df.repartition(self.buckets, *self._key)
        )
        writer = writer.bucketBy(self.buckets, self._key).sortBy(self._key)
        with self._catalog_name() as table_name:
            writer.saveAsTable(
                table_name,
                format="parquet",
                path=files.qualify_path(self.spark, folder),
            )

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a unique catalog table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. The table is external, so dropping
        it keeps the files.
        """
        table_name = f"linkrank_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _parse_generation(folder: str) -> int:
    """Parse the generation (number of prior compactions) from a segment's name; 0 if absent."""
    match = re.search(r"/segment-g(\d+)-[^/]*$", folder)
    return int(match[1]) if match else 0
