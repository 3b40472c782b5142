"""Versioned tables that write each snapshot to a new directory.

Overwriting in place loses the data if the job fails, and prevents a job from reading the table it
replaces. Instead, each write goes to its own directory and becomes visible only once Spark writes
the success marker. This requires no atomic rename, so it also works on object stores.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from linkrank.sources import files


class SnapshotTable:
    """A table stored as numbered snapshots under ``path``. Concurrent writers are not supported.

    Args:
        keep: Number of versions written by this instance to retain; None retains all.
            Versions from earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = 3):
        self.spark = spark
        self.path = path
        self._keep = keep
        self._written: list[str] = []

    def versions(self) -> dict[int, str]:
        """Map each committed version number to its directory, in ascending order."""
        return {
            int(folder.rsplit("-", 2)[1]): folder for folder in self._complete("[0-9]*")
        }

    def folder_of(self, version: int) -> str | None:
        """Return the directory of a version, or None if it is not committed."""
        return max(self._complete(f"{version:010d}"), default=None)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest."""
        folder = self.folder_of(
            max(self.versions(), default=0) if version is None else version
        )
        if folder is None:
            raise FileNotFoundError(f"no complete version of the table at {self.path}")
        return self.spark.read.parquet(folder)

    def publish(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the given version, defaulting to the next, and read it back.

        A committed version is never overwritten, so writing the same version is idempotent.
        """
        folder = self.publish_files(df, "parquet", version)
        return files.read_folders(self.spark, [folder], df.schema)

    def publish_files(
        self,
        df: DataFrame,
        file_format: str,
        version: int | None = None,
        **options: object,
    ) -> str:
        """Write a version like ``publish``, in any file format, and return its directory."""
        version = max(self.versions(), default=-1) + 1 if version is None else version
        if folder := self.folder_of(version):
            return folder
        folder = f"{self.path}/version-{version:010d}-{uuid.uuid4().hex}"
        files.writer_with_success_marker(df).save(folder, file_format, **options)
        self._written.append(folder)
        if self._keep is not None and len(self._written) > self._keep:
            files.remove(self.spark, self._written.pop(0))
        return folder

    def _complete(self, version_glob: str) -> list[str]:
        return files.list_committed_folders(
            self.spark, f"{self.path}/version-{version_glob}-*"
        )
