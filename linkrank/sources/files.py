"""File system operations that DataFrame readers and writers do not provide."""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob; a literal path matches itself if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path's full URI, since the catalog resolves relative paths against the warehouse."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker regardless of the cluster default."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted folders that match a glob and contain a ``_SUCCESS`` marker."""
    return [
        path.removesuffix(f"/{SUCCESS_MARKER}")
        for path in glob_paths(spark, f"{pattern}/{SUCCESS_MARKER}")
    ]


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    if not folders:
        # limit(0) tells the optimizer that the table is empty, so it can eliminate joins to it.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*folders)


def create(spark: SparkSession, file_path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, file_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def move_file(spark: SparkSession, file_path: str, folder: str) -> None:
    """Move a file into a folder on the same file system, creating the folder if needed."""
    fs, source = _get_fs_and_path(spark, file_path)
    _, destination = _get_fs_and_path(spark, f"{folder}/{source.getName()}")
    fs.mkdirs(destination.getParent())
    if not fs.rename(source, destination):
        raise OSError(f"could not move {file_path} to {folder}")


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Only pass a uniquely named folder created by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
