"""Restore job input files from archived data, for reruns and backfills.

A crawl folder stores its text input as tables of lines and its event feed as one table. The rows
are written out unchanged.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from linkrank.session import get_parallelism
from linkrank.sources import files
from linkrank.sources.snapshots import SnapshotTable

INBOX = "inbox"


def restore_text(lines: DataFrame, folder: str) -> None:
    """Write archived lines as text, partitioned by their original ``file_name``.

    No job depends on line order or on how an original file is split across part files.
    """
    lines.select("file_name", "line").write.partitionBy("file_name").text(folder)


def replay_text(lines: DataFrame, folder: str, deliveries: int) -> Iterator[int]:
    """Replay archived lines into the folder's ``INBOX`` as text, yielding after each batch."""
    partitioned_lines = _repartition_by_range(
        lines, ["file_name", "line_no"], deliveries
    ).select("file_name", "line")
    return _replay(partitioned_lines, folder, deliveries, "text", "file_name")


def replay_events(events: DataFrame, folder: str, deliveries: int) -> Iterator[int]:
    """Replay archived events into the ``INBOX`` in arrival order, yielding after each batch."""
    partitioned_events = _repartition_by_range(
        events, ["received_at", "event_id"], deliveries
    )
    return _replay(partitioned_events, folder, deliveries, "parquet")


def _repartition_by_range(
    df: DataFrame, range_cols: list[str], deliveries: int
) -> DataFrame:
    return df.repartitionByRange(
        max(deliveries, get_parallelism(df.sparkSession)), *range_cols
    )


def _replay(
    df: DataFrame, folder: str, deliveries: int, file_format: str, *partition_cols: str
) -> Iterator[int]:
    """Stage all files once, then move them, so streams never see partial files or duplicate rows.

    Replaying into the same folder resumes with the files that have not been moved yet.
    """
    spark = df.sparkSession
    outbox = SnapshotTable(spark, f"{folder}/outbox")
    staging_path = outbox.publish_files(
        df, file_format, version=0, partitionBy=list(partition_cols)
    )
    pending_files = files.glob_paths(
        spark, "/".join([staging_path, *(f"{c}=*" for c in partition_cols), "part-*"])
    )
    for batch_index in range(deliveries):
        start, end = (
            len(pending_files) * i // deliveries for i in (batch_index, batch_index + 1)
        )
        for file_path in pending_files[start:end]:
            partition_dirs = file_path.split("/")[-1 - len(partition_cols) : -1]
            files.move_file(
                spark, file_path, "/".join([folder, INBOX, *partition_dirs])
            )
        already_delivered = (
            not pending_files
            and not batch_index
            and files.glob_paths(spark, f"{folder}/{INBOX}")
        )
        if end > start or already_delivered:
            yield batch_index
