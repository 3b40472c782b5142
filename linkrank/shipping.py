"""Distribute this package to the executors, for operators that run NumPy code in tasks."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from linkrank.scratch import get_checkpoint_root
from linkrank.sources import files

ARCHIVE_NAME = "linkrank-tasks.zip"

_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on executors even if it is installed only on the driver."""
    sc = spark.sparkContext
    with _ship_lock:
        if any(name.endswith(ARCHIVE_NAME) for name in sc.listFiles):
            return
        package_dir = Path(__file__).parent
        if not package_dir.is_dir():
            # Imported from an archive, which spark-submit has already distributed.
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        path = f"{get_checkpoint_root(spark)}/{ARCHIVE_NAME}"
        files.create(spark, path, buffer.getvalue())
        sc.addPyFile(path)
