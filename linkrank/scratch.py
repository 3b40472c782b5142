"""Intermediate results, stored in the shared checkpoint directory to survive executor loss.

There are two ways to truncate lineage. ``checkpoint`` preserves partitioning, which suits
iteration state. ``stage`` writes Parquet, which suits tables that are read several times: it allows
column pruning, and Spark sees their actual size rather than an estimate compounded over many joins.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from linkrank.functions.columns import alias_columns
from linkrank.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_folder = ContextVar("scratch_folder", default="linkrank")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="linkrank-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/{_scratch_folder.get()}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, parent: str | None, name: str) -> str:
    """Return ``parent/name``, or a new scratch path if ``parent`` is None."""
    return new_scratch_path(spark, name) if parent is None else f"{parent}/{name}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder within the block and delete it on exit.

    Results may depend on scratch tables, so write them out inside the block. Scratch tables
    created outside a scope are not cleaned up.
    """
    name = f"linkrank-{uuid.uuid4().hex}"
    token = _scratch_folder.set(name)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        files.remove(spark, f"{get_checkpoint_root(spark)}/{name}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` in a reliable checkpoint."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    return checkpoint(df.observe(observation, *alias_columns(metrics))), observation.get


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``df`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    return stage(df.observe(observation, *alias_columns(metrics))), observation.get


def stage_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``df`` and count its rows in the same pass."""
    staged_df, metrics = stage_with_metrics(df, n_rows=count("*"))
    return staged_df, metrics["n_rows"]
