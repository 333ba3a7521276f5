"""Scratch space on shared storage, where intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from ludomart.runtime.hadoop import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under `spark.checkpoint.dir` that lasts as long as the application."""
    return f"{_get_scratch_folder(spark)}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    The result is written as Parquet, so later steps get size statistics and column pruning.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on context exit, for long-running applications."""
    spark = rows.sparkSession
    with Folder(spark.sparkContext, _get_scratch_folder(spark)).brief_child(
        purpose
    ) as folder:
        yield _materialize_to_parquet(rows, f"{folder}/rows")


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame with a reliable checkpoint, preserving partitioning and row order."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(new_scratch_path(spark, "checkpoints"))
    return rows.checkpoint()


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scratch_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not root and context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_application_folder(context, root or f"file:{tempfile.gettempdir()}")


@cache
def _get_application_folder(context: SparkContext, root: str) -> str:
    return Folder(context, root).child_until_exit("ludomart")
