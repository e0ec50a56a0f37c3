"""Scratch space on shared storage that all executors can access and that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playmart.sources.files import HadoopFileSystem, OwnedFolder, compressed_writer


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the session names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = Path(tempfile.mkdtemp(prefix="playmart-")).as_uri()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def temporary_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a new shared folder as a context manager that deletes it on exit."""
    root = get_checkpoint_root(spark)
    fs = HadoopFileSystem(spark, root)
    return fs.new_folder(fs.absolute(f"{root}/{prefix}-{uuid.uuid4().hex}"))


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return the path of a new shared folder that is deleted when the application exits."""
    folder = temporary_folder(spark, prefix)
    folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and read them back.

    This truncates the lineage in a way that survives executor loss, and gives downstream joins
    accurate size statistics. Files are written under ``folder``, or a new scratch folder.
    """
    spark = rows.sparkSession
    path = f"{folder or create_scratch_folder(spark, 'rows')}/{uuid.uuid4().hex}"
    compressed_writer(rows).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_observing(
    rows: DataFrame, folder: str | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and also return aggregate ``metrics`` computed in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return (
        materialize(rows.observe(observation, *metric_exprs), folder),
        observation.get,
    )
