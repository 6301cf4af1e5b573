"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame


def shared_folder(frame: DataFrame) -> str:
    """The session's checkpoint folder. A local session without one gets a temporary folder; a cluster
    must name its own in spark.checkpoint.dir, as machines do not see each other's disks."""
    context = frame.sparkSession.sparkContext
    folder = context.getCheckpointDir() or frame.sparkSession.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="run-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Compute a narrow table once and keep it where a lost executor cannot take it along."""
    shared_folder(frame)
    return frame.checkpoint()


def written(frame: DataFrame) -> DataFrame:
    """The same for wide or large tables, as compressed Parquet in a folder of their own."""
    path = f"{shared_folder(frame)}/table-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
