"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import re
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyport.concurrency import run_concurrently


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint folder, configuring it on first use.

    If ``spark.checkpoint.dir`` is unset, it defaults to a folder in the session's warehouse. On a
    cluster that must be on a shared file system, since a local folder is lost with its executor.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            folder = (
                f"{spark.conf.get('spark.sql.warehouse.dir')}/tallyport-checkpoints"
            )
            if folder.startswith("file:") and not re.fullmatch(
                r"local(\[.*\])?", sc.master
            ):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` so that it is computed once for reuse and survives executor loss."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent ``frames`` concurrently."""
    spark = frames[0].sparkSession
    get_checkpoint_folder(spark)
    return run_concurrently(spark, [partial(materialize, frame) for frame in frames])


def materialize_pass(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet, for state carried between iterations of a loop.

    A checkpoint retains its plan's size estimate. Joins multiply these estimates, so after about
    15 iterations the optimizer would stall on numbers with millions of digits. Reading the data
    back from Parquet resets the estimate to the actual size.
    """
    location = new_scratch_folder(frame.sparkSession, "pass")
    frame.write.parquet(location)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint folder, e.g. for a job's default output location."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
