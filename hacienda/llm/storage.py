"""Intermediate results that survive the loss of an executor."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder of `spark.checkpoint.dir`, made known to the session's context.

    Without that setting a local session gets a new temporary folder; a cluster session fails,
    because its executors could not read a folder of the driver's machine.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if folder is None:
            if not context.master.startswith("local["):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return folder or context.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """A name below the shared checkpoint folder that nothing else uses."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def saved(frame: DataFrame) -> DataFrame:
    """The same rows, computed once and read from the shared checkpoint folder afterwards."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def sampled_texts(documents: DataFrame, documents_at_most: int, characters: int) -> list[str]:
    """The first characters of some non-empty texts, on the driver. They are picked by a hash of their ids."""
    ids = documents.select("doc_id").where("doc_id IS NOT NULL").distinct()
    picked = F.broadcast(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents_at_most))
    texts = documents.where("text <> ''").join(picked, "doc_id").select(F.left("text", F.lit(characters)).alias("text"))
    return [r["text"] for r in texts.limit(documents_at_most).collect()]
