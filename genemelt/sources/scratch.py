"""Shared scratch space, in the folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    # Remote sessions have no SparkContext; the server has already applied the setting.
    if sc := getattr(spark, "sparkContext", None):
        if not sc.getCheckpointDir() and (
            checkpoint_dir or sc.master.split("[")[0] == "local"
        ):
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="genemelt-"))
        checkpoint_dir = checkpoint_dir or sc.getCheckpointDir()
    if not checkpoint_dir:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and return it with aggregate ``metrics`` observed during the write."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    checkpointed_df = checkpoint(frame.observe(observation, *metric_exprs))
    # Remote sessions report no observed metrics for a checkpoint and need a separate aggregation.
    return (
        checkpointed_df,
        observation.get or checkpointed_df.agg(*metric_exprs).first().asDict(),
    )
