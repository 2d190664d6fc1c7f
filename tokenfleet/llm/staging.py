"""Cutting a plan at a point where its rows are on shared storage, so a lost executor costs no recomputation."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame

from ..tables import work_dir


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return it read from the folder named by ``spark.checkpoint.dir``.

    A session without that setting (a local one, such as in tests) gets a new temporary folder."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(work_dir(df.sparkSession) or tempfile.mkdtemp(prefix="checkpoints-"))
    return df.checkpoint()
