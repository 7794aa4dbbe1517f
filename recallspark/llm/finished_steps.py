"""Free the disk that finished steps of a long job still hold."""

from __future__ import annotations

import gc
import time

from pyspark.sql import SparkSession


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files that no table in use depends on.

    Spark deletes them when the driver collects its garbage, which by itself may
    happen half an hour later.  To be called after a checkpoint of a large step.
    """
    for _ in range(2):  # Python lets go of its tables in the background, and only then can the driver collect them
        gc.collect()
        time.sleep(1)
        spark.sparkContext._jvm.System.gc()
