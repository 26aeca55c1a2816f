"""Python work on batches of rows whose size is bounded in bytes, not only in rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

BATCH_BYTES = "4m"  # batches of thousands of long texts cost more in fresh memory than the work on them


def map_batches(df: DataFrame, run, schema) -> DataFrame:
    """``df.mapInArrow(run, schema)``, with the session's batches limited to BATCH_BYTES."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df.mapInArrow(run, schema)
