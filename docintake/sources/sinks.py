"""Sinks: partitioned outcome tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, *by: str) -> None:
    """Store ``df`` as a new Parquet table at ``path``, partitioned by ``by``.

    ``path`` must not exist: nothing already stored is replaced.  The write
    commits through Spark's output committer, so a retried task or a lost
    executor never leaves duplicate or partial files in the table.
    """
    df.write.partitionBy(*by).parquet(path)
