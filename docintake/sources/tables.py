"""Read the intake tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docintake import schemas


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``{base}/{name}.parquet`` with the table's fixed schema.

    A fixed schema means a drifted file fails loudly instead of changing types,
    and Parquet column pruning and filter pushdown still apply.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{base}/{name}.parquet")


def scan_texts(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bring a text batch into the engine's shape: explicit key, text untouched.

    The batch loop of a notebook identifies texts by list position; here the
    key is a column, and batch and position are carried so that resends stay
    distinguishable.
    """
    return texts.select(
        texts[id_col].alias("doc_id"),
        "batch_id",
        "position",
        texts[text_col].alias("text"),
    )
