"""Receipt jobs: text of scanned receipts and the records on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.operators import receipts as ops
from docintake.session import run_path
from docintake.sources.sinks import write_partitioned
from docintake.sources.tables import read_table


def ocr_page_text(spark: SparkSession, base: str) -> DataFrame:
    """Text of every scanned receipt page."""
    return ops.page_text(read_table(spark, base, "page_scans"), read_table(spark, base, "type_glyphs"))


def scanned_receipt_records(spark: SparkSession, base: str) -> DataFrame:
    """A record for every scanned receipt; complete ones and all others are stored apart.

    The stored table's ``disposition=accepted`` holds the ``ok`` records and
    ``disposition=quarantine`` every other one with its status.
    """
    records = ops.receipt_records(ocr_page_text(spark, base))
    out = run_path(spark, "receipt_records", base)
    disposition = F.when(F.col("status") == "ok", "accepted").otherwise("quarantine")
    write_partitioned(records.withColumn("disposition", disposition), out, "disposition")
    return spark.read.parquet(out).select(*records.columns)
