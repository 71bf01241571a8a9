"""Accepted invoices as one CSV file per month, for people who work in spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docintake.operators.records import record_outcomes
from docintake.sources.stored import Folder

FILE_COLUMNS = ["record_id", "doc_id", "vat_id", "total_amount"]


def accepted_invoices(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Records that pass every check and are invoices, with the month they were extracted in (yyyy-MM)."""
    month = F.substring(F.col("extracted_at").cast("string"), 1, 7)
    return (record_outcomes(records, routes, keep=("extracted_at",)).where("status = 'ok' and route = 'invoice'")
            .select(*FILE_COLUMNS, month.alias("month")))


def export_months(invoices: DataFrame, place: str) -> DataFrame:
    """Write ``fatture_<month>.csv`` for every month as the current version of ``place``; return control totals.

    One task streams each month, sorted by record, to its single file, so a
    rerun writes the same bytes.  Only rows on their way to the same month's
    file share a task, and Spark's sort spills them to disk when they are many.
    """
    stored = Folder(invoices.sparkSession, place)
    staged = stored.stage()
    (invoices.repartition("month").sortWithinPartitions("month", "record_id").write.partitionBy("month")
     .options(header=True, escape='"', encoding="UTF-8", compression="none", maxRecordsPerFile=0,
              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{place}/{staged}/_parts"))
    for part in stored.matching(f"{staged}/_parts/month=*/part-*"):  # one file per month
        stored.rename(part, f"{staged}/fatture_{part.split('/')[2].removeprefix('month=')}.csv")
    stored.clear(f"{staged}/_parts")
    stored.publish(staged)
    totals = invoices.groupBy("month").agg(F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").alias("total_amount"))
    return totals.select("month", F.concat(F.lit("fatture_"), "month", F.lit(".csv")).alias("file"), "invoices", "total_amount")
