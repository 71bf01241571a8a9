"""Record jobs: type, route and check records extracted from documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.operators import records as ops
from docintake.session import run_path
from docintake.sources.sinks import write_partitioned
from docintake.sources.tables import read_table

RECORD_COLUMNS = ["record_id", "doc_id", "route", "vat_id", "total_amount", "quality_score", "status"]


def _records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "doc_records")


def check_vat_prefix(spark: SparkSession, base: str) -> DataFrame:
    """Each record's VAT number checked for the Italian prefix IT."""
    return ops.check_vat_prefix(_records(spark, base))


def quality_gate(spark: SparkSession, base: str) -> DataFrame:
    """Each record's quality score checked against 0.5, the score kept with a failure."""
    return ops.quality_gate(_records(spark, base))


def route_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Each record routed by its exact document type."""
    return ops.route_by_type(_records(spark, base), read_table(spark, base, "type_routes"))


def invoice_record(spark: SparkSession, base: str) -> DataFrame:
    """Each record's VAT number and total as a typed invoice record."""
    return ops.invoice_record(_records(spark, base))


def record_intake(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every record, accepted ones and quarantined ones stored apart.

    One pass writes both tables: the outcome is partitioned by disposition,
    so ``disposition=accepted`` holds the ``ok`` records and
    ``disposition=quarantine`` every other record with its status.
    """
    outcomes = ops.record_outcomes(_records(spark, base), read_table(spark, base, "type_routes"))
    out = run_path(spark, "record_intake", base)
    disposition = F.when(F.col("status") == F.lit("ok"), F.lit("accepted")).otherwise(F.lit("quarantine"))
    write_partitioned(outcomes.withColumn("disposition", disposition), out, "disposition")
    return spark.read.parquet(out).select(*RECORD_COLUMNS)


AMOUNT_SQL = r"""CASE WHEN regexp_full_match(trim(total, ' '), '-?[0-9]{1,16}(\.[0-9]+)?')
     THEN TRY_CAST(trim(total, ' ') AS DECIMAL(18,2)) END"""

VAT_STATUS_SQL = """
SELECT record_id, vat_id,
       CASE WHEN vat_id IS NULL THEN 'error' WHEN starts_with(vat_id, 'IT') THEN 'ok'
            ELSE 'foreign_vat' END AS status
FROM doc_records
"""

QUALITY_STATUS_SQL = """
SELECT record_id, quality_score,
       CASE WHEN quality_score IS NULL THEN 'error' WHEN quality_score < 0.5 THEN 'low_quality'
            ELSE 'ok' END AS status,
       CASE WHEN quality_score < 0.5 THEN quality_score END AS error_score
FROM doc_records
"""

ROUTED_RECORDS_SQL = """
SELECT r.record_id, r.doc_type, t.route,
       CASE WHEN t.route IS NULL THEN 'unknown_type' ELSE 'ok' END AS status
FROM doc_records r LEFT JOIN type_routes t ON r.doc_type = t.doc_type
"""

INVOICE_RECORDS_SQL = f"""
SELECT record_id, vat_id, {AMOUNT_SQL} AS total_amount,
       CASE WHEN ({AMOUNT_SQL}) IS NULL THEN 'error' ELSE 'ok' END AS status
FROM doc_records
"""

RECORD_OUTCOMES_SQL = f"""
SELECT record_id, doc_id, route, vat_id, total_amount, quality_score,
       CASE WHEN vat_id IS NULL OR doc_type IS NULL OR quality_score IS NULL OR total_amount IS NULL
                 THEN 'error'
            WHEN NOT starts_with(vat_id, 'IT') THEN 'foreign_vat'
            WHEN route IS NULL THEN 'unknown_type'
            WHEN quality_score < 0.5 THEN 'low_quality'
            ELSE 'ok' END AS status
FROM (SELECT r.*, t.route, {AMOUNT_SQL} AS total_amount
      FROM doc_records r LEFT JOIN type_routes t ON r.doc_type = t.doc_type)
"""
