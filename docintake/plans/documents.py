"""Document jobs: the register of all documents, the monthly export and fields from model replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docintake.functions.text import WS
from docintake.operators import documents as ops
from docintake.operators import exports, replies
from docintake.plans.records import RECORD_OUTCOMES_SQL
from docintake.plans.service import CALL_OUTCOMES_SQL
from docintake.session import run_path, stored_path
from docintake.sources.sinks import write_partitioned
from docintake.sources.tables import read_table

REPLY_COLUMNS = ["batch_id", "position", "doc_id", "status", "attempts_used", "vat_id", "total_amount", "doc_type"]


def document_register(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text status, records, service calls and first open step."""
    tables = [read_table(spark, base, t) for t in ("text_batches", "doc_records", "type_routes", "api_attempts")]
    return ops.document_register(*tables)


def monthly_invoice_export(spark: SparkSession, base: str) -> DataFrame:
    """Accepted invoices written as one CSV file per month; control totals are returned."""
    invoices = exports.accepted_invoices(read_table(spark, base, "doc_records"), read_table(spark, base, "type_routes"))
    return exports.export_months(invoices, stored_path(spark, "monthly_invoices", base))


def invoice_fields_from_service(spark: SparkSession, base: str) -> DataFrame:
    """Invoice fields of every text from recorded model replies.

    The stored table is partitioned by status, so its
    ``status=retries_exhausted`` folder lists the texts that need attention.
    """
    found = replies.fields_from_replies(read_table(spark, base, "text_batches"), read_table(spark, base, "model_replies"))
    out = run_path(spark, "service_fields", base)
    write_partitioned(found, out, "status")
    return spark.read.parquet(out).select(*REPLY_COLUMNS)


CURRENT_OUTCOMES_SQL = f"""
SELECT doc_id, batch_id, position, received_at,
       CASE WHEN text IS NULL THEN 'error' WHEN trim(text, '{WS}') = '' THEN 'empty' ELSE 'ok' END AS status,
       CASE WHEN trim(text, '{WS}') <> '' THEN upper(replace(trim(text, '{WS}'), 'ß', 'SS')) END AS content,
       count(*) OVER (PARTITION BY doc_id) AS texts
FROM (SELECT DISTINCT * FROM text_batches)
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY received_at DESC, batch_id DESC, position DESC) = 1
"""

DOCUMENT_REGISTER_SQL = f"""
WITH texts AS ({CURRENT_OUTCOMES_SQL}),
records AS (SELECT doc_id, count(*) FILTER (status = 'ok') AS accepted, count(*) FILTER (status <> 'ok') AS rejected
            FROM ({RECORD_OUTCOMES_SQL}) GROUP BY doc_id),
calls AS (SELECT doc_id, count(*) FILTER (status = 'ok') AS won, count(*) FILTER (status <> 'ok') AS failed
          FROM ({CALL_OUTCOMES_SQL}) GROUP BY doc_id)
SELECT doc_id, status AS text_status, coalesce(accepted, 0) AS accepted_records, coalesce(rejected, 0) AS rejected_records,
       coalesce(won, 0) AS calls_ok, coalesce(failed, 0) AS calls_failed,
       CASE WHEN status IS DISTINCT FROM 'ok' THEN 'text' WHEN coalesce(accepted, 0) = 0 THEN 'records'
            WHEN failed > 0 THEN 'service' END AS open_step
FROM texts FULL JOIN records USING (doc_id) FULL JOIN calls USING (doc_id)
"""

MONTHLY_TOTALS_SQL = f"""
SELECT strftime(extracted_at, '%Y-%m') AS month, 'fatture_' || month || '.csv' AS file, count(*) AS invoices,
       sum(o.total_amount)::DECIMAL(28,2) AS total_amount
FROM ({RECORD_OUTCOMES_SQL}) o JOIN doc_records USING (record_id) WHERE status = 'ok' AND route = 'invoice' GROUP BY ALL
"""
