"""PDF jobs over the delivered files and the render requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.functions import text as TX
from docintake.operators import pdf as ops
from docintake.operators.scans import scan_profile
from docintake.operators.common import materialize_to
from docintake.plans.images import store_named_pngs
from docintake.session import run_path
from docintake.sources.tables import read_table


def _files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "inbox_files")


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "render_requests")


def pdf_page_count(spark: SparkSession, base: str) -> DataFrame:
    """Page count of every delivered PDF, or why it cannot be read."""
    return ops.documents(_files(spark, base), text=False).select("file_id", "status", "page_count")


def pdf_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Document information of every delivered PDF as a map, with author and creation date."""
    docs = ops.documents(_files(spark, base), text=False)
    return docs.select(
        "file_id", "status", "metadata",
        F.try_element_at("metadata", F.lit("author")).alias("author"),
        F.try_element_at("metadata", F.lit("creationDate")).alias("creation_date"),
    )


def pdf_document_intake(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered PDF opened once: a document table and a page text table are stored.

    The parse is stored first, so both tables come from one pass over the files.
    """
    out = run_path(spark, "pdf_document_intake", base)
    parsed = materialize_to(ops.documents(_files(spark, base)), f"{out}/parsed")
    ops.page_rows(parsed).select("file_id", "page_index", "text").write.parquet(f"{out}/pages")
    parsed.select("file_id", "path", "status", "page_count", "metadata").write.parquet(
        f"{out}/documents")
    return spark.read.parquet(f"{out}/documents")


def pdf_page_text(spark: SparkSession, base: str) -> DataFrame:
    """Native text of each page of every readable PDF, in stored order."""
    return ops.page_rows(ops.documents(_files(spark, base))).select("file_id", "page_index", "text")


def pdf_page_text_sorted(spark: SparkSession, base: str) -> DataFrame:
    """Native text of each page in reading order: top to bottom, then left to right."""
    docs = ops.documents(_files(spark, base), text=False, sorted_text=True)
    return ops.page_rows(docs, "sorted_text").select("file_id", "page_index", "text")


def pdf_needs_ocr(spark: SparkSession, base: str) -> DataFrame:
    """Readable PDFs with their pages of blank native text counted and the first one named."""
    return ops.needs_ocr(ops.documents(_files(spark, base)))


def select_pages(spark: SparkSession, base: str) -> DataFrame:
    """Render requests expanded into the pages they select."""
    return ops.select_pages(_requests(spark, base), _files(spark, base))


def pages_containing_term(spark: SparkSession, base: str, term: str = "Totale") -> DataFrame:
    """Pages whose native text contains ``term``, with its non-overlapping occurrences."""
    pages = ops.page_rows(ops.documents(_files(spark, base)))
    return pages.where(F.contains(F.col("text"), F.lit(term))).select(
        "file_id", "path", "page_index", TX.count_occurrences("text", term).alias("occurrences"))


def pdf_render_zoom(spark: SparkSession, base: str) -> DataFrame:
    """Requested pages, or a clip of them, at 72 times each zoom DPI."""
    return ops.render_zoom(_requests(spark, base), _files(spark, base))


def pdf_render_dpi(spark: SparkSession, base: str) -> DataFrame:
    """Requested whole pages at the request's DPI, 300 when none."""
    return ops.render_dpi(_requests(spark, base), _files(spark, base))


def region_zoom_series(spark: SparkSession, base: str) -> DataFrame:
    """A region of each requested page at each zoom, written as named PNG files."""
    result = ops.render_zoom(_requests(spark, base), _files(spark, base), as_png=True)
    return store_named_pngs(result, "region_zoom_series", base, ("request_id", "page_index")).select(
        "request_id", "page_index", "zoom", "dpi", "status", "width", "height", "name", "png")


def scan_collection_profile(spark: SparkSession, base: str) -> DataFrame:
    """How long each source's documents are and how their pages were scanned."""
    return scan_profile(_files(spark, base))


def ocr_render_queue(spark: SparkSession, base: str) -> DataFrame:
    """Pages that need OCR rendered at 300 DPI in grey."""
    return ops.ocr_queue(_files(spark, base))


def multi_dpi_region(spark: SparkSession, base: str) -> DataFrame:
    """The same region of scans at their own DPI: rotated, cropped and grey-enlarged, written as files."""
    result = ops.multi_dpi_region(_requests(spark, base), _files(spark, base))
    return store_named_pngs(result, "multi_dpi_region", base).select(
        "request_id", "stage", "dpi", "status", "width", "height", "name", "png")


def scan_cleanup(spark: SparkSession, base: str) -> DataFrame:
    """Every scanned PDF page at 300 DPI, binarised, denoised and deskewed, ready for OCR."""
    return ops.scan_cleanup(_files(spark, base))
