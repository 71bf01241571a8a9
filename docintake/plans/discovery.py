"""Discovery and intake jobs over a folder of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docintake.operators import intake
from docintake.sources import files as src
from docintake.sources.tables import read_table


def scan_folder(spark: SparkSession, root: str, folder: str, pattern: str = "*.pdf") -> DataFrame:
    """Files directly in ``folder`` below ``root`` matching ``pattern``, with their bytes."""
    return src.scan_files(spark, root, folder, pattern)


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """PDF, JPG, JPEG and PNG files at any depth below ``root``, in one listing."""
    return src.scan_files_recursive(spark, root)


def discovery_counts(spark: SparkSession, root: str) -> DataFrame:
    """PDFs and documents per source folder (the first two path parts below ``root``)."""
    return src.discovery_counts(src.scan_files_recursive(spark, root))


def scan_text_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of every delivered ``.txt`` file, stripped, blank lines kept."""
    return src.text_lines(read_table(spark, base, "inbox_files"))


def intake_folder(spark: SparkSession, root: str, out: str, dpi: int = 300, limit: int = 2000) -> DataFrame:
    """Number the documents below ``root``, render PDF pages, shrink wide images, write named PNGs to ``out``."""
    return intake.intake_folder(spark, root, out, dpi, limit)


