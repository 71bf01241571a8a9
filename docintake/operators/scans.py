"""What kind of documents a source delivers: their length, and how their pages were scanned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docintake.operators.arrow import map_rows
from docintake.operators.common import BUCKETS_BROADCAST_ROWS, broadcast_if_small, spread
from docintake.operators.files import with_digest
from docintake.operators.pdf import open_document, page_pixels, pdf_files

_SCAN = T.StructType([T.StructField("dpi", T.DoubleType()), T.StructField("grey", T.BooleanType())])
_FACTS = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("status", T.StringType()),
                       T.StructField("pages", T.ArrayType(_SCAN))])


def _k_scans(row, state):
    """Resolution and colour of each page that is one image; other pages are empty entries."""
    status, doc = open_document(state, row["file_id"], row["content"])
    pages = []
    for i, page in enumerate(doc.pages if status == "ok" else []):
        try:
            pixels = page_pixels(state, row["file_id"], doc, i)
            grey = bool((pixels == pixels[:, :, :1]).all())
            pages.append({"dpi": pixels.shape[1] * 72 / page.width, "grey": grey})
        except Exception:  # not a scan, or one whose image is damaged
            pages.append({"dpi": None, "grey": None})
    return [{"file_id": row["file_id"], "status": status, "pages": pages}]


def scan_profile(files: DataFrame) -> DataFrame:
    """Per source: readable PDFs, their pages, and how many of these are scans, at what resolution and in which colour.

    Sources send the same file again and again.  Files are told apart by
    digest; each distinct content is opened once, and what it holds counts for
    every delivery of it.  Deliveries are summed up per source and content
    first, so neither a popular file nor a busy source gathers in one task.
    """
    keyed = with_digest(pdf_files(files)).select("file_id", "source_id", "digest")
    deliveries = keyed.groupBy("source_id", "digest").agg(F.count(F.lit(1)).alias("n"), F.min("file_id").alias("file_id"))
    contents = deliveries.groupBy("digest").agg(F.min("file_id").alias("file_id"))
    bodies = spread(pdf_files(files).select("file_id", "content"), "file_id").join(
        broadcast_if_small(contents.select("file_id"), BUCKETS_BROADCAST_ROWS), "file_id", "left_semi")
    scans = F.filter("pages", lambda p: p["dpi"].isNotNull())
    facts = map_rows(bodies, _k_scans, _FACTS).where("status = 'ok'").select(
        "file_id", F.size("pages").alias("pages"), F.size(scans).alias("scanned"),
        F.size(F.filter(scans, lambda p: p["grey"])).alias("grey"),
        F.aggregate(scans, F.lit(0.0), lambda total, p: total + p["dpi"]).alias("dpi"))
    known = deliveries.drop("file_id").join(contents.join(facts, "file_id").drop("file_id"), "digest")

    def total(column: str):
        return F.sum(F.col("n") * F.col(column))

    return known.groupBy("source_id").agg(
        F.sum("n").alias("documents"), total("pages").alias("pages"), F.max("pages").alias("longest_document"),
        total("scanned").alias("scanned_pages"), F.try_divide(total("dpi"), total("scanned")).alias("mean_scan_dpi"),
        total("grey").alias("grey_scans"), (total("scanned") - total("grey")).alias("colour_scans"))
