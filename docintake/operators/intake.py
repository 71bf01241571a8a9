"""Intake of a whole folder: number documents, render PDF pages, shrink wide images.

Numbering needs the full set of paths, so it runs on the listing alone (no
bytes) with the range-partitioned numbering of :func:`number_rows`; the
numbers are then joined to the files (broadcast after a size check), and one
``mapInArrow`` pass renders and encodes each file where it was read.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docintake.kernels import png, raster
from docintake.kernels import pdf as K
from docintake.operators.arrow import map_rows
from docintake.operators.common import broadcast_if_small, materialize_to, number_rows, spread
from docintake.operators.images import decode_bytes
from docintake.operators.pdf import open_document, page_at_dpi
from docintake.sources.files import scan_files_recursive
from docintake.sources.image_files import write_files

NUMBERS_BROADCAST_ROWS = 200_000

RESULT = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("doc_no", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("png", T.BinaryType()),
])


def _name(doc_no: int, page_no: int) -> str:
    return f"doc{doc_no:02d}_pag{page_no}.png"


def _k_intake(row, state, dpi: int, limit: int):
    path, doc_no, content = row["path"], row["doc_no"], row["content"]

    def result(page_no, status, px=None, mode="RGB"):
        r = {"path": path, "doc_no": doc_no, "page_no": page_no, "status": status, "width": None,
             "height": None, "name": _name(doc_no, page_no), "png": None}
        if px is not None:
            r.update(width=px.shape[1], height=px.shape[0], png=png.encode(px, mode))
        return r

    if content[:5] == K.MAGIC:
        status, doc = open_document(state, path, content)
        if status != "ok":
            yield result(1, "error")
            return
        for idx in range(len(doc.pages)):
            st, px = page_at_dpi(state, path, doc, idx, dpi)
            yield result(idx + 1, st, px if st == "ok" else None)
        return
    try:
        mode, px = decode_bytes(content)
    except Exception:  # whatever a damaged image raises, the file is a row
        yield result(1, "error")
        return
    h, w = px.shape[:2]
    if w > limit:
        nw, nh = raster.fit_width_size(w, h, limit)
        if nh <= 0:
            yield result(1, "error")
            return
        px = raster.resize(px, nw, nh)
    yield result(1, "ok", px, mode)


def render_numbered(numbered_files: DataFrame, dpi: int = 300, limit: int = 2000) -> DataFrame:
    """Rows (path, doc_no, content) to one named PNG row per PDF page or image file."""
    return map_rows(numbered_files.select("path", "doc_no", "content"), partial(_k_intake, dpi=dpi, limit=limit), RESULT)


def intake_folder(spark: SparkSession, root: str, out: str, dpi: int = 300, limit: int = 2000) -> DataFrame:
    """Number, render, shrink and name every document below ``root``; PNG files go to ``out``.

    ``out`` must lie outside ``root`` so that a rerun never lists its own output.
    The result is stored under ``out/table`` and returned read back.
    """
    listing = spread(scan_files_recursive(spark, root, content=True).select("path", "content"), "path")
    names = scan_files_recursive(spark, root)  # listed without content, so numbering reads no file
    numbers = number_rows(names.select("path"), "path", "doc_no", start=1)
    numbered = listing.join(broadcast_if_small(numbers, NUMBERS_BROADCAST_ROWS), "path")
    stored = materialize_to(render_numbered(numbered, dpi, limit), f"{out}/table")
    # Names are docNN_pagM.png: numbers are gap-free per path and pages count within a
    # document, so they are distinct by construction.
    write_files(stored.where(F.col("png").isNotNull()), f"{out}/files", name_col="name", data_col="png",
                list_back=False, names_unique=True)
    return stored
