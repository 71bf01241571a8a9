"""PDF jobs: documents, page text, page selection and rendering of scanned pages.

Each file is parsed once per task by the reader in :mod:`docintake.kernels.pdf`.
Document-level results carry their pages as an array, one row per file, so
page counts, OCR flags and term searches are Catalyst expressions over that
array (higher-order functions, ``explode``) with no shuffle.  Rendering
expands a request into its pages and zooms inside the task that already holds
the file, so a long PDF is never copied once per page across the network.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docintake.functions import formats, paths
from docintake.functions import text as TX
from docintake.kernels import DecodeError, Unsupported, png, raster
from docintake.kernels import pdf as K
from docintake.operators.arrow import LastValueCache, map_rows
from docintake.operators.common import BUCKETS_BROADCAST_ROWS, broadcast_if_small, join_files_spread, spread
from docintake.schemas import IMAGE

DEFAULT_DPI = 300
EPS = 0.001
# Bytes that Spark can hold in one value; a larger raw raster stops the job with a message.
MAX_VALUE_BYTES = (1 << 31) - 16

L, I, S, B, D = T.LongType(), T.IntegerType(), T.StringType(), T.BinaryType(), T.DoubleType()

PAGE = T.StructType([
    T.StructField("page_index", I),
    T.StructField("width_pt", D),
    T.StructField("height_pt", D),
    T.StructField("text", S),
    T.StructField("sorted_text", S),
])

DOCUMENT = T.StructType([
    T.StructField("file_id", L),
    T.StructField("path", S),
    T.StructField("status", S),
    T.StructField("page_count", I),
    T.StructField("metadata", T.MapType(S, S)),
    T.StructField("pages", T.ArrayType(PAGE)),
])


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# ---------------------------------------------------------------- kernels --
def open_document(state: dict, file_id, content: bytes):
    """('ok', Document), ('unsupported', exc) for encrypted, ('error', exc) otherwise; cached per file."""
    cache = LastValueCache(state, "pdf")
    status, value = cache.get(file_id, lambda: K.Document(content))
    if status == "ok":
        return "ok", value
    if isinstance(value, K.Encrypted):
        return "unsupported", value
    return "error", value


def page_pixels(state: dict, file_id, doc, index: int):
    """The page's full-page image (cached per page) or raise Unsupported / DecodeError."""
    cache = state.setdefault("page_px", {})
    key = (file_id, index)
    if key not in cache:
        if len(cache) > 8:
            cache.clear()
        try:
            cache[key] = ("ok", doc.full_page_image(doc.pages[index]))
        except Exception as exc:
            cache[key] = ("fail", exc)
    status, value = cache[key]
    if status == "ok":
        return value
    raise value


def _page_text(doc, page, reading_order: bool = False) -> str | None:
    """Text of a page, or None if its drawing instructions cannot be read; other pages are not affected."""
    try:
        return K.page_text(doc, page, reading_order=reading_order)
    except Exception:
        return None


def _raster(px, w: int, h: int) -> dict:
    """An RGB raster as a value of the image type."""
    if px.nbytes > MAX_VALUE_BYTES:
        raise ValueError(f"a raw raster of {w} x {h} pixels exceeds the 2 GiB a value can hold; render it as PNG")
    return {"width": w, "height": h, "mode": "RGB", "data": px.tobytes()}


def _k_document(row, state, text: bool, sorted_text: bool):
    status, doc = open_document(state, row["file_id"], row["content"])
    out = {"file_id": row["file_id"], "path": row.get("path"), "status": status, "page_count": None,
           "metadata": None, "pages": None}
    if status != "ok":
        return [out]
    try:
        pages = []
        for i, p in enumerate(doc.pages):
            pages.append({
                "page_index": i, "width_pt": p.width, "height_pt": p.height,
                "text": _page_text(doc, p) if text else None,
                "sorted_text": _page_text(doc, p, reading_order=True) if sorted_text else None,
            })
        out.update(page_count=len(doc.pages), metadata=list(doc.info().items()), pages=pages)
    except DecodeError:
        out["status"] = "error"
    return [out]


def region_size(left: float, top: float, right: float, bottom: float, zoom: float):
    """(x0, y0, width, height) in pixels of a region at 72 * zoom DPI."""
    x0 = math.floor(left * zoom + EPS)
    y0 = math.floor(top * zoom + EPS)
    return x0, y0, math.ceil(right * zoom - EPS) - x0, math.ceil(bottom * zoom - EPS) - y0


def _selected_pages(doc, page_index):
    if page_index is None:
        return list(range(len(doc.pages)))
    return [page_index]


def _render(state, fid, doc, idx: int, zoom: float, clip):
    """(status, pixels or None, width, height) for one page, zoom and optional clip."""
    if idx is None or idx < 0 or idx >= len(doc.pages):
        return "error", None, None, None
    if zoom is None or zoom <= 0:
        return "error", None, None, None
    page = doc.pages[idx]
    if clip is None:
        l, t, r, b = 0.0, 0.0, page.width, page.height
    else:
        l, t = max(clip["left"], 0.0), max(clip["top"], 0.0)
        r, b = min(clip["right"], page.width), min(clip["bottom"], page.height)
    if r <= l or b <= t:
        return "error", None, None, None
    x0, y0, w, h = region_size(l, t, r, b, zoom)
    if w <= 0 or h <= 0:
        return "error", None, None, None
    try:
        px = page_pixels(state, fid, doc, idx)
    except Unsupported:
        return "unsupported", None, None, None
    except Exception:  # whatever a damaged image raises, the page is a row
        return "error", None, None, None
    return "ok", K.render_region(px, page.width, page.height, zoom, x0, y0, w, h), w, h


def _k_render_zoom(row, state, as_png: bool):
    """Rows of one request: each selected page times each distinct zoom."""
    zooms = list(dict.fromkeys(row["zooms"] or []))
    fid = row["file_id"]
    status, doc = ("error", None)
    if row["content"][:5] == K.MAGIC:
        status, doc = open_document(state, fid, row["content"])
    pages = _selected_pages(doc, row["page_index"]) if status == "ok" else [row["page_index"]]
    for idx in pages:
        for z in zooms:
            if status == "ok":
                st, px, w, h = _render(state, fid, doc, idx, z, row["clip"])
            else:
                st, px, w, h = "error", None, None, None
            r = {"request_id": row["request_id"], "page_index": idx, "zoom": z, "status": st,
                 "width": w, "height": h}
            if as_png:
                r.update(dpi=72 * z, name=f"{row['stem']}_zoom{z}.png", png=png.encode(px, "RGB") if px is not None else None)
            else:
                r["image"] = _raster(px, w, h) if px is not None else None
            yield r


def _k_render_dpi(row, state):
    fid = row["file_id"]
    d = row["dpi"] if row["dpi"] is not None else DEFAULT_DPI
    status, doc = ("error", None)
    if row["content"][:5] == K.MAGIC:
        status, doc = open_document(state, fid, row["content"])
    pages = _selected_pages(doc, row["page_index"]) if status == "ok" else [row["page_index"]]
    for idx in pages:
        st, px, w, h = ("error", None, None, None)
        if status == "ok" and d > 0:
            st, px, w, h = _render(state, fid, doc, idx, d / 72.0, None)
        yield {"request_id": row["request_id"], "page_index": idx, "dpi": d, "status": st, "width": w,
               "height": h, "image": _raster(px, w, h) if px is not None else None}


def page_at_dpi(state, fid, doc, idx: int, dpi: int):
    """(status, RGB pixels) of a whole page at ``dpi``, sized ceil(points * dpi / 72 - 0.001)."""
    st, px, _w, _h = _render(state, fid, doc, idx, dpi / 72.0, None)
    return st, px


def _k_ocr_queue(row, state, dpi: int):
    fid = row["file_id"]
    status, doc = open_document(state, fid, row["content"])
    if status != "ok":
        return
    for idx, page in enumerate(doc.pages):
        text = _page_text(doc, page)
        if text is None or text.strip(TX.WS):  # as in needs_ocr, a page whose text cannot be read is not blank
            continue
        st, px = page_at_dpi(state, fid, doc, idx, dpi)
        r = {"file_id": fid, "page_index": idx, "status": st, "width": None, "height": None,
             "name": f"{row['stem']}_pag{idx + 1}_{dpi}dpi.png", "png": None}
        if st == "ok":
            grey = raster.grayscale(px)
            r.update(width=grey.shape[1], height=grey.shape[0], png=png.encode(grey, "L"))
        yield r


def _k_cleanup(row, state, dpi: int):
    from docintake.kernels import cleanup

    fid = row["file_id"]
    status, doc = open_document(state, fid, row["content"])
    if status != "ok":
        return
    for idx in range(len(doc.pages)):
        st, px = page_at_dpi(state, fid, doc, idx, dpi)
        if st == "unsupported":
            continue
        r = {"file_id": fid, "page_index": idx, "status": st, "threshold": None, "skew_degrees": None,
             "width": None, "height": None, "name": f"{row['stem']}_pag{idx + 1}_pulita.png", "png": None}
        if st == "ok":
            page, t, angle = cleanup.clean(raster.luma(px))
            r.update(threshold=t, skew_degrees=angle, width=page.shape[1], height=page.shape[0],
                     png=png.encode(page[:, :, None], "L"))
        yield r


STAGES = ("rotated", "cropped", "zoom_2", "zoom_4")


def _k_multi_dpi(row, state):
    fid, d, stem = row["file_id"], row["declared_dpi"], row["stem"]
    names = {"rotated": f"{stem}_ruotata.png", "cropped": f"{stem}_ruotata_tagliata.png",
             "zoom_2": f"{stem}_zoom_2_grigia_scalata.png", "zoom_4": f"{stem}_zoom_4_grigia_scalata.png"}
    rows = {s: {"request_id": row["request_id"], "stage": s, "dpi": d, "status": "error", "width": None,
                "height": None, "name": names[s], "png": None} for s in STAGES}

    def done():
        return [rows[s] for s in STAGES]

    status, doc = open_document(state, fid, row["content"])
    if status != "ok" or not doc.pages or d is None or d <= 0:
        return done()
    st, px = page_at_dpi(state, fid, doc, 0, d)
    if st != "ok":
        for s in STAGES:
            rows[s]["status"] = st
        return done()
    rotated = raster.rotate(px, 90)
    rows["rotated"].update(status="ok", width=rotated.shape[1], height=rotated.shape[0],
                           png=png.encode(rotated, "RGB"))
    reg, base = row["region"], row["base_dpi"]
    edges = [reg["x"], reg["y"], reg["x"] + reg["w"], reg["y"] + reg["h"]]
    l, t, r, b = (raster.round_half_even(e * d / base) for e in edges)
    if r - l <= 0 or b - t <= 0:
        return done()
    cropped = raster.crop(rotated, l, t, r, b)
    rows["cropped"].update(status="ok", width=cropped.shape[1], height=cropped.shape[0],
                           png=png.encode(cropped, "RGB"))
    grey = raster.grayscale(cropped)
    for z in (2, 4):
        big = raster.resize(grey, grey.shape[1] * z, grey.shape[0] * z)
        rows[f"zoom_{z}"].update(status="ok", width=big.shape[1], height=big.shape[0], png=png.encode(big, "L"))
    return done()


# -------------------------------------------------------------- operators --
def pdf_files(files: DataFrame) -> DataFrame:
    """Rows whose bytes start with ``%PDF-``, whatever the name says."""
    return files.where(formats.is_pdf("content"))


def documents(files: DataFrame, text: bool = True, sorted_text: bool = False, only: DataFrame | None = None) -> DataFrame:
    """One row per PDF file: status, page count, metadata and its pages (size, text).

    With ``only`` (file_id) no other file is opened or moved.
    """
    src = spread(pdf_files(files).select("file_id", "path", "content"), "file_id")
    if only is not None:
        src = src.join(only, "file_id", "left_semi")
    return map_rows(src, partial(_k_document, text=text, sorted_text=sorted_text), DOCUMENT)


def page_rows(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per page of each readable document, in page-tree order."""
    return docs.where(F.col("status") == F.lit("ok")).select(
        "file_id", "path", F.explode("pages").alias("page")
    ).select("file_id", "path", F.col("page.page_index").alias("page_index"), F.col(f"page.{text_col}").alias("text"))


def _blank(page: Column) -> Column:
    return TX.is_blank(page["text"])


def needs_ocr(docs: DataFrame) -> DataFrame:
    """Per readable document: pages, pages with blank native text, and the first of them.

    Higher-order functions over the page array: no explode, no shuffle.
    """
    ok = docs.where(F.col("status") == F.lit("ok"))
    blank = F.filter("pages", _blank)
    return ok.select(
        "file_id",
        F.col("page_count").alias("pages"),
        F.size(blank).cast("int").alias("ocr_pages"),
        (F.size(blank) > 0).alias("needs_ocr"),
        F.array_min(F.transform(blank, lambda p: p["page_index"])).alias("first_ocr_page"),
    )


def select_pages(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Each request expanded into the pages it selects of a readable PDF.

    Only files that a request names are opened.
    """
    asked = broadcast_if_small(requests.select("file_id").distinct(), BUCKETS_BROADCAST_ROWS)
    docs = documents(files, text=False, only=asked)
    ok = docs.where(F.col("status") == F.lit("ok")).select("file_id", "page_count")
    j = requests.select("request_id", "file_id", "page_index").join(ok, "file_id")
    pages = F.when(
        F.col("page_index").isNull(),
        F.when(F.col("page_count") > 0, F.sequence(F.lit(0), F.col("page_count") - 1)).otherwise(F.array()),
    ).otherwise(
        F.when((F.col("page_index") >= 0) & (F.col("page_index") < F.col("page_count")),
               F.array(F.col("page_index"))).otherwise(F.array())
    )
    return j.select("request_id", "file_id", F.explode(pages).alias("page_index"))


def with_files(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Requests joined to the bytes, name and stem of their files."""
    f = files.select("file_id", "path", "content", paths.stem("path").alias("stem"), "declared_dpi")
    return join_files_spread(requests, f)


def render_zoom(requests: DataFrame, files: DataFrame, as_png: bool = False) -> DataFrame:
    """Each request's pages at each distinct zoom, as RGB rasters (or named PNGs)."""
    j = with_files(requests.select("request_id", "file_id", "page_index", "zooms", "clip"), files).select(
        "request_id", "file_id", "page_index", "zooms", "clip", "content", "stem")
    fields = [("request_id", L), ("page_index", I), ("zoom", I)]
    if as_png:
        fields += [("dpi", I), ("status", S), ("width", I), ("height", I), ("name", S), ("png", B)]
    else:
        fields += [("status", S), ("width", I), ("height", I), ("image", IMAGE)]
    return map_rows(j, partial(_k_render_zoom, as_png=as_png), _schema(*fields))


def render_dpi(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Each request's whole pages at its DPI (300 when none), as RGB rasters."""
    j = with_files(requests.select("request_id", "file_id", "page_index", "dpi"), files).select(
        "request_id", "file_id", "page_index", "dpi", "content")
    return map_rows(j, _k_render_dpi, _schema(("request_id", L), ("page_index", I), ("dpi", I), ("status", S),
                                              ("width", I), ("height", I), ("image", IMAGE)))


def ocr_queue(files: DataFrame, dpi: int = DEFAULT_DPI) -> DataFrame:
    """Pages with blank native text rendered at ``dpi`` in grey, as named PNGs."""
    src = spread(pdf_files(files).select("file_id", "content", paths.stem("path").alias("stem")), "file_id")
    return map_rows(src, partial(_k_ocr_queue, dpi=dpi),
                    _schema(("file_id", L), ("page_index", I), ("status", S), ("width", I), ("height", I),
                            ("name", S), ("png", B)))


def scan_cleanup(files: DataFrame, dpi: int = DEFAULT_DPI) -> DataFrame:
    """Scanned pages (one full-page image) at ``dpi``: binarised, denoised and deskewed for OCR."""
    src = spread(pdf_files(files).select("file_id", "content", paths.stem("path").alias("stem")), "file_id")
    return map_rows(src, partial(_k_cleanup, dpi=dpi),
                    _schema(("file_id", L), ("page_index", I), ("status", S), ("threshold", I),
                            ("skew_degrees", D), ("width", I), ("height", I), ("name", S), ("png", B)))


def multi_dpi_region(requests: DataFrame, files: DataFrame) -> DataFrame:
    """First page at the scan's own DPI, rotated, region cut and grey-enlarged: four stages per request."""
    r = requests.where(F.col("region").isNotNull()).select("request_id", "file_id", "region", "base_dpi")
    f = pdf_files(files).where(F.col("declared_dpi").isNotNull())
    j = with_files(r, f).select("request_id", "file_id", "region", "base_dpi", "declared_dpi", "content", "stem")
    return map_rows(j, _k_multi_dpi, _schema(("request_id", L), ("stage", S), ("dpi", I), ("status", S),
                                             ("width", I), ("height", I), ("name", S), ("png", B)))

