"""Jobs without SQL, checked against direct Python computations on the same tables."""

import math
import re
from pathlib import PurePosixPath

import numpy as np
import pytest

from conftest import BASES
from docintake.functions.text import WS
from docintake.kernels import png
from docintake.plans import images as iplans
from docintake.plans import pdfs as pplans
from docintake.sources.tables import read_table


@pytest.fixture(scope="module", params=BASES)
def tables(spark, request):
    base = request.param
    files = {r.file_id: r for r in read_table(spark, base, "inbox_files").collect()}
    reqs = {r.request_id: r for r in read_table(spark, base, "render_requests").collect()}
    decoded = {r.file_id: r for r in iplans.image_decode(spark, base).collect()}
    return base, files, reqs, decoded


def _pixels(img):
    return np.frombuffer(img.data, np.uint8).reshape(img.height, img.width, -1)


def test_header_sizes_agree_with_decoding(spark, tables):
    base, _files, _reqs, decoded = tables
    for r in iplans.image_info(spark, base).collect():
        d = decoded[r.file_id]
        if d.status == "ok":
            assert r.status == "ok" and (r.width, r.height) == (d.image.width, d.image.height)
    flags = {r.file_id: r for r in iplans.flag_oversize(spark, base).collect()}
    assert set(flags) == {k for k, d in decoded.items() if d.status == "ok"}
    assert all(r.oversize == (r.width > 2000) for r in flags.values())


def test_crop_is_a_padded_slice(spark, tables):
    base, _files, reqs, decoded = tables
    for r in iplans.image_crop(spark, base).collect():
        q = reqs[r.request_id]
        g = q.region
        left, top = round(g.x), round(g.y)
        right, bottom = round(g.x + g.w), round(g.y + g.h)
        assert (r.width, r.height) == (right - left, bottom - top)
        if r.status != "ok":
            assert r.width <= 0 or r.height <= 0
            continue
        src = _pixels(decoded[q.file_id].image)
        want = np.zeros((bottom - top, right - left, src.shape[2]), np.uint8)
        for y in range(top, bottom):
            for x in range(left, right):
                if 0 <= y < src.shape[0] and 0 <= x < src.shape[1]:
                    want[y - top, x - left] = src[y, x]
        assert np.array_equal(_pixels(r.image), want)


def test_fit_width_sizes(spark, tables):
    base, _files, reqs, decoded = tables
    for r in iplans.image_fit_width(spark, base).select("request_id", "shrink_only", "status", "width", "height").collect():
        q = reqs[r.request_id]
        d = decoded[q.file_id].image
        if r.shrink_only and d.width <= q.max_width:
            assert (r.width, r.height) == (d.width, d.height)
            continue
        h = math.floor(d.height * (q.max_width / d.width))
        assert (r.status, r.width, r.height) == (("ok", q.max_width, h) if h > 0 else ("error", None, None))


def test_page_counts_and_selection(spark, tables):
    base, files, reqs, _decoded = tables
    counts = {r.file_id: r for r in pplans.pdf_page_count(spark, base).collect()}
    assert set(counts) == {k for k, f in files.items() if bytes(f.content[:5]) == b"%PDF-"}
    for fid, r in counts.items():
        body = bytes(files[fid].content)
        if b"/Encrypt" in body:
            assert r.status == "unsupported"
        elif b"startxref" not in body:
            assert r.status == "error"
        else:
            assert r.status == "ok" and r.page_count == len(re.findall(rb"/Type\s*/Page(?![s\w])", body))
    want = set()
    for q in reqs.values():
        c = counts.get(q.file_id)
        if c is None or c.status != "ok":
            continue
        pages = range(c.page_count) if q.page_index is None else (
            [q.page_index] if 0 <= q.page_index < c.page_count else [])
        want |= {(q.request_id, q.file_id, p) for p in pages}
    assert {tuple(r) for r in pplans.select_pages(spark, base).collect()} == want


def test_ocr_flags_and_terms_follow_page_text(spark, tables):
    base = tables[0]
    pages = pplans.pdf_page_text(spark, base).collect()
    by_file = {}
    for p in pages:
        by_file.setdefault(p.file_id, []).append(p)
    flags = {r.file_id: r for r in pplans.pdf_needs_ocr(spark, base).collect()}
    for fid, ps in by_file.items():
        blank = sorted(p.page_index for p in ps if p.text.strip(WS) == "")
        f = flags[fid]
        assert (f.pages, f.ocr_pages, f.needs_ocr, f.first_ocr_page) == (
            len(ps), len(blank), bool(blank), blank[0] if blank else None)
    terms = {(r.file_id, r.page_index): r.occurrences for r in pplans.pages_containing_term(spark, base).collect()}
    assert terms == {(p.file_id, p.page_index): p.text.count("Totale") for p in pages if "Totale" in p.text}
    sorted_pages = {(r.file_id, r.page_index): r.text for r in pplans.pdf_page_text_sorted(spark, base).collect()}
    for p in pages:
        assert sorted(sorted_pages[(p.file_id, p.page_index)].splitlines()) == sorted(p.text.splitlines())


def test_render_sizes(spark, tables):
    base, _files, reqs, _decoded = tables
    for r in pplans.pdf_render_dpi(spark, base).where("status = 'ok'").collect():
        assert len(r.image.data) == r.width * r.height * 3
    for r in pplans.pdf_render_zoom(spark, base).where("status = 'ok'").collect():
        assert r.zoom > 0 and len(r.image.data) == r.width * r.height * 3
        assert r.zoom in reqs[r.request_id].zooms


def test_crop_enhance_rows(spark, tables):
    base, files, reqs, decoded = tables
    got = {(r.request_id, r.zoom): r for r in iplans.crop_enhance(spark, base).collect()}
    want = set()
    for q in reqs.values():
        body = bytes(files[q.file_id].content)
        if q.region is not None and (body[:8] == png.SIGNATURE or body[:3] == b"\xff\xd8\xff"):
            want |= {(q.request_id, 2), (q.request_id, 16)}
    assert set(got) == want
    for (rid, z), r in got.items():
        q = reqs[rid]
        g = q.region
        left, top, right, bottom = round(g.x), round(g.y), round(g.x + g.w), round(g.y + g.h)
        assert (r.crop_width, r.crop_height) == (right - left, bottom - top)
        assert r.name == f"{PurePosixPath(files[q.file_id].path).stem}_zoom_{z}_grigia_scalata.png"
        d = decoded[q.file_id]
        if d.status == "ok" and right > left and bottom > top:
            assert (r.status, r.width, r.height) == ("ok", (right - left) * z, (bottom - top) * z)
            mode, px = png.decode(bytes(r.png))
            assert mode == "L" and px.shape[:2] == (r.height, r.width)
        else:
            assert (r.status, r.width, r.height, r.png) == ("error", None, None, None)


def test_zoom_rows_per_request(spark, tables):
    base, files, reqs, decoded = tables
    up = {(r.request_id, r.zoom): r for r in iplans.image_upscale(spark, base).collect()}
    grey = {(r.request_id, r.zoom): r for r in iplans.gray_upscale(spark, base).collect()}
    want_up, want_grey = {}, {}
    for q in reqs.values():
        d = decoded.get(q.file_id)
        if d is None:
            continue
        for z in set(q.zooms):
            if d.status == "ok":
                want_up[(q.request_id, z)] = ("ok", d.image.width * z, d.image.height * z) if z > 0 else (
                    "error", None, None)
            want_grey[(q.request_id, z)] = ("ok", d.image.width * z, d.image.height * z) if (
                d.status == "ok" and z > 0) else ("error", None, None)
    assert {k: (r.status, r.width, r.height) for k, r in up.items()} == want_up
    assert {k: (r.status, r.width, r.height) for k, r in grey.items()} == want_grey
    for (rid, z), r in grey.items():
        assert r.name == f"{PurePosixPath(files[reqs[rid].file_id].path).stem}_zoom_{z}_grigia_scalata.png"


def test_fit_width_resize_rows(spark, tables):
    base, files, reqs, decoded = tables
    got = {r.request_id: r for r in iplans.fit_width_resize(spark, base).collect()}
    want = {}
    for q in reqs.values():
        d = decoded.get(q.file_id)
        if d is None:
            continue
        name = f"{PurePosixPath(files[q.file_id].path).stem}_ottimizzata.png"
        h = math.floor(d.image.height * (q.max_width / d.image.width)) if d.status == "ok" else 0
        want[q.request_id] = ("ok", q.max_width, h, name) if h > 0 else ("error", None, None, name)
    assert {k: (r.status, r.width, r.height, r.name) for k, r in got.items()} == want
    for r in got.values():
        if r.status == "ok":
            mode, px = png.decode(bytes(r.png))
            assert px.shape[:2] == (r.height, r.width)
