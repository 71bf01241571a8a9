"""Jobs that render regions of scans, on a folder of files and requests made up for the test."""

import glob
import math
import os
from datetime import datetime

import pytest

import pdfgen
from docintake import schemas
from docintake.kernels import png
from docintake.plans import pdfs as plans
from docintake.session import input_key, shared_dir

WHEN = datetime(2024, 5, 1)
SIZES = [(72.0, 36.0), (100.5, 50.0)]  # page sizes in points
FILES = {  # file: (path, content, declared dpi)
    1: ("in/scan.v1.pdf", pdfgen.scan_pdf([pdfgen.pattern(90, 45, 1), pdfgen.pattern(60, 30, 2)], SIZES), 100),
    2: ("in/text.pdf", pdfgen.text_pdf([[(10, 10, b"Testo")]]), 100),
    3: ("in/broken.pdf", b"%PDF-1.4 made up", 150),
    4: ("in/other.pdf", pdfgen.scan_pdf([pdfgen.pattern(90, 45, 3)], SIZES[:1]), None),
    5: ("in/photo.png", b"\x89PNG\r\n\x1a\n", 100),
}
REQUESTS = {  # request: (file, page, zooms, clip, region, base dpi)
    10: (1, None, [1, 2, 2], None, (10.0, 5.0, 30.5, 20.0), 100),
    11: (1, 1, [3, 0], (10.0, 5.0, 400.0, 25.25), (10.0, 5.0, 31.0, 21.0), 300),
    12: (1, 7, [1], None, None, 100),
    13: (1, 0, [1], (30.0, 0.0, 10.0, 10.0), (5.0, 5.0, 0.2, 9.0), 100),
    14: (2, 0, [1], None, (0.0, 0.0, 5.0, 5.0), 100),
    15: (3, None, [2], None, (0.0, 0.0, 5.0, 5.0), 100),
    16: (4, 0, [1], None, (0.0, 0.0, 5.0, 5.0), 100),
    17: (5, None, [1], None, (0.0, 0.0, 5.0, 5.0), 100),
    18: (1, 0, [], None, (60.0, 70.0, 20.0, 90.0), 100),
}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("regions"))
    spark.createDataFrame([(f, 4100, path, WHEN, len(body), body, dpi) for f, (path, body, dpi) in FILES.items()],
                          "file_id long, source_id long, path string, modification_time timestamp_ntz, length long, "
                          "content binary, declared_dpi int").write.parquet(f"{base}/inbox_files.parquet")
    rows = [(r, f, page, zooms, None, dpi, 0, 100, clip, region, WHEN)
            for r, (f, page, zooms, clip, region, dpi) in REQUESTS.items()]
    spark.createDataFrame(rows, "request_id long, file_id long, page_index int, zooms array<int>, dpi int, base_dpi int, "
                          "rotate_degrees int, max_width int, clip struct<left:double,top:double,right:double,bottom:double>, "
                          "region struct<x:double,y:double,w:double,h:double>, requested_at timestamp_ntz").write.parquet(
        f"{base}/render_requests.parquet")
    return base


def stored_files(spark, job, base):
    root = f"{shared_dir(spark).removeprefix('file:')}/docintake/{job}/{input_key(base)}"
    return {os.path.relpath(p, root).split("/", 2)[2] for p in glob.glob(f"{root}/*/files/**/*.png", recursive=True)}


def test_region_zoom_series(spark, base):
    want = {}
    for request, (file, page, zooms, clip, *_) in REQUESTS.items():
        path, _, _ = FILES[file]
        stem = os.path.basename(path).rsplit(".", 1)[0]
        pages = [page] if page is not None or file != 1 else [0, 1]
        for p in pages:
            for z in set(zooms):
                status, size = "error", (None, None)
                if file in (1, 4) and p in range(2) and z > 0:
                    w, h = SIZES[p]
                    left, top, right, bottom = clip or (0, 0, w, h)
                    right, bottom = min(right, w), min(bottom, h)
                    if left < right and top < bottom:
                        status = "ok"
                        size = (math.ceil(right * z - 0.001) - math.floor(left * z + 0.001),
                                math.ceil(bottom * z - 0.001) - math.floor(top * z + 0.001))
                elif file == 2:
                    status = "unsupported"
                want[request, p, z] = (72 * z, status, *size, f"{stem}_zoom{z}.png")
    got = {(r.request_id, r.page_index, r.zoom): r for r in plans.region_zoom_series(spark, base).collect()}
    assert {k: (r.dpi, r.status, r.width, r.height, r.name) for k, r in got.items()} == want
    for r in got.values():
        if r.status == "ok":
            mode, pixels = png.decode(bytes(r.png))
            assert mode == "RGB" and pixels.shape == (r.height, r.width, 3)
    assert stored_files(spark, "region_zoom_series", base) == {
        f"{r}/{p}/{v[-1]}" for (r, p, z), v in want.items() if v[1] == "ok"}


def test_multi_dpi_region(spark, base):
    names = {"rotated": "_ruotata.png", "cropped": "_ruotata_tagliata.png",
             "zoom_2": "_zoom_2_grigia_scalata.png", "zoom_4": "_zoom_4_grigia_scalata.png"}
    want = {}
    for request, (file, _, _, _, region, base_dpi) in REQUESTS.items():
        path, body, dpi = FILES[file]
        if region is None or dpi is None or not body.startswith(b"%PDF-"):
            continue
        stem = os.path.basename(path).rsplit(".", 1)[0]
        sizes = dict.fromkeys(names)
        if file == 1:
            w, h = SIZES[0]
            x, y, rw, rh = region
            left, top, right, bottom = (round(e * dpi / base_dpi) for e in (x, y, x + rw, y + rh))
            sizes["rotated"] = (math.ceil(h * dpi / 72 - 0.001), math.ceil(w * dpi / 72 - 0.001))
            if left < right and top < bottom:
                box = (right - left, bottom - top)
                sizes |= {"cropped": box, "zoom_2": (2 * box[0], 2 * box[1]), "zoom_4": (4 * box[0], 4 * box[1])}
        for stage, size in sizes.items():
            status = "ok" if size else "unsupported" if file == 2 else "error"
            want[request, stage] = (dpi, status, *(size or (None, None)), stem + names[stage])
    got = {(r.request_id, r.stage): r for r in plans.multi_dpi_region(spark, base).collect()}
    assert {k: (r.dpi, r.status, r.width, r.height, r.name) for k, r in got.items()} == want
    assert {r.request_id for r in got.values()} == {10, 11, 13, 14, 15, 18}
    assert stored_files(spark, "multi_dpi_region", base) == {f"{r}/{v[-1]}" for (r, _), v in want.items() if v[1] == "ok"}
    _, whole = png.decode(bytes(got[10, "rotated"].png))
    _, cut = png.decode(bytes(got[10, "cropped"].png))
    assert (cut == whole[5:25, 10:40]).all()
    # Beyond the image the region is black.
    _, outside = png.decode(bytes(got[18, "cropped"].png))
    assert not outside.any()
