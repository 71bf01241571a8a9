import numpy as np

import pdfgen
from docintake.kernels import cleanup, png
from docintake.operators import pdf as ops


def _tilted_page(angle: float, h: int = 300, w: int = 260) -> np.ndarray:
    """Made-up scan: dark bars like text lines on light paper, turned by ``angle``, with specks."""
    ink = np.zeros((h, w), bool)
    for y in range(30, h - 30, 20):
        ink[y:y + 5, 20:w - 20] = True
    grey = np.where(cleanup.rotate_mask(ink, angle), 35, 220).astype(np.uint8)
    grey[np.random.default_rng(1).random((h, w)) < 0.01] = 5
    return grey


def test_otsu_splits_two_levels():
    grey = np.array([[20] * 50 + [200] * 50], np.uint8)
    t = cleanup.otsu_threshold(grey)
    assert 20 <= t < 200


def test_majority_removes_specks():
    ink = np.zeros((9, 9), bool)
    ink[4, 4] = True
    ink[0:3, 6:9] = True
    out = cleanup.majority(ink)
    assert not out[4, 4] and out[1, 7]


def test_deskew_straightens():
    for angle in (-3.0, 1.5, 2.5):
        out, _t, found = cleanup.clean(_tilted_page(angle))
        assert abs(found - angle) <= 0.2
        assert abs(cleanup.skew_angle(out == 0)) <= 0.2
        assert set(np.unique(out).tolist()) <= {0, 255}


def test_job_cleans_scanned_pages(spark):
    grey = _tilted_page(2.0, 120, 100)
    rgb = np.repeat(grey[:, :, None], 3, axis=2)
    blob = pdfgen.scan_pdf([rgb], [(100 * 72 / 300, 120 * 72 / 300)])
    text = pdfgen.text_pdf([[(56, 800, b"Totale 12")]])
    files = spark.createDataFrame([(1, "a/scan.pdf", blob), (2, "a/text.pdf", text)],
                                  "file_id long, path string, content binary")
    rows = ops.scan_cleanup(files).collect()
    assert [(r.file_id, r.page_index, r.status, r.width, r.height, r.name) for r in rows] == [
        (1, 0, "ok", 100, 120, "scan_pag1_pulita.png")]
    assert abs(rows[0].skew_degrees - 2.0) <= 0.3
    mode, px = png.decode(bytes(rows[0].png))
    assert mode == "L" and set(np.unique(px).tolist()) <= {0, 255}
