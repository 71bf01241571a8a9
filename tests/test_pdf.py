import numpy as np
import pytest

import pdfgen
from docintake.kernels import DecodeError, Unsupported, png
from docintake.kernels import pdf as K
from docintake.operators import pdf as ops

# Made-up document texts for the test.
LINES = [(56, 800 - 14 * i, f"Riga {i} (nota) \\ fine".encode()) for i in range(5)]
THREE_PAGES = [LINES, list(reversed(LINES)), []]
INFO = {"Author": b"Tori & Figli", "Title": b"Totale (EUR)", "CreationDate": b"D:20250426155158+01'00'",
        "Trapped": b"False"}


def files_df(spark, blobs):
    rows = [(i + 1, f"in/doc{i + 1}.pdf", b) for i, b in enumerate(blobs)]
    return spark.createDataFrame(rows, "file_id long, path string, content binary")


def test_reader_on_text_pages():
    doc = K.Document(pdfgen.text_pdf(THREE_PAGES, INFO, nested=True))
    assert len(doc.pages) == 3
    assert doc.info() == {"author": "Tori & Figli", "title": "Totale (EUR)",
                          "creationDate": "D:20250426155158+01'00'"}
    stored = K.page_text(doc, doc.pages[1])
    ordered = K.page_text(doc, doc.pages[1], reading_order=True)
    assert stored == "".join(t.decode() + "\n" for _x, _y, t in reversed(LINES))
    assert ordered == "".join(t.decode() + "\n" for _x, _y, t in LINES)
    assert K.page_text(doc, doc.pages[0]) == K.page_text(doc, doc.pages[0], True)
    assert K.page_text(doc, doc.pages[2]) == ""


def test_failures():
    good = pdfgen.text_pdf([LINES])
    with pytest.raises(K.Encrypted):
        K.Document(pdfgen.text_pdf([LINES], encrypt=True))
    with pytest.raises(DecodeError):
        K.Document(good[: len(good) // 2])
    with pytest.raises(DecodeError):
        K.Document(pdfgen.broken_tree_pdf())
    with pytest.raises(DecodeError):
        K.Document(b"%PDF-1.4 junk")
    doc = K.Document(pdfgen.drawing_pdf())
    with pytest.raises(Unsupported):
        doc.full_page_image(doc.pages[0])


def test_null_in_an_array_is_not_the_end_of_the_file():
    pdf = pdfgen.text_pdf([LINES], catalog=b"/OpenAction [10 0 R /XYZ null null 0]")
    assert len(K.Document(pdf).pages) == 1


def test_page_with_unreadable_text_keeps_the_others(spark):
    # The second page claims a compression that the reader does not know; made up for the test.
    pdf = pdfgen.text_pdf([LINES, LINES[:2], LINES])
    parts = pdf.split(b"/FlateDecode")
    pdf = b"/FlateDecode".join(parts[:2]) + b"/LZWDecode  " + b"/FlateDecode".join(parts[2:])
    row = ops.documents(files_df(spark, [pdf])).first()
    assert (row.status, row.page_count) == ("ok", 3)
    assert [p.text is None for p in row.pages] == [False, True, False]


def test_document_rows(spark):
    blobs = [pdfgen.text_pdf(THREE_PAGES, INFO), pdfgen.text_pdf([LINES], encrypt=True), b"%PDF-1.4 cut",
             pdfgen.scan_pdf([pdfgen.pattern(40, 30)], [(40, 30)]), pdfgen.text_pdf([], None)]
    docs = ops.documents(files_df(spark, blobs))
    got = {r.file_id: (r.status, r.page_count) for r in docs.collect()}
    assert got == {1: ("ok", 3), 2: ("unsupported", None), 3: ("error", None), 4: ("ok", 1), 5: ("ok", 0)}
    ocr = {r.file_id: tuple(r)[1:] for r in ops.needs_ocr(docs).collect()}
    assert ocr == {1: (3, 1, True, 2), 4: (1, 1, True, 0), 5: (0, 0, False, None)}
    pages = ops.page_rows(docs).collect()
    assert sorted((r.file_id, r.page_index) for r in pages) == [(1, 0), (1, 1), (1, 2), (4, 0)]


def test_render_sizes_and_pixels(spark):
    img = pdfgen.pattern(160, 50, seed=3)
    blob = pdfgen.scan_pdf([img], [(160, 50)])
    files = files_df(spark, [blob, pdfgen.text_pdf([LINES])]).selectExpr("*", "cast(null as int) declared_dpi")
    req = spark.createDataFrame(
        [(1, 1, 0, [2, 4, 8, 16, 2, 0], (5.0, 10.0, 150.0, 40.0)), (2, 1, 5, [2], None),
         (3, 2, None, [1], None), (4, 1, None, [1], (50.0, 10.0, 20.0, 40.0))],
        "request_id long, file_id long, page_index int, zooms array<int>, "
        "clip struct<left:double,top:double,right:double,bottom:double>")
    got = {(r.request_id, r.page_index, r.zoom): r for r in ops.render_zoom(req, files).collect()}
    assert {k[2]: (v.width, v.height) for k, v in got.items() if k[0] == 1} == {
        2: (290, 60), 4: (580, 120), 8: (1160, 240), 16: (2320, 480), 0: (None, None)}
    assert got[(1, 0, 0)].status == "error" and got[(2, 5, 2)].status == "error"
    assert got[(3, 0, 1)].status == "unsupported" and got[(4, 0, 1)].status == "error"
    whole = ops.render_zoom(req.where("request_id = 1").selectExpr("request_id", "file_id", "page_index",
                                                                    "array(1) zooms", "cast(null as struct<left:double,top:double,right:double,bottom:double>) clip"),
                            files).collect()[0]
    px = np.frombuffer(whole.image.data, np.uint8).reshape(50, 160, 3)
    assert np.array_equal(px, img)


def test_ocr_queue_renders_blank_scans_in_grey(spark):
    blob = pdfgen.scan_pdf([pdfgen.pattern(20, 10), pdfgen.pattern(30, 30)], [(72, 36), (30, 30)])
    got = sorted((r.page_index, r.status, r.width, r.height, r.name) for r in
                 ops.ocr_queue(files_df(spark, [blob])).collect())
    assert got == [(0, "ok", 300, 150, "doc1_pag1_300dpi.png"), (1, "ok", 125, 125, "doc1_pag2_300dpi.png")]
    mode, px = png.decode(ops.ocr_queue(files_df(spark, [blob])).collect()[0].png)
    assert mode == "L"
