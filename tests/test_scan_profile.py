"""Profile of what sources deliver, on files made up for the test and against one look at every file."""

from collections import defaultdict

import numpy as np
import pytest

import pdfgen
from conftest import SF
from docintake.kernels import pdf as K
from docintake.operators.scans import scan_profile
from docintake.plans import pdfs as plans
from docintake.sources.tables import read_table


def test_copies_count_each_time(spark):
    grey = np.repeat(pdfgen.pattern(100, 50)[:, :, :1], 3, axis=2)
    both = pdfgen.scan_pdf([pdfgen.pattern(200, 50), grey], [(72.0, 18.0), (144.0, 72.0)])
    text = pdfgen.text_pdf([[(9, 9, b"a")]] * 3)
    files = [(1, 10, both), (2, 10, both), (3, 10, text), (4, 20, text), (5, 20, both[:200]), (6, 30, b"%PDF-1"), (7, 20, b"no")]
    got = scan_profile(spark.createDataFrame(files, "file_id long, source_id long, content binary")).collect()
    assert sorted(map(tuple, got)) == [(10, 3, 7, 3, 4, 125.0, 2, 2), (20, 1, 3, 3, 0, None, 0, 0)]


def test_profile_of_delivered_files(spark):
    want = defaultdict(lambda: [0, 0, 0, [], 0])
    for r in read_table(spark, SF, "inbox_files").where("substring(content, 1, 5) = '%PDF-'").collect():
        try:
            doc = K.Document(bytes(r.content))
        except Exception:
            continue
        w = want[r.source_id]
        w[0], w[1], w[2] = w[0] + 1, w[1] + len(doc.pages), max(w[2], len(doc.pages))
        for page in doc.pages:
            try:
                pixels = doc.full_page_image(page)
            except Exception:
                continue
            w[3].append(pixels.shape[1] * 72 / page.width)
            w[4] += bool((pixels.min(2) == pixels.max(2)).all())
    got = {r.source_id: r for r in plans.scan_collection_profile(spark, SF).collect()}
    assert got.keys() == want.keys()
    for source, (documents, pages, longest, dpi, grey) in want.items():
        r = got[source]
        assert (r.documents, r.pages, r.longest_document, r.scanned_pages) == (documents, pages, longest, len(dpi))
        assert (r.grey_scans, r.colour_scans) == (grey, len(dpi) - grey)
        assert r.mean_scan_dpi == (pytest.approx(sum(dpi) / len(dpi)) if dpi else None)
