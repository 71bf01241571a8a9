"""Receipts printed for the test in the type of the tables, read back and turned into records."""

import os
import random
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from conftest import SF
from docintake.kernels import png
from docintake.operators import receipts
from docintake.plans import receipts as plans
from docintake.sources.tables import read_table


@pytest.fixture(scope="module")
def glyphs(spark):
    return {r.character: r.dots for r in read_table(spark, SF, "type_glyphs").collect()}


def printed(glyphs, text, size, margin=(7, 4), specks=0.003, seed=0):
    """Grey PNG of ``text``, each dot a square of ``size`` pixels, with stray pixels."""
    lines = text.split("\n")
    dots = np.zeros((10 * len(lines) + 5, 6 * max(map(len, lines)) + 9), bool)
    for i, line in enumerate(lines):
        for j, c in enumerate(line):
            if c != " ":
                for k, row in enumerate(glyphs[c]):
                    dots[10 * i + k, 6 * j:6 * j + 5] = [row >> b & 1 for b in range(4, -1, -1)]
    ink = np.pad(dots.repeat(size, 0).repeat(size, 1), ((margin[0], 3), (margin[1], 11)))
    rng = np.random.default_rng(seed)
    ink ^= rng.random(ink.shape) < specks
    grey = np.where(ink, rng.integers(0, 128, ink.shape), rng.integers(129, 256, ink.shape)).astype(np.uint8)
    return png.encode(grey[:, :, None], "L")


def test_pages_are_read_as_printed(spark, glyphs):
    rng = random.Random(1)
    texts, rows = {}, []
    for i in range(24):
        lines = ["".join(rng.choices([*glyphs, " "], k=rng.randint(3, 30))).strip() or "A" for _ in range(rng.randint(2, 9))]
        lines[0], lines[-1] = "HEAD " + lines[0], "END " + lines[-1]
        texts[i] = "\n".join(lines)
        rows.append((i, printed(glyphs, texts[i], rng.choice([3, 4, 5]), (rng.randint(0, 40), rng.randint(0, 40)), seed=i)))
    rows += [(100, printed(glyphs, " " * 30, 4)), (101, rows[0][1][:300]), (102, None), (103, b"made up")]
    got = {r.scan_id: r for r in receipts.page_text(spark.createDataFrame(rows, "scan_id long, image binary"),
                                                    read_table(spark, SF, "type_glyphs")).collect()}
    assert {i: r.text for i, r in got.items() if r.status == "ok"} == texts
    assert {i: r.status for i, r in got.items() if i >= 100} == {100: "empty", 101: "error", 102: "error", 103: "error"}


def test_smudged_shapes_are_the_nearest_ones(spark, glyphs):
    clean = {sum(row << 5 * (6 - i) for i, row in enumerate(dots)): c for c, dots in glyphs.items()}
    got = {r.shape: r.character for r in receipts.smudged_shapes(read_table(spark, SF, "type_glyphs")).collect()}
    assert {s: got[s] for s in clean} == clean
    for shape in random.Random(2).sample(sorted(got), 500):
        assert got[shape] == min(((shape ^ s).bit_count(), c) for s, c in clean.items())[1]


def test_records_of_receipts(spark):
    # Receipts made up for the test.
    texts = [
        "BAR\nP.IVA IT1\nP.IVA IT2\nRICEVUTA 1\nRICEVUTA 22 31/12/2024\nTOTALE EUR 1,00\nTOTALE EUR 12.345,67",
        "P.IVA DE5\nRICEVUTA 7 30/02/2024\nTOTALE EUR 1234,50", "P.IVA IT1 P.IVA 2\nRICEVUTA 7 01/02/2024\nTOTALE EUR 12.34,50",
        " P.IVA IT1\nRICEVUTA A 01/02/2024\nTOTALE EUR 5", "P.IVA IT1\nRICEVUTA 7 01/02/2024 X\nTOTALE EUR 0,05",
    ]
    pages = [(i, "ok", t) for i, t in enumerate(texts)] + [(8, "empty", None), (9, "error", None)]
    got = receipts.receipt_records(spark.createDataFrame(pages, "scan_id long, status string, text string")).collect()
    assert [tuple(r) for r in sorted(got)] == [
        (0, "ok", "IT1", date(2024, 12, 31), Decimal("12345.67")), (1, "foreign_vat", "DE5", None, Decimal("1234.50")),
        (2, "incomplete", "IT1 P.IVA 2", date(2024, 2, 1), None), (3, "incomplete", None, None, None),
        (4, "incomplete", "IT1", None, Decimal("0.05")), (8, "empty", None, None, None), (9, "error", None, None, None)]


def test_complete_records_are_stored_apart(spark):
    got = plans.scanned_receipt_records(spark, SF)
    assert got.count() == read_table(spark, SF, "page_scans").count()
    root = got.inputFiles()[0].split("/disposition=")[0]
    stored = {d: {r.status for r in spark.read.parquet(os.path.join(root, f"disposition={d}")).collect()}
              for d in ("accepted", "quarantine")}
    assert stored["accepted"] == {"ok"} and "ok" not in stored["quarantine"] and stored["quarantine"]
