"""Text of scanned receipts in dot-matrix type, and the records printed on them.

A page is cut into the cells of its character grid, each a shape of five by
seven dots.  That is all that happens to pixels; what the shapes mean is a join
with the table of the type's shapes, and records are read from the text by
column expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docintake.kernels import DecodeError, png
from docintake.operators.arrow import map_rows
from docintake.operators.common import broadcast_if_small, spread

DOT_SIZES = (3, 4, 5)
# Dots of a character, and the distance from one character or line to the next.
WIDTH, HEIGHT, PITCH, LINE_PITCH = 5, 7, 6, 10
UNREAD = "�"

# A shape is a number with a bit per dot.  These change none, one or two of its dots.
_BITS = [1 << i for i in range(WIDTH * HEIGHT)]
SMUDGES = [0, *_BITS, *(a | b for i, a in enumerate(_BITS) for b in _BITS[:i])]

_CELL = T.StructType([T.StructField("line", T.IntegerType()), T.StructField("place", T.IntegerType()),
                      T.StructField("shape", T.LongType())])
_PAGE = T.StructType([T.StructField("scan_id", T.LongType()), T.StructField("status", T.StringType()),
                      T.StructField("cells", T.ArrayType(_CELL))])

# What a receipt's lines look like.
VAT_LINE, TOTAL_LINE = "P.IVA ", "TOTALE EUR "
RECEIPT_LINE = r"^RICEVUTA [0-9]+ ([0-9]{2}/[0-9]{2}/[0-9]{4})\z"
AMOUNT = r"^([0-9]{1,3}(\.[0-9]{3})+|[0-9]+),[0-9]{2}\z"


def printed_dots(ink: np.ndarray) -> np.ndarray:
    """The page as dots: ``ink`` (True where dark) by majority in squares of the dots' size and place.

    Dots begin and end at the same remainder of their size, so that size and
    place are those at which most borders between ink and paper lie.
    """
    def borders(axis: int, size: int) -> np.ndarray:
        return np.bincount(np.nonzero(np.diff(ink, axis=axis))[axis] % size, minlength=size)

    def clear(size: int) -> float:
        x, y = borders(1, size), borders(0, size)
        return (x.max() + y.max()) / max(1, x.sum() + y.sum()) - 1 / size

    size = max(DOT_SIZES, key=clear)
    x, y = ((borders(axis, size).argmax() + 1) % size for axis in (1, 0))
    rows, columns = (ink.shape[0] - y) // size, (ink.shape[1] - x) // size
    squares = ink[y:y + rows * size, x:x + columns * size].reshape(rows, size, columns, size)
    return 2 * squares.sum((1, 3)) > size * size


def grid_cells(dots: np.ndarray) -> list[tuple[int, int, int]]:
    """(line, place, shape) of every character; the grid is the one whose gaps hold the least ink."""
    if not dots.any():
        return []
    columns = [dots[:, c::PITCH].sum() for c in range(PITCH)]
    rows = [sum(dots[(r + i) % LINE_PITCH::LINE_PITCH].sum() for i in range(HEIGHT, LINE_PITCH)) for r in range(LINE_PITCH)]
    left, top = (int(np.argmin(columns)) + 1) % PITCH, int(np.argmin(rows))
    # A grid that begins inside the page may have its first cells cut off by the border.
    padded = np.pad(dots, ((LINE_PITCH - top, LINE_PITCH), (PITCH - left, PITCH)))
    lines, places = padded.shape[0] // LINE_PITCH, padded.shape[1] // PITCH
    cells = padded[:lines * LINE_PITCH, :places * PITCH].reshape(lines, LINE_PITCH, places, PITCH)[:, :HEIGHT, :, :WIDTH]
    bits = np.array(_BITS[::-1], np.int64).reshape(HEIGHT, 1, WIDTH)
    shapes = np.einsum("lhpw,how->lp", cells.astype(np.int64), bits)
    line, place = np.nonzero(shapes)
    return list(zip((line - line.min()).tolist(), (place - place.min()).tolist(), shapes[line, place].tolist()))


def _k_cells(row, state):
    try:
        _mode, pixels = png.decode(bytes(row["image"] or b""))
        cells = grid_cells(printed_dots(pixels[:, :, 0] < 128))
        status = "ok" if cells else "empty"
    except DecodeError:
        status, cells = "error", []
    return [{"scan_id": row["scan_id"], "status": status,
             "cells": [{"line": x, "place": y, "shape": z} for x, y, z in cells]}]


def smudged_shapes(glyphs: DataFrame) -> DataFrame:
    """(shape, character): every shape that differs in at most two dots from one of ``glyphs``, as the nearest one."""
    dots = F.aggregate("dots", F.lit(0).cast("long"), lambda bits, row: bits * (1 << WIDTH) + row)
    near = glyphs.select("character", dots.alias("clean"), F.explode(F.lit(SMUDGES)).alias("smudge"))
    found = near.groupBy(F.expr("clean ^ smudge").alias("shape")).agg(
        F.min(F.struct(F.bit_count("smudge").alias("wrong"), "character")).alias("nearest"))
    return found.select("shape", "nearest.character")


def page_text(scans: DataFrame, glyphs: DataFrame) -> DataFrame:
    """Text of scanned pages (scan_id, image) printed in the type of ``glyphs`` (character, dots).

    Returns scan_id, status and text: lines from top to bottom, parted by line
    feeds, spaces where the grid is empty.  ``status`` is ``error`` for an
    image that does not decode and ``empty`` for a page without print, both
    without text, else ``ok``.  A shape more than two dots off any known one
    is read as U+FFFD.
    """
    pages = map_rows(spread(scans.select("scan_id", "image"), "scan_id"), _k_cells, _PAGE)
    cells = pages.select("scan_id", "status", F.explode_outer("cells").alias("cell")).select("scan_id", "status", "cell.*")
    known = cells.join(broadcast_if_small(smudged_shapes(glyphs)), "shape", "left")
    character = F.when(F.col("shape").isNotNull(), F.struct(
        "line", "place", F.coalesce("character", F.lit(UNREAD)).alias("character")))
    read = known.groupBy("scan_id").agg(F.first("status").alias("status"), F.array_sort(F.collect_list(character)).alias("c"))
    lines = F.transform(F.array_distinct("c.line"), lambda line: F.aggregate(
        F.filter("c", lambda c: c["line"] == line), F.lit(""),
        lambda text, c: F.concat(F.rpad(text, c["place"], " "), c["character"])))
    return read.select("scan_id", "status", F.when(F.col("status") == "ok", F.array_join(lines, "\n")).alias("text"))


def receipt_records(pages: DataFrame) -> DataFrame:
    """VAT number, date and total of receipts from their text (scan_id, status, text).

    A field is NULL if its line is missing or malformed.  ``status`` is the
    page's if it has no text, else ``foreign_vat``, ``incomplete`` or ``ok``.
    """
    lines = F.split("text", "\n")

    def after(start: str, position: int):
        found = F.filter(lines, lambda x: F.startswith(x, F.lit(start)))
        return F.substr(F.try_element_at(found, F.lit(position)), F.lit(len(start) + 1))

    date = F.regexp_extract(F.try_element_at(F.filter(lines, lambda x: x.rlike(RECEIPT_LINE)), F.lit(1)), RECEIPT_LINE, 1)
    amount = after(TOTAL_LINE, -1)
    found = pages.select(
        "scan_id", "status", after(VAT_LINE, 1).alias("vat_id"),
        F.try_to_timestamp(date, F.lit("dd/MM/yyyy")).cast("date").alias("issued_on"),
        F.when(amount.rlike(AMOUNT), F.translate(amount, ",.", ".").try_cast("decimal(18,2)")).alias("total_amount"))
    missing = F.col("vat_id").isNull() | F.col("issued_on").isNull() | F.col("total_amount").isNull()
    status = (F.when(F.col("status") != "ok", F.col("status"))
              .when(~F.startswith("vat_id", F.lit("IT")), "foreign_vat").when(missing, "incomplete").otherwise("ok"))
    return found.withColumn("status", status)
