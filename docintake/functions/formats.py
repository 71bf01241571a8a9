"""File formats told from leading bytes, and header fields read with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading bytes of each format, in hex: "%PDF-", the PNG signature, JPEG SOI + marker.
PDF_MAGIC = "255044462D"
PNG_MAGIC = "89504E470D0A1A0A"
JPEG_MAGIC = "FFD8FF"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _starts_with(content: Column, magic_hex: str) -> Column:
    """The first bytes equal ``magic_hex``; a binary comparison with a folded constant, no per-row hex."""
    return F.substring(content, 1, len(magic_hex) // 2) == F.unhex(F.lit(magic_hex))


def is_pdf(content: Column | str) -> Column:
    return _starts_with(_col(content), PDF_MAGIC)


def is_png(content: Column | str) -> Column:
    return _starts_with(_col(content), PNG_MAGIC)


def is_jpeg(content: Column | str) -> Column:
    return _starts_with(_col(content), JPEG_MAGIC)


def is_image(content: Column | str) -> Column:
    """PNG or JPEG by signature, whatever the file name says."""
    return is_png(content) | is_jpeg(content)


def detected_format(content: Column | str) -> Column:
    """``pdf``, ``png``, ``jpeg`` or ``unknown`` (zero-byte files too)."""
    c = _col(content)
    return (
        F.when(is_pdf(c), F.lit("pdf"))
        .when(is_png(c), F.lit("png"))
        .when(is_jpeg(c), F.lit("jpeg"))
        .otherwise(F.lit("unknown"))
    )


def declared_format(extension: Column | str) -> Column:
    """Format a lower-cased extension promises: pdf, png, jpeg (jpg too) or other."""
    e = F.lower(_col(extension))
    return (
        F.when(e == "pdf", F.lit("pdf"))
        .when(e == "png", F.lit("png"))
        .when(e.isin("jpg", "jpeg"), F.lit("jpeg"))
        .otherwise(F.lit("other"))
    )


def _be_uint(content: Column, pos: int, n: int) -> Column:
    """Big-endian unsigned integer of ``n`` bytes at 1-based ``pos``."""
    return F.conv(F.hex(F.substring(content, pos, n)), 16, 10).cast("long")


def png_header_size(content: Column | str) -> Column:
    """struct(width, height) from a PNG's IHDR chunk, NULL when it is missing or cut."""
    c = _col(content)
    ok = is_png(c) & (F.octet_length(c) >= 24) & (F.hex(F.substring(c, 13, 4)) == F.lit("49484452"))
    return F.when(
        ok,
        F.struct(_be_uint(c, 17, 4).cast("int").alias("width"), _be_uint(c, 21, 4).cast("int").alias("height")),
    )
